"""Test the models' numerical routines against known analytical results."""

import numpy as np
import pytest

from patronage.models.numerics import beta_quadrature, maximise


def test_maximise_converges_on_non_concave_objective():
    def negative_rosenbrock(points):
        x, y = points.T
        return -((1 - x) ** 2) - 10 * (y - x**2) ** 2

    result = maximise(negative_rosenbrock, np.array([-1.5, 3.0]), tolerance=1e-3)
    assert result.point == pytest.approx([1, 1], abs=0.01) and result.converged
    assert not maximise(
        negative_rosenbrock, np.array([-1.5, 3.0]), tolerance=1e-3, max_calls=3
    ).converged


@pytest.mark.parametrize(("a", "b"), [(0.05, 1.2), (1, 2), (0.8, 500), (300, 4)])
def test_quadrature_matches_beta_distribution_moments(a, b):
    nodes, weights = np.array(beta_quadrature(a, b)).T
    moments = np.cumprod([1, *((a + k) / (a + b + k) for k in range(5))])
    assert [weights @ nodes**k for k in range(6)] == pytest.approx(moments, rel=1e-9)
