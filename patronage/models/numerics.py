"""Driver-side numerical routines for model parameters. Passes over customer data run in Spark."""

import math
from collections.abc import Callable
from itertools import combinations
from typing import NamedTuple

import numpy as np

# Evaluates each row of a matrix of points. Each call costs one table scan, regardless of the number of points.
Objective = Callable[[np.ndarray], np.ndarray]


class OptimisationResult(NamedTuple):
    """The best point found, and whether the optimiser ``converged`` before reaching its call limit."""

    point: np.ndarray
    converged: bool


def _estimate_derivatives(
    objective: Objective, point: np.ndarray, h: float = 0.005
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the value, gradient and Hessian at a point, using central differences and one objective call."""
    n = len(point)
    axis_steps = h * np.eye(n)
    axis_pairs = list(combinations(range(n), 2))
    offsets = np.array(
        [*axis_steps, *(axis_steps[i] + axis_steps[j] for i, j in axis_pairs)]
    )
    value, *offset_values = objective(
        np.array([point, *(point + offsets), *(point - offsets)])
    )
    forward, backward = np.split(np.array(offset_values), 2)
    curvatures = (forward + backward - 2 * value) / h**2
    hessian = np.diag(curvatures[:n])
    for (i, j), curvature in zip(axis_pairs, curvatures[n:], strict=True):
        hessian[i, j] = hessian[j, i] = (curvature - curvatures[i] - curvatures[j]) / 2
    return value, (forward - backward)[:n] / (2 * h), hessian


def maximise(
    objective: Objective,
    start: np.ndarray,
    tolerance: float = 0.01,
    max_calls: int = 40,
) -> OptimisationResult:
    """Find a local maximum using Newton's method, backtracking whenever a step decreases the objective."""
    best_point = start
    best_value = -math.inf
    step = np.zeros(len(start))
    for _ in range(max_calls):
        value, gradient, hessian = _estimate_derivatives(objective, best_point + step)
        if value >= best_value:
            best_point, best_value = best_point + step, value
            # Absolute eigenvalues give an ascent direction even where the objective is not concave.
            eigenvalues, eigenvectors = np.linalg.eigh(hessian)
            step = eigenvectors @ np.clip(
                eigenvectors.T @ gradient / (np.abs(eigenvalues) + 1e-9), -1, 1
            )
        else:
            step = step / 4
        if np.abs(step).max() < tolerance:
            return OptimisationResult(best_point, True)
    return OptimisationResult(best_point, False)


def beta_quadrature(a: float, b: float, n_nodes: int = 24) -> list[tuple[float, float]]:
    """Return positive Gaussian quadrature nodes and weights for expectations over Beta(a, b) (Golub and Welsch 1969)."""
    k = np.arange(1, n_nodes)
    odd = np.append(
        a / (a + b), (a + k) * (a + b + k - 1) / ((a + b + 2 * k - 1) * (a + b + 2 * k))
    )
    even = np.append(0.0, k * (b + k - 1) / ((a + b + 2 * k - 2) * (a + b + 2 * k - 1)))
    nodes, eigenvectors = np.linalg.eigh(
        np.diag(odd + even) + np.diag(np.sqrt(odd[:-1] * even[1:]), -1)
    )
    return list(
        zip(
            np.maximum(nodes, 1e-300).tolist(),
            (eigenvectors[0] ** 2).tolist(),
            strict=True,
        )
    )
