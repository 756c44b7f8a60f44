"""Customer feature vectors built from the three measures, log-scaled to compress their long tails."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.scales import signed_log
from patronage.rules import MEASURES


def log_features() -> list[Column]:
    """Return the feature columns: the signed logarithm of each measure."""
    return [signed_log(measure) for measure in MEASURES]


@dataclass(frozen=True)
class FeatureStats:
    """The mean and sample covariance of the features. A constant feature has a variance of exactly 0."""

    mean: np.ndarray
    covariance: np.ndarray

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))


def compute_feature_stats(customers: DataFrame) -> FeatureStats:
    """Compute the feature means and covariance in a single pass. Customers must have all three measures."""
    features = log_features()
    pairs = list(combinations_with_replacement(range(len(features)), 2))
    means, has_variance, covariances = customers.agg(
        F.array(*map(F.avg, features)),
        F.array(*(F.min(x) < F.max(x) for x in features)),
        F.array(*(F.covar_samp(features[i], features[j]) for i, j in pairs)),
    ).first()
    covariance = np.zeros((len(features), len(features)))
    for (i, j), value in zip(pairs, covariances, strict=True):
        if has_variance[i] and has_variance[j]:
            covariance[i, j] = covariance[j, i] = value
    return FeatureStats(np.array([mean or 0.0 for mean in means]), covariance)


def standardised_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    """Return the z-score of each log feature. A constant feature maps to 0."""
    return [
        (x - mean) / std if std else F.lit(0.0)
        for x, mean, std in zip(log_features(), means, stddevs, strict=True)
    ]
