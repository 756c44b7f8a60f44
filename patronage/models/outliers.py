"""Anomaly scores for unusual combinations of recency, frequency and spend, which univariate rules miss."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.models.points import FeatureStats, log_features, compute_feature_stats
from patronage.operators.cleaning import drop_incomplete

# 99.9th percentile of chi-squared with three degrees of freedom: flags 0.1% of normally distributed points.
OUTLIER_THRESHOLD = 16.27

# A correlation matrix with an eigenvalue below this is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def squared_mahalanobis_distance(stats: FeatureStats) -> Column:
    """Return a row's squared Mahalanobis distance from the mean, or null if the covariance matrix is singular."""
    stddev = stats.deviation
    null_distance = F.lit(None).cast("double")
    if not stddev.all():
        return null_distance
    eigenvalues, eigenvectors = np.linalg.eigh(
        stats.covariance / np.outer(stddev, stddev)
    )
    if eigenvalues.min() < _SINGULARITY_TOLERANCE:
        return null_distance
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddev
    centred = [
        x - mean for x, mean in zip(log_features(), stats.mean.tolist(), strict=True)
    ]
    whitened = (
        sum(weight * x for weight, x in zip(axis, centred, strict=True))
        for axis in whitening.tolist()
    )
    return sum(component * component for component in whitened)


def multivariate_anomaly_scores(
    customers: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return the customers that have all three measures, with ``anomaly_score`` and ``is_outlier`` added."""
    complete = drop_incomplete(customers)
    scored = complete.withColumn(
        "anomaly_score", squared_mahalanobis_distance(compute_feature_stats(complete))
    )
    return scored.withColumn("is_outlier", F.col("anomaly_score") > threshold)
