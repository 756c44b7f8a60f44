"""K-means customer clustering using only the three customer metrics as features.

The model is a DataFrame with one row per ``cluster``, holding its ``centre`` in standardised coordinates and the
``mean`` and ``deviation`` used to standardise the features.
"""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.models.points import compute_feature_stats, standardised_features
from patronage.operators.cleaning import drop_incomplete
from patronage.sources.folders import checkpoint_to_shared_storage
from patronage.sources.tables import create_literal_table

CELLS_PER_DEVIATION = 16

_MODEL_SCHEMA = (
    "cluster int, centre array<double>, mean array<double>, deviation array<double>"
)


def fit_clusters(
    customers: DataFrame,
    k: int = 10,
    seed: int = 1,
    cells_per_deviation: int = CELLS_PER_DEVIATION,
) -> DataFrame:
    """Fit up to ``k`` cluster centres on the customers that have all three metrics.

    Points are first binned into a fine grid, and k-means runs on the cell centroids, weighted by customer count.
    The customer data is therefore scanned only twice, regardless of the number of iterations.
    """
    complete_df = drop_incomplete(customers)
    stats = compute_feature_stats(complete_df)
    scaling_params = stats.mean.tolist(), stats.deviation.tolist()
    features = standardised_features(*scaling_params)
    cells_df = complete_df.groupBy(
        *(F.ceil(x * cells_per_deviation) for x in features)
    ).agg(
        array_to_vector(F.array(*map(F.avg, features))).alias("features"),
        F.count("*").alias("customers"),
    )
    cells_df = checkpoint_to_shared_storage(cells_df.select("features", "customers"))
    # The default block solver fails when there are fewer distinct points than centres.
    kmeans = KMeans(
        k=k, weightCol="customers", solver="row", maxIter=100, tol=0.005, seed=seed
    )
    centres = (
        []
        if cells_df.isEmpty()
        else sorted(centre.tolist() for centre in kmeans.fit(cells_df).clusterCenters())
    )
    rows = [
        (cluster_id, centre, *scaling_params)
        for cluster_id, centre in enumerate(centres)
    ]
    return create_literal_table(customers.sparkSession, rows, _MODEL_SCHEMA)


def assign_clusters(customers: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each customer to the nearest ``cluster``, dropping customers that are missing any of the three metrics."""
    complete_df = drop_incomplete(customers)
    clusters = sorted(model.collect())
    if not clusters:
        return complete_df.withColumn("cluster", F.lit(None).cast("int"))
    features = standardised_features(clusters[0].mean, clusters[0].deviation)
    scaled_cols = {f"scaled_{i}": x for i, x in enumerate(features)}

    def squared_distance(centre: Sequence[float]) -> Column:
        deltas = (
            f"({name} - {coordinate!r}D)"
            for name, coordinate in zip(scaled_cols, centre, strict=True)
        )
        return F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas))

    distances = F.array(*(squared_distance(cluster.centre) for cluster in clusters))
    nearest_cluster = (F.array_position(distances, F.array_min(distances)) - 1).cast(
        "int"
    )
    return (
        complete_df.withColumns(scaled_cols)
        .withColumn("cluster", nearest_cluster)
        .drop(*scaled_cols)
    )
