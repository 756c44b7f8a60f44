"""Approximate nearest neighbour search over recency, frequency and spend.

Customers are sorted along several shifted Z-order curves and compared within a sliding window on each. Nearby points
that one curve separates tend to be adjacent on another. Range partitioning splits even identical points evenly, so the
work per customer does not depend on data skew. See Liao, Lopez and Leutenegger, "High Dimensional Similarity
Search with Space Filling Curves" (2001).
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.models.points import compute_feature_stats, standardised_features
from patronage.sources.folders import checkpoint_to_shared_storage

_AXES = ("x", "y", "z")
_BITS_PER_AXIS = 21
# The curves cover this many standard deviations either side of the mean. Points beyond are clamped to the edge cells.
_COORDINATE_RANGE = 32
_MIN_ROWS_PER_RANGE = 50_000


def find_nearest_neighbours(
    customers: DataFrame, k: int = 5, n_curves: int = 3, window: int = 32
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per customer, ranked by ``position`` from the nearest.

    Customers must have unique ids and all three measures. ``distance`` is the exact Euclidean distance between
    standardised signed-log features. On each curve a customer is compared with the ``window`` customers on either
    side; increasing ``n_curves`` or ``window`` improves recall.
    """
    customers = checkpoint_to_shared_storage(customers)
    stats = compute_feature_stats(customers)
    features = standardised_features(stats.mean.tolist(), stats.deviation.tolist())
    points = customers.select(
        "customer_id",
        *(value.alias(axis) for axis, value in zip(_AXES, features, strict=True)),
    )
    max_partitions = int(
        customers.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = min(max(customers.count() // _MIN_ROWS_PER_RANGE, 1), max_partitions)
    per_curve = (
        _find_neighbours_on_curve(
            points, _z_order(i / n_curves), n_partitions, k, max(window, k)
        )
        for i in range(n_curves)
    )

    candidates = F.flatten(F.collect_list(F.arrays_zip("distance", "neighbour_id")))
    nearest = F.slice(F.sort_array(F.array_distinct(candidates)), 1, k).alias("nearest")
    ranked = (
        reduce(DataFrame.union, per_curve)
        .groupBy("customer_id")
        .agg(nearest)
        .select("*", F.posexplode("nearest"))
    )
    return ranked.selectExpr(
        "customer_id", "pos + 1 AS position", "col.neighbour_id", "col.distance"
    )


def _z_order(shift: float) -> Column:
    """Interleave the bits of a point's three cell indices. ``shift`` is a fraction of the coordinate range."""
    scaled_template = "(least(greatest({} / {}, -0.5), 0.5) + 0.5 + {!r}D)"
    cells = [
        f"floor({scaled_template.format(axis, 2 * _COORDINATE_RANGE, shift)} * {1 << _BITS_PER_AXIS - 1})"
        for axis in _AXES
    ]
    # Parsing the binary digits as octal inserts two zeros between adjacent bits.
    return F.expr(
        " + ".join(
            f"{1 << n} * bigint(conv(bin({cell}), 8, 10))"
            for n, cell in enumerate(cells)
        )
    )


def _find_neighbours_on_curve(
    points: DataFrame, z_index: Column, n_partitions: int, k: int, window: int
) -> DataFrame:
    """Return arrays of each customer's nearest neighbours within the window on one curve.

    Batches overlap, so a customer may appear in two rows.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap = []
        window_offsets = np.r_[-window:0, 1 : window + 1]
        for batch in batches:
            batch = pa.concat_batches([*overlap, batch])
            overlap = [batch[-window:]]
            ids = batch["customer_id"].to_numpy()
            candidate_idx = np.arange(len(ids))[:, None] + window_offsets
            coordinates = (batch[axis].to_numpy() for axis in _AXES)
            sq_distances = sum(
                (values.take(candidate_idx, mode="clip") - values[:, None]) ** 2
                for values in coordinates
            )
            sq_distances[(candidate_idx < 0) | (candidate_idx >= len(ids))] = np.inf
            if n_neighbours := min(k, len(ids) - 1):
                top_k = np.argpartition(sq_distances, n_neighbours - 1, axis=1)[
                    :, :n_neighbours
                ]
                arrays = (
                    np.sqrt(np.take_along_axis(sq_distances, top_k, 1)),
                    ids[np.take_along_axis(candidate_idx, top_k, 1)],
                )
                list_offsets = np.arange(len(ids) + 1, dtype=np.int32) * n_neighbours
                columns = [
                    ids,
                    *(
                        pa.ListArray.from_arrays(list_offsets, values.ravel())
                        for values in arrays
                    ),
                ]
                yield pa.record_batch(
                    columns, ["customer_id", "distance", "neighbour_id"]
                )

    sort_keys = "place", *_AXES, "customer_id"
    sorted_points = (
        points.withColumn("place", z_index)
        .repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return sorted_points.mapInArrow(
        search_partition,
        "customer_id bigint, distance array<double>, neighbour_id array<bigint>",
    )
