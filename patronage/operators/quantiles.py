"""Exact quantiles for groups of any size, computed in two passes without sorting the input rows.

Spark's ``percentile`` holds all of a group's distinct values in one task. Instead, the first pass builds a
histogram of narrow value buckets to locate the bucket containing each target position. The second pass
ranks only the values in those buckets.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.exact import interpolate
from patronage.functions.scales import signed_log
from patronage.operators.joins import join_group_stats
from patronage.operators.ordering import add_running_totals
from patronage.sources.folders import checkpoint_to_shared_storage

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Each bucket is 0.4% wide. The logarithm of a double never exceeds 710, which bounds the buckets per group.
_BUCKETS_PER_LOG_UNIT = 256
_MAX_BUCKETS = 2 * 710 * _BUCKETS_PER_LOG_UNIT


def get_values_at_positions(
    df: DataFrame, value_col: str, by: Sequence[str], positions: Sequence[Column]
) -> DataFrame:
    """Return each group's non-null count ``n_total`` and an array ``found`` of the values at the given positions.

    Positions are zero-based in ascending value order, and are expressions over the ``n_total`` column.
    """
    bucket_keys = [*by, "band"]
    bucket = F.floor(signed_log(value_col) * _BUCKETS_PER_LOG_UNIT).alias("band")
    bucketed = df.filter(F.isnotnull(value_col)).select(*by, bucket, value_col)

    bucket_counts = bucketed.groupBy(bucket_keys).agg(F.count("*").alias("n"))
    buckets = add_running_totals(
        bucket_counts, ["band"], ["n"], by, largest_group=_MAX_BUCKETS
    )
    bucket_start = F.col("n_before")
    bucket_end = bucket_start + F.col("n") - 1
    target_buckets = checkpoint_to_shared_storage(
        buckets.filter(
            reduce(
                or_,
                (position.between(bucket_start, bucket_end) for position in positions),
            )
        )
    )

    candidates = join_group_stats(bucketed, target_buckets, bucket_keys)
    value_counts = candidates.groupBy(
        *bucket_keys, "n_before", "n_total", value_col
    ).count()
    max_bucket_size = target_buckets.agg(F.max("n")).first()[0] or 0
    ranked = add_running_totals(
        value_counts, [value_col], ["count"], bucket_keys, largest_group=max_bucket_size
    )
    first_position = bucket_start + F.col("count_before")
    target_values = F.array(
        *(
            F.max(F.when(first_position <= position, F.col(value_col)))
            for position in positions
        )
    )
    return ranked.groupBy(*by, "n_total").agg(target_values.alias("found"))


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute the named quantiles of a double column per group, interpolating at position ``p * (n - 1)``."""
    positions = {
        name: F.expr(f"CAST({p} AS decimal(5,4)) * (n_total - 1)")
        for name, p in quantiles.items()
    }
    bounding_positions = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    bounding_values = F.col("found")
    quantile_columns = (
        interpolate(
            bounding_values[2 * i], bounding_values[2 * i + 1], position % 1
        ).alias(name)
        for i, (name, position) in enumerate(positions.items())
    )
    return get_values_at_positions(df, value_col, by, bounding_positions).select(
        *by, *quantile_columns
    )
