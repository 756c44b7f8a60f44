"""Top-N rows, latest rows and running totals that scale to groups of any size without a single-task bottleneck."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.joins import ROWS_PER_TASK, join_group_stats
from patronage.sources.folders import checkpoint_to_shared_storage


def top_n_rows(
    rows: DataFrame, order: Sequence[Column | str], n: int | None
) -> DataFrame:
    """Return the first ``n`` rows by ``order`` without a full sort, or all rows sorted if ``n`` is None."""
    ordered = rows.orderBy(*order)
    return ordered if n is None else ordered.limit(n)


def customer_tiebreak_order(customers: DataFrame) -> list[Column]:
    """Return the tie-breaking sort order for customers: ID with nulls last, then position in the export."""
    return [
        F.asc_nulls_last(name)
        for name in ("customer_id", "row_index")
        if name in customers.columns
    ]


def latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, with nulls sorting lowest.

    This uses an aggregation rather than a window function, so rows are combined map-side before the shuffle
    and streaming DataFrames are supported.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order))
    return rows.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def add_running_totals(
    rows: DataFrame,
    order: Sequence[Column | str],
    weights: Sequence[str],
    by: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add ``<weight>_before`` (sum over the group's preceding rows) and ``<weight>_total`` (sum over the group).

    A plain window processes each group in a single task, so it is used only if ``largest_group`` is known to be
    small. Otherwise the rows are range-partitioned into evenly sized slices that are summed independently, and
    only one subtotal per slice and group is combined. Range boundaries are sampled, so the slices are
    checkpointed: the subtotals and the rows must use the same boundaries, even after an executor is lost.
    """
    if largest_group is not None and largest_group <= ROWS_PER_TASK:
        return rows.withColumns(_window_sum_columns(by, order, weights))

    slice_keys = [*by, "slice"]
    sliced = checkpoint_to_shared_storage(
        rows.repartitionByRange(*by, *order).withColumn("slice", F.spark_partition_id())
    )
    subtotals = sliced.groupBy(*slice_keys).agg(
        *(F.sum(name).alias(name) for name in weights)
    )
    offsets = checkpoint_to_shared_storage(
        subtotals.withColumns(_window_sum_columns(by, ["slice"], weights)).drop(
            *weights
        )
    )

    # Partition by slice ID so each slice gets its own task; hash partitioning would put several in the same one.
    repartitioned = sliced.repartitionById(
        max(sliced.rdd.getNumPartitions(), 1), "slice"
    )
    window_sums = _window_sum_columns(slice_keys, order, weights)
    local_sums = {f"{name}_within": window_sums[f"{name}_before"] for name in weights}
    global_sums = {
        f"{name}_before": F.col(f"{name}_before") + F.col(f"{name}_within")
        for name in weights
    }
    return (
        join_group_stats(repartitioned.withColumns(local_sums), offsets, slice_keys)
        .withColumns(global_sums)
        .drop("slice", *local_sums)
    )


def _window_sum_columns(
    by: Sequence[str], order: Sequence[Column | str], weights: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*by).orderBy(*order)
    frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{name}_{suffix}": F.coalesce(F.sum(name).over(frame), F.lit(0))
        for name in weights
        for suffix, frame in frames.items()
    }
