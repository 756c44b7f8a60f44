"""Common report aggregations: percentage shares, counts over a fixed list of labels, and group summaries."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.exact import finalize_mean, percentage, aggregate_sum_state
from patronage.operators.ordering import top_n_rows
from patronage.rules import Rounder


class _MeanSpec(NamedTuple):
    measure: str
    places: int


_MEAN_SPECS = {
    "avg_spend": _MeanSpec("monetary", 2),
    "avg_freq": _MeanSpec("frequency", 1),
    "avg_recency": _MeanSpec("recency", 1),
}


def order_by_count_desc(count_column: str, key: str) -> list[Column]:
    """Return the report sort order: count descending, then key ascending with nulls last."""
    return [F.desc(count_column), F.asc_nulls_last(key)]


def shares(df: DataFrame, key: str, count_column: str, rounder: Rounder) -> DataFrame:
    """Return the row count and ``percentage`` of all rows for each key, sorted by count descending."""
    counts = df.groupBy(key).agg(F.count("*").alias(count_column))
    # The total reuses the shuffle output of the counts, so the input is scanned only once.
    total = counts.agg(F.sum(count_column)).scalar()
    share = percentage(F.col(count_column), total, 2, rounder)
    return counts.withColumn("percentage", share).orderBy(
        order_by_count_desc(count_column, key)
    )


def count_by_label(df: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """Return one row per label with its 1-based ``position`` and ``customers`` count, including zero counts.

    Every row also has ``all_counts``, the array of counts in label order, for reports that compare labels.
    """
    label = F.col(key)
    counts = df.agg(
        F.array(*(F.count_if(label == value) for value in labels)).alias("all_counts")
    )
    position = F.col("offset") + 1
    return counts.select(
        "all_counts", F.posexplode("all_counts").alias("offset", "customers")
    ).select(
        position.alias("position"),
        F.element_at(F.lit(list(labels)), position).alias(key),
        "customers",
        "all_counts",
    )


def summarize_top_groups(
    customers: DataFrame, key: str, means: Sequence[str] = (), n: int | None = None
) -> DataFrame:
    """Return the ``n`` largest groups with their ``customers`` count and any of avg_spend, avg_freq and avg_recency."""
    sum_states = (
        aggregate_sum_state(F.col(_MEAN_SPECS[name].measure).cast("double")).alias(name)
        for name in means
    )
    groups = customers.groupBy(key).agg(F.count("*").alias("customers"), *sum_states)
    rounded_means = {
        name: finalize_mean(F.col(name), _MEAN_SPECS[name].places) for name in means
    }
    return top_n_rows(groups, order_by_count_desc("customers", key), n).withColumns(
        rounded_means
    )
