"""Dashboard chart data, computed from a filtered view of customers enriched with the dashboard profile."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage import rules
from patronage.functions.exact import finalize_mean, percentage, aggregate_sum_state
from patronage.operators.grouping import (
    summarize_top_groups,
    count_by_label,
    order_by_count_desc,
)
from patronage.operators.ordering import top_n_rows

PREVIEW_COLUMNS = (
    "row_index",
    "customer_id",
    "frequency",
    "recency",
    "monetary",
    "customer_segment",
)


def preview_customers(
    view: DataFrame, n: int = 10, columns: Sequence[str] = PREVIEW_COLUMNS
) -> DataFrame:
    """Return the first ``n`` rows in source file order, regardless of storage layout."""
    return top_n_rows(view, ["row_index"], n).select(*columns)


def activity_distribution_ordered(view: DataFrame) -> DataFrame:
    """Count customers in each of the five activity windows, in order. Customers with a null window are excluded."""
    return count_by_label(view, "activity_window", rules.ACTIVITY_WINDOWS).drop(
        "all_counts"
    )


def top_countries(view: DataFrame, n: int | None = 10) -> DataFrame:
    """Return the top ``n`` countries by customer count."""
    return summarize_top_groups(view, "country", n=n)


def value_tier_share(view: DataFrame) -> DataFrame:
    """Return the customer count and ``percentage`` of all four value tiers, sorted by count descending."""
    total = F.aggregate(
        "all_counts", F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    share = percentage(F.col("customers"), total, 2, F.bround).alias("percentage")
    tiers = count_by_label(view, "value_tier", rules.VALUE_TIERS).select(
        "value_tier", "customers", share
    )
    return tiers.orderBy(order_by_count_desc("customers", "value_tier"))


def loyalty_funnel(view: DataFrame) -> DataFrame:
    """Return the non-empty loyalty stages in funnel order, each as a percentage of the first non-empty stage.

    The stages are disjoint groups of customers, so ``pct_of_first`` can exceed 100.
    """
    first_stage_count = F.get(F.array_remove("all_counts", F.lit(0).cast("bigint")), 0)
    stages = count_by_label(view, "loyalty_pattern", rules.LOYALTY_PATTERNS).filter(
        "customers > 0"
    )
    share = percentage(F.col("customers"), first_stage_count, 2, F.bround)
    return stages.withColumn("pct_of_first", share).drop("all_counts")


def rounded_percentage(numerator: Column, denominator: Column) -> Column:
    """Return an integer percentage for the dashboard, rounded half-even, or null if the denominator is 0."""
    return percentage(numerator, denominator, 0, F.bround).cast("int")


def loyalty_rates(view: DataFrame) -> DataFrame:
    """Return one row with the integer percentages of Loyal and Growing customers."""
    pattern = F.col("loyalty_pattern")
    total = F.count("*")
    return view.agg(
        rounded_percentage(F.count_if(pattern == "Loyal"), total).alias("loyal_rate"),
        rounded_percentage(F.count_if(pattern == "Growing"), total).alias(
            "growing_rate"
        ),
    )


def segment_avg_spend(view: DataFrame) -> DataFrame:
    """Return the mean spend per segment, in descending order."""
    segments = view.groupBy("customer_segment").agg(
        aggregate_sum_state(F.col("monetary")).alias("spend")
    )
    means = segments.select(
        "customer_segment",
        finalize_mean(F.col("spend"), 2, F.bround).alias("avg_spend"),
    )
    return means.orderBy(order_by_count_desc("avg_spend", "customer_segment"))


def sample_rows(view: DataFrame, n: int, seed: int) -> DataFrame:
    """Return a uniform sample of exactly ``n`` rows, or all rows if there are fewer.

    Taking the rows with the lowest seeded hash needs only one pass, and makes the sample deterministic
    for a given seed regardless of storage layout.
    """
    return top_n_rows(
        view, [F.xxhash64(F.lit(seed), "row_index", "customer_id"), "row_index"], n
    )


def sample_recency_monetary(view: DataFrame, n: int = 500, seed: int = 42) -> DataFrame:
    """Sample points for the recency vs. spend scatter plot."""
    columns = [
        "row_index",
        "recency",
        "monetary",
        "frequency",
        "customer_segment",
        "customer_id",
        "country",
    ]
    return sample_rows(view, n, seed).select(columns)


def sample_recency_frequency(view: DataFrame, n: int = 600, seed: int = 1) -> DataFrame:
    """Sample points for the recency vs. frequency scatter plot, including their anomaly flags."""
    columns = [
        "row_index",
        "recency",
        "frequency",
        "anomaly_flag",
        "customer_id",
        "monetary",
    ]
    return sample_rows(view, n, seed).select(columns)
