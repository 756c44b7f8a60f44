"""Purchase activity over time: cohort retention, purchase intervals, peak hours and active customer counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.aggregates import sum_revenue
from patronage.operators.purchases import (
    aggregate_daily_totals,
    deduplicate_purchases,
    is_purchase,
    is_transaction,
    on_or_before,
    purchase_day,
)
from patronage.operators.score_feed import get_daily_segments
from patronage.rules import ACTIVITY_WINDOWS, WINDOW_EDGES
from patronage.sources.tables import create_literal_table

# 2**14 registers give a standard error of 0.8% in at most 16 KB per sketch.
_SKETCH_PRECISION = 14
_SKETCH_LEVELS = ("month_country", "month", "country", "all")


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by month of first purchase and months since then."""
    month = F.trunc(purchase_day(), "month").alias("month")
    deduplicated = deduplicate_purchases(
        purchases, is_purchase(), "customer_id", month, "amount"
    )
    monthly = deduplicated.groupBy("customer_id", "month").agg(
        sum_revenue("amount").alias("amount")
    )
    cohort_totals = (
        monthly.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("active_customers"),
            sum_revenue("amount").alias("revenue"),
        )
    )
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("month")
    )
    months_since = (
        12 * (F.year("month") - F.year("cohort_month"))
        + F.month("month")
        - F.month("cohort_month")
    )
    return cohort_totals.select(
        "cohort_month",
        months_since.alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def _get_purchase_days(purchases: DataFrame, until: date) -> DataFrame:
    """Return each customer's distinct purchase days, with the ``next_day`` on which they bought, if any."""
    days = (
        purchases.filter(is_purchase() & on_or_before(until))
        .select("customer_id", purchase_day())
        .distinct()
    )
    return days.withColumn(
        "next_day", F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    )


def find_overdue_customers(
    purchases: DataFrame,
    as_of: date,
    gap_multiplier: float = 3,
    min_purchase_days: int = 3,
) -> DataFrame:
    """Return regular buyers whose recency exceeds ``gap_multiplier`` times their median gap between purchase days."""
    gap = F.datediff("next_day", "day")
    gap_stats = (
        _get_purchase_days(purchases, as_of)
        .groupBy("customer_id")
        .agg(
            F.count("*").cast("int").alias("purchase_days"),
            F.median(gap).alias("median_gap"),
            F.max(gap).alias("longest_gap"),
            F.datediff(F.lit(as_of), F.max("day")).alias("recency"),
        )
    )
    is_regular = F.col("purchase_days") >= min_purchase_days
    return gap_stats.filter(
        is_regular & (F.col("recency") > gap_multiplier * F.col("median_gap"))
    )


def daily_activity_windows(
    purchases: DataFrame,
    first_day: date,
    last_day: date,
    edges: Sequence[int] = WINDOW_EDGES,
) -> DataFrame:
    """Count the customers in each activity window for every day of a period.

    Avoids exploding customers to one row per day. Each purchase day determines when its customer enters and exits
    each window, and a running sum of those events over the calendar gives the counts.
    """
    gap_counts = (
        _get_purchase_days(purchases, last_day).groupBy("day", "next_day").count()
    )
    starts = [0, *(edge + 1 for edge in edges)]
    intervals = [
        F.struct(
            F.lit(window).alias("activity_window"),
            F.date_add("day", start).alias("enters"),
            (
                F.least("next_day", F.date_add("day", end))
                if end
                else F.col("next_day")
            ).alias("leaves"),
        )
        for window, start, end in zip(
            ACTIVITY_WINDOWS, starts, [*starts[1:], None], strict=True
        )
    ]
    valid_intervals = gap_counts.select("count", F.inline(F.array(*intervals))).filter(
        "leaves IS NULL OR enters < leaves"
    )
    events = valid_intervals.unpivot(
        ["activity_window", "count"], ["enters", "leaves"], "event", "day"
    )
    changes = events.filter(F.col("day") <= F.lit(last_day)).select(
        F.greatest("day", F.lit(first_day)).alias("as_of"),
        "activity_window",
        F.expr("if(event = 'enters', count, -count)").alias("change"),
    )
    calendar = create_literal_table(
        purchases.sparkSession, zip(ACTIVITY_WINDOWS), "activity_window string"
    ).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))),
        "activity_window",
        F.lit(0),
    )
    daily_changes = (
        changes.union(calendar)
        .groupBy("as_of", "activity_window")
        .agg(F.sum("change").alias("change"))
    )
    running_total = F.sum("change").over(
        Window.partitionBy("activity_window").orderBy("as_of")
    )
    return daily_changes.select(
        "as_of", "activity_window", running_total.alias("customers")
    )


def peak_activity_hours(purchases: DataFrame, n: int = 3) -> DataFrame:
    """Return each country's top ``n`` hours of the week by distinct buyers. Monday is weekday 1."""
    hour_of_week = (F.weekday(purchase_day()) + 1).alias("weekday"), F.hour(
        "purchased_at"
    ).alias("hour_of_day")
    hourly_counts = (
        deduplicate_purchases(
            purchases, is_purchase(), "customer_id", "country", *hour_of_week
        )
        .groupBy("country", "weekday", "hour_of_day")
        .agg(
            F.count_distinct("customer_id").alias("buyers"),
            F.count("*").alias("n_purchases"),
        )
    )
    sort_keys = [F.desc("buyers"), F.desc("n_purchases"), "weekday", "hour_of_day"]
    position = (
        F.row_number()
        .over(Window.partitionBy("country").orderBy(*sort_keys))
        .alias("position")
    )
    ranked = hourly_counts.select(
        "country", position, "weekday", "hour_of_day", "buyers", "n_purchases"
    )
    return ranked.filter(F.col("position") <= n)


def revenue_by_segment_at_purchase(
    purchases: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate monthly transactions, buyers and revenue by the latest segment scored before the purchase day.

    Guests and customers not yet scored have a null segment. The as-of join is implemented by unioning scores with
    daily totals and forward-filling per customer, so a purchase never fans out to multiple scores.
    """
    daily_totals = aggregate_daily_totals(
        deduplicate_purchases(
            purchases, is_transaction(), "customer_id", purchase_day(), "amount"
        )
    )
    daily_segments = get_daily_segments(updates).select(
        "customer_id", F.col("scored_on").alias("day"), "customer_segment"
    )
    # Within a day the totals (null segment) sort first, so a score takes effect on the following day.
    customer_window = Window.partitionBy("customer_id").orderBy(
        "day", F.asc_nulls_first("customer_segment")
    )
    segment = F.last("customer_segment", ignorenulls=True).over(
        customer_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        daily_totals.unionByName(daily_segments, allowMissingColumns=True)
        .withColumn("customer_segment", segment)
        .filter(F.isnotnull("transactions"))
        .groupBy(F.trunc("day", "month").alias("month_start"), "customer_segment")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.count_distinct("customer_id").alias("buyers"),
            sum_revenue("amount").alias("revenue"),
        )
    )


def build_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Compute the exact ``n_purchases`` and a HyperLogLog ``sketch`` of the buyers per month and country."""
    month = F.trunc(purchase_day(), "month").alias("month_start")
    sketch = F.hll_sketch_agg("customer_id", _SKETCH_PRECISION)
    deduplicated = deduplicate_purchases(
        purchases, is_purchase(), "customer_id", "country", month
    )
    return deduplicated.groupBy("month_start", "country").agg(
        F.count("*").alias("n_purchases"), sketch.alias("sketch")
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Roll up purchases and estimated distinct buyers per month and country, per month, per country and overall.

    Accepts any subset of the rows from :func:`build_buyer_sketches`; a buyer is counted once in each total.
    """
    totals = sketches.cube("month_start", "country").agg(
        F.get(F.lit(list(_SKETCH_LEVELS)), F.grouping_id().cast("int")).alias("level"),
        F.sum("n_purchases").alias("n_purchases"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
    )
    return totals.select("level", "month_start", "country", "n_purchases", "buyers")
