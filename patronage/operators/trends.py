"""Purchase trend analysis: revenue bridge, repurchase survival curves and daily activity anomalies."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.aggregates import REVENUE_TYPE, sum_revenue
from patronage.functions.labels import first_match, assign_spend_tier
from patronage.operators.purchases import (
    aggregate_daily_purchases,
    deduplicate_purchases,
    is_purchase,
    on_or_before,
    purchase_day,
)
from patronage.rules import TIER_EDGES


def revenue_bridge(purchases: DataFrame) -> DataFrame:
    """Break down monthly revenue change by customer movement: new, returned, grew, shrank, steady or lapsed."""
    month = F.col("month_start")
    spend = F.col("spend")
    purchase_month = F.trunc(purchase_day(), "month").alias("month_start")
    deduplicated = deduplicate_purchases(
        purchases, is_purchase(), "customer_id", purchase_month, "amount"
    )
    monthly_spend = deduplicated.groupBy("customer_id", month).agg(
        sum_revenue("amount").alias("spend")
    )
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    prev_month = F.lag(month).over(customer_window)
    next_month = F.lead(month).over(customer_window)
    prev_spend = F.when(
        prev_month == F.add_months(month, -1), F.lag(spend).over(customer_window)
    )
    cases = [
        (F.isnull(prev_month), "new"),
        (F.isnull(prev_spend), "returned"),
        (spend > prev_spend, "grew"),
    ]
    classified = monthly_spend.select(
        month,
        spend,
        prev_spend.alias("before"),
        first_match([*cases, (spend < prev_spend, "shrank")], "steady").alias(
            "movement"
        ),
        (~next_month.eqNullSafe(F.add_months(month, 1))).alias("lapses"),
    )

    def build_movement(*values: Column) -> Column:
        names = "month_start", "movement", "previous_revenue", "revenue"
        return F.struct(
            *(value.alias(name) for value, name in zip(values, names, strict=True))
        )

    lapse = F.when(
        F.col("lapses"),
        build_movement(F.add_months(month, 1), F.lit("lapsed"), spend, F.lit(None)),
    )
    movements = classified.select(
        F.inline(
            F.array(
                build_movement(month, F.col("movement"), F.col("before"), spend), lapse
            )
        )
    )
    revenue_sums = (
        sum_revenue(name).alias(name) for name in ("previous_revenue", "revenue")
    )
    totals = movements.groupBy(month, "movement").agg(
        F.count("*").alias("customers"), *revenue_sums
    )
    # The unpartitioned window is safe: its input has at most six rows per calendar month.
    last_month = F.max(F.when(F.col("movement") != "lapsed", month)).over(
        Window.partitionBy()
    )
    in_range = (
        totals.withColumn("covered", month <= last_month)
        .filter("covered")
        .drop("covered")
    )
    return in_range.withColumn(
        "revenue_change", F.expr("revenue - previous_revenue").cast(REVENUE_TYPE)
    )


def repurchase_survival(purchases: DataFrame, as_of: date) -> DataFrame:
    """Estimate the Kaplan-Meier probability of no repurchase (``still_silent``) after ``days``, per spend tier.

    Each purchase day starts an interval, assigned to the tier of the customer's cumulative spend. Intervals still
    open on ``as_of`` are right-censored: they count as at risk for their observed duration.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    next_day = F.lead("day").over(customer_window)
    intervals = aggregate_daily_purchases(purchases.filter(on_or_before(as_of))).select(
        assign_spend_tier(F.sum("amount").over(customer_window), TIER_EDGES).alias(
            "value_tier"
        ),
        F.datediff(F.coalesce(next_day, F.lit(as_of)), "day").alias("days"),
        next_day.alias("next_day"),
    )
    counts = F.count("*").alias("ending"), F.count("next_day").alias("returned")
    tier_window = Window.partitionBy("value_tier")
    at_risk = F.sum("ending").over(tier_window.orderBy(F.desc("days"))).alias("spells")
    risk_table = (
        intervals.groupBy("value_tier", "days")
        .agg(*counts)
        .select("value_tier", "days", at_risk, "returned")
    )
    survival = F.product(1 - F.col("returned") / F.col("spells")).over(
        tier_window.orderBy("days")
    )
    return risk_table.filter("returned > 0").withColumn("still_silent", survival)


def unusual_activity_days(
    purchases: DataFrame, window_days: int = 28, sigmas: int = 2
) -> DataFrame:
    """Return days when a country's buyer count is more than ``sigmas`` standard deviations from its rolling mean.

    The baseline is the preceding ``window_days``. Days without buyers are zero-filled, from the country's first
    purchase to the last purchase in any country.
    """
    valid_purchases = purchases.filter(is_purchase()).select(
        "country", purchase_day(), "customer_id"
    )
    daily_counts = valid_purchases.groupBy("country", "day").agg(
        F.count_distinct("customer_id").alias("buyers")
    )
    next_day = F.lead("day").over(Window.partitionBy("country").orderBy("day"))
    gap_end = F.coalesce(
        F.date_sub("next_day", 1), valid_purchases.agg(F.max("day")).scalar()
    )
    gaps = daily_counts.withColumn("next_day", next_day).withColumn(
        "quiet_until", gap_end
    )
    series = gaps.withColumn(
        "purchase_day", F.explode(F.sequence("day", "quiet_until"))
    ).selectExpr(
        "country", "purchase_day", "if(purchase_day = day, buyers, 0) AS buyers"
    )
    trailing_window = (
        Window.partitionBy("country")
        .orderBy("purchase_day")
        .rowsBetween(-window_days, -1)
    )
    # Square and cross-multiply the z-score comparison so that it uses exact integer arithmetic.
    buyers = F.col("buyers").cast("decimal(12,0)")
    total = F.sum(buyers).over(trailing_window)
    sum_squares = F.sum(buyers * buyers).over(trailing_window)
    scaled_diff = window_days * buyers - total
    scaled_var = window_days * sum_squares - total * total
    is_outlier = (F.count("*").over(trailing_window) == window_days) & (
        (window_days - 1) * scaled_diff * scaled_diff
        > sigmas**2 * window_days * scaled_var
    )
    flagged = series.withColumns(
        {
            "usual_buyers": total.cast("double") / window_days,
            "deviation": F.sqrt(
                scaled_var.cast("double") / (window_days * (window_days - 1))
            ),
            "direction": F.when(
                is_outlier, F.when(scaled_diff > 0, "spike").otherwise("drop")
            ),
        }
    )
    return flagged.dropna(subset="direction")
