"""Customer targeting: spend concentration, win-back candidates and purchase outcomes by anomaly flag.

Unlike the reports, these operators deduplicate by customer id, keeping each customer's last row.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.aggregates import sum_revenue
from patronage.functions.exact import EXACT_LIMIT, EXACT_TYPE
from patronage.functions.labels import first_match, is_at_risk
from patronage.operators.ordering import latest_rows, add_running_totals
from patronage.operators.purchases import (
    deduplicate_purchases,
    is_purchase,
    on_or_before,
    purchase_day,
)

# A customer qualifies for a class if higher-ranked customers account for less than this percentage of total spend.
_ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}


def get_last_row_per_customer(customers: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the last export row for each non-null customer id."""
    valid_customers = customers.filter(F.isnotnull("customer_id")).select(
        "customer_id", "row_index", *columns
    )
    return latest_rows(valid_customers, ["customer_id"], ["row_index"]).drop(
        "row_index"
    )


def _order_by_spend_desc() -> list[Column]:
    return [F.desc("monetary"), F.asc("customer_id")]


def spend_concentration(customers: DataFrame) -> DataFrame:
    """Rank paying customers by spend, adding the cumulative share of spend and an ABC class."""
    paying_customers = get_last_row_per_customer(customers, "monetary").filter(
        "monetary > 0"
    )
    weighted = paying_customers.withColumns(
        {"n": F.lit(1), "exact": F.col("monetary").try_cast(EXACT_TYPE)}
    )
    ranked = add_running_totals(
        weighted, _order_by_spend_desc(), ["n", "exact", "monetary"]
    )

    def assign_spend_class(spend_col: str) -> Column:
        scaled_spend_before = F.col(f"{spend_col}_before") * 100
        total = F.col(f"{spend_col}_total")
        return first_match(
            (
                (scaled_spend_before < total * threshold, name)
                for name, threshold in _ABC_CLASS_THRESHOLDS.items()
            ),
            "C",
        )

    rank = F.col("n_before") + 1
    cumulative_share = F.expr("least((monetary_before + monetary) / monetary_total, 1)")
    fits_decimal_type = (F.col("monetary_total") < EXACT_LIMIT) & (
        F.col("exact_total") > 0
    )
    return ranked.select(
        "customer_id",
        "monetary",
        rank.alias("spend_rank"),
        F.when(rank < F.col("n_total"), cumulative_share)
        .otherwise(1.0)
        .alias("cumulative_share"),
        F.when(fits_decimal_type, assign_spend_class("exact"))
        .otherwise(assign_spend_class("monetary"))
        .alias("spend_class"),
    )


def winback_shortlist(customers: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` at-risk customers by spend in each country.

    For n up to 1000, Spark keeps only each task's top n rows per country before the shuffle, so a dominant
    country does not cause shuffle skew.
    """
    latest_records = get_last_row_per_customer(
        customers, "country", "monetary", "recency", "customer_segment"
    )
    position = (
        F.row_number()
        .over(Window.partitionBy("country").orderBy(_order_by_spend_desc()))
        .alias("position")
    )
    ranked = latest_records.filter(is_at_risk() & (F.col("monetary") > 0)).select(
        "customer_id", "country", position, "monetary", "recency", "customer_segment"
    )
    return ranked.filter(F.col("position") <= n)


def flag_outcomes(
    flagged_customers: DataFrame, purchases: DataFrame, export_day: date
) -> DataFrame:
    """Summarize post-export purchases by anomaly flag: returning customers, their spend and mean days to return."""
    later_purchases = deduplicate_purchases(
        purchases,
        is_purchase() & ~on_or_before(export_day),
        "customer_id",
        purchase_day(),
        "amount",
    )
    returning_customers = later_purchases.groupBy("customer_id").agg(
        sum_revenue("amount").alias("amount"),
        F.datediff(F.min("day"), F.lit(export_day)).alias("days"),
    )
    customer_count = F.count("*")
    returning_count = F.count("days")
    return (
        get_last_row_per_customer(flagged_customers, "anomaly_flag")
        .join(returning_customers, "customer_id", "left")
        .groupBy("anomaly_flag")
        .agg(
            customer_count.alias("customers"),
            returning_count.alias("returned"),
            (returning_count / customer_count).alias("return_rate"),
            sum_revenue("amount").alias("later_spend"),
            F.avg("days").alias("avg_days_to_return"),
        )
    )
