"""Per-customer recency, frequency and monetary (RFM) measures computed from raw transactions.

Redelivered rows are deduplicated on ``purchase_id``, which is evenly distributed. Later steps aggregate
map-side to one row per customer, or per customer and day or month. This limits skew: even an account with a
third of all transactions is reduced to at most one row per calendar day.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.aggregates import sum_revenue
from patronage.operators.copies import deduplicate_by_id
from patronage.operators.labelling import activity_window, value_tier


def is_transaction() -> Column:
    """Return whether a row has a timestamp and an amount. Guest orders and refunds are included."""
    return F.isnotnull("purchased_at") & F.isnotnull("amount")


def is_customer_transaction() -> Column:
    """Return whether a row is a purchase or refund by a known customer."""
    return is_transaction() & F.isnotnull("customer_id")


def is_refund() -> Column:
    """Return whether the amount is negative. A zero-amount order counts as a purchase."""
    return F.col("amount") < 0


def is_purchase() -> Column:
    """Return whether a row is a purchase by a known customer."""
    return is_customer_transaction() & ~is_refund()


def on_or_before(day: date) -> Column:
    """Return whether a row is dated on or before ``day``. Spark does not prune Parquet row groups on TIMESTAMP_NTZ."""
    return F.col("purchased_at") < F.lit((day + timedelta(days=1)).isoformat()).cast(
        "timestamp_ntz"
    )


def purchase_day() -> Column:
    """Return the transaction date, aliased as ``day``."""
    return F.col("purchased_at").cast("date").alias("day")


def deduplicate_purchases(
    purchases: DataFrame, condition: Column, *columns: Column | str
) -> DataFrame:
    """Filter by ``condition``, select ``purchase_id`` and ``columns``, and deduplicate. Supports streaming."""
    return deduplicate_by_id(
        purchases.filter(condition).select("purchase_id", *columns), "purchase_id"
    )


def aggregate_daily_totals(transactions: DataFrame) -> DataFrame:
    """Return the number of ``transactions`` and total ``amount`` per customer and day."""
    totals = F.count("*").alias("transactions"), sum_revenue("amount").alias("amount")
    return transactions.groupBy("customer_id", "day").agg(*totals)


def aggregate_daily_purchases(purchases: DataFrame) -> DataFrame:
    """Return daily purchase totals per customer, excluding refunds."""
    return aggregate_daily_totals(
        deduplicate_purchases(
            purchases, is_purchase(), "customer_id", purchase_day(), "amount"
        )
    )


def _activity_aggregates() -> list[Column]:
    not_refund = ~is_refund()
    return [
        F.count_if(not_refund).alias("frequency"),
        F.max(F.when(not_refund, F.col("purchased_at"))).cast("date").alias("last_day"),
        sum_revenue("amount").alias("monetary"),
    ]


def _get_transactions_as_of(
    purchases: DataFrame, as_of: date, *extra_columns: str
) -> DataFrame:
    condition = is_customer_transaction() & on_or_before(as_of)
    return deduplicate_purchases(
        purchases, condition, "customer_id", "purchased_at", "amount", *extra_columns
    )


def _filter_buyers_with_recency(activity: DataFrame, as_of: Column) -> DataFrame:
    return activity.filter("frequency > 0").withColumn(
        "recency", F.datediff(as_of, "last_day")
    )


def _report_measure_columns() -> list[Column | str]:
    return [F.col("frequency").cast("int"), "recency", F.col("monetary").cast("double")]


def compute_exact_rfm(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute RFM for customers with a purchase on or before ``as_of``. Spend is a decimal, net of refunds."""
    activity = (
        _get_transactions_as_of(purchases, as_of)
        .groupBy("customer_id")
        .agg(*_activity_aggregates())
    )
    return _filter_buyers_with_recency(activity, F.lit(as_of)).drop("last_day")


def rfm_from_purchases(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute RFM cast to the report column types, along with each buyer's latest shipping country."""
    is_shipment = ~is_refund() & F.isnotnull("country")
    country = F.max_by(
        "country", F.when(is_shipment, F.struct("purchased_at", "purchase_id"))
    ).alias("country")
    activity = (
        _get_transactions_as_of(purchases, as_of, "country")
        .groupBy("customer_id")
        .agg(*_activity_aggregates(), country)
    )
    return _filter_buyers_with_recency(activity, F.lit(as_of)).select(
        "customer_id", *_report_measure_columns(), "country"
    )


def compute_rfm_with_daily_counts(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute each buyer's RFM with decimal spend, latest shipping country and daily purchase counts (``days``)."""
    delivery = F.when(
        ~is_refund() & F.isnotnull("country"),
        F.struct("purchased_at", "purchase_id", "country"),
    )
    transactions = _get_transactions_as_of(purchases, as_of, "country")
    daily = transactions.groupBy("customer_id", purchase_day()).agg(
        *_activity_aggregates(), F.max(delivery).alias("delivery")
    )
    activity = daily.groupBy("customer_id").agg(
        F.sum("frequency").alias("frequency"),
        F.max("last_day").alias("last_day"),
        sum_revenue("monetary").alias("monetary"),
        F.max("delivery")["country"].alias("country"),
        F.collect_list(F.struct("day", "frequency")).alias("days"),
    )
    return _filter_buyers_with_recency(activity, F.lit(as_of)).drop("last_day")


def compute_month_end_rfm(
    purchases: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Compute a snapshot of each buyer's RFM, activity window and value tier at each month end.

    The purchases are scanned once for all snapshots: monthly totals are accumulated per customer, and each
    running total is forward-filled until the customer's next active month.
    """
    month = F.greatest(F.last_day(purchase_day()), F.lit(min(month_ends))).alias(
        "month"
    )
    monthly = (
        _get_transactions_as_of(purchases, max(month_ends))
        .groupBy("customer_id", month)
        .agg(*_activity_aggregates())
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    running_totals = monthly.withColumns(
        {
            "frequency": F.sum("frequency").over(customer_window),
            "last_day": F.max("last_day").over(customer_window),
            "monetary": F.sum("monetary").over(customer_window),
            "next_month": F.lead("month").over(customer_window),
        }
    )
    snapshots = running_totals.withColumn(
        "as_of", F.explode(F.lit(list(month_ends)))
    ).filter("as_of >= month AND (next_month IS NULL OR as_of < next_month)")
    measures = _filter_buyers_with_recency(snapshots, F.col("as_of")).select(
        "as_of", "customer_id", *_report_measure_columns()
    )
    return value_tier(activity_window(measures))
