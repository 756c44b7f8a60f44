"""Running totals of the purchase stream: per customer, and per day and country."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patronage.functions.aggregates import REVENUE_TYPE, sum_revenue
from patronage.operators.labelling import value_tier
from patronage.operators.purchases import (
    deduplicate_purchases,
    is_customer_transaction,
    is_refund,
    is_transaction,
    purchase_day,
)
from patronage.sources.incremental import merge_by_latest_batch
from patronage.sources.tables import SCHEMAS
from patronage.streaming.days import collect_days_where, day_range_filter
from patronage.streaming.job import StreamJob, cached


class LiveCustomers(StreamJob):
    """Maintains each customer's purchase count, net spend, first and last purchase time and value tier."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"""
            customer_id bigint, frequency bigint, monetary {REVENUE_TYPE}, first_purchase_at timestamp_ntz,
            last_purchase_at timestamp_ntz, value_tier string
        """
        self.customers = self.table(
            "customers", schema, merge_by_latest_batch("customer_id")
        )

    def prepare(self, purchases: DataFrame) -> DataFrame:
        purchase_time = F.when(~is_refund(), F.col("purchased_at"))
        transactions = deduplicate_purchases(
            purchases,
            is_customer_transaction(),
            "customer_id",
            "purchased_at",
            "amount",
        )
        totals = transactions.groupBy("customer_id").agg(
            F.count(purchase_time).alias("frequency"),
            sum_revenue("amount").alias("monetary"),
            F.min(purchase_time).alias("first_purchase_at"),
            F.max(purchase_time).alias("last_purchase_at"),
        )
        return value_tier(totals)

    def apply(self, batch: DataFrame, label: str) -> None:
        self.land(self.customers, batch, label)

    def result(self) -> DataFrame:
        return self.customers.read()


class DailyActivity(StreamJob):
    """Maintains transactions, exact distinct buyers and revenue per day and country, and stores late rows separately.

    Lateness is derived from the row's own timestamps rather than a watermark, so it is independent of batch
    boundaries. A buyer is counted only in the first batch that contains them for a given day and country,
    which makes all four metrics additive across batches.
    """

    def __init__(self, spark: SparkSession, folder: str, late_after_hours: int = 168):
        super().__init__(spark, folder)
        self.late_after_hours = late_after_hours
        schema = f"""
            purchase_day date, country string, transactions bigint, buyers bigint, revenue {REVENUE_TYPE},
            late_rows bigint
        """
        self.days = self.table("days", schema, _aggregate_daily_activity)
        self.sightings = self.table(
            "sightings",
            "purchase_day date, country string, customer_id bigint",
            sorted_by="purchase_day",
        )
        self.late_purchases = self.table("late_purchases", SCHEMAS["purchases"])

    def prepare(self, purchases: DataFrame) -> DataFrame:
        transactions = deduplicate_purchases(
            purchases, is_transaction(), *purchases.drop("purchase_id").columns
        )
        is_late = F.expr(
            f"received_at > purchased_at + INTERVAL {self.late_after_hours} HOURS"
        )
        return transactions.withColumns(
            {"purchase_day": purchase_day(), "late": is_late}
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        is_late = F.col("late")
        observation = Observation()
        is_on_time_buyer = ~is_late & F.isnotnull("customer_id")
        with cached(batch) as batch_df:
            observed_df = batch_df.observe(
                observation,
                collect_days_where(is_on_time_buyer, "purchase_day").alias("days"),
            )
            self.land(self.late_purchases, observed_df.filter(is_late), label)
            new_buyers = self.sightings.add(
                self._unseen(
                    batch_df.filter(is_on_time_buyer), observation.get["days"]
                ),
                label,
            )
            buyer_increments = new_buyers.select(
                "purchase_day", "country", F.lit(1).alias("buyers")
            )
            sales_increments = batch_df.select(
                "purchase_day",
                "country",
                F.when(~is_late, 1).otherwise(0).alias("transactions"),
                F.lit(0).alias("buyers"),
                F.when(~is_late, F.col("amount")).alias("revenue"),
                F.when(is_late, 1).otherwise(0).alias("late_rows"),
            )
            self.days.add(
                _aggregate_daily_activity(
                    buyer_increments.unionByName(
                        sales_increments, allowMissingColumns=True
                    )
                ),
                label,
            )

    def _unseen(self, df: DataFrame, days: list[int]) -> DataFrame:
        """Return the buyers per day and country not seen in earlier batches. Reads stored rows only for ``days``."""
        batch_keys = _encode_null_keys(df).distinct()
        stored_keys = _encode_null_keys(
            self.sightings.read(where=day_range_filter("purchase_day", days))
        )
        new_keys = batch_keys.join(stored_keys, batch_keys.columns, "left_anti")
        return new_keys.withColumn(
            "country", F.when(F.col("has_country"), F.col("country"))
        )

    def result(self) -> DataFrame:
        return self.days.read()


def _encode_null_keys(buyers: DataFrame) -> DataFrame:
    """Encode null countries as non-null join keys.

    A plain equi-join reuses the shuffle from ``distinct``, whereas a null-safe join would need another one.
    """
    country = F.coalesce("country", F.lit("")).alias("country")
    return buyers.select(
        "purchase_day",
        "customer_id",
        country,
        F.isnotnull("country").alias("has_country"),
    )


def _aggregate_daily_activity(increments: DataFrame) -> DataFrame:
    counts = (
        F.sum(name).alias(name) for name in ("transactions", "buyers", "late_rows")
    )
    return increments.groupBy("purchase_day", "country").agg(
        *counts, sum_revenue("revenue").alias("revenue")
    )
