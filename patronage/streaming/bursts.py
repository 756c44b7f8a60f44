"""Detect bursts of rapid purchases by sessionizing each customer's purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.aggregates import REVENUE_TYPE, sum_revenue
from patronage.operators.purchases import deduplicate_purchases, is_purchase
from patronage.streaming.job import StreamJob

_RUN_SCHEMA = f"""
    customer_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, n_purchases bigint, spend {REVENUE_TYPE}
"""


class PurchaseBursts(StreamJob):
    """Tracks sessions (``runs``) of at least ``min_purchases`` purchases with no gap longer than ``gap``.

    Spark's session windows require a watermark, which would drop late-arriving purchases. Sessions are
    stored as intervals instead, and each batch extends or merges the ones it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=30),
        min_purchases: int = 3,
    ):
        super().__init__(spark, folder)
        self.gap = f"INTERVAL {int(gap.total_seconds())} SECONDS"
        self.min_purchases = min_purchases
        # Pre-aggregated purchases per batch, all sessions of any size, and the sessions that qualify as bursts.
        self.fragments = self.table("fragments", _RUN_SCHEMA)
        self.runs = self.table(
            "runs",
            f"{_RUN_SCHEMA}, started_on date, ended_on date",
            _drop_superseded_runs,
            "ended_on",
        )
        self.bursts = self.table("bursts", _RUN_SCHEMA, _drop_superseded_runs)

    def prepare(self, purchases_df: DataFrame) -> DataFrame:
        return deduplicate_purchases(
            purchases_df, is_purchase(), "customer_id", "purchased_at", "amount"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        fragments_df = self.land(self.fragments, self._fragments(batch_df), label)
        date_range_df = fragments_df.selectExpr(
            f"date(min(started_at) - {self.gap})", f"date(max(ended_at) + {self.gap})"
        )
        first_day, last_day = map(F.lit, date_range_df.first())
        overlaps = (F.col("ended_on") >= first_day) & (F.col("started_on") <= last_day)
        date_columns = {
            "started_on": F.col("started_at").cast("date"),
            "ended_on": F.col("ended_at").cast("date"),
        }
        candidate_runs_df = self.runs.read(
            keys=fragments_df.select("customer_id"), where=overlaps
        ).drop(*date_columns)
        updated_runs_df = self.runs.add(
            self._grown_runs(candidate_runs_df, fragments_df).withColumns(date_columns),
            label,
        )
        self.bursts.add(
            updated_runs_df.filter(F.col("n_purchases") >= self.min_purchases), label
        )

    def result(self) -> DataFrame:
        return self.bursts.read()

    def _fragments(self, purchases_df: DataFrame) -> DataFrame:
        """Pre-aggregate each customer's purchases into time buckets of length ``gap``.

        Purchases in one bucket always share a session. This reduces even the busiest customer to a few dozen rows a day.
        """
        time_bucket = F.expr(
            f"(purchased_at - TIMESTAMP_NTZ '0001-01-01 00:00:00') div {self.gap}"
        ).alias("stretch")
        fragments_df = purchases_df.groupBy("customer_id", time_bucket).agg(
            F.min("purchased_at").alias("started_at"),
            F.max("purchased_at").alias("ended_at"),
            F.count("*").alias("n_purchases"),
            sum_revenue("amount").alias("spend"),
        )
        return fragments_df.drop("stretch")

    def _grown_runs(self, stored_df: DataFrame, fragments_df: DataFrame) -> DataFrame:
        """Merge stored sessions with new fragments and return only the new or updated sessions."""
        intervals_df = stored_df.withColumn("is_new", F.lit(False)).union(
            fragments_df.withColumn("is_new", F.lit(True))
        )
        window = Window.partitionBy("customer_id").orderBy("started_at")
        prev_max_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_run_start = F.col("started_at") > prev_max_end + F.expr(self.gap)
        numbered_df = intervals_df.withColumn("opens_run", is_run_start).withColumn(
            "run", F.count_if("opens_run").over(window)
        )
        runs_df = numbered_df.groupBy("customer_id", "run").agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_purchases").alias("n_purchases"),
            sum_revenue("spend").alias("spend"),
            F.bool_or("is_new").alias("is_new"),
        )
        return runs_df.filter("is_new")


def _drop_superseded_runs(runs: DataFrame) -> DataFrame:
    """Drop sessions contained in another. Sessions only grow, so an outdated one lies within its replacement."""
    window = Window.partitionBy("customer_id").orderBy(
        "started_at", F.desc("n_purchases")
    )
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return runs.withColumn("reached", prev_max_end).filter(
        "reached IS NULL OR started_at > reached"
    )
