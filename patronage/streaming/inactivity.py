"""Streaming alerts for inactive customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.aggregates import REVENUE_TYPE, sum_revenue
from patronage.operators.purchases import (
    aggregate_daily_totals,
    deduplicate_purchases,
    is_purchase,
    purchase_day,
)
from patronage.rules import CHURNED, DEFAULT_RULES, GOING_INACTIVE, AnomalyRules
from patronage.sources.incremental import merge_by_latest_batch
from patronage.sources.tables import create_literal_table
from patronage.streaming.job import StreamJob

_ALERT_COLUMNS = ("customer_id", "alert_day", "anomaly_flag", "frequency", "spend")


class InactivityAlerts(StreamJob):
    """Raises an alert on the day a customer's inactivity exceeds the churn or high-value inactivity threshold.

    The job's event-time clock is the latest purchase date across all customers. Each batch re-evaluates the
    customers who purchased in it and those with a scheduled (``foreseen``) alert that has just become due.
    Changes are published to ``notices``: new alerts, and alerts ``withdrawn`` because a late-arriving purchase
    invalidated or changed them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limits: AnomalyRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self.limits = limits
        totals_schema = (
            f"customer_id bigint, day date, transactions bigint, amount {REVENUE_TYPE}"
        )
        alert_schema = f"customer_id bigint, alert_day date, anomaly_flag string, frequency bigint, spend {REVENUE_TYPE}"
        self.clock = self.table("clock", "day date")
        self.days = self.table(
            "days", totals_schema, _aggregate_daily_totals, sorted_by="customer_id"
        )
        self.foreseen = self.table(
            "foreseen", alert_schema, DataFrame.distinct, sorted_by="alert_day"
        )
        self.notices = self.table(
            "notices",
            f"{alert_schema}, withdrawn boolean",
            merge_by_latest_batch(*_ALERT_COLUMNS),
            sorted_by="customer_id",
        )

    def prepare(self, purchases_df: DataFrame) -> DataFrame:
        return deduplicate_purchases(
            purchases_df, is_purchase(), "customer_id", purchase_day(), "amount"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_totals_df = self.land(self.days, aggregate_daily_totals(batch_df), label)
        batch_max_day, prev_day = (
            new_totals_df.agg(F.max("day"))
            .select("*", self.clock.read(before=label).scalar())
            .first()
        )
        if batch_max_day is None:
            return
        current_day = max(batch_max_day, prev_day or batch_max_day)

        is_newly_due = (F.col("alert_day") > F.lit(prev_day)) & (
            F.col("alert_day") <= F.lit(current_day)
        )
        newly_due_df = self.foreseen.read(where=is_newly_due, before=label)
        affected_ids_df = (
            new_totals_df.select("customer_id")
            .union(newly_due_df.select("customer_id"))
            .distinct()
        )
        expected_df = self.foreseen.add(
            compute_expected_alerts(self.days.read(keys=affected_ids_df), self.limits),
            label,
        )
        due_df = expected_df.filter(F.col("alert_day") <= F.lit(current_day))
        self.notices.add(
            _diff_alerts(
                _get_active_alerts(self.notices.read(keys=affected_ids_df)), due_df
            ),
            label,
        )
        self.clock.replace(
            create_literal_table(self.spark, [(current_day,)], "day date"), label
        )

    def result(self) -> DataFrame:
        return _get_active_alerts(self.notices.read())


def compute_expected_alerts(
    daily_totals_df: DataFrame, limits: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Compute all past and future alerts from customers' daily totals, assuming no further purchases."""
    window = Window.partitionBy("customer_id").orderBy("day")
    purchase_gaps_df = daily_totals_df.select(
        "customer_id",
        "day",
        F.sum("transactions").over(window).alias("frequency"),
        F.sum("amount").over(window).cast(REVENUE_TYPE).alias("spend"),
        F.lead("day").over(window).alias("next_day"),
    )
    rules = [
        (
            GOING_INACTIVE,
            limits.inactive_days,
            F.col("spend") > limits.high_value_spend,
        ),
        (CHURNED, limits.churn_days, F.col("frequency") <= limits.churn_frequency),
    ]
    candidates = (
        F.struct(
            F.when(condition, F.date_add("day", max_days + 1)).alias("alert_day"),
            F.lit(flag).alias("anomaly_flag"),
        )
        for flag, max_days, condition in rules
    )
    alerts_df = purchase_gaps_df.select("*", F.inline(F.array(*candidates))).dropna(
        subset="alert_day"
    )
    return alerts_df.filter("next_day IS NULL OR alert_day < next_day").select(
        *_ALERT_COLUMNS
    )


def _diff_alerts(active_df: DataFrame, due_df: DataFrame) -> DataFrame:
    """Return the symmetric difference: alerts that are only active are withdrawn, and those only due are raised."""
    combined_df = active_df.withColumn("withdrawn", F.lit(True)).union(
        due_df.withColumn("withdrawn", F.lit(False))
    )
    counts_df = combined_df.groupBy(*_ALERT_COLUMNS).agg(
        F.count("*").alias("sides"), F.max("withdrawn").alias("withdrawn")
    )
    return counts_df.filter("sides = 1")


def _get_active_alerts(notices_df: DataFrame) -> DataFrame:
    return notices_df.filter("NOT withdrawn").drop("withdrawn")


def _aggregate_daily_totals(totals: DataFrame) -> DataFrame:
    sums = F.sum("transactions").alias("transactions"), sum_revenue("amount").alias(
        "amount"
    )
    return totals.groupBy("customer_id", "day").agg(*sums)
