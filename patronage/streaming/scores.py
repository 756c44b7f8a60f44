"""Streaming jobs over the score update feed: anomaly alerts and the segment distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.exact import (
    SUM_STATE_TYPE,
    finalize_mean,
    merge_sum_states,
    negate_sum_state,
    percentage,
    aggregate_sum_state,
)
from patronage.functions.labels import assign_anomaly_flag
from patronage.operators.anomalies import (
    with_anomaly_severity,
    anomaly_thresholds,
    filter_flagged_customers,
)
from patronage.operators.cleaning import clean_customers
from patronage.operators.copies import deduplicate_by_id
from patronage.operators.ordering import latest_rows
from patronage.operators.score_feed import SCORE_ORDER, filter_valid_scores
from patronage.rules import DEFAULT_RULES, AnomalyRules
from patronage.sources.folders import exists, publish_parquet
from patronage.sources.incremental import merge_by_latest_batch
from patronage.streaming.job import StreamJob


class ScoreAlerts(StreamJob):
    """Emits one alert for each score update that matches an anomaly rule, regardless of how late it arrives."""

    def __init__(
        self, spark: SparkSession, folder: str, limits: AnomalyRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self.limits = limits
        self.thresholds_path = f"{folder}/thresholds"
        self.alerts = self.table(
            "alerts",
            "update_id bigint, customer_id bigint, scored_on date, anomaly_flag string, severity string",
        )

    def fix_thresholds(self, customers: DataFrame) -> None:
        """Persist the customer export's anomaly thresholds. They are never overwritten, so restarts reuse them."""
        if not exists(self.spark, self.thresholds_path):
            publish_parquet(
                anomaly_thresholds(clean_customers(customers), self.limits),
                self.thresholds_path,
            )

    def prepare(self, updates: DataFrame) -> DataFrame:
        thresholds = self.spark.read.parquet(self.thresholds_path).first()
        flag = assign_anomaly_flag(
            F.lit(thresholds.freq_threshold),
            F.lit(thresholds.low_spend_threshold),
            self.limits,
        )
        flagged_df = filter_flagged_customers(
            clean_customers(updates).withColumn("anomaly_flag", flag)
        )
        # Duplicates get the same flag, so the deduplication state only needs the IDs of flagged updates.
        alerts = flagged_df.select(
            "update_id", "customer_id", "scored_on", "anomaly_flag"
        )
        return with_anomaly_severity(deduplicate_by_id(alerts, "update_id"))

    def apply(self, batch: DataFrame, label: str) -> None:
        self.land(self.alerts, batch, label)

    def result(self) -> DataFrame:
        return self.alerts.read()


class LiveSegments(StreamJob):
    """Publishes each segment's size, share and mean spend after every batch, using each customer's latest score.

    The aggregates are updated incrementally: for each customer in a batch, the previous score is retracted
    and the current one is added.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.customers = self.table(
            "customers",
            "customer_id bigint, customer_segment string, monetary double",
            merge_by_latest_batch("customer_id"),
            sorted_by="customer_id",
        )
        self.distribution = self.table(
            "distribution",
            f"customer_segment string, customer_count bigint, percentage double, avg_spend double, spend {SUM_STATE_TYPE}",
        )

    def prepare(self, updates: DataFrame) -> DataFrame:
        scores = filter_valid_scores(updates).select(
            "customer_id", *SCORE_ORDER, "customer_segment", "monetary"
        )
        return latest_rows(scores, ["customer_id"], SCORE_ORDER)

    def apply(self, batch: DataFrame, label: str) -> None:
        upserted_df = self.land(self.customers, batch, label)
        previous_totals = self.distribution.read(before=label).select(
            "customer_segment", "customer_count", "spend"
        )
        if previous_totals.filter(F.isnull("spend.exact")).isEmpty():
            superseded_totals = _aggregate_by_segment(
                self.customers.read(
                    keys=upserted_df.select("customer_id"), before=label
                )
            )
            retractions = superseded_totals.select(
                "customer_segment",
                -F.col("customer_count"),
                negate_sum_state(F.col("spend")),
            )
            partial_aggregates = previous_totals.union(retractions).union(
                _aggregate_by_segment(upserted_df)
            )
        else:
            # A sum that overflowed the decimal type has lost precision that retraction cannot restore, so recompute.
            partial_aggregates = _aggregate_by_segment(self.customers.read())
        self.distribution.replace(
            _compute_segment_distribution(partial_aggregates), label
        )

    def result(self) -> DataFrame:
        return self.distribution.read().drop("spend")


def _aggregate_by_segment(customers: DataFrame) -> DataFrame:
    agg_exprs = F.count("*").alias("customer_count"), aggregate_sum_state(
        F.col("monetary")
    ).alias("spend")
    return customers.groupBy("customer_segment").agg(*agg_exprs)


def _compute_segment_distribution(partial_aggregates: DataFrame) -> DataFrame:
    customer_count = F.col("customer_count")
    spend = F.col("spend")
    agg_exprs = F.sum(customer_count).alias("customer_count"), merge_sum_states(
        spend
    ).alias("spend")
    segments = (
        partial_aggregates.groupBy("customer_segment")
        .agg(*agg_exprs)
        .filter(customer_count > 0)
    )
    total_customers = partial_aggregates.agg(F.sum(customer_count)).scalar()
    return segments.withColumns(
        {
            "percentage": percentage(customer_count, total_customers),
            "avg_spend": finalize_mean(spend),
        }
    )
