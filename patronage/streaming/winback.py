"""Streaming interval join of at-risk scores with subsequent purchases."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patronage.functions.labels import is_at_risk
from patronage.operators.copies import deduplicate_by_id
from patronage.operators.joins import salted_join
from patronage.operators.purchases import deduplicate_purchases, is_purchase
from patronage.streaming.days import collect_days_where, day_range_filter
from patronage.streaming.job import StreamJob


class WinbackMatches(StreamJob):
    """Matches each at-risk score with the same customer's purchases in the ``days`` after it was sent.

    Spark's stream-stream join would hold all of a customer's rows in one state partition indefinitely. Instead,
    both streams are persisted, and each batch is matched to stored rows in its time range by a salted batch join.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 30):
        super().__init__(spark, folder)
        self.days = days
        self.span = f"INTERVAL {days} DAYS"
        schema = """
            update_id bigint, purchase_id bigint, customer_id bigint, moment timestamp_ntz, amount decimal(12,2),
            day date
        """
        self.events = self.table("events", schema, sorted_by="day")
        schema = """
            update_id bigint, purchase_id bigint, customer_id bigint, sent_at timestamp_ntz,
            purchased_at timestamp_ntz, amount decimal(12,2)
        """
        self.matches = self.table("matches", schema)

    def prepare(self, updates: DataFrame, purchases: DataFrame) -> DataFrame:
        at_risk_scores = updates.filter(F.isnotnull("customer_id") & is_at_risk())
        at_risk_scores = at_risk_scores.select(
            "update_id", "customer_id", F.col("sent_at").alias("moment")
        )
        purchase_events = deduplicate_purchases(
            purchases,
            is_purchase(),
            "customer_id",
            F.col("purchased_at").alias("moment"),
            "amount",
        )
        return deduplicate_by_id(at_risk_scores, "update_id").unionByName(
            purchase_events, allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        is_score_event = F.isnotnull("update_id")
        is_purchase_event = F.isnotnull("purchase_id")
        observation = Observation()
        observed_df = batch.withColumn("day", F.col("moment").cast("date")).observe(
            observation,
            F.count_if(is_score_event).alias("warnings"),
            F.count_if(is_purchase_event).alias("purchases"),
            collect_days_where(is_score_event, "day").alias("warning_days"),
            collect_days_where(is_purchase_event, "day").alias("purchase_days"),
        )
        new_events = self.land(self.events, observed_df, label).withColumn(
            "is_new", F.lit(True)
        )
        metrics = observation.get

        def union_with_stored_events(
            type_filter: Column, day_filter: Column
        ) -> DataFrame:
            stored_events = self.events.read(where=day_filter, before=label).withColumn(
                "is_new", F.lit(False)
            )
            return new_events.union(stored_events).filter(type_filter)

        at_risk_scores = union_with_stored_events(
            is_score_event,
            day_range_filter("day", metrics["purchase_days"], before=self.days),
        )
        purchases = union_with_stored_events(
            is_purchase_event,
            day_range_filter("day", metrics["warning_days"], after=self.days),
        )
        # Either side can be replicated, so pick the cheaper one. A score counts twice as it joins two time buckets.
        if 2 * metrics["warnings"] < metrics["purchases"]:
            at_risk_scores = _add_is_new_join_key(at_risk_scores)
        else:
            purchases = _add_is_new_join_key(purchases)
        self.matches.add(self._pairs(at_risk_scores, purchases), label)

    def result(self) -> DataFrame:
        return self.matches.read()

    def _pairs(self, at_risk_scores: DataFrame, purchases: DataFrame) -> DataFrame:
        """Range-join scores to purchases. Time buckets are one ``span`` wide, so a score joins only its own and the next."""
        time_bucket = F.expr(
            f"(moment - TIMESTAMP_NTZ '0001-01-01 00:00:00') div {self.span}"
        )
        join_keys = ["customer_id", "is_new", "stretch"]
        candidate_buckets = F.explode(F.array(time_bucket, time_bucket + 1))
        at_risk_scores = at_risk_scores.withColumn("stretch", candidate_buckets)
        purchases = purchases.withColumn("stretch", time_bucket)
        candidate_pairs = salted_join(
            at_risk_scores.select(
                *join_keys, "update_id", F.col("moment").alias("sent_at")
            ),
            purchases.select(
                *join_keys,
                "purchase_id",
                F.col("moment").alias("purchased_at"),
                "amount",
            ),
            join_keys,
        )
        return candidate_pairs.filter(
            f"purchased_at >= sent_at AND purchased_at < sent_at + {self.span}"
        )


def _add_is_new_join_key(df: DataFrame) -> DataFrame:
    """Explode ``is_new`` into the values that each row must match on the other side of the join.

    New rows join both new and stored rows, while stored rows join only new ones. Each pair is therefore
    emitted exactly once, in the batch that contains the later-arriving of its two rows.
    """
    join_values = F.when(F.col("is_new"), F.lit([True, False])).otherwise(F.lit([True]))
    return df.withColumn("is_new", F.explode(join_values))
