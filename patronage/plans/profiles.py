"""Unified customer profiles built from the export, the score feed and web shop purchases."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.anomalies import anomaly_flag, anomaly_thresholds
from patronage.operators.cleaning import (
    cast_measures,
    filter_valid_segment,
    has_segment,
)
from patronage.operators.labelling import loyalty_pattern, value_tier
from patronage.operators.ordering import latest_rows
from patronage.operators.purchases import compute_rfm_with_daily_counts
from patronage.operators.score_feed import SCORE_ORDER
from patronage.rules import (
    CHURNED,
    DEFAULT_RULES,
    GOING_INACTIVE,
    MEASURES,
    AnomalyRules,
)
from patronage.sources.folders import scratch_folder, publish_parquet, write_table

_SCORE_COLUMNS = ("customer_segment", "frequency", "recency", "monetary", "scored_on")
_PROFILE_LABEL_COLUMNS = ("value_tier", "loyalty_pattern", "anomaly_flag")


def build_profiles(
    export: DataFrame,
    updates: DataFrame,
    purchases: DataFrame,
    export_day: date,
    as_of: date,
    table_path: str,
    rules: AnomalyRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the table with each customer's latest score joined to their web shop metrics, and return it.

    ``flag_outdated`` marks customers flagged as churned or going inactive who have purchased since being scored.
    """
    with scratch_folder(export.sparkSession, "scores") as scratch_dir:
        scores = write_table(
            _get_latest_scores(export, updates, export_day), scratch_dir
        )
        thresholds = anomaly_thresholds(filter_valid_segment(scores), rules)
        labelled = anomaly_flag(loyalty_pattern(value_tier(scores)), thresholds, rules)
        shop_renames = {name: f"shop_{name}" for name in (*MEASURES, "country")}
        joined = labelled.join(
            compute_rfm_with_daily_counts(purchases, as_of).withColumnsRenamed(
                shop_renames
            ),
            "customer_id",
            "full",
        )

        days_after_score = F.filter("days", lambda day: day["day"] > F.col("scored_on"))
        purchases_since_score = F.zeroifnull(
            F.aggregate(
                days_after_score,
                F.lit(0).cast("bigint"),
                lambda acc, day: acc + day["frequency"],
            )
        )
        profiles = joined.select(
            "customer_id",
            F.coalesce("country", "shop_country").alias("country"),
            *_SCORE_COLUMNS,
            *(
                F.when(has_segment(), F.col(name)).alias(name)
                for name in _PROFILE_LABEL_COLUMNS
            ),
            *("shop_frequency", "shop_recency", F.col("shop_monetary").cast("double")),
            F.when(F.isnotnull("scored_on"), purchases_since_score).alias(
                "purchases_since_score"
            ),
        )
        is_outdated = (F.col("purchases_since_score") > 0) & F.col("anomaly_flag").isin(
            CHURNED, GOING_INACTIVE
        )
        return publish_parquet(
            profiles.withColumn("flag_outdated", F.coalesce(is_outdated, F.lit(False))),
            table_path,
        )


def _get_latest_scores(
    export: DataFrame, updates: DataFrame, export_day: date
) -> DataFrame:
    records = cast_measures(
        export.unionByName(updates, allowMissingColumns=True)
    ).dropna(subset="customer_id")
    scores = records.select(
        "customer_id", "country", *_SCORE_COLUMNS, "update_id", "row_index"
    )
    latest = latest_rows(scores, ["customer_id"], [*SCORE_ORDER, "row_index"]).drop(
        "update_id", "row_index"
    )
    return latest.withColumn("scored_on", F.coalesce("scored_on", F.lit(export_day)))
