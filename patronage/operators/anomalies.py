"""Rule-based anomaly detection on cleaned customers, and the related reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.exact import percentage
from patronage.functions.labels import assign_anomaly_flag, is_flagged, assign_severity
from patronage.operators.grouping import shares
from patronage.operators.joins import as_scalar_subqueries, join_group_stats
from patronage.operators.ordering import customer_tiebreak_order, top_n_rows
from patronage.rules import BATCH, DEFAULT_RULES, AnomalyRules, ProcessingProfile
from patronage.sources.folders import checkpoint_to_shared_storage

THRESHOLD_COLUMNS = ("freq_threshold", "low_spend_threshold")


def anomaly_thresholds(
    customers: DataFrame, limits: AnomalyRules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean, sample standard deviation and anomaly threshold for frequency and spend.

    Returns one row, or one per ``by`` group. The standard deviation and threshold are null when there are
    fewer than two values.
    """
    mean_freq = F.avg("frequency")
    sd_freq = F.stddev_samp("frequency")
    # Cap the mean at the max: floating-point error can push it above identical values, flagging all as low spend.
    mean_spend = F.least(F.avg("monetary"), F.max("monetary"))
    sd_spend = F.stddev_samp("monetary")
    return customers.groupBy(*by).agg(
        mean_freq.alias("mean_freq"),
        sd_freq.alias("sd_freq"),
        mean_spend.alias("mean_spend"),
        sd_spend.alias("sd_spend"),
        (mean_freq + limits.freq_sigmas * sd_freq).alias("freq_threshold"),
        (mean_spend - limits.spend_sigmas * sd_spend).alias("low_spend_threshold"),
    )


def anomaly_flag(
    customers: DataFrame,
    thresholds: DataFrame | None = None,
    limits: AnomalyRules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``anomaly_flag`` using a precomputed row of thresholds, or thresholds computed from ``customers``.

    The customer rows are not joined or shuffled. Without precomputed thresholds they are scanned twice.
    """
    if thresholds is None:
        thresholds = anomaly_thresholds(customers, limits)
    return customers.withColumn(
        "anomaly_flag",
        assign_anomaly_flag(
            *as_scalar_subqueries(thresholds, THRESHOLD_COLUMNS), limits
        ),
    )


def with_anomaly_severity(flagged: DataFrame) -> DataFrame:
    """Add ``severity``: high for churned customers, ok for normal ones and medium for the rest."""
    return flagged.withColumn("severity", assign_severity(F.col("anomaly_flag")))


def filter_flagged_customers(flagged: DataFrame) -> DataFrame:
    """Keep the customers that matched an anomaly rule."""
    return flagged.filter(is_flagged())


def anomaly_distribution(
    flagged: DataFrame, profile: ProcessingProfile = BATCH
) -> DataFrame:
    """Return the ``count`` and ``percentage`` of each flag present, sorted by count descending."""
    return shares(flagged, "anomaly_flag", "count", profile.rounder)


def flagged_percentage(
    flagged_count: Column, total: Column, profile: ProcessingProfile = BATCH
) -> Column:
    """Return the percentage of flagged customers, rounded half-even to the profile's decimal places."""
    return percentage(flagged_count, total, profile.rate_places, F.bround)


def anomaly_rate(flagged: DataFrame, profile: ProcessingProfile = BATCH) -> DataFrame:
    """Return one row with the ``flagged`` and ``total`` customer counts and the ``anomaly_rate``."""
    flagged_count = F.count_if(is_flagged())
    total = F.count("*")
    rate = flagged_percentage(flagged_count, total, profile)
    return flagged.agg(
        flagged_count.alias("flagged"), total.alias("total"), rate.alias("anomaly_rate")
    )


def _take_first_flagged(flagged: DataFrame, n: int | None) -> DataFrame:
    return top_n_rows(
        filter_flagged_customers(flagged),
        ["anomaly_flag", *customer_tiebreak_order(flagged)],
        n,
    )


def flagged_preview(flagged: DataFrame, n: int | None = 15) -> DataFrame:
    """Return the first ``n`` flagged customers, sorted alphabetically by flag."""
    columns = [
        "customer_id",
        "frequency",
        "recency",
        "monetary",
        "country",
        "anomaly_flag",
    ]
    return _take_first_flagged(flagged, n).select(columns)


def anomaly_report(flagged: DataFrame, n: int | None = 30) -> DataFrame:
    """Return the first ``n`` flagged customers for the dashboard cards, with severity and overall ``total_flagged``."""
    total_flagged = flagged.agg(F.count_if(is_flagged())).scalar()
    return with_anomaly_severity(_take_first_flagged(flagged, n)).select(
        "customer_id",
        "country",
        "anomaly_flag",
        "severity",
        F.col("frequency").try_cast("int"),
        F.col("recency").try_cast("int"),
        F.bround("monetary", 2).alias("monetary"),
        "customer_segment",
        total_flagged.alias("total_flagged"),
    )


def flag_anomalies_by_country(
    customers: DataFrame, limits: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Return customers flagged by either the per-country or the global thresholds, with both flags."""
    thresholds = anomaly_thresholds(customers, limits, by=["country"]).select(
        "country", *THRESHOLD_COLUMNS
    )
    flagged = anomaly_flag(customers, limits=limits).select(
        "row_index",
        "customer_id",
        "country",
        "frequency",
        "recency",
        "monetary",
        "anomaly_flag",
    )
    with_both_flags = join_group_stats(
        flagged, checkpoint_to_shared_storage(thresholds), ["country"]
    ).select(
        "row_index",
        "customer_id",
        "country",
        *THRESHOLD_COLUMNS,
        F.col("anomaly_flag").alias("global_flag"),
        assign_anomaly_flag(*map(F.col, THRESHOLD_COLUMNS), limits).alias(
            "country_flag"
        ),
    )
    return with_both_flags.filter(
        is_flagged("global_flag") | is_flagged("country_flag")
    )
