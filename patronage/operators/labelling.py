"""Activity window, value tier and loyalty pattern labels for cleaned customers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage import rules
from patronage.functions.labels import (
    assign_bin_label,
    assign_loyalty_pattern,
    assign_spend_tier,
    assign_activity_window,
)
from patronage.operators.anomalies import anomaly_flag
from patronage.operators.cleaning import clean_customers
from patronage.rules import BATCH, DEFAULT_RULES, AnomalyRules, ProcessingProfile


def activity_window(
    customers: DataFrame, edges: Sequence[float] = rules.WINDOW_EDGES
) -> DataFrame:
    """Add the batch report's ``activity_window``, which is never null."""
    return customers.withColumn(
        "activity_window", assign_activity_window(F.col("recency"), edges)
    )


def activity_window_bounded(
    customers: DataFrame, edges: Sequence[float] = rules.BOUNDED_WINDOW_EDGES
) -> DataFrame:
    """Add the dashboard's ``activity_window``, which is null when recency is outside the bin range."""
    window = assign_bin_label(F.col("recency"), edges, rules.ACTIVITY_WINDOWS)
    return customers.withColumn("activity_window", window)


def value_tier(
    customers: DataFrame, edges: Sequence[float] = rules.TIER_EDGES
) -> DataFrame:
    """Add the batch report's ``value_tier``. Spend exactly on a bin edge falls in the higher tier."""
    return customers.withColumn(
        "value_tier", assign_spend_tier(F.col("monetary"), edges)
    )


def value_tier_bounded(
    customers: DataFrame, edges: Sequence[float] = rules.BOUNDED_TIER_EDGES
) -> DataFrame:
    """Add the dashboard's ``value_tier``. Spend on a bin edge falls in the lower tier; out-of-range spend gets null."""
    return customers.withColumn(
        "value_tier", assign_bin_label(F.col("monetary"), edges, rules.VALUE_TIERS)
    )


def loyalty_pattern(
    customers: DataFrame, patterns: Mapping[str, Sequence[str]] = rules.LOYALTY_SEGMENTS
) -> DataFrame:
    """Add ``loyalty_pattern``. Unmapped segments default to Lost."""
    return customers.withColumn(
        "loyalty_pattern", assign_loyalty_pattern(F.col("customer_segment"), patterns)
    )


def label_customers(
    customers: DataFrame, profile: ProcessingProfile = BATCH
) -> DataFrame:
    """Add the three row-level labels. They are stateless, so this also supports streaming DataFrames."""
    if profile.bounded_labels:
        return loyalty_pattern(value_tier_bounded(activity_window_bounded(customers)))
    return loyalty_pattern(value_tier(activity_window(customers)))


def enrich_customers(
    records: DataFrame,
    profile: ProcessingProfile = BATCH,
    limits: AnomalyRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean raw records and add the three labels and the anomaly flag.

    Filter the result, not the input: the anomaly thresholds are computed from all input rows.
    """
    return anomaly_flag(
        label_customers(clean_customers(records, profile), profile), limits=limits
    )
