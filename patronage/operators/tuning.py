"""Anomaly rule tuning: threshold sensitivity analysis and IQR outlier detection that is robust to long tails."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.aggregates import sum_or_zero
from patronage.functions.exact import interpolate
from patronage.functions.labels import first_match
from patronage.operators.anomalies import anomaly_thresholds
from patronage.operators.joins import as_scalar_subqueries, join_group_stats
from patronage.operators.quantiles import exact_quantiles
from patronage.rules import DEFAULT_RULES, MEASURES, AnomalyRules
from patronage.sources.folders import checkpoint_to_shared_storage
from patronage.sources.tables import create_literal_table

_OUTCOMES = ("churned", "suspicious", "going_inactive", "zero_spend", "normal")


def threshold_sensitivity(
    customers: DataFrame,
    churn_days: Sequence[int] = (180, 240, 300, 365),
    freq_sigmas: Sequence[int] = (1, 2, 3),
    spend_sigma_pct: Sequence[int] = (0, 25, 50, 100),
    rules: AnomalyRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the customers each rule would flag for every combination of the three parameters.

    A higher parameter value is always stricter, so it is enough to know the highest value of each that a
    customer satisfies. Customers are pre-aggregated by those maxima into at most a few hundred groups, and
    only the group counts are exploded across the parameter grid.
    """
    frequency, recency, spend = map(F.col, MEASURES)
    stat_columns = ("mean_freq", "sd_freq", "mean_spend", "sd_spend")
    mean_freq, sd_freq, mean_spend, sd_spend = as_scalar_subqueries(
        anomaly_thresholds(customers), stat_columns
    )
    is_infrequent = frequency <= rules.churn_frequency
    conditions = {
        "churn_days": {days: (recency > days) & is_infrequent for days in churn_days},
        "freq_sigmas": {
            sigmas: frequency > mean_freq + sigmas * sd_freq for sigmas in freq_sigmas
        },
        "spend_sigma_pct": {
            pct: spend < mean_spend - pct / 100 * sd_spend for pct in spend_sigma_pct
        },
    }
    max_satisfied = [
        first_match(
            (predicates[value], value) for value in sorted(predicates, reverse=True)
        ).alias(f"max_{name}")
        for name, predicates in conditions.items()
    ]
    is_going_inactive = (recency > rules.inactive_days) & (
        spend > rules.high_value_spend
    )
    fallback_outcome = first_match(
        [(is_going_inactive, "going_inactive"), (spend == 0, "zero_spend")], "normal"
    )
    counts = customers.select(*max_satisfied, fallback_outcome.alias("otherwise"))
    counts = counts.groupBy(counts.columns).count()

    # Add a zero-count row so that every combination appears even when the input is empty.
    zero_count_row = create_literal_table(
        customers.sparkSession, [(0,)], "count bigint"
    )
    grid = counts.unionByName(zero_count_row, allowMissingColumns=True)
    for name, predicates in conditions.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(predicates))))
    is_churned, is_frequent, is_low_spend = (
        F.col(name) <= F.col(f"max_{name}") for name in conditions
    )
    outcome = first_match(
        [(is_churned, "churned"), (is_frequent & is_low_spend, "suspicious")],
        F.col("otherwise"),
    )
    outcome_counts = (
        sum_or_zero(F.when(outcome == name, F.col("count"))).alias(name)
        for name in _OUTCOMES
    )
    return grid.groupBy(*conditions).agg(*outcome_counts)


def segment_spend_outliers(
    customers: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return customers whose spend is more than ``iqr_multiplier`` IQRs outside their segment's quartiles."""
    customer_spend = customers.select(
        "row_index", "customer_id", "customer_segment", "monetary"
    )
    quartiles = exact_quantiles(
        customer_spend, "monetary", ["customer_segment"], {"q1": 0.25, "q3": 0.75}
    )
    q1, q3 = F.col("q1"), F.col("q3")
    fences = quartiles.select(
        "customer_segment",
        interpolate(q1, q3, F.lit(-iqr_multiplier)).alias("lower_fence"),
        interpolate(q3, q1, F.lit(-iqr_multiplier)).alias("upper_fence"),
    )
    spend = F.col("monetary")
    side = first_match(
        [(spend < F.col("lower_fence"), "low"), (spend > F.col("upper_fence"), "high")]
    )
    with_fences = join_group_stats(
        customer_spend, checkpoint_to_shared_storage(fences), ["customer_segment"]
    )
    return with_fences.withColumn("side", side).filter(F.isnotnull("side"))
