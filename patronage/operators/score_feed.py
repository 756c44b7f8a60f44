"""Customer history and trends, derived from the score update feed.

The feed contains duplicates, late-arriving messages and corrections, all handled by ordering each customer's
scores by ``(scored_on, update_id)``. Scores are deduplicated to one per customer and day or month before any
window is applied, which limits even the most active customer's partition to one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.labels import assign_anomaly_flag, is_flagged
from patronage.operators.anomalies import THRESHOLD_COLUMNS, anomaly_thresholds
from patronage.operators.cleaning import clean_customers
from patronage.operators.labelling import activity_window, value_tier
from patronage.operators.ordering import latest_rows
from patronage.rules import DEFAULT_RULES, MEASURES, AnomalyRules
from patronage.sources.folders import checkpoint_to_shared_storage

SCORE_ORDER = ("scored_on", "update_id")

_DRIFT_LABELS = ("customer_segment", "activity_window", "value_tier")
_MIN_SHARE = 0.0001


def filter_valid_scores(updates: DataFrame) -> DataFrame:
    """Return the cleaned updates that have both a customer id and a segment."""
    return clean_customers(updates.filter(F.isnotnull("customer_id")))


def get_daily_segments(updates: DataFrame) -> DataFrame:
    """Return each customer's segment for each day they were scored, with corrections applied."""
    scores = filter_valid_scores(updates).select(
        "customer_id", *SCORE_ORDER, "customer_segment"
    )
    return latest_rows(scores, ["customer_id", "scored_on"], ["update_id"])


def get_monthly_snapshots(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns of each customer's latest score per ``month_start``, without forward-filling."""
    month_start = F.trunc("scored_on", "month").alias("month_start")
    scores = filter_valid_scores(updates).select(
        "customer_id", month_start, *SCORE_ORDER, *columns
    )
    return latest_rows(scores, ["customer_id", "month_start"], SCORE_ORDER).drop(
        *SCORE_ORDER
    )


def build_segment_periods(daily_segments: DataFrame) -> DataFrame:
    """Collapse daily segments into contiguous SCD Type 2 periods, ``valid_from`` inclusive and ``valid_to`` exclusive."""
    customer_window = Window.partitionBy("customer_id").orderBy("scored_on")
    segment_changed = ~F.equal_null(
        "customer_segment", F.lag("customer_segment").over(customer_window)
    )
    with_period_ids = daily_segments.withColumn("changes", segment_changed).withColumn(
        "period", F.count_if("changes").over(customer_window)
    )
    periods = with_period_ids.groupBy("customer_id", "period", "customer_segment").agg(
        F.min("scored_on").alias("valid_from"), F.count("*").alias("scorings")
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("period")
    )
    is_current = F.isnull("valid_to").alias("is_current")
    with_valid_to = periods.withColumn("valid_to", valid_to)
    return with_valid_to.select(
        "customer_id",
        "valid_from",
        "valid_to",
        "customer_segment",
        is_current,
        "scorings",
    )


def _count_segment_transitions(updates: DataFrame) -> DataFrame:
    """Count customers by month and segment transition. ``from_segment`` is null if the prior month has no score."""
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(customer_window) == F.add_months(
        "month_start", -1
    )
    transitions = get_monthly_snapshots(updates, ["customer_segment"]).select(
        "month_start",
        F.when(is_consecutive, F.lag("customer_segment").over(customer_window)).alias(
            "from_segment"
        ),
        F.col("customer_segment").alias("to_segment"),
    )
    return transitions.groupBy(transitions.columns).agg(F.count("*").alias("customers"))


def segment_migration(updates: DataFrame) -> DataFrame:
    """Return month-over-month segment transitions, each with its ``share`` of the source segment's transitions."""
    from_segment_total = F.sum("customers").over(
        Window.partitionBy("month_start", "from_segment")
    )
    transitions = _count_segment_transitions(updates).filter(
        F.isnotnull("from_segment")
    )
    return transitions.withColumn("share", F.col("customers") / from_segment_total)


def _compute_transition_probabilities(transition_counts: DataFrame) -> DataFrame:
    """Compute each transition's probability (``chance``), with the segment's ``latest_size`` on self-transitions.

    Every segment gets a self-transition so that none is dropped from the forecast.
    """
    in_latest_month = (
        F.col("month_start") == transition_counts.agg(F.max("month_start")).scalar()
    )
    self_transitions = transition_counts.select(
        F.col("to_segment").alias("from_segment"),
        "to_segment",
        F.lit(0).alias("customers"),
        F.when(in_latest_month, F.col("customers")).otherwise(0).alias("latest_size"),
    )
    observed_transitions = transition_counts.filter(F.isnotnull("from_segment")).drop(
        "month_start"
    )
    transition_totals = (
        observed_transitions.unionByName(self_transitions, allowMissingColumns=True)
        .groupBy("from_segment", "to_segment")
        .agg(
            F.sum("customers").alias("customers"),
            F.sum("latest_size").cast("double").alias("latest_size"),
        )
    )
    probability = F.try_divide(
        "customers", F.sum("customers").over(Window.partitionBy("from_segment"))
    )
    return transition_totals.withColumn(
        "chance", F.coalesce(probability, F.lit(1.0))
    ).drop("customers")


def segment_forecast(updates: DataFrame, months: int = 12) -> DataFrame:
    """Forecast each segment's monthly size with a Markov chain of historical transition probabilities."""
    transitions = checkpoint_to_shared_storage(
        _compute_transition_probabilities(
            checkpoint_to_shared_storage(_count_segment_transitions(updates))
        )
    )

    # Column k holds a segment's size k months ahead. Each iteration advances all columns by one month and
    # resets column 0 to the latest sizes, so a single chain of joins yields every horizon.
    horizons = [str(k) for k in range(1, months + 1)]
    next_sizes = [
        F.sum(F.col(str(k)) * F.col("chance")).alias(name)
        for k, name in enumerate(horizons)
    ]
    segment = F.col("to_segment").alias("from_segment")
    latest_size = F.max("latest_size").alias("0")
    sizes = (
        transitions.groupBy(segment)
        .agg(latest_size)
        .withColumns(dict.fromkeys(horizons, F.lit(0.0)))
    )
    for _ in horizons:
        sizes = (
            sizes.join(transitions, "from_segment")
            .groupBy(segment)
            .agg(latest_size, *next_sizes)
        )
    return sizes.unpivot(
        "from_segment", horizons, "months_ahead", "expected_customers"
    ).select(
        F.col("months_ahead").cast("int"),
        F.col("from_segment").alias("customer_segment"),
        "expected_customers",
    )


def _flag_monthly_snapshots(updates: DataFrame, rules: AnomalyRules) -> DataFrame:
    """Return monthly snapshots with their month's anomaly thresholds and the resulting ``anomaly_flag``."""
    snapshots = get_monthly_snapshots(updates, MEASURES)
    thresholds = anomaly_thresholds(snapshots, rules, by=["month_start"]).select(
        "month_start", *THRESHOLD_COLUMNS
    )
    # Safe to broadcast: three thresholds per month, regardless of the number of customers.
    with_thresholds = snapshots.join(F.broadcast(thresholds), "month_start")
    return with_thresholds.withColumn(
        "anomaly_flag", assign_anomaly_flag(*map(F.col, THRESHOLD_COLUMNS), rules)
    )


def monthly_anomaly_trend(
    updates: DataFrame, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Count customers per month and anomaly flag, with their ``share`` of the month and that month's thresholds."""
    grouped = _flag_monthly_snapshots(updates, rules).groupBy(
        "month_start", "anomaly_flag", *THRESHOLD_COLUMNS
    )
    share = F.col("customers") / F.sum("customers").over(
        Window.partitionBy("month_start")
    )
    counts = grouped.agg(F.count("*").alias("customers"))
    return counts.select(
        "month_start",
        "anomaly_flag",
        "customers",
        share.alias("share"),
        *THRESHOLD_COLUMNS
    )


def newly_flagged_customers(
    updates: DataFrame, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Return the flagged monthly snapshots whose flag changed since the customer's previous snapshot."""
    previous_flag = F.lag("anomaly_flag").over(
        Window.partitionBy("customer_id").orderBy("month_start")
    )
    flags = _flag_monthly_snapshots(updates, rules).select(
        "customer_id",
        "month_start",
        "anomaly_flag",
        previous_flag.alias("previous_flag"),
        "monetary",
    )
    return flags.filter(is_flagged() & ~F.equal_null("anomaly_flag", "previous_flag"))


def _count_label_values(customers: DataFrame, by: Sequence[str]) -> DataFrame:
    label_values = value_tier(activity_window(customers)).unpivot(
        list(by), list(_DRIFT_LABELS), "label", "value"
    )
    return checkpoint_to_shared_storage(
        label_values.groupBy(*by, "label", "value").count()
    )


def label_drift(updates: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per month and label against cleaned baseline customers.

    The PSI is 0 for an unchanged distribution; values above about 0.25 indicate significant drift.
    """
    monthly_counts = _count_label_values(
        get_monthly_snapshots(updates, ["recency", "monetary", "customer_segment"]),
        ["month_start"],
    )
    baseline_counts = _count_label_values(baseline, [])
    monthly_totals = monthly_counts.groupBy("month_start", "label").agg(
        F.sum("count").alias("customers")
    )
    baseline_total = (
        baseline_counts.filter(F.col("label") == _DRIFT_LABELS[0])
        .agg(F.sum("count"))
        .scalar()
    )

    # Values missing from a month still contribute to the PSI, so replicate the baseline counts for each month.
    baseline_by_month = baseline_counts.withColumn(
        "months", monthly_counts.agg(F.collect_set("month_start")).scalar()
    ).select(
        F.explode("months").alias("month_start"),
        "label",
        "value",
        F.col("count").alias("baseline_count"),
    )
    combined_counts = (
        monthly_counts.unionByName(baseline_by_month, allowMissingColumns=True)
        .groupBy("month_start", "label", "value")
        .agg(
            F.sum("count").alias("count"),
            F.sum("baseline_count").alias("baseline_count"),
        )
        # Safe to broadcast: three rows per month.
        .join(F.broadcast(monthly_totals), ["month_start", "label"])
    )
    actual_share = F.greatest(F.col("count") / F.col("customers"), F.lit(_MIN_SHARE))
    baseline_share = F.greatest(
        F.col("baseline_count") / baseline_total, F.lit(_MIN_SHARE)
    )
    psi_terms = combined_counts.withColumn(
        "term",
        F.when(
            baseline_total > 0,
            (actual_share - baseline_share) * F.ln(actual_share / baseline_share),
        ),
    )
    return psi_terms.groupBy("month_start", "label", "customers").agg(
        F.sum("term").alias("stability_index")
    )
