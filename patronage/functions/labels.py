"""Column expressions that derive labels from measures and segments."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage import rules
from patronage.rules import DEFAULT_RULES, AnomalyRules


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs. A null condition is treated as false."""
    first_case, *remaining_cases = cases
    case_expr = F.when(*first_case)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr if default is None else case_expr.otherwise(default)


def assign_activity_window(
    recency: Column, edges: Sequence[float] = rules.WINDOW_EDGES
) -> Column:
    """Bin recency into activity windows. Upper bounds are inclusive, and null recency is dormant."""
    *windows, dormant = rules.ACTIVITY_WINDOWS
    return first_match(
        zip((recency <= edge for edge in edges), windows, strict=True), dormant
    )


def assign_spend_tier(
    spend: Column, edges: Sequence[float] = rules.TIER_EDGES
) -> Column:
    """Bin spend into tiers. Lower bounds are inclusive, and null spend falls in the lowest tier."""
    lowest_tier, *higher_tiers = rules.VALUE_TIERS
    cases = list(zip((spend >= edge for edge in edges), higher_tiers, strict=True))
    return first_match(reversed(cases), lowest_tier)


def assign_bin_label(
    value: Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the ``(low, high]`` bin that contains the value, or null if it is out of range."""
    if any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"edges must ascend: {edges}")
    return first_match(
        zip((value <= edge for edge in edges), (None, *labels), strict=True)
    )


def assign_loyalty_pattern(
    segment: Column, patterns: Mapping[str, Sequence[str]] = rules.LOYALTY_SEGMENTS
) -> Column:
    """Map a segment to its loyalty pattern, defaulting to Lost."""
    return first_match(
        ((segment.isin(*segments), name) for name, segments in patterns.items()),
        rules.LOST,
    )


def assign_anomaly_flag(
    freq_threshold: Column,
    low_spend_threshold: Column,
    anomaly_rules: AnomalyRules = DEFAULT_RULES,
) -> Column:
    """Return the flag of the first matching anomaly rule. A null threshold disables only the rule that uses it."""
    frequency, recency, spend = map(F.col, rules.MEASURES)
    return first_match(
        [
            (
                (recency > anomaly_rules.churn_days)
                & (frequency <= anomaly_rules.churn_frequency),
                rules.CHURNED,
            ),
            (
                (frequency > freq_threshold) & (spend < low_spend_threshold),
                rules.SUSPICIOUS,
            ),
            (
                (recency > anomaly_rules.inactive_days)
                & (spend > anomaly_rules.high_value_spend),
                rules.GOING_INACTIVE,
            ),
            (spend == 0, rules.ZERO_SPEND),
        ],
        rules.NORMAL,
    )


def assign_severity(flag: Column) -> Column:
    """Map an anomaly flag to a severity level: high, medium or ok."""
    return first_match(
        [(flag == rules.CHURNED, "high"), (flag != rules.NORMAL, "medium")], "ok"
    )


def is_flagged(flag_col: str = "anomaly_flag") -> Column:
    """Return whether the row matched any anomaly rule."""
    return F.col(flag_col) != rules.NORMAL


def is_loyal() -> Column:
    """Return whether the row counts toward the loyal customers KPI."""
    return F.col("customer_segment").isin(*rules.LOYAL_SEGMENTS)


def is_at_risk() -> Column:
    """Return whether the row counts toward the at-risk customers KPI."""
    return F.col("customer_segment").isin(*rules.AT_RISK_SEGMENTS)
