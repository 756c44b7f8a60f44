"""Boundary tests for activity windows, value tiers and anomaly rules."""

import pytest

from patronage.operators import anomalies, labelling
from patronage.operators.selection import facet_filter
from patronage.rules import (
    ACTIVITY_WINDOWS,
    CHURNED,
    DASHBOARD,
    GOING_INACTIVE,
    NORMAL,
    SUSPICIOUS,
    VALUE_TIERS,
    ZERO_SPEND,
    AnomalyRules,
)
from patronage.sources.tables import create_literal_table
from tests.rows import get_column_values, create_export_df

VERY_RECENT, RECENT, MODERATE, INACTIVE, DORMANT = ACTIVITY_WINDOWS
LOW, MID, HIGH, PREMIUM = VALUE_TIERS


def test_activity_window_boundaries_in_both_profiles(spark):
    recency, expected_batch, expected_dashboard = zip(
        (-1, VERY_RECENT, None),
        (0, VERY_RECENT, None),
        (1, VERY_RECENT, VERY_RECENT),
        (30, VERY_RECENT, VERY_RECENT),
        (31, RECENT, RECENT),
        (90, RECENT, RECENT),
        (91, MODERATE, MODERATE),
        (180, MODERATE, MODERATE),
        (181, INACTIVE, INACTIVE),
        (270, INACTIVE, INACTIVE),
        (271, DORMANT, DORMANT),
        (999, DORMANT, DORMANT),
        (1000, DORMANT, None),
        (None, DORMANT, None),
        strict=True,
    )
    customers_df = create_export_df(spark, recency=recency)
    assert get_column_values(
        labelling.activity_window(customers_df), "activity_window"
    ) == list(expected_batch)
    assert get_column_values(
        labelling.activity_window_bounded(customers_df), "activity_window"
    ) == list(expected_dashboard)


def test_value_tier_boundaries_in_both_profiles(spark):
    monetary, expected_batch, expected_dashboard = zip(
        (-1.0, LOW, None),
        (-0.5, LOW, LOW),
        (199.99, LOW, LOW),
        (200.0, MID, LOW),
        (200.01, MID, MID),
        (1000.0, HIGH, MID),
        (4999.99, HIGH, HIGH),
        (5000.0, PREMIUM, HIGH),
        (999999.0, PREMIUM, PREMIUM),
        (1000000.0, PREMIUM, None),
        (None, LOW, None),
        strict=True,
    )
    customers_df = create_export_df(spark, monetary=monetary)
    assert get_column_values(labelling.value_tier(customers_df), "value_tier") == list(
        expected_batch
    )
    assert get_column_values(
        labelling.value_tier_bounded(customers_df), "value_tier"
    ) == list(expected_dashboard)


def test_custom_bin_edges_are_applied_and_validated(spark):
    customers_df = create_export_df(spark, monetary=[15.0])
    assert get_column_values(
        labelling.value_tier(customers_df, edges=(1, 10, 100)), "value_tier"
    ) == [HIGH]
    with pytest.raises(ValueError):
        labelling.value_tier(customers_df, edges=(1, 10))
    with pytest.raises(ValueError, match="ascend"):
        labelling.value_tier_bounded(customers_df, edges=(0, 10, 5, 20, 30))


def test_champion_segment_maps_to_lost_unless_overridden(spark):
    customers_df = create_export_df(
        spark,
        customer_segment=["Loyal Customers", "Promising", "Need Attention", "Champion"],
    )
    assert get_column_values(
        labelling.loyalty_pattern(customers_df), "loyalty_pattern"
    ) == ["Loyal", "Growing", "At Risk", "Lost"]
    assert (
        get_column_values(
            labelling.loyalty_pattern(customers_df, {"Loyal": ["Champion"]}),
            "loyalty_pattern",
        )[-1]
        == "Loyal"
    )


def test_first_matching_rule_sets_flag_and_severity(spark):
    recency, frequency, monetary, expected_flags, expected_severities = zip(
        (301, 2, 80.0, CHURNED, "high"),
        (300, 2, 80.0, NORMAL, "ok"),
        (301, 3, 80.0, NORMAL, "ok"),
        (301, 1, 9000.0, CHURNED, "high"),
        (301, 1, 0.0, CHURNED, "high"),
        (10, 101, 49.99, SUSPICIOUS, "medium"),
        (10, 100, 49.99, NORMAL, "ok"),
        (10, 101, 50.0, NORMAL, "ok"),
        (10, 101, 0.0, SUSPICIOUS, "medium"),
        (181, 5, 5000.01, GOING_INACTIVE, "medium"),
        (180, 5, 5000.01, NORMAL, "ok"),
        (181, 5, 5000.0, NORMAL, "ok"),
        (10, 5, 0.0, ZERO_SPEND, "medium"),
        (10, 5, -20.0, NORMAL, "ok"),
        (None, None, None, NORMAL, "ok"),
        strict=True,
    )
    customers_df = create_export_df(
        spark, recency=recency, frequency=frequency, monetary=monetary
    )
    thresholds_df = create_literal_table(
        spark, [(100.0, 50.0)], "freq_threshold double, low_spend_threshold double"
    )
    flagged_df = anomalies.with_anomaly_severity(
        anomalies.anomaly_flag(customers_df, thresholds_df)
    )
    assert get_column_values(flagged_df, "anomaly_flag") == list(expected_flags)
    assert get_column_values(flagged_df, "severity") == list(expected_severities)


def test_single_customer_has_null_thresholds_but_fixed_rules_apply(spark):
    customer_df = create_export_df(spark, recency=[200], frequency=[1])
    assert anomalies.anomaly_thresholds(customer_df).first() == (
        1.0,
        None,
        100.0,
        None,
        None,
        None,
    )
    assert get_column_values(anomalies.anomaly_flag(customer_df), "anomaly_flag") == [
        NORMAL
    ]
    assert get_column_values(
        anomalies.anomaly_flag(customer_df, limits=AnomalyRules(churn_days=199)),
        "anomaly_flag",
    ) == [CHURNED]


def test_constant_spend_does_not_trigger_low_spend_rule(spark):
    customers_df = create_export_df(
        spark, frequency=[1] * 19 + [400], monetary=[0.1] * 20
    ).coalesce(1)
    assert set(
        get_column_values(anomalies.anomaly_flag(customers_df), "anomaly_flag")
    ) == {NORMAL}


def test_facet_filter_preserves_anomaly_flags(spark):
    export_df = create_export_df(
        spark,
        frequency=[5] * 20 + [400],
        monetary=[900.0] * 20 + [10.0],
        country=["Valdrenia"] * 20 + ["Norhavel"],
    )
    filtered_df = facet_filter(
        labelling.enrich_customers(export_df, DASHBOARD), countries=["Norhavel"]
    )
    assert get_column_values(filtered_df, "anomaly_flag") == [SUSPICIOUS]
