"""Property-based tests for report invariants that must hold for any customer data."""

from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.operators import anomalies, reports, tuning
from patronage.operators.labelling import enrich_customers
from patronage.rules import CHURNED, GOING_INACTIVE, NORMAL, SUSPICIOUS, ZERO_SPEND
from tests.awkward_tables import COUNTRIES, SEGMENTS
from tests.comparison import assert_rows_equal
from tests.rows import get_column_values, create_export_df

NULLABLE_INTS = st.none() | st.integers(-(2**31), 2**31 - 1)
COLUMN_STRATEGIES = {
    "frequency": NULLABLE_INTS,
    "recency": NULLABLE_INTS,
    "monetary": st.none() | st.floats(width=32),
    "country": st.sampled_from(COUNTRIES),
    "customer_segment": st.sampled_from(SEGMENTS),
}
EXPORTS = st.fixed_dictionaries(
    {
        name: st.lists(strategy, min_size=25, max_size=25)
        for name, strategy in COLUMN_STRATEGIES.items()
    }
)

fast_settings = settings(max_examples=4, deadline=None, derandomize=True, database=None)


@fast_settings
@given(columns=EXPORTS)
def test_breakdown_totals_reconcile_with_summary(spark, columns):
    customers_df = enrich_customers(create_export_df(spark, **columns))
    summary = reports.executive_summary(customers_df).first()
    assert summary.customers == sum(
        segment not in (None, "NULL") for segment in columns["customer_segment"]
    )
    for breakdown in (
        reports.activity_distribution,
        reports.value_tier_profile,
        reports.country_summaries,
    ):
        assert (
            sum(get_column_values(breakdown(customers_df), "customers"))
            == summary.customers
        )

    flag_counts = dict(
        anomalies.anomaly_distribution(customers_df)
        .select("anomaly_flag", "count")
        .collect()
    )
    assert summary.anomaly_count == summary.customers - flag_counts.get(NORMAL, 0)
    (default_thresholds_row,) = tuning.threshold_sensitivity(
        customers_df, [300], [2], [100]
    ).collect()
    flags_in_rule_order = CHURNED, SUSPICIOUS, GOING_INACTIVE, ZERO_SPEND, NORMAL
    assert default_thresholds_row[3:] == tuple(
        flag_counts.get(flag, 0) for flag in flags_in_rule_order
    )


@fast_settings
@given(columns=EXPORTS)
def test_labels_and_means_are_independent_of_partitioning(spark, columns):
    export_df = create_export_df(spark, **columns)
    coalesced_df = enrich_customers(export_df.coalesce(1))
    repartitioned_df = enrich_customers(export_df.repartition(5))
    assert_rows_equal(repartitioned_df.collect(), coalesced_df.collect())
    assert_rows_equal(
        reports.country_profile(repartitioned_df).collect(),
        reports.country_profile(coalesced_df).collect(),
        True,
    )
