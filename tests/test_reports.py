"""Test reports, dashboard panels and filters on small inputs that can be verified by hand."""

import statistics

import pytest

from patronage.operators import (
    anomalies,
    clipping,
    distributions,
    panels,
    reports,
    saved_selections,
    selection,
)
from patronage.operators.labelling import enrich_customers
from patronage.operators.selection import AllExcept, Selection
from patronage.operators.targeting import spend_concentration
from patronage.rules import BATCH, DASHBOARD
from patronage.sources.tables import SCHEMAS, create_literal_table
from tests.comparison import assert_rows_equal
from tests.rows import get_column_values, create_export_df


def create_enriched_customers(spark, **columns):
    return enrich_customers(create_export_df(spark, **columns), DASHBOARD)


def test_top_n_breaks_ties_by_ascending_id_with_nulls_last(spark):
    customers_df = create_export_df(spark, customer_id=[None, *range(12, 0, -1)])
    assert get_column_values(
        reports.top_frequent_buyers(customers_df), "customer_id"
    ) == list(range(1, 11))
    assert get_column_values(
        reports.top_spenders(customers_df, n=None), "customer_id"
    ) == [*range(1, 13), None]


def test_top_country_is_null_only_when_strictly_most_frequent(spark):
    for countries, expected_country in ([None, None, "A"], None), (
        [None, "B", "A"],
        "A",
    ):
        assert reports.top_segment_and_country(
            create_export_df(spark, country=countries)
        ).first() == ("Promising", expected_country)


def test_batch_and_dashboard_profiles_round_differently(spark):
    customers_df = create_enriched_customers(spark, monetary=[0.0, 0.4] + [0.1] * 6)
    assert anomalies.anomaly_rate(customers_df, BATCH).first() == (1, 8, 12.5)
    assert anomalies.anomaly_rate(customers_df, DASHBOARD).first() == (1, 8, 12)
    assert reports.average_spend(customers_df, BATCH).first().avg_spend == 0.13
    assert reports.average_spend(customers_df, DASHBOARD).first().avg_spend == 0.12


def test_funnel_percentages_are_relative_to_first_non_empty_stage(spark):
    funnel_df = panels.loyalty_funnel(
        create_enriched_customers(
            spark, customer_segment=["Promising"] * 2 + ["Champion"] * 3
        )
    )
    assert funnel_df.collect() == [(2, "Growing", 2, 100.0), (4, "Lost", 3, 150.0)]


def test_histogram_of_constant_measure_has_single_bin(spark):
    assert distributions.frequency_histogram(
        create_enriched_customers(spark, frequency=[7, 7, 500])
    ).collect() == [(0, 7.0, 7.0, 2)]


@pytest.mark.parametrize(
    ("exact", "quartiles"), [(True, (1.75, 2.5, 3.25)), (False, (1, 2, 3))]
)
def test_only_exact_quartiles_interpolate(spark, exact, quartiles):
    stats_df = distributions.describe_measures(
        create_enriched_customers(spark, frequency=[4, 1, 3, 2]), exact
    )
    assert stats_df.filter("measure = 'frequency'").first() == (
        "frequency",
        4,
        2.5,
        1.29,
        1,
        *quartiles,
        4,
    )


@pytest.mark.parametrize(
    ("facet", "ids"),
    [
        (None, [0, 1]),
        ([], []),
        (["A", None], [0]),
        (["a"], []),
        (AllExcept(["A", None]), [1]),
        (AllExcept([]), [0, 1]),
    ],
)
def test_facet_filter_always_excludes_missing_values(spark, facet, ids):
    customers_df = create_enriched_customers(spark, country=["A", "B", None, "N/A"])
    assert (
        get_column_values(
            selection.facet_filter(customers_df, countries=facet), "customer_id"
        )
        == ids
    )


def test_plain_string_facet_raises_type_error(spark):
    with pytest.raises(TypeError):
        Selection(countries="Valdrenia").admits()


@pytest.mark.parametrize(
    ("pattern", "ids"),
    [("^12", [123, 1203]), (".*", [123, 1203, 312]), ("", [123, 1203, 312, None])],
)
def test_only_empty_search_pattern_keeps_null_ids(spark, pattern, ids):
    customers_df = create_enriched_customers(spark, customer_id=[123, 1203, 312, None])
    assert (
        get_column_values(
            selection.search_customer_id(customers_df, pattern), "customer_id"
        )
        == ids
    )
    assert selection.selection_coverage(
        customers_df, Selection(id_search=pattern)
    ).first() == (len(ids), 4)


def test_coverage_counts_all_searches_across_multiple_passes(spark):
    selections_df = create_literal_table(
        spark,
        [(i, None, None, None, f"^{i}") for i in range(70)],
        SCHEMAS["saved_selections"],
    )
    coverage_df = saved_selections.saved_selection_coverage(
        create_enriched_customers(spark, customer_id=list(range(100))), selections_df
    )
    assert_rows_equal(
        coverage_df.collect(), [(i, 11 if 0 < i < 10 else 1, 100) for i in range(70)]
    )


@pytest.mark.parametrize("unit", [0.01, 2.0**200])
def test_class_a_ends_when_preceding_spend_share_reaches_eighty_percent(spark, unit):
    classified_df = spend_concentration(
        create_export_df(
            spark, monetary=[round(n * unit, 2) for n in (70, 10, 10, 5, 5)]
        )
    )
    assert get_column_values(classified_df.orderBy("spend_rank"), "spend_class") == [
        "A",
        "A",
        "B",
        "B",
        "C",
    ]


def compute_trimmed_stats(values, max_rounds):
    rounds = 0
    while rounds < max_rounds:
        mean, stddev = statistics.mean(values), statistics.stdev(values)
        inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(values):
            break
        values, rounds = inliers, rounds + 1
    return rounds, len(values), statistics.mean(values), statistics.stdev(values)


@pytest.mark.parametrize(
    ("values", "max_rounds"),
    [
        ([float(i % 9) for i in range(60)] + [10.0**k for k in range(3, 20, 4)], 50),
        ([float(i % 9) for i in range(60)] + [10.0**k for k in range(3, 20, 4)], 2),
        ([1e12 + i % 5 for i in range(40)] + [1e12 + 90], 50),
        ([0.1] * 30 + [99.0], 50),
    ],
)
def test_sigma_clipping_matches_python_reference(spark, values, max_rounds):
    thresholds_df = clipping.clipped_thresholds(
        create_export_df(spark, monetary=values), max_rounds=max_rounds
    )
    monetary_stats_df = thresholds_df.filter("measure = 'monetary'").select(
        "rounds", "kept", "mean", "sd"
    )
    assert_rows_equal(
        monetary_stats_df.collect(), [compute_trimmed_stats(values, max_rounds)]
    )
