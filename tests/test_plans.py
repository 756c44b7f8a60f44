"""Test the physical plan properties that queries need in order to scale."""

import re

import pytest

from patronage.queries import (
    anomalies,
    customers,
    dashboard,
    deliveries,
    purchases,
    reports,
    score_feed,
)
from patronage.queries.catalog import QUERIES
from tests.comparison import get_physical_plan

QUERY_MODULES = {
    module.__name__
    for module in (anomalies, customers, dashboard, deliveries, purchases, reports)
}


@pytest.fixture(scope="module")
def plan_of(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return lambda query: get_physical_plan(query(session, awkward_dir))


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ in QUERY_MODULES],
)
def test_plan_has_no_python_udfs_or_cross_joins(plan_of, name):
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin",
        plan_of(QUERIES[name]),
    )


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (reports.segment_distribution, 1),
        (reports.executive_summary, 2),
        (anomalies.anomaly_distribution, 2),
        (anomalies.threshold_sensitivity, 2),
        (dashboard.top_countries, 1),
        (dashboard.monetary_histogram, 2),
        (dashboard.describe_measures_approx, 1),
        (score_feed.monthly_anomaly_trend, 1),
        (purchases.daily_activity_windows, 1),
    ],
)
def test_plan_has_no_redundant_file_scans(plan_of, query, scans):
    assert plan_of(query).count("FileScan") == scans


def test_scans_prune_unused_columns(plan_of):
    assert "ReadSchema: struct<customer_segment:string>" in plan_of(
        reports.segment_distribution
    )
    columns = "customer_id:bigint,purchased_at:timestamp_ntz,amount:decimal(12,2)"
    assert f"ReadSchema: struct<{columns}>" in plan_of(purchases.overdue_customers)


def test_enrichment_shuffles_only_partial_aggregates(plan_of):
    plan = plan_of(customers.enrich_customers)
    assert (
        re.findall(r"Exchange (\w+)", plan) == ["SinglePartition"]
        and "partial_stddev_samp" in plan
    )


def test_top_n_queries_apply_limit_before_shuffle(plan_of):
    assert "Exchange" not in plan_of(reports.top_spenders)
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(customers.winback_shortlist)
    )


def test_filters_do_not_repeat_line_splitting_or_number_parsing(plan_of):
    plan = plan_of(deliveries.coerce_measures)
    assert plan.count("regexp_extract_all") == 1
    assert not [
        line for line in plan.splitlines() if "Filter " in line and "RLIKE" in line
    ]
