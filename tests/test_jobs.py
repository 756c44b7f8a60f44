"""Tests for batch job outputs, recovery after interruption and rerun behaviour."""

import csv
from datetime import date

import pytest

from patronage.operators import anomalies, reports
from patronage.operators.labelling import enrich_customers
from patronage.operators.quality import column_profile
from patronage.operators.selection import Selection
from patronage.plans import (
    batch_report,
    customer_measures,
    customer_tables,
    dashboard,
    validation,
)
from patronage.queries import inputs
from patronage.queries.score_feed import MERGE_CUSTOMER_UPDATES_SQL, SEGMENT_HISTORY_SQL
from patronage.sources.deliveries import read_deliveries
from patronage.sources.tables import SCHEMAS, create_literal_table
from tests.awkward_tables import HEADER
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.interruption import Stopped, stopping_before
from tests.rows import (
    get_column_values,
    create_export_df,
    make_purchase_row,
    create_purchases_df,
    update,
    create_updates_df,
)


@pytest.fixture(scope="module")
def delivered(spark, awkward_dir):
    return inputs.restore_delivery_folder(spark, awkward_dir)


def list_visible_names(directory):
    return {path.name for path in directory.iterdir() if path.name[0] not in "._"}


def test_batch_report_writes_all_tables_and_overwrites_partial_output(
    spark, delivered, tmp_path
):
    report_dir = tmp_path / "batch_report"
    (report_dir / "half_written").mkdir(parents=True)
    batch_report.run_batch_report(spark, delivered, str(tmp_path))

    assert list_visible_names(report_dir) == {
        *(
            "inferred_schema",
            "raw_preview",
            "cleaned_preview",
            "segment_distribution",
            "activity_distribution",
        ),
        *(
            "top_frequent_buyers",
            "top_spenders",
            "country_profile",
            "rfm_group_patterns",
            "value_tier_profile",
        ),
        *(
            "loyalty_profile",
            "anomaly_thresholds",
            "anomaly_distribution",
            "flagged_preview",
            "summary",
        ),
    }
    expected_counts = {
        "inferred_schema": 10,
        "raw_preview": 5,
        "cleaned_preview": 3,
        "top_spenders": 10,
        "flagged_preview": 15,
    }
    assert {
        name: spark.read.parquet(str(report_dir / name)).count()
        for name in expected_counts
    } == expected_counts
    types_df = column_profile(read_deliveries(spark, delivered)).select(
        "column_name", "inferred_type"
    )
    assert_rows_equal(
        spark.read.parquet(str(report_dir / "inferred_schema")).collect(),
        types_df.collect(),
    )
    customers_df = enrich_customers(read_deliveries(spark, delivered))
    for report_fn in (
        reports.country_profile,
        anomalies.anomaly_thresholds,
        anomalies.anomaly_distribution,
    ):
        assert_rows_equal(
            spark.read.parquet(str(report_dir / report_fn.__name__)).collect(),
            report_fn(customers_df).collect(),
        )


def test_dashboard_loads_once_and_refresh_overwrites_all_panels(
    spark, delivered, tmp_path
):
    table_path = str(tmp_path / "customers")
    panels_dir = tmp_path / "dashboard"
    unfiltered = dashboard.refresh_dashboard(
        dashboard.get_or_load_customers(spark, delivered, table_path), str(tmp_path)
    ).first()
    reused_df = dashboard.get_or_load_customers(
        spark, str(tmp_path / "files are gone"), table_path
    )
    filtered = dashboard.refresh_dashboard(
        reused_df, str(tmp_path), segments=["At Risk"], id_search="^4"
    ).first()

    assert (
        0
        < filtered.shown
        < filtered.customers
        == filtered.at_risk
        < unfiltered.customers
        and filtered.total == unfiltered.total
    )
    assert list_visible_names(panels_dir) == {
        *(
            "headline",
            "facet_options",
            "preview",
            "segment_shares",
            "activity_windows",
            "top_countries",
        ),
        *(
            "monetary_histogram",
            "frequency_histogram",
            "loyalty_funnel",
            "tier_shares",
            "segment_spend",
        ),
        *(
            "recency_monetary_sample",
            "flag_shares",
            "recency_frequency_sample",
            "anomaly_report",
            "measure_statistics",
        ),
    }
    assert spark.read.parquet(str(panels_dir / "segment_shares")).collect() == [
        ("At Risk", filtered.customers, 100.0)
    ]
    assert "Champion" in get_column_values(
        spark.read.parquet(str(panels_dir / "facet_options")), "value"
    )


def test_flagged_export_is_globally_sorted_by_flag_and_overwritten_on_rerun(
    spark, delivered, tmp_path
):
    customers_df = dashboard.prepare_dashboard_customers(spark, delivered)
    exported_count = dashboard.export_flagged(customers_df, str(tmp_path)).count()
    part_files = sorted((tmp_path / "anomalous_customers").glob("*.csv"))
    flags = [
        row["anomaly_flag"]
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert len(part_files) > 1 and len(set(flags)) > 1
    assert flags == sorted(flags) and len(flags) == exported_count
    assert (
        dashboard.export_flagged(
            customers_df, str(tmp_path), Selection(tiers=[])
        ).count()
        == 0
    )


def test_validation_reports_first_rejection_reason_and_accepts_valid_rows(
    spark, tmp_path
):
    # Synthetic, deliberately malformed lines and their expected rejection reasons.
    cases = [
        (HEADER, None),
        ("1,7,2,3,4.5,x,,,,NA,Promising", None),
        ("  ", None),
        ('2,7,2,3,4.5,1,1,1,111,"Valdrenia,Promising', "field_count"),
        ('3,7,2,3,4.5,1,1,1,111,"Val"drenia,Promising', "field_count"),
        ("4,7,2,3,4.5,1,1,1,111,Valdrenia,Promising,", "field_count"),
        ("," * 30_000, "field_count"),
        ("," * 300_000, "field_count"),
        ("5,guest,,x,4.5,1,1,1,111,Valdrenia,None", "no_segment"),
        ('6,guest,"",x,4.5,1,1,1,111,Valdrenia,Promising', "missing_measure"),
        ("7,guest,2,x,4.5,1,1,1,111,Valdrenia,Promising", "bad_measure"),
        ("8,guest,2,3,4.5,1,1,1,111,Valdrenia,Promising", "bad_id"),
        ('9,7,2,3,4.5,1,1,1,111,"' + 'a"",' * 50_000 + '",Promising', None),
    ]
    lines_df = create_literal_table(
        spark,
        [(1, n, text) for n, (text, _) in enumerate(cases, 1)],
        SCHEMAS["rfm_csv_lines"],
    )
    quarantine_df = validation.validate_deliveries(lines_df, str(tmp_path))
    assert_rows_equal(
        quarantine_df.collect(),
        [(1, n, reason, text) for n, (text, reason) in enumerate(cases, 1) if reason],
    )
    accepted_df = spark.read.parquet(
        str(tmp_path / "validation" / "table=accepted")
    ).orderBy("line_no")
    assert accepted_df.select("line_no", "country").collect() == [
        (2, "NA"),
        (13, 'a",' * 50_000),
    ]


def test_merge_resumes_after_interruption_without_duplicating_rejected_rows(
    spark, awkward_dir, tmp_path, eager_compaction
):
    export_df = inputs.export(spark, awkward_dir)
    updates_df = inputs.updates(spark, awkward_dir)
    output_dir = str(tmp_path)
    customer_table = customer_tables.open_customer_table(spark, output_dir)
    with stopping_before("customers", nth_batch=3), pytest.raises(Stopped):
        customer_tables.merge_customer_updates(
            export_df, updates_df, output_dir, months_per_batch=6
        )
    assert len(customer_table.labels()) == 2
    assert customer_table.read().groupBy("customer_id").count().select(
        "count"
    ).distinct().collect() == [(1,)]

    for _ in range(2):
        merged_df = customer_tables.merge_customer_updates(
            export_df, updates_df, output_dir, months_per_batch=6
        )
    assert (
        len(
            [
                name
                for name in list_visible_names(tmp_path / "customers")
                if "-changes-" in name
            ]
        )
        == 5
    )
    assert_matches_sql(merged_df, MERGE_CUSTOMER_UPDATES_SQL, awkward_dir)
    null_id_count = sum(
        df.filter("customer_id IS NULL").distinct().count()
        for df in (export_df, updates_df)
    )
    assert (
        customer_tables.open_rejected_table(spark, output_dir).read().count()
        == null_id_count
    )


def test_merge_picks_up_new_rows_in_already_processed_month(spark, tmp_path):
    export_df = create_export_df(spark, customer_id=[1])
    updates = [update(5, "2024-01-31", monetary=5.0)]
    late_stale_update = update(4, "2024-01-31", "2024-03-01")
    correction = update(6, "2024-01-31", monetary=None)
    for new_update, expected_spend in (late_stale_update, 5.0), (correction, None):
        updates.append(new_update)
        merged_df = customer_tables.merge_customer_updates(
            export_df, create_updates_df(spark, updates), str(tmp_path)
        )
        assert get_column_values(merged_df, "monetary") == [expected_spend]


def test_late_score_splits_validity_period_and_correction_merges_it(spark, tmp_path):
    def update_and_collect_periods(updates):
        history_df = customer_tables.update_segment_history(
            create_updates_df(spark, updates), str(tmp_path), months_per_batch=6
        )
        return (
            history_df.orderBy("valid_from")
            .select("customer_segment", "valid_to", "scorings")
            .collect()
        )

    updates = [update(1, "2024-01-31"), update(2, "2024-03-31")]
    assert update_and_collect_periods(updates) == [("Promising", None, 2)]
    updates.append(update(3, "2024-02-29", "2024-08-01", customer_segment="At Risk"))
    split_periods = [
        ("Promising", date(2024, 2, 29), 1),
        ("At Risk", date(2024, 3, 31), 1),
        ("Promising", None, 1),
    ]
    assert update_and_collect_periods(updates) == split_periods
    updates.append(update(4, "2024-02-29", "2025-02-01"))
    assert update_and_collect_periods(updates) == [("Promising", None, 3)]


def test_history_resumes_after_interruption_between_table_writes(
    spark, awkward_dir, tmp_path, eager_compaction
):
    updates_df = inputs.updates(spark, awkward_dir)
    with stopping_before("history", nth_batch=2), pytest.raises(Stopped):
        customer_tables.update_segment_history(
            updates_df, str(tmp_path), months_per_batch=6
        )
    history_df = customer_tables.update_segment_history(
        updates_df, str(tmp_path), months_per_batch=6
    )
    assert_matches_sql(history_df, SEGMENT_HISTORY_SQL, awkward_dir)


def test_backfill_fills_missing_months_and_recomputes_only_requested_months(
    spark, tmp_path
):
    months = customer_measures.list_month_ends(date(2023, 12, 5), date(2024, 3, 1))
    assert months == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]

    def backfill_monthly_spend(amount, months, redo=()):
        purchases_df = create_purchases_df(
            spark, [make_purchase_row(1, "2024-01-15", amount)]
        )
        backfilled_df = customer_measures.backfill_months(
            purchases_df, months, str(tmp_path), redo
        )
        return get_column_values(backfilled_df.orderBy("as_of"), "monetary")

    assert backfill_monthly_spend("1", months[:3]) == [1, 1]
    assert backfill_monthly_spend("2", months) == [1, 1, 2]
    assert backfill_monthly_spend("3", months, redo=[date(2024, 2, 29)]) == [1, 3, 2]
    assert list_visible_names(tmp_path) == {
        f"as_of={month_end}" for month_end in months
    }
    with pytest.raises(ValueError, match="last day"):
        backfill_monthly_spend("4", [date(2024, 2, 28)])
