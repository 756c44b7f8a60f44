"""End-to-end tests for each CLI command, from argument parsing to written and printed output."""

import shlex

import pytest

from patronage.cli import main
from patronage.queries import inputs


@pytest.fixture(scope="module")
def places(spark, awkward_dir):
    return {
        "files": inputs.restore_delivery_folder(spark, awkward_dir),
        "data": awkward_dir,
    }


@pytest.fixture
def run(places, tmp_path, capsys):
    def run_command(command):
        main([arg.format(**places, out=tmp_path) for arg in shlex.split(command)])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("line", "stored", "printed"),
    [
        ("report {files} {out}", "batch_report/summary", "rows_read"),
        ("validate {files} {out}", "validation/table=accepted", "reason"),
        ("merge {data} {out} --months-per-batch 24", "customers", "scored_on"),
        ("history {data} {out} --months-per-batch 24", "history", "valid_from"),
        ("measures {data} {out}/table --as-of 2024-06-30", "table", "recency"),
        ("score {data} {out}/table --as-of 2024-06-30", "table", "customer_segment"),
        (
            "profile {data} {out}/table --export-day 2023-12-31 --as-of 2024-06-30",
            "table",
            "flag_outdated",
        ),
        (
            "backfill {data} {out} --first 2024-01-01 --last 2024-02-01 --redo",
            "as_of=2024-02-29",
            "value_tier",
        ),
        ("predict spend {data} {out} --as-of 2024-12-31", "quality", "predicted_spend"),
        (
            "predict lifetime {data} {out} --as-of 2024-12-31 --years 2",
            "model",
            "lifetime_value",
        ),
        (
            "segment clusters {data} {out} --clusters 3 --cells-per-deviation 4",
            "model",
            "cluster",
        ),
        ("ingest {files} {out} --by-header", "refused", "customer_segment"),
        ("segment quintiles {data} {out}", "predictions", "score_r"),
        ("ingest {files} {out}", "quarantine", "loyalty_pattern"),
        ("stream score-alerts {data} {out}", "thresholds", "severity"),
        ("stream winback {data} {out}", "matches", "purchase_id"),
        ("query top_spenders {data} --table {out}/top", "top", "1000000.0"),
    ],
)
def test_command_writes_and_prints_result(run, tmp_path, line, stored, printed):
    assert printed in run(line)
    assert list((tmp_path / stored).rglob("*.parquet"))


def test_dashboard_commands_reuse_loaded_table_and_accept_filters(spark, run, tmp_path):
    run("load {files} {out}/customers")
    assert "anomaly_rate" in run("refresh {out}/customers {out} --tiers Premium")
    run(
        "export selection {out}/customers {out} --segments 'At Risk' --not-countries Valdrenia --search ^12"
    )
    exported_rows = spark.read.csv(
        str(tmp_path / "filtered_rfm"), header=True, escape='"'
    ).collect()
    assert {(row.customer_segment, row.customer_id[:2]) for row in exported_rows} == {
        ("At Risk", "12")
    }
    assert "Valdrenia" not in {row.country for row in exported_rows}


def test_report_and_dashboard_run_on_export_derived_from_purchases(
    spark, run, tmp_path
):
    run("score {data} {out}/scored --as-of 2024-06-30")
    for command in "report {out}/scored {out}", "load {out}/scored {out}/customers":
        with pytest.raises(ValueError, match="Parquet files"):
            run(command)
    assert (
        not (tmp_path / "batch_report").exists()
        and not (tmp_path / "customers").exists()
    )

    run("report {out}/scored {out} --from-export")
    run("load {out}/scored {out}/customers --from-export")
    run("refresh {out}/customers {out}")
    scored_df, summary_df, headline_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("scored", "batch_report/summary", "dashboard/headline")
    )
    assert (
        0
        < scored_df.count()
        == summary_df.first().customers
        == headline_df.first().total
    )


def test_rejects_unknown_query(run):
    with pytest.raises(SystemExit):
        run("query no_such_query {data}")
