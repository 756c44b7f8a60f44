"""Tests that batch I/O scales with the batch size rather than with the amount of stored data."""

import pytest

from patronage.plans import customer_tables
from patronage.sources import feeds
from patronage.sources.folders import write_table
from patronage.sources.incremental import IncrementalTable, merge_by_latest_batch
from patronage.streaming.bursts import PurchaseBursts
from patronage.streaming.inactivity import InactivityAlerts
from patronage.streaming.purchases import DailyActivity, LiveCustomers
from patronage.streaming.scores import LiveSegments
from patronage.streaming.winback import WinbackMatches
from tests.rows import get_column_values, create_export_df, update, create_updates_df
from tests.scans import rows_scanned

STORED_ROW_COUNT = 400_000


def events(spark, start, end):
    """Generate one event per customer, five minutes apart, with the batch columns required by all jobs."""
    timestamp_expr = "TIMESTAMP_NTZ '2021-01-01 00:00:00' + id * INTERVAL 5 MINUTES"
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id AS customer_id",
        "id AS purchase_id",
        "bigint(null) AS update_id",
        f"{timestamp_expr} AS purchased_at",
        f"{timestamp_expr} AS moment",
        f"date({timestamp_expr}) AS day",
        "cast(10 AS decimal(12,2)) AS amount",
        "10D AS monetary",
        "'Promising' AS customer_segment",
    )


@pytest.mark.parametrize(
    ("job_type", "tables"),
    [
        (LiveSegments, ["customers"]),
        (PurchaseBursts, ["runs"]),
        (WinbackMatches, ["events"]),
        (InactivityAlerts, ["days", "foreseen", "notices"]),
    ],
)
def test_late_single_customer_batch_avoids_full_scan(spark, tmp_path, job_type, tables):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    job = job_type(session, str(tmp_path))
    job.apply(events(session, 0, STORED_ROW_COUNT), "0")
    with rows_scanned(session, *(f"/{table}/" for table in tables)) as scan_counts:
        job.apply(events(session, 150_000, 150_001), "1")
    assert 0 < scan_counts.total() < STORED_ROW_COUNT / 5


def swap_purchase_and_update_ids(df):
    return df.withColumns(
        {"update_id": df["purchase_id"], "purchase_id": df["update_id"]}
    )


def test_winback_scans_batch_only_for_join_and_skips_days_between_warnings(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    job = WinbackMatches(session, str(tmp_path))
    job.apply(swap_purchase_and_update_ids(events(session, 7, 8)), "0")
    with rows_scanned(session, "/events/") as scan_counts:
        job.apply(events(session, 0, STORED_ROW_COUNT), "1")
    assert scan_counts.total() == 2 * (STORED_ROW_COUNT + 1)
    with rows_scanned(session, "/events/") as scan_counts:
        job.apply(
            swap_purchase_and_update_ids(
                events(session, 0, 1).union(
                    events(session, STORED_ROW_COUNT - 1, STORED_ROW_COUNT)
                )
            ),
            "2",
        )
    assert 0 < scan_counts.total() < STORED_ROW_COUNT / 4
    assert sorted(get_column_values(job.result(), "purchase_id")) == [
        0,
        7,
        STORED_ROW_COUNT - 1,
    ]


def test_daily_activity_skips_stored_buyers_between_batch_dates(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    job = DailyActivity(session, str(tmp_path))

    def prepare_batch(df):
        return job.prepare(
            df.selectExpr("*", "purchased_at AS received_at", "'Valdrenia' AS country")
        )

    job.apply(prepare_batch(events(session, 0, STORED_ROW_COUNT)), "0")
    with rows_scanned(session, "/sightings/") as scan_counts:
        job.apply(
            prepare_batch(
                events(session, 0, 1).union(
                    events(session, STORED_ROW_COUNT - 1, STORED_ROW_COUNT + 1)
                )
            ),
            "1",
        )
    assert 0 < scan_counts.total() < STORED_ROW_COUNT / 5
    assert job.result().groupBy().sum("transactions", "buyers").first() == (
        STORED_ROW_COUNT + 3,
        STORED_ROW_COUNT + 1,
    )


def test_sparse_key_lookup_skips_parquet_pages_in_compacted_table(spark, tmp_path):
    table = IncrementalTable(
        spark, str(tmp_path), "id bigint", merge_by_latest_batch("id"), sorted_by="id"
    )
    table.add(spark.range(-100, STORED_ROW_COUNT), "first")
    table.compact()
    keys_df = spark.range(-30, 30).union(
        spark.range(STORED_ROW_COUNT - 30, STORED_ROW_COUNT + 30)
    )
    with rows_scanned(spark, "Format: Parquet") as scan_counts:
        assert sorted(get_column_values(table.read(keys=keys_df), "id")) == [
            *range(-30, 30),
            *range(STORED_ROW_COUNT - 30, STORED_ROW_COUNT),
        ]
    assert 0 < scan_counts.total() < STORED_ROW_COUNT / 5


def test_multi_batch_run_scans_feed_twice_without_rewriting_tables(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    monthly_updates = [update(month, f"2024-0{month}-05") for month in range(1, 5)]
    feed_df = write_table(
        create_updates_df(session, monthly_updates), str(tmp_path / "arriving")
    )
    with rows_scanned(session, "/arriving") as scan_counts:
        customer_tables.merge_customer_updates(
            create_export_df(session, customer_id=[1]), feed_df, str(tmp_path)
        )
        customer_tables.update_segment_history(feed_df, str(tmp_path))
    assert scan_counts.total() == 2 * 2 * 4
    assert len(list(tmp_path.glob("history/*-changes-*"))) == 4 and not list(
        tmp_path.glob("*/*-full-*")
    )


def test_replay_adds_batches_to_respect_batch_size_limit(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "BATCH_BYTES", 1)
    job = LiveCustomers(spark, str(tmp_path))
    job.catch_up(feeds.replay_table(spark, awkward_dir, "purchases", batches=1))
    assert len(job.customers.labels()) == 3
