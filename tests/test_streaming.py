"""Tests for streaming job behavior under failures, restarts and late-arriving data."""

import os
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from patronage.queries import inputs, streams
from patronage.rules import CHURNED, GOING_INACTIVE, SUSPICIOUS
from patronage.sources.deliveries import watch_deliveries
from patronage.sources.feeds import replay_table, read_table_stream
from patronage.streaming.bursts import PurchaseBursts
from patronage.streaming.days import day_range_filter
from patronage.streaming.deliveries import DeliveryIngest
from patronage.streaming.inactivity import InactivityAlerts
from patronage.streaming.purchases import DailyActivity, LiveCustomers
from patronage.streaming.scores import LiveSegments, ScoreAlerts
from patronage.streaming.winback import WinbackMatches
from tests.awkward_tables import generate_edge_case_tables, write_rows
from tests.comparison import assert_matches_sql
from tests.interruption import stopping_before
from tests.rows import get_column_values, create_export_df, make_purchase_row, update


class MicroBatchSource:
    """File stream source for one table, where each ``deliver`` call produces one micro-batch."""

    def __init__(self, spark, base_dir, table):
        self.table = table
        self.folder = base_dir / f"{table}.parquet"
        self.folder.mkdir()
        self.stream = read_table_stream(spark, str(base_dir), table, batch_bytes=1)

    def deliver(self, *rows):
        staging_path = self.folder / "_incoming"
        write_rows(str(staging_path), self.table, rows)
        staging_path.rename(self.folder / f"{uuid.uuid4()}.parquet")
        return self.stream


@pytest.fixture
def purchases(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path, "purchases")


@pytest.fixture
def updates(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path, "rfm_updates")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.mark.parametrize(
    ("job_type", "feed_names", "last_table", "statement"),
    [
        (ScoreAlerts, ["updates"], "alerts", streams.STREAM_FLAG_UPDATES_SQL),
        (
            LiveSegments,
            ["updates"],
            "distribution",
            streams.STREAM_SEGMENT_DISTRIBUTION_SQL,
        ),
        (LiveCustomers, ["purchases"], "customers", streams.STREAM_RFM_STATE_SQL),
        (DailyActivity, ["purchases"], "days", streams.STREAM_DAILY_ACTIVITY_SQL),
        (PurchaseBursts, ["purchases"], "bursts", streams.STREAM_PURCHASE_BURSTS_SQL),
        (
            InactivityAlerts,
            ["purchases"],
            "notices",
            streams.STREAM_INACTIVITY_ALERTS_SQL,
        ),
        (
            WinbackMatches,
            ["updates", "purchases"],
            "matches",
            streams.STREAM_WINBACK_PURCHASES_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_result_matches_sql_after_out_of_order_input_and_mid_batch_failure(
    spark,
    request,
    awkward_dir,
    folder,
    eager_compaction,
    job_type,
    feed_names,
    last_table,
    statement,
):
    sources = [request.getfixturevalue(name) for name in feed_names]
    for source in sources:
        for batch_index in range(3):
            source.deliver(*generate_edge_case_tables()[source.table][batch_index::3])
    if job_type is ScoreAlerts:
        ScoreAlerts(spark, folder).fix_thresholds(inputs.export(spark, awkward_dir))

    with stopping_before(last_table, nth_batch=2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job_type(spark, folder).catch_up(*(source.stream for source in sources))
    assert_matches_sql(
        job_type(spark, folder).catch_up(*(source.stream for source in sources)),
        statement,
        awkward_dir,
    )


def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, purchases, tmp_path, folder
):
    job = LiveCustomers(spark, folder)
    job.catch_up(purchases.deliver(make_purchase_row(1, "2024-01-01")))
    job.catch_up(purchases.deliver(make_purchase_row(2, "2024-01-02")))
    for commit_file in (tmp_path / "job" / "progress" / "commits").glob("*1*"):
        commit_file.unlink()
    result_df = job.catch_up(
        purchases.deliver(
            make_purchase_row(2, "2024-01-02"), make_purchase_row(3, "2024-01-03")
        )
    )
    assert result_df.select("frequency", "monetary").collect() == [(3, 30)]


def test_job_with_existing_output_and_missing_checkpoint_fails_to_start(
    spark, purchases, folder
):
    job = LiveCustomers(spark, folder)
    job.customers.add(job.result(), "0")
    with pytest.raises(RuntimeError, match="no progress"):
        job.catch_up(purchases.deliver(make_purchase_row(1, "2024-01-01")))


def test_skewed_duplicates_are_reduced_before_stateful_deduplication(
    spark, purchases, folder
):
    job = LiveCustomers(spark, folder)
    large_id = 2**60
    duplicate_rows = [make_purchase_row(large_id, "2024-01-01")] * 25_000
    query = job.start(
        purchases.deliver(
            *duplicate_rows, make_purchase_row(large_id + 1, "2024-01-01")
        )
    )
    query.awaitTermination()
    assert get_column_values(job.result(), "frequency") == [2]
    (dedupe_operator,) = (
        op
        for op in query.recentProgress[0].stateOperators
        if op.operatorName == "dedupe"
    )
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_job_with_trigger_interval_keeps_running(spark, purchases, folder):
    job = LiveCustomers(spark, folder)
    query = job.start(purchases.stream, every="100 milliseconds")
    try:
        for purchase_count in 1, 2:
            purchases.deliver(make_purchase_row(purchase_count, "2024-01-01"))
            query.processAllAvailable()
            assert get_column_values(job.result(), "frequency") == [purchase_count]
    finally:
        query.stop()


def test_file_with_old_modification_time_is_ingested(spark, purchases, folder):
    job = LiveCustomers(spark, folder)
    job.catch_up(purchases.deliver(make_purchase_row(1, "2024-01-01")))
    existing_files = set(purchases.folder.iterdir())
    purchases.deliver(make_purchase_row(2, "2024-01-02"))
    (new_file,) = set(purchases.folder.iterdir()) - existing_files
    os.utime(new_file, (1e9, 1e9))
    assert get_column_values(job.catch_up(purchases.stream), "frequency") == [2]


@pytest.mark.parametrize("data_dir", ["small_retail", "awkward"], indirect=True)
def test_replay_splits_single_and_multi_file_tables_into_batches(
    spark, data_dir, folder
):
    job = LiveCustomers(spark, folder)
    job.catch_up(replay_table(spark, data_dir, "purchases", batches=3))
    assert len(job.customers.labels()) == 3


def test_ingest_resumes_after_failure_and_quarantines_invalid_records(
    spark, awkward_dir, folder
):
    delivery_stream = watch_deliveries(
        spark, inputs.restore_delivery_folder(spark, awkward_dir), batch_bytes=1
    )
    job = DeliveryIngest(spark, folder)
    with stopping_before("quarantine", nth_batch=2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.catch_up(delivery_stream)
    assert_matches_sql(
        job.catch_up(delivery_stream), streams.STREAM_INGEST_DELIVERIES_SQL, awkward_dir
    )
    quarantine_df = job.quarantine.read()
    assert set(get_column_values(quarantine_df, "customer_segment")) == {None, "NULL"}
    assert (
        quarantine_df.count() + job.result().count()
        == inputs.records(spark, awkward_dir).count()
    )


def test_thresholds_stay_fixed_when_the_export_changes(spark, updates, folder):
    job = ScoreAlerts(spark, folder)
    job.fix_thresholds(
        create_export_df(spark, frequency=[1, 3], monetary=[100.0, 120.0])
    )
    job.fix_thresholds(
        create_export_df(spark, frequency=[1, 3000], monetary=[100.0, 120.0])
    )
    alerts_df = job.catch_up(
        updates.deliver(update(1, "2024-01-31", frequency=50, monetary=1.0))
    )
    assert get_column_values(alerts_df, "anomaly_flag") == [SUSPICIOUS]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_live_segments_drops_empty_segments_and_retracts_large_spend_without_precision_loss(
    spark, updates, folder
):
    job = LiveSegments(spark, folder)
    first_df = job.catch_up(
        updates.deliver(
            update(1, "2024-02-29", monetary=1e300),
            update(2, "2024-02-29", customer_id=2, monetary=0.25),
            update(3, "2024-02-29", customer_id=3, customer_segment="Champion"),
        )
    )
    assert dict(first_df.select("customer_segment", "percentage").collect()) == {
        "Champion": 33.33,
        "Promising": 66.67,
    }
    second_df = job.catch_up(
        updates.deliver(
            update(4, "2024-03-31", monetary=0.5),
            update(5, "2024-01-31", customer_id=2, customer_segment="At Risk"),
            update(6, "2024-03-31", customer_id=3, monetary=None),
        )
    )
    assert second_df.collect() == [("Promising", 3, 100.0, 0.38)]


def test_daily_activity_routes_late_rows_to_side_table_and_counts_distinct_buyers(
    spark, purchases, folder
):
    job = DailyActivity(spark, folder)
    purchases.deliver(
        make_purchase_row(1, "2024-01-01 09:00"),
        make_purchase_row(2, "2024-01-01 10:00", customer_id=2, hours_late=169),
    )
    daily_df = job.catch_up(
        purchases.deliver(make_purchase_row(3, "2024-01-01 11:00", hours_late=168))
    )
    assert daily_df.select(
        "transactions", "buyers", "revenue", "late_rows"
    ).collect() == [(2, 1, 20, 1)]
    assert get_column_values(job.late_purchases.read(), "purchase_id") == [2]


def test_daily_activity_distinguishes_null_from_empty_country_with_guests_duplicates_and_nulls(
    spark, purchases, folder
):
    def make_country_purchase(purchase_id, country, **overrides):
        return *make_purchase_row(purchase_id, "2024-01-01", **overrides)[:-1], country

    job = DailyActivity(spark, folder)
    first_row = make_country_purchase(1, None)
    null_arrival_row = 3, *first_row[1:3], None, first_row[4], "Kestria"
    job.catch_up(
        purchases.deliver(
            first_row,
            first_row,
            make_country_purchase(2, "", customer_id=None),
            null_arrival_row,
        )
    )
    job.catch_up(purchases.deliver(first_row))
    daily_df = job.catch_up(
        purchases.deliver(
            make_country_purchase(4, None),
            make_country_purchase(5, ""),
            make_country_purchase(6, ""),
        )
    )
    metrics_by_country = {
        country: tuple(metrics) for _, country, *metrics in daily_df.collect()
    }
    assert metrics_by_country == {
        None: (2, 1, 20, 0),
        "": (3, 1, 30, 0),
        "Kestria": (0, 0, 0, 0),
    }
    assert sorted(get_column_values(job.sightings.read(), "country"), key=str) == [
        "",
        None,
    ]


def test_late_purchase_merges_two_bursts(spark, purchases, folder):
    job = PurchaseBursts(spark, folder)
    times = ["09:00", "09:00", "09:30", "10:30", "10:31", "10:32", "11:03"]
    rows = [make_purchase_row(i, f"2024-01-01 {time}") for i, time in enumerate(times)]
    assert get_column_values(
        job.catch_up(purchases.deliver(*rows, make_purchase_row(9, "2025-01-01"))),
        "n_purchases",
    ) == [3, 3]
    merged_df = job.catch_up(
        purchases.deliver(make_purchase_row(10, "2024-01-01 10:00"))
    )
    assert merged_df.collect() == [(1, rows[0][2], rows[5][2], 7, 70)]


def test_inactivity_alerts_fire_on_timeout_and_are_retracted_by_late_purchases(
    spark, purchases, folder, eager_compaction
):
    job = InactivityAlerts(spark, folder)

    def deliver_and_get_alerts(row):
        alerts_df = job.catch_up(purchases.deliver(row)).filter("customer_id = 1")
        return sorted(
            (str(alert.alert_day), alert.anomaly_flag) for alert in alerts_df.collect()
        )

    assert deliver_and_get_alerts(make_purchase_row(1, "2024-01-01", "6000")) == []
    assert (
        deliver_and_get_alerts(make_purchase_row(2, "2024-06-29", customer_id=2)) == []
    )
    assert deliver_and_get_alerts(
        make_purchase_row(3, "2024-06-30", customer_id=2)
    ) == [("2024-06-30", GOING_INACTIVE)]
    assert deliver_and_get_alerts(make_purchase_row(4, "2024-10-28", customer_id=2))[
        1:
    ] == [("2024-10-28", CHURNED)]
    assert (
        deliver_and_get_alerts(make_purchase_row(5, "2024-06-30", hours_late=3000))
        == []
    )
    assert job.notices.read().filter("withdrawn").count() == 2


def test_winback_join_matches_when_either_side_arrives_late(
    spark, updates, purchases, folder
):
    job = WinbackMatches(spark, folder)
    updates.deliver(update(1, "2024-01-31", "2024-02-01", customer_segment="At Risk"))
    assert job.catch_up(
        updates.stream, purchases.deliver(make_purchase_row(1, "2025-01-10"))
    ).isEmpty()
    updates.deliver(
        update(2, "2024-12-31", "2025-01-10", customer_segment="About To Sleep")
    )
    purchases.deliver(
        make_purchase_row(2, "2024-03-01 23:59:59"),
        make_purchase_row(3, "2024-03-02"),
        make_purchase_row(1, "2025-01-10"),
    )
    matches_df = job.catch_up(updates.stream, purchases.stream)
    assert sorted(matches_df.select("update_id", "purchase_id").collect()) == [
        (1, 2),
        (2, 1),
    ]


@pytest.mark.parametrize(
    "other_purchases", [0, 5], ids=["mostly warnings", "mostly purchases"]
)
def test_winback_emits_each_pair_once_with_guests_duplicates_and_empty_batches(
    spark, updates, purchases, folder, other_purchases
):
    job = WinbackMatches(spark, folder)
    first_update, second_update = (
        update(i, "2024-01-31", customer_segment="At Risk") for i in (1, 2)
    )
    customer_purchase = make_purchase_row(1, "2024-02-01")
    guest_purchase = make_purchase_row(3, "2024-02-02", customer_id=None)
    unmatched_purchases = [
        make_purchase_row(10 + i, "2024-06-01", customer_id=2)
        for i in range(other_purchases)
    ]
    updates.deliver(
        first_update,
        first_update,
        update(3, "2024-01-31", customer_id=None, customer_segment="At Risk"),
    )
    job.catch_up(
        updates.stream,
        purchases.deliver(customer_purchase, customer_purchase, guest_purchase),
    )
    job.catch_up(updates.deliver(first_update), purchases.deliver(customer_purchase))
    matches_df = job.catch_up(
        updates.deliver(second_update),
        purchases.deliver(
            make_purchase_row(2, "2024-03-01 23:59:59"), *unmatched_purchases
        ),
    )
    assert sorted(matches_df.select("update_id", "purchase_id").collect()) == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]


@pytest.mark.parametrize("days", [[], [5], [90, -40, 0, 6, 13], range(-3000, 3000, 7)])
def test_day_range_filter_includes_all_days_in_range_regardless_of_gap_count(
    spark, days
):
    calendar_df = spark.range(-4000, 4000).selectExpr(
        "id", "date_from_unix_date(int(id)) AS day"
    )
    matched_days = set(
        get_column_values(
            calendar_df.filter(day_range_filter("day", days, before=2, after=3)), "id"
        )
    )
    expected_days = {day + offset for day in days for offset in range(-2, 4)}
    assert matched_days >= expected_days
    assert matched_days == expected_days or len(days) > 100
