"""Tables maintained incrementally from the score feed: the latest customer record and the segment history.

Both jobs apply the feed in batches of whole months, ordered by ``sent_at``. They can be interrupted at any
point and rerun on the same feed or an extended one: only unapplied batches are processed.
A run scans the feed twice regardless of the number of batches, and writes only what those batches change.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.cleaning import cast_measures
from patronage.operators.ordering import latest_rows
from patronage.operators.score_feed import (
    SCORE_ORDER,
    get_daily_segments,
    build_segment_periods,
)
from patronage.sources.folders import scratch_folder
from patronage.sources.incremental import IncrementalTable, merge_by_latest_batch
from patronage.sources.tables import CUSTOMER_SCHEMA

_RECORD_SCHEMA = f"{CUSTOMER_SCHEMA}, scored_on date, update_id bigint"
_SCORING_SCHEMA = (
    "customer_id bigint, scored_on date, update_id bigint, customer_segment string"
)
_PERIOD_SCHEMA = """
    customer_id bigint, valid_from date, valid_to date, customer_segment string, is_current boolean,
    scorings bigint
"""


@contextmanager
def pending_batches(
    updates: DataFrame, applied: set[str], months: int
) -> Iterator[list[tuple[str, DataFrame]]]:
    """Yield a list of ``(label, batch)`` pairs for the ``sent_at`` periods not yet applied, oldest first.

    A label includes the period's row count, so a period that has grown since it was applied is reprocessed.
    Batches are staged in one temporary partition per period and are only valid inside the ``with`` block.
    """
    spark = updates.sparkSession
    with_period = updates.withColumn(
        "period", F.expr(f"(year(sent_at) * 12 + month(sent_at) - 1) div {months}")
    )
    period_stats = sorted(
        with_period.groupBy("period")
        .agg(F.min("sent_at"), F.max("sent_at"), F.count("*"))
        .collect()
    )
    labels = {
        period: f"{start:%Y%m%d}-{end:%Y%m%d}-{row_count}"
        for period, start, end, row_count in period_stats
    }
    pending = {
        period: label for period, label in labels.items() if label not in applied
    }
    with scratch_folder(spark, "pending-updates") as scratch_dir:
        if pending:
            with_period.filter(F.col("period").isin(*pending)).write.partitionBy(
                "period"
            ).parquet(scratch_dir)
        reader = spark.read.schema(updates.schema)
        yield [
            (label, reader.parquet(f"{scratch_dir}/period={period}"))
            for period, label in pending.items()
        ]


def open_customer_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Open the customer table, which keeps the latest score in any batch. Any score supersedes the export row."""
    keep_latest = partial(latest_rows, keys=["customer_id"], order=SCORE_ORDER)
    return IncrementalTable(
        spark,
        f"{folder}/customers",
        _RECORD_SCHEMA,
        keep_latest,
        sorted_by="customer_id",
    )


def open_rejected_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Open the table of export rows and updates rejected for a null ``customer_id``."""
    schema = f"row_index bigint, {_RECORD_SCHEMA}"
    return IncrementalTable(
        spark,
        f"{folder}/rejects",
        schema,
        lambda df: df.dropDuplicates(["row_index", "update_id"]),
    )


def merge_customer_updates(
    export: DataFrame, updates: DataFrame, folder: str, months_per_batch: int = 1
) -> DataFrame:
    """Load the export once, upsert the updates, and return the stored table with one row per customer."""
    spark = export.sparkSession
    customers = open_customer_table(spark, folder)
    rejects = open_rejected_table(spark, folder)

    def upsert(records: DataFrame, order_by: tuple[str, ...], label: str) -> None:
        # Write the customer table last, because its commit marks the batch label as applied.
        rejects.add(records.filter(F.isnull("customer_id")), label)
        valid_records = cast_measures(records.filter(F.isnotnull("customer_id")))
        customers.add(latest_rows(valid_records, ["customer_id"], order_by), label)

    upsert(export, ("row_index",), "export")
    with pending_batches(updates, customers.labels(), months_per_batch) as batches:
        for label, batch in batches:
            upsert(batch.drop("sent_at"), SCORE_ORDER, label)
    return customers.read()


def open_history_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Open the SCD Type 2 segment history. A batch replaces all validity periods of the customers it contains."""
    return IncrementalTable(
        spark, f"{folder}/history", _PERIOD_SCHEMA, merge_by_latest_batch("customer_id")
    )


def update_segment_history(
    updates: DataFrame, folder: str, months_per_batch: int = 1
) -> DataFrame:
    """Merge the updates into the stored segment history and return it.

    A late-arriving score can split a period and a correction can merge two, which cannot be derived from the
    periods alone. Daily segments are therefore stored too, and affected customers' periods are rebuilt from them.
    """
    spark = updates.sparkSession
    keep_latest = partial(
        latest_rows, keys=["customer_id", "scored_on"], order=["update_id"]
    )
    scorings = IncrementalTable(
        spark,
        f"{folder}/scorings",
        _SCORING_SCHEMA,
        keep_latest,
        sorted_by="customer_id",
    )
    history = open_history_table(spark, folder)
    with pending_batches(updates, history.labels(), months_per_batch) as batches:
        for label, batch in batches:
            affected_ids = scorings.add(get_daily_segments(batch), label).select(
                "customer_id"
            )
            history.add(build_segment_periods(scorings.read(keys=affected_ids)), label)
    return history.read()
