"""Customer RFM tables derived from purchases, as of a single date or backfilled as month-end snapshots."""

import calendar
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.models import segments
from patronage.operators.cleaning import clean_customers
from patronage.operators.purchases import compute_month_end_rfm, rfm_from_purchases
from patronage.operators.scoring import rfm_quintile_scores
from patronage.rules import CUSTOMER_COLUMNS, DASHBOARD
from patronage.sources.folders import (
    checkpoint_to_shared_storage,
    list_child_names,
    staging_folder,
    make_folder,
    put_in_place,
    publish_parquet,
)

_SNAPSHOT_SCHEMA = """
    customer_id bigint, frequency int, recency int, monetary double, activity_window string, value_tier string,
    as_of date
"""


def build_customer_table(
    purchases: DataFrame, as_of: date, table_path: str
) -> DataFrame:
    """Overwrite the table with each buyer's RFM measures and country as of the given date, and return it."""
    return publish_parquet(rfm_from_purchases(purchases, as_of), table_path)


def export_from_purchases(
    purchases: DataFrame, previous_export: DataFrame, as_of: date, table_path: str
) -> DataFrame:
    """Write all buyers' scores as of the given date, readable by the report and dashboard as ``Layout.EXPORT``.

    Ranks are exact quintiles, and each rank combination is mapped to its segment in the previous export.
    """
    ranked = rfm_quintile_scores(rfm_from_purchases(purchases, as_of))
    model = segments.fit_segments(clean_customers(previous_export, DASHBOARD))
    predictions = segments.predict_segments_from_ranks(
        checkpoint_to_shared_storage(ranked), model.segments
    )
    scored = predictions.withColumnRenamed("predicted_segment", "customer_segment")
    return publish_parquet(
        scored.select(F.col("customer_id").alias("row_index"), *CUSTOMER_COLUMNS),
        table_path,
    )


def list_month_ends(start: date, end: date) -> list[date]:
    """Return the last day of each month from the month of ``start`` to the month of ``end``, inclusive."""
    months = (
        divmod(i, 12)
        for i in range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    )
    return [
        date(year, month + 1, calendar.monthrange(year, month + 1)[1])
        for year, month in months
    ]


def backfill_months(
    purchases: DataFrame,
    month_ends: Sequence[date],
    table_path: str,
    redo: Collection[date] = (),
) -> DataFrame:
    """Backfill one ``as_of=<month end>`` partition per month end and return the rows of those partitions.

    Existing partitions are skipped unless listed in ``redo``. The rest are computed in one pass and committed
    one complete partition at a time, so rerunning an interrupted job fills in the missing months.
    """
    spark = purchases.sparkSession
    if any(day not in list_month_ends(day, day) for day in month_ends):
        raise ValueError("every month must be given by its last day")
    existing_partitions = set(list_child_names(spark, table_path))
    pending_months = sorted(
        {
            day
            for day in month_ends
            if day in redo or f"as_of={day}" not in existing_partitions
        }
    )
    if pending_months:
        with staging_folder(spark, table_path) as staging_dir:
            compute_month_end_rfm(purchases, pending_months).write.partitionBy(
                "as_of"
            ).parquet(staging_dir)
            for day in pending_months:
                # Spark writes no partition for a month without customers, so create one to mark it as complete.
                make_folder(spark, f"{staging_dir}/as_of={day}")
                put_in_place(
                    spark, f"{staging_dir}/as_of={day}", f"{table_path}/as_of={day}"
                )
    snapshots = (
        spark.read.schema(_SNAPSHOT_SCHEMA)
        .parquet(table_path)
        .filter(F.col("as_of").isin(list(month_ends)))
    )
    return snapshots.select("as_of", *snapshots.drop("as_of").columns)
