"""Test data factories that fill in defaults for any values a test does not specify."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.tables import SCHEMAS, create_literal_table

_DEFAULT_VALUES = {
    "customer_id": 1,
    "frequency": 5,
    "recency": 10,
    "monetary": 100.0,
    "rank_r": 3,
    "rank_f": 3,
    "rank_m": 3,
    "group_rfm": 333,
    "country": "Valdrenia",
    "customer_segment": "Promising",
}


def create_export_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create an RFM export from the given column values, with sequential IDs from 0 and defaults for other columns."""
    rows = (
        dict(zip(columns, values, strict=True))
        for values in zip(*columns.values(), strict=True)
    )
    records = [
        (i, *{**_DEFAULT_VALUES, "customer_id": i, **row}.values())
        for i, row in enumerate(rows)
    ]
    return create_literal_table(spark, records, SCHEMAS["rfm_customers"])


def update(
    update_id: int, scored_on: str, sent_at: str | None = None, **overrides: object
) -> tuple:
    """Build an `rfm_updates` row. `sent_at` defaults to the day after `scored_on`."""
    sent_ts = (
        datetime.fromisoformat(sent_at)
        if sent_at
        else datetime.fromisoformat(scored_on) + timedelta(days=1)
    )
    return (
        update_id,
        date.fromisoformat(scored_on),
        sent_ts,
        *{**_DEFAULT_VALUES, **overrides}.values(),
    )


def make_purchase_row(
    purchase_id: int,
    purchased_at: str,
    amount: str = "10",
    customer_id: int = 1,
    hours_late: float = 0,
) -> tuple:
    """Build a `purchases` row."""
    event_time = datetime.fromisoformat(purchased_at)
    return (
        purchase_id,
        customer_id,
        event_time,
        event_time + timedelta(hours=hours_late),
        Decimal(amount),
        "Valdrenia",
    )


def create_updates_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_literal_table(spark, rows, SCHEMAS["rfm_updates"])


def create_purchases_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_literal_table(spark, rows, SCHEMAS["purchases"])


def get_column_values(df: DataFrame, column: str) -> list:
    """Return a column's values in row order."""
    return [row[column] for row in df.collect()]
