"""Schemas and readers for the five input tables, each a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CUSTOMER_SCHEMA = """
    customer_id bigint, frequency int, recency int, monetary double,
    rank_r int, rank_f int, rank_m int, group_rfm int, country string, customer_segment string
"""

SCHEMAS = {
    # Scored customer export, typed but not cleaned. Only row_index is unique.
    "rfm_customers": f"row_index bigint, {CUSTOMER_SCHEMA}",
    # Archive of delivered customer files, one row per line.
    "rfm_csv_lines": "file_id bigint, line_no bigint, line_text string",
    # Feed of score updates. Rows with the same update_id are duplicates.
    "rfm_updates": f"update_id bigint, scored_on date, sent_at timestamp_ntz, {CUSTOMER_SCHEMA}",
    # Purchases and refunds. Rows with the same purchase_id are duplicates.
    "purchases": """
        purchase_id bigint, customer_id bigint, purchased_at timestamp_ntz, received_at timestamp_ntz,
        amount decimal(12,2), country string
    """,
    # Dashboard filters saved by analysts.
    "saved_selections": """
        selection_id bigint, segments array<string>, countries array<string>, tiers array<string>,
        id_search string
    """,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as a list of labels. Uses Arrow to avoid a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
