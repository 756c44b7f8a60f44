"""Customer data ingestion for the batch report and the dashboard."""

from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.cleaning import drop_index_column, with_row_index
from patronage.rules import CUSTOMER_COLUMNS
from patronage.sources.deliveries import ParseFn, parse_deliveries


class Layout(StrEnum):
    """Input format: CSV files with columns mapped by position or by header, or a typed Parquet export."""

    POSITION = "position"
    HEADER = "header"
    EXPORT = "export"


def read_input(
    spark: SparkSession, path: str, layout: Layout, parse_fn: ParseFn, scratch_dir: str
) -> DataFrame:
    """Read all records with their ``row_index`` and apply ``parse_fn``.

    CSV input is parsed once, into a table in ``scratch_dir``, which must be a new directory.
    """
    if layout == Layout.EXPORT:
        return parse_fn(spark.read.parquet(path).select("row_index", *CUSTOMER_COLUMNS))
    by_header = layout == Layout.HEADER
    return with_row_index(
        parse_deliveries(
            spark,
            path,
            scratch_dir,
            lambda df: parse_fn(drop_index_column(df)),
            by_header,
        )
    )
