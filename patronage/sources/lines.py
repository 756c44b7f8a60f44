"""Read text files as numbered lines and parse CSV lines into fields.

Spark's CSV reader skips lines of control characters, treats a bare carriage return as a line break and fails on lines
with too many fields. Files are instead read as plain text and parsed uniformly here, so no line can fail a job.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from patronage.operators.joins import join_group_stats
from patronage.sources.folders import write_table

# Matches the contents of a quoted field, excluding the enclosing quotes.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'

_NEXT_FIELD_PATTERN = rf',("{QUOTED_TEXT_PATTERN}"(?=,|\z)|[^,]*+)'


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read a file, or a folder recursively, as one row per ``raw_line`` with its ``file_path`` and ``split_start``."""
    lines_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "value AS raw_line",
    )


def strip_carriage_return(raw_line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(
        raw_line.endswith("\r"), F.left(raw_line, F.length(raw_line) - 1)
    ).otherwise(raw_line)


def write_with_line_numbers(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write scanned lines, or one derived row per line, to a new folder and add ``file_id`` and ``line_no``.

    Large files are read in multiple splits. Line numbers are offset by the line counts of the preceding splits,
    so each file is read once and the lines are never sorted.
    """
    position_columns = {
        "split": F.xxhash64("file_path", "split_start"),
        "id": F.monotonically_increasing_id(),
    }
    stored_df = write_table(lines_df.withColumns(position_columns), f"{folder}/lines")
    split_aggs = F.count("*").alias("size"), F.max("id").alias("id")
    splits_df = stored_df.groupBy("split", "file_path", "split_start").agg(*split_aggs)
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = splits_df.select(
        "split",
        _file_id_from_path(F.col("file_path")),
        (last_line_no - F.col("id")).alias("shift"),
    )
    joined_df = join_group_stats(
        stored_df, write_table(offsets_df, f"{folder}/splits"), ["split"]
    )
    return joined_df.withColumn("line_no", F.col("id") + F.col("shift")).drop(
        *position_columns, "shift", "split_start"
    )


def parse_csv_fields(line: Column) -> Column:
    """Parse a CSV line into an array. Empty fields are null, and a malformed quoted field ends at its first comma."""

    def parse_field(field: Column) -> Column:
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(field.like('"%"'), unquoted)
            .otherwise(field)
        )

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_NEXT_FIELD_PATTERN)),
        parse_field,
    )


def _file_id_from_path(path: Column) -> Column:
    """Extract the file ID (17 for ``17.csv`` or any file under ``file_id=17/``), falling back to a hash of the path."""
    id_text = F.regexp_extract(
        path, r"/(?:file_id=(?=-?\d+/)|(?=\d+\.csv[^/]*\z))(-?\d+)", 1
    )
    return F.coalesce(
        F.nullif(id_text, F.lit("")).try_cast("bigint"), F.xxhash64(path)
    ).alias("file_id")
