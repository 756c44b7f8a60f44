"""Read and restore the customer CSV files delivered by the branches.

Each file has a header followed by one record per line: an unnamed index and the ten customer columns.
Quotes inside a quoted field are escaped by doubling, and backslashes are literal. Empty fields and
missing trailing fields are read as null, extra fields are ignored and blank lines are skipped.

Deliveries are also archived as a table of ``(file_id, line_no, line_text)``. Both formats produce the same
records: ``file_id``, plus the index column and the ten customer columns as strings.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from patronage.rules import CUSTOMER_COLUMNS, HEADER_NAMES, INDEX_COLUMN
from patronage.sources.dialect import CSV_DIALECT
from patronage.sources.feeds import BATCH_BYTES, create_file_stream_reader
from patronage.sources.folders import new_run_folder, write_table
from patronage.sources.headers import bind_headers
from patronage.sources.lines import (
    parse_csv_fields,
    write_with_line_numbers,
    scan_lines,
    strip_carriage_return,
)

# A transform that parses string fields into typed values. It must keep all rows and pass through unknown columns.
ParseFn = Callable[[DataFrame], DataFrame]

FIELDS = (INDEX_COLUMN, *CUSTOMER_COLUMNS)

_HEADERS = ("", *HEADER_NAMES.values())


def read_deliveries(
    spark: SparkSession, path: str, by_header: bool = False
) -> DataFrame:
    """Read the records from a delivered file, or from all files under a folder. Large files are read in parallel.

    With ``by_header``, each file's columns may be in any order and quoted values may contain line breaks. In that
    mode, a missing or duplicate column raises ``ValueError``.
    """
    records_df = parse_deliveries(
        spark, path, new_run_folder(spark, "records"), lambda df: df, by_header
    )
    return records_df.select("file_id", *FIELDS)


def parse_deliveries(
    spark: SparkSession,
    path: str,
    folder: str,
    parse_fn: ParseFn,
    by_header: bool = False,
) -> DataFrame:
    """Read delivered records, apply ``parse_fn`` and write the result, including ``line_no``, to a new folder."""
    if spark.read.text(
        path, pathGlobFilter="*.parquet", recursiveFileLookup=True
    ).inputFiles():
        raise ValueError(f"{path} holds Parquet files, not delivered CSV files")
    scanned_df = scan_lines(spark.read, path)
    if not by_header:
        return parse_scanned_lines(scanned_df, folder, parse_fn)
    bound_files = bind_headers(scanned_df, folder)
    if rejected_file := bound_files.refused.first():
        raise ValueError(
            f"{rejected_file.file_path} lacks the columns {rejected_file.lacks} and repeats {rejected_file.repeats}"
        )
    return write_table(parse_fn(bound_files.records), f"{folder}/parsed")


def parse_scanned_lines(
    scanned_df: DataFrame, folder: str, parse_fn: ParseFn
) -> DataFrame:
    """Split lines into positional fields, parse and write them in a single pass, and return the data records."""
    lines_df = (
        split_lines(_to_archive_format(scanned_df))
        .withColumn("blank", is_blank())
        .drop("line_text")
    )
    return (
        write_with_line_numbers(parse_fn(lines_df), folder)
        .filter(~is_header() & ~F.col("blank"))
        .drop("blank", "file_path")
    )


def watch_deliveries(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the lines of the files under a folder. Each new file is read once, within a single micro-batch."""
    return scan_lines(create_file_stream_reader(spark, batch_bytes), folder)


def read_by_header(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """Read files that share a header with Spark's built-in CSV reader, for exploration. Extra columns pass through.

    A file with a mismatched header raises an error. With ``infer``, Spark makes an extra pass to infer the schema;
    otherwise all columns are strings.
    """
    reader = spark.read.options(
        **CSV_DIALECT, header=True, multiLine=True, recursiveFileLookup=True
    )
    inferred_schema = reader.csv(path, inferSchema=infer).schema
    # Spark validates each header against the schema, so reset the auto-generated index column name to empty.
    header_schema = StructType(
        [
            StructField(
                "" if field.name == INDEX_COLUMN else field.name, field.dataType
            )
            for field in inferred_schema
        ]
    )
    df = reader.csv(path, header_schema, enforceSchema=False).toDF(
        *inferred_schema.names
    )
    return df.withColumnsRenamed(
        {header: name for name, header in HEADER_NAMES.items()}
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered files into the archive format, with 1-based line numbers."""
    lines_df = write_with_line_numbers(
        _to_archive_format(scan_lines(spark.read, path)), new_run_folder(spark, "lines")
    )
    return lines_df.select("file_id", "line_no", "line_text")


def _to_archive_format(scanned_df: DataFrame) -> DataFrame:
    return scanned_df.withColumn(
        "line_text", strip_carriage_return(F.col("raw_line"))
    ).drop("raw_line")


def is_header() -> Column:
    """Return a predicate that matches the header line of each archived file."""
    return F.col("line_no") == 1


def is_blank() -> Column:
    """Return a predicate that matches archived lines that are empty or contain only spaces."""
    return F.trim("line_text") == ""


def is_record() -> Column:
    """Return a predicate that matches archived lines that contain a data record."""
    return ~is_header() & ~is_blank()


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Add one column per CSV field to every archived line, including headers and blank lines."""
    # Use a generator (explode) so each line is split once. A projection would be re-evaluated by every downstream filter.
    split_df = lines_df.withColumn(
        "fields", F.explode(F.array(parse_csv_fields(F.col("line_text"))))
    )
    return split_df.selectExpr(
        "* EXCEPT (fields)",
        *(f"get(fields, {i}) AS {name}" for i, name in enumerate(FIELDS)),
    )


def parse_archived_records(lines_df: DataFrame) -> DataFrame:
    """Parse records directly from archived lines, without restoring the CSV files."""
    return split_lines(lines_df.filter(is_record())).select("file_id", *FIELDS)


def restore_files(
    lines_df: DataFrame, folder: str, lines_per_file: int = 1_000_000
) -> str:
    """Write archived deliveries to a new folder as CSV files, one per ``file_id``, and return the folder path.

    A delivery longer than ``lines_per_file`` is split into multiple files, each with its own header,
    so that a very large delivery is not written by a single task.
    """
    partition_cols = ["file_id", "part"]
    is_first_line = (
        F.row_number().over(Window.partitionBy(partition_cols).orderBy("line_no")) == 1
    )
    missing_header = F.when(is_first_line & ~is_header(), ",".join(_HEADERS))
    # Readers treat one trailing carriage return as part of the line terminator, so add a second to preserve it.
    line = F.col("line_text")
    line_suffix = F.when(line.endswith("\r"), "\r").otherwise("")
    (
        lines_df.filter(~is_blank())
        .withColumn("part", F.floor((F.col("line_no") - 1) / lines_per_file))
        .withColumn(
            "text", F.concat_ws("\n", missing_header, F.concat(line, line_suffix))
        )
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "text")
        .write.partitionBy(partition_cols)
        .text(folder)
    )
    return folder
