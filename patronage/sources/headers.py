"""Parse customer CSV files with varying layouts, mapping columns by each file's header.

These files come from spreadsheets and exports, so quoted values may contain line breaks. Spark's multi-line reader
processes each file in a single task. This module reads lines in parallel and then reassembles them into records.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from patronage.operators.joins import join_group_stats
from patronage.rules import HEADER_NAMES, INDEX_COLUMN, RANKS
from patronage.sources.folders import write_table
from patronage.sources.lines import (
    QUOTED_TEXT_PATTERN,
    parse_csv_fields,
    write_with_line_numbers,
    strip_carriage_return,
)
from patronage.sources.tables import create_literal_table

LINES_PER_TASK = 200_000

_OPTIONAL_COLUMNS = (*RANKS, "group_rfm")
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT_PATTERN}\z'
)


class HeaderBindingResult(NamedTuple):
    """Parsed records and rejected files.

    ``records`` holds the rows of accepted files as strings. ``refused`` lists each rejected file with its missing
    (``lacks``) and duplicate (``repeats``) columns.
    """

    records: DataFrame
    refused: DataFrame


def bind_headers(
    lines_df: DataFrame, folder: str, lines_per_task: int = LINES_PER_TASK
) -> HeaderBindingResult:
    """Parse scanned lines using each file's header row, writing intermediate tables to a new folder.

    Column names must match exactly and unknown columns are ignored. Missing rank and score group columns are null.
    A file is rejected entirely if it is missing any other of the ten columns or has one of the ten more than once.
    """
    headers_df, records_df = _assemble_multiline_rows(
        write_with_line_numbers(lines_df, folder), folder, lines_per_task
    )
    fields = F.col("fields")
    known_headers = F.lit(list(HEADER_NAMES.values()))
    required_headers = [
        header for name, header in HEADER_NAMES.items() if name not in _OPTIONAL_COLUMNS
    ]
    unnamed_index = F.when(F.isnull(F.get(fields, 0)), 0)
    layouts_df = headers_df.select(
        "file",
        "file_path",
        F.array_except(F.lit(required_headers), fields).alias("lacks"),
        F.filter(
            known_headers,
            lambda name: F.size(F.filter(fields, lambda field: field == name)) > 1,
        ).alias("repeats"),
        F.array(
            unnamed_index,
            *(F.array_position(fields, name) - 1 for name in HEADER_NAMES.values()),
        ).alias("places"),
    )
    layouts_df = write_table(layouts_df, f"{folder}/layouts")
    is_valid = F.size("lacks") + F.size("repeats") == 0
    valid_df = join_group_stats(
        records_df, layouts_df.filter(is_valid).select("file", "places"), ["file"]
    )
    columns = (
        F.get(fields, F.col("places")[i].cast("int")).alias(name)
        for i, name in enumerate([INDEX_COLUMN, *HEADER_NAMES])
    )
    return HeaderBindingResult(
        valid_df.select("file_id", "line_no", *columns),
        layouts_df.filter(~is_valid).drop("file", "places"),
    )


def _assemble_multiline_rows(
    lines_df: DataFrame, folder: str, lines_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Return the headers and the records, each with its ``fields`` and starting ``line_no``.

    Only headers and multi-line records are materialized again. Single-line records are read in place.
    """
    raw_line = F.col("raw_line")
    line_no = F.col("line_no")
    file_keys = ["file", "file_id"]
    # A path is often longer than a line, so keep it only on the header and use its hash as the sort and join key.
    lines_df = lines_df.withColumns(
        {
            "file": F.xxhash64("file_path"),
            "file_path": F.when(line_no == 1, F.col("file_path")),
        }
    )
    marked_df = _add_row_starts(lines_df, folder, lines_per_task)
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", raw_line)))["raw_line"], "\n"
    )
    is_single_line_record = (
        (line_no > 1) & (F.col("row_start") == line_no) & ~F.col("opens")
    )
    grouped_lines = marked_df.filter(~is_single_line_record).groupBy(
        *file_keys, "row_start"
    )
    merged_df = grouped_lines.agg(
        merged_text.alias("raw_line"), F.max("file_path").alias("file_path")
    )
    merged_df = write_table(
        merged_df.withColumnRenamed("row_start", "line_no"), f"{folder}/joined"
    )
    records_df = (
        marked_df.filter(is_single_line_record)
        .select(merged_df.columns)
        .union(merged_df.filter(line_no > 1))
    )
    text = strip_carriage_return(raw_line)
    columns = *file_keys, line_no, parse_csv_fields(text).alias("fields")
    return merged_df.filter(line_no == 1).select(
        "file_path", *columns
    ), records_df.filter(F.trim(text) != "").select(*columns)


def _add_row_starts(lines_df: DataFrame, folder: str, lines_per_task: int) -> DataFrame:
    """Add ``row_start``, the number of the last line at or before this one that does not begin inside quotes.

    The quote state depends on all earlier lines. To run in parallel, each chunk of lines (``stretch``) is evaluated
    for both possible initial states, ``outside`` and ``inside`` quotes. The last lines of the preceding chunks then
    determine which state applies.
    """
    raw_line = F.col("raw_line")
    line_no = F.col("line_no")
    states = ("outside", "inside")
    chunk_window = Window.partitionBy("file", "stretch").orderBy("line_no")

    def get_last_row_start(state: str) -> Column:
        starts_in_quotes = F.lag(f"open_{state}", 1, state == "inside").over(
            chunk_window
        )
        return F.max(F.when(~starts_in_quotes, line_no)).over(chunk_window)

    states_df = lines_df.withColumns(
        {
            "stretch": F.floor((line_no - 1) / lines_per_task),
            "opens": raw_line.rlike(_UNCLOSED_QUOTE_PATTERN),
            "stays_open": F.concat(F.lit('"'), raw_line).rlike(_UNCLOSED_QUOTE_PATTERN),
        }
    )
    states_df = states_df.withColumns(
        {
            f"open_{state}": _is_quote_open_after(chunk_window, state == "inside")
            for state in states
        }
    )
    states_df = states_df.withColumns(
        {state: get_last_row_start(state) for state in states}
    )
    # Materialize this flag so Parquet can skip every page that contains no chunk boundary.
    states_df = write_table(
        states_df.withColumn("ends_stretch", line_no % lines_per_task == 0),
        f"{folder}/steps",
    )

    file_window = Window.partitionBy("file").orderBy("stretch")
    row_start_in_chunk = F.when(F.col("begins_open"), F.col("inside")).otherwise(
        F.col("outside")
    )
    later_chunks_df = (
        states_df.filter("ends_stretch")
        .withColumns(
            {"opens": F.col("open_outside"), "stays_open": F.col("open_inside")}
        )
        .withColumn("ends_open", _is_quote_open_after(file_window, False))
        .withColumn("begins_open", F.lag("ends_open", 1, False).over(file_window))
        .select(
            "file",
            F.col("stretch") + 1,
            "ends_open",
            F.max(row_start_in_chunk).over(file_window),
        )
    )
    # Every file's first chunk begins outside quotes, so one row with a null file key covers them all.
    schema = "continued_file bigint, stretch bigint, begins_open boolean, earlier_start bigint"
    first_chunk_df = create_literal_table(
        lines_df.sparkSession, [(None, 0, False, None)], schema
    )
    initial_states_df = write_table(
        first_chunk_df.union(later_chunks_df), f"{folder}/beginnings"
    )
    states_df = states_df.withColumn(
        "continued_file", F.when(F.col("stretch") > 0, F.col("file"))
    )
    resolved_df = join_group_stats(
        states_df, initial_states_df, ["continued_file", "stretch"]
    )
    return resolved_df.withColumn(
        "row_start", F.coalesce(row_start_in_chunk, "earlier_start")
    )


def _is_quote_open_after(window: WindowSpec, initially_open: bool) -> Column:
    """Return whether a quote is open after each row, based on its ``opens`` and ``stays_open`` flags.

    Each row preserves the state, toggles it, or sets it unconditionally. The current state is therefore the last
    value set, inverted if an odd number of toggles followed.
    """
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    has_odd_toggles = F.count_if(opens & ~stays_open).over(window) % 2 == 1
    base_state = F.last(
        F.when(opens == stays_open, opens != has_odd_toggles), ignorenulls=True
    ).over(window)
    return F.coalesce(base_state, F.lit(initially_open)) != has_odd_toggles
