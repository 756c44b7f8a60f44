"""Cleaning and type casting of raw customer records.

The operators accept both raw string columns and already typed tables, and pass extra columns through.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.parsing import (
    finite_or_null,
    is_null_marker,
    parse_number,
    parse_integer,
)
from patronage.rules import (
    BATCH,
    CUSTOMER_COLUMNS,
    INDEX_COLUMN,
    MEASURES,
    RANKS,
    ProcessingProfile,
)

_IDENTIFIER_TYPES = {
    "customer_id": "bigint",
    **dict.fromkeys((*RANKS, "group_rfm"), "int"),
}
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def _cast_to_number(name: str, current_type: str) -> Column:
    value = F.col(name)
    if current_type == "string":
        return parse_number(value)
    return (
        value
        if current_type in _INTEGER_TYPES
        else finite_or_null(value.cast("double"))
    )


def _cast_to_integers(
    current_types: dict[str, str], target_types: dict[str, str]
) -> dict[str, Column]:
    casts = {}
    for name, target_type in target_types.items():
        if current_types[name] == "string":
            casts[name] = parse_integer(F.col(name), target_type)
        elif current_types[name] != target_type:
            casts[name] = F.col(name).try_cast(target_type)
    return casts


def _with_parsed_measures(
    records: DataFrame, dtypes: dict[str, str], measures: dict[str, Column]
) -> DataFrame:
    """Replace the measure columns. Strings are parsed inside ``explode`` so downstream filters do not reparse them."""
    if all(dtypes[name] != "string" for name in measures):
        return records.withColumns(measures)
    parsed = F.struct(*(value.alias(name) for name, value in measures.items()))
    columns = [f"parsed.{name}" if name in measures else f"`{name}`" for name in dtypes]
    return records.withColumn("parsed", F.explode(F.array(parsed))).select(columns)


def with_row_index(records: DataFrame) -> DataFrame:
    """Add ``row_index``, a struct of each record's source file ID and line number.

    Reports use it to break ties and to show rows in file order.
    """
    return records.withColumn("row_index", F.struct("file_id", "line_no"))


def drop_index_column(records: DataFrame) -> DataFrame:
    """Drop the unnamed leading index column. It is dropped by name, so this is a no-op if it is absent."""
    return records.drop(INDEX_COLUMN)


def has_segment(profile: ProcessingProfile = BATCH) -> Column:
    """Return whether the segment is neither null nor one of the profile's missing-value markers."""
    segment = F.col("customer_segment")
    return F.isnotnull(segment) & ~segment.isin(*profile.missing_segments)


def filter_valid_segment(
    records: DataFrame, profile: ProcessingProfile = BATCH
) -> DataFrame:
    """Drop rows with a missing segment."""
    return records.filter(has_segment(profile))


def cast_measures(records: DataFrame) -> DataFrame:
    """Cast columns for the batch report: spend to double, and the other numbers to integers, truncating toward zero.

    Non-numeric, non-finite and out-of-range values become null.
    """
    dtypes = dict(records.dtypes)
    measures = _cast_to_integers(dtypes, {"frequency": "int", "recency": "int"})
    measures["monetary"] = _cast_to_number("monetary", dtypes["monetary"]).cast(
        "double"
    )
    return _with_parsed_measures(records, dtypes, measures).withColumns(
        _cast_to_integers(dtypes, _IDENTIFIER_TYPES)
    )


def coerce_measures(records: DataFrame) -> DataFrame:
    """Cast columns for the dashboard, preserving the fractional part of all three measures.

    Non-numeric and non-finite values become null, as do null markers in ``country``.
    """
    dtypes = dict(records.dtypes)
    measures = {name: _cast_to_number(name, dtypes[name]) for name in MEASURES}
    measures["monetary"] = measures["monetary"].cast("double")
    country = F.col("country")
    other_columns = {
        **_cast_to_integers(dtypes, _IDENTIFIER_TYPES),
        "country": F.when(~is_null_marker(country), country),
    }
    return _with_parsed_measures(records, dtypes, measures).withColumns(other_columns)


def has_all_measures() -> Column:
    """Return whether all three measures of a typed row are non-null."""
    return reduce(and_, map(F.isnotnull, MEASURES))


def drop_incomplete(customers: DataFrame) -> DataFrame:
    """Drop typed rows with a null in any of the three measures."""
    return customers.filter(has_all_measures())


def clean_customers(
    records: DataFrame, profile: ProcessingProfile = BATCH
) -> DataFrame:
    """Apply the profile's cleaning steps. Duplicate rows and IDs are kept, and text is not trimmed or case-folded."""
    missing_columns = sorted(set(CUSTOMER_COLUMNS) - set(records.columns))
    if missing_columns:
        raise ValueError(f"customer records lack the columns {missing_columns}")
    valid_records = filter_valid_segment(drop_index_column(records), profile)
    return (
        drop_incomplete(coerce_measures(valid_records))
        if profile.complete_measures
        else cast_measures(valid_records)
    )
