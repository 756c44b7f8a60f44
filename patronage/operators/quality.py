"""Data quality checks: input profiling, cleaning audits and differences between the processing profiles."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.aggregates import sum_or_zero
from patronage.functions.labels import first_match
from patronage.functions.parsing import (
    is_integer,
    is_null_marker,
    is_missing,
    is_number,
)
from patronage.operators import labelling
from patronage.operators.anomalies import anomaly_flag
from patronage.operators.cleaning import (
    cast_measures,
    clean_customers,
    coerce_measures,
    has_all_measures,
    has_segment,
)
from patronage.operators.grouping import order_by_count_desc
from patronage.rules import (
    BATCH,
    CUSTOMER_COLUMNS,
    DASHBOARD,
    HEADER_NAMES,
    INDEX_COLUMN,
    MEASURES,
)
from patronage.sources.deliveries import (
    FIELDS,
    is_blank,
    is_header,
    is_record,
    split_lines,
)
from patronage.sources.folders import checkpoint_to_shared_storage
from patronage.sources.lines import QUOTED_TEXT_PATTERN
from patronage.sources.tables import create_literal_table

_METADATA_COLUMNS = (INDEX_COLUMN, "file_id", "line_no", "row_index")
_COMPARED_LABELS = ("activity_window", "value_tier", "anomaly_flag")

# Maps each class of raw value to a column type. Order matters: the last class present determines the type.
_VALUE_CLASSES = {
    "nulls": "string",
    "markers": "string",
    "integers": "integer",
    "decimals": "double",
    "others": "string",
}

_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FIELDS) - 1}}}\z"


def _column_count(records: DataFrame) -> Column:
    return F.lit(sum(name not in _METADATA_COLUMNS for name in records.columns)).alias(
        "n_columns"
    )


def dataset_shape(records: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and ``n_columns``, excluding source metadata columns."""
    return records.agg(F.count("*").alias("n_rows"), _column_count(records))


def _all_measures_numeric() -> Column:
    return reduce(and_, (is_number(F.col(name)) for name in MEASURES))


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """Count the records in each archived file before and after each profile's cleaning, including empty files."""
    is_data_row = is_record()
    rows_before = F.count_if(is_data_row)
    rows_after = F.count_if(is_data_row & has_segment(BATCH))
    rows_complete = F.count_if(
        is_data_row & has_segment(DASHBOARD) & _all_measures_numeric()
    )
    return (
        split_lines(lines)
        .groupBy("file_id")
        .agg(
            rows_before.alias("rows_before"),
            rows_after.alias("rows_after"),
            (rows_before - rows_after).alias("rows_removed"),
            rows_complete.alias("rows_complete"),
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Split archived lines into fields and add a validation failure ``reason``, null for valid lines.

    Each line is validated independently, and only the first failing check is reported.
    """
    is_well_formed = F.col("line_text").rlike(_VALID_LINE_PATTERN)
    header_matches = F.array(*CUSTOMER_COLUMNS).eqNullSafe(
        F.lit(list(HEADER_NAMES.values()))
    )
    reason = first_match(
        [
            (is_header(), F.when(~(is_well_formed & header_matches), "bad_header")),
            (is_blank(), None),
            (~is_well_formed, "field_count"),
            (~has_segment(DASHBOARD), "no_segment"),
            (
                reduce(or_, (is_missing(F.col(name)) for name in MEASURES)),
                "missing_measure",
            ),
            (~_all_measures_numeric(), "bad_measure"),
            (~is_number(F.col("customer_id")), "bad_id"),
        ]
    )
    return split_lines(lines).withColumn("reason", reason)


def _classify_value(text: Column) -> Column:
    """Return the index in ``_VALUE_CLASSES`` of a raw string value's class."""
    return first_match(
        [
            (F.isnull(text), 0),
            (is_integer(text), 2),
            (is_number(text), 3),
            (is_null_marker(text), 1),
        ],
        4,
    )


def _infer_column_type(value_class: Column) -> Column:
    """Aggregate a column's value classes into the narrowest type that can represent all its values."""
    return F.get(
        F.lit(list(_VALUE_CLASSES.values())), F.coalesce(F.max(value_class), F.lit(0))
    )


def inferred_schema(records: DataFrame) -> DataFrame:
    """Return each input column's ``inferred_type`` (integer, double or string), ignoring nulls and null markers."""
    types = records.agg(
        *(
            _infer_column_type(_classify_value(F.col(name))).alias(name)
            for name in CUSTOMER_COLUMNS
        )
    )
    return types.unpivot([], types.columns, "column_name", "inferred_type")


def column_profile(records: DataFrame) -> DataFrame:
    """Return each input column's counts by value class, distinct count and inferred type."""
    value_counts = (
        records.unpivot([], list(CUSTOMER_COLUMNS), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    all_columns = create_literal_table(
        records.sparkSession, zip(CUSTOMER_COLUMNS), "column_name string"
    )
    classified = value_counts.withColumn(
        "class", _classify_value(F.col("text"))
    ).unionByName(all_columns, allowMissingColumns=True)
    value_class = F.col("class")
    count = F.col("count")
    return classified.groupBy("column_name").agg(
        *(
            sum_or_zero(F.when(value_class == i, count)).alias(name)
            for i, name in enumerate(_VALUE_CLASSES)
        ),
        F.count("text").alias("distinct_values"),
        _infer_column_type(value_class).alias("inferred_type"),
    )


def duplicate_customer_audit(export: DataFrame) -> DataFrame:
    """Return the export's duplicate customer ids with their row, version and segment counts."""
    versions = (
        cast_measures(export.filter(F.isnotnull("customer_id")))
        .groupBy(*CUSTOMER_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("row_index").alias("first"),
            F.max("row_index").alias("last"),
        )
    )
    customers = versions.groupBy("customer_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.count_distinct(F.when(has_segment(BATCH), F.col("customer_segment"))).alias(
            "n_segments"
        ),
        F.min("first").alias("first_row"),
        F.max("last").alias("last_row"),
    )
    return customers.filter("n_rows > 1")


def spelling_variants(export: DataFrame) -> DataFrame:
    """Find countries and segments that differ from a more common value only in case, padding or Unicode form.

    The reports compare strings exactly, so a variant's ``n_rows`` are not counted under its ``usual_spelling``.
    """
    spellings = export.unpivot(
        [], ["country", "customer_segment"], "column_name", "spelling"
    )
    counts = spellings.groupBy(spellings.columns).agg(F.count("*").alias("n_rows"))
    variant_window = Window.partitionBy(
        "column_name", F.collate(F.trim("spelling"), "UNICODE_CI")
    )
    canonical_spelling = F.first("spelling").over(
        variant_window.orderBy(order_by_count_desc("n_rows", "spelling"))
    )
    with_canonical = counts.filter(~is_missing(F.col("spelling"))).withColumn(
        "usual_spelling", canonical_spelling
    )
    return with_canonical.filter("spelling != usual_spelling")


def _parse_with_both_profiles(records: DataFrame) -> DataFrame:
    """Parse the measures of each record that passes batch cleaning into ``batch`` and ``dashboard`` structs.

    ``dashboard`` is null if the dashboard profile drops the record.
    """
    batch = clean_customers(
        records.withColumn("delivered", F.struct(*CUSTOMER_COLUMNS)), BATCH
    )
    dashboard = coerce_measures(
        batch.select(F.struct(*MEASURES).alias("batch"), "delivered.*")
    )
    is_valid_for_dashboard = has_segment(DASHBOARD) & has_all_measures()
    return dashboard.select(
        "batch", F.when(is_valid_for_dashboard, F.struct(*MEASURES)).alias("dashboard")
    )


def profile_disagreement(records: DataFrame) -> DataFrame:
    """Count the records that the batch report and the dashboard label differently.

    Both parsed versions of a record stay on one row, so the comparison needs no join on customer id.
    """
    parsed = checkpoint_to_shared_storage(_parse_with_both_profiles(records))
    batch = parsed.select("batch.*", "dashboard")
    batch = anomaly_flag(labelling.value_tier(labelling.activity_window(batch)))
    combined = batch.select(
        F.struct(*_COMPARED_LABELS).alias("batch"), "dashboard", "dashboard.*"
    )
    combined = anomaly_flag(
        labelling.value_tier_bounded(labelling.activity_window_bounded(combined))
    )

    def build_label_pair(label: str) -> Column:
        dashboard_value = F.when(F.isnull("dashboard"), "dropped").otherwise(
            F.coalesce(label, F.lit("unlabelled"))
        )
        batch_value = F.col("batch")[label]
        return F.struct(
            F.lit(label).alias("label"),
            batch_value.alias("batch_value"),
            dashboard_value.alias("dashboard_value"),
        )

    mismatches = combined.select(
        F.inline(F.array(*map(build_label_pair, _COMPARED_LABELS)))
    ).filter("batch_value != dashboard_value")
    return mismatches.groupBy(mismatches.columns).agg(F.count("*").alias("customers"))
