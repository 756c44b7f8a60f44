"""Queries that read, clean and audit the delivered customer files."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import cleaning, quality
from patronage.plans import validation
from patronage.queries import inputs, sql
from patronage.rules import BATCH, DASHBOARD
from patronage.sources.deliveries import read_deliveries
from patronage.sources.folders import new_run_folder


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from a delivery folder as strings, dropping header rows and the index column."""
    return cleaning.drop_index_column(
        read_deliveries(spark, inputs.restore_delivery_folder(spark, data_dir))
    )


READ_CUSTOMERS_SQL = (
    f"{sql.WITH_DELIVERIES} SELECT file_id, {sql.CUSTOMER_COLUMNS_SQL} FROM records"
)


def drop_index_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records directly from the archive, without restoring files, and drop the unnamed index column."""
    return cleaning.drop_index_column(inputs.records(spark, data_dir))


DROP_INDEX_COLUMN_SQL = READ_CUSTOMERS_SQL


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the delivered data."""
    return quality.dataset_shape(inputs.records(spark, data_dir))


DATASET_SHAPE_SQL = (
    f"{sql.WITH_DELIVERIES} SELECT count(*) AS n_rows, 10 AS n_columns FROM records"
)


def filter_valid_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered records that have a segment, leaving the values as strings."""
    return cleaning.filter_valid_segment(drop_index_column(spark, data_dir))


FILTER_VALID_SEGMENT_SQL = f"{READ_CUSTOMERS_SQL} WHERE customer_segment <> 'NULL'"


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivered records for the batch report: require a segment and cast counts to integers."""
    return cleaning.clean_customers(inputs.records(spark, data_dir), BATCH).drop(
        "file_id"
    )


CAST_MEASURES_SQL = (
    f"{sql.WITH_DELIVERIES} SELECT {sql.CUSTOMER_COLUMNS_SQL} FROM typed"
)


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivered records for the dashboard.

    Missing-value markers become null, fractional values are preserved and incomplete rows are dropped.
    """
    return cleaning.clean_customers(inputs.records(spark, data_dir), DASHBOARD).drop(
        "file_id"
    )


COERCE_MEASURES_SQL = (
    f"{sql.WITH_DELIVERIES} SELECT {sql.CUSTOMER_COLUMNS_SQL} FROM coerced"
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each delivered column with its inferred type and counts of missing and non-numeric values."""
    return quality.column_profile(inputs.records(spark, data_dir))


COLUMN_PROFILE_SQL = f"""{sql.WITH_DELIVERIES},
names AS (SELECT unnest({sql.CUSTOMER_COLUMNS_SQL.split(", ")}) AS column_name, unnest(range(2, 12)) AS place),
cells AS (SELECT column_name, fields[place] AS cell FROM lines, names WHERE is_record),
classed AS (
    SELECT *, CASE WHEN cell IS NULL THEN 'null' WHEN cell IN {sql.MISSING_MARKERS_SQL} THEN 'marker'
        WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *') THEN 'integer'
        WHEN {sql.number("cell")} IS NOT NULL THEN 'decimal' ELSE 'other' END AS kind
    FROM cells
)
SELECT column_name, count(*) FILTER (kind = 'null') AS nulls, count(*) FILTER (kind = 'marker') AS markers,
    count(*) FILTER (kind = 'integer') AS integers, count(*) FILTER (kind = 'decimal') AS decimals,
    count(*) FILTER (kind = 'other') AS others, count(DISTINCT cell) AS distinct_values,
    CASE WHEN others > 0 OR integers + decimals = 0 THEN 'string' WHEN decimals > 0 THEN 'double'
        ELSE 'integer' END AS inferred_type
FROM names LEFT JOIN classed USING (column_name) GROUP BY column_name"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each delivered file that remain after batch report and dashboard cleaning."""
    return quality.cleaning_audit(inputs.load_archived_lines(spark, data_dir))


CLEANING_AUDIT_SQL = f"""{sql.WITH_DELIVERIES},
files AS (
    SELECT file_id,
        (SELECT count(*) FROM records WHERE file_id = f.file_id) AS rows_before,
        (SELECT count(*) FROM typed WHERE file_id = f.file_id) AS rows_after,
        (SELECT count(*) FROM coerced WHERE file_id = f.file_id) AS rows_complete
    FROM (SELECT DISTINCT file_id FROM rfm_csv_lines) AS f
)
SELECT file_id, rows_before, rows_after, rows_before - rows_after AS rows_removed, rows_complete FROM files"""


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the delivered lines into accepted and quarantined sets, and return the quarantined lines."""
    return validation.validate_deliveries(
        inputs.load_archived_lines(spark, data_dir), new_run_folder(spark, "validation")
    )


VALIDATE_DELIVERIES_SQL = f"""{sql.WITH_DELIVERIES},
judged AS (
    SELECT file_id, line_no, CASE
        WHEN line_no = 1 THEN CASE WHEN fields[2:] IS DISTINCT FROM ['CustomerID', 'Frequency', 'Recency',
            'Monetary', 'rankR', 'rankF', 'rankM', 'groupRFM', 'Country', 'Customer_Segment'] THEN 'bad_header' END
        WHEN NOT is_record THEN NULL
        WHEN len(fields) <> 11 OR NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*')
            THEN 'field_count'
        WHEN coalesce(customer_segment, '') IN {sql.MISSING_MARKERS_SQL} THEN 'no_segment'
        WHEN list_bool_or([coalesce(x, '') IN {sql.MISSING_MARKERS_SQL} FOR x IN fields[3:5]]) THEN 'missing_measure'
        WHEN list_bool_or([{sql.number("x")} IS NULL FOR x IN fields[3:5]]) THEN 'bad_measure'
        WHEN {sql.number("customer_id")} IS NULL THEN 'bad_id'
    END AS reason, line_text FROM lines
)
FROM judged WHERE reason IS NOT NULL"""


def profile_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label mismatches between the batch report and the dashboard, grouped by label and value pair."""
    return quality.profile_disagreement(inputs.records(spark, data_dir))


PROFILE_DISAGREEMENT_SQL = f"""{sql.WITH_DELIVERIES},
pairs AS (
    SELECT unnest(['activity_window', 'value_tier', 'anomaly_flag']) AS label,
        unnest([b.activity_window, b.value_tier, b.anomaly_flag]) AS batch_value,
        coalesce(unnest([d.activity_window, d.value_tier, d.anomaly_flag]),
            CASE WHEN d.anomaly_flag IS NULL THEN 'dropped' ELSE 'unlabelled' END) AS dashboard_value
    FROM enriched AS b LEFT JOIN loaded AS d USING (row_index)
)
SELECT *, count(*) AS customers FROM pairs WHERE batch_value <> dashboard_value GROUP BY ALL"""
