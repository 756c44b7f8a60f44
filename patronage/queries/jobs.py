"""End-to-end batch report and dashboard jobs, each run on a folder of delivered files."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.selection import AllExcept, Selection
from patronage.plans import batch_report, dashboard
from patronage.queries import inputs, sql
from patronage.queries.reports import SUMMARY_COLUMNS
from patronage.sources.folders import new_run_folder

# Preset filter selection used by the dashboard refresh and export jobs in this module.
STANDING_SELECTION = Selection(
    segments=AllExcept(["Champion"]),
    countries=AllExcept(["Norhavel"]),
    tiers=AllExcept(["High Value"]),
    id_search="12|7$",
)

_ADMITTED = "customer_segment <> 'Champion' AND country <> 'Norhavel' AND value_tier <> 'High Value'"
_FOUND = "regexp_matches(customer_id::VARCHAR, '12|7$')"


def batch_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean, label and flag the delivered customers, write every report and return the summary."""
    delivery_dir = inputs.restore_delivery_folder(spark, data_dir)
    return batch_report.run_batch_report(
        spark, delivery_dir, new_run_folder(spark, "reports")
    )


BATCH_REPORT_JOB_SQL = f"""{sql.WITH_DELIVERIES}
SELECT (SELECT count(*) FROM records) AS rows_read, (SELECT count(*) FROM records) - count(*) AS rows_removed,
    10 AS n_columns, {SUMMARY_COLUMNS}
FROM enriched"""


def dashboard_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into the table that every dashboard panel reads, and return it."""
    delivery_dir = inputs.restore_delivery_folder(spark, data_dir)
    table_path = f"{new_run_folder(spark, 'dashboard')}/customers"
    return dashboard.load_dashboard(spark, delivery_dir, table_path).select(
        *dashboard.DISPLAY_COLUMNS
    )


DASHBOARD_LOAD_JOB_SQL = f"{sql.WITH_DELIVERIES} SELECT {sql.CUSTOMER_COLUMNS_SQL}, {sql.LABEL_COLUMNS_SQL} FROM loaded"


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files, write every panel for the preset selection and return the KPIs."""
    output_dir = new_run_folder(spark, "dashboard")
    customers_df = dashboard.get_or_load_customers(
        spark,
        inputs.restore_delivery_folder(spark, data_dir),
        f"{output_dir}/customers",
    )
    return dashboard.refresh_dashboard(
        customers_df, output_dir, **vars(STANDING_SELECTION)
    )


DASHBOARD_REFRESH_JOB_SQL = f"""{sql.WITH_DELIVERIES}
SELECT {sql.KPIS}, {sql.LOYALTY_RATES},
    count(*) FILTER ({_FOUND}) AS shown, (SELECT count(*) FROM loaded) AS total
FROM loaded WHERE {_ADMITTED}"""


def export_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the preset selection's flagged customers as CSV, sorted by flag, and read the export back."""
    customers_df = dashboard.prepare_dashboard_customers(
        spark, inputs.restore_delivery_folder(spark, data_dir)
    )
    return dashboard.export_flagged(
        customers_df, new_run_folder(spark, "exports"), STANDING_SELECTION
    )


EXPORT_FLAGGED_SQL = (
    f"{DASHBOARD_LOAD_JOB_SQL} WHERE {_ADMITTED} AND anomaly_flag <> 'NORMAL'"
)


def export_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customers matching the preset selection's filters and ID search, and read the export back."""
    customers_df = dashboard.prepare_dashboard_customers(
        spark, inputs.restore_delivery_folder(spark, data_dir)
    )
    return dashboard.export_selection(
        customers_df, new_run_folder(spark, "exports"), STANDING_SELECTION
    )


EXPORT_SELECTION_SQL = f"{DASHBOARD_LOAD_JOB_SQL} WHERE {_ADMITTED} AND {_FOUND}"
