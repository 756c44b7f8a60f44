"""Input table loaders and reference dates shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.anomalies import anomaly_flag
from patronage.operators.cleaning import clean_customers
from patronage.operators.labelling import enrich_customers
from patronage.operators.selection import facet_filter
from patronage.rules import DASHBOARD
from patronage.sources.deliveries import parse_archived_records, restore_files
from patronage.sources.folders import new_run_folder
from patronage.sources.tables import read_table

# Snapshot date of the RFM export, date range of the purchase reports, and cutoff date for predictions.
EXPORT_DAY = date(2023, 12, 31)
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2025, 6, 30)
PREDICTION_CUTOFF = date(2025, 3, 31)


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scored RFM export without cleaning it."""
    return read_table(spark, data_dir, "rfm_customers")


def load_cleaned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export and clean it for the batch report."""
    return clean_customers(export(spark, data_dir))


def load_flagged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned export and add anomaly flags."""
    return anomaly_flag(load_cleaned_customers(spark, data_dir))


def load_dashboard_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export and clean, label and flag it for the dashboard."""
    return enrich_customers(export(spark, data_dir), DASHBOARD)


def view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dashboard view with all filter options selected: customers with a non-null country and tier."""
    return facet_filter(load_dashboard_customers(spark, data_dir))


def load_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived raw lines of the delivered files."""
    return read_table(spark, data_dir, "rfm_csv_lines")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived lines into records with string fields."""
    return parse_archived_records(load_archived_lines(spark, data_dir))


def restore_delivery_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the delivered files from the archive into a new folder and return its path."""
    return restore_files(
        load_archived_lines(spark, data_dir), new_run_folder(spark, "deliveries")
    )


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed of RFM score updates."""
    return read_table(spark, data_dir, "rfm_updates")


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchases table, including refunds."""
    return read_table(spark, data_dir, "purchases")


def saved_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dashboard filter selections saved by analysts."""
    return read_table(spark, data_dir, "saved_selections")
