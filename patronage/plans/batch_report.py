"""Batch report job: build a directory of report tables from delivered CSV files or a typed export."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import anomalies, cleaning, reports
from patronage.operators.joins import as_scalar_subqueries
from patronage.operators.labelling import label_customers
from patronage.operators.panels import preview_customers
from patronage.operators.quality import dataset_shape, inferred_schema
from patronage.plans.intake import Layout, read_input
from patronage.rules import CUSTOMER_COLUMNS, DEFAULT_RULES, AnomalyRules
from patronage.sources.folders import (
    publishing,
    scratch_folder,
    write_table,
    write_tables,
)

REPORT_FOLDER = "batch_report"

_NUMERIC_COLUMNS = [
    name for name in CUSTOMER_COLUMNS if name not in ("country", "customer_segment")
]
_CUSTOMER_REPORTS = (
    reports.segment_distribution,
    reports.activity_distribution,
    reports.top_frequent_buyers,
    reports.top_spenders,
    reports.country_profile,
    reports.rfm_group_patterns,
    reports.value_tier_profile,
    reports.loyalty_profile,
    anomalies.anomaly_distribution,
    anomalies.flagged_preview,
)


def run_batch_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: AnomalyRules = DEFAULT_RULES,
    layout: Layout = Layout.POSITION,
) -> DataFrame:
    """Write every report as a table under ``output_dir/batch_report`` and return the one-row summary.

    The files are parsed once into a temporary table, from which each report reads only the columns it needs.
    All tables are published together, replacing any previous report.
    """
    target_dir = f"{output_dir}/{REPORT_FOLDER}"
    with scratch_folder(spark, "parsed-deliveries") as scratch_dir, publishing(
        spark, target_dir
    ) as staging_dir:
        parsed = read_input(spark, input_dir, layout, _typed_losslessly, scratch_dir)
        records = parsed.select("row_index", *map(_as_delivered, CUSTOMER_COLUMNS))
        cleaned = cleaning.filter_valid_segment(
            parsed.select("row_index", *CUSTOMER_COLUMNS)
        )
        thresholds = write_table(
            anomalies.anomaly_thresholds(cleaned, rules),
            f"{staging_dir}/anomaly_thresholds",
        )
        customers = anomalies.anomaly_flag(label_customers(cleaned), thresholds, rules)
        table_builders = {
            "summary": partial(_summary, records, customers),
            "inferred_schema": partial(inferred_schema, records),
            "raw_preview": partial(preview_customers, records, 5, CUSTOMER_COLUMNS),
            "cleaned_preview": partial(preview_customers, cleaned, 3, CUSTOMER_COLUMNS),
            **{
                report.__name__: partial(report, customers)
                for report in _CUSTOMER_REPORTS
            },
        }
        write_tables(spark, table_builders, staging_dir)
    return spark.read.parquet(f"{target_dir}/summary")


def _typed_losslessly(records: DataFrame) -> DataFrame:
    """Cast numeric columns, keeping the raw text in ``text_<name>`` only where the cast does not round-trip."""
    as_strings = {
        f"text_{name}": F.col(name).cast("string") for name in _NUMERIC_COLUMNS
    }
    raw_if_different = {
        text_col: F.nullif(text_col, as_string)
        for text_col, as_string in as_strings.items()
    }
    return cleaning.cast_measures(records.withColumns(as_strings)).withColumns(
        raw_if_different
    )


def _as_delivered(name: str) -> Column:
    return F.expr(
        f"coalesce(text_{name}, string({name})) AS {name}"
        if name in _NUMERIC_COLUMNS
        else name
    )


def _summary(records: DataFrame, customers: DataFrame) -> DataFrame:
    n_rows, n_columns = as_scalar_subqueries(
        dataset_shape(records), ["n_rows", "n_columns"]
    )
    return reports.executive_summary(customers).select(
        n_rows.alias("rows_read"),
        (n_rows - F.col("customers")).alias("rows_removed"),
        n_columns.alias("n_columns"),
        "*",
    )
