"""Dashboard jobs: load customers, refresh the panel tables for a selection, and export CSV downloads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import anomalies, distributions, panels, reports
from patronage.operators.cleaning import coerce_measures
from patronage.operators.joins import as_scalar_subqueries
from patronage.operators.labelling import enrich_customers
from patronage.operators.selection import (
    SELECT_ALL,
    Facet,
    Selection,
    facet_options,
    selection_coverage,
    selection_kpis,
)
from patronage.plans.intake import Layout, read_input
from patronage.rules import (
    CUSTOMER_COLUMNS,
    DASHBOARD,
    DEFAULT_RULES,
    LABEL_COLUMNS,
    AnomalyRules,
)
from patronage.sources.exports import export_csv
from patronage.sources.folders import (
    checkpoint_to_shared_storage,
    exists,
    new_run_folder,
    publishing,
    recover_replacement,
    scratch_folder,
    publish_parquet,
    write_tables,
)

PANELS_FOLDER = "dashboard"
FLAGGED_EXPORT = "anomalous_customers"
SELECTION_EXPORT = "filtered_rfm"

DISPLAY_COLUMNS = (*CUSTOMER_COLUMNS, *LABEL_COLUMNS)

_PANELS = {
    "measure_statistics": distributions.describe_measures,
    "preview": panels.preview_customers,
    "segment_shares": partial(reports.segment_distribution, profile=DASHBOARD),
    "activity_windows": panels.activity_distribution_ordered,
    "top_countries": panels.top_countries,
    "monetary_histogram": distributions.monetary_histogram,
    "frequency_histogram": distributions.frequency_histogram,
    "loyalty_funnel": panels.loyalty_funnel,
    "tier_shares": panels.value_tier_share,
    "segment_spend": panels.segment_avg_spend,
    "recency_monetary_sample": panels.sample_recency_monetary,
    "flag_shares": partial(anomalies.anomaly_distribution, profile=DASHBOARD),
    "recency_frequency_sample": panels.sample_recency_frequency,
    "anomaly_report": anomalies.anomaly_report,
}


def prepare_dashboard_customers(
    spark: SparkSession,
    input_dir: str,
    rules: AnomalyRules = DEFAULT_RULES,
    layout: Layout = Layout.POSITION,
) -> DataFrame:
    """Clean, label and flag delivered files or a typed export with the dashboard profile, keeping ``row_index``."""
    return _enrich_for_dashboard(
        read_input(
            spark, input_dir, layout, coerce_measures, new_run_folder(spark, "parsed")
        ),
        rules,
    )


def load_dashboard(
    spark: SparkSession,
    input_dir: str,
    table_path: str,
    rules: AnomalyRules = DEFAULT_RULES,
    layout: Layout = Layout.POSITION,
) -> DataFrame:
    """Write the dashboard's customers to a Parquet table, replacing any previous load, and return it."""
    with scratch_folder(spark, "parsed") as scratch_dir:
        return publish_parquet(
            _enrich_for_dashboard(
                read_input(spark, input_dir, layout, coerce_measures, scratch_dir),
                rules,
            ),
            table_path,
        )


def _enrich_for_dashboard(parsed: DataFrame, rules: AnomalyRules) -> DataFrame:
    return enrich_customers(parsed, DASHBOARD, rules).select(
        "row_index", *DISPLAY_COLUMNS
    )


def get_or_load_customers(
    spark: SparkSession, input_dir: str, table_path: str
) -> DataFrame:
    """Return the stored customer table, loading it from the input files only if it does not exist."""
    recover_replacement(spark, table_path)
    return (
        spark.read.parquet(table_path)
        if exists(spark, table_path)
        else load_dashboard(spark, input_dir, table_path)
    )


def refresh_dashboard(
    customers: DataFrame,
    output_dir: str,
    segments: Facet = None,
    countries: Facet = None,
    tiers: Facet = None,
    id_search: str | None = None,
) -> DataFrame:
    """Write every panel's table under ``output_dir/dashboard`` and return the headline KPIs as one row.

    All panels are published together, so the dashboard never mixes two selections.
    """
    spark = customers.sparkSession
    target_dir = f"{output_dir}/{PANELS_FOLDER}"
    selection = Selection(segments, countries, tiers, id_search)
    filtered = customers.filter(selection.admits())
    table_builders = {
        "headline": partial(_compute_headline_kpis, customers, selection),
        "facet_options": partial(facet_options, customers),
        **{name: partial(panel, filtered) for name, panel in _PANELS.items()},
    }
    with publishing(spark, target_dir) as staging_dir:
        write_tables(spark, table_builders, staging_dir)
    return spark.read.parquet(f"{target_dir}/headline")


def _compute_headline_kpis(customers: DataFrame, selection: Selection) -> DataFrame:
    filtered = customers.filter(selection.admits())
    kpis = selection_kpis(filtered)
    for metrics in panels.loyalty_rates(filtered), selection_coverage(
        customers, selection
    ):
        kpis = kpis.withColumns(
            dict(
                zip(
                    metrics.columns,
                    as_scalar_subqueries(metrics, metrics.columns),
                    strict=True,
                )
            )
        )
    return kpis


def export_flagged(
    customers: DataFrame, output_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Export all flagged customers matching the facet filters as CSV, sorted by flag, and return the export."""
    # Checkpoint first: a global sort reads its input twice, the first time to sample range boundaries.
    flagged = checkpoint_to_shared_storage(
        anomalies.filter_flagged_customers(customers.filter(selection.admits()))
    )
    # There are only four flags, so the extra sort keys avoid skew by spreading each flag across many tasks.
    ordered = flagged.orderBy("anomaly_flag", "row_index", "customer_id")
    return export_csv(
        ordered.select(*DISPLAY_COLUMNS), f"{output_dir}/{FLAGGED_EXPORT}"
    )


def export_selection(
    customers: DataFrame, output_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Export the customers matching the facet filters and the ID search as CSV, and return the export."""
    filtered = customers.filter(selection.shows())
    return export_csv(
        filtered.select(*DISPLAY_COLUMNS), f"{output_dir}/{SELECTION_EXPORT}"
    )
