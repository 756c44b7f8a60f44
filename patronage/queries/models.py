"""Queries that train ML models on the input tables and apply them.

These have no SQL equivalent. Tests validate them against brute-force implementations and holdout accuracy.
"""

from pyspark.sql import DataFrame, SparkSession

from patronage.models import neighbours, outliers
from patronage.operators.cleaning import drop_incomplete
from patronage.operators.targeting import get_last_row_per_customer
from patronage.plans import customer_measures, modelling
from patronage.queries import inputs
from patronage.rules import MEASURES
from patronage.sources.folders import new_run_folder


def quintile_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the export from 1 to 5 on each RFM measure using persisted approximate quintile boundaries."""
    scored_df = modelling.rescore_customers(
        inputs.load_cleaned_customers(spark, data_dir),
        new_run_folder(spark, "quintiles"),
    )
    return scored_df.select("row_index", "customer_id", "score_r", "score_f", "score_m")


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each customer from recency, frequency and spend."""
    scored_df = outliers.multivariate_anomaly_scores(
        inputs.load_cleaned_customers(spark, data_dir)
    )
    return scored_df.select("row_index", "customer_id", "anomaly_score", "is_outlier")


def discover_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into 10 groups by their RFM measures, as an alternative to the delivered segments."""
    clustered_df = modelling.discover_segments(
        inputs.load_cleaned_customers(spark, data_dir),
        new_run_folder(spark, "clusters"),
    )
    return clustered_df.select("row_index", "customer_id", "cluster")


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's five nearest neighbours by RFM measures, for lookalike audiences and peer comparison."""
    return neighbours.find_nearest_neighbours(
        drop_incomplete(
            get_last_row_per_customer(
                inputs.load_cleaned_customers(spark, data_dir), *MEASURES
            )
        )
    )


def predict_missing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict segments for customers that cleaning would drop, and for a holdout set to measure accuracy."""
    return modelling.predict_missing_segments(
        inputs.export(spark, data_dir), new_run_folder(spark, "segments")
    )


def export_from_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete RFM export from raw purchases, using a segment model trained on the delivered export."""
    purchases_df = inputs.purchases(spark, data_dir)
    export_df = inputs.export(spark, data_dir)
    table_path = f"{new_run_folder(spark, 'export')}/customers"
    return customer_measures.export_from_purchases(
        purchases_df, export_df, inputs.LAST_DAY, table_path
    )


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of not buying next quarter, as an alternative to the fixed churn rule."""
    output_dir = new_run_folder(spark, "churn")
    return modelling.predict_churn(
        inputs.purchases(spark, data_dir), inputs.PREDICTION_CUTOFF, output_dir
    )


def predict_future_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's spend in the next quarter."""
    output_dir = new_run_folder(spark, "spend")
    return modelling.predict_future_spend(
        inputs.purchases(spark, data_dir), inputs.PREDICTION_CUTOFF, output_dir
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's probability of being active at period end and their remaining lifetime value."""
    output_dir = new_run_folder(spark, "lifetime")
    return modelling.customer_lifetime_value(
        inputs.purchases(spark, data_dir), inputs.LAST_DAY, output_dir
    )
