"""Model training jobs. Each persists its model and any evaluation metrics, and returns its predictions.

Predictions use the persisted model, so they match what a later job would get by loading it from the folder.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.models import clusters, lifetime, outlook, segments
from patronage.operators.purchases import aggregate_daily_purchases
from patronage.operators.scoring import apply_cutoffs, compute_approx_cutoffs
from patronage.sources.folders import checkpoint_to_shared_storage, publish_parquet


def rescore_customers(customers: DataFrame, folder: str) -> DataFrame:
    """Persist approximate quintile ``cutoffs`` and use them to add score_r, score_f and score_m."""
    cutoffs = publish_parquet(compute_approx_cutoffs(customers), f"{folder}/cutoffs")
    return apply_cutoffs(
        customers,
        cutoffs,
        {"recency": "score_r", "frequency": "score_f", "monetary": "score_m"},
    )


def discover_segments(
    customers: DataFrame,
    folder: str,
    k: int = 10,
    cells_per_deviation: int = clusters.CELLS_PER_DEVIATION,
) -> DataFrame:
    """Fit ``k`` clusters, persist the feature scaling and centroids as ``model``, and add each customer's cluster.

    Centroids are fitted on a grid with ``cells_per_deviation`` cells per standard deviation. Assignment is exact.
    """
    model = clusters.fit_clusters(customers, k, cells_per_deviation=cells_per_deviation)
    return clusters.assign_clusters(
        customers, publish_parquet(model, f"{folder}/model")
    )


def predict_missing_segments(export: DataFrame, folder: str) -> DataFrame:
    """Fit a segment model on the export and predict segments for the holdout and unlabelled rows."""
    with_roles = segments.with_split_roles(export)
    is_train = F.col("role") == segments.TRAIN
    fitted = segments.fit_segments(with_roles.filter(is_train))
    model = segments.SegmentModel(
        publish_parquet(fitted.ranks, f"{folder}/model/ranks"),
        publish_parquet(fitted.segments, f"{folder}/model/segments"),
    )
    predictions = segments.predict_segments(with_roles.filter(~is_train), model)
    publish_parquet(segments.holdout_accuracy(predictions), f"{folder}/quality")
    return predictions.select("row_index", "customer_id", "role", "predicted_segment")


def predict_churn(purchases: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Predict each buyer's probability of making no purchase in the quarter after the cutoff."""
    daily = checkpoint_to_shared_storage(aggregate_daily_purchases(purchases))
    model = publish_parquet(outlook.fit_churn(daily, cutoff), f"{folder}/model")
    predictions = publish_parquet(
        outlook.predict_churn(outlook.build_customer_snapshot(daily, cutoff), model),
        f"{folder}/predictions",
    )
    publish_parquet(outlook.evaluate_churn(predictions), f"{folder}/quality")
    return predictions


def predict_future_spend(purchases: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Predict each buyer's spend in the quarter after the cutoff."""
    daily = checkpoint_to_shared_storage(aggregate_daily_purchases(purchases))
    model = publish_parquet(outlook.fit_spend(daily, cutoff), f"{folder}/model")
    predictions = publish_parquet(
        outlook.predict_spend(outlook.build_customer_snapshot(daily, cutoff), model),
        f"{folder}/predictions",
    )
    publish_parquet(outlook.evaluate_spend(predictions), f"{folder}/quality")
    return predictions


def customer_lifetime_value(
    purchases: DataFrame,
    as_of: date,
    folder: str,
    years: int = lifetime.HORIZON_YEARS,
    discount_rate: float = lifetime.DISCOUNT_RATE,
) -> DataFrame:
    """Predict each buyer's probability of being active on ``as_of`` and discounted value over the next ``years``."""
    histories = checkpoint_to_shared_storage(
        lifetime.build_purchase_histories(aggregate_daily_purchases(purchases), as_of)
    )
    model = lifetime.LifetimeModel(
        *publish_parquet(lifetime.fit_model_table(histories), f"{folder}/model").first()
    )
    return publish_parquet(
        lifetime.predict_lifetime_values(histories, model, years, discount_rate),
        f"{folder}/predictions",
    )
