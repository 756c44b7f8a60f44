"""Next-quarter churn and spend prediction for each customer.

Both models are trained on features as of one quarter before the cutoff and labels from then to the
cutoff, so no data after the cutoff leaks into a prediction. Both are linear in the same features, and are
stored as a table of ``feature`` and ``weight``.

Training needs two quarters of history: one for the features and one for the labels. With less history, both
fall back to the lifetime model, which fits daily rates from any length of history. The stored model is then
that model's row of parameters.
"""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.aggregates import sum_revenue
from patronage.models import lifetime
from patronage.operators.ordering import add_running_totals
from patronage.sources.folders import checkpoint_to_shared_storage
from patronage.sources.tables import create_literal_table

QUARTER = timedelta(days=91)

# Purchase days per quarter. A month is added to the tenure so that one recent purchase does not inflate the rate.
_PURCHASE_RATE_SQL = "(91 * purchase_days / (tenure + 30))"
# Approximate probability of being active: high while the recency is consistent with the earlier purchase rate.
_PROB_ACTIVE_SQL = "(1 / (1 + pow((tenure + 30) / (tenure - recency + 30), purchase_days) / (purchase_days + 3)))"
_FEATURES = {
    "recency": "ln(1 + recency / 7)",
    "tenure": "ln(1 + tenure / 7)",
    "purchase_days": "ln(purchase_days)",
    "recent_purchase_days": "ln(1 + recent_purchase_days)",
    "pace": f"ln(1 + {_PURCHASE_RATE_SQL})",
    "missed_purchases": f"ln(1 + {_PURCHASE_RATE_SQL} * recency / 91)",
    "still_active": _PROB_ACTIVE_SQL,
    "expected_pace": f"ln(1 + {_PROB_ACTIVE_SQL} * {_PURCHASE_RATE_SQL})",
    "previous_spend": "ln(1 + previous_spend)",
    "spend_per_purchase_day": "ln(1 + double(spend) / purchase_days)",
}
_INTERCEPT = "intercept"
_L2_PENALTY = 0.005
# History counts as two quarters long if this share of the customers first bought at least that long ago.
_MIN_LONG_TENURE_SHARE = 0.1


def build_customer_snapshot(daily_totals: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate daily purchase totals into each buyer's history up to the cutoff and next-quarter outcomes.

    Only ``churned`` and ``actual_spend`` use data after the cutoff.
    """
    days_ago = F.datediff(F.lit(cutoff), "day")
    amount = F.col("amount")
    in_history = days_ago >= 0
    in_last_quarter = days_ago.between(0, QUARTER.days - 1)
    in_next_quarter = days_ago.between(-QUARTER.days, -1)
    customers = daily_totals.groupBy("customer_id").agg(
        F.min(F.when(in_history, days_ago)).alias("recency"),
        F.max(days_ago).alias("tenure"),
        F.count_if(in_history).alias("purchase_days"),
        F.count_if(in_last_quarter).alias("recent_purchase_days"),
        sum_revenue(F.when(in_history, amount)).alias("spend"),
        sum_revenue(F.when(in_last_quarter, amount)).alias("previous_spend"),
        sum_revenue(F.when(in_next_quarter, amount)).alias("actual_spend"),
        (F.count_if(in_next_quarter) == 0).alias("churned"),
    )
    return customers.filter("purchase_days > 0")


def _has_two_quarters(daily_totals: DataFrame, cutoff: date) -> bool:
    first_purchases = (
        daily_totals.filter(F.col("day") <= F.lit(cutoff))
        .groupBy("customer_id")
        .agg(F.min("day").alias("day"))
    )
    share = first_purchases.agg(
        F.avg((F.col("day") <= F.lit(cutoff - 2 * QUARTER)).cast("int"))
    ).first()[0]
    return share is None or share >= _MIN_LONG_TENURE_SHARE


def _predict_with_lifetime_model(snapshot: DataFrame, model: DataFrame) -> DataFrame:
    mean_day_spend = F.col("spend").cast("double") / F.col("purchase_days")
    histories = snapshot.withColumns(
        {"repeats": F.col("purchase_days") - 1, "own_spend": mean_day_spend}
    )
    return lifetime.predict_short_term(
        histories, lifetime.LifetimeModel(*model.first()), QUARTER.days
    )


def _build_training_set(
    daily_totals: DataFrame, cutoff: date, label: Column
) -> DataFrame:
    features = array_to_vector(F.array(*map(F.expr, _FEATURES.values())))
    return checkpoint_to_shared_storage(
        build_customer_snapshot(daily_totals, cutoff - QUARTER).select(
            features.alias("features"), label.alias("label")
        )
    )


def _summarise_labels(training_set: DataFrame) -> tuple[int, float, bool]:
    """Return the row count, the sum of the labels, and whether the labels vary."""
    n, label_sum, labels_vary = training_set.selectExpr(
        "count(*)", "sum(label)", "min(label) < max(label)"
    ).first()
    return n, label_sum or 0.0, bool(labels_vary)


def _weights(
    training_set: DataFrame, intercept: float, coefficients: Sequence[float] = ()
) -> DataFrame:
    """Build the model's weights table. Rounding removes floating-point noise from summation order."""
    weights = {
        _INTERCEPT: intercept,
        **dict(zip(_FEATURES, coefficients, strict=False)),
    }
    rows = [(feature, round(weight, 8)) for feature, weight in weights.items()]
    return create_literal_table(
        training_set.sparkSession, rows, "feature string, weight double"
    )


def _linear_score(model: DataFrame) -> Column:
    terms = {_INTERCEPT: "1", **_FEATURES}
    return F.expr(
        " + ".join(
            f"{weight!r}D * {terms[feature]}"
            for feature, weight in sorted(model.collect())
        )
    )


def fit_churn(daily_totals: DataFrame, cutoff: date) -> DataFrame:
    """Fit a logistic regression for churn (no purchase in a quarter), or only an intercept if labels are constant."""
    if not _has_two_quarters(daily_totals, cutoff):
        return lifetime.fit_model_table(
            lifetime.build_purchase_histories(daily_totals, cutoff)
        )
    training_set = _build_training_set(
        daily_totals, cutoff, F.col("churned").cast("double")
    )
    n, n_churned, labels_vary = _summarise_labels(training_set)
    if not labels_vary:
        return _weights(training_set, math.log((n_churned + 1) / (n - n_churned + 1)))
    # With so few features, iteratively reweighted least squares needs far fewer passes than LogisticRegression.
    fitted = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_PENALTY, tol=1e-3
    ).fit(training_set)
    return _weights(
        training_set, fitted.intercept, fitted.coefficients.toArray().tolist()
    )


def predict_churn(snapshot: DataFrame, model: DataFrame) -> DataFrame:
    """Return each customer's ``churn_probability``, with their recency and actual churn label."""
    if "feature" in model.columns:
        probability = 1 / (1 + F.exp(-_linear_score(model)))
    else:
        snapshot = _predict_with_lifetime_model(snapshot, model)
        probability = 1 - F.col("chance_of_buying")
    return snapshot.select(
        "customer_id", "recency", "churned", probability.alias("churn_probability")
    )


def evaluate_churn(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and the mean squared error, each with a baseline.

    The baselines are ranking by recency alone and predicting the best constant. Ties count as half in the AUC.
    """
    scores = predictions.unpivot(
        "churned", ["churn_probability", "recency"], "ranked_by", "score"
    )
    score_counts = scores.groupBy("ranked_by", "score").agg(
        F.count_if("churned").alias("gone"),
        F.count_if(~F.col("churned")).alias("stayed"),
    )
    ranked = add_running_totals(
        score_counts, ["score"], ["gone", "stayed"], by=["ranked_by"]
    )
    auc_term = F.expr(
        "try_divide(gone, gone_total) * try_divide(stayed_before + stayed / 2, stayed_total)"
    )
    is_model = F.col("ranked_by") == "churn_probability"

    def sum_for_model(term: Column) -> Column:
        return F.sum(F.when(is_model, term))

    n_customers = sum_for_model(F.expr("gone + stayed"))
    n_churned = sum_for_model(F.col("gone"))
    return ranked.agg(
        sum_for_model(auc_term).alias("auc"),
        F.sum(F.when(~is_model, auc_term)).alias("recency_auc"),
        (
            sum_for_model(F.expr("gone * pow(1 - score, 2) + stayed * pow(score, 2)"))
            / n_customers
        ).alias("squared_error"),
        (n_churned / n_customers * (1 - n_churned / n_customers)).alias(
            "constant_squared_error"
        ),
    )


def fit_spend(daily_totals: DataFrame, cutoff: date) -> DataFrame:
    """Fit a ridge regression for quarterly ``ln(1 + spend)``, or only an intercept if labels are constant."""
    if not _has_two_quarters(daily_totals, cutoff):
        return lifetime.fit_model_table(
            lifetime.build_purchase_histories(daily_totals, cutoff)
        )
    training_set = _build_training_set(daily_totals, cutoff, F.log1p("actual_spend"))
    n, label_sum, labels_vary = _summarise_labels(training_set)
    if not labels_vary:
        return _weights(training_set, label_sum / max(n, 1))
    fitted = LinearRegression(regParam=_L2_PENALTY, solver="normal").fit(training_set)
    return _weights(
        training_set, fitted.intercept, fitted.coefficients.toArray().tolist()
    )


def predict_spend(snapshot: DataFrame, model: DataFrame) -> DataFrame:
    """Return each customer's ``predicted_spend``, with their previous-quarter and actual spend.

    Predictions are made on a log scale. They suit comparing customers, but their sum underestimates quarterly revenue.
    """
    if "feature" in model.columns:
        score = _linear_score(model)
    else:
        snapshot = _predict_with_lifetime_model(snapshot, model)
        score = F.col("chance_of_buying") * F.log1p("spend_if_buying")
    predicted = F.expm1(F.greatest(score, F.lit(0.0)))
    return snapshot.select(
        "customer_id",
        "previous_spend",
        "actual_spend",
        predicted.alias("predicted_spend"),
    )


def evaluate_spend(predictions: DataFrame) -> DataFrame:
    """Return one row with the RMSE of ``ln(1 + spend)`` for the model and two naive baselines."""
    log_actual = F.log1p("actual_spend")

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.log1p(prediction_col) - log_actual, 2)))

    return predictions.agg(
        rmse("predicted_spend").alias("error"),
        rmse("previous_spend").alias("previous_spend_error"),
        F.stddev_pop(log_actual).alias("constant_error"),
    )
