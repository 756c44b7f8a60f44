"""Customer lifetime value model: the probability of being active and the expected future spend.

Purchase days follow the MBG/NBD model (Batislam, Denizel and Filiztekin 2007, after Fader, Hardie and Lee
2005): each customer has a purchase rate drawn from Gamma(r, alpha), and after every purchase drops out
permanently with a probability drawn from Beta(a, b). Spend per purchase day is the customer's mean,
shrunk toward the population mean by Buhlmann's credibility weight.
"""

import math
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.models.numerics import beta_quadrature, maximise
from patronage.operators.joins import join_group_stats
from patronage.sources.folders import checkpoint_to_shared_storage
from patronage.sources.tables import create_literal_table

# The optimiser starts at one purchase every two months and a 20% dropout probability per purchase. A weak
# prior centred on these values keeps the parameters finite when the data is sparse.
_INITIAL_LOG_PARAMS = np.log([1.0, 60.0, 1.0, 4.0])
_PRIOR_DEVIATION = 3.0

# Log odds that a customer dropped out after their last purchase, as opposed to still being active.
_LOG_ODDS_INACTIVE_SQL = "(ln(a / (b + repeats)) + (r + repeats) * ln((alpha + tenure) / (alpha + tenure - recency)))"
_PROB_ACTIVE_SQL = f"(1 / (1 + exp({_LOG_ODDS_INACTIVE_SQL})))"
_EXPECTED_DAY_SPEND_SQL = "(((repeats + 1) * own_spend + credibility_days * mean_spend) / (repeats + 1 + credibility_days))"


class LifetimeModel(NamedTuple):
    """Fitted model parameters. Time is measured in days."""

    r: float
    alpha: float
    a: float
    b: float
    mean_spend: float
    # Number of purchase days at which a customer's mean spend and the population mean have equal weight.
    credibility_days: float
    # False if the optimiser reached its iteration limit before converging.
    converged: bool = True


MODEL_SCHEMA = (
    ", ".join(f"{name} double" for name in LifetimeModel._fields[:-1])
    + ", converged boolean"
)

HORIZON_YEARS = 5
DISCOUNT_RATE = 0.1


def build_purchase_histories(daily_totals: DataFrame, as_of: date) -> DataFrame:
    """Aggregate daily purchase totals up to ``as_of`` into one row of model inputs per buyer."""
    days_ago = F.datediff(F.lit(as_of), "day")
    amount = F.col("amount").cast("double")
    return (
        daily_totals.filter(F.col("day") <= F.lit(as_of))
        .groupBy("customer_id")
        .agg(
            (F.count("*") - 1).cast("int").alias("repeats"),
            F.min(days_ago).alias("recency"),
            F.max(days_ago).alias("tenure"),
            F.avg(amount).alias("own_spend"),
            F.var_samp(amount).alias("own_variance"),
        )
    )


def _compute_log_likelihoods(
    history_counts: DataFrame, candidates: np.ndarray
) -> np.ndarray:
    """Compute the total log likelihood for each candidate row of (r, alpha, a, b) in a single pass.

    Spark has no log-gamma function. Those terms depend only on the repeat count, which is bounded by the number
    of calendar days, so they are added on the driver after aggregating by repeat count.
    """
    candidate = F.col("candidate")
    parameters = {
        name: F.get(F.lit(candidates[:, i]), candidate)
        for i, name in enumerate(("r", "alpha", "a", "b"))
    }
    timing_sql = "greatest(odds, 0) + log1p(exp(-abs(odds))) - (r + repeats) * ln(alpha + tenure)"
    partial_sums = (
        history_counts.withColumn(
            "candidate", F.explode(F.sequence(F.lit(0), F.lit(len(candidates) - 1)))
        )
        .withColumns(parameters)
        .withColumn("odds", F.expr(_LOG_ODDS_INACTIVE_SQL))
        .groupBy(candidate, "repeats")
        .agg(F.sum("count"), F.expr(f"sum(count * ({timing_sql}))"))
    )
    log_likelihoods = np.zeros(len(candidates))
    for i, x, n_customers, timing_sum in partial_sums.collect():
        r, alpha, a, b = candidates[i]
        purchase_term = math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha)
        survival_term = (
            math.lgamma(b + x + 1)
            - math.lgamma(b)
            + math.lgamma(a + b)
            - math.lgamma(a + b + x + 1)
        )
        log_likelihoods[i] += timing_sum + n_customers * (purchase_term + survival_term)
    return log_likelihoods


def _estimate_spend_parameters(histories: DataFrame) -> tuple[float, float]:
    """Return the population mean spend and the ratio of within-customer to between-customer variance."""
    mean, total_variance, within_variance, mean_inverse_days = histories.selectExpr(
        "avg(own_spend)",
        "var_samp(own_spend)",
        "try_divide(sum(repeats * own_variance), sum(repeats))",
        "avg(1 / (repeats + 1))",
    ).first()
    if not within_variance or not total_variance:
        return mean or 0.0, 0.0
    between_variance = max(
        total_variance - within_variance * mean_inverse_days, total_variance * 1e-6
    )
    return mean, within_variance / between_variance


def fit_lifetime(histories: DataFrame) -> LifetimeModel:
    """Fit by maximum likelihood. Each pass scans counts per (repeats, recency, tenure) instead of customer rows."""
    history_counts = checkpoint_to_shared_storage(
        histories.groupBy("repeats", "recency", "tenure").count()
    )

    def objective(log_params: np.ndarray) -> np.ndarray:
        log_prior = -((log_params - _INITIAL_LOG_PARAMS) ** 2).sum(axis=1) / (
            2 * _PRIOR_DEVIATION**2
        )
        return _compute_log_likelihoods(history_counts, np.exp(log_params)) + log_prior

    result = maximise(objective, _INITIAL_LOG_PARAMS)
    return LifetimeModel(
        *np.exp(result.point).tolist(),
        *_estimate_spend_parameters(histories),
        result.converged,
    )


def fit_model_table(histories: DataFrame) -> DataFrame:
    """Fit the model and return it as one row. Rounding removes floating-point noise from summation order."""
    *parameters, converged = fit_lifetime(histories)
    rounded = [float(f"{value:.5g}") for value in parameters]
    return create_literal_table(
        histories.sparkSession, [(*rounded, converged)], MODEL_SCHEMA
    )


def predict_short_term(
    histories: DataFrame, model: LifetimeModel, days: int
) -> DataFrame:
    """Add each customer's ``chance_of_buying`` and ``spend_if_buying`` over the next ``days`` days.

    The horizon is short, so the dropout probability is approximated by its posterior mean.
    """
    dropout_prob_sql = "(a / (a + b + repeats + 1))"
    purchase_prob_sql = f"(-expm1(-(r + repeats) * log1p({days} / (alpha + tenure))))"
    purchases_sql = f"(-expm1(-(r + repeats) * log1p({dropout_prob_sql} * {days} / (alpha + tenure))) / {dropout_prob_sql})"
    return _with_parameters(histories, model).withColumns(
        {
            "chance_of_buying": F.expr(f"{_PROB_ACTIVE_SQL} * {purchase_prob_sql}"),
            "spend_if_buying": F.expr(
                f"{_EXPECTED_DAY_SPEND_SQL} * {purchases_sql} / {purchase_prob_sql}"
            ),
        }
    )


def _with_parameters(histories: DataFrame, model: LifetimeModel) -> DataFrame:
    return histories.withColumns(
        {name: F.lit(value) for name, value in model._asdict().items()}
    )


def _expected_purchases_if_active(
    histories: DataFrame, model: LifetimeModel, years: int, discount_rate: float
) -> DataFrame:
    """Compute an active customer's expected purchase days per (repeats, tenure): next year and the discounted total.

    A customer with dropout probability p makes (1 - survival probability) / p more purchases by a given day.
    This is averaged over the posterior distribution of p.
    """
    spark = histories.sparkSession
    repeat_counts = [
        row.repeats for row in histories.select("repeats").distinct().collect()
    ]
    quadrature_nodes = create_literal_table(
        spark,
        [(x, beta_quadrature(model.a, model.b + x + 1)) for x in repeat_counts],
        "repeats int, chances array<struct<p: double, weight: double>>",
    )
    shape = model.r + F.col("repeats")
    scale = model.alpha + F.col("tenure")

    def cumulative_purchases(year: Column) -> Column:
        def add_node(acc: Column, node: Column) -> Column:
            prob_inactive = -F.expm1(-shape * F.log1p(node["p"] * 365 * year / scale))
            return acc + node["weight"] * prob_inactive / node["p"]

        return F.aggregate("chances", F.lit(0.0), add_node)

    # Repartition explicitly: the rows are few but expensive, and Spark would otherwise coalesce them into one task.
    groups = (
        histories.select("repeats", "tenure")
        .distinct()
        .repartition(spark.sparkContext.defaultParallelism)
    )
    # Safe to broadcast: one row per repeat count, which is bounded by the number of calendar days.
    groups = groups.join(F.broadcast(quadrature_nodes), "repeats")
    groups = groups.withColumn(
        "by_year", F.transform(F.sequence(F.lit(0), F.lit(years)), cumulative_purchases)
    )
    by_year = F.col("by_year")
    discounted = sum(
        (by_year[i + 1] - by_year[i]) / (1 + discount_rate) ** (i + 0.5)
        for i in range(years)
    )
    return groups.select(
        "repeats",
        "tenure",
        by_year[1].alias("next_year"),
        discounted.alias("discounted"),
    )


def predict_lifetime_values(
    histories: DataFrame,
    model: LifetimeModel,
    years: int = HORIZON_YEARS,
    discount_rate: float = DISCOUNT_RATE,
) -> DataFrame:
    """Predict each customer's probability of being active and discounted expected spend over the next ``years``.

    ``expected_purchase_days`` covers the next year, and ``expected_day_spend`` is the spend per purchase day.
    """
    expected_purchases = checkpoint_to_shared_storage(
        _expected_purchases_if_active(histories, model, years, discount_rate)
    )
    customers = _with_parameters(
        join_group_stats(histories, expected_purchases, ["repeats", "tenure"]), model
    )
    prob_active = F.expr(_PROB_ACTIVE_SQL)
    day_spend = F.expr(_EXPECTED_DAY_SPEND_SQL)
    return customers.select(
        "customer_id",
        (F.col("repeats") + 1).alias("purchase_days"),
        "recency",
        prob_active.alias("probability_active"),
        (prob_active * F.col("next_year")).alias("expected_purchase_days"),
        day_spend.alias("expected_day_spend"),
        (prob_active * F.col("discounted") * day_spend).alias("lifetime_value"),
    )
