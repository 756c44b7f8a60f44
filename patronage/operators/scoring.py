"""RFM scores from 1 (worst) to 5 (best) by quintile of recency, frequency and spend.

Cutoffs are a single row with an array of four values per measure, ordered from worst to best. A score is one
plus the number of cutoffs that the value is strictly better than. Ties therefore get the same score, applying
cutoffs needs no ranking or shuffle, and stored cutoffs can be reused to score new customers.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import as_scalar_subqueries
from patronage.operators.quantiles import get_values_at_positions
from patronage.rules import MEASURES
from patronage.sources.folders import checkpoint_to_shared_storage

_NUM_QUINTILES = 5

# The relative rank error of an approximate cutoff is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2000


def _orient_measure(measure: str, value: Column) -> Column:
    """Negate recency so that higher is better for every measure. This function is its own inverse."""
    return -value if measure == "recency" else value


def compute_exact_cutoffs(customers: DataFrame) -> DataFrame:
    """Compute each measure's exact cutoffs: the best value in each of the four worst quintiles."""
    oriented = customers.select(
        *(_orient_measure(name, F.col(name)).alias(name) for name in MEASURES)
    )
    cutoff_positions = [
        F.expr(f"({quintile} * n_total - 1) div {_NUM_QUINTILES}")
        for quintile in range(1, _NUM_QUINTILES)
    ]
    cutoffs_by_measure = get_values_at_positions(
        oriented.unpivot([], list(MEASURES), "measure", "merit"),
        "merit",
        ["measure"],
        cutoff_positions,
    )

    def aggregate_cutoffs(name: str) -> Column:
        oriented_cutoffs = F.max(F.when(F.col("measure") == name, F.col("found")))
        return F.transform(
            oriented_cutoffs, lambda cutoff: _orient_measure(name, cutoff)
        ).alias(name)

    return cutoffs_by_measure.agg(*map(aggregate_cutoffs, MEASURES))


def compute_approx_cutoffs(customers: DataFrame) -> DataFrame:
    """Approximate :func:`compute_exact_cutoffs` within 0.05% rank error, in one pass that shuffles only sketches."""
    # Subtract an epsilon so that floating-point error cannot push an exact quintile boundary to the next row.
    percentiles = [
        quintile / _NUM_QUINTILES - 1e-12 for quintile in range(1, _NUM_QUINTILES)
    ]

    def aggregate_cutoffs(name: str) -> Column:
        oriented_value = _orient_measure(name, F.col(name).cast("double"))
        oriented_cutoffs = F.percentile_approx(
            oriented_value, percentiles, _PERCENTILE_ACCURACY
        )
        return F.transform(
            oriented_cutoffs, lambda cutoff: _orient_measure(name, cutoff)
        ).alias(name)

    return customers.agg(*map(aggregate_cutoffs, MEASURES))


def apply_cutoffs(
    customers: DataFrame, cutoffs: DataFrame, score_names: Mapping[str, str]
) -> DataFrame:
    """Add the named score column for each measure in ``score_names``. Null measures get null scores."""
    scores = {}
    for name, measure_cutoffs in zip(
        score_names, as_scalar_subqueries(cutoffs, list(score_names)), strict=True
    ):
        value = F.col(name)
        comparisons = (
            (
                value < measure_cutoffs[i]
                if name == "recency"
                else value > measure_cutoffs[i]
            )
            for i in range(_NUM_QUINTILES - 1)
        )
        scores[score_names[name]] = sum(
            (is_better.cast("int") for is_better in comparisons), start=1
        )
    return customers.withColumns(scores)


def rfm_quintile_scores(customers: DataFrame) -> DataFrame:
    """Add the three RFM ranks from exact quintiles, and combine them into the three-digit ``group_rfm``."""
    customers = checkpoint_to_shared_storage(customers)
    rank_columns = {"recency": "rank_r", "frequency": "rank_f", "monetary": "rank_m"}
    ranked = apply_cutoffs(customers, compute_exact_cutoffs(customers), rank_columns)
    return ranked.withColumn("group_rfm", F.expr("100 * rank_r + 10 * rank_f + rank_m"))
