"""Tests that compare decimal arithmetic with exact results from Python's Fraction."""

import math
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.functions.exact import (
    interpolate,
    finalize_mean,
    merge_sum_states,
    percentage,
    aggregate_sum_state,
    finalize_sum,
)
from patronage.sources.tables import create_literal_table

AMOUNTS = st.builds(
    lambda unscaled, scale: unscaled / 10**scale,
    st.integers(-(10**13), 10**13),
    st.integers(0, 6),
)


def round_half_away_from_zero(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)) / 100, value)


def aggregate_amounts(spark, amounts):
    amounts_df = create_literal_table(
        spark,
        [(i % 3, amount) for i, amount in enumerate(amounts)],
        "part int, amount double",
    )
    partial_sums_df = amounts_df.groupBy("part").agg(
        aggregate_sum_state(F.col("amount")).alias("spend")
    )
    spend_col = F.col("spend")
    merged_df = partial_sums_df.agg(merge_sum_states(spend_col).alias("spend"))
    return merged_df.select(
        finalize_sum(spend_col),
        finalize_mean(spend_col),
        finalize_mean(spend_col, 2, F.bround),
    ).first()


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(amounts=st.lists(AMOUNTS, min_size=1, max_size=12))
@example(amounts=[1.005])
@example(amounts=[-0.01, -0.04])
@example(amounts=[0.1, 0.2])
@example(amounts=[0.004999999999999999])
def test_sum_and_mean_match_exact_decimal_arithmetic(spark, amounts):
    total = sum(Fraction(repr(amount)) for amount in amounts)
    mean = total / len(amounts)
    assert aggregate_amounts(spark, [*amounts, None]) == (
        float(total),
        round_half_away_from_zero(mean),
        float(round(mean, 2)),
    )


@pytest.mark.parametrize("amounts", [[1e300, 3e300, 0.5], [9e17, 9e17, 9e17, 9e17]])
def test_sum_falls_back_to_double_on_decimal_overflow(spark, amounts):
    mean = sum(amounts) / len(amounts)
    assert tuple(aggregate_amounts(spark, amounts)) == pytest.approx(
        (sum(amounts), mean, mean)
    )


def test_sum_stays_exact_when_total_pence_exceeds_bigint_range(spark):
    amounts_df = spark.range(10**8).selectExpr(
        "if(id >= 0, 999999999.99D, 0) AS amount"
    )
    assert (
        amounts_df.agg(aggregate_sum_state(F.col("amount"))["exact"]).first()[0]
        == 99999999999 * 10**6
    )


def test_empty_or_all_null_input_returns_zero_sum_and_null_mean(spark):
    assert (
        aggregate_amounts(spark, [None])
        == aggregate_amounts(spark, [])
        == (0.0, None, None)
    )


def test_percentage_respects_rounding_mode_and_handles_near_ties(spark):
    counts = [(1, 8), (3, 8), (10**12 + 1, 8 * 10**12), (0, 0)]
    numerator = F.col("part")
    denominator = F.col("whole")
    rates_df = create_literal_table(spark, counts, "part bigint, whole bigint").select(
        percentage(numerator, denominator, 0),
        percentage(numerator, denominator, 0, F.bround),
    )
    assert rates_df.collect() == [(13, 12), (38, 38), (13, 13), (None, None)]


def test_interpolation_is_exact_and_preserves_equal_endpoints(spark):
    endpoints = [(0.1, 0.7), (0.1 + 0.2, 0.1 + 0.2), (1e-30, 1e-30), (0.0, 4e200)]
    interpolated_df = create_literal_table(
        spark, endpoints, "low double, high double"
    ).select(interpolate(F.col("low"), F.col("high"), F.lit(0.75)))
    assert interpolated_df.collect() == [(0.55,), (0.1 + 0.2,), (1e-30,), (3e200,)]
