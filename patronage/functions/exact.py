"""Exact decimal arithmetic for values stored as doubles.

Monetary amounts arrive as doubles, and floating-point addition depends on row order: a mean that lies on a
rounding tie would change with the partitioning. These expressions add and round decimals instead, and
fall back to floating point only for amounts or sums of 1e18 or more, which overflow the decimal type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.rules import Rounder

# Two digits below Spark's maximum precision, so that one more addition does not reduce the scale.
EXACT_TYPE = "decimal(36,18)"
EXACT_LIMIT = 1e18
_PENCE_AMOUNT_LIMIT = 1e9
_LOW_BITS = 18

SUM_STATE_TYPE = f"struct<n: bigint, exact: {EXACT_TYPE}, rough: double>"


def _build_sum_state(count: Column, exact_sum: Column, approx_sum: Column) -> Column:
    return F.struct(
        count.alias("n"),
        exact_sum.try_cast(EXACT_TYPE).alias("exact"),
        approx_sum.alias("rough"),
    )


def aggregate_sum_state(amount: Column) -> Column:
    """Aggregate finite doubles into a sum state (count and sum) for :func:`finalize_sum` and :func:`finalize_mean`.

    Nearly all amounts are whole pence and are summed as integers, which is several times faster than
    casting each to a decimal. Their high and low bits are summed separately, so that neither sum
    overflows below thirty trillion rows.
    """
    abs_amount = F.abs(amount)
    pence = F.rint(amount * 100)
    is_whole_pence = (abs_amount < _PENCE_AMOUNT_LIMIT) & (pence / 100 == amount)
    int_pence = F.when(is_whole_pence, pence.try_cast("bigint")).otherwise(0)
    high_sum = F.sum(F.shiftright(int_pence, _LOW_BITS))
    low_sum = F.sum(int_pence.bitwiseAND((1 << _LOW_BITS) - 1))
    pence_sum = high_sum.cast("decimal(19,0)") * (1 << _LOW_BITS) + low_sum
    other_sum = F.try_sum(
        F.when(~is_whole_pence, amount.try_cast(EXACT_TYPE)).otherwise(0)
    )
    exact_sum = (pence_sum / 100).try_cast(EXACT_TYPE) + other_sum.try_cast(EXACT_TYPE)
    return _build_sum_state(
        F.count(amount),
        F.when(F.count_if(abs_amount >= EXACT_LIMIT) == 0, exact_sum),
        F.sum(amount),
    )


def merge_sum_states(state: Column) -> Column:
    """Merge partial sum states into one. Null states are skipped."""
    exact_sum = state["exact"]
    all_exact = F.count(exact_sum) == F.count(state)
    return _build_sum_state(
        F.sum(state["n"]),
        F.when(all_exact, F.try_sum(exact_sum)),
        F.sum(state["rough"]),
    )


def negate_sum_state(state: Column) -> Column:
    """Negate a sum state, so that merging the result retracts the original."""
    return _build_sum_state(-state["n"], -state["exact"], -state["rough"])


def finalize_sum(state: Column, places: int | None = None) -> Column:
    """Return the total of a sum state as a double, or 0 if it is empty. Ties round away from zero."""
    exact_sum = state["exact"]
    approx_sum = state["rough"]
    if places is not None:
        exact_sum = F.round(exact_sum, places)
        approx_sum = F.round(approx_sum, places)
    return F.coalesce(exact_sum.cast("double"), approx_sum, F.lit(0.0))


def finalize_mean(
    state: Column, places: int = 2, round_fn: Rounder = F.round
) -> Column:
    """Return the rounded mean of a sum state, or null if it is empty."""
    count = state["n"]
    return F.coalesce(
        rounded_ratio(state["exact"], count, places, round_fn),
        round_fn(F.try_divide(state["rough"], count), places),
    )


def rounded_ratio(
    numerator: Column, count: Column, places: int, round_fn: Rounder = F.round
) -> Column:
    """Divide an integer or decimal by a count and return the rounded result as a double, or null if the count is 0."""
    return round_fn(F.try_divide(numerator.try_cast(EXACT_TYPE), count), places).cast(
        "double"
    )


def percentage(
    count: Column, total: Column, places: int = 2, round_fn: Rounder = F.round
) -> Column:
    """Return ``count`` as a rounded percentage of ``total``, or null if ``total`` is 0."""
    return rounded_ratio(count * 100, total, places, round_fn)


def interpolate(low: Column, high: Column, fraction: Column) -> Column:
    """Return ``low + fraction * (high - low)`` as a double. ``fraction`` must have at most four decimal places."""
    exact_low = low.try_cast("decimal(30,16)")
    exact_high = high.try_cast("decimal(30,16)")
    is_lossless = (exact_low.cast("double") == low) & (
        exact_high.cast("double") == high
    )
    exact_result = exact_low + fraction.cast("decimal(5,4)") * (exact_high - exact_low)
    return F.when(is_lossless, exact_result.cast("double")).otherwise(
        low + fraction * (high - low)
    )
