"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE_TYPE = "decimal(22,2)"


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_revenue(amount: Column | str) -> Column:
    """Sum decimal amounts exactly, defaulting to 0. The cast keeps the type stable across re-aggregation."""
    return sum_or_zero(amount).cast(REVENUE_TYPE)


def most_frequent(value: Column, count: Column) -> Column:
    """Return the mode of pre-aggregated ``(value, count)`` rows.

    The mode can be null. Ties resolve to the lowest value, nulls last. Rows with a null count are ignored.
    """
    candidate = F.struct(
        (-count).alias("rank"), F.isnull(value).alias("is_null"), value.alias("value")
    )
    return F.min(F.when(F.isnotnull(count), candidate))["value"]
