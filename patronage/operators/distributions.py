"""Histograms and summary statistics for the three RFM measures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.exact import finalize_mean, aggregate_sum_state
from patronage.operators.joins import as_scalar_subqueries
from patronage.operators.quantiles import QUARTILES, exact_quantiles
from patronage.rules import MEASURES
from patronage.sources.tables import create_literal_table

# This KLL sketch size keeps the quantile rank error within 0.3% with 99% confidence.
_SKETCH_SIZE = 1000


def histogram(view: DataFrame, measure: str, cap: float, bins: int = 40) -> DataFrame:
    """Count values strictly below ``cap`` in equal-width bins from their min to max. Empty bins are omitted."""
    value = F.col("value")
    values = view.select(F.col(measure).cast("double").alias("value")).filter(
        value < cap
    )
    value_range = values.agg(
        F.min(value).alias("low"), (F.max(value) - F.min(value)).alias("span")
    )
    low, span = as_scalar_subqueries(value_range, ["low", "span"])
    raw_bin_index = F.zeroifnull(F.floor(F.try_divide((value - low) * bins, span)))
    binned = values.select(
        F.least(raw_bin_index, F.lit(bins - 1)).cast("int").alias("bin")
    )
    bin_index = F.col("bin")
    counts = binned.groupBy(bin_index).agg(F.count("*").alias("customers"))
    start = low + bin_index * span / bins
    end = low + (bin_index + 1) * span / bins
    return counts.select(
        bin_index, start.alias("bin_start"), end.alias("bin_end"), "customers"
    ).orderBy(bin_index)


def monetary_histogram(view: DataFrame, cap: float = 5000, bins: int = 40) -> DataFrame:
    """Return the dashboard's spend histogram, excluding the long tail."""
    return histogram(view, "monetary", cap, bins)


def frequency_histogram(view: DataFrame, cap: float = 500, bins: int = 40) -> DataFrame:
    """Return the dashboard's purchase frequency histogram, excluding the long tail."""
    return histogram(view, "frequency", cap, bins)


def unpivot_measures(
    customers: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Unpivot the measures into (``measure``, ``value``) rows, casting to double and dropping nulls."""
    doubles = customers.select(*(F.col(name).cast("double") for name in measures))
    return doubles.unpivot([], list(measures), "measure", "value").filter(
        F.isnotnull("value")
    )


def describe_measures(view: DataFrame, exact: bool = True) -> DataFrame:
    """Return each measure's count, mean, sample standard deviation, min, quartiles and max, to two decimal places.

    With ``exact=False`` the quartiles are approximate, which saves one pass over the data.
    """
    values = unpivot_measures(view)
    moments = values.groupBy("measure").agg(
        aggregate_sum_state(F.col("value")).alias("tally"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    if exact:
        quartiles = exact_quantiles(values, "value", ["measure"])
    else:
        quartiles = (
            _build_kll_sketches(view, by=[])
            .filter("n > 0")
            .select("measure", *_approx_quartile_columns())
        )
    measures = create_literal_table(view.sparkSession, zip(MEASURES), "measure string")
    return (
        measures.join(moments, "measure", "left")
        .join(quartiles, "measure", "left")
        .select(
            "measure",
            F.zeroifnull("tally.n").alias("n"),
            finalize_mean(F.col("tally"), 2, F.bround).alias("mean"),
            # The inner rounding removes floating-point noise, which would otherwise decide a tie.
            F.bround(F.bround("std", 10), 2).alias("std"),
            *(
                F.bround(name, 2).alias(name)
                for name in ("min_value", *QUARTILES, "max_value")
            ),
        )
    )


def describe_measures_approx(view: DataFrame) -> DataFrame:
    """Return each measure's count, min, max and approximate quartiles per country and overall (null country).

    The overall statistics merge the per-country sketches, so each value is sketched only once.
    """
    merged = (
        _build_kll_sketches(view, by=["country"])
        .groupingSets([["country", "measure"], ["measure"]], "country", "measure")
        .agg(
            F.sum("n").alias("n"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
    )
    return merged.filter("n > 0").select(
        "country", "measure", "n", "min_value", *_approx_quartile_columns(), "max_value"
    )


def _build_kll_sketches(view: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a KLL sketch per group and measure, along with the exact count, min and max."""

    def summarize_measure(measure: str) -> Column:
        value = F.col(measure).cast("double")
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("n"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.kll_sketch_agg_double(value, _SKETCH_SIZE).alias("sketch"),
        )

    return (
        view.groupBy(*by)
        .agg(F.array(*map(summarize_measure, MEASURES)).alias("all"))
        .select(*by, F.inline("all"))
    )


def _approx_quartile_columns() -> list[Column]:
    return [
        F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name)
        for name, p in QUARTILES.items()
    ]
