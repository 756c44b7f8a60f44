"""Dashboard filters for customers enriched with the dashboard profile.

Filtering never changes labels or flags, because they are computed on the full table beforehand.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.exact import finalize_mean, merge_sum_states, finalize_sum
from patronage.operators.ordering import add_running_totals
from patronage.operators.panels import rounded_percentage
from patronage.operators.reports import summary_cell_aggregates, build_summary_cells
from patronage.rules import VALUE_TIERS
from patronage.sources.folders import checkpoint_to_shared_storage
from patronage.sources.tables import create_literal_table

FACETS = ("customer_segment", "country", "value_tier")


@dataclass(frozen=True)
class AllExcept:
    """A facet filter that excludes the given values, so callers need not list all the included ones."""

    values: Sequence[str]


Facet = Sequence[str] | AllExcept | None


@dataclass(frozen=True)
class Selection:
    """A set of dashboard filters. A facet of None matches any non-null value; an empty facet matches nothing."""

    segments: Facet = None
    countries: Facet = None
    tiers: Facet = None
    id_search: str | None = None

    def admits(self) -> Column:
        """Return a predicate for rows that match all three facets. Null values never match."""
        return reduce(
            and_,
            map(_facet_predicate, FACETS, (self.segments, self.countries, self.tiers)),
        )

    def finds(self) -> Column:
        """Return a predicate for rows whose customer id contains a match for ``id_search``, a Java regex."""
        return (
            F.col("customer_id").cast("string").rlike(self.id_search)
            if self.id_search
            else F.lit(True)
        )

    def shows(self) -> Column:
        """Return a predicate for rows that match both the facets and the id search."""
        return self.admits() & self.finds()


SELECT_ALL = Selection()


def _facet_predicate(name: str, facet: Facet) -> Column:
    column = F.col(name)
    if facet is None:
        return column.isNotNull()
    if isinstance(facet, AllExcept):
        return column.isNotNull() & ~_facet_predicate(name, facet.values)
    if isinstance(facet, str):
        raise TypeError(f"a facet is a list of values, not the text {facet!r}")
    return column.isin([value for value in facet if value is not None])


def facet_filter(
    customers: DataFrame,
    segments: Facet = None,
    countries: Facet = None,
    tiers: Facet = None,
) -> DataFrame:
    """Filter customers by all three facets. Rows with a null facet column are dropped even if no filter is set."""
    return customers.filter(Selection(segments, countries, tiers).admits())


def search_customer_id(customers: DataFrame, pattern: str | None) -> DataFrame:
    """Return the customers whose id contains a match for the pattern. An empty pattern keeps all rows."""
    return customers.filter(Selection(id_search=pattern).finds())


def facet_options(customers: DataFrame) -> DataFrame:
    """Return each facet's options with a sort ``position``: segments and countries by code point, tiers by spend."""
    facet_values = customers.select(
        F.col("customer_segment").alias("segment"), "country"
    )
    options = (
        facet_values.unpivot([], facet_values.columns, "facet", "value")
        .filter(F.isnotnull("value"))
        .distinct()
    )
    options = checkpoint_to_shared_storage(options.withColumn("n", F.lit(1)))
    running_counts = add_running_totals(
        options, ["value"], ["n"], by=["facet"], largest_group=options.count()
    )
    numbered_options = running_counts.select(
        "facet", "value", (F.col("n_before") + 1).cast("int").alias("position")
    )
    tier_options = [
        ("tier", tier, position) for position, tier in enumerate(VALUE_TIERS, start=1)
    ]
    return numbered_options.union(
        create_literal_table(
            customers.sparkSession,
            tier_options,
            "facet string, value string, position int",
        )
    )


def kpi_columns() -> list[Column | str]:
    """Return the six KPI columns, derived from the output of :func:`kpi_aggregates`."""
    return [
        "customers",
        "countries",
        finalize_mean(F.col("spend"), 2, F.bround).alias("avg_spend"),
        "loyal",
        "at_risk",
        rounded_percentage(F.col("anomalies"), F.col("customers")).alias(
            "anomaly_rate"
        ),
    ]


def kpi_aggregates() -> list[Column]:
    """Return the aggregates that compute the KPI inputs from summary cells keyed by segment and country."""
    return [*summary_cell_aggregates(), F.count_distinct("country").alias("countries")]


def selection_kpis(filtered_customers: DataFrame) -> DataFrame:
    """Return one row with the six KPIs for the filtered customers."""
    return (
        build_summary_cells(filtered_customers, ["customer_segment", "country"])
        .agg(*kpi_aggregates())
        .select(kpi_columns())
    )


def selection_coverage(
    customers: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return one row with the count of customers matching the facets and id search (``shown``) and the ``total``."""
    return customers.agg(
        F.count_if(selection.shows()).alias("shown"), F.count("*").alias("total")
    )


def facet_cube(filtered_customers: DataFrame) -> DataFrame:
    """Aggregate customers, spend and anomalies for every combination of facet values, where null means all.

    Customers are pre-aggregated at the finest grain, so the cube's eightfold expansion applies only to the cells.
    """
    cube = (
        build_summary_cells(filtered_customers, FACETS)
        .cube(*FACETS)
        .agg(
            F.sum("customers").alias("customers"),
            merge_sum_states(F.col("spend")).alias("spend"),
            F.sum("anomalies").alias("anomalies"),
        )
    )
    return cube.select(
        *FACETS,
        "customers",
        finalize_sum(F.col("spend")).alias("total_spend"),
        "anomalies",
    )
