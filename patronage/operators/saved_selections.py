"""Metrics for all saved filter selections, computed together.

Each selection is a row with a ``selection_id``, the arrays ``segments``, ``countries`` and ``tiers`` (null
matches all) and an ``id_search``. Customers are pre-aggregated into cells by the three facets, and the cells
are joined to the selections, so each selection does not need its own scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from patronage.functions.aggregates import sum_or_zero
from patronage.operators.joins import join_group_stats
from patronage.operators.reports import build_summary_cells
from patronage.operators.selection import (
    FACETS,
    Selection,
    facet_filter,
    kpi_columns,
    kpi_aggregates,
)
from patronage.rules import VALUE_TIERS

_SEARCHES_PER_PASS = 64


def _group_cells_by_setting(
    cells: DataFrame, selections: DataFrame, also_on: Sequence[str] = ()
) -> GroupedData:
    """Join cells to the selections they match and group by selection.

    Every selection gets a row of null metrics, so those with no matching cells are retained.
    """
    tiers = F.array_distinct(F.coalesce("tiers", F.lit(list(VALUE_TIERS))))
    selections_by_tier = selections.withColumn("value_tier", F.explode(tiers))
    matched_cells = join_group_stats(
        cells, selections_by_tier, ["value_tier", *also_on]
    ).filter(
        (F.isnull("segments") | F.array_contains("segments", F.col("customer_segment")))
        & (F.isnull("countries") | F.array_contains("countries", F.col("country")))
    )
    return matched_cells.unionByName(selections, allowMissingColumns=True).groupBy(
        "selection_id"
    )


def saved_selection_kpis(customers: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the six KPIs for each saved selection, ignoring its id search."""
    cells = build_summary_cells(facet_filter(customers), FACETS)
    return (
        _group_cells_by_setting(cells, selections)
        .agg(*kpi_aggregates())
        .select("selection_id", *kpi_columns())
    )


def saved_selection_coverage(customers: DataFrame, selections: DataFrame) -> DataFrame:
    """Count the customers matching each selection's facets and id search (``shown``), alongside the ``total``.

    ``shown`` is null where the search is not a valid regular expression.
    """
    raw_pattern = F.coalesce("id_search", F.lit(""))
    compiled_pattern = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), raw_pattern
    )
    selections = selections.withColumn(
        "search", F.when(F.isnotnull(compiled_pattern), raw_pattern)
    )

    # Selections are entered manually, so there are few enough to collect. Patterns are inlined as literals
    # because Spark compiles a literal regex once, but a regex from a column once per row.
    patterns = sorted(
        {""}
        | {
            row.search
            for row in selections.select("search").dropna().distinct().collect()
        }
    )
    filtered_customers = facet_filter(customers)
    batches = [
        patterns[i : i + _SEARCHES_PER_PASS]
        for i in range(0, len(patterns), _SEARCHES_PER_PASS)
    ]
    cells = _count_search_matches(filtered_customers, batches[0])
    for batch in batches[1:]:
        cells = cells.union(_count_search_matches(filtered_customers, batch))

    shown = F.when(F.count("search") > 0, sum_or_zero("count")).alias("shown")
    total = customers.agg(F.count("*")).scalar()
    return (
        _group_cells_by_setting(cells, selections, also_on=["search"])
        .agg(shown)
        .withColumn("total", total)
    )


def _count_search_matches(
    filtered_customers: DataFrame, patterns: Sequence[str]
) -> DataFrame:
    matched_patterns = F.array(
        *(F.when(Selection(id_search=pattern).finds(), pattern) for pattern in patterns)
    )
    matches = filtered_customers.select(
        *FACETS, F.explode(matched_patterns).alias("search")
    ).filter(F.isnotnull("search"))
    return matches.groupBy(*FACETS, "search").count()
