"""Batch report tables, computed from enriched customers.

Each is a single scan with map-side aggregation or a top-k, so skew towards one country or segment adds no
cost. Customer counts are row counts: duplicate ids are not deduplicated.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.aggregates import most_frequent, sum_or_zero
from patronage.functions.exact import (
    finalize_mean,
    merge_sum_states,
    aggregate_sum_state,
    finalize_sum,
)
from patronage.functions.labels import is_at_risk, is_flagged, is_loyal
from patronage.operators.anomalies import flagged_percentage
from patronage.operators.grouping import summarize_top_groups, shares
from patronage.operators.ordering import customer_tiebreak_order, top_n_rows
from patronage.operators.quantiles import exact_quantiles
from patronage.rules import BATCH, ProcessingProfile
from patronage.sources.tables import create_literal_table


def segment_distribution(
    customers: DataFrame, profile: ProcessingProfile = BATCH
) -> DataFrame:
    """Return each segment's ``customer_count`` and ``percentage``, largest first."""
    return shares(customers, "customer_segment", "customer_count", profile.rounder)


def activity_distribution(customers: DataFrame) -> DataFrame:
    """Count the customers in each non-empty activity window, largest first."""
    return summarize_top_groups(customers, "activity_window")


def _top_n_by_measure(customers: DataFrame, measure: str, n: int | None) -> DataFrame:
    return top_n_rows(
        customers, [F.desc_nulls_last(measure), *customer_tiebreak_order(customers)], n
    )


def top_frequent_buyers(customers: DataFrame, n: int | None = 10) -> DataFrame:
    """Return the top ``n`` customers by purchase frequency."""
    columns = ["customer_id", "frequency", "recency", "monetary", "customer_segment"]
    return _top_n_by_measure(customers, "frequency", n).select(columns)


def top_spenders(customers: DataFrame, n: int | None = 10) -> DataFrame:
    """Return the top ``n`` customers by spend."""
    columns = ["customer_id", "monetary", "frequency", "country", "customer_segment"]
    return _top_n_by_measure(customers, "monetary", n).select(columns)


def country_profile(customers: DataFrame, n: int | None = 10) -> DataFrame:
    """Return the top countries by customer count with mean spend and frequency. Null forms its own group."""
    return summarize_top_groups(customers, "country", ["avg_spend", "avg_freq"], n)


def rfm_group_patterns(customers: DataFrame, n: int | None = 10) -> DataFrame:
    """Return the largest RFM groups with their mean spend, frequency and recency."""
    return summarize_top_groups(
        customers, "group_rfm", ["avg_spend", "avg_freq", "avg_recency"], n
    )


def value_tier_profile(customers: DataFrame) -> DataFrame:
    """Return each non-empty value tier with its mean frequency and spend."""
    return summarize_top_groups(customers, "value_tier", ["avg_freq", "avg_spend"])


def loyalty_profile(customers: DataFrame) -> DataFrame:
    """Return each observed loyalty pattern with its mean spend."""
    return summarize_top_groups(customers, "loyalty_pattern", ["avg_spend"])


def rank_heatmap(
    customers: DataFrame, ranks: Sequence[int] = (1, 2, 3, 4, 5)
) -> DataFrame:
    """Return the full recency-by-frequency rank grid with each cell's customer count, median spend and top segment."""
    cell_keys = ["rank_r", "rank_f"]
    ranked = customers.filter(
        F.col("rank_r").isin(*ranks) & F.col("rank_f").isin(*ranks)
    )
    cell_stats = (
        ranked.groupBy(*cell_keys, "customer_segment")
        .count()
        .groupBy(cell_keys)
        .agg(
            F.sum("count").alias("customers"),
            most_frequent(F.col("customer_segment"), F.col("count")).alias(
                "top_segment"
            ),
        )
    )
    medians = exact_quantiles(ranked, "monetary", cell_keys, {"median_spend": 0.5})
    grid = create_literal_table(
        customers.sparkSession, product(ranks, ranks), "rank_r int, rank_f int"
    )
    heatmap = (
        grid.join(cell_stats, cell_keys, "left")
        .join(medians, cell_keys, "left")
        .fillna(0, "customers")
    )
    return heatmap.select(*cell_keys, "customers", "median_spend", "top_segment")


def country_count(
    customers: DataFrame, profile: ProcessingProfile = BATCH
) -> DataFrame:
    """Return one row with the exact distinct count of ``countries``."""
    count_col = "*" if profile.counts_null_country else "country"
    return (
        customers.select("country")
        .distinct()
        .agg(F.count(count_col).alias("countries"))
    )


def cohort_counts(customers: DataFrame) -> DataFrame:
    """Return one row with the ``total``, ``loyal`` and ``at_risk`` customer counts."""
    return customers.agg(
        F.count("*").alias("total"),
        F.count_if(is_loyal()).alias("loyal"),
        F.count_if(is_at_risk()).alias("at_risk"),
    )


def average_spend(
    customers: DataFrame, profile: ProcessingProfile = BATCH
) -> DataFrame:
    """Return one row with the mean spend as ``avg_spend``."""
    spend_state = customers.agg(aggregate_sum_state(F.col("monetary")).alias("spend"))
    return spend_state.select(
        finalize_mean(F.col("spend"), 2, profile.rounder).alias("avg_spend")
    )


def _rollup_by_segment_and_country(cells: DataFrame, *aggregates: Column) -> DataFrame:
    """Roll up cells by segment and, separately, by country. ``is_country`` identifies the grouping set."""
    grouped = cells.groupingSets(
        [["customer_segment"], ["country"]], "customer_segment", "country"
    )
    is_country = (F.grouping("country") == 0).alias("is_country")
    return grouped.agg(is_country, F.sum("customers").alias("customers"), *aggregates)


def _top_segment_and_country_aggregates() -> list[Column]:
    is_country = F.col("is_country")
    customer_count = F.col("customers")
    return [
        most_frequent(
            F.col("customer_segment"), F.when(~is_country, customer_count)
        ).alias("top_segment"),
        most_frequent(F.col("country"), F.when(is_country, customer_count)).alias(
            "top_country"
        ),
    ]


def top_segment_and_country(customers: DataFrame) -> DataFrame:
    """Return one row with the most common segment and the most common country, which can be null."""
    cells = customers.groupBy("customer_segment", "country").agg(
        F.count("*").alias("customers")
    )
    return _rollup_by_segment_and_country(cells).agg(
        *_top_segment_and_country_aggregates()
    )


def build_summary_cells(customers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate by ``keys`` into additive metrics: ``customers``, ``anomalies`` and a ``spend`` sum state."""
    return customers.groupBy(*keys).agg(
        F.count("*").alias("customers"),
        F.count_if(is_flagged()).alias("anomalies"),
        aggregate_sum_state(F.col("monetary")).alias("spend"),
    )


def summary_cell_aggregates() -> list[Column]:
    """Return aggregates that merge the three summary cell metrics and add ``loyal`` and ``at_risk`` counts.

    The cells must include the ``customer_segment`` column.
    """
    customer_count = F.col("customers")
    return [
        sum_or_zero(customer_count).alias("customers"),
        sum_or_zero("anomalies").alias("anomalies"),
        merge_sum_states(F.col("spend")).alias("spend"),
        sum_or_zero(F.when(is_loyal(), customer_count)).alias("loyal"),
        sum_or_zero(F.when(is_at_risk(), customer_count)).alias("at_risk"),
    ]


def _spend_and_anomaly_columns() -> list[Column]:
    anomalies = F.col("anomalies")
    return [
        finalize_mean(F.col("spend")).alias("avg_spend"),
        anomalies.alias("anomaly_count"),
        flagged_percentage(anomalies, F.col("customers")).alias("anomaly_rate"),
    ]


def executive_summary(customers: DataFrame) -> DataFrame:
    """Return the batch report's summary row, computed in a single pass over the customers."""
    is_country = F.col("is_country")
    customer_count = F.col("customers")
    subtotals = _rollup_by_segment_and_country(
        build_summary_cells(customers, ["customer_segment", "country"]),
        F.sum("anomalies").alias("anomalies"),
        merge_sum_states(F.col("spend")).alias("spend"),
    )
    totals = subtotals.agg(
        sum_or_zero(F.when(is_country, customer_count)).alias("customers"),
        F.count_if(is_country).alias("countries"),
        *_top_segment_and_country_aggregates(),
        sum_or_zero(F.when(is_loyal(), customer_count)).alias("loyal"),
        sum_or_zero(F.when(is_at_risk(), customer_count)).alias("at_risk"),
        merge_sum_states(F.when(is_country, F.col("spend"))).alias("spend"),
        sum_or_zero(F.when(is_country, F.col("anomalies"))).alias("anomalies"),
    )
    columns = [
        "customers",
        "countries",
        "top_segment",
        "top_country",
        "loyal",
        "at_risk",
    ]
    return totals.select(*columns, *_spend_and_anomaly_columns())


def country_summaries(customers: DataFrame) -> DataFrame:
    """Return a summary row for each country, including the spend of its at-risk customers."""
    country_totals = (
        build_summary_cells(customers, ["customer_segment", "country"])
        .groupBy("country")
        .agg(
            *summary_cell_aggregates(),
            most_frequent(F.col("customer_segment"), F.col("customers")).alias(
                "top_segment"
            ),
            merge_sum_states(F.when(is_at_risk(), F.col("spend"))).alias(
                "spend_at_risk"
            ),
        )
    )
    spend_at_risk = finalize_sum(F.col("spend_at_risk"), places=2).alias(
        "spend_at_risk"
    )
    columns = ["country", "customers", "top_segment", "loyal", "at_risk"]
    return country_totals.select(*columns, spend_at_risk, *_spend_and_anomaly_columns())
