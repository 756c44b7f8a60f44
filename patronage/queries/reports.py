"""Queries for the individual batch report tables, computed from the customer export."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import labelling, reports
from patronage.queries import inputs, sql

_AVG_SPEND = f"{sql.mean('monetary')} AS avg_spend"
_AVG_FREQ = f"{sql.mean('frequency', 1)} AS avg_freq"
_COUNTRIES = "count(DISTINCT [country]) AS countries"
_LEADERS = f"""{sql.most_frequent("customer_segment", "enriched")} AS top_segment,
    {sql.most_frequent("country", "enriched")} AS top_country"""
_ANOMALY_FIGURES = f"""{sql.ANOMALY_COUNT} AS anomaly_count,
    {sql.percent(sql.ANOMALY_COUNT, "count(*)", 1, to_even=True)} AS anomaly_rate"""
_LARGEST_FIRST = "FROM enriched GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST"

SUMMARY_COLUMNS = f"""count(*) AS customers, {_COUNTRIES}, {_LEADERS}, {sql.LOYAL_AND_AT_RISK_COUNTS}, {_AVG_SPEND},
    {_ANOMALY_FIGURES}"""


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and percentage for each segment."""
    return reports.segment_distribution(inputs.load_cleaned_customers(spark, data_dir))


SEGMENT_DISTRIBUTION_SQL = f"""{sql.WITH_ENRICHED}
SELECT customer_segment, count(*) AS customer_count,
    {sql.percent("count(*)", "SELECT count(*) FROM cleaned")} AS percentage {_LARGEST_FIRST}"""


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count for each activity window."""
    return reports.activity_distribution(
        labelling.activity_window(inputs.load_cleaned_customers(spark, data_dir))
    )


ACTIVITY_DISTRIBUTION_SQL = f"{sql.WITH_ENRICHED} SELECT activity_window, count(*) AS customers {_LARGEST_FIRST}"


def top_frequent_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by purchase frequency."""
    return reports.top_frequent_buyers(inputs.load_cleaned_customers(spark, data_dir))


TOP_FREQUENT_BUYERS_SQL = f"""{sql.WITH_ENRICHED}
SELECT customer_id, frequency, recency, monetary, customer_segment FROM cleaned
ORDER BY frequency DESC NULLS LAST, customer_id NULLS LAST, row_index LIMIT 10"""


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by spend."""
    return reports.top_spenders(inputs.load_cleaned_customers(spark, data_dir))


TOP_SPENDERS_SQL = f"""{sql.WITH_ENRICHED}
SELECT customer_id, monetary, frequency, country, customer_segment FROM cleaned
ORDER BY monetary DESC NULLS LAST, customer_id NULLS LAST, row_index LIMIT 10"""


def country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by customer count, with their mean spend and frequency."""
    return reports.country_profile(inputs.load_cleaned_customers(spark, data_dir))


COUNTRY_PROFILE_SQL = f"""{sql.WITH_ENRICHED}
SELECT country, count(*) AS customers, {_AVG_SPEND}, {_AVG_FREQ} {_LARGEST_FIRST} LIMIT 10"""


def rfm_group_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 RFM groups by customer count, with their mean spend, frequency and recency."""
    return reports.rfm_group_patterns(inputs.load_cleaned_customers(spark, data_dir))


RFM_GROUP_PATTERNS_SQL = f"""{sql.WITH_ENRICHED}
SELECT group_rfm, count(*) AS customers, {_AVG_SPEND}, {_AVG_FREQ}, {sql.mean("recency", 1)} AS avg_recency
{_LARGEST_FIRST} LIMIT 10"""


def value_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, mean frequency and mean spend for each value tier."""
    return reports.value_tier_profile(
        labelling.value_tier(inputs.load_cleaned_customers(spark, data_dir))
    )


VALUE_TIER_PROFILE_SQL = f"""{sql.WITH_ENRICHED}
SELECT value_tier, count(*) AS customers, {_AVG_FREQ}, {_AVG_SPEND} {_LARGEST_FIRST}"""


def loyalty_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and mean spend for each loyalty pattern."""
    return reports.loyalty_profile(
        labelling.loyalty_pattern(inputs.load_cleaned_customers(spark, data_dir))
    )


LOYALTY_PROFILE_SQL = f"""{sql.WITH_ENRICHED}
SELECT loyalty_pattern, count(*) AS customers, {_AVG_SPEND} {_LARGEST_FIRST}"""


def rank_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5x5 grid of recency and frequency ranks, with customer count, median spend and top segment."""
    return reports.rank_heatmap(inputs.load_cleaned_customers(spark, data_dir))


RANK_HEATMAP_SQL = f"""{sql.WITH_ENRICHED},
grid AS (SELECT r::INT AS rank_r, f::INT AS rank_f FROM range(1, 6) AS a(r), range(1, 6) AS b(f)),
leaders AS (
    SELECT rank_r, rank_f, customer_segment AS top_segment FROM cleaned GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY rank_r, rank_f ORDER BY count(*) DESC, customer_segment) = 1
)
SELECT rank_r, rank_f, count(row_index) AS customers, median(monetary) AS median_spend, top_segment
FROM grid NATURAL LEFT JOIN leaders NATURAL LEFT JOIN cleaned GROUP BY ALL"""


def country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct customer countries, treating null as a distinct value."""
    return reports.country_count(inputs.load_cleaned_customers(spark, data_dir))


COUNTRY_COUNT_SQL = f"{sql.WITH_ENRICHED} SELECT {_COUNTRIES} FROM cleaned"


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, loyal and at-risk customer counts."""
    return reports.cohort_counts(inputs.load_cleaned_customers(spark, data_dir))


COHORT_COUNTS_SQL = f"{sql.WITH_ENRICHED} SELECT count(*) AS total, {sql.LOYAL_AND_AT_RISK_COUNTS} FROM cleaned"


def average_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean spend across all customers."""
    return reports.average_spend(inputs.load_cleaned_customers(spark, data_dir))


AVERAGE_SPEND_SQL = f"{sql.WITH_ENRICHED} SELECT {_AVG_SPEND} FROM cleaned"


def top_segment_and_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common segment and the most common country."""
    return reports.top_segment_and_country(
        inputs.load_cleaned_customers(spark, data_dir)
    )


TOP_SEGMENT_AND_COUNTRY_SQL = f"{sql.WITH_ENRICHED} SELECT {_LEADERS}"


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine summary metrics of the batch report."""
    return reports.executive_summary(inputs.load_flagged_customers(spark, data_dir))


EXECUTIVE_SUMMARY_SQL = f"{sql.WITH_ENRICHED} SELECT {SUMMARY_COLUMNS} FROM enriched"


def country_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics and at-risk spend for each country."""
    return reports.country_summaries(inputs.load_flagged_customers(spark, data_dir))


COUNTRY_SUMMARIES_SQL = f"""{sql.WITH_ENRICHED},
sized AS (SELECT *, count(*) OVER (PARTITION BY country, customer_segment) AS peers FROM enriched)
SELECT country, count(*) AS customers, first(customer_segment ORDER BY peers DESC, customer_segment) AS top_segment,
    {sql.LOYAL_AND_AT_RISK_COUNTS},
    coalesce({sql.rounded(f"sum({sql.decimal('monetary')}) FILTER ({sql.IS_AT_RISK})")}, 0) AS spend_at_risk,
    {_AVG_SPEND}, {_ANOMALY_FIGURES}
FROM sized GROUP BY country"""
