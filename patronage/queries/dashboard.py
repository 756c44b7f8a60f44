"""Queries for the individual dashboard panels and filters, run against the RFM export."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import distributions, panels, saved_selections, selection
from patronage.queries import inputs, sql
from patronage.rules import CUSTOMER_COLUMNS
from patronage.sources.folders import new_run_folder, publish_parquet


def preview_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 customers in file order."""
    return panels.preview_customers(inputs.view(spark, data_dir))


PREVIEW_CUSTOMERS_SQL = f"""{sql.WITH_VIEW}
SELECT row_index, customer_id, frequency, recency, monetary, customer_segment FROM shown
ORDER BY row_index LIMIT 10"""


def activity_distribution_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in each of the five activity windows, in window order."""
    return panels.activity_distribution_ordered(inputs.view(spark, data_dir))


ACTIVITY_DISTRIBUTION_ORDERED_SQL = f"""{sql.WITH_VIEW}
SELECT position, activity_window, count(row_index) AS customers
FROM {sql.ALL_WINDOWS} NATURAL LEFT JOIN shown GROUP BY ALL ORDER BY position"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by customer count."""
    return panels.top_countries(inputs.view(spark, data_dir))


TOP_COUNTRIES_SQL = f"""{sql.WITH_VIEW}
SELECT country, count(*) AS customers FROM shown GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""


def _histogram_sql(measure: str, upper_bound: int) -> str:
    return f"""{sql.WITH_VIEW},
    taken AS (SELECT {measure}::DOUBLE AS x FROM shown WHERE {measure} < {upper_bound}),
    binned AS (
        SELECT lo, hi, CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) * 40 / (hi - lo)), 39)::INT END AS bin
        FROM taken, (SELECT min(x) AS lo, max(x) AS hi FROM taken)
    )
    SELECT bin, lo + bin * (hi - lo) / 40 AS bin_start, lo + (bin + 1) * (hi - lo) / 40 AS bin_end,
        count(*) AS customers
    FROM binned GROUP BY ALL ORDER BY bin"""


def monetary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of spend below 5000 using 40 equal-width bins."""
    return distributions.monetary_histogram(inputs.view(spark, data_dir))


MONETARY_HISTOGRAM_SQL = _histogram_sql("monetary", 5000)


def frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of purchase frequency below 500 using 40 equal-width bins."""
    return distributions.frequency_histogram(inputs.view(spark, data_dir))


FREQUENCY_HISTOGRAM_SQL = _histogram_sql("frequency", 500)


def loyalty_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count for each loyalty stage and its percentage of the first stage."""
    return panels.loyalty_funnel(inputs.view(spark, data_dir))


LOYALTY_FUNNEL_SQL = f"""{sql.WITH_VIEW},
stages AS (
    SELECT list_position(['Loyal', 'Growing', 'At Risk', 'Lost'], loyalty_pattern) AS position, loyalty_pattern,
        count(*) AS customers
    FROM shown GROUP BY ALL
)
SELECT *, {sql.percent("customers", "SELECT arg_min(customers, position) FROM stages", to_even=True)} AS pct_of_first
FROM stages ORDER BY position"""


def loyalty_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of loyal and growing customers as whole-number percentages."""
    return panels.loyalty_rates(inputs.view(spark, data_dir))


LOYALTY_RATES_SQL = f"{sql.WITH_VIEW} SELECT {sql.LOYALTY_RATES} FROM shown"


def value_tier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and percentage for each of the four value tiers."""
    return panels.value_tier_share(inputs.view(spark, data_dir))


VALUE_TIER_SHARE_SQL = f"""{sql.WITH_VIEW}
SELECT value_tier, count(row_index) AS customers,
    {sql.percent("count(row_index)", "SELECT count(*) FROM shown", to_even=True)} AS percentage
FROM {sql.ALL_TIERS} NATURAL LEFT JOIN shown GROUP BY 1 ORDER BY 2 DESC, 1"""


def segment_avg_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by mean spend."""
    return panels.segment_avg_spend(inputs.view(spark, data_dir))


SEGMENT_AVG_SPEND_SQL = f"""{sql.WITH_VIEW}
SELECT customer_segment, {sql.mean("monetary", to_even=True)} AS avg_spend FROM shown GROUP BY 1 ORDER BY 2 DESC, 1"""


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for the RFM measures."""
    return distributions.describe_measures(inputs.view(spark, data_dir))


_QUANTILE_COLUMNS = ", ".join(
    f"{sql.rounded(sql.quantile('xs', p), to_even=True)} AS {name}"
    for name, p in {
        "min_value": 0.0,
        "p25": 0.25,
        "p50": 0.5,
        "p75": 0.75,
        "max_value": 1.0,
    }.items()
)

DESCRIBE_MEASURES_SQL = f"""{sql.WITH_VIEW},
cells AS (
    SELECT unnest(['frequency', 'recency', 'monetary']) AS measure,
        {sql.decimal("unnest([frequency, recency, monetary])")} AS x
    FROM shown
),
measures AS (
    SELECT measure, count(x) AS n, {sql.mean("x", to_even=True)} AS mean, {sql.decimal("stddev_samp(x)")} AS sd,
        list(x ORDER BY x) AS xs
    FROM (SELECT unnest(['frequency', 'recency', 'monetary']) AS measure) NATURAL LEFT JOIN cells GROUP BY measure
)
SELECT measure, n, mean, {sql.rounded("sd", to_even=True)} AS std, {_QUANTILE_COLUMNS} FROM measures"""


def describe_measures_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the RFM measures per country and overall in a single pass."""
    return distributions.describe_measures_approx(inputs.view(spark, data_dir))


def sample_recency_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 500 customers for the recency vs. spend scatter plot."""
    return panels.sample_recency_monetary(inputs.view(spark, data_dir))


def sample_recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 600 customers, with their anomaly flags, for the recency vs. frequency scatter plot."""
    return panels.sample_recency_frequency(inputs.view(spark, data_dir))


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the segment, country and tier filter options, based on the unfiltered customers."""
    return selection.facet_options(inputs.load_dashboard_customers(spark, data_dir))


FACET_OPTIONS_SQL = f"""{sql.WITH_VIEW},
choices AS (
    SELECT 'segment' AS facet, customer_segment AS value FROM loaded
    UNION SELECT 'country', country FROM loaded WHERE country IS NOT NULL
)
SELECT *, row_number() OVER (PARTITION BY facet ORDER BY value)::INT AS position FROM choices
UNION ALL SELECT 'tier', value_tier, position FROM {sql.ALL_TIERS}"""


def facet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to Mid Value and Premium customers in the three segments that need attention, across all countries."""
    segments = ["At Risk", "About To Sleep", "Need Attention"]
    tiers = ["Mid Value", "Premium"]
    filtered_df = selection.facet_filter(
        inputs.load_dashboard_customers(spark, data_dir), segments=segments, tiers=tiers
    )
    return filtered_df.select("row_index", *CUSTOMER_COLUMNS, "value_tier")


FACET_FILTER_SQL = f"""{sql.WITH_VIEW}
SELECT row_index, {sql.CUSTOMER_COLUMNS_SQL}, value_tier FROM shown
WHERE customer_segment IN ('At Risk', 'About To Sleep', 'Need Attention') AND value_tier IN ('Mid Value', 'Premium')"""


def search_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose ID contains 405, 415 or 425, or ends in 99."""
    matched_df = selection.search_customer_id(
        inputs.view(spark, data_dir), "4[0-2]5|99$"
    )
    return matched_df.select("row_index", *CUSTOMER_COLUMNS)


SEARCH_CUSTOMER_ID_SQL = f"""{sql.WITH_VIEW}
SELECT row_index, {sql.CUSTOMER_COLUMNS_SQL} FROM shown WHERE regexp_matches(customer_id::VARCHAR, '4[0-2]5|99$')"""

_SETTINGS_AND_THEIR_CUSTOMERS = """saved_selections LEFT JOIN shown
    ON (segments IS NULL OR list_contains(segments, customer_segment))
    AND (saved_selections.countries IS NULL OR list_contains(saved_selections.countries, country))
    AND (tiers IS NULL OR list_contains(tiers, value_tier))"""


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six KPIs for each saved selection."""
    selections_df = inputs.saved_selections(spark, data_dir)
    return saved_selections.saved_selection_kpis(
        inputs.load_dashboard_customers(spark, data_dir), selections_df
    )


SELECTION_KPIS_SQL = f"""{sql.WITH_VIEW}
SELECT selection_id, {sql.KPIS} FROM {_SETTINGS_AND_THEIR_CUSTOMERS} GROUP BY selection_id"""


def selection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers matching each saved selection's filters and ID search, alongside the total loaded."""
    selections_df = inputs.saved_selections(spark, data_dir)
    return saved_selections.saved_selection_coverage(
        inputs.load_dashboard_customers(spark, data_dir), selections_df
    )


SELECTION_COVERAGE_SQL = f"""{sql.WITH_VIEW},
searches AS MATERIALIZED (
    SELECT selection_id, CASE WHEN TRY(regexp_matches('', coalesce(id_search, ''))) IS NOT NULL
        THEN coalesce(id_search, '') END AS pattern
    FROM saved_selections
)
SELECT selection_id, CASE WHEN pattern IS NOT NULL
    THEN count(row_index) FILTER (pattern = '' OR regexp_matches(customer_id::VARCHAR, pattern)) END AS shown,
    (SELECT count(*) FROM loaded) AS total
FROM {_SETTINGS_AND_THEIR_CUSTOMERS} JOIN searches USING (selection_id) GROUP BY selection_id, pattern"""


def facet_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a cube of customer count, total spend and anomaly count by segment, country and tier."""
    return publish_parquet(
        selection.facet_cube(inputs.view(spark, data_dir)),
        f"{new_run_folder(spark, 'dashboard')}/facet_cube",
    )


FACET_CUBE_SQL = f"""{sql.WITH_VIEW}
SELECT customer_segment, country, value_tier, count(*) AS customers,
    sum({sql.decimal("monetary")})::DOUBLE AS total_spend, {sql.ANOMALY_COUNT} AS anomalies
FROM shown GROUP BY CUBE (customer_segment, country, value_tier) HAVING count(*) > 0"""
