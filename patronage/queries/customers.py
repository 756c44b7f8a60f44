"""Customer-level queries on the RFM export: labelling, data quality audits, ranking and targeting."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import cleaning, labelling, quality, targeting
from patronage.queries import inputs, sql

_ROW = ("row_index", "customer_id")

_WITH_PEOPLE = f"""{sql.WITH_ENRICHED},
people AS (
    FROM enriched WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_index DESC) = 1
)"""


def enrich_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch report's customer table with activity window, value tier, loyalty pattern and anomaly flag."""
    return labelling.enrich_customers(inputs.export(spark, data_dir)).drop("row_index")


ENRICH_CUSTOMERS_SQL = f"{sql.WITH_ENRICHED} SELECT {sql.CUSTOMER_COLUMNS_SQL}, {sql.LABEL_COLUMNS_SQL} FROM enriched"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows with non-null frequency and recency and a finite spend."""
    return cleaning.drop_incomplete(
        cleaning.cast_measures(inputs.export(spark, data_dir))
    )


DROP_INCOMPLETE_SQL = """
SELECT * FROM rfm_customers WHERE frequency IS NOT NULL AND recency IS NOT NULL AND isfinite(monetary)"""


def activity_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned row an activity window using the batch report's recency thresholds."""
    return labelling.activity_window(
        inputs.load_cleaned_customers(spark, data_dir).select(*_ROW, "recency")
    )


ACTIVITY_WINDOW_SQL = f"{sql.WITH_ENRICHED} SELECT row_index, customer_id, recency, activity_window FROM enriched"


def activity_window_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned row an activity window using the dashboard's bins (null at 0 days or above 999)."""
    return labelling.activity_window_bounded(
        inputs.load_cleaned_customers(spark, data_dir).select(*_ROW, "recency")
    )


ACTIVITY_WINDOW_BOUNDED_SQL = f"""{sql.WITH_ENRICHED}
SELECT row_index, customer_id, recency, {sql.BOUNDED_ACTIVITY_WINDOW} AS activity_window FROM cleaned"""


def value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned row a value tier using the batch report's spend thresholds."""
    return labelling.value_tier(
        inputs.load_cleaned_customers(spark, data_dir).select(*_ROW, "monetary")
    )


VALUE_TIER_SQL = f"{sql.WITH_ENRICHED} SELECT row_index, customer_id, monetary, value_tier FROM enriched"


def value_tier_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned row a value tier using the dashboard's right-inclusive bins (null if out of range)."""
    return labelling.value_tier_bounded(
        inputs.load_cleaned_customers(spark, data_dir).select(*_ROW, "monetary")
    )


VALUE_TIER_BOUNDED_SQL = f"""{sql.WITH_ENRICHED}
SELECT row_index, customer_id, monetary, {sql.BOUNDED_VALUE_TIER} AS value_tier FROM cleaned"""


def loyalty_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cleaned row's segment to a loyalty pattern."""
    return labelling.loyalty_pattern(
        inputs.load_cleaned_customers(spark, data_dir).select(*_ROW, "customer_segment")
    )


LOYALTY_PATTERN_SQL = f"""{sql.WITH_ENRICHED}
SELECT row_index, customer_id, customer_segment, loyalty_pattern FROM enriched"""


def duplicate_customer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer IDs in the export, which every report counts as separate customers."""
    return quality.duplicate_customer_audit(inputs.export(spark, data_dir))


DUPLICATE_CUSTOMER_AUDIT_SQL = f"""
SELECT customer_id, count(*) AS n_rows, count(DISTINCT ({sql.CUSTOMER_COLUMNS_SQL})) AS n_versions,
    count(DISTINCT nullif(customer_segment, 'NULL')) AS n_segments,
    min(row_index) AS first_row, max(row_index) AS last_row
FROM (SELECT * REPLACE ({sql.FINITE_SPEND} AS monetary) FROM rfm_customers)
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of countries and segments, which the reports count as separate groups."""
    return quality.spelling_variants(inputs.export(spark, data_dir))


SPELLING_VARIANTS_SQL = f"""
WITH texts AS (
    SELECT unnest(['country', 'customer_segment']) AS column_name, unnest([country, customer_segment]) AS spelling
    FROM rfm_customers
),
counts AS (SELECT *, count(*) AS n_rows FROM texts WHERE spelling NOT IN {sql.MISSING_MARKERS_SQL} GROUP BY ALL)
SELECT *, first(spelling) OVER (
    PARTITION BY column_name, lower(nfc_normalize(trim(spelling, ' '))) ORDER BY n_rows DESC, spelling
) AS usual_spelling
FROM counts QUALIFY spelling <> usual_spelling"""


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank paying customers by spend and assign ABC classes by the cumulative share of those ranked above them."""
    return targeting.spend_concentration(inputs.load_cleaned_customers(spark, data_dir))


SPEND_CONCENTRATION_SQL = f"""{_WITH_PEOPLE},
paying AS (SELECT customer_id, monetary, {sql.decimal("monetary")} AS spend FROM people WHERE monetary > 0),
ranked AS (
    SELECT *, row_number() OVER best AS spend_rank, sum(spend) OVER best AS through, sum(spend) OVER () AS total
    FROM paying WINDOW best AS (ORDER BY monetary DESC, customer_id)
)
SELECT customer_id, monetary, spend_rank, through::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN (through - spend) * 100 < total * 80 THEN 'A' WHEN (through - spend) * 100 < total * 95 THEN 'B'
        ELSE 'C' END AS spend_class
FROM ranked"""


def winback_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 at-risk customers by spend in each country."""
    return targeting.winback_shortlist(inputs.load_cleaned_customers(spark, data_dir))


WINBACK_SHORTLIST_SQL = f"""{_WITH_PEOPLE}
SELECT customer_id, country,
    row_number() OVER (PARTITION BY country ORDER BY monetary DESC, customer_id)::INT AS position,
    monetary, recency, customer_segment
FROM people WHERE {sql.IS_AT_RISK} AND monetary > 0 QUALIFY position <= 100"""


def flag_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the anomaly rules by aggregating purchases made after the export date for each flag."""
    flagged_df = inputs.load_flagged_customers(spark, data_dir)
    purchases_df = inputs.purchases(spark, data_dir)
    return targeting.flag_outcomes(flagged_df, purchases_df, inputs.EXPORT_DAY)


FLAG_OUTCOMES_SQL = f"""{_WITH_PEOPLE}, {sql.TRANSACTIONS_CTE},
later AS (
    SELECT customer_id, sum(amount) AS spend, min(purchase_day) - DATE '2023-12-31' AS wait
    FROM bought WHERE purchase_day > DATE '2023-12-31' GROUP BY customer_id
)
SELECT anomaly_flag, count(*) AS customers, count(wait) AS returned, count(wait) / count(*) AS return_rate,
    coalesce(sum(spend), 0)::DECIMAL(22, 2) AS later_spend, avg(wait) AS avg_days_to_return
FROM people LEFT JOIN later USING (customer_id) GROUP BY anomaly_flag"""
