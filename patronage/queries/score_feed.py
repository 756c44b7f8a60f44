"""Queries that track customers over time using the score update feed."""

from pyspark.sql import DataFrame, SparkSession

from patronage.models.journeys import mine_frequent_journeys
from patronage.operators import score_feed
from patronage.plans import customer_tables, profiles
from patronage.queries import inputs, sql
from patronage.queries.purchases import RFM_FROM_PURCHASES_SQL
from patronage.sources.folders import new_run_folder

# Months per batch when backfilling a new table from a long feed. Later incremental loads are monthly.
_CATCH_UP_MONTHS = 6

_MOVES = f"""{sql.SCORES_CTE},
moves AS (
    SELECT b.month_start, a.customer_segment AS from_segment, b.customer_segment AS to_segment
    FROM states AS a JOIN states AS b
        ON a.customer_id = b.customer_id AND b.month_start = a.month_start + INTERVAL 1 MONTH
)"""

_FLAGGED_STATES = f"""{sql.SCORES_CTE},
months AS (SELECT month_start, count(*) AS all_states, {sql.THRESHOLDS} FROM states GROUP BY month_start),
flagged AS (SELECT *, {sql.ANOMALY_FLAG} AS anomaly_flag FROM states JOIN months USING (month_start))"""


def merge_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current customer table from the export, upserting each customer's latest score in batches."""
    export_df = inputs.export(spark, data_dir)
    updates_df = inputs.updates(spark, data_dir)
    folder = new_run_folder(spark, "current-customers")
    return customer_tables.merge_customer_updates(
        export_df, updates_df, folder, _CATCH_UP_MONTHS
    )


MERGE_CUSTOMER_UPDATES_SQL = f"""
WITH records AS (
    SELECT * REPLACE ({sql.FINITE_SPEND} AS monetary) FROM (FROM rfm_updates UNION ALL BY NAME FROM rfm_customers)
)
SELECT {sql.CUSTOMER_COLUMNS_SQL}, scored_on, update_id FROM records WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY scored_on DESC NULLS LAST, update_id DESC, row_index DESC
) = 1"""


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table of customer segments by merging the updates in batches."""
    folder = new_run_folder(spark, "segment-history")
    return customer_tables.update_segment_history(
        inputs.updates(spark, data_dir), folder, _CATCH_UP_MONTHS
    )


SEGMENT_HISTORY_SQL = f"""WITH {sql.SCORES_CTE},
kept AS (FROM scores QUALIFY update_id = max(update_id) OVER (PARTITION BY customer_id, scored_on)),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY scored_on)
        - row_number() OVER (PARTITION BY customer_id, customer_segment ORDER BY scored_on) AS island
    FROM kept
)
SELECT customer_id, min(scored_on) AS valid_from,
    lead(min(scored_on)) OVER (PARTITION BY customer_id ORDER BY min(scored_on)) AS valid_to,
    customer_segment, valid_to IS NULL AS is_current, count(*) AS scorings
FROM islands GROUP BY customer_id, customer_segment, island"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and share for each month-over-month segment transition."""
    return score_feed.segment_migration(inputs.updates(spark, data_dir))


SEGMENT_MIGRATION_SQL = f"""WITH {_MOVES}
SELECT month_start, from_segment, to_segment, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start, from_segment) AS share
FROM moves GROUP BY 1, 2, 3"""


def segment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast segment sizes for each of the next 12 months from the observed transition probabilities."""
    return score_feed.segment_forecast(inputs.updates(spark, data_dir))


SEGMENT_FORECAST_SQL = f"""WITH RECURSIVE {_MOVES},
latest AS (
    SELECT customer_segment, count(*) FILTER (month_start = (SELECT max(month_start) FROM states)) AS customers
    FROM states GROUP BY 1
),
chances AS (
    SELECT from_segment, to_segment, count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS p
    FROM moves GROUP BY 1, 2
    UNION ALL
    SELECT customer_segment, customer_segment, (customer_segment NOT IN (SELECT from_segment FROM moves))::INT
    FROM latest
),
steps(months_ahead, customer_segment, expected_customers) AS (
    SELECT 0, customer_segment, customers::DOUBLE FROM latest
    UNION ALL
    SELECT months_ahead + 1, to_segment, sum(expected_customers * p)
    FROM steps JOIN chances ON from_segment = customer_segment WHERE months_ahead < 12 GROUP BY 1, 2
)
FROM steps WHERE months_ahead > 0"""


def monthly_anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize anomaly flags for each scoring month, using thresholds computed per month."""
    return score_feed.monthly_anomaly_trend(inputs.updates(spark, data_dir))


MONTHLY_ANOMALY_TREND_SQL = f"""WITH {_FLAGGED_STATES}
SELECT month_start, anomaly_flag, count(*) AS customers, count(*) / max(all_states) AS share,
    freq_threshold, low_spend_threshold
FROM flagged GROUP BY ALL"""


def newly_flagged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with a new or changed anomaly flag in each month, suppressing repeat alerts."""
    return score_feed.newly_flagged_customers(inputs.updates(spark, data_dir))


NEWLY_FLAGGED_CUSTOMERS_SQL = f"""WITH {_FLAGGED_STATES}
SELECT customer_id, month_start, anomaly_flag,
    lag(anomaly_flag) OVER (PARTITION BY customer_id ORDER BY month_start) AS previous_flag, monetary
FROM flagged QUALIFY anomaly_flag <> 'NORMAL' AND anomaly_flag IS DISTINCT FROM previous_flag"""


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly population stability index (PSI) of segments, windows and tiers against the export."""
    return score_feed.label_drift(
        inputs.updates(spark, data_dir), inputs.load_cleaned_customers(spark, data_dir)
    )


_LABEL_VALUES = f"""unnest(['customer_segment', 'activity_window', 'value_tier']) AS label,
    unnest([customer_segment, {sql.ACTIVITY_WINDOW}, {sql.VALUE_TIER}]) AS value"""

LABEL_DRIFT_SQL = f"""{sql.WITH_ENRICHED}, {sql.SCORES_CTE},
months AS (SELECT month_start, count(*) AS customers FROM states GROUP BY 1),
monthly AS (SELECT *, count(*) AS n FROM (SELECT month_start, {_LABEL_VALUES} FROM states) GROUP BY ALL),
baseline AS (
    SELECT month_start, label, value, count(*) AS m FROM months, (SELECT {_LABEL_VALUES} FROM cleaned) GROUP BY ALL
),
fractions AS (
    SELECT month_start, label, customers, greatest(n / customers, 0.0001) AS a,
        CASE WHEN exported > 0 THEN greatest(m / exported, 0.0001) END AS b
    FROM monthly FULL JOIN baseline USING (month_start, label, value) JOIN months USING (month_start),
        (SELECT count(*) AS exported FROM cleaned)
)
SELECT month_start, label, customers, sum((a - b) * ln(a / b)) AS stability_index FROM fractions GROUP BY ALL"""


def segment_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent segment sequences, such as paths to churn, with a minimum support of 5 customers and 1%."""
    return mine_frequent_journeys(
        score_feed.build_segment_periods(
            score_feed.get_daily_segments(inputs.updates(spark, data_dir))
        )
    )


SEGMENT_JOURNEYS_SQL = f"""WITH RECURSIVE periods AS MATERIALIZED ({SEGMENT_HISTORY_SQL}),
journeys AS (SELECT count(DISTINCT customer_id) AS everyone FROM periods),
reached AS (
    SELECT DISTINCT []::VARCHAR[] AS pattern, customer_id, DATE '0001-01-01' AS since, everyone FROM periods, journeys
    UNION ALL
    FROM (
        SELECT list_append(pattern, customer_segment) AS longer, customer_id, min(valid_from), everyone
        FROM reached JOIN periods USING (customer_id) WHERE valid_from > since GROUP BY ALL
    ) QUALIFY 100 * count(*) OVER (PARTITION BY longer) >= greatest(everyone, 500)
),
patterns AS (SELECT pattern, everyone, count(*) AS customers FROM reached GROUP BY ALL)
SELECT a.pattern, a.customers, a.customers / a.everyone AS support, a.customers / b.customers AS confidence
FROM patterns AS a JOIN patterns AS b ON array_pop_back(a.pattern) = b.pattern WHERE len(a.pattern) > 1"""


def customer_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one profile per customer from the export, score feed and purchases.

    Churn and inactivity flags are marked as outdated if the customer made a purchase after being scored.
    """
    source_dfs = (
        reader(spark, data_dir)
        for reader in (inputs.export, inputs.updates, inputs.purchases)
    )
    output_path = f"{new_run_folder(spark, 'profiles')}/customers"
    return profiles.build_profiles(
        *source_dfs, inputs.EXPORT_DAY, inputs.LAST_DAY, output_path
    )


CUSTOMER_PROFILE_JOB_SQL = f"""WITH {sql.TRANSACTIONS_CTE},
newest AS (SELECT * REPLACE (coalesce(scored_on, DATE '2023-12-31') AS scored_on) FROM ({MERGE_CUSTOMER_UPDATES_SQL})),
named AS (FROM newest WHERE customer_segment <> 'NULL'),
labelled AS (
    SELECT customer_id, {sql.VALUE_TIER} AS value_tier, {sql.LOYALTY_PATTERN} AS loyalty_pattern, {sql.ANOMALY_FLAG} AS anomaly_flag
    FROM named, (SELECT {sql.THRESHOLDS} FROM named)
),
later AS (
    SELECT customer_id, count(*) FILTER (purchase_day > scored_on AND purchase_day <= DATE '2025-06-30') AS since
    FROM newest LEFT JOIN bought USING (customer_id) GROUP BY customer_id
)
SELECT customer_id, coalesce(newest.country, shop.country) AS country, customer_segment, newest.frequency,
    newest.recency, newest.monetary, scored_on, value_tier, loyalty_pattern, anomaly_flag,
    shop.frequency::BIGINT AS shop_frequency, shop.recency AS shop_recency, shop.monetary AS shop_monetary,
    since AS purchases_since_score,
    (since > 0 AND anomaly_flag IN ('HIGH RISK - Churned', 'ALERT - High Value Going Inactive')) IS TRUE
        AS flag_outdated
FROM newest FULL JOIN ({RFM_FROM_PURCHASES_SQL}) AS shop USING (customer_id)
    LEFT JOIN labelled USING (customer_id) LEFT JOIN later USING (customer_id)"""
