"""Queries that derive RFM measures, scores and buying patterns from raw purchases."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import activity, purchases, scoring, trends
from patronage.plans import customer_measures
from patronage.queries import inputs, sql
from patronage.sources.folders import new_run_folder, publish_parquet

_MEASURES = """count(*) FILTER (amount >= 0)::INT AS frequency,
    (as_of - max(purchase_day) FILTER (amount >= 0))::INT AS recency, sum(amount)::DOUBLE AS monetary"""


def rfm_from_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each buyer's recency, frequency, spend and country as of the end of the period."""
    table_path = f"{new_run_folder(spark, 'measures')}/customers"
    return customer_measures.build_customer_table(
        inputs.purchases(spark, data_dir), inputs.LAST_DAY, table_path
    )


RFM_FROM_PURCHASES_SQL = f"""WITH {sql.TRANSACTIONS_CTE}
SELECT customer_id, {_MEASURES},
    last(country ORDER BY purchased_at, purchase_id) FILTER (amount >= 0 AND country IS NOT NULL) AS country
FROM transactions JOIN (SELECT DATE '2025-06-30' AS as_of) ON purchase_day <= as_of
WHERE customer_id IS NOT NULL GROUP BY as_of, customer_id HAVING frequency > 0"""


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's RFM scores from 1 to 5 using exact quintiles, plus the combined RFM group."""
    rfm_df = purchases.compute_exact_rfm(
        inputs.purchases(spark, data_dir), inputs.LAST_DAY
    )
    return scoring.rfm_quintile_scores(rfm_df).select(
        "customer_id", "rank_r", "rank_f", "rank_m", "group_rfm"
    )


RFM_QUINTILE_SCORES_SQL = f"""
SELECT customer_id,
    (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INT AS rank_r,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS rank_f,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS rank_m,
    100 * rank_r + 10 * rank_f + rank_m AS group_rfm
FROM ({RFM_FROM_PURCHASES_SQL})"""


def rfm_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return month-end snapshots of each buyer's RFM measures and labels for the period."""
    month_ends = customer_measures.list_month_ends(inputs.FIRST_DAY, inputs.LAST_DAY)
    table_path = new_run_folder(spark, "months")
    return customer_measures.backfill_months(
        inputs.purchases(spark, data_dir), month_ends, table_path
    )


RFM_MONTHLY_BACKFILL_SQL = f"""WITH {sql.TRANSACTIONS_CTE},
month_ends AS (SELECT last_day(DATE '2024-01-01' + INTERVAL (i) MONTH) AS as_of FROM range(18) AS months(i)),
measured AS (
    SELECT as_of, customer_id, {_MEASURES} FROM transactions JOIN month_ends ON purchase_day <= as_of
    WHERE customer_id IS NOT NULL GROUP BY as_of, customer_id HAVING frequency > 0
)
SELECT *, {sql.ACTIVITY_WINDOW} AS activity_window, {sql.VALUE_TIER} AS value_tier FROM measured"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each cohort, defined by month of first purchase."""
    return activity.cohort_retention(inputs.purchases(spark, data_dir))


COHORT_RETENTION_SQL = f"""WITH {sql.TRANSACTIONS_CTE},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, min(purchase_month) AS cohort_month FROM bought GROUP BY customer_id)
)
SELECT cohort_month, date_diff('month', cohort_month, purchase_month)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    sum(amount)::DECIMAL(22, 2) AS revenue
FROM bought JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3"""


def overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who have been inactive for more than three times their median gap between purchases."""
    return activity.find_overdue_customers(
        inputs.purchases(spark, data_dir), inputs.LAST_DAY
    )


OVERDUE_CUSTOMERS_SQL = f"""WITH {sql.TRANSACTIONS_CTE},
gaps AS (
    SELECT *, purchase_day - lag(purchase_day) OVER (PARTITION BY customer_id ORDER BY purchase_day) AS gap
    FROM (SELECT DISTINCT customer_id, purchase_day FROM bought WHERE purchase_day <= DATE '2025-06-30')
)
SELECT customer_id, count(*)::INT AS purchase_days, median(gap) AS median_gap, max(gap)::INT AS longest_gap,
    (DATE '2025-06-30' - max(purchase_day))::INT AS recency
FROM gaps GROUP BY customer_id HAVING purchase_days >= 3 AND recency > 3 * median_gap"""


def daily_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in each activity window for every day of the period."""
    return activity.daily_activity_windows(
        inputs.purchases(spark, data_dir), inputs.FIRST_DAY, inputs.LAST_DAY
    )


DAILY_ACTIVITY_WINDOWS_SQL = f"""WITH {sql.TRANSACTIONS_CTE},
calendar AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS as_of),
standing AS (
    SELECT as_of, customer_id, as_of - max(purchase_day) AS recency, {sql.ACTIVITY_WINDOW} AS activity_window
    FROM calendar JOIN (SELECT DISTINCT customer_id, purchase_day FROM bought) ON purchase_day <= as_of
    GROUP BY as_of, customer_id
)
SELECT as_of, activity_window, count(customer_id) AS customers
FROM (FROM calendar, {sql.ALL_WINDOWS}) NATURAL LEFT JOIN standing GROUP BY ALL"""


def peak_activity_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top three hours of the week by distinct buyers."""
    return activity.peak_activity_hours(inputs.purchases(spark, data_dir))


PEAK_ACTIVITY_HOURS_SQL = f"""WITH {sql.TRANSACTIONS_CTE},
slots AS (
    SELECT country, isodow(purchased_at)::INT AS weekday, hour(purchased_at)::INT AS hour_of_day,
        count(DISTINCT customer_id) AS buyers, count(*) AS n_purchases
    FROM bought GROUP BY ALL
)
SELECT country, row_number() OVER busiest::INT AS position, weekday, hour_of_day, buyers, n_purchases FROM slots
WINDOW busiest AS (PARTITION BY country ORDER BY buyers DESC, n_purchases DESC, weekday, hour_of_day)
QUALIFY position <= 3"""


def revenue_by_segment_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the buyer's segment as of the purchase date."""
    return activity.revenue_by_segment_at_purchase(
        inputs.purchases(spark, data_dir), inputs.updates(spark, data_dir)
    )


REVENUE_BY_SEGMENT_AT_PURCHASE_SQL = f"""WITH {sql.TRANSACTIONS_CTE}, {sql.SCORES_CTE},
kept AS (FROM scores QUALIFY update_id = max(update_id) OVER (PARTITION BY customer_id, scored_on))
SELECT purchase_month AS month_start, customer_segment, count(*) AS transactions,
    count(DISTINCT t.customer_id) AS buyers, sum(amount)::DECIMAL(22, 2) AS revenue
FROM transactions AS t ASOF LEFT JOIN kept ON t.customer_id = kept.customer_id AND purchase_day > scored_on
GROUP BY 1, 2"""


def distinct_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by month and country, with totals, from persisted sketches."""
    sketches_df = activity.build_buyer_sketches(inputs.purchases(spark, data_dir))
    return activity.estimate_distinct_buyers(
        publish_parquet(sketches_df, f"{new_run_folder(spark, 'buyers')}/sketches")
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down month-over-month revenue change by new, returning, growing, shrinking and lapsed customers."""
    return trends.revenue_bridge(inputs.purchases(spark, data_dir))


REVENUE_BRIDGE_SQL = f"""WITH {sql.TRANSACTIONS_CTE},
months AS (SELECT customer_id, purchase_month AS month_start, sum(amount) AS spend FROM bought GROUP BY ALL),
moves AS (
    SELECT *, month_start = min(month_start) OVER (PARTITION BY customer_id) AS is_first FROM months FULL JOIN (
        SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, spend AS earlier FROM months
    ) USING (customer_id, month_start)
)
SELECT month_start,
    CASE WHEN spend IS NULL THEN 'lapsed' WHEN is_first THEN 'new' WHEN earlier IS NULL THEN 'returned'
        WHEN spend > earlier THEN 'grew' WHEN spend < earlier THEN 'shrank' ELSE 'steady' END AS movement,
    count(*) AS customers, coalesce(sum(earlier), 0)::DECIMAL(22, 2) AS previous_revenue,
    coalesce(sum(spend), 0)::DECIMAL(22, 2) AS revenue, (revenue - previous_revenue)::DECIMAL(22, 2) AS revenue_change
FROM moves WHERE month_start <= (SELECT max(month_start) FROM months) GROUP BY 1, 2"""


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier curves of days to next purchase per value tier, to evaluate the recency thresholds."""
    return trends.repurchase_survival(
        inputs.purchases(spark, data_dir), inputs.LAST_DAY
    )


REPURCHASE_SURVIVAL_SQL = f"""WITH {sql.TRANSACTIONS_CTE},
starts AS (
    SELECT purchase_day, sum(sum(amount)) OVER in_order AS monetary, lead(purchase_day) OVER in_order AS next_day
    FROM bought WHERE purchase_day <= DATE '2025-06-30' GROUP BY customer_id, purchase_day
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY purchase_day)
),
silences AS (
    SELECT {sql.VALUE_TIER} AS value_tier, (coalesce(next_day, DATE '2025-06-30') - purchase_day)::INT AS days, next_day
    FROM starts
),
steps AS (
    SELECT value_tier, days,
        (SELECT count(*) FROM silences AS s WHERE s.value_tier = r.value_tier AND s.days >= r.days) AS spells, returned
    FROM (SELECT value_tier, days, count(*) AS returned FROM silences WHERE next_day IS NOT NULL GROUP BY ALL) AS r
)
SELECT *, product(1 - returned / spells) OVER (PARTITION BY value_tier ORDER BY days) AS still_silent FROM steps"""


def unusual_activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a country's buyer count is over two standard deviations from its trailing 28-day mean."""
    return trends.unusual_activity_days(inputs.purchases(spark, data_dir))


UNUSUAL_ACTIVITY_DAYS_SQL = f"""WITH {sql.TRANSACTIONS_CTE},
spans AS (SELECT country, min(purchase_day) AS opened, max(max(purchase_day)) OVER () AS closed FROM bought GROUP BY 1),
series AS (
    SELECT country, purchase_day, count(DISTINCT customer_id) AS buyers FROM (
        SELECT country, purchase_day, customer_id FROM bought
        UNION ALL SELECT country, unnest(generate_series(opened, closed, INTERVAL 1 DAY))::DATE, NULL FROM spans
    ) GROUP BY ALL
),
sums AS (
    SELECT *, sum(buyers) OVER earlier AS total, 28 * sum(buyers * buyers) OVER earlier - total * total AS scatter
    FROM series WINDOW earlier AS (PARTITION BY country ORDER BY purchase_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 28
)
SELECT country, purchase_day, buyers, total / 28 AS usual_buyers, sqrt(scatter / 756) AS deviation,
    CASE WHEN 28 * buyers > total THEN 'spike' ELSE 'drop' END AS direction
FROM sums WHERE 756 * (28 * buyers - total) * (28 * buyers - total) > 4 * 784 * scatter"""
