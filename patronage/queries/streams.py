"""Queries that run each streaming job to completion by replaying stored data in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from patronage.queries import inputs, sql
from patronage.sources.deliveries import watch_deliveries
from patronage.sources.feeds import estimate_batch_bytes, replay_table
from patronage.sources.folders import new_run_folder
from patronage.streaming.bursts import PurchaseBursts
from patronage.streaming.deliveries import DeliveryIngest
from patronage.streaming.inactivity import InactivityAlerts
from patronage.streaming.purchases import DailyActivity, LiveCustomers
from patronage.streaming.scores import LiveSegments, ScoreAlerts
from patronage.streaming.winback import WinbackMatches

_BATCHES = 3


def _replay_as_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay_table(spark, data_dir, table, _BATCHES)


def stream_ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream customer files from a folder, cleaning, labelling and appending each file exactly once."""
    folder = inputs.restore_delivery_folder(spark, data_dir)
    lines_stream = watch_deliveries(
        spark, folder, estimate_batch_bytes(spark, folder, _BATCHES)
    )
    return DeliveryIngest(spark, new_run_folder(spark, "ingest")).catch_up(lines_stream)


STREAM_INGEST_DELIVERIES_SQL = f"""{sql.WITH_DELIVERIES}
SELECT file_id, {sql.CUSTOMER_COLUMNS_SQL}, activity_window, value_tier, loyalty_pattern FROM enriched"""


def stream_flag_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per score update that matches an anomaly rule, using static thresholds from the export."""
    job = ScoreAlerts(spark, new_run_folder(spark, "score-alerts"))
    job.fix_thresholds(inputs.export(spark, data_dir))
    return job.catch_up(_replay_as_stream(spark, data_dir, "rfm_updates"))


STREAM_FLAG_UPDATES_SQL = f"""{sql.WITH_ENRICHED},
arrived AS (
    SELECT DISTINCT * REPLACE ({sql.FINITE_SPEND} AS monetary) FROM rfm_updates WHERE customer_segment <> 'NULL'
)
SELECT update_id, customer_id, scored_on, {sql.ANOMALY_FLAG} AS anomaly_flag, {sql.SEVERITY} AS severity
FROM arrived, (SELECT {sql.THRESHOLDS} FROM cleaned) WHERE anomaly_flag <> 'NORMAL'"""


def stream_segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the segment distribution as customers change segments."""
    return LiveSegments(spark, new_run_folder(spark, "live-segments")).catch_up(
        _replay_as_stream(spark, data_dir, "rfm_updates")
    )


STREAM_SEGMENT_DISTRIBUTION_SQL = f"""WITH {sql.SCORES_CTE},
newest AS (FROM states QUALIFY month_start = max(month_start) OVER (PARTITION BY customer_id))
SELECT customer_segment, count(*) AS customer_count,
    {sql.percent("count(*)", "SELECT count(*) FROM newest")} AS percentage, {sql.mean("monetary")} AS avg_spend
FROM newest GROUP BY 1"""


def stream_rfm_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's purchase count, spend, first and last purchase times and value tier."""
    return LiveCustomers(spark, new_run_folder(spark, "live-customers")).catch_up(
        _replay_as_stream(spark, data_dir, "purchases")
    )


STREAM_RFM_STATE_SQL = f"""WITH {sql.TRANSACTIONS_CTE}
SELECT customer_id, count(*) FILTER (amount >= 0) AS frequency, sum(amount)::DECIMAL(22, 2) AS monetary,
    min(purchased_at) FILTER (amount >= 0) AS first_purchase_at,
    max(purchased_at) FILTER (amount >= 0) AS last_purchase_at, {sql.VALUE_TIER} AS value_tier
FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily buyers and revenue by country, counting rows that arrive over a week late separately."""
    return DailyActivity(spark, new_run_folder(spark, "daily-activity")).catch_up(
        _replay_as_stream(spark, data_dir, "purchases")
    )


STREAM_DAILY_ACTIVITY_SQL = f"""WITH {sql.TRANSACTIONS_CTE}
SELECT purchase_day, country, count(*) FILTER (NOT late) AS transactions,
    count(DISTINCT customer_id) FILTER (NOT late) AS buyers,
    coalesce(sum(amount) FILTER (NOT late), 0)::DECIMAL(22, 2) AS revenue, count(*) FILTER (late) AS late_rows
FROM (SELECT *, received_at > purchased_at + INTERVAL 168 HOURS AS late FROM transactions) GROUP BY 1, 2"""


def stream_purchase_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's purchases with a 30-minute gap and return sessions of three or more purchases."""
    return PurchaseBursts(spark, new_run_folder(spark, "bursts")).catch_up(
        _replay_as_stream(spark, data_dir, "purchases")
    )


STREAM_PURCHASE_BURSTS_SQL = f"""WITH {sql.TRANSACTIONS_CTE},
gaps AS (
    SELECT *, lag(purchased_at) OVER (PARTITION BY customer_id ORDER BY purchased_at) AS previous FROM bought
),
runs AS (
    SELECT *, count(*) FILTER (purchased_at > previous + INTERVAL 30 MINUTES)
        OVER (PARTITION BY customer_id ORDER BY purchased_at) AS run
    FROM gaps
)
SELECT customer_id, min(purchased_at) AS started_at, max(purchased_at) AS ended_at, count(*) AS n_purchases,
    sum(amount)::DECIMAL(22, 2) AS spend
FROM runs GROUP BY customer_id, run HAVING count(*) >= 3"""


def stream_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert on the day an inactive customer exceeds the churn or high-value inactivity threshold."""
    return InactivityAlerts(spark, new_run_folder(spark, "inactivity")).catch_up(
        _replay_as_stream(spark, data_dir, "purchases")
    )


STREAM_INACTIVITY_ALERTS_SQL = f"""WITH {sql.TRANSACTIONS_CTE},
so_far AS (
    SELECT DISTINCT customer_id, purchase_day AS since, count(*) OVER by_day AS frequency,
        (sum(amount) OVER by_day)::DECIMAL(22, 2) AS spend
    FROM bought WINDOW by_day AS (PARTITION BY customer_id ORDER BY purchase_day)
),
due AS (
    SELECT *, since + 181 AS alert_day, 'ALERT - High Value Going Inactive' AS anomaly_flag FROM so_far
    WHERE spend > 5000
    UNION ALL SELECT *, since + 301, 'HIGH RISK - Churned' FROM so_far WHERE frequency <= 2
)
SELECT customer_id, alert_day, anomaly_flag, frequency, spend FROM due
WHERE alert_day <= (SELECT max(purchase_day) FROM bought) AND NOT EXISTS (
    FROM bought WHERE bought.customer_id = due.customer_id AND purchase_day > since AND purchase_day <= alert_day
)"""


def stream_winback_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the score and purchase streams to match at-risk scores with purchases in the following 30 days."""
    streams = _replay_as_stream(spark, data_dir, "rfm_updates"), _replay_as_stream(
        spark, data_dir, "purchases"
    )
    return WinbackMatches(spark, new_run_folder(spark, "winback")).catch_up(*streams)


STREAM_WINBACK_PURCHASES_SQL = f"""WITH {sql.TRANSACTIONS_CTE}, {sql.SCORES_CTE}
SELECT update_id, purchase_id, customer_id, sent_at, purchased_at, amount FROM scores JOIN bought USING (customer_id)
WHERE {sql.IS_AT_RISK} AND purchased_at >= sent_at AND purchased_at < sent_at + INTERVAL 30 DAYS"""
