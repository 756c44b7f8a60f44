"""Anomaly detection and rule tuning queries over the customer export."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import anomalies, clipping, tuning
from patronage.queries import inputs, sql


def anomaly_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global statistics and the two thresholds of the high-frequency, low-spend rule."""
    return anomalies.anomaly_thresholds(inputs.load_cleaned_customers(spark, data_dir))


ANOMALY_THRESHOLDS_SQL = f"""{sql.WITH_ENRICHED}
SELECT avg(frequency) AS mean_freq, stddev_samp(frequency) AS sd_freq,
    avg(monetary) AS mean_spend, stddev_samp(monetary) AS sd_spend, {sql.THRESHOLDS}
FROM cleaned"""


def anomaly_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cleaned row with its RFM measures, anomaly flag and severity."""
    columns = [
        "row_index",
        "customer_id",
        "frequency",
        "recency",
        "monetary",
        "anomaly_flag",
    ]
    return anomalies.with_anomaly_severity(
        inputs.load_flagged_customers(spark, data_dir).select(columns)
    )


ANOMALY_FLAG_SQL = f"""{sql.WITH_ENRICHED}
SELECT row_index, customer_id, frequency, recency, monetary, anomaly_flag, {sql.SEVERITY} AS severity
FROM enriched"""


def anomaly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly flag and severity of every customer in the dashboard view."""
    return anomalies.with_anomaly_severity(
        inputs.view(spark, data_dir).select("row_index", "customer_id", "anomaly_flag")
    )


ANOMALY_SEVERITY_SQL = f"""{sql.WITH_VIEW}
SELECT row_index, customer_id, anomaly_flag, {sql.SEVERITY} AS severity FROM shown"""


def flagged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned rows that match an anomaly rule."""
    return anomalies.filter_flagged_customers(
        inputs.load_flagged_customers(spark, data_dir)
    )


FLAGGED_CUSTOMERS_SQL = f"""{sql.WITH_ENRICHED}
SELECT row_index, {sql.CUSTOMER_COLUMNS_SQL}, anomaly_flag FROM enriched WHERE anomaly_flag <> 'NORMAL'"""


def anomaly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and percentage for each anomaly flag."""
    return anomalies.anomaly_distribution(
        inputs.load_flagged_customers(spark, data_dir)
    )


ANOMALY_DISTRIBUTION_SQL = f"""{sql.WITH_ENRICHED}
SELECT anomaly_flag, count(*) AS count, {sql.percent("count(*)", "SELECT count(*) FROM cleaned")} AS percentage
FROM enriched GROUP BY 1 ORDER BY 2 DESC, 1"""


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged and total customer counts and the percentage flagged."""
    return anomalies.anomaly_rate(inputs.load_flagged_customers(spark, data_dir))


ANOMALY_RATE_SQL = f"""{sql.WITH_ENRICHED}
SELECT {sql.ANOMALY_COUNT} AS flagged, count(*) AS total,
    {sql.percent(sql.ANOMALY_COUNT, "count(*)", 1, to_even=True)} AS anomaly_rate
FROM enriched"""


def flagged_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 15 flagged customers, ordered by flag."""
    return anomalies.flagged_preview(inputs.load_flagged_customers(spark, data_dir))


FLAGGED_PREVIEW_SQL = f"""{sql.WITH_ENRICHED}
SELECT customer_id, frequency, recency, monetary, country, anomaly_flag FROM enriched
WHERE anomaly_flag <> 'NORMAL' ORDER BY anomaly_flag, customer_id NULLS LAST, row_index LIMIT 15"""


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows for the dashboard's 30 anomaly cards, with the total number of flagged customers."""
    return anomalies.anomaly_report(inputs.view(spark, data_dir))


ANOMALY_REPORT_SQL = f"""{sql.WITH_VIEW}
SELECT customer_id, country, anomaly_flag, {sql.SEVERITY} AS severity, frequency, recency,
    {sql.rounded(sql.decimal("monetary"), to_even=True)} AS monetary, customer_segment,
    count(*) OVER () AS total_flagged
FROM shown WHERE anomaly_flag <> 'NORMAL' ORDER BY anomaly_flag, customer_id NULLS LAST, row_index LIMIT 30"""


def country_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers flagged by either per-country or global thresholds, with both flags."""
    return anomalies.flag_anomalies_by_country(
        inputs.load_cleaned_customers(spark, data_dir)
    )


COUNTRY_ANOMALY_FLAGS_SQL = f"""{sql.WITH_ENRICHED},
countries AS (SELECT country AS home, {sql.THRESHOLDS} FROM cleaned GROUP BY country)
SELECT row_index, customer_id, country, freq_threshold, low_spend_threshold,
    anomaly_flag AS global_flag, {sql.ANOMALY_FLAG} AS country_flag
FROM enriched JOIN countries ON country IS NOT DISTINCT FROM home
WHERE global_flag <> 'NORMAL' OR country_flag <> 'NORMAL'"""


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers each rule flags under 48 combinations of the rule parameters."""
    return tuning.threshold_sensitivity(inputs.load_cleaned_customers(spark, data_dir))


THRESHOLD_SENSITIVITY_SQL = f"""{sql.WITH_ENRICHED},
moments AS ({ANOMALY_THRESHOLDS_SQL}),
grid AS (
    FROM (SELECT unnest([180, 240, 300, 365]) AS churn_days), (SELECT unnest([1, 2, 3]) AS freq_sigmas),
        (SELECT unnest([0, 25, 50, 100]) AS spend_sigma_pct)
),
judged AS (
    SELECT grid.*, CASE WHEN recency > churn_days AND frequency <= 2 THEN 1
        WHEN frequency > mean_freq + freq_sigmas * sd_freq
            AND monetary < mean_spend - spend_sigma_pct / 100 * sd_spend THEN 2
        WHEN recency > 180 AND monetary > 5000 THEN 3 WHEN monetary = 0 THEN 4 ELSE 5 END AS met
    FROM grid, moments, cleaned
)
SELECT churn_days, freq_sigmas, spend_sigma_pct, count(*) FILTER (met = 1) AS churned,
    count(*) FILTER (met = 2) AS suspicious, count(*) FILTER (met = 3) AS going_inactive,
    count(*) FILTER (met = 4) AS zero_spend, count(*) FILTER (met = 5) AS normal
FROM grid NATURAL LEFT JOIN judged GROUP BY ALL"""


def segment_spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose spend is outside their segment's IQR fences."""
    return tuning.segment_spend_outliers(inputs.load_cleaned_customers(spark, data_dir))


SEGMENT_SPEND_OUTLIERS_SQL = f"""{sql.WITH_ENRICHED},
spending AS (SELECT *, {sql.decimal("monetary")} AS spend FROM cleaned WHERE monetary IS NOT NULL),
sorted AS (SELECT customer_segment, list(spend ORDER BY spend) AS spends FROM spending GROUP BY 1),
fences AS (
    SELECT customer_segment, {sql.quantile("spends", 0.25)} AS q1, {sql.quantile("spends", 0.75)} AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM sorted
)
SELECT row_index, customer_id, customer_segment, monetary, low::DOUBLE AS lower_fence,
    high::DOUBLE AS upper_fence, CASE WHEN spend < low THEN 'low' ELSE 'high' END AS side
FROM spending JOIN fences USING (customer_segment) WHERE spend < low OR spend > high"""


def clipped_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier-robust anomaly thresholds using iterative three-sigma clipping."""
    return clipping.clipped_thresholds(inputs.load_cleaned_customers(spark, data_dir))


CLIPPED_THRESHOLDS_SQL = f"""{sql.WITH_ENRICHED},
measures AS (
    SELECT 'frequency' AS measure, 2 AS sigmas, list(frequency::DOUBLE) FILTER (frequency IS NOT NULL) AS xs
    FROM cleaned
    UNION ALL SELECT 'monetary', -1, list(monetary) FILTER (monetary IS NOT NULL) FROM cleaned
),
trimmed AS (
    WITH RECURSIVE steps AS (
        SELECT measure, 0 AS rounds, xs FROM measures
        UNION ALL
        SELECT measure, rounds + 1, [x FOR x IN xs IF abs(x - centre) <= reach] AS remaining
        FROM (SELECT *, list_avg(xs) AS centre, 3 * list_stddev_samp(xs) AS reach FROM steps)
        WHERE rounds < 50 AND reach > 0 AND len(remaining) < len(xs)
    )
    FROM steps QUALIFY rounds = max(rounds) OVER (PARTITION BY measure)
)
SELECT measure, rounds, coalesce(len(t.xs), 0) AS kept, coalesce(len(m.xs) - len(t.xs), 0) AS dropped,
    list_avg(t.xs) AS mean, list_stddev_samp(t.xs) AS sd, mean + sigmas * sd AS threshold
FROM trimmed AS t JOIN measures AS m USING (measure)"""
