"""Shared DuckDB SQL fragments for the reference queries.

Business rules are deliberately duplicated rather than imported, so the SQL validates the library independently.
"""

CUSTOMER_COLUMNS_SQL = "customer_id, frequency, recency, monetary, rank_r, rank_f, rank_m, group_rfm, country, customer_segment"
LABEL_COLUMNS_SQL = "activity_window, value_tier, loyalty_pattern, anomaly_flag"

# Strings that represent a missing value in the source data.
MISSING_MARKERS_SQL = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
    'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""

ACTIVITY_WINDOW = """CASE WHEN recency <= 30 THEN 'Very Recent (0-30d)' WHEN recency <= 90 THEN 'Recent (31-90d)'
    WHEN recency <= 180 THEN 'Moderate (91-180d)' WHEN recency <= 270 THEN 'Inactive (181-270d)'
    ELSE 'Dormant (270d+)' END"""
BOUNDED_ACTIVITY_WINDOW = (
    f"CASE WHEN recency > 0 AND recency <= 999 THEN {ACTIVITY_WINDOW} END"
)
ALL_WINDOWS = """(VALUES (1, 'Very Recent (0-30d)'), (2, 'Recent (31-90d)'), (3, 'Moderate (91-180d)'),
    (4, 'Inactive (181-270d)'), (5, 'Dormant (270d+)')) AS windows(position, activity_window)"""

VALUE_TIER = """CASE WHEN monetary >= 5000 THEN 'Premium' WHEN monetary >= 1000 THEN 'High Value'
    WHEN monetary >= 200 THEN 'Mid Value' ELSE 'Low Value' END"""
BOUNDED_VALUE_TIER = """CASE WHEN monetary <= -1 THEN NULL WHEN monetary <= 200 THEN 'Low Value'
    WHEN monetary <= 1000 THEN 'Mid Value' WHEN monetary <= 5000 THEN 'High Value'
    WHEN monetary <= 999999 THEN 'Premium' END"""
ALL_TIERS = """(VALUES (1, 'Low Value'), (2, 'Mid Value'), (3, 'High Value'), (4, 'Premium'))
    AS all_tiers(position, value_tier)"""

LOYALTY_PATTERN = """CASE WHEN customer_segment = 'Loyal Customers' THEN 'Loyal'
    WHEN customer_segment IN ('Potential Loyalist', 'New Customers', 'Promising') THEN 'Growing'
    WHEN customer_segment IN ('At Risk', 'About To Sleep', 'Need Attention') THEN 'At Risk' ELSE 'Lost' END"""
IS_AT_RISK = "customer_segment IN ('At Risk', 'About To Sleep')"
LOYAL_AND_AT_RISK_COUNTS = f"""count(*) FILTER (customer_segment = 'Loyal Customers') AS loyal,
    count(*) FILTER ({IS_AT_RISK}) AS at_risk"""

THRESHOLDS = """avg(frequency) + 2 * stddev_samp(frequency) AS freq_threshold,
    avg(monetary) - stddev_samp(monetary) AS low_spend_threshold"""
ANOMALY_FLAG = """CASE WHEN recency > 300 AND frequency <= 2 THEN 'HIGH RISK - Churned'
    WHEN frequency > freq_threshold AND monetary < low_spend_threshold THEN 'SUSPICIOUS - High Freq Low Spend'
    WHEN recency > 180 AND monetary > 5000 THEN 'ALERT - High Value Going Inactive'
    WHEN monetary = 0 THEN 'ALERT - Zero Spend' ELSE 'NORMAL' END"""
SEVERITY = "CASE anomaly_flag WHEN 'HIGH RISK - Churned' THEN 'high' WHEN 'NORMAL' THEN 'ok' ELSE 'medium' END"
ANOMALY_COUNT = "count(*) FILTER (anomaly_flag <> 'NORMAL')"

FINITE_SPEND = "CASE WHEN isfinite(monetary) THEN monetary END"


def decimal(expr: str) -> str:
    """Return SQL that casts a double to a decimal with scale 9 via its string representation."""
    return f"({expr})::VARCHAR::DECIMAL(27, 9)"


def ratio(numerator: str, denominator: str, scale: int, to_even: bool = False) -> str:
    """Return SQL for an integer ratio, rounded in integer arithmetic (HALF_UP, or HALF_EVEN if ``to_even``)."""
    dividend = f"(abs({numerator})::HUGEINT * {10**scale})"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    round_up_on_tie = f"{dividend} // {divisor} % 2" if to_even else "1"
    quotient = f"{dividend} // {divisor} + (2 * ({dividend} % {divisor}) + {round_up_on_tie} > {divisor})::INT"
    return f"((sign({numerator}) * ({quotient}))::DOUBLE / {10**scale})"


def percent(count: str, total: str, scale: int = 2, to_even: bool = False) -> str:
    """Return SQL for ``count`` as a percentage of ``total``, rounded exactly."""
    return ratio(f"100 * {count}", total, scale, to_even)


def rounded(
    decimal_expr: str, scale: int = 2, to_even: bool = False, over: str = "1"
) -> str:
    """Return SQL that divides a decimal by the count ``over`` and rounds the result exactly."""
    return ratio(
        f"(({decimal_expr})::DECIMAL(38, 12) * {10**12})::HUGEINT",
        f"{10**12}::HUGEINT * {over}",
        scale,
        to_even,
    )


def mean(column: str, scale: int = 2, to_even: bool = False) -> str:
    """Return SQL for the mean of a column, rounded exactly."""
    return rounded(f"sum({decimal(column)})", scale, to_even, over=f"count({column})")


def quantile(values: str, p: float) -> str:
    """Return SQL for the linearly interpolated p-quantile of a sorted list of decimals."""
    position = f"({p} * (len({values}) - 1))"
    lower = f"{values}[floor{position}::BIGINT + 1]"
    upper = f"{values}[ceil{position}::BIGINT + 1]"
    return f"({lower} + ({position} - floor{position})::DECIMAL(3, 2) * ({upper} - {lower}))"


def most_frequent(column: str, table: str) -> str:
    """Return a subquery for the mode of a column, breaking ties by the lowest value."""
    return f"(SELECT {column} FROM {table} GROUP BY 1 ORDER BY count(*) DESC, 1 NULLS LAST LIMIT 1)"


def number(expr: str) -> str:
    """Return SQL that parses a string as a double, yielding null for invalid or non-finite values."""
    is_number = rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    value = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN {is_number} AND isfinite({value}) THEN {value} END"


def _truncate_to_integer(column: str, sql_type: str = "INT") -> str:
    return f"TRY_CAST(trunc({number(column)}) AS {sql_type}) AS {column}"


def _enrichment_sql(table: str, window_expr: str, tier_expr: str) -> str:
    return f"""SELECT {table}.*, {window_expr} AS activity_window, {tier_expr} AS value_tier, {LOYALTY_PATTERN} AS loyalty_pattern,
        {ANOMALY_FLAG} AS anomaly_flag FROM {table}, (SELECT {THRESHOLDS} FROM {table})"""


def _rounded_percent(count: str) -> str:
    return f"{percent(count, 'count(row_index)', 0, to_even=True)}::INT"


KPIS = f"""count(row_index) AS customers, count(DISTINCT country) AS countries,
    {mean("monetary", to_even=True)} AS avg_spend, {LOYAL_AND_AT_RISK_COUNTS}, {_rounded_percent(ANOMALY_COUNT)} AS anomaly_rate"""
LOYALTY_RATES = f"""{_rounded_percent("count(*) FILTER (loyalty_pattern = 'Loyal')")} AS loyal_rate,
    {_rounded_percent("count(*) FILTER (loyalty_pattern = 'Growing')")} AS growing_rate"""

_IDENTIFIERS = ", ".join(
    [
        _truncate_to_integer("customer_id", "BIGINT"),
        *map(_truncate_to_integer, ("rank_r", "rank_f", "rank_m", "group_rfm")),
    ]
)

# Batch report CTEs over the export: "cleaned" holds the valid rows and "enriched" adds the four label columns.
WITH_ENRICHED = f"""WITH
cleaned AS (SELECT * REPLACE ({FINITE_SPEND} AS monetary) FROM rfm_customers WHERE customer_segment <> 'NULL'),
enriched AS ({_enrichment_sql("cleaned", ACTIVITY_WINDOW, VALUE_TIER)})"""

# Dashboard CTEs over the export: "loaded" adds the four label columns and "shown" is the view with all filter options selected.
WITH_VIEW = f"""WITH
complete AS (
    SELECT * REPLACE (CASE WHEN country NOT IN {MISSING_MARKERS_SQL} THEN country END AS country) FROM rfm_customers
    WHERE frequency IS NOT NULL AND recency IS NOT NULL AND isfinite(monetary) AND customer_segment NOT IN {MISSING_MARKERS_SQL}
),
loaded AS ({_enrichment_sql("complete", BOUNDED_ACTIVITY_WINDOW, BOUNDED_VALUE_TIER)}),
shown AS (SELECT * FROM loaded WHERE country IS NOT NULL AND monetary > -1 AND monetary <= 999999)"""

_NAMED_FIELDS = ", ".join(
    f"fields[{i}] AS {name}"
    for i, name in enumerate(CUSTOMER_COLUMNS_SQL.split(", "), start=2)
)

# Delivery CTEs: "lines" splits each line into fields and "records" drops headers and blank lines.
# The remaining CTEs clean and label the records for each processing profile.
WITH_DELIVERIES = f"""WITH
split AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields FROM rfm_csv_lines
),
lines AS (SELECT *, line_no <> 1 AND trim(line_text, ' ') <> '' AS is_record, {_NAMED_FIELDS} FROM split),
records AS (SELECT file_id, [file_id, line_no] AS row_index, {CUSTOMER_COLUMNS_SQL} FROM lines WHERE is_record),
typed AS (
    SELECT * REPLACE ({_IDENTIFIERS}, {_truncate_to_integer("frequency")}, {_truncate_to_integer("recency")}, {number("monetary")} AS monetary)
    FROM records WHERE customer_segment <> 'NULL'
),
parsed AS (
    SELECT * REPLACE (
        {_IDENTIFIERS}, {number("frequency")} AS frequency, {number("recency")} AS recency,
        {number("monetary")} AS monetary, CASE WHEN country NOT IN {MISSING_MARKERS_SQL} THEN country END AS country
    ) FROM records WHERE customer_segment NOT IN {MISSING_MARKERS_SQL}
),
coerced AS (FROM parsed WHERE frequency IS NOT NULL AND recency IS NOT NULL AND monetary IS NOT NULL),
enriched AS ({_enrichment_sql("typed", ACTIVITY_WINDOW, VALUE_TIER)}),
loaded AS ({_enrichment_sql("coerced", BOUNDED_ACTIVITY_WINDOW, BOUNDED_VALUE_TIER)})"""

# Score feed CTEs: "scores" holds valid, deduplicated updates and "states" the latest one per customer and month.
SCORES_CTE = f"""
scores AS (
    SELECT DISTINCT * REPLACE ({FINITE_SPEND} AS monetary), date_trunc('month', scored_on)::DATE AS month_start
    FROM rfm_updates WHERE customer_id IS NOT NULL AND customer_segment <> 'NULL'
),
states AS (
    FROM scores
    QUALIFY row_number() OVER (PARTITION BY customer_id, month_start ORDER BY scored_on DESC, update_id DESC) = 1
)"""

# Purchase CTEs: "transactions" holds valid, deduplicated rows and "bought" excludes refunds and null customer IDs.
TRANSACTIONS_CTE = """
transactions AS (
    SELECT DISTINCT *, purchased_at::DATE AS purchase_day, date_trunc('month', purchased_at)::DATE AS purchase_month
    FROM purchases WHERE purchased_at IS NOT NULL AND amount IS NOT NULL
),
bought AS (FROM transactions WHERE customer_id IS NOT NULL AND amount >= 0)"""
