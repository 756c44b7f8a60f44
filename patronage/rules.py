"""Business rules and constants: column names, labels, thresholds and the two processing profiles."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the ten customer columns to their header names in delivered CSV files.
HEADER_NAMES = {
    "customer_id": "CustomerID",
    "frequency": "Frequency",
    "recency": "Recency",
    "monetary": "Monetary",
    "rank_r": "rankR",
    "rank_f": "rankF",
    "rank_m": "rankM",
    "group_rfm": "groupRFM",
    "country": "Country",
    "customer_segment": "Customer_Segment",
}
CUSTOMER_COLUMNS = tuple(HEADER_NAMES)
MEASURES = ("frequency", "recency", "monetary")
RANKS = ("rank_r", "rank_f", "rank_m")
LABEL_COLUMNS = ("activity_window", "value_tier", "loyalty_pattern", "anomaly_flag")

# Spark's default name for the unnamed first column of a delivered file.
INDEX_COLUMN = "_c0"

# Strings that represent a missing value in the source data. Matched exactly, without trimming.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Ordered activity windows and their bin edges in days. The bounded edges add the dashboard's outer limits.
ACTIVITY_WINDOWS = (
    "Very Recent (0-30d)",
    "Recent (31-90d)",
    "Moderate (91-180d)",
    "Inactive (181-270d)",
    "Dormant (270d+)",
)
WINDOW_EDGES = (30, 90, 180, 270)
BOUNDED_WINDOW_EDGES = (0, *WINDOW_EDGES, 999)

# Ordered value tiers and their bin edges in GBP. The bounded edges add the dashboard's outer limits.
VALUE_TIERS = ("Low Value", "Mid Value", "High Value", "Premium")
TIER_EDGES = (200, 1000, 5000)
BOUNDED_TIER_EDGES = (-1, *TIER_EDGES, 999999)

# Segments for each loyalty pattern, in funnel order. All other segments, including Champion, map to Lost.
LOYALTY_SEGMENTS = {
    "Loyal": ("Loyal Customers",),
    "Growing": ("Potential Loyalist", "New Customers", "Promising"),
    "At Risk": ("At Risk", "About To Sleep", "Need Attention"),
}
LOST = "Lost"
LOYALTY_PATTERNS = (*LOYALTY_SEGMENTS, LOST)

# Segments included in the KPI counts. The at-risk count covers fewer segments than the At Risk loyalty pattern.
LOYAL_SEGMENTS = ("Loyal Customers",)
AT_RISK_SEGMENTS = ("At Risk", "About To Sleep")

# Anomaly flags, in rule evaluation order.
CHURNED = "HIGH RISK - Churned"
SUSPICIOUS = "SUSPICIOUS - High Freq Low Spend"
GOING_INACTIVE = "ALERT - High Value Going Inactive"
ZERO_SPEND = "ALERT - Zero Spend"
NORMAL = "NORMAL"


@dataclass(frozen=True)
class AnomalyRules:
    """Thresholds for the anomaly detection rules."""

    # Churned: inactive for more than churn_days, with at most churn_frequency purchases.
    churn_days: int = 300
    churn_frequency: int = 2
    # Suspicious: frequency over freq_sigmas standard deviations above the mean, and spend over spend_sigmas below it.
    freq_sigmas: float = 2
    spend_sigmas: float = 1
    # Going inactive: inactive for more than inactive_days, with spend above high_value_spend (GBP).
    inactive_days: int = 180
    high_value_spend: float = 5000


DEFAULT_RULES = AnomalyRules()

Rounder = Callable[[Column, int], Column]


@dataclass(frozen=True)
class ProcessingProfile:
    """Cleaning, labelling and rounding settings. The batch report and dashboard profiles differ intentionally."""

    # Segment values treated as missing. Matching rows are dropped.
    missing_segments: tuple[str, ...]
    # If true, keep fractional measures and require all three. Otherwise truncate counts and keep incomplete rows.
    complete_measures: bool
    # Whether windows and tiers use right-closed bins and leave out-of-range values unlabelled.
    bounded_labels: bool
    # Whether null is included in the distinct country count.
    counts_null_country: bool
    # Rounding function for means and shares: round (HALF_UP) or bround (HALF_EVEN).
    rounder: Rounder
    # Number of decimal places in the anomaly rate.
    rate_places: int


BATCH = ProcessingProfile(
    missing_segments=("NULL",),
    complete_measures=False,
    bounded_labels=False,
    counts_null_country=True,
    rounder=F.round,
    rate_places=1,
)
DASHBOARD = ProcessingProfile(
    missing_segments=MISSING_MARKERS,
    complete_measures=True,
    bounded_labels=True,
    counts_null_country=False,
    rounder=F.bround,
    rate_places=0,
)
