"""Check query results and schemas against hand-calculated expectations. All test data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import log, nan, sqrt

import pytest
from pyspark.sql.types import StructType

from patronage.queries.catalog import QUERIES
from tests.awkward_tables import HEADER, write_tables
from tests.comparison import assert_rows_equal
from tests.rows import update

CHURNED = "HIGH RISK - Churned"
SUSPICIOUS = "SUSPICIOUS - High Freq Low Spend"
INACTIVE = "ALERT - High Value Going Inactive"
ZERO_SPEND = "ALERT - Zero Spend"
DECEMBER = date(2023, 12, 1)
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))


def make_purchase_row(purchase_id, customer_id, timestamp, amount, country="A"):
    return (
        purchase_id,
        customer_id,
        *[datetime.fromisoformat(timestamp)] * 2,
        Decimal(amount),
        country,
    )


def customer(number, frequency=5, monetary=100.0, country="A"):
    return number, number, frequency, 10, monetary, 3, 3, 3, 333, country, "Promising"


TABLES = {
    # The batch report keeps rows 1 to 8, and the dashboard shows rows 1 to 6.
    "rfm_customers": [
        (1, 1, 10, 30, 200.0, 5, 5, 1, 551, "A", "Loyal Customers"),
        (2, 2, 2, 301, 0.01, 1, 1, 1, 111, "A", "At Risk"),
        (3, 2, 2, 301, 0.04, 1, 1, 1, 111, "A", "At Risk"),
        (4, 3, 4, 181, 6000.0, 1, 1, 5, 115, "B", "About To Sleep"),
        (5, None, 3, 0, 0.0, 5, 5, 1, 551, "a", "Promising"),
        (6, 4, 5, 1000, 1000.0, 0, 3, 3, 33, "A", "Champion"),
        (7, 5, 6, 90, 50.0, None, 3, 3, 333, None, "At Risk"),
        (8, 6, None, 10, nan, 5, 5, 1, 551, "B", "NA"),
        (9, 1, 10, 30, 200.0, 5, 5, 1, 551, "A", "NULL"),
    ],
    "saved_selections": [
        (1, None, None, None, None),
        (2, [], None, None, None),
        (3, ["At Risk", "At Risk", None, "champion"], ["A"], None, "9"),
    ],
    "rfm_csv_lines": [
        (1, 1, HEADER),
        (1, 2, "1,7,2.7,301,200,1,1,1,111,A,Promising"),
        (1, 3, "1,7,2.7,301,200,1,1,1,111,A,Promising"),
        (1, 4, "  "),
        (1, 5, "3,8,1,1,1,1,1,1,111,A,NULL"),
        (1, 6, "4,9,1,0,x,1,1,1,111,A,Promising"),
        (1, 7, "\t"),
        (2, 1, HEADER),
    ],
    "rfm_updates": [
        *[update(1, "2024-01-11")] * 2,
        update(2, "2024-02-29", customer_segment="Champion"),
        update(3, "2024-02-29", customer_segment="At Risk", monetary=0.0, country=None),
        update(4, "2024-01-31", customer_id=2, monetary=0.0, frequency=7),
        update(5, "2024-02-10", customer_id=2, monetary=0.0),
        update(6, "2024-02-29", customer_id=2, customer_segment="NULL"),
        update(7, "2024-04-30", customer_id=2, recency=301, frequency=1),
        update(8, "2024-05-31", customer_id=None),
    ],
    "purchases": [
        *[make_purchase_row(1, 1, "2024-01-01 09:00", 100)] * 2,
        make_purchase_row(2, 1, "2024-01-11 09:30", 0),
        make_purchase_row(3, 1, "2024-03-01 23:59", 50, None),
        make_purchase_row(4, 1, "2024-03-02 12:00", -200, "B"),
        make_purchase_row(5, 2, "2023-12-31 09:00", 10),
        make_purchase_row(6, 3, "2024-01-08 09:10", 20),
        make_purchase_row(7, 3, "2025-06-30 23:59", 5, "B"),
        make_purchase_row(8, 3, "2025-07-01 00:00", 7, "B"),
        make_purchase_row(9, None, "2024-01-15 09:00", 3),
    ],
}


def to_money(amount):
    return Decimal(amount).quantize(Decimal("0.01"))


@pytest.fixture
def gives(spark, tmp_path, request):
    """Return a function that asserts the schema and rows of the query the test is named after.

    The query runs against ``TABLES``. Pass a table as a keyword argument to override it.
    """

    def assert_query_result(
        expected_schema, expected_rows, where="true", **table_overrides
    ):
        data_dir = write_tables(str(tmp_path), TABLES | table_overrides)
        result_df = QUERIES[request.node.name.removeprefix("test_")](spark, data_dir)
        assert result_df.dtypes == [
            (field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(expected_schema)
        ]
        assert_rows_equal(result_df.filter(where).collect(), expected_rows)

    return assert_query_result


def test_dataset_shape(gives):
    gives("n_rows bigint, n_columns int", [(5, 10)])


def test_cleaning_audit(gives):
    gives(
        "file_id bigint, rows_before bigint, rows_after bigint, rows_removed bigint, rows_complete bigint",
        [(1, 5, 3, 2, 2), (2, 0, 0, 0, 0)],
    )


def test_profile_disagreement(gives):
    gives(
        "label string, batch_value string, dashboard_value string, customers bigint",
        [
            ("value_tier", "Mid Value", "Low Value", 2),
            ("anomaly_flag", CHURNED, "NORMAL", 2),
            ("activity_window", "Very Recent (0-30d)", "dropped", 1),
            ("value_tier", "Low Value", "dropped", 1),
            ("anomaly_flag", "NORMAL", "dropped", 1),
        ],
    )


def test_cohort_counts(gives):
    gives("total bigint, loyal bigint, at_risk bigint", [(8, 1, 4)])


def test_preview_customers(gives):
    gives(
        "row_index bigint, customer_id bigint, frequency int, recency int, monetary double, customer_segment string",
        [
            (customer_id, customer_id, 5, 10, 100.0, "Promising")
            for customer_id in range(2, 12)
        ],
        rfm_customers=[
            customer(0, monetary=-1.0),
            customer(1, country="NA"),
            *map(customer, range(14, 1, -1)),
        ],
    )


def test_activity_distribution_ordered(gives):
    gives(
        "position int, activity_window string, customers bigint",
        [
            (1, "Very Recent (0-30d)", 1),
            (2, "Recent (31-90d)", 0),
            (3, "Moderate (91-180d)", 0),
            (4, "Inactive (181-270d)", 1),
            (5, "Dormant (270d+)", 2),
        ],
    )


def test_loyalty_rates(gives):
    gives("loyal_rate int, growing_rate int", [(17, 17)])


def test_value_tier_share(gives):
    gives(
        "value_tier string, customers bigint, percentage double",
        [
            ("Low Value", 4, 66.67),
            ("Mid Value", 1, 16.67),
            ("Premium", 1, 16.67),
            ("High Value", 0, 0.0),
        ],
    )


def test_segment_avg_spend(gives):
    avg_spend_by_segment = {
        "About To Sleep": 6000.0,
        "Champion": 1000.0,
        "Loyal Customers": 200.0,
        "At Risk": 0.02,
        "Promising": 0.0,
    }
    gives("customer_segment string, avg_spend double", avg_spend_by_segment.items())


def test_selection_kpis(gives):
    gives(
        """selection_id bigint, customers bigint, countries bigint, avg_spend double, loyal bigint, at_risk bigint,
        anomaly_rate int""",
        [
            (1, 6, 3, 1200.01, 1, 3, 67),
            (2, 0, 0, None, 0, 0, None),
            (3, 2, 1, 0.02, 0, 2, 100),
        ],
    )


def test_facet_cube(gives):
    gives(
        """customer_segment string, country string, value_tier string, customers bigint, total_spend double,
        anomalies bigint""",
        [
            (None, None, None, 6, 7200.05, 4),
            (None, None, "Low Value", 4, 200.05, 3),
            (None, "A", None, 4, 1200.05, 2),
            (None, "A", "Low Value", 3, 200.05, 2),
            *(
                ("At Risk", country, tier, 2, 0.05, 2)
                for country in ("A", None)
                for tier in ("Low Value", None)
            ),
        ],
        where="customers > 1",
    )


def test_rank_heatmap(gives):
    populated_cells = {
        (1, 1): (3, 0.04, "At Risk"),
        (5, 5): (3, 100.0, "Loyal Customers"),
    }
    gives(
        "rank_r int, rank_f int, customers bigint, median_spend double, top_segment string",
        [
            (r, f, *populated_cells.get((r, f), (0, None, None)))
            for r in range(1, 6)
            for f in range(1, 6)
        ],
    )


def test_duplicate_customer_audit(gives):
    gives(
        "customer_id bigint, n_rows bigint, n_versions bigint, n_segments bigint, first_row bigint, last_row bigint",
        [(1, 2, 2, 1, 1, 9), (2, 2, 2, 1, 2, 3)],
    )


def test_spelling_variants(gives):
    gives(
        "column_name string, spelling string, n_rows bigint, usual_spelling string",
        [("country", "a", 1, "A")],
    )


def test_winback_shortlist(gives):
    gives(
        "customer_id bigint, country string, position int, monetary double, recency int, customer_segment string",
        [
            (2, "A", 1, 0.04, 301, "At Risk"),
            (3, "B", 1, 6000.0, 181, "About To Sleep"),
            (5, None, 1, 50.0, 90, "At Risk"),
        ],
    )


def test_flag_outcomes(gives):
    gives(
        """anomaly_flag string, customers bigint, returned bigint, return_rate double, later_spend decimal(22,2),
        avg_days_to_return double""",
        [
            ("NORMAL", 4, 1, 0.25, to_money(150), 1.0),
            (CHURNED, 1, 0, 0.0, to_money(0), None),
            (INACTIVE, 1, 1, 1.0, to_money(32), 8.0),
        ],
    )


def test_country_anomaly_flags(gives):
    gives(
        """row_index bigint, customer_id bigint, country string, freq_threshold double, low_spend_threshold double,
        global_flag string, country_flag string""",
        [
            (5, 5, "A", 2 + 2 * sqrt(6), 90 - sqrt(600), "NORMAL", SUSPICIOUS),
            (6, 6, None, None, None, SUSPICIOUS, ZERO_SPEND),
        ],
        rfm_customers=[
            *(customer(n, 1) for n in range(5)),
            customer(5, 7, 40.0),
            customer(6, 100, 0.0, None),
        ],
    )


def test_segment_spend_outliers(gives):
    gives(
        """row_index bigint, customer_id bigint, customer_segment string, monetary double, lower_fence double,
        upper_fence double, side string""",
        [(0, 0, "Promising", 0.0, 3.0, 23.0, "low")],
        rfm_customers=[
            customer(n, monetary=spend)
            for n, spend in enumerate([0.0, 10.0, 12.0, 14.0, 16.0, 23.0, nan])
        ],
    )


def test_segment_migration(gives):
    gives(
        "month_start date, from_segment string, to_segment string, customers bigint, share double",
        [
            (FEBRUARY, "Promising", "At Risk", 1, 0.5),
            (FEBRUARY, "Promising", "Promising", 1, 0.5),
        ],
    )


def test_segment_forecast(gives):
    gives(
        "months_ahead int, customer_segment string, expected_customers double",
        [
            row
            for n in range(1, 13)
            for row in ((n, "Promising", 0.5**n), (n, "At Risk", 1 - 0.5**n))
        ],
    )


def test_monthly_anomaly_trend(gives):
    gives(
        """month_start date, anomaly_flag string, customers bigint, share double, freq_threshold double,
        low_spend_threshold double""",
        [
            (JANUARY, "NORMAL", 1, 0.5, 6 + 2 * sqrt(2), 50 - sqrt(5000)),
            (JANUARY, ZERO_SPEND, 1, 0.5, 6 + 2 * sqrt(2), 50 - sqrt(5000)),
            (FEBRUARY, ZERO_SPEND, 2, 1.0, 5.0, 0.0),
            (APRIL, CHURNED, 1, 1.0, None, None),
        ],
    )


def test_newly_flagged_customers(gives):
    gives(
        "customer_id bigint, month_start date, anomaly_flag string, previous_flag string, monetary double",
        [
            (1, FEBRUARY, ZERO_SPEND, "NORMAL", 0.0),
            (2, JANUARY, ZERO_SPEND, None, 0.0),
            (2, APRIL, CHURNED, ZERO_SPEND, 100.0),
        ],
    )


def test_label_drift(gives):
    expected_psi = {(FEBRUARY, "customer_segment"): 0.5 * log(2) + 0.4999 * log(5000)}
    expected_psi[APRIL, "activity_window"] = 2 * 0.9999 * log(10_000)
    gives(
        "month_start date, label string, customers bigint, stability_index double",
        [
            (month, label, customer_count, expected_psi.get((month, label), 0.0))
            for month, customer_count in ((JANUARY, 2), (FEBRUARY, 2), (APRIL, 1))
            for label in ("customer_segment", "activity_window", "value_tier")
        ],
        rfm_customers=[customer(1)],
    )


def test_rfm_from_purchases(gives):
    gives(
        "customer_id bigint, frequency int, recency int, monetary double, country string",
        [(1, 3, 486, -50.0, "A"), (2, 1, 547, 10.0, "A"), (3, 2, 0, 25.0, "B")],
    )


def test_rfm_quintile_scores(gives):
    gives(
        "customer_id bigint, rank_r int, rank_f int, rank_m int, group_rfm int",
        [(1, 2, 4, 1, 241), (2, 1, 1, 2, 112), (3, 4, 2, 4, 424)],
    )


def test_cohort_retention(gives):
    gives(
        """cohort_month date, months_since int, cohort_size bigint, active_customers bigint, retention double,
        revenue decimal(22,2)""",
        [
            (DECEMBER, 0, 1, 1, 1.0, to_money(10)),
            (JANUARY, 0, 2, 2, 1.0, to_money(120)),
            (JANUARY, 2, 2, 1, 0.5, to_money(50)),
            (JANUARY, 17, 2, 1, 0.5, to_money(5)),
            (JANUARY, 18, 2, 1, 0.5, to_money(7)),
        ],
    )


def test_overdue_customers(gives):
    gives(
        "customer_id bigint, purchase_days int, median_gap double, longest_gap int, recency int",
        [(1, 3, 30.0, 50, 486)],
    )


def test_daily_activity_windows(gives):
    gives(
        "as_of date, activity_window string, customers bigint",
        [
            (date(2024, 1, 30), "Very Recent (0-30d)", 3),
            (date(2024, 1, 30), "Recent (31-90d)", 0),
            (date(2024, 1, 31), "Very Recent (0-30d)", 2),
            (date(2024, 1, 31), "Recent (31-90d)", 1),
        ],
        where="as_of BETWEEN '2024-01-30' AND '2024-01-31' AND activity_window LIKE '%Recent%'",
    )


def test_peak_activity_hours(gives):
    gives(
        "country string, position int, weekday int, hour_of_day int, buyers bigint, n_purchases bigint",
        [
            *(("A", 1, 1, 9, 2, 2), ("A", 2, 4, 9, 1, 1), ("A", 3, 7, 9, 1, 1)),
            *(("B", 1, 1, 23, 1, 1), ("B", 2, 2, 0, 1, 1)),
            (None, 1, 5, 23, 1, 1),
        ],
    )


def test_revenue_by_segment_at_purchase(gives):
    gives(
        "month_start date, customer_segment string, transactions bigint, buyers bigint, revenue decimal(22,2)",
        [
            (DECEMBER, None, 1, 1, to_money(10)),
            (JANUARY, None, 4, 2, to_money(123)),
            (MARCH, "At Risk", 2, 1, to_money(-150)),
            (date(2025, 6, 1), None, 1, 1, to_money(5)),
            (date(2025, 7, 1), None, 1, 1, to_money(7)),
        ],
    )


def test_revenue_bridge(gives):
    movements = [
        (DECEMBER, "new", 1, 0, 10),
        (JANUARY, "new", 2, 0, 120),
        (JANUARY, "lapsed", 1, 10, 0),
        (FEBRUARY, "lapsed", 2, 120, 0),
        (MARCH, "returned", 1, 0, 50),
        (APRIL, "lapsed", 1, 50, 0),
        (date(2025, 6, 1), "returned", 1, 0, 5),
        (date(2025, 7, 1), "grew", 1, 5, 7),
    ]
    gives(
        """month_start date, movement string, customers bigint, previous_revenue decimal(22,2), revenue decimal(22,2),
        revenue_change decimal(22,2)""",
        [
            (
                *fields,
                to_money(previous),
                to_money(current),
                to_money(current - previous),
            )
            for *fields, previous, current in movements
        ],
    )


def test_repurchase_survival(gives):
    gives(
        "value_tier string, days int, spells bigint, returned bigint, still_silent double",
        [
            ("Low Value", 10, 5, 1, 0.8),
            ("Low Value", 50, 4, 1, 0.6),
            ("Low Value", 539, 2, 1, 0.3),
        ],
    )


def test_unusual_activity_days(gives):
    daily_purchases = [
        make_purchase_row(n, 1, str(JANUARY + timedelta(n)), 1, None) for n in range(28)
    ]
    gives(
        "country string, purchase_day date, buyers bigint, usual_buyers double, deviation double, direction string",
        [
            (None, date(2024, 1, 29), 0, 1.0, 0.0, "drop"),
            ("A", date(2024, 1, 29), 1, 1 / 28, sqrt(1 / 28), "spike"),
        ],
        purchases=[
            *daily_purchases,
            make_purchase_row(30, 1, "2024-01-01", 1),
            make_purchase_row(31, 1, "2024-01-29", 1),
        ],
    )


def test_segment_journeys(gives):
    segment_sequences = ["ABA"] * 5 + ["ACB", "A", "A"]
    monthly_segments = [
        (customer_id, month, segment)
        for customer_id, sequence in enumerate(segment_sequences)
        for month, segment in enumerate(sequence, 1)
    ]
    gives(
        "pattern array<string>, customers bigint, support double, confidence double",
        [
            (["A", "B"], 6, 6 / 8, 6 / 8),
            (["A", "A"], 5, 5 / 8, 5 / 8),
            (["B", "A"], 5, 5 / 8, 5 / 6),
            (["A", "B", "A"], 5, 5 / 8, 5 / 6),
        ],
        rfm_updates=[
            update(
                update_id,
                f"2024-0{month}-01",
                customer_id=customer_id,
                customer_segment=segment,
            )
            for update_id, (customer_id, month, segment) in enumerate(monthly_segments)
        ],
    )


def test_customer_profile_job(gives):
    export_date = date(2023, 12, 31)
    gives(
        """customer_id bigint, country string, customer_segment string, frequency int, recency int, monetary double,
        scored_on date, value_tier string, loyalty_pattern string, anomaly_flag string, shop_frequency bigint,
        shop_recency int, shop_monetary double, purchases_since_score bigint, flag_outdated boolean""",
        [
            (
                1,
                "A",
                "At Risk",
                5,
                10,
                0.0,
                date(2024, 2, 29),
                "Low Value",
                "At Risk",
                ZERO_SPEND,
            )
            + (3, 486, -50.0, 1, False),
            (
                3,
                "B",
                "About To Sleep",
                4,
                181,
                6000.0,
                export_date,
                "Premium",
                "At Risk",
                INACTIVE,
                2,
                0,
                25.0,
                2,
                True,
            ),
            (
                6,
                "B",
                "NA",
                None,
                10,
                None,
                export_date,
                "Low Value",
                "Lost",
                "NORMAL",
                None,
                None,
                None,
                0,
                False,
            ),
        ],
        where="customer_id IN (1, 3, 6)",
    )
