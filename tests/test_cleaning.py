"""Tests for numeric string parsing and the batch and dashboard cleaning profiles."""

import pytest
from pyspark.sql import functions as F

from patronage.functions.parsing import is_number, parse_number, parse_integer
from patronage.operators import quality, reports
from patronage.operators.cleaning import clean_customers, drop_index_column
from patronage.operators.labelling import enrich_customers
from patronage.rules import BATCH, CHURNED, DASHBOARD, NORMAL
from patronage.sources.deliveries import read_by_header, read_deliveries
from patronage.sources.tables import create_literal_table
from tests.awkward_tables import HEADER
from tests.rows import get_column_values, create_export_df

# Each case is (input string, expected double, expected int, expected bigint). Malformed inputs are synthetic.
NUMBER_PARSING_CASES = [
    ("12", 12.0, 12, 12),
    (" +12 ", 12.0, 12, 12),
    ("2.7", 2.7, 2, 2),
    ("-2.7", -2.7, -2, -2),
    ("5.", 5.0, 5, 5),
    ("-.5", -0.5, 0, 0),
    (" 1.25E+2 ", 125.0, 125, 125),
    ("1e-400", 0.0, 0, 0),
    ("2.99999999999999999999", 3.0, 2, 2),
    (".99999999999999999999", 1.0, 0, 0),
    ("2.9999999999999999999e0", 3.0, 2, 2),
    ("0e50", 0.0, 0, 0),
    ("1e-10000", 0.0, 0, 0),
    ("-7e-" + "9" * 400, 0.0, 0, 0),
    (" -00.0305e+03 ", -30.5, -30, -30),
    ("0." + "0" * 20_000 + "42e20002", 42.0, 42, 42),
    ("-9.223372036854775808e18", -(2.0**63), None, -(2**63)),
    ("2147483647.9", 2147483647.9, 2147483647, 2147483647),
    ("2147483648", 2147483648.0, None, 2147483648),
    ("9007199254740993", 9007199254740992.0, None, 9007199254740993),
    ("9.007199254740993e15", 9007199254740992.0, None, 9007199254740993),
    ("9223372036854775808", 2.0**63, None, None),
    ("1e300", 1e300, None, None),
    *(
        (text, None, None, None)
        for text in (
            None,
            "",
            " ",
            ".",
            "-",
            "1e",
            "1e999",
            "1e999999999",
            "1 2",
            "1\n",
        )
    ),
    *(
        (text, None, None, None)
        for text in ("NaN", "inf", "12d", "0x1p3", "\t1", "1,204.50", "£7", "٣")
    ),
]

# Synthetic input CSV with one data quality issue per line.
DIRTY_FILE = f"""{HEADER}
1,101,12,10,250.5,5,4,1,541,France,Loyal Customers
2,102,3,45,90,5,1,1,511,France,NULL
3,103,3,45,90,5,1,1,511,Spain,
4,104,3,45,90,5,1,1,511,Spain,NA
5,105,4,,300,1,1,1,111,Spain,At Risk
6,106,4,200,,3,1,1,311,Italy,Need Attention
7,107,2.7,301,80,2,1,1,211,Italy,About To Sleep
8,108,5,20,700,5,1,1,511,,New Customers
9,109,6,60,1500,4,1,2,412,"Korea, Republic of",Promising
"""


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_is_strict_and_never_raises(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    text_col = F.col("text")
    input_df = create_literal_table(
        session, [case[:1] for case in NUMBER_PARSING_CASES], "text string"
    ).coalesce(1)
    integer_cols = [
        parse_integer(text_col, integer_type) for integer_type in ("int", "bigint")
    ]
    assert (
        input_df.select(text_col, parse_number(text_col), *integer_cols).collect()
        == NUMBER_PARSING_CASES
    )
    assert input_df.select(is_number(text_col)).collect() == [
        (case[1] is not None,) for case in NUMBER_PARSING_CASES
    ]


@pytest.mark.parametrize("read", [read_deliveries, read_by_header])
@pytest.mark.parametrize(
    ("profile", "kept", "fractional", "countries"),
    [
        (BATCH, [101, 104, 105, 106, 107, 108, 109], (2, CHURNED), 5),
        (DASHBOARD, [101, 107, 108, 109], (2.7, NORMAL), 3),
    ],
)
def test_profiles_clean_the_same_file_differently(
    spark, tmp_path, read, profile, kept, fractional, countries
):
    path = tmp_path / "customers.csv"
    path.write_text(DIRTY_FILE)
    customers_df = enrich_customers(read(spark, str(path)), profile)
    assert get_column_values(customers_df, "customer_id") == kept
    assert (
        customers_df.filter("customer_id = 107")
        .select("frequency", "anomaly_flag")
        .first()
        == fractional
    )
    assert reports.country_count(customers_df, profile).first().countries == countries


@pytest.mark.parametrize("infer", [quality.inferred_schema, quality.column_profile])
def test_schema_inference_ignores_empty_values_and_null_markers(spark, tmp_path, infer):
    (tmp_path / "customers.csv").write_text(
        f"{DIRTY_FILE}10,NA,1,NULL,nan,1,1,x,111,France,Promising\n"
    )
    inferred_types = dict(
        infer(read_deliveries(spark, str(tmp_path)))
        .select("column_name", "inferred_type")
        .collect()
    )
    assert {name for name in inferred_types if inferred_types[name] == "double"} == {
        "frequency",
        "monetary",
    }
    assert {name for name in inferred_types if inferred_types[name] == "string"} == {
        "rank_m",
        "country",
        "customer_segment",
    }


def test_cleaning_preserves_extra_columns_and_reports_missing_columns(spark):
    typed_df = create_export_df(spark, monetary=[1.0])
    string_df = typed_df.select(
        *(F.col(name).cast("string") for name in typed_df.columns),
        F.lit("x").alias("shop.note"),
    )
    assert clean_customers(string_df).columns == string_df.columns
    assert drop_index_column(typed_df).columns == typed_df.columns
    with pytest.raises(ValueError, match="country.*recency"):
        clean_customers(typed_df.drop("recency", "country"))
