"""Compare query results with their reference SQL."""

import pytest

from patronage.queries.catalog import QUERIES, get_reference_sql
from tests.comparison import assert_matches_sql, assert_rows_equal, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not get_reference_sql(name)]


@pytest.mark.parametrize("data_dir", ["retail", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, name, empty_dir
):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_every_reference_query_returns_rows_for_edge_case_tables(awkward_dir):
    assert [
        name
        for name in QUERIES_WITH_SQL
        if not run_sql(get_reference_sql(name), awkward_dir)[1]
    ] == []


@pytest.mark.parametrize(
    "other",
    [
        [(1, 0.5)],
        [(1, 0.5)] * 3,
        [(1, 0.5), (1, 0.5001)],
        [(1, 0.5), (1.0, 0.5)],
        [(1, 0.5), (1, None)],
    ],
)
def test_assert_rows_equal_detects_count_value_type_and_null_mismatches(other):
    with pytest.raises(AssertionError):
        assert_rows_equal([(1, 0.5), (1, 0.5)], other)
