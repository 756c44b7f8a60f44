"""Helpers for comparing Spark results with DuckDB results and with expected rows."""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

# Maps DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "varchar[]": "array<string>",
    "timestamp": "timestamp_ntz",
}


@contextmanager
def _open_duckdb_relation(
    statement: str, data_dir: str
) -> Iterator[duckdb.DuckDBPyRelation]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        yield connection.sql(statement)


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the column names and rows."""
    with _open_duckdb_relation(statement, data_dir) as result:
        return result.columns, result.fetchall()


def run_sql_as_pandas(statement: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB statement and return the result as a pandas DataFrame."""
    columns, rows = run_sql(statement, data_dir)
    return pd.DataFrame(rows, columns=columns)


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) if isinstance(value, float) else -math.inf for value in row
    ]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12)
    return type(a) is type(b) and a == b


def assert_rows_equal(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows are equal, including duplicates. Doubles are compared with a small tolerance."""
    actual = list(map(tuple, actual))
    expected = list(map(tuple, expected))
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``df`` matches the statement's schema and rows, and its row order if it ends with ORDER BY."""
    with _open_duckdb_relation(statement, data_dir) as expected:
        expected_types = (
            _SPARK_TYPES.get(name, name)
            for name in map(str.lower, map(str, expected.types))
        )
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        expected_rows = expected.fetchall()
    assert_rows_equal(
        df.collect(), expected_rows, ordered="ORDER BY" in statement.rpartition(")")[2]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
