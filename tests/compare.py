"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def query_duckdb(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples, sorted deterministically by value."""
    return sort_rows(tuple(row.asDict(recursive=True).values()) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    """Sort rows that may contain nulls and lists. Floats are inexact, so they only break ties."""

    def sort_key(row: tuple):
        exact_values = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return exact_values, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the DuckDB query result."""
    columns, rows = query_duckdb(data_dir, query)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows(df, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, with scan filters and columns untruncated."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")
