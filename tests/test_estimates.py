"""Tests that approximate aggregates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import expr

from quayside.jobs import quality
from quayside.operators.estimates import profile_columns, find_frequent_keys
from tests.compare import assert_matches_sql, assert_rows, query_duckdb


def close_to(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_changed_keys(spark, data_dir):
    query = """
        SELECT source_table, commit_ts::DATE AS commit_date, count(*), count(DISTINCT row_id)
        FROM change_feed GROUP BY source_table, ROLLUP (commit_date)"""
    _, exact = query_duckdb(data_dir, query)
    estimated = quality.approx_changed_keys(spark, data_dir).collect()
    assert {row[:3]: row[3] for row in estimated} == {
        row[:3]: close_to(row[3]) for row in exact
    }


def test_column_profile(spark, data_dir):
    profile = quality.approx_column_profile(spark, data_dir).collect()
    assert len(profile) == 23
    for table, column, row_count, null_count, distinct_count in profile:
        count_exprs = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        _, [exact] = query_duckdb(data_dir, f"SELECT {count_exprs} FROM {table}")
        assert (row_count, null_count, distinct_count) == (
            *exact[:2],
            close_to(exact[2]),
        )


def test_lag_percentiles(spark, data_dir):
    query = """
        SELECT source_table, list_sort(list(epoch_us(received_at) - epoch_us(commit_ts)))
        FROM (SELECT DISTINCT * FROM change_feed) GROUP BY source_table"""
    lags_by_table = dict(query_duckdb(data_dir, query)[1])
    for table, count, *estimates, max_lag in quality.approx_lag_percentiles(
        spark, data_dir
    ).collect():
        lags = lags_by_table.pop(table)
        assert (count, max_lag) == (len(lags), lags[-1]) and estimates == sorted(
            estimates
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert bisect_left(lags, estimate) / count <= quantile + 0.005
            assert bisect_right(lags, estimate) / count >= quantile - 0.005
    assert not lags_by_table


def test_hot_keys(spark, data_dir):
    query = """
        SELECT source_table, row_id, count(*) AS deliveries FROM change_feed GROUP BY ALL
        HAVING deliveries * 1000 >= (SELECT count(*) FROM change_feed)"""
    assert_matches_sql(quality.approx_hot_keys(spark, data_dir), data_dir, query)


def test_frequent_keys_are_exact_at_threshold_with_high_cardinality(spark):
    key = expr(
        "CASE WHEN id < 1000 THEN NULL WHEN id < 1999 THEN -1 ELSE id END"
    ).alias("key")
    assert_rows(
        find_frequent_keys(spark.range(100_000).select(key), ["key"], 100),
        [(None, 1000)],
    )


def test_distinct_counts_stay_accurate_beyond_sketch_size(spark):
    df = spark.range(400_000).selectExpr(
        "id", "array(id % 30000) AS list", "int(NULL) AS blank"
    )
    distinct_counts = {
        row.column_name: row.distinct_count for row in profile_columns(df).collect()
    }
    assert distinct_counts == {
        "id": close_to(400_000),
        "list": close_to(30_000),
        "blank": 0,
    }
