"""Tests that skew-aware operators match naive implementations and spread hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    last,
    lit,
    spark_partition_id,
    when,
)

from quayside.errors import ConfigError
from quayside.frames import collect_metadata
from quayside.operators.joins import as_of_join, full_outer_join, lookup_join
from quayside.operators.ordered import (
    Timeline,
    last_seen,
    running_min,
    running_sum,
    with_global_row_number,
)
from quayside.operators.skew import ROWS_PER_TASK_SETTING
from tests.compare import assert_rows, get_physical_plan, collect_sorted_rows
from tests.hostile import build_stress_session


def generate_skewed_rows(seed: int, num_rows: int, hot_keys: list) -> list[tuple]:
    """Generate (key, index) rows, about half of which use one of ``hot_keys``."""
    rng = random.Random(seed)
    return [
        (rng.choice([rng.choice(hot_keys), rng.randrange(30)]), i)
        for i in range(num_rows)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_native_join(hot_frame, how):
    df = hot_frame(generate_skewed_rows(0, 200, [1, 99, None]), "key int, n int")
    lookup_df = hot_frame(
        [(1, -1), (None, 0), *((i, i) for i in range(20))], "key int, m int"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_rows(joined_df, collect_sorted_rows(df.join(lookup_df, "key", how)))


def test_full_outer_join_with_skew_on_both_sides_matches_native_join(hot_frame):
    left_df = hot_frame(generate_skewed_rows(1, 200, [1, 2, 77, None]), "a int, n int")
    right_df = hot_frame(
        generate_skewed_rows(2, 200, [1, 3, 88, None]) * 2, "b int, m int"
    )
    expected_df = left_df.join(right_df, expr("a = b"), "full")
    assert_rows(
        full_outer_join(left_df, right_df, "a", "b"), collect_sorted_rows(expected_df)
    )


def test_split_timeline_matches_window_functions(hot_frame):
    df = hot_frame(generate_skewed_rows(3, 300, [1, None]), "key int, n int")
    sparse_col = when(col("n") % 37 == 0, col("n"))
    timeline = Timeline.of(df, ["key"], ["n"])
    scanned = timeline.forward(a=last_seen(sparse_col), b=running_sum(sparse_col))
    scanned = scanned.backward(c=last_seen(sparse_col), d=running_min(col("b")))
    preceding, following = (
        Window.partitionBy("key")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc("n"), desc("n"))
    )
    expected_df = df.withColumns(
        {
            "a": last(sparse_col, True).over(preceding),
            "b": F.sum(sparse_col).over(preceding),
        }
    )
    expected_df = expected_df.withColumns(
        {"c": last(sparse_col, True).over(following), "d": F.min("b").over(following)}
    )
    assert timeline.is_cut
    assert_rows(scanned.rows, collect_sorted_rows(expected_df))


def test_chained_scans_of_hot_key_read_source_once(spark):
    rows_read = spark.sparkContext.accumulator(0)
    df = build_stress_session(spark).range(60).withColumn("key", lit(1))

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    timeline = Timeline.of(
        df.mapInArrow(count_rows, df.schema), ["key"], ["id"], sample_from=df
    )
    scanned = timeline.forward(a=running_sum(lit(1))).backward(b=running_sum(lit(1)))
    assert_rows(scanned.rows, [(i, 1, i or None, 59 - i or None) for i in range(60)])
    assert timeline.is_cut and rows_read.value == 60


def test_hot_key_can_be_split_into_thousands_of_ranges(spark):
    df = build_stress_session(spark).range(30_000).withColumn("key", lit(1))
    scanned_df = (
        Timeline.of(df, ["key"], ["id"]).forward(passed=running_sum(lit(1))).rows
    )
    assert get_physical_plan(scanned_df).count("CASE WHEN") < 100
    assert scanned_df.filter("passed = id").count() == 29_999


@pytest.mark.parametrize("following", [False, True])
def test_as_of_join_matches_brute_force_search(hot_frame, following):
    events = [
        (key, n % 40 or None) for key, n in generate_skewed_rows(4, 150, [1, None])
    ]
    versions = [
        (key, n % 23 * 2 or None, n)
        for key, n in generate_skewed_rows(5, 150, [1, None])
    ]

    def find_match(key, event_ts):
        candidates = [
            (ts, n)
            for k, ts, n in versions
            if k == key and None not in (key, event_ts, ts)
        ]
        if following:
            match = min(
                [(ts, -n) for ts, n in candidates if ts > event_ts], default=None
            )
        else:
            match = max(
                [(ts, n) for ts, n in candidates if ts <= event_ts], default=None
            )
        return match and {"n": abs(match[1])}

    inputs = hot_frame(events, "key int, at int"), hot_frame(
        versions, "key int, at int, n int"
    )
    joined_df = as_of_join(*inputs, ["key"], "at", ["n"], following)
    assert_rows(
        joined_df,
        [(key, event_ts, find_match(key, event_ts)) for key, event_ts in events],
    )


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_global_row_number(
        session.range(1000), [desc("id")], "place", start=5
    )
    assert_rows(numbered_df, [(i, 1004 - i) for i in range(1000)])


SKEW_OPERATIONS = {
    "lookup": lambda df, keys_df: lookup_join(df, keys_df, ["key"]),
    "outer": lambda df, keys_df: full_outer_join(
        df, keys_df.toDF("other"), "key", "other"
    ),
    "timeline": lambda df, _: Timeline.of(df, ["key"], ["id"])
    .forward(x=running_sum(df.id))
    .rows,
}


@pytest.mark.parametrize("operator", SKEW_OPERATIONS)
def test_hot_key_does_not_cause_partition_skew(spark, operator):
    session = build_stress_session(spark)
    session.conf.set(ROWS_PER_TASK_SETTING, "200")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(40_000).withColumn("key", expr("if(id % 2 = 0, 0, id)"))
    result_df = SKEW_OPERATIONS[operator](df, session.range(40_000).toDF("key"))
    partition_sizes = (
        result_df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
    )
    assert max(partition_sizes.field("counts").to_pylist()) < 40_000 / 4


def test_collect_metadata_enforces_row_limit(spark):
    with pytest.raises(ConfigError, match="more than 5 things"):
        collect_metadata(spark.range(6), "things", limit=5)
