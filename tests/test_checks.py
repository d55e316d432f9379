"""Tests for data quality and freshness checks."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from quayside.errors import ConfigError, RunFailedError
from quayside.frames import literal_rows
from quayside.functions.times import DAY
from quayside.operators.freshness import FreshnessCheck
from quayside.operators.quality import DataTest, failing_rows
from quayside.plans.checks import run_tests, store_failing_rows
from quayside.scratch import materialize
from tests.builders import day
from tests.compare import assert_rows, get_physical_plan, collect_sorted_rows
from tests.hostile import build_stress_session

SCHEMA = "id int, parent int"
PARENT_RELATIONSHIP = {"to": "parents", "field": "key"}
TICK = timedelta(microseconds=1)

# Each case is (data test, expected failure count, IDs of the failing rows).
CASES = [
    (DataTest("a", "not_null", "t", "parent"), 2, [4, 5]),
    (DataTest("b", "unique", "t", "parent"), 1, [2, 3]),
    (DataTest("c", "unique_key", "t", "parent"), 2, [2, 3, 4, 5]),
    (DataTest("d", "unique", "t", ["id", "parent"]), 0, []),
    (DataTest("e", "accepted_values", "t", "parent", {"values": [9]}), 1, [1]),
    (DataTest("f", "range", "t", "id", {"min": 2, "max": 4}), 2, [1, 5]),
    (DataTest("g", "expression", "t", arguments={"holds": "id < parent"}), 1, [1]),
    (DataTest("h", "relationships", "t", "parent", PARENT_RELATIONSHIP), 2, [2, 3]),
    (
        DataTest(
            "i",
            "related_expression",
            "t",
            "parent",
            PARENT_RELATIONSHIP | {"holds": "false"},
        ),
        1,
        [1],
    ),
]
TESTS = [test for test, _, _ in CASES]

LINE_SCHEMA = "parent int, line int, amount int, note string"
WITHIN_LIMIT_ARGS = PARENT_RELATIONSHIP | {
    "holds": "amount <= coalesce(related.most, 0)"
}
KEY_DATA_TESTS = [
    DataTest("once", "unique", "lines", ["line", "parent"]),
    DataTest("keyed", "unique_key", "lines", ["parent", "line"]),
    DataTest("known", "relationships", "lines", "parent", PARENT_RELATIONSHIP),
    DataTest("limited", "related_expression", "lines", "parent", WITHIN_LIMIT_ARGS),
]
VALUE_DATA_TESTS = [
    DataTest("filled", "not_null", "lines", ["parent", "line"]),
    DataTest("listed", "accepted_values", "lines", "line", {"values": [1]}),
    DataTest("modest", "range", "lines", "amount", {"min": 2, "max": 3}),
]


@pytest.fixture
def tables(warehouse, frame):
    warehouse.store("t", frame([(1, 1), (2, 9), (3, 9), (4, None), (5, None)], SCHEMA))
    warehouse.store("parents", frame([(1,), (None,)], "key int"))


def test_all_data_tests_run_despite_failures_and_errors(warehouse, tables):
    invalid = [
        DataTest("x", "not_null", "t", "typo"),
        DataTest("y", "unique", "absent", "id"),
    ]
    outcome = run_tests(warehouse, [*invalid, *TESTS])
    expected = [
        (test.name, count, "fail" if count else "pass") for test, count, _ in CASES
    ]
    assert_rows(
        outcome.results, [*expected, ("x", None, "error"), ("y", None, "error")]
    )
    with pytest.raises(RunFailedError, match="a, b, c, e, f, g, h, i, x, y"):
        outcome.raise_for_failures()


def test_failing_rows_overwrite_previous_run(warehouse, frame, tables):
    stored = store_failing_rows(warehouse, TESTS)
    for test, _, ids in CASES:
        assert sorted(row.id for row in stored[test.name].read().collect()) == ids
    warehouse.store("t", frame([(7, None)], SCHEMA))
    assert_rows(store_failing_rows(warehouse, TESTS[:1])["a"].read(), [(7, None)])


def test_checks_on_same_key_shuffle_full_rows_once(warehouse, hot_frame, monkeypatch):
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan)
    lines = hot_frame([(n // 3, n % 2, n, f"note {n}") for n in range(12)], LINE_SCHEMA)
    parents = hot_frame([(0, 1), (1, 9)], "key int, most int")
    store_failing_rows(
        warehouse, KEY_DATA_TESTS, {"lines": lines, "parents": parents}.get
    )
    exchanges = re.findall(r"\) Exchange\nInput.*", "".join(plans))
    assert len([columns for columns in exchanges if "note" in columns]) == 1


@pytest.mark.parametrize("hot", [[], [1, None, 7]])
def test_batched_key_checks_match_individual_results(warehouse, hot_frame, hot):
    keys = [1, 2, 3, 4, 7, 8, None] * 5 + hot * 10
    lines = [
        (key, [1, None, 2][n // 7 % 3], n % 5 or None, "same")
        for n, key in enumerate(keys)
    ]
    parents = [(1, 2), (2, 1), (2, 1), (2, 3), (3, None), (4, 9), (None, 0)]
    lines = hot_frame(lines, LINE_SCHEMA)
    parents = hot_frame(parents, "key int, most int")
    get_table = {"lines": lines, "parents": parents}.get
    stored = store_failing_rows(warehouse, KEY_DATA_TESTS, get_table)
    assert list(stored) == [test.name for test in KEY_DATA_TESTS]
    for test in KEY_DATA_TESTS:
        expected = collect_sorted_rows(failing_rows(test, get_table))
        assert expected
        assert_rows(stored[test.name].read(), expected)


@pytest.mark.parametrize(("hot", "scans"), [([], 1), ([1], 2)])
def test_scan_count_does_not_grow_with_number_of_checks(
    warehouse, hot_frame, written_plans, tmp_path, hot, scans
):
    lines = [(key, n % 2, n, "same") for n, key in enumerate([0, 1, 2] * 2 + hot * 20)]
    lines = materialize(hot_frame(lines, LINE_SCHEMA), str(tmp_path / "tested"))
    parents = hot_frame([(0, 1), (1, 9)], "key int, most int")
    get_table = {"lines": lines, "parents": parents}.get
    store_failing_rows(warehouse, [*VALUE_DATA_TESTS, *KEY_DATA_TESTS], get_table)
    assert len(re.findall("Location: .*/tested]", "".join(written_plans))) == scans


def test_single_join_is_still_broadcast_with_value_checks(
    warehouse, frame, written_plans
):
    lines = frame([(1, 1, 5, "same")], LINE_SCHEMA)
    parents = frame([(1, 2)], "key int, most int")
    get_table = {"lines": lines, "parents": parents}.get
    store_failing_rows(warehouse, [KEY_DATA_TESTS[-1], *VALUE_DATA_TESTS], get_table)
    assert ") Exchange" not in "".join(written_plans)


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
@pytest.mark.parametrize(
    "keys", [[], [1, 2, 7, None] * 5, [1, 3] * 5 + [2, 7, None] * 15]
)
def test_batched_value_checks_match_individual_results(
    spark, warehouse, broadcast, keys
):
    session = build_stress_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    lines = [
        (key, [1, None, 2][n // 4 % 3], n % 5 or None, None)
        for n, key in enumerate(keys)
    ]
    parents = [(1, 2), (2, 1), (2, 1), (2, 3), (3, None), (None, 0)]
    get_table = {
        "lines": literal_rows(session, lines + lines[:4], LINE_SCHEMA),
        "parents": literal_rows(session, parents, "key int, most int"),
    }.get
    tests = [
        *VALUE_DATA_TESTS,
        *KEY_DATA_TESTS,
        DataTest("other", "not_null", "parents", "most"),
    ]
    stored = store_failing_rows(warehouse, tests, get_table)
    for test in tests:
        assert_rows(
            stored[test.name].read(), collect_sorted_rows(failing_rows(test, get_table))
        )


@pytest.mark.parametrize(
    ("kind", "column"), [("pretty", "id"), ("range", "id"), ("unique", ())]
)
def test_rejects_invalid_data_test_config(kind, column):
    with pytest.raises(ConfigError):
        DataTest("name", kind, "t", column)


@pytest.mark.parametrize(
    ("loaded_at", "status"),
    [
        (day(11), "pass"),
        (day(9), "pass"),
        (day(9) - TICK, "warn"),
        (day(8), "warn"),
        (day(8) - TICK, "error"),
        (None, "error"),
    ],
)
def test_freshness_thresholds_have_microsecond_precision(frame, loaded_at, status):
    df = frame([(loaded_at,), (None,)], "at timestamp_ntz")
    age = loaded_at and (day(10) - loaded_at).total_seconds()
    result = FreshnessCheck(day(10), DAY, 2 * DAY).of(df, "t", "at")
    assert_rows(result, [("t", loaded_at, age, status)])


def test_runtime_error_in_one_data_test_does_not_affect_others(warehouse, frame):
    warehouse.store("t", frame([(0, None), (1, 1)], SCHEMA))
    divide_by_zero = DataTest(
        "dividing", "expression", "t", arguments={"holds": "1 / id > 0"}
    )
    outcome = run_tests(
        warehouse, [divide_by_zero, DataTest("filled", "not_null", "t", "parent")]
    )
    assert_rows(outcome.results, [("dividing", None, "error"), ("filled", 1, "fail")])
