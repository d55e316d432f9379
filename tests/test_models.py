"""Tests for model selection, materialization, auditing and schema export."""

import tomllib
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import isnull

from quayside.errors import ConfigError, RunFailedError
from quayside.plans.audit import AUDIT_TABLE
from quayside.plans.batches import RangeBatches
from quayside.plans.models import Model
from quayside.plans.registry import registry_to_toml, export_schemas
from quayside.plans.runs import run_models, select_models
from quayside.schema.specs import TableSpec
from quayside.sources.tables import Layout
from quayside.sources.warehouse import Warehouse
from tests.compare import assert_rows, get_physical_plan

SCHEMA = "id bigint, value int"
SELECT_ALL_SQL = "SELECT * FROM source"
MODEL_GRAPH = [
    Model("c", SELECT_ALL_SQL, depends_on=["b"], tags=["mart"]),
    Model("b", SELECT_ALL_SQL, depends_on=["a", "source"]),
    Model("a", SELECT_ALL_SQL),
    Model("d", SELECT_ALL_SQL, depends_on=["a"], tags=["mart"]),
    Model("off", SELECT_ALL_SQL, depends_on=["a"], enabled=False),
]


@pytest.fixture
def source(warehouse, frame):
    """Return a function that overwrites the ``source`` table with the given rows."""
    return lambda *rows: warehouse.store("source", frame(rows, SCHEMA))


def statuses(result) -> dict[str, str]:
    return {record.model_name: record.status for record in result.records}


@pytest.mark.parametrize(
    ("select", "exclude", "names"),
    [
        ([], [], "abdc"),
        (["+c"], [], "abc"),
        (["b+"], [], "bc"),
        (["+b+"], [], "abc"),
        (["tag:mart", "a"], ["d"], "ac"),
        ([], ["b+"], "ad"),
        (["off", "nothing"], [], ""),
    ],
)
def test_selectors_return_models_in_dependency_order(select, exclude, names):
    assert select_models(MODEL_GRAPH, select, exclude) == list(names)


def test_rejects_dependency_cycle():
    with pytest.raises(ConfigError, match="depend on each other"):
        select_models(
            [Model("a", "", depends_on=["b"]), Model("b", "", depends_on=["a"])]
        )


@pytest.mark.parametrize(
    "settings",
    [
        {"materialized": "cube"},
        {"materialized": "incremental", "strategy": "merge"},
        {"materialized": "batched"},
        {"materialized": "batched", "batches": RangeBatches("id", 0, 9, 3)},
        {"materialized": "incremental", "strategy": "insert_overwrite"},
        {"stamp_run_id": True},
    ],
)
def test_rejects_invalid_model_settings(settings):
    with pytest.raises(ConfigError):
        Model("m", SELECT_ALL_SQL, **settings)


@pytest.mark.parametrize(
    ("fail_fast", "bystander"), [(True, "skipped"), (False, "success")]
)
def test_failure_skips_downstream_models_until_retry(
    warehouse, source, fail_fast, bystander
):
    source((1, 1))
    broken_graph = [
        replace(m, definition="SELECT typo") if m.name == "b" else m
        for m in MODEL_GRAPH
    ]
    first_run = run_models(warehouse, broken_graph, fail_fast=fail_fast)
    assert statuses(first_run) == {
        "a": "success",
        "b": "error",
        "c": "skipped",
        "d": bystander,
    }
    with pytest.raises(RunFailedError, match="typo"):
        first_run.raise_for_errors()
    retry_run = run_models(warehouse, MODEL_GRAPH, retry=True, threads=2)
    d_status = "success" if fail_fast else "reused"
    assert statuses(retry_run) == {
        "a": "reused",
        "b": "success",
        "c": "success",
        "d": d_status,
    }
    assert_rows(warehouse.read(AUDIT_TABLE), [*first_run.records, *retry_run.records])


def test_contract_violation_leaves_table_unchanged(warehouse, source):
    columns = TableSpec.of("m", {"id": "Int64", "value": "Int32"})
    model = Model("m", SELECT_ALL_SQL, "table", columns=columns, enforce_contract=True)
    source((1, 1))
    run_models(warehouse, [model]).raise_for_errors()
    source((2, 2), (3, None))
    assert "value:null" in run_models(warehouse, [model]).errors["m"]
    string_id_model = replace(model, column_types={"id": "String"})
    assert "m.id is string" in run_models(warehouse, [string_id_model]).errors["m"]
    assert_rows(warehouse.read("m"), [(1, 1)])


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({"strategy": "append", "cursor": "value"}, [(1, 1), (2, 5), (1, 6)]),
        (
            {"strategy": "merge", "unique_key": ["id"], "cursor": "value"},
            [(1, 6), (2, 5)],
        ),
        ({"strategy": "delete_insert", "unique_key": ["id"]}, [(1, 4), (1, 6), (2, 5)]),
        (
            {"strategy": "insert_overwrite", "layout": Layout("id")},
            [(1, 4), (1, 6), (2, 5)],
        ),
    ],
)
def test_incremental_strategies_are_idempotent(warehouse, source, settings, expected):
    model = Model("m", SELECT_ALL_SQL, "incremental", **settings)
    source((1, 1), (2, 5))
    run_models(warehouse, [model]).raise_for_errors()
    source((1, 4), (1, 6))
    for _ in range(2):
        run_models(warehouse, [model]).raise_for_errors()
        assert_rows(warehouse.read("m"), expected)


def test_full_refresh_overwrites_data_and_schema_unless_disabled(warehouse, source):
    model = Model("m", SELECT_ALL_SQL, "incremental", cursor="id")
    source((1, 1))
    run_models(warehouse, [model])
    source((2, 2))
    run_models(warehouse, [replace(model, full_refresh=False)], full_refresh=True)
    assert_rows(warehouse.read("m"), [(1, 1), (2, 2)])
    query = "SELECT id / :by AS x FROM source"
    division_model = Model("m", query, "incremental", column_types={"x": "UInt64"})
    assert run_models(
        warehouse, [division_model], variables={"by": 0}, full_refresh=True
    ).errors
    assert_rows(warehouse.read("m"), [(1, 1), (2, 2)])
    run_models(warehouse, [division_model], variables={"by": 2}, full_refresh=True)
    assert_rows(warehouse.read("m"), [(Decimal(1),)])


def test_view_masking_applies_across_sessions(spark, warehouse, source):
    columns = {
        "id": "Int64",
        "value": {"data_type": "Int32", "masking_policy": "null_mask"},
    }
    source((1, 1))
    run_models(
        warehouse, [Model("m", SELECT_ALL_SQL, columns=TableSpec.of("m", columns))]
    )
    source((2, 2))
    for session_warehouse in (warehouse, Warehouse(spark.newSession(), warehouse.root)):
        assert_rows(session_warehouse.sql("SELECT * FROM m"), [(2, None)])


def test_materialization_can_switch_between_view_and_table(warehouse, source):
    for row_id, materialized in enumerate(["view", "incremental", "view"]):
        source((row_id, 0))
        run_models(
            warehouse, [Model("m", SELECT_ALL_SQL, materialized)]
        ).raise_for_errors()
        assert_rows(warehouse.sql("SELECT id FROM m"), [(row_id,)])


def test_interrupted_batched_build_resumes_from_failed_batch(warehouse, source):
    source(*[(row_id, 1) for row_id in (None, -1, 0, 3, 8, 9, 10)])
    attempted_batches = []

    def fail_third_batch_once(context):
        attempted_batches.append(context.batch.number)
        if attempted_batches == [1, 2, 3]:
            raise OSError("process lost")
        return context.ref("source").select("id")

    model = Model(
        "m",
        fail_third_batch_once,
        "batched",
        batches=RangeBatches("id", 0, 10, 4, "source"),
    )
    assert run_models(warehouse, [model]).errors
    run_models(warehouse, [model]).raise_for_errors()
    assert attempted_batches == [1, 2, 3, 3]
    assert_rows(
        warehouse.read("m"), [(0, 1, 0, 4), (3, 1, 0, 4), (8, 3, 8, 10), (9, 3, 8, 10)]
    )


def test_changing_batch_size_does_not_change_results(warehouse, source):
    source(*[(i, 1) for i in range(7)])
    query = "SELECT id FROM source WHERE id >= :batch_start AND id < :batch_end"
    for batch_size in (3, 100, 4):
        model = Model(
            "m", query, "batched", batches=RangeBatches("id", 0, 7, batch_size)
        )
        run_models(warehouse, [model]).raise_for_errors()
        assert_rows(warehouse.read("m").select("id"), [(i,) for i in range(7)])


def test_snapshot_expires_changed_and_deleted_rows(warehouse, source):
    model = Model("m", SELECT_ALL_SQL, "snapshot", unique_key=["id"])
    for rows in ([(1, 1), (2, None), (3, 3)], [(1, 9), (2, None)]):
        source(*rows)
        run_models(warehouse, [model]).raise_for_errors()
    assert_rows(
        warehouse.read("m").select("id", "value", isnull("valid_to")),
        [(1, 1, False), (1, 9, True), (2, None, True), (3, 3, False)],
    )


def test_exported_schemas_match_project_file_format(warehouse, source):
    source((1, None))
    models = [
        Model("b", SELECT_ALL_SQL, "table"),
        Model("a", "SELECT id `é x` FROM source", "table"),
    ]
    registry = export_schemas(warehouse, models, ["b", "no_model", "a"])
    assert list(tomllib.loads(registry_to_toml(registry.read()))["models"].items()) == [
        ("a", {"columns": {"é x": "Int64"}}),
        ("b", {"columns": {"id": "Int64", "value": "Nullable(Int32)"}}),
    ]


def test_batch_filter_applies_only_to_batch_source(warehouse, source, frame):
    def join_names(context):
        return context.ref("source").join(
            context.ref("names").toDF("value", "name"), "value"
        )

    source((0, 5), (5, 0))
    warehouse.store(
        "names", frame([(0, "zero"), (5, "five")], "id bigint, name string")
    )
    model = Model(
        "m", join_names, "batched", batches=RangeBatches("id", 0, 6, 3, "source")
    )
    run_models(warehouse, [model]).raise_for_errors()
    assert_rows(warehouse.read("m").select("id", "name"), [(0, "five"), (5, "zero")])


def test_batched_full_refresh_is_atomic(warehouse, source):
    query = "SELECT id, 6 DIV value v FROM source WHERE id >= :batch_start AND id < :batch_end"
    model = Model("m", query, "batched", batches=RangeBatches("id", 0, 2, 1))
    for values, expected in (((1, 1), (6, 6)), ((2, 0), (6, 6)), ((2, 3), (3, 2))):
        source(*enumerate(values))
        assert bool(run_models(warehouse, [model], full_refresh=True).errors) == (
            0 in values
        )
        assert_rows(warehouse.read("m").select("id", "v"), enumerate(expected))


def test_undeclared_dependency_is_inferred_from_sql_or_rejected(warehouse, source):
    nested_sql = "WITH n AS (SELECT (SELECT count(*) FROM `Stg`) AS n) SELECT n + :more AS n FROM n"
    shadowing_cte_sql = (
        "WITH mart AS (SELECT id AS mart FROM source) SELECT * FROM mart"
    )
    models = [
        Model("mart", nested_sql, "table"),
        Model("stg", shadowing_cte_sql, "table"),
    ]
    source((1, 1), (2, 2))
    run_models(warehouse, models, variables={"more": 0}).raise_for_errors()
    assert_rows(warehouse.read("mart"), [(2,)])
    undeclared_ref_model = Model("a", lambda context: context.ref("stg"), "table")
    assert (
        "depends_on"
        in run_models(warehouse, [undeclared_ref_model, models[1]]).errors["a"]
    )


def test_column_type_overflow_fails_model(warehouse, source):
    source((1, 255), (2, 256))
    model = Model("m", SELECT_ALL_SQL, "table", column_types={"value": "UInt8"})
    assert "does not fit UInt8" in run_models(warehouse, [model]).errors["m"]


def test_cursor_is_bound_in_sql_and_advances_only_on_commit(warehouse, source):
    query = "SELECT sum(6 DIV value) n FROM source WHERE NOT :is_incremental OR id > :cursor"
    model = Model("m", query, "incremental", cursor="id", cursor_source="source")
    steps = [((1,), [6], "1"), ((1, 0), [6], "1"), *[((1, 2, 3), [6, 5], "3")] * 2]
    for values, expected_totals, expected_cursor in steps:
        source(*enumerate(values, 1))
        run_models(warehouse, [model])
        assert_rows(warehouse.read("m"), [(total,) for total in expected_totals])
        assert warehouse.table("m").properties["cursor"] == expected_cursor
    run_models(warehouse, [model], full_refresh=True)
    assert_rows(warehouse.read("m"), [(11,)])


def test_versioned_merge_scans_only_new_rows_and_ignores_stale_versions(
    warehouse, frame
):
    def read_new_versions(context):
        plans.append(get_physical_plan(context.new_rows("log")))
        return context.new_rows("log")

    settings = {
        "unique_key": ["id"],
        "version": ["v"],
        "deleted": "gone",
        "cursor": "at",
    }
    settings |= {
        "cursor_source": "log",
        "strategy": "merge",
        "layout": Layout.by_key("id"),
    }
    model = Model("m", read_new_versions, "incremental", **settings)
    other_bucket_id = 1 << 20
    plans, folders = [], []
    initial = [
        (1, 5, False, 1),
        (2, 5, True, 1),
        (3, 5, False, 1),
        (other_bucket_id, 5, False, 1),
    ]
    for rows in (
        initial,
        [*initial, (1, 4, False, 2), (2, 4, False, 2), (3, 6, False, 2)],
    ):
        warehouse.store("log", frame(rows, "id bigint, v int, gone boolean, at int"))
        run_models(warehouse, [model]).raise_for_errors()
        folders.append(set(warehouse.table("m").folders()))
    assert_rows(warehouse.read("m"), [(1, 5, 1), (3, 6, 2), (other_bucket_id, 5, 1)])
    assert "GreaterThan(at,1)" in plans[1] and len(folders[0] & folders[1]) == 1
