"""Tests that loads, merges, deletes and compaction rerun safely and leave unaffected data intact."""

import pytest
from pyspark.sql.functions import col, udf

from quayside.errors import ConfigError, ContractError, SchemaChangeError
from quayside.operators.reconcile import plan_command
from quayside.operators.versions import get_current_state, find_null_key_rows
from quayside.plans import incremental
from quayside.plans.ledger import Ledger, sync_from_replica
from quayside.plans.loads import (
    append_with_sequential_ids,
    load_conforming,
    load_with_defaults,
    write_table,
)
from quayside.plans.maintenance import compact_log, delete_rows, soft_delete, sync_table
from quayside.plans.snapshots import take_snapshot
from quayside.schema.specs import TableSpec, Versioning
from quayside.sources.tables import Layout
from tests.builders import LOG_SCHEMA, day, with_failure_at
from tests.compare import assert_rows

SCHEMA = "id bigint, part int"
PARTITIONED_LAYOUT = Layout(partition_by="part")


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("keep", [(1,)]), ("replace", [(2, 2)]), ("truncate", [(2,)])],
)
def test_write_modes_on_existing_table(warehouse, frame, mode, expected):
    table = warehouse.table("t")
    write_table(table, frame([(1,)], "id bigint"), mode)
    write_table(table, frame([(2, 2)], SCHEMA), mode)
    assert_rows(table.read(), expected)


def test_strict_load_fails_on_invalid_row_and_writes_nothing(warehouse, frame):
    df = frame([("1",), ("-1",)], "n string")
    target = warehouse.table("t")
    with pytest.raises(ContractError, match="n:range"):
        load_conforming(df, TableSpec.of("t", {"n": "UInt8"}), target)
    assert not target.exists


def test_keep_nulls_preserves_source_nulls(warehouse, frame):
    df = frame([(None,)], "n int")
    spec = TableSpec.of("t", {"n": "Int32"})
    for keep_nulls in (True, False):
        load_with_defaults(warehouse.table("t"), df, spec, day(1), keep_nulls)
    assert_rows(warehouse.read("t"), [(None,), (0,)])


def test_ids_stay_sequential_across_empty_and_nonempty_loads(warehouse, frame):
    for names in ("", "ba", "", "c"):
        append_with_sequential_ids(
            warehouse.table("t"), frame([(name,) for name in names], "n string"), ["n"]
        )
    assert_rows(warehouse.read("t"), [("a", 1), ("b", 2), ("c", 3)])


def test_merge_moves_rows_and_rewrites_only_affected_partitions(warehouse, frame):
    table = warehouse.store(
        "t", frame([(1, 1), (2, 2), (3, 3), (None, 3)], SCHEMA), PARTITIONED_LAYOUT
    )
    original_files = table.read([2]).inputFiles()
    batch = [(1, 8, 1, False), (1, 4, 2, None), (3, None, 1, True), (None, 5, 1, False)]
    for _ in range(2):
        batch_df = frame(batch, f"{SCHEMA}, n int, gone boolean")
        assert incremental.merge(table, batch_df, ["id"], ["n"], "gone") == 3
        assert_rows(table.read(), [(1, 4), (2, 2), (None, 5)])
    assert table.read([2]).inputFiles() == original_files


def test_failed_merge_leaves_table_unchanged(warehouse, frame):
    table = warehouse.store("t", frame([(1, 1)], SCHEMA))
    with pytest.raises(Exception, match="task lost"):
        incremental.merge(
            table, with_failure_at(frame([(1, 2), (2, 2)], SCHEMA), 2), ["id"]
        )
    assert_rows(table.read(), [(1, 1)])


def test_insert_overwrite_rejects_unpartitioned_table(warehouse, frame):
    table = warehouse.store("t", frame([(1, 1)], SCHEMA))
    with pytest.raises(ConfigError, match="no partitions"):
        incremental.insert_overwrite(table, frame([(2, 2)], SCHEMA))


def test_re_adding_dropped_column_does_not_restore_old_values(warehouse, frame):
    table = warehouse.store("t", frame([(1, 1)], SCHEMA))
    with pytest.raises(
        SchemaChangeError, match=r"added \['name'\], removed \['part'\]"
    ):
        incremental.append(table, frame([(2, "x")], "id bigint, name string"), "fail")
    incremental.append(table, frame([(2,)], "id bigint"), "sync_all_columns")
    incremental.append(
        table, frame([(3, "x")], "id bigint, part string"), "append_new_columns"
    )
    assert_rows(table.read(), [(1, None), (2, None), (3, "x")])


def test_delete_rewrites_only_partitions_with_matching_rows(warehouse, frame):
    table = warehouse.store(
        "t", frame([(1, 1), (8, 2), (9, 3), (None, 3)], SCHEMA), PARTITIONED_LAYOUT
    )
    original_files = table.read([1]).inputFiles()
    delete_rows(table, col("id") > 5)
    assert_rows(table.read(), [(1, 1), (None, 3)])
    assert (
        table.partitions() == ["1", "3"]
        and table.read([1]).inputFiles() == original_files
    )
    folders = table.folders()
    delete_rows(table, col("id") > 5)
    assert table.folders() == folders


def test_soft_delete_is_idempotent_and_matches_only_latest_versions(warehouse, frame):
    rows = [(1, 5, 3, 0, day(1)), (2, 5, 1, 0, day(1)), (2, 6, 2, 0, day(1))]
    log = warehouse.store("log", frame(rows, LOG_SCHEMA))
    (original_folder,) = log.folders()
    for _ in range(2):
        soft_delete(log, col("value") == 5, day(9))
    assert_rows(log.read(), [*rows, (1, None, 4, 1, day(9))])
    assert original_folder in log.folders()


def test_compaction_retains_tombstones_to_suppress_late_versions(warehouse, frame):
    df = frame(
        [(1, 1, 1, 0, day(1)), (1, 1, 5, 1, day(2)), (2, 2, 1, 0, day(3))], LOG_SCHEMA
    )
    log = warehouse.store("log", df.union(df), Layout(partition_by="value"))
    open_partition_files = log.read([2]).inputFiles()
    for _ in range(2):
        compact_log(log, [1])
    assert (
        log.read([1]).count() == 1
        and log.read([2]).inputFiles() == open_partition_files
    )
    log.append(frame([(1, 1, 3, 0, day(9))], LOG_SCHEMA))
    assert_rows(get_current_state(log.read()).select("id"), [(2,)])


@pytest.mark.parametrize("allowed", [True, False])
def test_null_key_row_is_rejected_unless_allowed(frame, allowed):
    log_df = frame([(1, None, 1, 0, day(1))], LOG_SCHEMA)
    versioning = Versioning(("id", "value"), allow_nullable_key=allowed)
    assert get_current_state(log_df, versioning).count() == int(allowed)
    rejected_df = find_null_key_rows(log_df, versioning).select("reasons")
    assert_rows(rejected_df, [] if allowed else [(["value:null"],)])


def test_sync_from_replica_recovers_from_crash_and_is_idempotent(
    warehouse, frame, monkeypatch
):
    def fail(*args, **kwargs):
        raise OSError("process lost")

    model = warehouse.table("model")
    ledger = Ledger(warehouse.table("ledger"))
    log = [(1, 1, 1, 0, day(1)), (2, 2, 5, 0, day(1)), (3, 3, 1, 0, day(1))]
    sync_from_replica(model, ledger, frame(log, LOG_SCHEMA))
    log += [(1, None, 9, 1, day(2)), (2, 0, 4, 0, day(2))]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(model, "overwrite", fail)
        sync_from_replica(model, ledger, frame(log, LOG_SCHEMA))
    log += [(1, 8, 8, 0, day(3)), (3, 4, 2, 0, day(3))]
    sync_results = [
        sync_from_replica(model, ledger, frame(log, LOG_SCHEMA)) for _ in range(3)
    ]
    assert_rows(sync_results[0], [(1, "delete", 9), (2, "none", 5)])
    assert_rows(sync_results[1], [(1, "none", 9), (3, "update", 2)])
    assert_rows(sync_results[2], [])
    assert_rows(model.read().select("id", "value"), [(2, 2), (3, 4)])


def test_snapshot_is_idempotent(warehouse, frame):
    history = warehouse.table("history")
    for part, snapshot_time in [(1, day(1)), (2, day(2)), (2, day(2)), (1, day(1))]:
        take_snapshot(history, frame([(1, part)], SCHEMA), ["id"], snapshot_time)
    periods_df = history.read().select("part", "valid_from", "valid_to")
    assert_rows(periods_df, [(1, day(1), day(2)), (2, day(2), None)])


@pytest.mark.parametrize(("prune", "surplus"), [(True, []), (False, [(3, 3)])])
def test_sync_table_is_idempotent(warehouse, frame, prune, surplus):
    table = warehouse.store("t", frame([(1, None), (2, 2), (3, 3)], SCHEMA))
    desired = [(1, None), (2, None), (4, 4)]
    sync_table(table, frame(desired, SCHEMA), ["id"], prune)
    assert_rows(table.read(), desired + surplus)
    rerun_df = sync_table(table, frame(desired, SCHEMA), ["id"], prune)
    assert_rows(
        rerun_df.select("action"), [("unchanged",)] * 3 + [("keep",)] * len(surplus)
    )


@pytest.mark.parametrize(
    ("command", "selected", "existing", "plan"),
    [
        ("deploy", "", "", {}),
        ("deploy", "ab", "", {"a": "create", "b": "create"}),
        ("deploy", "ab", "ab", {"a": "resume", "b": "resume"}),
        ("deploy", "ab", "a", {"a": "resume", "b": "create"}),
        ("delete", "ac", "ab", {"a": "delete"}),
        ("pause", "", "ab", {}),
        ("pause", "aa", "ab", {"a": "pause"}),
        ("resume", "ab", "ab", {"a": "resume", "b": "resume"}),
        ("resume", "acd", "ab", {"c": "not_found", "d": "not_found"}),
    ],
)
def test_bulk_commands_act_on_selected_keys_only(
    frame, command, selected, existing, plan
):
    dfs = [
        frame([(name,) for name in names], "name string")
        for names in (selected, existing)
    ]
    assert_rows(plan_command(command, *dfs), plan.items())
    with pytest.raises(ConfigError):
        plan_command(command.upper(), *dfs)


def test_retrying_partial_load_creates_no_duplicates(warehouse, frame, monkeypatch):
    def fail(*args, **kwargs):
        raise OSError("connection lost")

    target = warehouse.table("target")
    quarantine = warehouse.table("quarantine")
    df = frame([("1",), ("x",)], "n string")
    load_args = df, TableSpec.of("t", {"n": "UInt8"}), target, quarantine
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(target, "replace", fail)
        load_conforming(*load_args)
    for load_count in (1, 2):
        load_conforming(*load_args)
        assert (target.read().count(), quarantine.read().count()) == (
            load_count,
            load_count,
        )


def test_load_with_quarantine_reads_each_row_once(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_read(value):
        rows_read.add(1)
        return str(value)

    df = spark.range(254, 258).select(count_read("id").alias("n"))
    target = warehouse.table("target")
    quarantine = warehouse.table("quarantine")
    load_conforming(df, TableSpec.of("t", {"n": "UInt8"}), target, quarantine)
    assert_rows(target.read(), [(254,), (255,)])
    assert_rows(quarantine.read(), [("256", ["n:range"]), ("257", ["n:range"])])
    assert rows_read.value == 4
