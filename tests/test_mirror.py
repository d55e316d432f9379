"""Tests that CDC mirrors apply changes exactly once, regardless of when they are interrupted."""

import json
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from quayside.errors import ConfigError
from quayside.operators.changes import CHANGE_SCHEMA
from quayside.schema.specs import TableSpec
from quayside.sources.warehouse import Warehouse
from quayside.streaming.drift import check_drift, repair_drift
from quayside.streaming.feeds import write_to_inbox
from quayside.streaming.mirror import Mirror, run_mirror
from quayside.streaming.mirror_config import MirrorConfig, TableMapping
from tests.builders import change, day, with_failure_at
from tests.compare import assert_rows

USERS = TableSpec.of("users", {"id": "Int64", "name": "String", "age": "Int16"})
SOURCE_SCHEMA = "id bigint, name string, age smallint, password string"


@pytest.fixture
def sources(frame):
    # The passwords are dummy test values.
    return {
        "public.users": frame([(1, "a", 10, "pw"), (2, "b", None, "pw")], SOURCE_SCHEMA)
    }


@pytest.fixture
def installed(warehouse, sources):
    """Return a factory that installs a mirror of the users table with the given settings."""

    def install(mapping_options: dict | None = None, **settings) -> Mirror:
        mappings = [TableMapping("public.users", "users", **(mapping_options or {}))]
        config = MirrorConfig("m", mappings, **settings)
        return run_mirror(warehouse, config, [USERS], sources, run_time=day(1))

    return install


@pytest.fixture
def send(warehouse, frame):
    """Return a function that writes one file of changes to the feed and returns the feed path."""
    return lambda *changes: write_to_inbox(
        warehouse, "feed", frame(changes, CHANGE_SCHEMA).coalesce(1)
    )


def live(mirror: Mirror, *columns: str):
    return mirror.replicas["users"].current().select("id", *(columns or ["name"]))


def held_back(mirror: Mirror):
    return mirror.quarantine.read().select("lsn", "reason", "raw_values", "stored")


def versions(mirror: Mirror) -> list[int]:
    return sorted(row._version for row in mirror.replicas["users"].log().collect())


def test_reports_all_invalid_mappings_before_writing(warehouse, sources):
    mappings = [
        TableMapping('app."public"."users"', "`app`.`users`"),
        TableMapping("public.missing", "users"),
        TableMapping("public.users", "undeclared"),
        TableMapping("a.b.c.d", "users", replica_identity="most"),
        TableMapping("users", "users", key="number"),
    ]
    with pytest.raises(
        ConfigError, match="public.missing.*undeclared.*a.b.c.d.*most.*number"
    ):
        run_mirror(warehouse, MirrorConfig("m", mappings), [USERS], sources)
    assert warehouse.names() == []


def test_mirror_does_not_modify_table_it_does_not_own(spark, warehouse, sources):
    table = warehouse.store("users", spark.range(1))
    mirror = Mirror(
        warehouse, MirrorConfig("m", [TableMapping("users", "users")]), [USERS]
    )
    for load in (mirror.install, mirror.resync):
        with pytest.raises(ConfigError, match="other tables"):
            load(sources)
    mirror.uninstall()
    assert_rows(table.read(), [(0,)])


def test_batch_skips_empty_writes(installed, send):
    mirror = installed()
    mirror.catch_up(send(change(5, "D", 1)))
    assert mirror.quarantine.folders() == []


def test_snapshot_stores_only_declared_and_metadata_columns(spark, installed):
    replica = installed(soft_delete_column="gone", synced_at_column="seen").replicas[
        "users"
    ]
    stored_df = spark.read.parquet(*replica.table.folders())
    assert stored_df.columns == ["id", "name", "age", "seen", "gone", "_version"]
    assert_rows(stored_df, [(1, "a", 10, day(1), 0, 0), (2, "b", None, day(1), 0, 0)])
    assert replica.excluded == ["password"]


def test_install_is_idempotent(installed, send):
    mirror = installed()
    mirror.catch_up(send(change(5, "D", 1)))
    folders = mirror.replicas["users"].table.folders()
    mirror.install(sources=None)
    assert installed().replicas["users"].table.folders() == folders


def test_interrupted_snapshot_resumes_with_missing_tables(warehouse, sources):
    mappings = [TableMapping("users", "users"), TableMapping("staff", "staff")]
    config = MirrorConfig("m", mappings, initial_snapshot_only=True)
    mirror = Mirror(warehouse, config, [USERS, TableSpec("staff", USERS.columns)])
    with pytest.raises(Exception, match="task lost"):
        mirror.install(
            {**sources, "public.staff": with_failure_at(sources["public.users"], 2)}
        )
    assert mirror.state == "missing"
    mirror.install({**sources, "public.staff": sources["public.users"]})
    assert [replica.log().count() for replica in mirror.replicas.values()] == [2, 2]
    with pytest.raises(ConfigError, match="only takes a snapshot"):
        mirror.start("anywhere")


def test_late_and_duplicate_changes_do_not_overwrite_newer_versions(installed, send):
    mirror = installed(max_batch_size=2)
    send(change(9, "D", 1), change(8, "U", 2, {"name": "new"}))
    send(change(3, "U", 1, {"name": "late"}), change(8, "U", 2, {"name": "new"}))
    mirror.catch_up(
        send(change(4, "U", 2, {"name": "late"}), change(7, "I", 3, {}, table="other"))
    )
    assert mirror.replicas["users"].table.properties["batches"] == 3
    assert_rows(live(mirror), [(2, "new")])
    assert_rows(mirror.status(), [("users", 2, 1, 9, day(1))])


def test_restart_does_not_reprocess_snapshot_or_batches(
    spark, warehouse, installed, send
):
    original = installed()
    original.catch_up(send(change(5, "U", 1, {"name": "x"})))
    feed = send(change(6, "D", 2))
    for _ in range(2):
        restarted = Mirror(Warehouse(spark, warehouse.root), original.config, [USERS])
        restarted.catch_up(feed)
        assert versions(restarted) == [0, 0, 5, 6]


def test_partially_written_batch_completes_exactly_once(installed, send, monkeypatch):
    def fail(*args):
        raise OSError("connection lost")

    mirror = installed()
    feed = send(change(5, "U", 1, {"name": "x"}), change(6, "U", 1, "{"))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="connection lost"
    ):
        patch.setattr(mirror.quarantine, "append", fail)
        mirror.catch_up(feed)
    assert (versions(mirror), mirror.quarantine.read().count()) == ([0, 0, 5], 0)
    mirror.catch_up(feed)
    assert (versions(mirror), mirror.quarantine.read().count()) == ([0, 0, 5], 1)


def test_skipped_changes_are_quarantined_with_a_reason(installed, send):
    mirror = installed()
    invalid = [
        change(5, "U", 1, '{"name": "cu'),
        change(6, "I", 3),
        change(7, "U", 1, {"age": "x"}),
    ]
    mirror.catch_up(send(*invalid, change(8, "D", 2, "junk")))
    assert_rows(live(mirror), [(1, "a")])
    assert_rows(
        mirror.quarantine.read().select("lsn", "destination", "reason"),
        [
            (5, "users", "unreadable"),
            (6, "users", "unreadable"),
            (7, "users", "wrong_type"),
        ],
    )


def test_applies_only_inserts_without_replica_identity(installed, send):
    mirror = installed({"replica_identity": "nothing"}, do_initial_snapshot=False)
    mirror.catch_up(send(change(5, "I", 3, {"name": "c"}), change(6, "D", 3)))
    assert_rows(live(mirror), [(3, "c")])
    assert_rows(
        mirror.quarantine.read().select("lsn", "reason"), [(6, "no_replica_identity")]
    )


@pytest.mark.parametrize(("honour", "stale"), [(True, []), (False, [(1, "a")])])
def test_key_update_deletes_old_key_only_when_enabled(installed, send, honour, stale):
    mirror = installed(honour_key_updates=honour)
    mirror.catch_up(send(change(5, "U", 9, {"name": "moved"}, old_id=1)))
    assert_rows(live(mirror), [*stale, (2, "b"), (9, "moved")])


def test_stores_defaults_when_keep_nulls_is_disabled(installed, send):
    mirror = installed(keep_nulls=False)
    mirror.catch_up(send(change(5, "U", 1, {})))
    assert_rows(live(mirror, "name", "age"), [(1, "", 0), (2, "b", 0)])


@pytest.mark.parametrize(
    ("as_text", "stored"), [(True, ["1.5", "9" * 30]), (False, [Decimal("1.5"), None])]
)
def test_unbounded_numerics_are_stored_as_configured(installed, send, as_text, stored):
    mirror = installed(
        {"unbounded_numerics": ["name"]}, unbounded_numerics_as_text=as_text
    )
    mirror.catch_up(
        send(change(5, "U", 1, {"name": "1.5"}), change(6, "U", 2, {"name": "9" * 30}))
    )
    assert_rows(live(mirror), enumerate(stored, start=1))
    quarantined_rows = [
        (0, "name:not_numeric", '{"id":1,"name":"a","age":10}', True),
        (0, "name:not_numeric", '{"id":2,"name":"b"}', True),
        (6, "name:overflow", '{"id":2,"name":"' + "9" * 30 + '"}', True),
    ]
    assert_rows(held_back(mirror), [] if as_text else quarantined_rows)


def test_schema_evolution_adds_new_columns_unless_excluded(installed, send):
    mirror = installed({"exclude": ["pin"]}, add_new_columns=True)
    mirror.create_views()
    # The secrets are dummy test values.
    row = {"name": "x", "Name": "X", "city": "here", "password": "pw", "pin": 1234}
    mirror.catch_up(send(change(5, "U", 1, row), change(6, "U", 2, '{"ghost": 1, ')))
    mirror.catch_up(send(change(7, "I", 3, {"city": 12})))
    columns = mirror.replicas["users"].table.schema.names
    assert [name for name in columns if name[0] != "_"] == [
        "id",
        "name",
        "age",
        "Name_",
        "city",
    ]
    assert_rows(
        mirror.warehouse.sql("SELECT id, name, Name_, city FROM users_current"),
        [(1, "x", "X", "here"), (2, "b", None, None), (3, None, None, "12")],
    )


@pytest.mark.parametrize("compacted", [False, True])
def test_omitted_long_column_carries_forward_last_value(installed, send, compacted):
    def apply_changes(*changes) -> None:
        mirror.catch_up(send(*changes))
        if compacted:
            mirror.replicas["users"].compact(full=True)

    mirror = installed({"long_columns": ["name"]})
    apply_changes(change(9, "U", 1, {"age": 1}), change(5, "U", 2, {"name": None}))
    assert_rows(live(mirror, "name", "age"), [(1, "a", 1), (2, None, None)])
    apply_changes(change(7, "U", 1, {"name": "late"}), change(8, "U", 2, {"age": 2}))
    assert_rows(live(mirror, "name", "age"), [(1, "late", 1), (2, None, 2)])
    assert versions(mirror) == ([8, 9] if compacted else [0, 0, 5, 7, 8, 9])


def test_resync_is_atomic(installed, send, frame):
    mirror = installed()
    mirror.catch_up(send(change(5, "D", 1)))
    snapshot_df = frame([(1, "back", 1, None), (3, "c", 3, None)], SOURCE_SCHEMA)
    with pytest.raises(Exception, match="task lost"):
        mirror.resync({"public.users": with_failure_at(snapshot_df, 3)}, position=7)
    assert_rows(live(mirror), [(2, "b")])
    mirror.resync({"public.users": snapshot_df}, position=7)
    mirror.catch_up(send(change(5, "D", 1), change(8, "U", 3, {"name": "later"})))
    assert_rows(live(mirror), [(1, "back"), (3, "later")])
    assert versions(mirror) == [0, 0, 8]


def test_uninstall_stops_stream_and_removes_log_and_checkpoint(
    warehouse, installed, send
):
    mirror = installed(flush_interval=timedelta(milliseconds=50))
    feed = send(change(5, "D", 1))
    mirror.create_views()
    query = mirror.start(feed)
    checkpoint_dir = Path(mirror.progress)
    query.processAllAvailable()
    assert mirror.state == "running" and checkpoint_dir.exists()
    assert mirror.uninstall() == []
    assert (
        not query.isActive and not checkpoint_dir.exists() and warehouse.names() == []
    )
    installed().catch_up(feed)
    assert versions(mirror) == [0, 0, 5]


def test_max_batch_size_applies_when_feed_starts_empty(installed, frame, tmp_path):
    mirror = installed(max_batch_size=1, flush_interval=timedelta(milliseconds=50))
    (tmp_path / "feed").mkdir()
    query = mirror.start(str(tmp_path / "feed"))
    changes_df = frame([change(lsn, "D", 1) for lsn in (5, 6, 7)], CHANGE_SCHEMA)
    changes_df.write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "feed"), mode="append"
    )
    query.processAllAvailable()
    mirror.stop()
    assert mirror.replicas["users"].table.properties["batches"] == 3


def test_enforces_declared_ranges_on_snapshot_rows_and_changes(warehouse, frame, send):
    specs = [TableSpec.of("users", {"id": "Int64", "age": "Nullable(UInt8)"})]
    sources = {
        "public.users": frame([(1, 255), (2, -1), (None, 3)], "id bigint, age smallint")
    }
    feed = send(
        change(5, "U", 1, {"age": 99999, "password": "made up"}), change(6, "I", 3, {})
    )
    config = MirrorConfig("m", [TableMapping("users", "users")])
    mirror = run_mirror(warehouse, config, specs, sources, feed)
    mirror.resync(sources, feed=feed)
    assert_rows(live(mirror, "age"), [(1, 255), (3, None)])
    quarantined_rows = [
        (0, "age:range", '{"id":2,"age":-1}', False),
        (0, "id:null", '{"age":3}', False),
        (5, "age:range", '{"id":1,"age":99999}', False),
    ]
    assert_rows(held_back(mirror), quarantined_rows)


def test_supports_composite_string_and_uuid_key_without_row_id(warehouse, send):
    def with_before_image(row: tuple, before_image: dict) -> tuple:
        return (*row[:-1], json.dumps(before_image))

    uuid = "00000000-0000-4000-8000-00000000abcd"
    columns = {
        "team": {"data_type": "String", "primary_key": True},
        "uuid": {"data_type": "UUID", "primary_key": True},
        "age": {"data_type": "Int8", "sort_key": 1},
    }
    key_a, key_b, key_c, key_empty = (
        {"team": team, "uuid": uuid} for team in ("a", "b", "c", "")
    )
    feed = send(
        change(1, "I", 1, {**key_a, "age": 9}),
        change(2, "I", 1, {**key_b, "age": 8}),
        change(3, "I", 1, {**key_empty, "age": 7}),
        with_before_image(
            change(4, "D", 1), {"age": "junk", **key_a, "uuid": uuid.upper()}
        ),
        with_before_image(change(5, "U", 1, {**key_c, "age": 6}), key_b),
        change(6, "D", 1),
    )
    settings = {"do_initial_snapshot": False, "honour_key_updates": True}
    config = MirrorConfig("m", [TableMapping("users", "users")], **settings)
    mirror = run_mirror(warehouse, config, [TableSpec.of("users", columns)], feed=feed)
    replica = mirror.replicas["users"]
    assert_rows(replica.current().select(*columns), [("", uuid, 7), ("c", uuid, 6)])
    assert [row.age for row in replica.log().collect()] == [6, 7, 8, 9, None, None]
    assert_rows(held_back(mirror), [(6, "team:null,uuid:null", "{}", False)])


def test_compaction_rewrites_only_newly_closed_daily_partitions(installed, send):
    mirror = installed()
    replica = mirror.replicas["users"]
    for day_num in (1, 2, 3):
        updates = [
            change(10 * day_num + n, "U", 1, {"name": "x"}, received=day_num)
            for n in (1, 2)
        ]
        mirror.catch_up(send(*updates))
    snapshot_dir, *_, open_day_dir = replica.table.folders()
    replica.compact()
    folders = replica.table.folders()
    assert folders[:2] == [snapshot_dir, open_day_dir] and versions(mirror) == [
        0,
        0,
        22,
        31,
        32,
    ]
    replica.compact()
    assert replica.table.folders() == folders
    assert_rows(live(mirror), [(1, "x"), (2, "b")])


def test_resync_from_old_snapshot_replays_changes(installed, send, sources):
    mirror = installed()
    feed = send(change(5, "D", 1), change(6, "U", 2, {"name": "x"}))
    mirror.catch_up(feed)
    send(change(7, "I", 3, {"name": "c"}))
    run_mirror(
        mirror.warehouse, replace(mirror.config, resync=True), [USERS], sources, feed
    )
    assert_rows(live(mirror), [(2, "x"), (3, "c")])
    assert versions(mirror) == [0, 0, 5, 6, 7]


def test_added_table_is_backfilled_or_rejected_if_changes_expired(
    warehouse, installed, send, sources
):
    def add_staff(position: int) -> Mirror:
        staff_mapping = TableMapping("staff", "staff", snapshot_position=position)
        config = MirrorConfig("m", [*mirror.config.mappings, staff_mapping])
        all_sources = {**sources, "public.staff": sources["public.users"]}
        return run_mirror(
            warehouse,
            config,
            [USERS, TableSpec("staff", USERS.columns)],
            all_sources,
            feed,
        )

    mirror = installed()
    feed = send(change(4, "D", 2, table="public.staff"))
    (expired_file,) = Path(feed).glob("*.parquet")
    mirror.catch_up(send(change(5, "D", 1, table="public.staff"), change(6, "D", 2)))
    expired_file.unlink()
    with pytest.raises(ConfigError, match="after position 3 are no longer available"):
        add_staff(3)
    assert not warehouse.table("staff").exists
    for _ in range(2):
        staff = add_staff(4).replicas["staff"]
        assert_rows(staff.log().select("id", "_version"), [(1, 0), (2, 0), (1, 5)])
    assert versions(mirror) == [0, 0, 6]


def test_drift_check_reports_keys_and_counts(installed, send, frame):
    mirror = installed()
    mirror.catch_up(send(change(5, "D", 3), change(6, "I", 4, {}), change(7, "D", 6)))
    source_rows = [
        (1, "a ", None, None),
        (2, "b", None, None),
        (3, "c", 3, None),
        (5, "e", 5, None),
    ]
    drift = check_drift(mirror, {"public.users": frame(source_rows, SOURCE_SCHEMA)})
    keys = [
        (1, "stale", ["name", "age"], 0),
        (3, "missing", [], 5),
        (4, "surplus", [], 6),
    ]
    assert_rows(drift.keys.drop("destination"), [*keys, (5, "missing", [], None)])
    assert_rows(drift.report, [("users", 4, 2, 1, 1)])


def test_drift_check_reads_clean_source_once(spark, installed):
    def count_read(row: tuple) -> tuple:
        rows_read.add(1)
        return row

    rows_read = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize([(1, "x", 10, None), (3, "c", 3, None)], 2)
    source_df = spark.createDataFrame(rdd.map(count_read), SOURCE_SCHEMA)
    assert_rows(
        check_drift(installed(), {"public.users": source_df}).report,
        [("users", 2, 1, 1, 1)],
    )
    assert rows_read.value == 2


def test_drift_check_reads_only_declared_columns(
    warehouse, installed, sources, written_plans
):
    mirror = installed()
    source_df = warehouse.store("present", sources["public.users"]).read()
    written_plans.clear()
    check_drift(mirror, {"public.users": source_df})
    assert "ReadSchema: struct<id:bigint,name:string,age:smallint>" in written_plans[0]


@pytest.mark.parametrize(
    ("present", "counts"),
    [
        ([], (0, 0, 2, 0)),
        ([(None, "a", 10), (1, "a", 99999)], (2, 0, 2, 0)),
        (
            [(None, "a", 10), (1, "a", 10), (1, "a", 99999), (2, None, None)],
            (4, 0, 0, 1),
        ),
        ([(1, "a", 10), (2, "x", None), (3, "c", 3)] * 2, (6, 2, 0, 2)),
    ],
)
def test_drift_report_counts_rejected_and_duplicate_rows(
    installed, hot_frame, present, counts
):
    source_df = hot_frame(present, "id bigint, name string, age int")
    drift = check_drift(installed(), {"public.users": source_df})
    assert_rows(drift.report, [("users", *counts)])
    assert drift.report.columns == [
        "destination",
        "source_rows",
        "missing",
        "surplus",
        "stale",
    ]
    assert drift.keys.count() == sum(counts[1:])


@pytest.mark.parametrize("ids", [[], [(1,), (2,)]])
def test_empty_key_only_replica_reports_all_rows_missing(warehouse, frame, ids):
    config = MirrorConfig(
        "m", [TableMapping("users", "users")], do_initial_snapshot=False
    )
    mirror = run_mirror(warehouse, config, [TableSpec.of("users", {"id": "Int64"})])
    drift = check_drift(mirror, {"public.users": frame(ids, "id bigint")})
    assert_rows(drift.report, [("users", len(ids), len(ids), 0, 0)])


def test_repair_appends_only_drifted_keys_at_given_log_position(installed, send, frame):
    mirror = installed()
    mirror.catch_up(
        send(change(5, "D", 3), change(6, "I", 4, {}), change(21, "I", 7, {}))
    )
    source_rows = [
        (1, "x", 10, None),
        (2, "b", None, None),
        (3, "c", 3, None),
        (5, "e", 5, None),
    ]
    for _ in range(2):
        repair_drift(
            mirror, {"public.users": frame(source_rows, SOURCE_SCHEMA)}, position=20
        )
        assert_rows(live(mirror), [(1, "x"), (2, "b"), (3, "c"), (5, "e"), (7, None)])
        assert versions(mirror) == [0, 0, 5, 6, 20, 20, 20, 20, 21]
    late_changes = change(8, "U", 1, {"name": "late"}), change(
        9, "U", 4, {"name": "late"}
    )
    mirror.catch_up(send(*late_changes, change(22, "U", 5, {"name": "new"})))
    assert_rows(live(mirror), [(1, "x"), (2, "b"), (3, "c"), (5, "new"), (7, None)])


def test_repair_updates_long_columns_and_preserves_added_columns(
    installed, send, frame
):
    mirror = installed({"long_columns": ["name"]}, add_new_columns=True)
    mirror.catch_up(send(change(5, "U", 1, {"name": "old", "age": 1, "pet": "cat"})))
    repair_drift(
        mirror, {"public.users": frame([(1, "x", 2, None)], SOURCE_SCHEMA)}, position=9
    )
    assert_rows(live(mirror, "name", "age", "pet"), [(1, "x", 2, "cat")])
