"""Tests for atomic table writes, partitioning, compaction and file cleanup."""

from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, pmod

from quayside.errors import (
    ConcurrentWriteError,
    ContractError,
    SchemaChangeError,
    TableNotFoundError,
)
from quayside.files import HadoopFileSystem
from quayside.sources import tables
from quayside.sources.tables import Layout, Table
from tests.builders import with_failure_at
from tests.compare import assert_rows, get_physical_plan

SCHEMA = "id bigint, part int"
PARTITIONED_LAYOUT = Layout(partition_by="part")


def test_missing_table_allows_truncate_but_raises_on_read(warehouse):
    table = warehouse.table("absent")
    table.truncate()
    assert not table.exists
    with pytest.raises(TableNotFoundError):
        table.read()


def test_reader_keeps_snapshot_when_table_is_replaced_from_itself(warehouse, frame):
    table = warehouse.store("t", frame([(1, 1), (2, 1)], SCHEMA))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id * 10 AS ten"))
    assert_rows(snapshot_df, [(1, 1), (2, 1)])
    assert_rows(table.read(), [(10,), (20,)])


@pytest.mark.parametrize("write", [Table.replace, Table.append, Table.overwrite])
def test_failed_write_commits_no_partial_data(warehouse, frame, write):
    table = warehouse.store("t", frame([(1, 1)], SCHEMA))
    with pytest.raises(Exception, match="task lost"):
        write(table, with_failure_at(frame([(i, 2) for i in range(9)], SCHEMA), 5))
    assert_rows(table.read(), [(1, 1)])


@pytest.mark.parametrize("write", [Table.replace, Table.append, Table.overwrite])
def test_failed_audit_cleans_up_staged_files(warehouse, frame, write):
    table = warehouse.store("t", frame([(1, 1)], SCHEMA))
    with pytest.raises(ContractError):
        write(table, frame([(2, 2)], SCHEMA), audit=Mock(side_effect=ContractError))
    assert_rows(table.read(), [(1, 1)])
    assert len(list(Path(table.location, "data").iterdir())) == 1


def test_rows_are_not_visible_until_audit_passes(warehouse, frame):
    table = warehouse.store("t", frame([(1, 1)], SCHEMA))

    def audit(staged_df):
        assert_rows(staged_df, [(2, 2)])
        assert_rows(Table(table.spark, table.location).read(), [(1, 1)])

    table.append(frame([(2, 2)], SCHEMA), audit=audit)
    assert_rows(table.read(), [(1, 1), (2, 2)])


def test_concurrent_write_raises_and_preserves_other_commit(warehouse, frame):
    table = warehouse.store("t", frame([(1, 1)], SCHEMA))
    other = Table(table.spark, table.location)
    with pytest.raises(ConcurrentWriteError):
        table.append(
            frame([(2, 2)], SCHEMA),
            audit=lambda _: other.append(frame([(3, 3)], SCHEMA)),
        )
    assert_rows(table.read(), [(1, 1), (3, 3)])


def test_append_rejects_schema_change(warehouse, frame):
    table = warehouse.store("t", frame([(1, 1)], SCHEMA))
    with pytest.raises(SchemaChangeError) as exc_info:
        table.append(frame([(2, "x")], "id bigint, name string"))
    assert (exc_info.value.added, exc_info.value.removed) == (["name"], ["part"])


@pytest.mark.parametrize("gather", [False, True])
def test_partition_overwrite_does_not_rewrite_other_partitions(
    warehouse, frame, gather
):
    df = frame([(1, 1), (2, 2), (3, None), (4, 4)], SCHEMA)
    table = warehouse.store("t", df, Layout(partition_by="part", gather=gather))
    original_files = table.read([1]).inputFiles()
    table.overwrite(frame([(5, 2)], SCHEMA), partitions=[None])
    assert_rows(table.read(), [(1, 1), (5, 2), (4, 4)])
    assert table.read([1]).inputFiles() == original_files


def test_filter_on_partition_column_prunes_partitions(warehouse, frame):
    table = warehouse.store("t", frame([(1, 1), (2, 2)], SCHEMA), PARTITIONED_LAYOUT)
    assert "PartitionFilters: [isnotnull(part" in get_physical_plan(
        table.read().filter("part = 2")
    )


def test_reads_partitions_with_special_character_or_boolean_values(warehouse, frame):
    for values, data_type in [
        (["a/b=%", "é ü", "x+y"], "string"),
        ([True, False], "boolean"),
    ]:
        rows = list(enumerate(values))
        table = warehouse.store(
            "t", frame(rows, f"id int, part {data_type}"), PARTITIONED_LAYOUT
        )
        for row in rows:
            assert_rows(table.read([row[1]]), [row])


def test_sort_by_writes_sorted_files_with_disjoint_key_ranges(spark, warehouse):
    key = nullif(pmod(F.hash("id"), lit(50)), lit(0))
    df = spark.range(600).withColumns({"part": col("id") % 2, "key": key})
    table = warehouse.store(
        "t", df, Layout("part", sort_by=("key", "id"), rows_per_file=40)
    )
    assert list(Table(spark, table.location).layout.sort_by) == ["key", "id"]
    for folder in table.folders():
        files = [
            pq.ParquetFile(path).read().to_pylist()
            for path in Path(folder).glob("*.parquet")
        ]
        keys = sorted(
            [(row["key"] or 99, row["id"]) for row in file_rows] for file_rows in files
        )
        assert len(keys) > 1 and all(
            file_keys == sorted(file_keys) for file_keys in keys
        )
        assert all(first[-1] < second[0] for first, second in pairwise(keys))
    assert table.read().count() == 600


@pytest.mark.parametrize("layout", [Layout(), PARTITIONED_LAYOUT])
def test_small_appends_are_compacted_without_changing_rows(
    warehouse, frame, monkeypatch, layout
):
    monkeypatch.setattr(tables, "BUNDLE_EVERY", 2)
    table = warehouse.store("t", frame([(0, 0)], SCHEMA), layout)
    for row_id in range(1, 6):
        table.append(frame([(row_id, 1)], SCHEMA), {"token": str(row_id)})
    assert_rows(table.read(), [(row_id, min(row_id, 1)) for row_id in range(6)])
    assert_rows(table.read_newest(), [(5, 1)])
    assert len(table.folders()) <= 3 and table.has_applied("5")


def test_replaced_loads_are_deleted_after_retention_period(
    warehouse, frame, monkeypatch
):
    table = warehouse.store("t", frame([(1, 1)], SCHEMA))
    (old_load_dir,) = table.folders()
    table.overwrite(frame([(2, 2)], SCHEMA))
    assert Path(old_load_dir).exists()
    monkeypatch.setattr(tables, "READER_GRACE", timedelta(0))
    table.set_properties({"note": "later"})
    assert not Path(old_load_dir).exists()
    assert_rows(table.read(), [(2, 2)])


def test_column_max_is_computed_without_rescanning_old_loads(warehouse, frame):
    table = warehouse.store("t", frame([(10, 1)], SCHEMA))
    assert table.highest("id") == "10"
    for path in Path(table.folders()[0]).glob("*.parquet"):
        path.write_text("made unreadable for the test")
    for row_id, expected_max in [(9, "10"), (11, "11"), (None, "11")]:
        table.append(frame([(row_id, 1)], SCHEMA))
        assert table.highest("id") == expected_max
    table.overwrite(frame([(3, 1)], SCHEMA))
    assert table.highest("id") == "3"


def test_only_directories_created_by_current_run_are_deleted(warehouse, frame):
    table = warehouse.store("t", frame([(1, 1)], SCHEMA))
    (current_run_dir,) = table.folders()
    other_run_dir = Path(table.location, "data", "load_id=Learlier")
    other_run_dir.mkdir()
    assert table.drop() == [str(other_run_dir)]
    assert not HadoopFileSystem(table.spark, table.location).remove_own(
        str(other_run_dir)
    )
    assert (
        other_run_dir.exists()
        and not Path(current_run_dir).exists()
        and not table.exists
    )
