"""Tests for warehouse SQL queries, parameter binding, views and exports."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from quayside.errors import ConfigError
from quayside.scratch import new_scratch_dir
from quayside.session import run_in_parallel
from quayside.sources.warehouse import Name, Warehouse, export
from tests.builders import day, second
from tests.compare import assert_rows

SCHEMA = "id int, name string, at timestamp_ntz, price decimal(5,2)"
SQL_INJECTION_PAYLOAD = "x' or '1'='1"


@pytest.fixture
def items(warehouse, frame):
    rows = [
        (1, "a", day(1), Decimal("1.50")),
        (2, SQL_INJECTION_PAYLOAD, day(2), Decimal("2.00")),
        (3, None, datetime(2001, 2, 3), None),
    ]
    return warehouse.store("items", frame(rows, SCHEMA))


@pytest.mark.parametrize(
    ("condition", "value", "ids"),
    [
        ("name = :x", SQL_INJECTION_PAYLOAD, [2]),
        ("array_contains(:x, name)", ["a", "a", "b"], [1]),
        ("at >= :x", day(2), [2]),
        ("price < :x", Decimal("2.00"), [1]),
        ("IDENTIFIER(:x) IS NULL", Name("price"), [3]),
    ],
)
def test_parameter_binding_preserves_types(warehouse, items, condition, value, ids):
    statement = f"SELECT * FROM IDENTIFIER(:table) WHERE {condition}"
    result_df = warehouse.sql(
        statement, {"table": Name("items"), "x": value}, columns=["id"]
    )
    assert_rows(result_df, [(item_id,) for item_id in ids])


def test_unknown_or_invalid_identifiers_raise(warehouse, items):
    with pytest.raises(AnalysisException):
        warehouse.sql(
            "SELECT * FROM IDENTIFIER(:table)", {"table": Name("items WHERE true")}
        )
    with pytest.raises(AnalysisException):
        warehouse.sql("SELECT * FROM items", columns=["id + 1"])
    with pytest.raises(ConfigError):
        warehouse.table("../elsewhere")


def test_sql_can_call_date_key_and_masking_functions(warehouse, items):
    select_list = "date_id(at), short_date_id(at), month_id(at), full_mask(name), static_mask(name)"
    assert_rows(
        warehouse.sql(f"SELECT {select_list} FROM items WHERE id <> 2"),
        [
            (20240301, 240301, 202403, "*", "********"),
            (20010203, 10203, 200102, None, None),
        ],
    )


def test_view_reflects_table_changes_and_is_not_materialized(warehouse, items, frame):
    warehouse.create_view(
        "large", "SELECT id FROM items WHERE id > :least", {"least": 2}
    )
    items.append(frame([(4, None, None, None)], SCHEMA))
    assert_rows(warehouse.spark.table("large"), [(3,), (4,)])
    assert not list(Path(warehouse.table("large").location).rglob("*.parquet"))


def test_view_persists_across_sessions_and_can_be_replaced(spark, warehouse, items):
    warehouse.create_view("first", "SELECT date_id(at) AS key FROM items WHERE id = 1")
    warehouse.create_view("second", "SELECT key + 1 AS key FROM first")
    warehouse.create_view("first", "SELECT date_id(at) AS key FROM items WHERE id = 2")
    reopened = Warehouse(spark.newSession(), warehouse.root)
    assert reopened.names() == ["first", "items", "second"]
    assert_rows(reopened.read("second"), [(20240303,)])


def test_concurrent_warehouses_in_same_session_are_isolated(spark, warehouse):
    def write_and_count_rows(count: int) -> set[int]:
        worker_warehouse = Warehouse(spark, f"{warehouse.root}/{count}")
        worker_warehouse.store("t", spark.range(count))
        return {worker_warehouse.sql("SELECT * FROM t").count() for _ in range(5)}

    assert run_in_parallel(spark, write_and_count_rows, range(4)) == [
        {count} for count in range(4)
    ]


def test_external_table_reads_newly_appended_files(spark, warehouse, tmp_path):
    external_dir = str(tmp_path / "outside")
    spark.range(1).write.parquet(external_dir)
    warehouse.link("outside", external_dir)
    spark.range(1, 2).write.mode("append").parquet(external_dir)
    assert_rows(warehouse.sql("SELECT * FROM outside"), [(0,), (1,)])
    warehouse.table("outside").drop()
    assert spark.read.parquet(external_dir).count() == 2


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_export_overwrites_previous_export(frame, tmp_path, file_format):
    rows = [
        (1, ' a,"b"\nc\\ ', second(1e-6), Decimal("0.10")),
        (2, "", None, None),
        (None,) * 4,
    ]
    export(frame([(0, "old")], "id int, name string"), str(tmp_path), file_format)
    exported_df = export(frame(rows, SCHEMA), str(tmp_path), file_format)
    assert_rows(exported_df, rows)
    assert all(path.is_file() for path in tmp_path.iterdir())


def test_export_rejects_directory_with_files_from_another_run(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    spark.range(5).write.parquet(export_dir)
    with pytest.raises(ConfigError, match="another run"):
        export(spark.range(3), export_dir)
    assert spark.read.parquet(export_dir).count() == 5


def test_table_is_not_visible_from_another_warehouse(spark, warehouse, tmp_path):
    warehouse.store("secret", spark.range(7))
    assert warehouse.sql("SELECT * FROM secret").count() == 7
    with pytest.raises(AnalysisException, match="secret"):
        Warehouse(spark, str(tmp_path / "empty")).sql("SELECT * FROM secret")
    assert warehouse.sql("SELECT * FROM secret").count() == 7


def test_scratch_dir_is_under_session_checkpoint_dir(spark):
    assert new_scratch_dir(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        new_scratch_dir(mock_spark, "x")
