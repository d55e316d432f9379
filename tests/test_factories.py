"""Tests that synthetic data conforms to its table spec and is deterministic for a given seed."""

import re
from datetime import date
from itertools import groupby
from math import isfinite, sqrt

import pytest

from quayside.errors import ConfigError
from quayside.jobs.factories import factory_change_log, factory_fill_table
from quayside.operators.conform import conform_to_spec
from quayside.operators.factories import generate_rows, generate_versions
from quayside.schema.specs import TableSpec
from quayside.sources.datasets import read_table
from tests.builders import day
from tests.compare import assert_rows, collect_sorted_rows

COLUMN_TYPES = [
    *[
        "Int8",
        "UInt32",
        "UInt64",
        "Int128",
        "Float32",
        "Decimal(38, 10)",
        "Bool",
        "Date",
    ],
    *[
        "DateTime",
        "DateTime64(3)",
        "FixedString(3)",
        "UUID",
        "IPv4",
        "IPv6",
        "JSON",
        "Polygon",
    ],
    *[
        "Enum8('a' = 1, 'b' = 2)",
        "Map(String, Nullable(Int8))",
        "Tuple(a Date32, b Array(UInt8))",
    ],
]
ALL_TYPES_SPEC = TableSpec.of(
    "t", {"id": "Int64", **{f"c{i}": dtype for i, dtype in enumerate(COLUMN_TYPES)}}
)


def test_generated_values_conform_and_vary_for_all_types(spark):
    df = generate_rows(spark, ALL_TYPES_SPEC, 200, day(1))
    conform_to_spec(df, ALL_TYPES_SPEC).enforce()
    assert all(len(set(map(repr, values))) > 1 for values in zip(*df.collect()))


def test_generated_rows_depend_only_on_seed(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    other_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    rows = collect_sorted_rows(generate_rows(spark, ALL_TYPES_SPEC, 20, day(1)))
    assert (
        collect_sorted_rows(generate_rows(other_session, ALL_TYPES_SPEC, 20, day(1)))
        == rows
    )
    assert (
        collect_sorted_rows(generate_rows(spark, ALL_TYPES_SPEC, 20, day(1), seed=1))
        != rows
    )


def test_rejects_override_for_undeclared_column(spark):
    with pytest.raises(ConfigError, match="colour"):
        generate_rows(spark, ALL_TYPES_SPEC, 1, day(1), overrides={"colour": "red"})


def test_table_filled_twice_has_unique_keys_and_valid_values(
    spark, data_dir, warehouse
):
    factory_fill_table(spark, data_dir, warehouse)
    rows = sorted(factory_fill_table(spark, data_dir, warehouse).collect())
    count = 2 * read_table(spark, data_dir, "src_visits").count()
    assert (
        [row.id for row in rows]
        == [row._version for row in rows]
        == list(range(1, count + 1))
    )
    for row in rows:
        assert 0 <= row.quantity <= 255 and isfinite(row.ratio) and row.label
        assert (
            date(1900, 1, 1) <= row.born_on <= date(2299, 12, 31)
            and row.flag is not None
        )
        assert re.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", row.uuid)
        assert (row.country, row._is_deleted, row._synced_at) == ("XA", 0, day(1))
    assert not rows or {row.note is None for row in rows} == {True, False}


def test_synthetic_log_has_unique_increasing_versions_and_deletes(spark, data_dir):
    rows = sorted(factory_change_log(spark, data_dir).collect())
    count = 5 * read_table(spark, data_dir, "src_places").count()
    assert len({row._version for row in rows}) == len(rows) == count
    assert abs(sum(row._is_deleted for row in rows) - 0.1 * count) <= 1.5 * sqrt(count)
    for _, group in groupby(rows, lambda row: row.id):
        versions = [row._version for row in group]
        assert versions == sorted(versions) and versions[0] > 0
    for row in rows:
        if row._is_deleted:
            assert row.longitude is None and row.latitude is None
        else:
            assert abs(row.longitude) <= 180 and abs(row.latitude) <= 90


def test_synthetic_log_is_independent_of_key_order(spark):
    ascending_df, descending_df = (
        generate_versions(keys_df, {"x": (0, 1)}, 3, 0.5, day(1))
        for keys_df in (spark.range(30), spark.range(29, -1, -1, numPartitions=3))
    )
    assert_rows(ascending_df, collect_sorted_rows(descending_df))
