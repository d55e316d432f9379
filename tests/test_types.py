"""Tests for declared types and strict type conversion."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from quayside.errors import ConfigError
from quayside.frames import as_schema
from quayside.functions.times import EPOCH, SECOND
from quayside.operators.conform import RUN_TIME, conform_to_spec, fill_defaults
from quayside.schema.specs import TableSpec
from quayside.schema.types import declared_type, get_canonical_type_name
from quayside.sources.datasets import SourceTable, read_source
from tests.builders import day
from tests.compare import assert_rows


@pytest.mark.parametrize(
    ("name", "stored_as"),
    [
        ("UInt8", "smallint"),
        ("uint32", "bigint"),
        ("UInt64", "decimal(20,0)"),
        ("Int256", "string"),
        ("Int", "int"),
        ("Float", "float"),
        ("LowCardinality(Nullable(String))", "string"),
        ("DateTime64(9, 'UTC')", "timestamp_ntz"),
        ("Enum8('a,b' = 1, 'c)' = 2)", "string"),
        ("Map(String, Array(Decimal(5, 2)))", "map<string,array<decimal(5,2)>>"),
        ("Nested(a Int8, b Date32)", "array<struct<a:tinyint,b:date>>"),
        ("SimpleAggregateFunction(max, Float32)", "float"),
        ("Ring", "array<struct<x:double,y:double>>"),
    ],
)
def test_declared_type_maps_to_spark_type(name, stored_as):
    assert declared_type(name).spark_type.simpleString() == stored_as


@pytest.mark.parametrize(
    "name", ["", "Int7", "Decimal(39, 0)", "Array()", "Map(String)"]
)
def test_invalid_or_unsupported_type_raises(name):
    with pytest.raises(ConfigError):
        declared_type(name)


def test_canonical_type_names_round_trip(spark):
    for field in as_schema(
        "a short, b decimal(12,2), c map<string,array<struct<at:date>>>"
    ):
        assert (
            declared_type(get_canonical_type_name(field.dataType)).spark_type
            == field.dataType
        )


CONVERSION_CASES = [
    (
        "string",
        "UInt8",
        {" 255 ": 255, "-0": 0, "256": None, "-1": None, "1.0": None, "1\n": None},
    ),
    ("string", "UInt64", {str(2**64 - 1): Decimal(2**64 - 1), str(2**64): None}),
    (
        "string",
        "Int128",
        {str(value): str(value) for value in (2**127 - 1, -(2**127), 9)},
    ),
    (
        "string",
        "Int128",
        {str(2**127): None, str(-(2**127) - 1): None, " +007": "7", "1.0": None},
    ),
    (
        "string",
        "UInt256",
        {str(2**200): str(2**200), str(2**256): None, "-00": "0", "-1": None},
    ),
    ("double", "UInt128", {2.0: "2", 2.5: None, -2.0: None}),
    ("string", "Float32", {"0.5": 0.5, "1e39": None, "NaN": None, "1f": None}),
    ("string", "Decimal(3, 1)", {"-1.25": Decimal("-1.3"), "99.95": None, "1e1": None}),
    ("string", "Bool", {"TRUE": True, "0": False, "yes": None}),
    (
        "string",
        "Date",
        {"2149-06-06": date(2149, 6, 6), "1969-12-31": None, "2024": None},
    ),
    ("string", "DateTime64(1)", {"1969-12-31T23:59:59.99": EPOCH - SECOND / 10}),
    ("string", "FixedString(2)", {"é": "é", "éa": None}),
    ("string", "IPv4", {"192.0.2.1": "192.0.2.1", "192.0.2.256": None}),
    (
        "string",
        "IPv6",
        {"2001:DB8::1": "2001:db8::1", "1::2::3": None, "1:2:3:4::5:6:7:8": None},
    ),
    ("string", "JSON", {'{"a": [1]}': '{"a": [1]}', "3": "3", "{} {}": None}),
    (
        "string",
        "Array(Int8)",
        {"[1, 2]": [1, 2], "[null]": None, "[128]": None, "[1.0]": None},
    ),
    ("string", "Array(Array(String))", {'[["a"], []]': [["a"], []], "[[1]]": None}),
    (
        "string",
        "Map(UInt8, Bool)",
        {'{"1": true}': {1: True}, '{"1": true, "01": true}': None},
    ),
    (
        "string",
        "Tuple(a Int8)",
        {"[1]": {"a": 1}, '{"a": 2}': {"a": 2}, "[1, 2]": None},
    ),
    ("double", "Int8", {1.0: 1, 1.5: None, 128.0: None}),
    ("bigint", "UInt16", {65535: 65535, -1: None}),
    (
        "timestamp_ntz",
        "DateTime",
        {day(1).replace(microsecond=9): day(1), datetime.min: None},
    ),
]


@pytest.mark.parametrize(("source", "declared", "cases"), CONVERSION_CASES)
def test_invalid_or_out_of_range_values_convert_to_null(frame, source, declared, cases):
    cases = {**cases, None: None}
    df = frame(list(enumerate(cases)), f"n int, value {source}")
    typed_df = conform_to_spec(
        df, TableSpec.of("t", {"n": "Int32", "value": declared})
    ).typed()
    assert_rows(typed_df, enumerate(cases.values()))


def test_rejected_rows_keep_raw_values_and_list_all_errors(frame):
    df = frame(
        [("1", None), ("300", "x"), (None, "1")], "a string, `nullable(b)` string"
    )
    result = conform_to_spec(
        df, TableSpec.of("t", {"a": "UInt8", "nullable(b)": "Nullable(Int8)"})
    )
    assert_rows(result.accepted(), [(1, None)])
    assert_rows(
        result.rejected(),
        [("300", "x", ["a:range", "nullable(b):type"]), (None, "1", ["a:null"])],
    )


def test_nulls_are_filled_with_column_default_or_type_default(frame):
    columns = {
        "tier": {"data_type": "String", "default": "free"},
        "at": {"data_type": "DateTime", "default": RUN_TIME},
        "grade": "Enum8('low' = 1, 'high' = 2)",
        "tags": "Array(Int8)",
        "note": "Nullable(String)",
    }
    spec = TableSpec.of("t", columns)
    df = frame([(None,) * 5, ("", day(1), "high", [None, 1], "x")], spec.schema)
    assert_rows(
        fill_defaults(df, spec, day(9)),
        [("free", day(9), "low", [], None), ("", day(1), "high", [0, 1], "x")],
    )


def test_read_source_applies_declared_schema(spark, sample_dir):
    def read_table(table: str, columns: dict):
        sources = [
            SourceTable("app", TableSpec.of("accounts", columns), "src_accounts")
        ]
        return read_source(spark, sample_dir, sources, "app", table)

    column_specs = {
        "age": {"data_type": "Int8", "type_override": "String"},
        "id": "Int64",
    }
    assert read_table("accounts", column_specs).dtypes == [
        ("age", "string"),
        ("id", "bigint"),
    ]
    with pytest.raises(ConfigError, match="shoe_size"):
        read_table("accounts", {"shoe_size": "Int8"})
    with pytest.raises(ConfigError, match="no table users"):
        read_table("users", column_specs)
