"""Tests that JSON parsing strictness and output formatting match Python's ``json`` module."""

import json
import random

import pyarrow.parquet as pq
from pyspark.sql.functions import col, map_keys, sort_array

from quayside.frames import as_schema
from quayside.functions.json_text import (
    is_json_object,
    parse_json_struct,
    to_json_string,
    parse_json_map,
)
from quayside.jobs.loading import json_string_column
from tests.compare import assert_rows


def generate_malformed_json() -> list[str]:
    """Generate fuzz inputs by randomly deleting, inserting or replacing characters in JSON."""
    rng = random.Random(0)
    valid = [
        '{"a":1,"b":"x}"}',
        ' {"a":null,"c":{"d":[1.5,true]}}\n',
        r'{"b":"é\n"}',
        "{}",
    ]
    texts = {
        "",
        " ",
        "null",
        "[]",
        '"{}"',
        "[{}]",
        "{},{}",
        "{}]",
        "{'a':1}",
        "{a:1}",
        *valid,
    }
    while len(texts) < 3000:
        text = rng.choice(valid)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            replacement = rng.choice(["", *'{}[]",:\\ 0x\t'])
            text = text[:pos] + replacement + text[pos + rng.choice([0, 1, 1, 99]) :]
        texts.add(text)
    return sorted(texts)


def parse_field_names(text: str) -> list[str] | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return sorted(value) if isinstance(value, dict) else None


def test_parses_only_single_json_objects(frame):
    texts = generate_malformed_json()
    text_col = col("text")
    parsed_df = frame([(text,) for text in texts], "text string").select(
        text_col,
        is_json_object(text_col).alias("is_object"),
        parse_json_struct(text_col, as_schema("a int, b string"))
        .isNotNull()
        .alias("has_record"),
        sort_array(map_keys(parse_json_map(text_col))).alias("names"),
    )
    expected = {text: parse_field_names(text) for text in texts}
    assert_rows(
        parsed_df,
        [(text, *[keys is not None] * 2, keys) for text, keys in expected.items()],
    )


def test_type_mismatch_nulls_only_the_affected_field(frame):
    texts = ['{"a": "x", "b": "y"}', '{"A": 1, "b": null}', None]
    record = parse_json_struct(col("text"), as_schema("a int, b string")).alias(
        "record"
    )
    assert_rows(
        frame([(text,) for text in texts], "text string")
        .select(record)
        .select("record.*"),
        [(None, "y", texts[0]), (None, None, None), (None, None, None)],
    )


def test_serialization_matches_json_dumps_for_all_types(frame):
    escape_chars = "".join(map(chr, range(0x82))) + "é\uffff😀"
    schema = (
        "a string, b array<array<int>>, c map<string,boolean>, d struct<`é`:double>"
    )
    rows = [
        (escape_chars, [[1, None], []], {'k"': True, "": None}, {"é": 0.5}),
        (None,) * 4,
    ]
    df = frame(rows, schema)
    json_cols = [
        to_json_string(col(field.name), field.dataType).alias(field.name)
        for field in df.schema
    ]
    assert_rows(df.select(json_cols), [map(json.dumps, row) for row in rows])


def test_profile_serialization_matches_json_dumps(spark, data_dir):
    expected = set()
    for row in pq.read_table(f"{data_dir}/replica_profiles.parquet").to_pylist():
        profile = {name: row[name] for name in ("tier", "seats", "tags", "settings")}
        row_key = row["id"], row["_version"], row["_synced_at"]
        expected.add((*row_key, json.dumps(row["country"]), json.dumps(profile)))
    assert_rows(json_string_column(spark, data_dir), expected)
