"""Tests for loading seeds from delimited files."""

import uuid
from datetime import date

import pytest

from quayside.errors import ConfigError
from quayside.plans.audit import AUDIT_TABLE
from quayside.plans.loads import refresh_project
from quayside.sources.seeds import Seed, read_lines
from tests.compare import assert_rows

CODES_SEED = Seed(
    "codes", "code string NOT NULL, name string, since date", "|", unique_key=["code"]
)
SKEWED_IDS = [None, -(2**62), *range(-200, 200), *range(10**9, 10**9 + 400), 2**62]


def test_loads_seed_directory_and_records_rejected_lines(warehouse, tmp_path):
    seed_dir = tmp_path / "codes"
    seed_dir.mkdir()
    (seed_dir / "a.csv").write_text(
        '\ufeffcode|name|since\r\n007|old|\r\n\r\n8|"a|""b"""|\r\n'
    )
    # The malformed lines below are synthetic test data.
    lines = [
        "code|name|since",
        "007| new|2024-02-29",
        '1|"open|',
        "2|x",
        "|x|",
        "3||2023-02-29",
    ]
    (seed_dir / "b.csv").write_text("\n".join(lines))
    for _ in range(2):
        refresh_project(warehouse, [(CODES_SEED, str(seed_dir))])
    assert_rows(
        warehouse.read("codes"),
        [("007", " new", date(2024, 2, 29)), ("8", 'a|"b"', None)],
    )
    reasons = ["misplaced_quote", "field_count", "code:null", "since:type"]
    rejected_rows = [
        ("b.csv", n, lines[n - 1], reason) for n, reason in enumerate(reasons, start=3)
    ]
    assert_rows(warehouse.read("codes_rejected"), rejected_rows)
    assert warehouse.table(AUDIT_TABLE).exists


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text("".join(f"{i}\n" for i in range(1, 1001)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines_df = read_lines(session, str(tmp_path)).select("line_no", "line_text")
    assert_rows(lines_df, [(i, str(i)) for i in range(1, 1001)])


def test_maps_columns_by_name_and_rejects_files_with_invalid_headers(
    warehouse, tmp_path
):
    seed_dir = tmp_path / "codes"
    seed_dir.mkdir()
    (seed_dir / "a.csv").write_text("name|extra|since|code\nNorth|x||01\n")
    (seed_dir / "b.csv").write_text("code|name\n02|South\n")
    (seed_dir / "c.csv").write_text("code|name|since|name\n")
    refresh_project(warehouse, [(CODES_SEED, str(seed_dir))])
    assert_rows(warehouse.read("codes"), [("01", "North", None)])
    missing_column_rows = [
        ("b.csv", line_no, "header:missing:since") for line_no in (1, 2)
    ]
    rejected_df = warehouse.read("codes_rejected").select(
        "file_name", "line_no", "reason"
    )
    assert_rows(
        rejected_df, [*missing_column_rows, ("c.csv", 1, "header:repeated:name")]
    )


def test_rejects_multi_character_delimiter():
    with pytest.raises(ConfigError):
        Seed("codes", "code string", delimiter="||")
