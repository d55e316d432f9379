"""Tests that shards are balanced, deterministic and stratified, with contiguous slots."""

import re
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from quayside.llm import copies
from quayside.llm.sharding import assign_shards, write_shards
from tests.compare import assert_rows, sort_rows, get_physical_plan, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCS

SOURCES = ["web"] * 600 + ["books"] * 250 + ["code"] * 101 + [None] * 52
ROWS = [
    (doc_id, f"text {doc_id}", "en", source) for doc_id, source in enumerate(SOURCES)
]


def collect_by_shard(sharded) -> list[list]:
    rows = sorted(sharded.collect(), key=lambda row: (row.shard, row.slot))
    shards = [
        [row for row in rows if row.shard == n]
        for n in sorted({row.shard for row in rows})
    ]
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    return shards


def test_shards_and_their_slices_preserve_source_distribution(table):
    shards = collect_by_shard(assign_shards(table(ROWS), 8))
    assert len(shards) == 8
    for shard_slice in [*shards, *(shard[30:70] for shard in shards)]:
        source_counts = Counter(row.source for row in shard_slice)
        for source, count in Counter(SOURCES).items():
            assert abs(source_counts[source] - count * len(shard_slice) / len(ROWS)) < 2
    ids = [row.doc_id for row in shards[0] if row.source == "web"]
    assert ids != sorted(ids) and max(ids) > 500


def test_order_depends_only_on_seed(table):
    baseline = collect_sorted_rows(assign_shards(table(ROWS), 8, seed=1))
    assert (
        collect_sorted_rows(assign_shards(table(ROWS[::-1]).repartition(5), 8, seed=1))
        == baseline
    )
    assert collect_sorted_rows(assign_shards(table(ROWS), 8, seed=2)) != baseline


def test_single_row_sources_are_distributed_across_shards(table):
    rows = ROWS[:400] + [(1000 + n, "", "en", f"site {n}") for n in range(200)]
    for shard in collect_by_shard(assign_shards(table(rows), 4)):
        assert 25 < sum(row.source != "web" for row in shard) < 75


@pytest.mark.parametrize("shards", [1, 3, 50])
def test_every_edge_case_row_is_assigned_a_slot(odd_docs, shards):
    sharded = assign_shards(odd_docs, shards, strata=["lang", "source"])
    assert len(collect_by_shard(sharded)) == min(shards, len(EDGE_CASE_DOCS))
    assert_rows(sharded.drop("shard", "slot"), EDGE_CASE_DOCS)


def test_duplicate_rows_in_multiple_blocks_are_distributed_across_shards(
    table, monkeypatch
):
    monkeypatch.setattr(copies, "COPIES_PER_BLOCK", 64)
    rows = ROWS[:400] + [(None, "again", "en", "web")] * 200
    sharded = assign_shards(table(rows), 4)
    for shard in collect_by_shard(sharded):
        assert 25 < sum(row.text == "again" for row in shard) < 75
    assert_rows(sharded.drop("shard", "slot"), rows)


def test_nearly_identical_rows_are_not_treated_as_duplicates(table):
    base_row = (1, "", "web", ["a", "b"], datetime(2024, 3, 1))
    rows = [
        *[base_row] * 2,
        (1, None, *base_row[2:]),
        (*base_row[:3], ["a, b"], base_row[4]),
        (*base_row[:3], ["a", None, "b"], base_row[4]),
        (*base_row[:4], base_row[4].replace(microsecond=1)),
    ]
    schema = "doc_id bigint, text string, source string, tags array<string>, seen timestamp_ntz"
    assert_rows(assign_shards(table(rows, schema), 2).drop("shard", "slot"), rows)


def test_distinct_rows_are_shuffled_once(table):
    exchanges = re.findall(
        r"\) Exchange\nInput .*", get_physical_plan(assign_shards(table(ROWS), 8))
    )
    assert sum("row#" in columns for columns in exchanges) == 1


def test_shards_are_written_in_slot_order(table, tmp_path):
    write_shards(
        assign_shards(table(ROWS), 2), str(tmp_path / "out"), rows_per_part=200
    )
    stored = []
    for shard in range(2):
        files = sorted(tmp_path.glob(f"out/shard={shard}/part=*/*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert len(files) == 3 and [row.pop("slot") for row in rows] == list(
            range(len(rows))
        )
        stored += [tuple(row.values()) for row in rows]
    assert sort_rows(stored) == sort_rows(ROWS)
