"""Tests for change routing: identifier parsing, persisted output and quarantine reporting."""

import json

import pytest

from quayside.errors import ConfigError
from quayside.jobs.changes import change_before_image, change_route, change_unroutable
from quayside.schema.identifiers import destination_table, source_table
from quayside.sources.datasets import read_table
from tests.compare import assert_rows, collect_sorted_rows


@pytest.mark.parametrize(
    ("identifier", "table"),
    [
        ("users", "public.users"),
        ('"Private"."users"', "Private.users"),
        ("app.a.b", "a.b"),
    ],
)
def test_source_table_preserves_case_and_strips_database(identifier, table):
    assert source_table(identifier) == table


def test_destination_identifier_has_at_most_two_parts():
    assert destination_table("`app`.`users`") == "users"
    with pytest.raises(ConfigError):
        destination_table("a.b.users")


def test_routing_partitions_by_destination_and_omits_dropped_fields(
    spark, sample_dir, warehouse
):
    change_route(spark, sample_dir, warehouse)
    payload_by_lsn = dict(
        read_table(spark, sample_dir, "change_feed").select("lsn", "new_row").collect()
    )
    table = warehouse.table("routed_changes")
    routed_rows = table.read().collect()
    assert table.partitions() == sorted({row.destination for row in routed_rows})
    assert any("password" in row.dropped_fields for row in routed_rows)
    for row in routed_rows:
        expected = {
            name: json.loads(payload_by_lsn[row.lsn])[name] for name in row.kept_fields
        }
        assert json.loads(row.new_row or "{}") == expected


def test_unroutable_changes_are_quarantined_unmodified_for_replay(
    spark, hostile_dir, warehouse
):
    outcomes = change_unroutable(spark, hostile_dir, warehouse).collect()
    feed_df = read_table(spark, hostile_dir, "change_feed")
    quarantined_df = warehouse.read("change_quarantine").drop("reason")
    assert quarantined_df.exceptAll(feed_df.distinct()).isEmpty()
    assert (
        sum(row.changes for row in outcomes if row.outcome != "routed")
        == quarantined_df.count()
        > 0
    )
    assert sum(row.changes for row in outcomes) == feed_df.distinct().count()


def test_changes_without_replica_identity_are_quarantined(spark, sample_dir, warehouse):
    rejected_df = (
        change_before_image(spark, sample_dir, warehouse)
        .filter("NOT accepted")
        .select("lsn")
    )
    assert_rows(
        warehouse.read("change_quarantine").select("lsn"),
        collect_sorted_rows(rejected_df),
    )
