"""Tests that streaming matches batch results regardless of order, batch boundaries or replays."""

import random
import re
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from quayside.functions.times import MINUTE, SECOND
from quayside.jobs import expected_sql, streams
from quayside.operators.changes import CHANGE_SCHEMA
from quayside.operators.series import period_rate
from quayside.plans.ledger import Ledger, LiveTotals
from quayside.sources.warehouse import Warehouse
from quayside.streaming.change_sinks import CurrentRowsSink, HourlyLagSink
from quayside.streaming.feeds import catch_up
from quayside.streaming.metric_sinks import PeriodRateSink, SampleGapSink
from tests.builders import LOG_SCHEMA, change, day, second
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows

SAMPLE_SCHEMA = "series int, ts timestamp_ntz, reading double"


@pytest.fixture
def feed(frame):
    """Return a function that applies three out-of-order batches with duplicate rows, each twice."""

    def apply_batches(apply_batch, rows: list[tuple], schema: str) -> None:
        rows = rows + rows[::4]
        random.Random(0).shuffle(rows)
        for batch_id in (0, 0, 1, 1, 2, 2):
            apply_batch(frame(rows[batch_id::3], schema), f"batch {batch_id}")

    return apply_batches


def test_current_rows_sink_handles_out_of_order_changes(warehouse, feed):
    rng = random.Random(1)
    changes = [
        change(lsn, rng.choice("UUD"), rng.randrange(9), {}) for lsn in range(1, 60)
    ]
    feed(CurrentRowsSink(warehouse, "now").apply, changes, CHANGE_SCHEMA)
    latest_changes = {row[6]: row for row in changes}.values()
    expected = [(row[6], row[0]) for row in latest_changes if row[5] != "D"]
    assert_rows(warehouse.read("now").select("row_id", "lsn"), expected)


def test_large_batch_scans_and_joins_target_table_once(
    warehouse, hot_frame, written_plans
):
    sink = CurrentRowsSink(warehouse, "now")
    for lsn in (1, 2):
        sink.apply(hot_frame([change(lsn, "U", 1, {})], CHANGE_SCHEMA), f"batch {lsn}")
    node_counts = Counter(
        re.findall(r"^\(\d+\) (\w+)", written_plans[-1], re.MULTILINE)
    )
    assert (
        node_counts["Scan"],
        node_counts["SortMergeJoin"],
        node_counts["Exchange"],
    ) == (2, 1, 3)


def test_small_batch_uses_broadcast_join(warehouse, frame, written_plans):
    sink = CurrentRowsSink(warehouse, "now")
    for lsn in (1, 2):
        sink.apply(frame([change(lsn, "U", 1, {})], CHANGE_SCHEMA), f"batch {lsn}")
    assert (
        "BroadcastHashJoin" in written_plans[-1]
        and "SortMergeJoin" not in written_plans[-1]
    )


@pytest.mark.parametrize("batch_of", ["frame", "hot_frame"])
def test_small_and_large_batches_handle_edge_cases_consistently(
    request, warehouse, batch_of
):
    # The malformed payload is synthetic test data.
    malformed = change(9, "U", 3, '{"cut')
    initial = [
        change(5, "D", 1),
        change(6, "U", 2, {}),
        change(3, "I", 3, {"a": 1}),
        malformed,
    ]
    late = [
        change(1, "I", 1, {}),
        change(2, "D", 2),
        change(7, "I", 1, {}, table="other"),
    ]
    null_key = [change(8, "I", None, {}), change(10, "I", 1, {}, table=None)]
    null_lsn = [change(None, "I", 4, {}), change(None, "D", 2)]
    batches = [
        [],
        initial * 2 + null_key + null_lsn,
        [malformed],
        late + null_lsn,
        [],
        initial + null_key * 2,
    ]
    sink = CurrentRowsSink(warehouse, "now")
    for batch_id, batch in enumerate([*batches, [change(4, "D", 4)]]):
        sink.apply(
            request.getfixturevalue(batch_of)(batch, CHANGE_SCHEMA), f"batch {batch_id}"
        )
    users = [
        (1, 5, "D", None),
        (2, 6, "U", "{}"),
        (3, 3, "I", '{"a": 1}'),
        (4, 4, "D", None),
    ]
    # A null key never matches an existing row, so it is inserted once per batch that contains it.
    unmatched = [("public.users", None, 8, "I", "{}"), (None, 1, 10, "I", "{}")] * 2
    assert_rows(
        sink.keys.read().select("source_table", "row_id", "lsn", "op", "new_row"),
        [
            *(("public.users", *row) for row in users),
            ("other", 1, 7, "I", "{}"),
            *unmatched,
        ],
    )


def test_hourly_lag_sink_deduplicates_changes(warehouse, feed):
    changes = [change(lsn, "UD"[lsn % 2], 1, received=1 + lsn % 3) for lsn in range(12)]
    sink = HourlyLagSink(warehouse, "lag")
    feed(sink.apply, changes, CHANGE_SCHEMA)
    assert_rows(sink.read(), [("public.users", day(1), 12, 6, 8, 86400.0, 172800.0)])


def test_live_totals_retract_superseded_versions(warehouse, feed):
    rng = random.Random(2)
    log_rows = [
        (
            rng.randrange(12),
            rng.choice([None, 1, 2, 3]),
            version,
            rng.randrange(2),
            day(1),
        )
        for version in range(70)
    ]
    ledger = Ledger(warehouse.table("ledger"), compact_after=2)
    totals = LiveTotals(
        warehouse.table("totals"), ledger, by=["value"], count="ids", sums={}
    )
    feed(totals.apply, log_rows, LOG_SCHEMA)
    latest_rows = {row[0]: row for row in log_rows}.values()
    assert_rows(
        totals.read(), Counter(row[1] for row in latest_rows if not row[3]).items()
    )


def test_late_samples_update_per_minute_rates(warehouse, frame, feed):
    samples = [(i % 2, second(i * 7 - 200), float(i % 11)) for i in range(80)]
    sink = PeriodRateSink(warehouse, "rates", ["series"], MINUTE)
    feed(sink.apply, samples, SAMPLE_SCHEMA)
    expected_df = period_rate(frame(samples, SAMPLE_SCHEMA), ["series"], MINUTE)
    assert_rows(sink.read(), collect_sorted_rows(expected_df))


def test_late_samples_split_and_close_gaps_across_days(warehouse, feed):
    offsets = sorted([*random.Random(3).sample(range(-300, 300, 5), 45), 86400 * 3])
    sink = SampleGapSink(warehouse, "gaps", ["series"], 15 * SECOND)
    samples = [(1, second(offset), 0.0) for offset in offsets]
    feed(
        sink.apply,
        [*samples, (1, second(9999), None), (2, second(0), 0.0)],
        SAMPLE_SCHEMA,
    )
    gaps = [
        (1, second(a), second(b), float(b - a))
        for a, b in pairwise(offsets)
        if b - a > 15
    ]
    assert_rows(sink.read(), gaps)


def test_single_key_batch_rewrites_only_its_bucket(warehouse, frame):
    other_bucket_id = 1 << 20
    sink = CurrentRowsSink(warehouse, "now")
    ledger = Ledger(warehouse.table("ledger"))
    totals = LiveTotals(
        warehouse.table("totals"), ledger, by=["value"], count="ids", sums={}
    )
    sink.apply(
        frame(
            [change(1, "I", 1, {}), change(2, "I", other_bucket_id, {})], CHANGE_SCHEMA
        ),
        "first",
    )
    totals.apply(
        frame(
            [(1, 1, 1, 0, day(1)), (other_bucket_id, other_bucket_id, 1, 0, day(1))],
            LOG_SCHEMA,
        ),
        "first",
    )
    folders_before = {
        table: set(table.folders()) for table in (sink.keys, totals.totals)
    }
    sink.apply(frame([change(3, "D", 1)], CHANGE_SCHEMA), "second")
    totals.apply(frame([(1, 2, 2, 0, day(2))], LOG_SCHEMA), "second")
    for table, folders in folders_before.items():
        assert len(folders) == 2 and len(folders & set(table.folders())) == 1
    assert ledger.table.partitions(newest=True) == ["0"]
    assert_rows(
        sink.keys.read().select("row_id", "op"), [(1, "D"), (other_bucket_id, "I")]
    )
    assert_rows(totals.read(), [(2, 1), (other_bucket_id, 1)])


STREAM_SOURCES = {
    streams.stream_current_state: "change_feed",
    streams.stream_live_totals: "replica_profiles",
    streams.stream_replication_lag: "change_feed",
    streams.stream_masked_enrichment: "change_feed",
    streams.stream_cpu_rate: "metric_samples",
    streams.stream_scrape_gaps: "metric_samples",
}


@pytest.fixture
def arrive(hostile_dir, tmp_path):
    """Return a function that stages thirds of a job's input as a stream of one file per batch."""

    def stage_input(job, *split_ids: int) -> streams.Feed:
        table = pq.read_table(f"{hostile_dir}/{STREAM_SOURCES[job]}.parquet")
        feed_dir = tmp_path / "feed"
        feed_dir.mkdir(exist_ok=True)
        for split_id in split_ids:
            pq.write_table(table[split_id::3], feed_dir / f"{split_id}.parquet")
        return streams.Feed(str(feed_dir), batch_bytes=1)

    return stage_input


@pytest.mark.parametrize("job", STREAM_SOURCES)
def test_resumed_job_processes_new_files(spark, hostile_dir, warehouse, arrive, job):
    job(spark, hostile_dir, warehouse, arrive(job, 0))
    resumed_df = job(
        spark, hostile_dir, Warehouse(spark, warehouse.root), arrive(job, 1, 2)
    )
    assert_matches_sql(resumed_df, hostile_dir, expected_sql(job.__name__))


@pytest.mark.parametrize(
    "job", [streams.stream_live_totals, streams.stream_masked_enrichment]
)
def test_recovery_from_crash_after_write_matches_uninterrupted_run(
    spark, hostile_dir, warehouse, arrive, monkeypatch, job
):
    def fail_on_second_batch(stream, apply_batch, checkpoint):
        def apply_then_fail(batch_df, token):
            apply_batch(batch_df, token)
            if token.endswith(":1"):
                raise OSError("process lost")

        catch_up(stream, apply_then_fail, checkpoint)

    stream_input = arrive(job, 0, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="process lost"):
        patch.setattr(streams, "catch_up", fail_on_second_batch)
        job(spark, hostile_dir, warehouse, stream_input)
    resumed_df = job(spark, hostile_dir, Warehouse(spark, warehouse.root), stream_input)
    assert_rows(resumed_df, collect_sorted_rows(job(spark, hostile_dir)))
