"""Tests that run jobs on small inputs and compare against manually calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.jobs import analysis, changes, state
from tests.builders import day
from tests.compare import assert_rows

DAY_MICROS = 86_400_000_000


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    """Run a job on tables given as lists of dicts. Omitted columns default to null."""

    def run_job(job, **tables):
        for name, rows in tables.items():
            schema = pq.ParquetDataset(f"{sample_dir}/{name}.parquet").schema
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return job(spark, str(tmp_path))

    return run_job


def profile(
    key: int, version: int, sync_day: int, tier: str | None, deleted: int = 0
) -> dict:
    values = {"tier": tier, "seats": version, "updated_at": day(sync_day)}
    metadata = {
        "_version": version,
        "_synced_at": day(sync_day),
        "_is_deleted": deleted,
    }
    return {"id": key, **values, **metadata}


def update(lsn: int, **overrides) -> dict:
    defaults = {
        "source_table": "public.places",
        "op": "U",
        "row_id": 1,
        "commit_ts": day(1),
    }
    return {"lsn": lsn, **defaults, **overrides}


def test_history_merges_unchanged_versions_and_splits_at_tombstone(run):
    log = [profile(1, 0, 1, "a"), profile(1, 1, 2, "b"), profile(1, 1, 3, "a")]
    log += [
        profile(1, 2, 4, None),
        profile(1, 3, 5, None, deleted=1),
        profile(1, 4, 6, None),
    ]
    expected = [
        (1, 0, 2, None, "a", day(1), 2, "change"),
        (1, 2, 3, None, None, day(4), 1, "delete"),
        (1, 4, None, None, None, day(6), 1, None),
    ]
    assert_rows(run(state.state_history, replica_profiles=log), expected)


def test_daily_totals_carry_forward_and_ignore_late_stale_version(run):
    log = [profile(1, 5, 25, "a"), profile(1, 3, 27, "late"), profile(1, 7, 28, "b")]
    log += [
        profile(2, 1, 25, "a"),
        profile(2, 1, 25, "a"),
        profile(2, 2, 27, "a", deleted=1),
    ]
    totals = [(25, "a", 2, 6), (26, "a", 2, 6), (27, "a", 1, 5), (28, "b", 1, 7)]
    expected = [
        (date(2024, 3, day_of_month), *rest, Decimal(0))
        for day_of_month, *rest in totals
    ]
    assert_rows(run(state.state_daily_totals, replica_profiles=log), expected)


def test_change_is_late_only_if_received_after_higher_lsn_for_same_row(run):
    arrivals = [(1, 9), (1, 9), (2, 2), (3, 5), (4, 5)]
    feed = [
        update(lsn, received_at=day(day_of_month)) for lsn, day_of_month in arrivals
    ]
    feed += [update(5, row_id=2, received_at=day(1))]
    late_arrivals = run(changes.change_late_arrivals, change_feed=feed)
    assert_rows(late_arrivals, [(1, "public.places", 1, 4, 7 * DAY_MICROS)])


def test_schema_drift_distinguishes_missing_fields_from_nulls(run):
    # The last payload is intentionally truncated.
    rows = ['{"a": "null"}', '{"a": null, "A": 1}', "{}", '{"cut": 1']
    feed = [
        update(n, new_row=row, commit_ts=day(n)) for n, row in enumerate(rows, 1)
    ] * 2
    catalog = [{"schema_name": "public", "table_name": "places", "column_name": "a"}]
    expected = [
        ("public.places", "a", 2, 1, 1, day(1), day(2), True),
        ("public.places", "A", 1, 0, 2, day(2), day(2), False),
    ]
    drift = run(changes.change_schema_drift, change_feed=feed, source_columns=catalog)
    assert_rows(drift, expected)


def test_hourly_volume_is_anomalous_only_beyond_threshold(run):
    counts = {**dict.fromkeys(range(1, 29), 4), 22: 8, 23: 7, 24: 1, 25: 0}
    times = [
        day(n) + timedelta(minutes=59)
        for n, count in counts.items()
        for _ in range(count)
    ]
    feed = [update(lsn, commit_ts=time) for lsn, time in enumerate(times, 1)]
    hourly_volume = run(changes.change_volume_anomalies, change_feed=feed * 2).drop(
        "source_table"
    )
    assert hourly_volume.count() == 168
    expected = [(day(22), 8, 4.0, 0.0, "burst"), (day(25), 0, 4.0, 0.0, "stall")]
    assert_rows(hourly_volume.filter("verdict <> 'normal'"), expected)


def test_column_diff_compares_values_and_ignores_json_formatting(run):
    before = '{"zone_code": "é", "longitude": 1, "latitude": null}'
    feed = [
        update(
            1,
            old_row=before,
            new_row='{"longitude":1.0,"zone_code":"\\u00e9"}',
            old_id=1,
        ),
        update(2, old_row=before, new_row='{"longitude": 1, "is_secret": false}'),
        update(3, old_row=before, new_row=before, old_id=2),
        update(4, new_row=before),
    ]
    expected = [
        (1, 1, [], False),
        (2, 1, ["zone_code", "is_secret"], False),
        (3, 1, ["id"], True),
    ]
    assert_rows(run(changes.change_column_diff, change_feed=feed), expected)


def test_cube_distinguishes_subtotals_from_nulls(run):
    visit_ts = datetime(2024, 5, 1)
    amount = Decimal("1.50")
    visits = [
        {"id": 1, "account_id": 7, "ts": visit_ts, "status": "done", "amount": amount},
        {"id": 2, "account_id": 7, "ts": visit_ts},
    ]
    by_status = [(0, "done", 1, amount), (0, None, 1, None), (2, None, 2, amount)]
    expected = [
        (country_bit + status_bit + month_bit, country, status, month, count, 1, total)
        for country_bit, country in [(0, "XA"), (4, None)]
        for status_bit, status, count, total in by_status
        for month_bit, month in [(0, 202405), (1, None)]
    ]
    cube = run(
        analysis.subtotal_cube,
        src_visits=visits,
        src_accounts=[{"id": 7, "country": "XA"}],
    )
    assert_rows(cube, expected)
