"""Physical plan tests for shuffle counts, predicate pushdown and column pruning."""

import re

import pytest

from quayside.jobs import analysis, changes, loading, monitoring, state, tables
from quayside.operators.versions import get_current_state, filter_synced_before
from quayside.sources.datasets import read_table
from tests.compare import get_physical_plan


def tiers_in_january(spark, data_dir):
    log_df = filter_synced_before(
        read_table(spark, data_dir, "replica_profiles"), "2024-02-01"
    )
    return get_current_state(log_df, columns=["tier"])


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (analysis.date_ids, 0),
        (loading.conform_integers, 0),
        (loading.conform_nested, 0),
        (tables.copy_with_override, 0),
        (state.current_state_live, 1),
        (state.current_state_last_inserted, 1),
        (state.current_state_with_tombstones, 1),
        (state.current_state_composite_key, 1),
        (analysis.key_set_operations, 1),
        (changes.change_publication_filter, 1),
        (monitoring.cpu_rate_extrapolated, 2),
    ],
)
def test_number_of_shuffles(spark, sample_dir, job, shuffles):
    assert (
        len(re.findall(r"\(\d+\) Exchange", get_physical_plan(job(spark, sample_dir))))
        == shuffles
    )


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        (
            changes.change_column_diff,
            "EqualTo(source_table,public.places)",
            "commit_ts",
        ),
        (changes.change_publication_filter, "In(source_table", "new_row"),
        (monitoring.monitor_dashboard, "GreaterThanOrEqual(ts,", "host"),
        (monitoring.cpu_counter_rate, "EqualTo(metric,", "container_name"),
        (state.current_state_with_tombstones, "IsNotNull(id)", "tags"),
        (tiers_in_january, "LessThan(_synced_at,", "tags"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, sample_dir, job, pushed, unread):
    plan = get_physical_plan(job(spark, sample_dir))
    assert pushed in "".join(re.findall("PushedFilters: .*", plan))
    assert unread not in "".join(re.findall("ReadSchema: .*", plan))


def test_current_state_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    assert "partial_max_by" in get_physical_plan(
        state.current_state_live(spark, sample_dir)
    )
