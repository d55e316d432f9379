"""In-place table maintenance: deletes, compaction and syncing to a desired state."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from quayside.frames import column
from quayside.operators.reconcile import join_desired_and_existing, sync_action
from quayside.operators.versions import REPLICA_VERSIONING, latest, build_tombstones
from quayside.plans.incremental import merge, get_affected_partitions
from quayside.schema.specs import Versioning
from quayside.scratch import materialize
from quayside.sources.tables import Table


def delete_rows(table: Table, condition: Column) -> None:
    """Delete rows where ``condition`` is true. Rows where it evaluates to null are kept.

    Only partitions with matching rows are rewritten. If no rows match, nothing is written.
    """
    matched_df = table.read().filter(condition)
    partitions = get_affected_partitions(table, matched_df)
    if partitions or (partitions is None and not matched_df.isEmpty()):
        table.overwrite(
            table.read(partitions).filter(~condition.eqNullSafe(True)), partitions
        )


def soft_delete(
    log: Table,
    condition: Column,
    run_time: datetime,
    versioning: Versioning = REPLICA_VERSIONING,
) -> None:
    """Append a tombstone for each active row of a versioned log that matches ``condition``."""
    log.append(build_tombstones(log.read(), condition, run_time, versioning))


def compact_log(
    log: Table,
    partitions: Iterable | None = None,
    versioning: Versioning = REPLICA_VERSIONING,
) -> None:
    """Compact a versioned log to the latest row per key, across all or the given partitions.

    A tombstone is retained if it is the latest version of its key. Otherwise, a late-arriving
    older version would restore the deleted row.
    """
    partitions = None if partitions is None else list(partitions)
    log.overwrite(
        latest(log.read(partitions), versioning.key, versioning.order), partitions
    )


def sync_table(
    table: Table, desired_df: DataFrame, key_cols: Sequence[str], prune: bool
) -> DataFrame:
    """Upsert ``desired_df`` into the table, and delete all other rows if ``prune`` is set.

    Returns the applied plan: the output of ``join_desired_and_existing`` with an ``action`` column.
    """
    plan_df = materialize(
        join_desired_and_existing(desired_df, table.read(), key_cols).withColumn(
            "action", sync_action(prune)
        )
    )
    changes_df = plan_df.filter(col("action").isin("create", "update", "delete"))
    is_deleted = (col("action") == "delete").alias("_deleted")
    merge(
        table,
        changes_df.select(*map(column, key_cols), "desired.*", is_deleted),
        key_cols,
        deleted="_deleted",
    )
    return plan_df
