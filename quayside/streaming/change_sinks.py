"""Sinks that incrementally maintain results directly from the CDC stream.

Each has an ``apply(batch, token)`` method to pass to ``quayside.streaming.feeds.follow``, and
produces the same result regardless of arrival order or batch boundaries.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from quayside.frames import can_broadcast, union_all
from quayside.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    date_id,
    floor_timestamp,
    micros_between,
)
from quayside.operators.changes import is_delete, is_valid_change
from quayside.operators.versions import latest
from quayside.plans.incremental import get_affected_partitions
from quayside.scratch import cached, staged
from quayside.sources.tables import Layout, Table
from quayside.sources.warehouse import Warehouse


def append_idempotent(
    table: Table,
    changes_df: DataFrame,
    token: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Deduplicate changes by ``lsn``, then ``transform`` and append those not yet in the table.

    The table is partitioned by ``received_day``. Duplicates share their original capture time,
    so only the batch's partitions are scanned for them, regardless of the size of the history.
    """
    if table.has_applied(token):
        return
    with cached(changes_df):
        dated_df = changes_df.withColumn("received_day", date_id("received_at")).drop(
            "received_at"
        )
        deduped_df = dated_df.dropDuplicates(["lsn"])
        if not table.exists:
            table.replace(
                transform(deduped_df),
                Layout(partition_by="received_day"),
                {"token": token},
            )
            return
        existing_df = table.read(get_affected_partitions(table, dated_df)).select("lsn")
        table.append(
            transform(deduped_df.join(existing_df, "lsn", "left_anti")),
            {"token": token},
        )


class CurrentRowsSink:
    """Maintains the view ``name`` with the latest valid change for each non-deleted source row.

    The view filters ``<name>_keys``, an upserted table with one row per key. Deletes are kept as
    tombstones so that late changes cannot restore a row. A batch rewrites only affected buckets.
    """

    KEY = ("row_id", "source_table")
    SCHEMA = (
        "source_table string, row_id bigint, lsn bigint, commit_ts timestamp_ntz, "
        "new_row string, op string"
    )

    def __init__(self, warehouse: Warehouse, name: str):
        self.keys = warehouse.table(f"{name}_keys")
        if not self.keys.exists:
            self.keys.create(self.SCHEMA, Layout.by_key("row_id"))
        warehouse.create_view(
            name, f"SELECT * EXCEPT (op) FROM {self.keys.name} WHERE op <> 'D'"
        )

    def apply(self, changes_df: DataFrame, token: str) -> None:
        if self.keys.has_applied(token):
            return
        key_cols = list(self.KEY)
        valid_df = changes_df.filter(is_valid_change()).select(self.keys.schema.names)
        with staged(latest(valid_df, key_cols, ["lsn"])) as updates_df:
            affected_partitions = get_affected_partitions(self.keys, updates_df)
            merged_df = self._upserted(self.keys.read(affected_partitions), updates_df)
            self.keys.overwrite(merged_df, affected_partitions, {"token": token})

    def _upserted(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the latest change per key. Each input must have at most one row per key."""
        key_cols = list(self.KEY)
        if can_broadcast(batch_keys_df := updates_df.select(key_cols)):
            # Only existing rows that match the batch's keys are shuffled for comparison.
            candidates_df = union_all(
                [updates_df, existing_df.join(batch_keys_df, key_cols, "left_semi")]
            )
            dfs = [
                latest(candidates_df, key_cols, ["lsn"]),
                existing_df.join(batch_keys_df, key_cols, "left_anti"),
            ]
            return union_all(dfs)
        # Without a broadcast, every join shuffles all existing rows, so use a single join.
        payload = struct(*updates_df.drop(*key_cols).columns)
        new_df = updates_df.select(*key_cols, payload.alias("new"))
        old_df = existing_df.select(*key_cols, payload.alias("old"))
        # Compare structs so that a null lsn sorts lowest.
        is_newer = isnull("old") | (struct("new.lsn") > struct("old.lsn"))
        latest_change = when(is_newer, col("new")).otherwise(col("old")).alias("winner")
        return (
            new_df.join(old_df, key_cols, "full")
            .select(*key_cols, latest_change)
            .select(*key_cols, "winner.*")
        )


class HourlyLagSink:
    """Aggregates change counts and ingestion lag by source table and commit hour."""

    def __init__(self, warehouse: Warehouse, name: str, slow_after_seconds: int = 60):
        self.hours = warehouse.table(name)
        self.seen = warehouse.table(f"{name}_changes")
        self.slow_after_micros = slow_after_seconds * MICROS_PER_SECOND

    def apply(self, changes_df: DataFrame, token: str) -> None:
        if self.hours.has_applied(token):
            return
        lag_df = changes_df.select(
            "lsn",
            "received_at",
            "source_table",
            floor_timestamp(col("commit_ts"), HOUR).alias("hour_start"),
            is_delete().alias("is_delete"),
            micros_between(col("commit_ts"), col("received_at")).alias("lag"),
        )
        append_idempotent(self.seen, lag_df, token)
        metrics_df = self.seen.read_newest().selectExpr(
            "source_table",
            "hour_start",
            "1L AS changes",
            "bigint(is_delete) AS deletes",
            f"bigint(lag > {self.slow_after_micros}) AS slow_changes",
            "CAST(lag AS decimal(38, 0)) AS total_lag",
            "lag AS max_lag",
        )
        metrics_df = (
            union_all([self.hours.read(), metrics_df])
            if self.hours.exists
            else metrics_df
        )
        sums = [
            F.sum(c).alias(c)
            for c in ("changes", "deletes", "slow_changes", "total_lag")
        ]
        max_lag = F.max("max_lag").alias("max_lag")
        hourly_df = metrics_df.groupBy("source_table", "hour_start").agg(*sums, max_lag)
        self.hours.replace(hourly_df, properties={"token": token})

    def read(self) -> DataFrame:
        """Return the hourly aggregates with mean and maximum lag in seconds."""
        lag_micros = {
            "mean_lag_seconds": col("total_lag").cast("double") / col("changes"),
            "max_lag_seconds": col("max_lag"),
        }
        lag_seconds = {
            name: micros / MICROS_PER_SECOND for name, micros in lag_micros.items()
        }
        return self.hours.read().withColumns(lag_seconds).drop("total_lag", "max_lag")
