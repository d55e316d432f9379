"""Incremental maintenance of tables derived from a versioned log.

A ledger stores the latest version of each key, including tombstones. For a batch of new versions,
it returns each key's before and after state, which is enough to update a derived table.

Each step commits an idempotency ``token`` together with its rows. If a step is retried after a
crash, or a stream replays its last batch, tables that already have the token are skipped.
"""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from quayside.frames import column, join_null_safe, alias_columns, union_all
from quayside.operators.versions import (
    REPLICA_VERSIONING,
    is_live,
    prune_columns,
    get_latest_versions,
)
from quayside.plans.incremental import get_affected_partitions, replace_rows_by_key
from quayside.schema.specs import Versioning
from quayside.scratch import staged
from quayside.sources.tables import Layout, Table

# After this many appends, a version table is compacted to one row per key.
COMPACTION_THRESHOLD = 500


@dataclass(frozen=True)
class Ledger:
    """Tracks the latest version per key. Each batch reads only its keys' buckets, then appends."""

    table: Table
    versioning: Versioning = REPLICA_VERSIONING
    compact_after: int = COMPACTION_THRESHOLD

    def advance(
        self, latest_df: DataFrame, value_cols: Sequence[str], token: str
    ) -> DataFrame:
        """Record a batch's latest versions and return their keys with ``before`` and ``after``.

        Both are structs of the order columns, ``live`` and ``value_cols``; ``before`` is null for a
        new key. They are equal if the batch had only stale or duplicate versions. ``latest_df`` is
        read twice and should be file-backed, so that a small batch shuffles no unrelated rows.
        """
        if self.table.has_applied(token):
            return self.table.read_newest()
        key = list(self.versioning.key)
        entry = struct(
            *self.versioning.order, is_live(self.versioning).alias("live"), *value_cols
        )
        incoming_df = latest_df.select(*key, entry.alias("after"))
        null_entry = lit(None).cast(incoming_df.schema["after"].dataType)
        steps = self.table.properties.get("steps", 0) + 1
        properties = {"token": token, "steps": steps}
        if not self.table.exists:
            layout = Layout.by_key(key[0])
            self.table.replace(
                incoming_df.withColumn("before", null_entry), layout, properties
            )
            return self.table.read_newest()
        if steps % self.compact_after == 0:
            compacted_df = (
                self.table.read().groupBy(*key).agg(F.max("after").alias("after"))
            )
            self.table.overwrite(compacted_df.withColumn("before", null_entry))
        existing_df = self.table.read(get_affected_partitions(self.table, incoming_df))
        existing_df = join_null_safe(
            existing_df, incoming_df.select(*key), key, "left_semi"
        )
        previous_df = existing_df.select(*key, "after", col("after").alias("before"))
        changes_df = union_all([previous_df, incoming_df]).groupBy(*key)
        changes_df = changes_df.agg(
            F.max("after").alias("after"), F.max("before").alias("before")
        )
        self.table.append(changes_df, properties)
        return self.table.read_newest()


@dataclass(frozen=True)
class LiveTotals:
    """Materialized totals over the live rows of a versioned log, grouped by ``by``.

    ``count`` names the row count column, and ``sums`` maps each summed column to its result type.
    Empty groups are removed. The totals are split into ``buckets`` buckets by the first grouping
    column, and each batch rewrites only the affected buckets.
    """

    totals: Table
    ledger: Ledger
    by: Sequence[str]
    count: str
    sums: Mapping[str, str]
    buckets: int = 1024

    def read(self) -> DataFrame:
        return self.totals.read()

    def apply(self, versions_df: DataFrame, token: str) -> None:
        """Add the batch's new live versions to the totals and retract the superseded ones."""
        if self.totals.has_applied(token):
            return
        value_cols = [*self.by, *self.sums]
        versioning = self.ledger.versioning
        latest_df = get_latest_versions(
            prune_columns(versions_df, value_cols, versioning), versioning
        )
        with (
            staged(latest_df) if self.ledger.table.exists else nullcontext(latest_df)
        ) as batch_df:
            changes_df = self.ledger.advance(batch_df, value_cols, token)
        sign = col("sign")
        signed_values = {
            name: (sign * coalesce(name, lit(0))).cast(data_type)
            for name, data_type in self.sums.items()
        }
        deltas_df = (
            changes_df.filter("NOT before <=> after")
            .selectExpr("stack(2, 1L, after, -1L, before) AS (sign, it)")
            .filter("it.live")
            .select("sign", "it.*")
            .select(*self.by, sign.alias(self.count), *alias_columns(signed_values))
        )
        affected_partitions = get_affected_partitions(self.totals, deltas_df)
        if not self.totals.exists:
            self.totals.create(
                deltas_df.schema, Layout.by_key(self.by[0], self.buckets)
            )
        combined_df = union_all([self.totals.read(affected_partitions), deltas_df])
        measures = {self.count: "bigint", **self.sums}
        totals_df = combined_df.groupBy(*self.by).agg(
            *[
                F.sum(name).cast(data_type).alias(name)
                for name, data_type in measures.items()
            ]
        )
        self.totals.overwrite(
            totals_df.filter(column(self.count) > 0),
            affected_partitions,
            {"token": token},
        )


def sync_from_replica(model: Table, ledger: Ledger, replica_df: DataFrame) -> DataFrame:
    """Update a table of live rows with the rows of ``replica_df`` synced since its last run.

    Returns the latest version of each newly synced key and its ``effect`` on the model:
    ``insert``, ``update``, ``delete`` or ``none``.
    """
    versioning = ledger.versioning
    key = list(versioning.key)
    version = versioning.version
    synced_at = column(versioning.synced_at)
    timestamp_type = replica_df.schema[versioning.synced_at].dataType
    if not model.exists:
        model.create(
            replica_df.drop(versioning.is_deleted).schema, Layout.by_key(key[0])
        )
    since = model.properties.get("token")
    new_df = (
        replica_df.filter(synced_at > lit(since).cast(timestamp_type))
        if since
        else replica_df
    )
    # If a run stopped after updating the ledger but before the model, complete it first.
    until = ledger.table.properties.get("token")
    if until == since:
        until = new_df.agg(F.max(synced_at).cast("string")).first()[0]
    if until is None:
        return new_df.select(*key, lit("none").alias("effect"), version).limit(0)

    new_df = new_df.filter(synced_at <= lit(until).cast(timestamp_type))
    with staged(get_latest_versions(new_df, versioning)) as latest_df:
        changes_df = ledger.advance(latest_df, [], until)
        changed_keys_df = changes_df.filter("NOT before <=> after").select(*key)
        updates_df = join_null_safe(latest_df, changed_keys_df, key, "left_semi")
        replace_rows_by_key(
            model, updates_df, key, versioning.is_deleted, properties={"token": until}
        )

    was_live = col("before.live").eqNullSafe(True)
    now_live = col("after.live")
    effect = (
        when(now_live & ~was_live, "insert")
        .when(was_live & ~now_live, "delete")
        .when(now_live & (col("after")[version] > col("before")[version]), "update")
        .otherwise("none")
    )
    return changes_df.select(
        *key, effect.alias("effect"), col("after")[version].alias(version)
    )
