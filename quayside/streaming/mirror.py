"""CDC mirrors: an initial snapshot of source tables, followed by their change stream.

Changes are stored as row versions in an append-only log, so a batch needs no shuffle and no lookup
of existing data. Late, duplicate and out-of-order changes are resolved at read time.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_keys,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quayside.errors import ConfigError
from quayside.files import generate_unique_path
from quayside.frames import (
    collect_metadata,
    join_null_safe,
    union_with_label,
    spread,
    union_all,
)
from quayside.functions.times import date_id, utc_now
from quayside.operators.changes import CHANGE_SCHEMA, with_raw_fields
from quayside.operators.versions import is_live
from quayside.schema.specs import TableSpec
from quayside.scratch import cached, split_by
from quayside.session import run_in_parallel
from quayside.sources.jdbc import RemoteDatabase
from quayside.sources.warehouse import Warehouse
from quayside.streaming.feeds import follow, get_checkpoint_dir, read_feed
from quayside.streaming.mirror_config import MirrorConfig
from quayside.streaming.replicas import Fields, Replica

log = logging.getLogger(__name__)

# Only payload fields that belong to the destination are stored, as the others may contain secrets.
QUARANTINE_SCHEMA = (
    "lsn bigint, source_table string, op string, row_id bigint, received_at timestamp_ntz, "
    "destination string, reason string, raw_values string, stored boolean"
)

# Processed feed files and the maximum LSN of each. The file name is null if the feed is not a
# directory.
FILES_SCHEMA = "file string, lsn bigint"

_CHANGE_COLUMNS = ("op", "row_id", "old_id", "received_at", "new_row", "old_row")

SourceTables = Mapping[str, DataFrame]


class Mirror:
    """A CDC mirror in a warehouse. All state is persisted, so a new instance resumes from it.

    In every method, ``sources`` maps ``schema.table`` to the table's rows as of its mapping's
    ``snapshot_position``. ``live`` means the rows are read directly from the source database
    instead, and so already include every change the mirror has processed.
    """

    def __init__(
        self, warehouse: Warehouse, config: MirrorConfig, specs: Iterable[TableSpec]
    ):
        self.warehouse = warehouse
        self.config = config
        self.quarantine = warehouse.table(f"{config.name}_quarantine")
        self.files_read = warehouse.table(f"{config.name}_files")
        self._declared = {spec.name: spec for spec in specs}

    @property
    def installed(self) -> bool:
        return "installation" in self.quarantine.properties

    @property
    def is_complete(self) -> bool:
        """Whether the mirror is installed and all destinations exist, leaving nothing to copy."""
        tables = (
            self.warehouse.table(m.destination_table) for m in self.config.mappings
        )
        return self.installed and all(table.exists for table in tables)

    @property
    def state(self) -> str:
        """One of ``missing``, ``running`` (stream active in this session) or ``installed``."""
        if not self.installed:
            return "missing"
        return "running" if self._streams() else "installed"

    @property
    def progress(self) -> str:
        """The streaming checkpoint directory for this installation."""
        if not self.installed:
            raise ConfigError(f"the mirror {self.config.name} is not installed")
        return get_checkpoint_dir(
            self.warehouse, self.quarantine.properties["installation"]
        )

    @property
    def replicas(self) -> dict[str, Replica]:
        """The replicas, keyed by destination table name."""
        return {
            name: Replica(
                self.warehouse.table(name), self._declared[name], mapping, self.config
            )
            for mapping in self.config.mappings
            for name in [mapping.destination_table]
        }

    def check(self, sources: SourceTables | None) -> None:
        """Validate that the config can be installed from ``sources``, without writing anything."""
        self._validate(
            (sources or {}) if self._takes_snapshot and not self.is_complete else None
        )

    def run(
        self,
        sources: SourceTables | None = None,
        feed: str | DataFrame | None = None,
        run_time: datetime | None = None,
        live: bool = False,
    ) -> None:
        """Install or resync the mirror, then apply pending changes from ``feed``, as configured."""
        if self.config.resync and self.installed:
            self.resync(sources or {}, run_time, feed=feed, live=live)
        else:
            self.install(sources, run_time, feed, live)
        if feed is not None and not self.config.initial_snapshot_only:
            self.catch_up(feed)

    def install(
        self,
        sources: SourceTables | None = None,
        run_time: datetime | None = None,
        feed: str | DataFrame | None = None,
        live: bool = False,
    ) -> None:
        """Validate the config, then create any missing destination tables.

        This is idempotent, and an interrupted snapshot resumes with the missing tables. ``sources``
        is optional if the mirror is complete or takes no initial snapshot. When a table is added to
        a mirror that has already run, the changes it missed are backfilled from ``feed``.
        """
        self.check(sources)
        if sources and not self._takes_snapshot:
            sources = {name: df.limit(0) for name, df in sources.items()}
        if missing := [
            replica for replica in self.replicas.values() if not replica.table.exists
        ]:
            self._snapshot(
                missing, sources or {}, run_time, feed, live and self._takes_snapshot
            )
        if not self.installed:
            checkpoint_dir = generate_unique_path(
                get_checkpoint_dir(self.warehouse, ""), f"{self.config.name}-"
            )
            self.quarantine.set_properties(
                {"installation": checkpoint_dir.rpartition("/")[2]}
            )

    def create_views(self) -> None:
        """Create a ``<name>_current`` view of each destination's latest non-deleted rows."""
        for replica in self.replicas.values():
            self.warehouse.create_view(replica.view, replica.current_statement())

    def resync(
        self,
        sources: SourceTables,
        run_time: datetime | None = None,
        position: int | None = None,
        feed: str | DataFrame | None = None,
        live: bool = False,
    ) -> None:
        """Stop the mirror and overwrite every destination with a fresh snapshot.

        ``position``, if given, is the LSN of all snapshots. Changes up to it are ignored from now
        on, and later changes that the stream has already processed are replayed from ``feed``.
        Readers see the old table until the new one is complete.
        """
        self._validate(sources)
        replicas = list(self.replicas.values())
        if position is not None:
            new_mappings = (
                replace(r.mapping, snapshot_position=position) for r in replicas
            )
            replicas = [
                replace(r, mapping=mapping)
                for r, mapping in zip(replicas, new_mappings)
            ]
        self._snapshot(replicas, sources, run_time, feed, live)

    def start(
        self, feed: str | DataFrame, until_caught_up: bool = False
    ) -> StreamingQuery:
        """Start applying changes from ``feed``, a directory or a stream with the change schema."""
        if self.config.initial_snapshot_only:
            raise ConfigError(f"the mirror {self.config.name} only takes a snapshot")
        if isinstance(feed, str):
            batch_bytes = self.config.max_batch_size * self.config.bytes_per_change
            feed = _with_file_name(
                read_feed(self.warehouse.spark, feed, CHANGE_SCHEMA, batch_bytes)
            )
        interval = None if until_caught_up else self.config.flush_interval
        return follow(feed, self.apply, self.progress, interval)

    def catch_up(self, feed: str | DataFrame) -> None:
        """Apply all currently available changes, then stop."""
        self.start(feed, until_caught_up=True).awaitTermination()

    def stop(self) -> None:
        """Stop this mirror's streaming query if it is active in this session."""
        for query in self._streams():
            query.stop()

    def status(self) -> DataFrame:
        """Return total and deleted key counts, max version and last sync per ``destination``."""

        def compute_stats(replica: Replica) -> DataFrame:
            versioning = replica.versioning
            return replica.newest().agg(
                count("*").alias("key_count"),
                count_if(~is_live(versioning)).alias("deleted_keys"),
                F.max(versioning.version).alias("max_version"),
                F.max(versioning.synced_at).alias("last_synced_at"),
            )

        return union_with_label(
            "destination", {name: compute_stats(r) for name, r in self.replicas.items()}
        )

    def uninstall(self) -> list[str]:
        """Stop the mirror and drop its change logs, views, quarantine table and checkpoint.

        A later installation starts from scratch. Files written by this run are deleted. Orphaned
        directories from earlier runs are returned for the operator to remove.
        """
        self.stop()
        checkpoint_dirs = [self.progress] if self.installed else []
        owned = [
            replica for replica in self.replicas.values() if not replica.is_foreign
        ]
        views = [
            self.warehouse.table(r.view)
            for r in owned
            if self.warehouse.is_view(r.view)
        ]
        tables = [
            self.quarantine,
            self.files_read,
            *views,
            *(replica.table for replica in owned),
        ]
        orphaned_dirs = [directory for table in tables for directory in table.drop()]
        fs = self.warehouse.files
        return orphaned_dirs + [
            d for d in checkpoint_dirs if not fs.remove_own(d) and fs.exists(d)
        ]

    def apply(self, batch_df: DataFrame, token: str) -> None:
        """Write one micro-batch, skipping tables that have already applied it.

        The batch is partitioned by source table once, and each destination reads only its partition.
        """

        def write_quarantine(df: DataFrame) -> None:
            if not self.quarantine.has_applied(token):
                self.quarantine.append(df, {"token": token})

        with split_by(self._numbered(batch_df), "share") as partitions:
            if partitions and not self.files_read.has_applied(token):
                files_df = (
                    union_all(partitions.values())
                    .groupBy("file")
                    .agg(F.max("lsn").alias("lsn"))
                )
                self.files_read.append(files_df, {"token": token})
            self._store(partitions, self.replicas.values(), token, write_quarantine)
        if self.config.add_new_columns:
            self._update_views()

    @property
    def _takes_snapshot(self) -> bool:
        return self.config.do_initial_snapshot or self.config.initial_snapshot_only

    def _validate(self, sources: SourceTables | None) -> None:
        self.config.validate(sources, self._declared)
        if conflicts := [
            name for name, replica in self.replicas.items() if replica.is_foreign
        ]:
            raise ConfigError(
                f"mirror {self.config.name}: other tables are named {conflicts}"
            )

    def _numbered(self, changes_df: DataFrame) -> DataFrame:
        """Add ``share``, the 1-based streamed table index. Other changes keep only file and LSN."""
        tables = lit(self.config.streamed_tables).cast("array<string>")
        table_index = coalesce(array_position(tables, col("source_table")), lit(0))
        file_col = (
            col("file") if "file" in changes_df.columns else lit(None).cast("string")
        )
        columns = [
            when(col("share") > 0, col(name)).alias(name) for name in _CHANGE_COLUMNS
        ]
        indexed_df = changes_df.withColumns({"share": table_index, "file": file_col})
        return indexed_df.select("share", "file", "lsn", *columns)

    def _store(
        self,
        partitions: Mapping[int, DataFrame],
        replicas: Iterable[Replica],
        token: str,
        write_quarantine: Callable[[DataFrame], None],
    ) -> None:
        """Append each replica's partition, skipping tables without changes (usually most)."""
        table_indexes = {
            name: index for index, name in enumerate(self.config.streamed_tables, 1)
        }
        affected = [
            r
            for r in replicas
            if table_indexes.get(r.mapping.source_table) in partitions
        ]

        def append_changes(replica: Replica) -> DataFrame | None:
            changes_df = partitions[table_indexes[replica.mapping.source_table]]
            fields = self._fields(replica, changes_df)
            validated_df = stack.enter_context(
                cached(replica.judge_changes(spread(changes_df), fields))
            )
            max_date_col = date_id(F.max(when(col("stored"), col("received_at"))))
            max_date_id, error_count = validated_df.select(
                max_date_col, count("reason")
            ).first()
            if max_date_id is not None and not replica.table.has_applied(token):
                replica.append(validated_df, fields, max_date_id, token)
            return replica.held_back(validated_df) if error_count else None

        with ExitStack() as stack:
            results = run_in_parallel(self.warehouse.spark, append_changes, affected)
            if invalid_dfs := [df for df in results if df is not None]:
                write_quarantine(union_all(invalid_dfs))

    def _hold_back_once(self, df: DataFrame) -> None:
        """Quarantine rows, skipping those already quarantined by an earlier attempt or snapshot."""
        join_keys = ["destination", "lsn", "row_id", "raw_values"]
        with cached(
            join_null_safe(df, self.quarantine.read(), join_keys, "left_anti")
        ) as new_df:
            if new_df.count():
                self.quarantine.append(new_df)

    def _update_views(self) -> None:
        """Recreate existing views to reflect schema changes in their tables."""
        for replica in self.replicas.values():
            statement = replica.current_statement()
            stored_statement = self.warehouse.table(replica.view).properties.get(
                "statement"
            )
            if stored_statement not in (None, statement):
                self.warehouse.create_view(replica.view, statement)

    def _fields(self, replica: Replica, changes_df: DataFrame) -> Fields:
        """Return the fields to replicate, including new ones if ``add_new_columns`` is enabled."""
        if not self.config.add_new_columns:
            return replica.fields_with([])
        keys_df = (
            with_raw_fields(changes_df)
            .select(map_keys("sent").alias("names"))
            .distinct()
        )
        names_df = keys_df.select(explode("names")).distinct()
        return replica.fields_with(
            [name for (name,) in collect_metadata(names_df, "field names")]
        )

    def _streams(self) -> list[StreamingQuery]:
        active = self.warehouse.spark.streams.active if self.installed else []
        return [query for query in active if query.name == self.progress]

    def _snapshot(
        self,
        replicas: Sequence[Replica],
        sources: SourceTables,
        run_time: datetime | None,
        feed: str | DataFrame | None,
        live: bool,
    ) -> None:
        """Load snapshots. Any that lag behind the stream are backfilled before being published."""
        self.stop()
        backfill_df = None if live else self._missed_changes(replicas, feed)
        run_time, workers = (
            run_time or utc_now(),
            self.config.snapshot_tables_in_parallel,
        )
        if not self.quarantine.exists:
            self.files_read.create(FILES_SCHEMA)
            self.quarantine.create(QUARANTINE_SCHEMA)

        quarantine_lock = Lock()

        def write_quarantine(df: DataFrame) -> None:
            with quarantine_lock:
                self._hold_back_once(df)

        def load_replica(replica: Replica) -> None:
            source_df = sources.get(replica.mapping.source_table)
            replica.load_snapshot(
                source_df, run_time, replica.mapping.snapshot_position, write_quarantine
            )
            log.info(
                "loaded %s without the columns %s", replica.table.name, replica.excluded
            )

        with ExitStack() as stack:
            if backfill_df is not None:
                staging_tables = [
                    stack.enter_context(r.table.draft()) for r in replicas
                ]
                replicas = [
                    replace(r, table=table)
                    for r, table in zip(replicas, staging_tables)
                ]
            run_in_parallel(self.warehouse.spark, load_replica, replicas, workers)
            if backfill_df is not None:
                # Reuse the last batch's token so the replicas skip that batch if it is redelivered.
                token = self.files_read.properties["token"]
                for replica in replicas:
                    replica.table.set_properties({"token": None})
                with split_by(self._numbered(backfill_df), "share") as partitions:
                    self._store(partitions, replicas, token, self._hold_back_once)
        self._update_views()

    def _missed_changes(
        self, replicas: Sequence[Replica], feed: str | DataFrame | None
    ) -> DataFrame | None:
        """Return already processed changes that the snapshots lack, or None if there are none."""
        if not self.files_read.exists:
            return None
        position = min(replica.mapping.snapshot_position for replica in replicas)
        files_df = self.files_read.read().filter(col("lsn") > position).select("file")
        if files_df.isEmpty():
            return None
        if isinstance(feed, str):
            feed_df = _with_file_name(
                self.warehouse.spark.read.schema(CHANGE_SCHEMA).parquet(feed)
            )
            feed_df = feed_df.filter(col("lsn") > position)
            if files_df.join(
                feed_df.select("file").distinct(), "file", "left_anti"
            ).isEmpty():
                tables = sorted({replica.mapping.source_table for replica in replicas})
                changes_df = feed_df.filter(col("source_table").isin(tables))
                return changes_df.join(files_df, "file", "left_semi")
        raise ConfigError(
            f"mirror {self.config.name}: the changes after position {position} are no longer"
            " available; take a newer snapshot"
        )


def _with_file_name(changes_df: DataFrame) -> DataFrame:
    return changes_df.withColumn("file", col("_metadata.file_name"))


def read_database_sources(
    spark: SparkSession, database: RemoteDatabase, config: MirrorConfig
) -> SourceTables:
    """Read a mirror's source tables as parallel JDBC scans, partitioned as configured."""
    partitioning = config.snapshot_workers, config.snapshot_rows_per_partition
    return {
        m.source_table: database.scan(
            spark, *m.source_table.split("."), m.key, *partitioning
        )
        for m in config.mappings
    }


def run_mirror(
    warehouse: Warehouse,
    config: MirrorConfig,
    specs: Iterable[TableSpec],
    sources: SourceTables | None = None,
    feed: str | DataFrame | None = None,
    run_time: datetime | None = None,
) -> Mirror:
    """Create, run and return a mirror."""
    mirror = Mirror(warehouse, config, specs)
    mirror.run(sources, feed, run_time)
    return mirror
