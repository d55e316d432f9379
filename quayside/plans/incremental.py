"""Incremental loads into stored tables: watermark filtering, upserts and schema evolution."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from quayside.errors import ConfigError, SchemaChangeError
from quayside.frames import (
    align_to_schema,
    collect_metadata,
    column,
    join_null_safe,
    row_hash,
    union_all,
)
from quayside.operators.joins import lookup_join
from quayside.operators.versions import latest
from quayside.scratch import staged
from quayside.sources.tables import Table

SCHEMA_CHANGE_POLICIES = ("ignore", "fail", "append_new_columns", "sync_all_columns")


def get_affected_partitions(table: Table, df: DataFrame) -> list | None:
    """Return the partitions of ``table`` that ``df`` has rows for, or None if unpartitioned."""
    if not table.layout.partition_by:
        return None
    partitions_df = df.select(table.layout.partition_of(df)).distinct()
    return [row[0] for row in collect_metadata(partitions_df, "partitions")]


@dataclass(frozen=True)
class Increment:
    """The watermark range of an incremental run: rows whose ``column`` is greater than ``since``.

    ``until`` is an optional inclusive upper bound. Both bounds are stored as strings.
    """

    column: str
    since: str | None = None
    until: str | None = None

    def of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this increment. Literal bounds let the scan skip already loaded data."""
        value = column(self.column)
        data_type = df.schema[self.column].dataType
        if self.since is not None:
            df = df.filter(value > lit(self.since).cast(data_type))
        return (
            df
            if self.until is None
            else df.filter(value <= lit(self.until).cast(data_type))
        )

    def with_past(self, df: DataFrame) -> DataFrame:
        """Return all rows except those after ``until``. Rows with a null ``column`` are kept."""
        value = column(self.column)
        until = lit(self.until).cast(df.schema[self.column].dataType)
        return df.filter(~(value > until).eqNullSafe(True))

    def reaching(self, df: DataFrame) -> "Increment":
        """Return a copy whose ``until`` is the high watermark of ``df`` (None if no row is new)."""
        watermark_df = self.of(df).select(F.max(column(self.column)).cast("string"))
        return replace(self, until=watermark_df.first()[0])


def evolve_schema(table: Table, batch: StructType, policy: str) -> StructType:
    """Return the schema ``table`` will have after loading a batch under a schema change policy.

    ``ignore`` keeps the table's columns, ``fail`` raises if they differ, ``append_new_columns``
    adds the batch's new columns, and ``sync_all_columns`` also drops those missing from the batch.
    """
    if policy not in SCHEMA_CHANGE_POLICIES:
        raise ConfigError(f"unknown schema change policy {policy!r}")
    table_schema = table.schema
    added = [field for field in batch if field.name not in table_schema.names]
    removed = [name for name in table_schema.names if name not in batch.names]
    if policy == "fail" and (added or removed):
        raise SchemaChangeError(table.name, [field.name for field in added], removed)
    if policy == "ignore":
        return table_schema
    dropped = removed if policy == "sync_all_columns" else []
    return StructType(
        [field for field in table_schema if field.name not in dropped] + added
    )


def append(
    table: Table, batch: DataFrame, on_schema_change: str = "fail", **options
) -> None:
    """Append a batch. Adding or dropping columns does not rewrite existing rows."""
    schema = evolve_schema(table, batch.schema, on_schema_change)
    table.append(align_to_schema(batch, schema), schema=schema, **options)


def insert_overwrite(
    table: Table, batch: DataFrame, on_schema_change: str = "fail", **options
) -> None:
    """Overwrite each partition that the batch has rows for (dynamic partition overwrite)."""
    if not table.layout.partition_by:
        raise ConfigError(f"{table.name} has no partitions to overwrite")
    schema = evolve_schema(table, batch.schema, on_schema_change)
    table.overwrite(
        align_to_schema(batch, schema), partitions=[], schema=schema, **options
    )


def deduplicate_by_key(
    batch: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order`` per key. A row hash breaks ties deterministically."""
    return latest(
        batch.withColumn("_tie", row_hash(batch)), key, [*order, "_tie"]
    ).drop("_tie")


def drop_deleted(batch: DataFrame, flag_col: str) -> DataFrame:
    """Keep the rows whose ``flag_col`` is false, 0 or null."""
    return batch.filter(~column(flag_col).cast("boolean").eqNullSafe(True))


def merge(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (),
    deleted: str | None = None,
    on_schema_change: str = "fail",
    **options,
) -> int:
    """Upsert a batch by a unique key, and return the number of keys in the batch.

    The batch is deduplicated to the highest ``order`` per key. Each row fully replaces the existing
    row, or deletes it if the ``deleted`` flag is set. The flag and order columns are only written
    if they are in the table schema.
    """
    helper_cols = [
        name for name in (*order, deleted) if name and name not in table.schema.names
    ]
    schema = evolve_schema(table, batch.drop(*helper_cols).schema, on_schema_change)
    with staged(deduplicate_by_key(batch, key, order)) as updates_df:
        if (key_count := updates_df.count()) or schema != table.schema:
            replace_rows_by_key(
                table, updates_df, key, deleted, schema=schema, **options
            )
        else:
            table.set_properties(options.get("properties"))
    return key_count


def delete_insert(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    on_schema_change: str = "fail",
    **options,
) -> int:
    """Delete existing rows matching the batch's keys, insert the batch and return its row count.

    Unlike in a merge, keys need not be unique, e.g. an order with multiple line items.
    """
    schema = evolve_schema(table, batch.schema, on_schema_change)
    with staged(batch) as updates_df:
        if (row_count := updates_df.count()) or schema != table.schema:
            replace_rows_by_key(
                table, updates_df, key, unique=False, schema=schema, **options
            )
        else:
            table.set_properties(options.get("properties"))
    return row_count


def replace_rows_by_key(
    table: Table,
    updates_df: DataFrame,
    key: Sequence[str],
    deleted: str | None = None,
    unique: bool = True,
    **options,
) -> None:
    """Delete rows matching the keys in ``updates_df``, and insert its rows not flagged ``deleted``.

    For a partitioned table, only affected partitions are rewritten. ``updates_df`` is read several
    times and should be file-backed. This also gives Spark the size statistics to decide whether to
    broadcast it, which avoids shuffling the existing rows.
    """

    def join_update_keys(target_df: DataFrame, how: str) -> DataFrame:
        if unique:
            return join_null_safe(
                target_df, updates_df.select(*map(column, key)), key, how
            )
        # Non-unique keys may be skewed. Wrapping the key in a struct makes the join null-safe.
        key_struct = struct(*map(column, key)).alias("_key")
        return lookup_join(
            target_df.select("*", key_struct),
            updates_df.select(key_struct).distinct(),
            ["_key"],
            how,
        )

    inserts_df = drop_deleted(updates_df, deleted) if deleted else updates_df
    affected_partitions = None
    if table.layout.partition_by in key:
        affected_partitions = get_affected_partitions(table, updates_df)
    elif table.layout.partition_by:
        matched_df = join_update_keys(table.read(), "left_semi")
        affected_partitions = get_affected_partitions(
            table, union_all([matched_df, align_to_schema(inserts_df, table.schema)])
        )
    schema = options.get("schema", table.schema)
    unchanged_df = join_update_keys(table.read(affected_partitions), "left_anti")
    table.overwrite(
        align_to_schema(unchanged_df, schema).union(
            align_to_schema(inserts_df, schema)
        ),
        affected_partitions,
        **options,
    )
