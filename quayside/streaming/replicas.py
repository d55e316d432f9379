"""A mirror's destination table: a versioned log of snapshot rows and appended CDC changes.

The log is partitioned by the date of the batch that delivered each version, with the snapshot in
partition 0. Each file is ordered by the sort key. Only the latest partition receives appends.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    json_object_keys,
    lit,
    map_filter,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from quayside.frames import (
    align_to_schema,
    column,
    literal_rows,
    alias_columns,
    quote,
    with_expensive_column,
)
from quayside.functions.casts import to_bounded_decimal, safe_cast
from quayside.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    parse_json_struct,
    parse_json_map,
)
from quayside.functions.times import timestamp_literal
from quayside.operators.changes import (
    ROW_IMAGE,
    to_versioned_rows,
    is_delete,
    is_rejected_by_identity,
)
from quayside.operators.columns import undeclared
from quayside.operators.conform import ConformedRows, conform_to_spec, fill_defaults
from quayside.operators.versions import is_live, with_version_metadata
from quayside.schema.specs import ColumnSpec, TableSpec, Versioning
from quayside.schema.types import MAX_DECIMAL_DIGITS
from quayside.sources.tables import Layout, Table
from quayside.streaming.mirror_config import MirrorConfig, TableMapping

SYNC_DAY = "_sync_day"

# Maps each stored column to its payload field. The names differ only for columns added later.
Fields = Mapping[str, str]


def _version_column_name(name: str) -> str:
    """Return the name of a long column's version column, which is null if the value was omitted."""
    return f"_{name}_version"


def _widen_type(data_type: DataType) -> DataType:
    """Widen numeric types so that out-of-range values are preserved during parsing."""
    if isinstance(data_type, DecimalType):
        return DecimalType(MAX_DECIMAL_DIGITS, data_type.scale)
    if isinstance(data_type, FloatType):
        return DoubleType()
    return LongType() if isinstance(data_type, IntegralType) else data_type


@dataclass(frozen=True)
class Replica:
    """The stored copy of one mapped source table.

    Snapshot rows and changes are validated first: their ``values`` are cast to the declared types,
    and rows to quarantine get a ``reason`` and ``raw_values``. An invalid row is still ``stored``
    if its only errors are in unbounded numerics, which are then written as null.
    """

    table: Table
    declared: TableSpec
    mapping: TableMapping
    config: MirrorConfig

    @property
    def key(self) -> list[str]:
        return self.mapping.key_in(self.declared)

    @property
    def versioning(self) -> Versioning:
        return Versioning(
            key=tuple(self.key),
            is_deleted=self.config.soft_delete_column,
            synced_at=self.config.synced_at_column,
        )

    @property
    def is_foreign(self) -> bool:
        """Whether the destination table exists but was not created by this mirror."""
        return (
            self.table.exists
            and self.table.properties.get("mirror") != self.config.name
        )

    @property
    def excluded(self) -> list[str]:
        """The source columns excluded from replication, as recorded by the last snapshot."""
        return list(self.table.properties["excluded"])

    @property
    def view(self) -> str:
        """The name of the view of live rows."""
        return f"{self.table.name}_current"

    def log(self) -> DataFrame:
        """Return all stored versions, without deduplicating redelivered changes."""
        return self.table.read().drop(SYNC_DAY)

    def newest(self, days: Iterable[int] | None = None) -> DataFrame:
        """Return the latest version per key, including tombstones, with long columns filled in.

        Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
        Using one aggregate per column lets Spark prune columns that the query does not need.
        """
        grouped = self.table.read(days).groupBy(*map(column, self.key))
        return grouped.agg(*map(expr, self._newest_values()))

    def current(self) -> DataFrame:
        """Return the latest version per key, excluding deleted rows."""
        return self.newest().filter(is_live(self.versioning))

    def current_statement(self) -> str:
        """Return the SQL for the view of live rows that models and analysts query."""
        key_sql = ", ".join(map(quote, self.key))
        values_sql = ", ".join(self._newest_values())
        latest_sql = f"SELECT {key_sql}, {values_sql} FROM {quote(self.table.name)} GROUP BY {key_sql}"
        return f"SELECT * FROM ({latest_sql}) WHERE {quote(self.versioning.is_deleted)} = 0"

    def compact(self, full: bool = False) -> None:
        """Compact the partitions closed since the last compaction to one row per key.

        With ``full``, compact the entire log. Tombstones are retained because older versions may
        still arrive.
        """
        days = sorted(map(int, self.table.partitions()))
        if not full:
            days = [
                day for day in days[:-1] if day > self.table.properties["compacted_day"]
            ]
        if days:
            compacted_df = self.newest(days).withColumn(SYNC_DAY, lit(days[-1]))
            self.table.overwrite(
                compacted_df, days, {} if full else {"compacted_day": days[-1]}
            )

    def judge_snapshot(
        self, source_df: DataFrame | None, run_time: datetime
    ) -> DataFrame:
        """Validate snapshot rows, treating declared columns missing from the source as null."""
        spec = self._sent_columns
        source_df = (
            literal_rows(self.table.spark, [], spec.schema)
            if source_df is None
            else source_df
        )
        raw_cols = {
            field.name: (
                column(field.name)
                if field.name in source_df.columns
                else lit(None).cast(field.dataType)
            )
            for field in spec.schema
        }
        metadata = {
            "lsn": expr("0L"),
            "op": lit("snapshot"),
            "row_id": raw_cols.get(self.mapping.key, lit(None))
            .cast("string")
            .try_cast("bigint"),
            "received_at": timestamp_literal(run_time),
            **dict.fromkeys(("fault", "raw"), lit(None).cast("string")),
        }
        return self._judged(
            source_df.select(
                *alias_columns(raw_cols),
                struct(*alias_columns(metadata)).alias("_origin"),
            )
        )

    def judge_changes(self, changes: DataFrame, fields: Fields) -> DataFrame:
        """Parse and validate the source table's changes after the snapshot LSN."""
        row_image = expr(ROW_IMAGE)
        payload = col("payload")
        changes = changes.filter(col("lsn") > self.table.properties["position"])
        parsed_df = with_expensive_column(
            changes, "payload", self._record(row_image, fields)
        )
        raw_cols = {name: payload[name] for name in fields}
        if self.mapping.key in self._sent_columns.names:
            raw_cols = {self.mapping.key: col("row_id"), **raw_cols}
        error = (
            when(
                is_rejected_by_identity(lit(self.mapping.replica_identity)),
                "no_replica_identity",
            )
            .when(is_delete(), None)
            .when(payload.isNull(), "unreadable")
            .when(payload[CORRUPT_RECORD_COLUMN].isNotNull(), "wrong_type")
        )
        raw_values = map_filter(
            parse_json_map(payload[CORRUPT_RECORD_COLUMN]),
            lambda k, _: k.isin(*fields.values()),
        )
        metadata = {"fault": error, "raw": to_json(raw_values)}
        if self.mapping.long_columns:
            metadata["sent"] = json_object_keys(row_image)
        if self.config.honour_key_updates and (key_fields := fields.keys() & self.key):
            metadata["before"] = self._record(
                col("old_row"), {name: name for name in sorted(key_fields)}
            )
        metadata = struct(
            "lsn", "op", "row_id", "old_id", "received_at", *alias_columns(metadata)
        )
        return self._judged(
            parsed_df.select(*alias_columns(raw_cols), metadata.alias("_origin"))
        )

    def held_back(self, validated_df: DataFrame) -> DataFrame:
        """Return the rows that failed validation, with the quarantine table's columns."""
        table_names = {
            "source_table": self.mapping.source_table,
            "destination": self.table.name,
        }
        invalid_df = validated_df.filter("reason IS NOT NULL")
        invalid_df = invalid_df.select(
            "lsn", "op", "row_id", "received_at", "reason", "raw_values", "stored"
        )
        return invalid_df.withColumns(
            {name: lit(value) for name, value in table_names.items()}
        )

    def snapshot_rows(
        self, source_df: DataFrame | None, run_time: datetime
    ) -> DataFrame:
        """Return the accepted rows of ``source_df``, conformed to the replica's schema."""
        return self._accepted(self.judge_snapshot(source_df, run_time), run_time)

    def load_snapshot(
        self,
        source_df: DataFrame | None,
        run_time: datetime,
        snapshot_lsn: int,
        quarantine_rows: Callable[[DataFrame], None],
    ) -> None:
        """Overwrite the log with the declared columns of ``source_df``, at version 0.

        Changes up to ``snapshot_lsn`` are already in the snapshot and are ignored from now on.
        Invalid rows are counted during the write. The source is re-read only if there are any, to
        pass them to ``quarantine_rows`` before the log is published.
        """
        validated_df = self.judge_snapshot(source_df, run_time)
        observation = Observation()

        def quarantine_invalid_rows(_: DataFrame) -> None:
            if observation.get["faults"]:
                quarantine_rows(self.held_back(validated_df))

        spec = self._sent_columns
        source_cols = [] if source_df is None else source_df.columns
        version_cols = {
            _version_column_name(name): expr("0L") for name in self.mapping.long_columns
        }
        observed_df = validated_df.select("values", "stored", "reason")
        observed_df = observed_df.observe(observation, count("reason").alias("faults"))
        accepted_df = self._accepted(observed_df, run_time).withColumns(version_cols)
        properties = {
            "mirror": self.config.name,
            "token": self.table.properties.get("token"),
            "position": snapshot_lsn,
            "excluded": undeclared([*source_cols, *self.mapping.exclude], spec.names),
            "fields": {name: name for name in spec.names if name != self.mapping.key},
            "batches": 0,
            "compacted_day": 0,
        }
        layout = Layout(
            partition_by=SYNC_DAY,
            sort_by=self.declared.sort_key or self.key,
            sort_locally=True,
            rows_per_file=self.config.snapshot_rows_per_partition,
        )
        versioned_df = with_version_metadata(
            accepted_df, timestamp_literal(run_time), versioning=self.versioning
        )
        self.table.replace(
            versioned_df.withColumn(SYNC_DAY, lit(0)),
            layout,
            properties,
            quarantine_invalid_rows,
        )

    def fields_with(self, payload_fields: Iterable[str]) -> Fields:
        """Return the column-to-field mapping plus any new, non-excluded ``payload_fields``."""
        fields = dict(self.table.properties["fields"])
        columns = self.table.schema.names
        for field in undeclared(
            payload_fields,
            [*columns, *fields.values(), *self.excluded, CORRUPT_RECORD_COLUMN],
        ):
            # Payload field names are case-sensitive, but Spark column names are not.
            used_names = {"", *(col_name.lower() for col_name in [*columns, *fields])}
            name = field
            while name.lower() in used_names:
                name += "_"
            fields[name] = field
        return fields

    def append(
        self, validated_df: DataFrame, fields: Fields, day: int, token: str
    ) -> None:
        """Append a batch of validated changes, the latest of which was received on ``day``."""
        names = validated_df.schema["values"].dataType.names
        values = {name: col("values")[name] for name in names}
        key_values = {
            name: (values.pop(name), self._old_value(validated_df, name))
            for name in self.key
        }
        for name in self.mapping.long_columns:
            is_present = ~is_delete() & array_contains("sent", name)
            values[_version_column_name(name)] = when(is_present, col("lsn"))
        honour_key_updates = self.config.honour_key_updates
        versioned_df = to_versioned_rows(
            validated_df.filter("stored"),
            values,
            self.versioning,
            honour_key_updates,
            key_values,
        )
        active_day = max([day, *map(int, self.table.partitions())])
        versioned_df = self._with_defaults(versioned_df, None).withColumn(
            SYNC_DAY, lit(active_day)
        )

        stored_schema = self.table.schema
        new_fields = [
            StructField(name, StringType())
            for name in fields
            if name not in stored_schema.names
        ]
        batch_count = self.table.properties["batches"] + 1
        properties = {"token": token, "fields": fields, "batches": batch_count}
        self.table.append(
            versioned_df, properties, schema=StructType([*stored_schema, *new_fields])
        )
        if self.config.compact_after and batch_count % self.config.compact_after == 0:
            self.compact()

    def mend(
        self, keys_df: DataFrame, source_df: DataFrame, lsn: int, run_time: datetime
    ) -> None:
        """Repair the given keys from ``source_df`` at version ``lsn``, tombstoning missing ones.

        Columns added by schema evolution are not declared, so they keep their current values.
        """
        expected_df = self.snapshot_rows(source_df, run_time).withColumn(
            "_found", lit(True)
        )
        repaired_df = keys_df.join(expected_df, self.key, "left")
        if added_cols := undeclared(
            self.table.properties["fields"], expected_df.columns
        ):
            current_df = self.current().select(*map(column, [*self.key, *added_cols]))
            repaired_df = repaired_df.join(current_df, self.key, "left")
        version_cols = map(_version_column_name, self.mapping.long_columns)
        repaired_df = repaired_df.withColumns(
            dict.fromkeys(version_cols, when(col("_found"), lsn))
        )
        versioned_df = with_version_metadata(
            repaired_df,
            timestamp_literal(run_time),
            lsn,
            isnull("_found"),
            self.versioning,
        )
        active_day = max(map(int, self.table.partitions()), default=0)
        self.table.append(
            align_to_schema(
                versioned_df.withColumn(SYNC_DAY, lit(active_day)), self.table.schema
            )
        )

    @property
    def _sent_columns(self) -> TableSpec:
        """The declared columns that the source provides, with their incoming types."""
        excluded_cols = {
            *self.versioning.order,
            self.versioning.is_deleted,
            *self.mapping.exclude,
        }
        type_overrides = dict.fromkeys(
            self.mapping.unbounded_numerics, "Nullable(String)"
        )
        source_cols = [
            replace(
                col_spec,
                type_override=type_overrides.get(col_spec.name, col_spec.type_override),
            )
            for col_spec in self.declared.columns
            if col_spec.name not in excluded_cols
        ]
        return TableSpec(self.declared.name, tuple(source_cols))

    def _record(self, row_image: Column, fields: Fields) -> Column:
        """Parse a row image with ``parse_json_struct``, renaming ``fields`` to their columns."""
        declared_types = {
            field.name: _widen_type(field.dataType)
            for field in self._sent_columns.schema
        }
        types = {
            name: declared_types.get(name, StringType())
            for name in [*fields, CORRUPT_RECORD_COLUMN]
        }
        payload_schema = StructType(
            [StructField(field, types[name]) for name, field in fields.items()]
        )
        target_schema = StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )
        return parse_json_struct(row_image, payload_schema).cast(
            target_schema.toNullable()
        )

    def _judged(self, df: DataFrame) -> DataFrame:
        """Validate raw columns. Only keys must be non-null, and deletes need only a valid key."""
        spec = self._sent_columns
        names = df.drop("_origin").columns
        key_spec = TableSpec(
            spec.name,
            tuple(col_spec for col_spec in spec.columns if col_spec.name in self.key),
        )
        non_key_cols = [
            ColumnSpec(
                col_spec.name,
                f"Nullable({col_spec.type_override or col_spec.data_type})",
            )
            for col_spec in spec.columns
            if col_spec.name not in self.key
        ]
        row_result = conform_to_spec(
            df, TableSpec(spec.name, (*key_spec.columns, *non_key_cols))
        )
        key_result = ConformedRows(row_result.rows, key_spec)
        is_upsert = col("_origin.op") != "D"
        violations = when(is_upsert & ~row_result.conforms, row_result.reasons).when(
            ~key_result.conforms, key_result.reasons
        )
        error = coalesce("_origin.fault", array_join(violations, ","))

        values = {
            col_name: (
                row_result.value(col_name)
                if col_name in spec.names
                else column(col_name)
            )
            for col_name in names
        }
        decimal_cols = (
            ()
            if self.config.unbounded_numerics_as_text
            else self.mapping.unbounded_numerics
        )
        cast_errors = []
        for name in decimal_cols:
            values[name], cast_status = to_bounded_decimal(row_result.value(name))
            cast_failed = is_upsert & cast_status.isin("overflow", "not_numeric")
            cast_errors.append(when(cast_failed, concat(lit(f"{name}:"), cast_status)))
        reason = coalesce(error, *cast_errors)
        raw_values = coalesce("_origin.raw", to_json(struct(*map(column, names))))
        is_accepted = isnull("_origin.fault") & when(
            is_upsert, row_result.conforms
        ).otherwise(key_result.conforms)
        validation_cols = {
            "stored": is_accepted,
            "reason": reason,
            "raw_values": when(reason.isNotNull(), raw_values),
        }
        typed_values = struct(*alias_columns(values)).alias("values")
        return row_result.rows.select(
            "_origin.*", typed_values, *alias_columns(validation_cols)
        ).drop("fault", "raw")

    def _old_value(self, validated_df: DataFrame, name: str) -> Column:
        """Return a key column's value before the change, or null if it was not sent."""
        if name == self.mapping.key:
            value, source_type = col("old_id"), LongType()
        elif "before" in validated_df.columns:
            value = col("before")[name]
            source_type = validated_df.schema["before"].dataType[name].dataType
        else:
            return lit(None)
        (target_type,) = (
            col_spec.type for col_spec in self.declared.columns if col_spec.name == name
        )
        return safe_cast(value, source_type, target_type)

    def _accepted(self, validated_df: DataFrame, run_time: datetime) -> DataFrame:
        return self._with_defaults(
            validated_df.filter("stored").select("values.*"), run_time
        )

    def _with_defaults(self, df: DataFrame, run_time: datetime | None) -> DataFrame:
        return (
            df
            if self.config.keep_nulls
            else fill_defaults(df, self._sent_columns, run_time)
        )

    def _newest_values(self) -> list[str]:
        ordering_cols = {}
        for name in self.mapping.long_columns:
            ordering_cols[name] = ordering_cols[_version_column_name(name)] = (
                _version_column_name(name)
            )
        version_col = self.versioning.version
        return [
            f"max_by({quote(name)}, {quote(ordering_cols.get(name, version_col))}) AS {quote(name)}"
            for name in self.table.schema.names
            if name not in (*self.key, SYNC_DAY)
        ]
