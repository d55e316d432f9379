"""Parquet tables with atomic write-then-publish commits.

Spark's overwrite modes delete before they write, so readers can see partial data and a failed job
can lose the table. Here each load is written to a new directory, then committed by a small numbered
pointer file that lists the table's directories. A DataFrame keeps reading the snapshot it was
created from, so a job can safely read and replace the same table. A table has one writer at a time.
"""

import json
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, pmod, shiftright, xxhash64
from pyspark.sql.types import IntegralType, StructType

from quayside.errors import (
    ConcurrentWriteError,
    ConfigError,
    SchemaChangeError,
    TableNotFoundError,
)
from quayside.files import HadoopFileSystem, generate_unique_path
from quayside.frames import align_to_schema, as_schema, column, literal_rows, row_hash

# How long a replaced load is retained so that running queries can finish reading it.
READER_GRACE = timedelta(hours=6)

# Streams append every minute, so small loads are compacted after this many appends.
BUNDLE_EVERY = 100
SMALL_LOAD_BYTES = 256 * 1024 * 1024

# Integer keys that differ only in this many low-order bits share a bucket.
KEY_RANGE_BITS = 16

_WRITE_TASKS_PER_PARTITION = 16
_PARTITION_TYPES = ("boolean", "tinyint", "smallint", "int", "bigint", "date", "string")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Text formats would otherwise truncate timestamps to milliseconds.
_TIME_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# CSV files follow RFC 4180, preserve whitespace, and distinguish nulls from empty strings.
_CSV_OPTIONS = {
    **_TIME_OPTIONS,
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

AuditCallback = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Layout:
    """Partitioning, bucketing, sorting and file format settings for a table.

    Each ``partition_by`` value gets its own directory; Spark reads an empty string back as null.
    With ``sort_by``, a load's files are sorted (nulls last) and cover non-overlapping key ranges,
    so lookups can skip most files. End the sort key with a unique column to avoid skew, as rows
    with equal keys go to one task. ``sort_locally`` sorts each file without a shuffle.

    With ``buckets``, each directory holds one bucket of ``partition_by`` instead. Integer keys are
    bucketed by range, so a batch of recent keys touches few buckets; other keys are hashed.

    Each task writes a file to every partition it has rows for. When a load spans many
    partitions, ``gather`` avoids the resulting small files at the cost of a shuffle.
    """

    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    gather: bool = False
    rows_per_file: int = 0  # no limit
    file_format: str = "parquet"
    buckets: int = 0
    sort_locally: bool = False

    @classmethod
    def by_key(cls, key: str, buckets: int = 1024) -> "Layout":
        """Return a layout for upserts, where a batch reads and rewrites only affected buckets."""
        return cls(partition_by=key, gather=True, buckets=buckets)

    def partition_of(self, rows: DataFrame) -> Column:
        """Return an expression for each row's partition value or bucket ID."""
        partition_col = column(self.partition_by)
        if not self.buckets:
            return partition_col
        if isinstance(rows.schema[self.partition_by].dataType, IntegralType):
            return pmod(
                shiftright(partition_col.cast("bigint"), KEY_RANGE_BITS), self.buckets
            )
        return pmod(xxhash64(partition_col), self.buckets)

    @property
    def options(self) -> Mapping:
        """Reader and writer options needed to round-trip values in this file format."""
        return {"csv": _CSV_OPTIONS, "json": _TIME_OPTIONS}.get(self.file_format, {})

    def write(self, rows: DataFrame, folder: str) -> None:
        partition_cols = [self.partition_by] if self.partition_by else []
        if self.buckets:
            rows = rows.withColumn("_bucket", self.partition_of(rows))
            partition_cols = ["_bucket"]
        elif (
            partition_cols
            and dict(rows.dtypes).get(self.partition_by) not in _PARTITION_TYPES
        ):
            raise ConfigError(
                f"{self.partition_by} must have one of the types {_PARTITION_TYPES}"
            )
        if self.sort_by:
            sort_cols = [
                *partition_cols,
                *(column(name).asc_nulls_last() for name in self.sort_by),
            ]
            rows = rows if self.sort_locally else rows.repartitionByRange(*sort_cols)
            rows = rows.sortWithinPartitions(*sort_cols)
        elif self.gather:
            # Salt each partition across a few tasks; the rebalance splits any that are too large.
            salted_df = rows.withColumn(
                "_lane", pmod(row_hash(rows), lit(_WRITE_TASKS_PER_PARTITION))
            )
            rows = salted_df.hint("rebalance", *partition_cols, "_lane").drop("_lane")
        options = {"maxRecordsPerFile": self.rows_per_file, **self.options}
        rows.write.save(folder, self.file_format, partitionBy=partition_cols, **options)


@dataclass(frozen=True)
class TablePointer:
    """Metadata for one committed table snapshot. ``schema`` is None if the table does not exist."""

    number: int = 0
    schema: dict | None = None
    layout: Layout = Layout()
    folders: Sequence[str] = ()
    newest: Sequence[str] = ()  # directories added by the last write
    appends: int = 0  # appends since the last compaction
    dropped: Sequence[str] = ()  # dropped columns that older files may still contain
    properties: Mapping = field(default_factory=dict)


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _format_partition_values(values: Iterable) -> set[str]:
    normalized = (
        str(value).lower() if isinstance(value, bool) else value for value in values
    )
    return {
        _NULL_PARTITION if value in (None, "") else str(value) for value in normalized
    }


def _fingerprint_folders(folders: Iterable[str]) -> str:
    return sha256("\n".join(sorted(folders)).encode()).hexdigest()


class Table:
    """A table stored in the directory ``location``.

    All writes are atomic. They accept ``properties``, which are committed together with the
    data, and an ``audit`` callback, which receives the written rows and can raise to abort.
    """

    def __init__(
        self, spark: SparkSession, location: str, on_publish: Callable | None = None
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.name = self.location.rpartition("/")[2]
        self._files = HadoopFileSystem(spark, location)
        self._on_publish = on_publish
        self._known = TablePointer()
        self._replaced_at: dict[str, float] = {}

    @property
    def exists(self) -> bool:
        return self._pointer().schema is not None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._existing().schema)

    @property
    def layout(self) -> Layout:
        return self._pointer().layout

    @property
    def properties(self) -> Mapping:
        return self._pointer().properties

    def has_applied(self, token: str) -> bool:
        """Return whether ``token`` matches the most recently committed idempotency token."""
        return self.properties.get("token") == token

    def partitions(self, newest: bool = False) -> list[str]:
        """Return the partition values as strings; with ``newest``, only those of the last write."""
        pointer = self._existing()
        return sorted(
            set(
                map(
                    _parse_partition_value,
                    pointer.newest if newest else pointer.folders,
                )
            )
        )

    def folders(self) -> list[str]:
        """Return the current snapshot's data directories, for use by external readers."""
        return self._paths(self._existing().folders)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        pointer = self._existing()
        if partitions is None:
            return self._read(pointer, pointer.folders)
        requested = _format_partition_values(partitions)
        return self._read(
            pointer,
            [
                folder
                for folder in pointer.folders
                if _parse_partition_value(folder) in requested
            ],
        )

    def read_newest(self) -> DataFrame:
        """Read the rows stored by the last write."""
        pointer = self._existing()
        return self._read(pointer, pointer.newest)

    def highest(self, name: str) -> str | None:
        """Return a column's maximum as a string, for use as a writer's high-water mark.

        The result is cached in the table properties, so after one append only new rows are scanned.
        """
        pointer = self._existing()
        cache_key = f"highest {name}"
        cached_max, fingerprint = pointer.properties.get(cache_key, (None, None))
        folders_to_scan = pointer.newest
        if fingerprint != _fingerprint_folders(
            set(pointer.folders) - set(folders_to_scan)
        ):
            cached_max = None
            folders_to_scan = pointer.folders
        previous_max = lit(cached_max).cast(self.schema[name].dataType)
        max_expr = greatest(F.max(column(name)), previous_max).cast("string")
        max_value = self._read(pointer, folders_to_scan).select(max_expr).first()[0]
        self._publish(
            pointer, {cache_key: (max_value, _fingerprint_folders(pointer.folders))}
        )
        return max_value

    def create(
        self, schema: StructType | str, layout: Layout = Layout(), properties=None
    ) -> None:
        """Create an empty table, replacing any existing one."""
        empty_pointer = TablePointer(
            self._pointer().number, as_schema(schema).toNullable().jsonValue(), layout
        )
        self._publish(empty_pointer, properties)

    def replace(
        self,
        rows: DataFrame,
        layout: Layout = Layout(),
        properties=None,
        audit: AuditCallback | None = None,
    ) -> None:
        """Create the table from ``rows``, replacing any existing data and metadata."""
        empty_pointer = TablePointer(
            self._pointer().number, rows.schema.toNullable().jsonValue(), layout
        )
        self._load(empty_pointer, rows, lambda new_folders: [], properties, audit)

    def append(
        self,
        rows: DataFrame,
        properties=None,
        audit: AuditCallback | None = None,
        schema: StructType | None = None,
    ) -> None:
        """Append rows. Columns added by a new ``schema`` read as null in earlier loads."""
        if self._existing().appends >= BUNDLE_EVERY:
            self.bundle_small_loads()
        pointer, rows = self._fitted(rows, schema)
        pointer = replace(pointer, appends=pointer.appends + 1)
        self._load(
            pointer, rows, lambda new_folders: pointer.folders, properties, audit
        )

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Iterable | None = None,
        properties=None,
        audit: AuditCallback | None = None,
        schema: StructType | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given ``partitions`` plus those in ``rows``."""
        pointer, rows = self._fitted(rows, schema)

        def get_retained_folders(new_folders: list[str]) -> list[str]:
            if partitions is None or not pointer.layout.partition_by:
                return []
            overwritten = _format_partition_values(partitions) | set(
                map(_parse_partition_value, new_folders)
            )
            return [
                folder
                for folder in pointer.folders
                if _parse_partition_value(folder) not in overwritten
            ]

        self._load(pointer, rows, get_retained_folders, properties, audit)

    def bundle_small_loads(self) -> None:
        """Compact small loads into one load of well-sized files without changing the data."""
        pointer = replace(self._existing(), appends=0)
        sizes = dict(
            zip(pointer.folders, map(self._files.size, self._paths(pointer.folders)))
        )
        small_folders = [
            folder for folder, size in sizes.items() if size < SMALL_LOAD_BYTES
        ]
        if pointer.layout.partition_by:
            load_counts = Counter(map(_parse_partition_value, small_folders))
            small_folders = [
                folder
                for folder in small_folders
                if load_counts[_parse_partition_value(folder)] > 1
            ]
        layout = pointer.layout
        df = self._read(pointer, small_folders)
        if not layout.buckets:
            df = df.hint(
                "rebalance", *([layout.partition_by] if layout.partition_by else [])
            )
        self._load(
            pointer,
            df,
            lambda new_folders: sorted(sizes.keys() - small_folders),
            None,
            None,
        )

    @contextmanager
    def draft(self) -> Iterator["Table"]:
        """Yield a draft table whose writes are committed atomically or rolled back on failure."""
        draft = _DraftTable(self.spark, self.location, self._pointer())
        try:
            yield draft
        except Exception:
            for load in self._loads(draft._pointer()) - self._loads(self._pointer()):
                self._files.remove_own(load)
            raise
        self._publish(draft._pointer(), None)

    def set_properties(self, properties: Mapping | None) -> None:
        """Add or update table properties without modifying the data."""
        if properties:
            self._publish(self._existing(), properties)

    def truncate(self) -> None:
        """Remove all rows but keep the schema. No-op if the table does not exist."""
        if self.exists:
            self.create(self.schema, self.layout)

    def drop(self) -> list[str]:
        """Drop the table and ``vacuum`` its data."""
        if self.exists:
            self._publish(TablePointer(self._pointer().number), None)
        return self.vacuum()

    def vacuum(self) -> list[str]:
        """Delete this run's unreferenced loads. Return those of other runs, which are kept."""
        referenced = self._loads(self._pointer())
        loads = self._paths(self._files.names(f"{self.location}/data"))
        return [
            load
            for load in loads
            if load not in referenced and not self._files.remove_own(load)
        ]

    def _pointer_path(self, number: int) -> str:
        return f"{self.location}/_pointers/{number:012}.json"

    def _pointer(self) -> TablePointer:
        # Pointer numbers are contiguous, so an exponential search finds the latest one.
        number, step = self._known.number, 1
        while step:
            found = self._files.exists(self._pointer_path(number + step))
            number, step = (number + step, 2 * step) if found else (number, step // 2)
        if number != self._known.number:
            metadata = json.loads(self._files.read_text(self._pointer_path(number)))
            self._known = TablePointer(
                **{**metadata, "layout": Layout(**metadata["layout"])}
            )
        return self._known

    def _existing(self) -> TablePointer:
        pointer = self._pointer()
        if pointer.schema is None:
            raise TableNotFoundError(f"there is no table at {self.location}")
        return pointer

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.location}/data/{folder}" for folder in folders]

    def _loads(self, pointer: TablePointer) -> set[str]:
        return set(self._paths(folder.partition("/")[0] for folder in pointer.folders))

    def _read(self, pointer: TablePointer, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(pointer.schema)
        if not folders:
            return literal_rows(self.spark, [], schema)
        paths = self._paths(folders)
        layout = pointer.layout
        reader = self.spark.read.format(layout.file_format).options(**layout.options)
        if not layout.partition_by:
            return reader.load(paths, schema=schema)
        df = reader.load(paths, schema=schema, basePath=f"{self.location}/data")
        return df.select(*map(column, schema.names))

    def _fitted(
        self, rows: DataFrame, schema: StructType | None
    ) -> tuple[TablePointer, DataFrame]:
        pointer = self._existing()
        schema = (
            StructType.fromJson(pointer.schema)
            if schema is None
            else schema.toNullable()
        )
        extra_cols = [name for name in rows.columns if name not in schema.names]
        missing_cols = [name for name in schema.names if name not in rows.columns]
        if extra_cols or missing_cols:
            raise SchemaChangeError(self.name, extra_cols, missing_cols)
        if set(schema.names) & set(pointer.dropped):
            # Rewrite the table so that a re-added column does not expose its old values.
            self.replace(self.read(), pointer.layout, pointer.properties)
            pointer = self._existing()
        dropped_cols = [
            f["name"] for f in pointer.schema["fields"] if f["name"] not in schema.names
        ]
        rows = (
            rows
            if rows.schema.toNullable() == schema
            else align_to_schema(rows, schema)
        )
        return (
            replace(
                pointer,
                schema=schema.jsonValue(),
                dropped=[*pointer.dropped, *dropped_cols],
            ),
            rows,
        )

    def _load(
        self, pointer: TablePointer, rows: DataFrame, kept: Callable, properties, audit
    ) -> None:
        path = generate_unique_path(f"{self.location}/data", "load_id=L")
        new_folders = [path.rpartition("/")[2]]
        try:
            pointer.layout.write(rows, path)
            if pointer.layout.partition_by:
                new_folders = [
                    f"{new_folders[0]}/{name}"
                    for name in self._files.names(path)
                    if "=" in name
                ]
            if audit:
                audit(self._read(pointer, new_folders))
        except Exception:
            self._files.remove_own(path)
            raise
        new_pointer = replace(
            pointer, folders=[*kept(new_folders), *new_folders], newest=new_folders
        )
        self._publish(new_pointer, properties)

    def _publish(self, pointer: TablePointer, properties: Mapping | None) -> None:
        merged_properties = {**pointer.properties, **(properties or {})}
        next_pointer = replace(
            pointer, number=pointer.number + 1, properties=merged_properties
        )
        path = self._pointer_path(next_pointer.number)
        if not self._files.create_text(path, json.dumps(asdict(next_pointer))):
            raise ConcurrentWriteError(f"{self.name} was changed by another writer")
        now = time.monotonic()
        self._replaced_at |= dict.fromkeys(
            self._loads(self._known) - self._loads(next_pointer), now
        )
        self._known = next_pointer
        # Expire replaced loads so that they do not accumulate in long-running streams.
        for load, replaced_at in list(self._replaced_at.items()):
            if now - replaced_at > READER_GRACE.total_seconds():
                self._files.remove_own(load)
                del self._replaced_at[load]
        if self._on_publish:
            self._on_publish(self)


class _DraftTable(Table):
    """A table that stages uncommitted writes by keeping its pointer in memory."""

    def __init__(self, spark: SparkSession, location: str, pointer: TablePointer):
        super().__init__(spark, location)
        self._known = pointer

    def _pointer(self) -> TablePointer:
        return self._known

    def _publish(self, pointer: TablePointer, properties: Mapping | None) -> None:
        self._known = replace(
            pointer, properties={**pointer.properties, **(properties or {})}
        )
