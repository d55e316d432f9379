"""Small DataFrame helpers, and the size checks that guard every collect and broadcast."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, explode, lit, transform, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType, DataType, StructType, VariantType

from quayside.errors import ConfigError

MAX_METADATA_ROWS = 100_000

_MIN_BYTES_PER_TASK = 256 * 1024
_TARGET_BYTES_PER_CORE = 8 * 1024 * 1024
_MAX_BYTES_PER_TASK = 64 * 1024 * 1024


def quote(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quote(name))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [expr.alias(name) for name, expr in columns.items()]


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once however often ``func`` references it."""
    return transform(array(expr), lambda x: func(x))[0]


def with_expensive_column(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but prevents Spark from inlining ``expr`` into downstream filters."""
    return rows.withColumn(name, explode(array(expr)))


def as_schema(schema: StructType | str) -> StructType:
    """Accept a schema as an object or as text such as ``"id bigint, name string"``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. It has a known size and needs no Python worker."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: dict) -> DataFrame:
    """Union the values of ``dfs``, adding each one's key as a leading ``label_col`` column."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def align_to_schema(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""
    existing_columns = set(rows.columns)
    aligned = []
    for field in as_schema(schema).toNullable():
        expr = column(field.name) if field.name in existing_columns else lit(None)
        aligned.append(expr.cast(field.dataType).alias(field.name))
    return rows.select(aligned)


def is_scalar(data_type: DataType) -> bool:
    """Return whether the type is a scalar that supports hashing and comparison."""
    return isinstance(data_type, AtomicType) and not isinstance(data_type, VariantType)


def row_hash(rows: DataFrame) -> Column:
    """Return a hash of the scalar columns of ``rows``."""
    return xxhash64(
        lit(0), *[column(f.name) for f in rows.schema if is_scalar(f.dataType)]
    )


def join_null_safe(
    rows: DataFrame, other: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``join_keys`` with null-safe equality, keeping the key columns from ``rows``."""
    aliases = {name: f"_other_key_{i}" for i, name in enumerate(join_keys)}
    conditions = [
        column(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def collect_metadata(
    rows: DataFrame, description: str, limit: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect metadata rows to the driver, raising ``ConfigError`` if they exceed ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ConfigError(f"more than {limit} {description}")
    return collected


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    limit = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return limit >= 0 and _estimate_size_bytes(rows) <= limit


def estimate_num_partitions(rows: DataFrame, num_splits: int = 1) -> int:
    """Estimate the partition count for one of ``num_splits`` equal splits of a file scan.

    Targets one partition per core, unless that would make the partitions too small or too large.
    """
    size_bytes = _estimate_size_bytes(rows) // num_splits
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(cores, size_bytes // _MIN_BYTES_PER_TASK),
        size_bytes // _MAX_BYTES_PER_TASK,
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    Parquet is read in whole row groups, so a micro-batch often has only a few partitions.
    Inputs that are large or span many files are returned unchanged.
    """
    threshold_bytes = (
        rows.sparkSession.sparkContext.defaultParallelism * _TARGET_BYTES_PER_CORE
    )
    if rows.isStreaming or _estimate_size_bytes(rows) >= threshold_bytes:
        return rows
    num_partitions = estimate_num_partitions(rows)
    return (
        rows.repartition(num_partitions)
        if num_partitions > max(1, len(rows.inputFiles()))
        else rows
    )
