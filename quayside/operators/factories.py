"""Generate deterministic synthetic rows from table specs, to test models without real data.

Every value is derived from a hash of the seed, column name and row identifier. The same seed gives
the same rows on any cluster, regardless of partitioning or task retries.
"""

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    concat,
    date_from_unix_date,
    explode,
    get,
    lit,
    map_from_arrays,
    md5,
    pmod,
    regexp_replace,
    sequence,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)

from quayside.errors import ConfigError
from quayside.functions.times import (
    EPOCH,
    from_micros,
    timedelta_to_micros,
    literal,
    timestamp_literal,
)
from quayside.operators.columns import undeclared
from quayside.operators.ordered import with_global_row_number
from quayside.operators.versions import with_version_metadata
from quayside.schema.specs import TableSpec
from quayside.schema.types import DeclaredType, declared_type

NULL_FRACTION = 0.25
_MAX_RANDOM_RANGE = 2**62


def share(hash_col: Column) -> Column:
    """Map a hash to a uniform value in [0, 1)."""
    return pmod(hash_col, lit(2**53)) / float(2**53)


def _generate_int(hash_col: Column, low: int, high: int) -> Column:
    low = max(low, -_MAX_RANDOM_RANGE // 2)
    high = min(high, _MAX_RANDOM_RANGE // 2)
    return pmod(hash_col, lit(high - low + 1)) + low


def _generate_text(declared: DeclaredType, hash_col: Column) -> Column:
    digest = md5(hash_col.cast("string"))
    if declared.names:
        index = _generate_int(hash_col, 0, len(declared.names) - 1).cast("int")
        return get(lit(list(declared.names)), index)
    if declared.pattern == declared_type("UUID").pattern:
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
        )
    # Use the IP address ranges reserved for documentation.
    if declared.pattern == declared_type("IPv4").pattern:
        return concat(lit("192.0.2."), _generate_int(hash_col, 0, 255))
    if declared.pattern == declared_type("IPv6").pattern:
        return concat(lit("2001:db8::"), substring(digest, 1, 4))
    return substring(
        digest, 1, 12 if declared.max_bytes is None else declared.max_bytes
    )


def generate_value(declared: DeclaredType, hash_col: Column) -> Column:
    """Generate a value of the declared type deterministically from ``hash_col``."""

    def generate_array(element_type: DeclaredType) -> Column:
        indices = F.slice(lit([1, 2, 3]), 1, _generate_int(hash_col, 0, 3).cast("int"))
        return transform(
            indices, lambda i: generate_value(element_type, xxhash64(hash_col, i))
        )

    match declared.kind:
        case "integer":
            value = _generate_int(hash_col, *declared.bounds)
        case "float":
            value = share(hash_col) * 2000 - 1000
        case "decimal":
            max_unscaled = 10**declared.spark_type.precision - 1
            scale = declared.spark_type.scale
            value = concat(
                _generate_int(hash_col, -max_unscaled, max_unscaled), lit(f"e-{scale}")
            )
        case "boolean":
            value = hash_col < 0
        case "date":
            low, high = (
                date.fromisoformat(bound) - EPOCH.date() for bound in declared.bounds
            )
            value = date_from_unix_date(
                _generate_int(hash_col, low.days, high.days).cast("int")
            )
        case "time":
            tick = timedelta(microseconds=10 ** (6 - declared.digits))
            low, high = (
                (datetime.fromisoformat(bound) - EPOCH) // tick
                for bound in declared.bounds
            )
            value = from_micros(
                _generate_int(hash_col, low, high) * timedelta_to_micros(tick)
            )
        case "json":
            value = to_json(struct(_generate_int(hash_col, 0, 999).alias("value")))
        case "array":
            value = generate_array(declared.parts[0])
        case "map":
            keys = array_distinct(array_compact(generate_array(declared.parts[0])))
            values = transform(
                keys,
                lambda key: generate_value(declared.parts[1], xxhash64(hash_col, key)),
            )
            value = map_from_arrays(keys, values)
        case "tuple":
            fields = enumerate(declared.parts)
            value = struct(
                *[
                    generate_value(field, xxhash64(hash_col, lit(i)))
                    for i, field in fields
                ]
            )
        case _:
            value = _generate_text(declared, hash_col)
    if declared.nullable:
        value = when(share(xxhash64(hash_col)) >= NULL_FRACTION, value)
    return value.cast(declared.spark_type)


def generate_rows(
    spark: SparkSession,
    spec: TableSpec,
    count: int,
    run_time: datetime,
    seed: int = 0,
    overrides: Mapping[str, Any] | None = None,
    key: str = "id",
    first_id: int = 1,
) -> DataFrame:
    """Generate ``count`` rows for a table spec, with sequential ``key`` values from ``first_id``.

    Any declared metadata columns describe a non-deleted row synced at ``run_time``, with a version
    that increases with the key. ``overrides`` sets columns to constants and takes precedence.
    """
    overrides = overrides or {}
    if unknown := undeclared([key, *overrides], spec.names):
        raise ConfigError(f"{spec.name} does not declare the columns {unknown}")
    row_id = F.col("_number")
    presets = {
        key: row_id,
        "_synced_at": timestamp_literal(run_time),
        "_is_deleted": lit(0),
        "_version": row_id,
        **{name: literal(value) for name, value in overrides.items()},
    }
    values = [
        (
            presets[col.name].cast(col.type.spark_type)
            if col.name in presets
            else generate_value(col.type, xxhash64(lit(seed), lit(col.name), row_id))
        )
        for col in spec.columns
    ]
    return (
        spark.range(first_id, first_id + count)
        .toDF("_number")
        .select(values)
        .toDF(*spec.names)
    )


def generate_versions(
    keys: DataFrame,
    ranges: Mapping[str, tuple[float, float]],
    n_versions: int,
    delete_rate: float,
    run_time: datetime,
    seed: int = 0,
) -> DataFrame:
    """Generate a versioned log with ``n_versions`` rows per unique key, numbered by ``version_no``.

    About ``delete_rate`` of the rows are tombstones with null values. In the others, each column
    in ``ranges`` gets a number within its range. ``_version`` is unique across all rows.
    """

    def sample_uniform(name: str) -> Column:
        return share(xxhash64(lit(seed), lit(name), *keys.columns, "version_no"))

    is_deleted = sample_uniform("_is_deleted") < delete_rate
    values = {
        name: when(~is_deleted, low + sample_uniform(name) * (high - low))
        for name, (low, high) in ranges.items()
    }
    df = (
        with_global_row_number(keys, keys.columns, "_place", start=0)
        .withColumn("version_no", explode(sequence(lit(1), lit(n_versions), lit(1))))
        .withColumns(values)
    )
    version = F.col("_place") * n_versions + F.col("version_no")
    return with_version_metadata(
        df, timestamp_literal(run_time), version, is_deleted
    ).drop("_place")
