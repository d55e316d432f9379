"""Read input tables, stored as ``NAME.parquet`` in one directory, and sources defined on them."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import ConfigError
from quayside.frames import collect_metadata
from quayside.operators.conform import conform_to_spec
from quayside.schema.specs import ColumnSpec, TableSpec


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its stored schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


@dataclass(frozen=True)
class SourceTable:
    """A table declared by ``source``, with its physical table name in ``stored_as``."""

    source: str
    spec: TableSpec
    stored_as: str


def find_source(
    source_tables: Iterable[SourceTable], source: str, table: str
) -> SourceTable:
    """Look up a source table definition by source and table name."""
    for candidate in source_tables:
        if (candidate.source, candidate.spec.name) == (source, table):
            return candidate
    raise ConfigError(f"the source {source} declares no table {table}")


def read_source(
    spark: SparkSession,
    data_dir: str,
    source_tables: Iterable[SourceTable],
    source: str,
    table: str,
) -> DataFrame:
    """Read a source table and conform it to its declared schema. Invalid values become null."""
    source_table = find_source(source_tables, source, table)
    return conform_to_spec(
        read_table(spark, data_dir, source_table.stored_as), source_table.spec
    ).typed()


def read_table_specs(column_metadata_df: DataFrame) -> list[TableSpec]:
    """Build table specs, sorted by name, from a DataFrame with one row per declared column."""
    rows = collect_metadata(column_metadata_df, "declared columns")
    columns_by_table = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.table_name, r.ordinal, r.column_name)):
        spec = ColumnSpec(
            row.column_name, row.data_type, masking_policy=row.masking_policy
        )
        columns_by_table[row.table_name].append(spec)
    return [TableSpec(name, tuple(specs)) for name, specs in columns_by_table.items()]
