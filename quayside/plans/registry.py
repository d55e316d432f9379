"""The schema registry, which records the actual schemas of built models."""

import json
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from quayside.frames import collect_metadata, column, union_all
from quayside.plans.models import Model
from quayside.plans.runs import run_models
from quayside.schema.types import get_canonical_type_name
from quayside.sources.tables import Layout, Table
from quayside.sources.warehouse import Warehouse

REGISTRY_TABLE = "schema_registry"
REGISTRY_SCHEMA = "model_name string, column_name string, ordinal int, data_type string, has_nulls boolean"


def describe(model_name: str, df: DataFrame) -> DataFrame:
    """Return one row per column, with its canonical type name and whether it contains nulls."""
    column_structs = [
        struct(
            lit(model_name).alias("model_name"),
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(get_canonical_type_name(field.dataType)).alias("data_type"),
            (count_if(column(field.name).isNull()) > 0).alias("has_nulls"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_structs).alias("columns")).select(inline("columns"))


def export_schemas(
    warehouse: Warehouse, models: Sequence[Model], names: Sequence[str], **run_options
) -> Table:
    """Run a full refresh of the named models and write their schemas to the registry.

    Each model's entry is replaced entirely, and other entries are preserved. Names that do not
    match an enabled model are skipped.
    """
    registry = warehouse.table(REGISTRY_TABLE)
    if not registry.exists:
        registry.create(REGISTRY_SCHEMA, Layout(sort_by=("model_name", "ordinal")))
    names = [model.name for model in models if model.enabled and model.name in names]
    if names:
        run_models(
            warehouse, models, names, full_refresh=True, **run_options
        ).raise_for_errors()
        unchanged_df = registry.read().filter(~col("model_name").isin(names))
        schema_dfs = [describe(name, warehouse.read(name)) for name in names]
        registry.overwrite(union_all([unchanged_df, *schema_dfs]))
    return registry


def registry_to_toml(registry_df: DataFrame) -> str:
    """Render the registry as the TOML column sections of a project file, sorted by model name."""
    rows = collect_metadata(registry_df, "described columns")
    rows.sort(key=lambda row: (row.model_name, row.ordinal))
    lines = []
    for model_name, entries in groupby(rows, lambda row: row.model_name):
        lines.append(f"[models.{model_name}.columns]")
        for entry in entries:
            type_name = (
                f"Nullable({entry.data_type})" if entry.has_nulls else entry.data_type
            )
            quoted = [
                json.dumps(text, ensure_ascii=False)
                for text in (entry.column_name, type_name)
            ]
            lines.append(" = ".join(quoted))
        lines.append("")
    return "\n".join(lines)
