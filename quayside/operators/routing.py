"""Replication config validation and routing of change events to their destinations.

``mappings_df`` has one row per mapped table, ``source_columns_df`` is the source catalog, and
``declared_columns_df`` lists the destination columns. All names are matched exactly.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    map_filter,
    map_keys,
    sort_array,
    to_json,
    when,
)

from quayside.frames import collect_metadata, spread, union_all
from quayside.functions.json_text import variant_to_map, parse_json_object
from quayside.functions.text import (
    parse_destination_table,
    names_where,
    qualified_table_name,
    parse_source_identifier,
)
from quayside.operators.changes import is_valid_change
from quayside.operators.joins import lookup_join
from quayside.schema.identifiers import source_table
from quayside.scratch import materialize

# Default values for flags that a mirror leaves unset.
MIRROR_DEFAULTS = {
    "do_initial_snapshot": True,
    "initial_snapshot_only": False,
    "resync": False,
}


def _collect_column_names(
    columns_df: DataFrame, output_col: str, **group_cols: str
) -> DataFrame:
    """Collect each table's column names into a sorted array.

    Databases limit a table to a few thousand columns, so the arrays stay small.
    """
    group_keys = [col(source).alias(alias) for alias, source in group_cols.items()]
    return columns_df.groupBy(*group_keys).agg(
        sort_array(collect_set("column_name")).alias(output_col)
    )


def _resolve_mappings(
    mappings_df: DataFrame, declared_columns_df: DataFrame
) -> DataFrame:
    """Parse the identifiers and add ``declared``: the destination's columns, null if undeclared."""
    schema, table = parse_source_identifier(col("source_identifier"))
    parsed_df = mappings_df.withColumns(
        {
            "source_schema": schema,
            "source_name": table,
            "destination": parse_destination_table(col("destination_identifier")),
        }
    ).withColumn("source_table", qualified_table_name("source_schema", "source_name"))
    destinations_df = _collect_column_names(
        declared_columns_df, "declared", destination="table_name"
    )
    return parsed_df.join(destinations_df, "destination", "left")


def validate_mappings(
    mappings_df: DataFrame,
    source_columns_df: DataFrame,
    declared_columns_df: DataFrame,
    defaults: Mapping[str, bool] = MIRROR_DEFAULTS,
) -> DataFrame:
    """Add a validation ``status`` to each mapping and fill its unset flags with defaults.

    Valid mappings get ``excluded``, the source columns that the destination does not declare.
    Invalid mappings get the ``offending_identifier``.
    """
    source_tables_df = _collect_column_names(
        source_columns_df,
        "available",
        source_schema="schema_name",
        source_name="table_name",
    )
    error = expr("""
        CASE WHEN source_name IS NULL THEN array('bad_identifier', source_identifier)
             WHEN destination IS NULL THEN array('bad_identifier', destination_identifier)
             WHEN available IS NULL THEN array('source_not_found', source_identifier)
             WHEN declared IS NULL THEN array('destination_not_declared', destination_identifier)
        END""")
    return (
        _resolve_mappings(mappings_df, declared_columns_df)
        .join(source_tables_df, ["source_schema", "source_name"], "left")
        .withColumns(
            {
                "status": coalesce(error[0], lit("ok")),
                "offending_identifier": error[1],
                "excluded": when(error.isNull(), array_except("available", "declared")),
            }
        )
        .fillna(dict(defaults))
        .drop("available", "declared")
    )


def route_changes(
    changes_df: DataFrame, mappings_df: DataFrame, declared_columns_df: DataFrame
) -> DataFrame:
    """Return one row per distinct change and mapping of its table to a declared destination.

    ``new_row`` is filtered to ``kept_fields``, the fields that the destination declares.
    ``dropped_fields`` lists the names of the removed fields.
    """
    routes_df = materialize(
        _resolve_mappings(mappings_df, declared_columns_df)
        .filter("source_table IS NOT NULL AND declared IS NOT NULL")
        .select("source_table", "mapping_id", "destination", "declared")
    )
    mapped_tables = sorted(
        {route.source_table for route in collect_metadata(routes_df, "mappings")}
    )
    changes_df = changes_df.filter(col("source_table").isin(mapped_tables))
    deduped_df = changes_df.select(
        "source_table", "lsn", "op", "row_id", "new_row"
    ).distinct()
    routed_df = lookup_join(
        deduped_df, routes_df, ["source_table"], "inner", sample_from=changes_df
    )
    field_names = coalesce(sort_array(map_keys("fields")), array())
    declared_fields = map_filter(
        "fields", lambda name, _: array_contains("declared", name)
    )
    return routed_df.withColumn(
        "fields", variant_to_map(parse_json_object(col("new_row")))
    ).select(
        "mapping_id",
        "lsn",
        "destination",
        "op",
        "row_id",
        array_intersect(field_names, "declared").alias("kept_fields"),
        array_except(field_names, "declared").alias("dropped_fields"),
        to_json(declared_fields).alias("new_row"),
    )


def find_unroutable_changes(
    changes_df: DataFrame,
    mappings_df: DataFrame,
    source_columns_df: DataFrame,
    declared_columns_df: DataFrame,
) -> DataFrame:
    """Return the distinct changes that cannot be routed, with the first applicable ``reason``."""
    catalog_tables_df = source_columns_df.select(
        qualified_table_name("schema_name", "table_name").alias("source_table"),
        lit(True).alias("_known"),
    )
    mapped_tables_df = _resolve_mappings(mappings_df, declared_columns_df).select(
        "source_table", col("declared").isNotNull().alias("_declared")
    )
    table_status_df = materialize(
        union_all([catalog_tables_df, mapped_tables_df])
        .groupBy("source_table")
        .agg(bool_or("_known").alias("_known"), bool_or("_declared").alias("_declared"))
    )
    reason = (
        when(col("_known").isNull(), "source_unknown")
        .when(col("_declared").isNull(), "not_mapped")
        .when(~col("_declared"), "destination_not_declared")
        .when(~is_valid_change(), "unreadable")
    )
    joined_df = lookup_join(spread(changes_df), table_status_df, ["source_table"])
    classified_df = joined_df.select(*changes_df.columns, reason.alias("reason"))
    return classified_df.filter("reason IS NOT NULL").distinct()


def join_publications(
    changes_df: DataFrame, publications: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each change once per ``publication`` that includes its source table."""
    tables_by_publication = {
        name: sorted(set(map(source_table, identifiers)))
        for name, identifiers in publications.items()
    }
    table_col = col("source_table")
    matching_publications = names_where(
        {name: table_col.isin(tables) for name, tables in tables_by_publication.items()}
    )
    published_df = changes_df.filter(
        table_col.isin(sorted(set().union(*tables_by_publication.values())))
    )
    return published_df.select(explode(matching_publications).alias("publication"), "*")
