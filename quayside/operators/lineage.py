"""Transitive resolution of model dependencies and primary key updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    expr,
    when,
)

from quayside.operators.changes import is_key_update
from quayside.operators.joins import as_of_join, lookup_join
from quayside.operators.paths import compute_longest_paths, compute_shortest_paths
from quayside.scratch import materialize


def compute_build_levels(nodes_df: DataFrame) -> DataFrame:
    """Assign each node a topological ``build_level`` so that it depends only on lower levels.

    A node that can reach a cycle is ``blocked`` and has no level. ``missing_dependencies`` counts
    the distinct ``depends_on`` entries with no matching ``node_id``; these do not block the node.
    """
    levels_df = compute_longest_paths(
        nodes_df.selectExpr(
            "node_id AS node", "depends_on AS targets", "struct(0L AS steps) AS best"
        )
    )
    dependencies_df = nodes_df.select(
        col("node_id").alias("node"),
        explode(array_distinct(array_compact("depends_on"))).alias("node_id"),
    )
    missing_df = lookup_join(
        dependencies_df, nodes_df.select("node_id"), ["node_id"], "left_anti"
    )
    return levels_df.join(
        missing_df.groupBy("node").count(), "node", "left"
    ).selectExpr(
        "node AS node_id",
        "int(best.steps) AS build_level",
        "best IS NULL AS blocked",
        "int(coalesce(count, 0)) AS missing_dependencies",
    )


def find_downstream_nodes(nodes_df: DataFrame, is_root: Column) -> DataFrame:
    """Return the roots and all downstream nodes, with the ``distance`` to the ``nearest_root``.

    Ties between equidistant roots are resolved by the lowest ``node_id``.
    """
    paths_df = compute_shortest_paths(
        nodes_df.select(
            col("node_id").alias("node"),
            when(is_root, None).otherwise(col("depends_on")).alias("targets"),
            when(is_root, expr("struct(0L AS steps, node_id AS root)")).alias("best"),
        )
    )
    return paths_df.filter("best IS NOT NULL").selectExpr(
        "node AS node_id", "int(best.steps) AS distance", "best.root AS nearest_root"
    )


def resolve_final_keys(changes_df: DataFrame) -> DataFrame:
    """Resolve each primary key update to the row's final key after all later updates.

    Each update is chained to the next one, in log order, whose old key equals its new key. ``hops``
    counts the updates through the last one, which provides ``final_id`` and ``final_lsn``.
    """
    key_updates_df = changes_df.filter(is_key_update()).select(
        "lsn", "source_table", "old_id", "row_id"
    )
    key_updates_df = materialize(key_updates_df.distinct())
    successors_df = key_updates_df.selectExpr(
        "source_table", "old_id AS row_id", "lsn", "lsn AS successor"
    )
    linked_df = as_of_join(
        key_updates_df, successors_df, ["row_id", "source_table"], "lsn", following=True
    )
    final_keys_df = compute_longest_paths(
        linked_df.selectExpr(
            "lsn AS node",
            "array(match.successor) AS targets",
            "struct(1L AS steps, row_id AS final_id, lsn AS final_lsn) AS best",
        )
    )
    return key_updates_df.join(
        final_keys_df.withColumnRenamed("node", "lsn"), "lsn"
    ).selectExpr(
        "lsn",
        "source_table",
        "old_id",
        "best.final_id",
        "best.final_lsn",
        "best.steps AS hops",
    )
