"""Longest and shortest paths in a directed graph of arbitrary depth.

The input has one row per ``node``, with ``targets``, its adjacency list, and ``best``, a nullable
struct whose first field is the distance ``steps``. Each target's ``best``, with ``steps``
incremented by one, is a candidate for the node's own. Edges to unknown nodes are ignored.

Each iteration runs one join and one aggregation over the unsettled nodes. Targets with a single
outgoing edge are bypassed (pointer jumping), which halves every chain without adding edges.
An iteration reads only the previous one's output, so its cost falls as nodes settle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from quayside.frames import union_all
from quayside.operators.joins import lookup_join
from quayside.scratch import materialize, new_scratch_dir

# Cap on edge length, which pointer jumping keeps doubling in a cycle. No real path is this long.
_INFINITE_DISTANCE = 2**40


@dataclass(frozen=True)
class _PathObjective:
    """Rules for selecting the best candidate, pruning edges and detecting progress."""

    of_values: Callable
    of_rows: Callable
    of_array: Callable
    useful_link: str
    progress: str


_LONGEST = _PathObjective(
    greatest, F.max, array_max, useful_link="true", progress="settled"
)
_SHORTEST = _PathObjective(
    least,
    F.min,
    array_min,
    useful_link="best IS NULL OR link.steps <= best.steps",
    progress="improved",
)


def compute_longest_paths(nodes_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its maximum ``best``, or null if the node can reach a cycle."""
    converged_df = _iterate_until_converged(nodes_df, _LONGEST)
    return converged_df.select("node", when(col("settled"), col("best")).alias("best"))


def compute_shortest_paths(nodes_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its minimum ``best``, or null if no reachable node has one."""
    return _iterate_until_converged(nodes_df, _SHORTEST).select("node", "best")


def _iterate_until_converged(
    nodes_df: DataFrame, objective: _PathObjective
) -> DataFrame:
    targets = coalesce(array_distinct(array_compact("targets")), array())
    edges = transform(
        targets, lambda target: struct(target.alias("target"), expr("1L AS steps"))
    )
    state_df = nodes_df.select(
        "node", lit(False).alias("carried"), "best", edges.alias("links")
    )
    state_df = state_df.withColumn("settled", size("links") == 0)
    spark = nodes_df.sparkSession
    schema = state_df.schema
    made_progress = bool_or(col(objective.progress) & ~col("carried"))
    should_continue = (made_progress & ~bool_and("settled")).alias("unfinished")
    checkpoint_dirs = []

    def checkpoint(df: DataFrame) -> DataFrame:
        checkpoint_dirs.append(new_scratch_dir(spark, "pass"))
        return materialize(df, checkpoint_dirs[-1])

    state_df = checkpoint(state_df)
    while True:
        observation = Observation()
        state_df = checkpoint(
            _relax_edges(state_df, objective).observe(observation, should_continue)
        )
        if not observation.get["unfinished"]:
            settled_df = (
                spark.read.schema(schema)
                .parquet(*checkpoint_dirs[:-1])
                .filter("settled")
            )
            return union_all([state_df, settled_df]).filter("NOT carried")


def _relax_edges(state_df: DataFrame, objective: _PathObjective) -> DataFrame:
    """Run one iteration of edge relaxation and pointer jumping over the unsettled nodes.

    A settled node is ``carried`` into the next iteration only if a shortcut edge may point to it.
    """
    has_single_target = size(array_distinct("links.target")) == 1
    single_edge = struct(
        expr("links[0].target AS target"),
        objective.of_array("links.steps").alias("steps"),
    )
    targets_df = state_df.select(
        col("node").alias("target"),
        col("best").alias("offer"),
        col("settled").alias("target_settled"),
        when(has_single_target, single_edge).alias("onward"),
    )
    edges_df = state_df.filter("NOT settled")
    edges_df = edges_df.select(
        "node", "best", has_single_target.alias("skipped"), inline("links")
    )
    is_carried = expr(
        "explode(if(skipped AND target_settled, array(false, true), array(false)))"
    )
    candidate = col("offer").withField("steps", expr("offer.steps + steps"))
    next_edge = expr(f"""
        CASE WHEN NOT target_settled THEN struct(
            coalesce(onward.target, target) AS target,
            least(steps + coalesce(onward.steps, 0), {_INFINITE_DISTANCE}) AS steps)
        END""")
    best_per_edge = when(col("carried"), col("offer")).otherwise(
        objective.of_values("best", candidate)
    )
    best = objective.of_rows(best_per_edge)
    return (
        lookup_join(edges_df, targets_df, ["target"])
        .withColumn("carried", is_carried)
        .groupBy(expr("if(carried, target, node) AS node"), "carried")
        .agg(
            best.alias("best"),
            (~best.eqNullSafe(first("best"))).alias("improved"),
            collect_set(next_edge).alias("links"),
        )
        .withColumn("links", expr(f"filter(links, link -> {objective.useful_link})"))
        .withColumn("settled", size("links") == 0)
    )
