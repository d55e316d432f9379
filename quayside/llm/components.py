"""Distributed connected components for graphs too large for a single machine.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, stack

from quayside.llm.corpus import Stage


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Compute connected components from ``edges`` that link a ``node`` to a smaller ``root``.

    Returns one row per node, with its component's minimum node as ``root``. The minimum itself has
    no row. Large-star and small-star steps alternate and converge in a number of iterations that
    is polylogarithmic in the component size. Adjacency lists are never collected: neighbours are
    reduced by partial aggregation, and adaptive execution splits joins skewed by high-degree nodes.
    """
    edges = stage(edges.distinct())
    while True:
        node_stats = stage(_aggregate_neighbours(edges))
        if node_stats.filter("parents > 1 OR children > 0").isEmpty():
            return edges
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        grandparents = node_stats.filter("children > 0").select(
            col("node").alias("root"), "least"
        )
        relinked = edges.join(grandparents, "root", "left")
        relinked = stage(
            relinked.select("node", coalesce("least", "root").alias("root"))
        )
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        min_roots = stage(relinked.groupBy("node").agg(F.min("root").alias("least")))
        other_roots = (
            relinked.join(min_roots, "node")
            .filter("root <> least")
            .select("root", "least")
        )
        edges = stage(min_roots.union(other_roots).toDF("node", "root").distinct())


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return the parent count, minimum parent and child count of each node that has a parent.

    Parents are a node's smaller neighbours and children are its larger ones.
    """
    endpoints = stack(lit(2), "node", "root", "root", lit(None)).alias("node", "parent")
    by_node = edges.select(endpoints).groupBy("node")
    return by_node.agg(
        count("parent").alias("parents"),
        F.min("parent").alias("least"),
        count_if(isnull("parent")).alias("children"),
    ).filter("parents > 0")


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges to stars before the shuffle. Return non-root nodes and their roots."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]
