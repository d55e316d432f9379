"""Jobs that analyze the model dependency graph across all projects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains

from quayside.operators.lineage import compute_build_levels, find_downstream_nodes
from quayside.sources.datasets import read_table


def model_build_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's topological build level, or mark it as blocked by a cycle."""
    return compute_build_levels(read_table(spark, data_dir, "model_nodes"))


def model_select_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the enabled nodes in the downstream lineage of nodes tagged ``pii``."""
    enabled_nodes = read_table(spark, data_dir, "model_nodes").filter(
        "enabled IS NOT FALSE"
    )
    return find_downstream_nodes(enabled_nodes, array_contains("tags", "pii"))
