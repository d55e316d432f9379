"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import ConfigError
from quayside.files import HadoopFileSystem, generate_unique_path


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """An unused folder under ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder. On a cluster such a
    folder would be a different one on every machine, so the setting is required there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ConfigError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="quayside-")
        sc.setCheckpointDir(root)
    return generate_unique_path(root, f"{prefix}-")


def materialize(rows: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates lineage, prevents recomputation, and gives Spark accurate size statistics, so it
    can choose between a broadcast and a shuffle before reading the other side of a join.
    """
    spark = rows.sparkSession
    scratch_dir = scratch_dir or new_scratch_dir(spark, "rows")
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block."""
    scratch_dir = new_scratch_dir(rows.sparkSession, "staged")
    try:
        yield materialize(rows, scratch_dir)
    finally:
        HadoopFileSystem(rows.sparkSession, scratch_dir).remove_own(scratch_dir)


@contextmanager
def split_by(rows: DataFrame, number: str) -> Iterator[dict[int, DataFrame]]:
    """Write ``rows`` once, partitioned by an integer column; yield a DataFrame per partition."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(rows.sparkSession, "split")
    fs = HadoopFileSystem(spark, scratch_dir)
    schema = rows.drop(number).schema
    try:
        rows.write.partitionBy(number).parquet(scratch_dir)
        partition_dirs = {
            int(name.partition("=")[2]): name
            for name in fs.names(scratch_dir)
            if "=" in name
        }
        yield {
            value: spark.read.schema(schema).parquet(f"{scratch_dir}/{name}")
            for value, name in partition_dirs.items()
        }
    finally:
        fs.remove_own(scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block; lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
