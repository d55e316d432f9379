"""Data skew handling: detect hot keys that have too many rows for one task.

Joins and ordered scans detect hot keys first and distribute their rows across tasks. This only
affects partitioning: results are the same regardless of which keys are reported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    lit,
    pmod,
    spark_partition_id,
)

from quayside.frames import join_null_safe, alias_columns, row_hash

ROWS_PER_TASK_SETTING = "spark.quayside.skew.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 50_000

# These two limits bound all data collected or broadcast for skew handling. Any key outside the
# top MAX_HOT_KEYS accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
MAX_SPLITS = 20_000

_SAMPLED_ROWS_PER_TASK = 200


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count threshold above which a key is considered hot."""
    return max(
        1, int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )


@dataclass(frozen=True)
class HotKeys:
    """Up to ``MAX_HOT_KEYS`` keys and their estimated ``_rows`` counts, stored as literal rows."""

    key: Sequence[str]
    keys: DataFrame
    piece_rows: int

    @property
    def pieces(self) -> Column:
        """The number of splits for each key in ``keys``."""
        return ceil(col("_rows") / self.piece_rows).cast("int")

    def mark(self, df: DataFrame, how: str = "left", **columns: Column) -> DataFrame:
        """Join ``columns``, computed from ``keys``, onto ``df``; they are null for non-hot keys."""
        lookup_df = self.keys.select(*self.key, *alias_columns(columns))
        return join_null_safe(df, broadcast(lookup_df), self.key, how)


def select_hot_keys(key_counts_df: DataFrame, key: Sequence[str]) -> HotKeys | None:
    """Select hot keys from ``key_counts_df``, which has one ``_rows`` count per key."""
    spark = key_counts_df.sparkSession
    threshold = get_rows_per_task(spark)
    hot_keys_df = (
        key_counts_df.filter(col("_rows") > threshold)
        .orderBy(desc("_rows"))
        .limit(MAX_HOT_KEYS)
    )
    arrow_table = hot_keys_df.toArrow()
    if not arrow_table.num_rows:
        return None
    rows_per_split = max(
        threshold, int(pc.sum(arrow_table["_rows"]).as_py() / MAX_SPLITS)
    )
    return HotKeys(
        key, spark.createDataFrame(arrow_table, hot_keys_df.schema), rows_per_split
    )


def estimate_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys | None:
    """Estimate hot keys, including null keys, by sampling ``df``. Return None if there are none."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / get_rows_per_task(df.sparkSession))
    sample_df = df.select(*key).sample(fraction, seed=0)
    return select_hot_keys(
        sample_df.groupBy(*key).agg((count("*") / fraction).alias("_rows")), key
    )


def compute_salt(df: DataFrame, num_splits: Column) -> Column:
    """Return a salt in ``[0, num_splits)`` for each row, or 0 where ``num_splits`` is null.

    Unlike a random salt, this is deterministic across task retries. Hashing in the partition ID
    spreads out exact duplicates.
    """
    return coalesce(
        pmod(F.hash(row_hash(df), spark_partition_id()), num_splits), lit(0)
    )
