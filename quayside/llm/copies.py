"""Number the copies of duplicate rows without causing partition skew.

Identical rows have the same hash, so they would all be shuffled to one task. Aggregating them to a
count collapses them before the shuffle. The count is then exploded into numbered copies in blocks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, least, lit, sequence

COPIES_PER_BLOCK = 20_000


def split_copies_into_blocks(counts_df: DataFrame) -> DataFrame:
    """Split each row's ``count`` copies into blocks, identified by their ``first_copy`` offset."""
    block_starts = sequence(expr("0L"), col("count") - 1, lit(COPIES_PER_BLOCK))
    return counts_df.withColumn("first_copy", explode(block_starts))


def explode_copies(counts_df: DataFrame) -> DataFrame:
    """Explode each ``key`` into ``count`` rows, adding a zero-based ``copy`` and ``first_copy``.

    ``counts_df`` is scanned twice so that only rows with duplicates are shuffled.
    """
    duplicate_blocks = split_copies_into_blocks(
        counts_df.filter("count > 1")
    ).repartition("key", "first_copy")
    blocks = split_copies_into_blocks(counts_df.filter("count = 1")).union(
        duplicate_blocks
    )
    last_copy = least(col("first_copy") + COPIES_PER_BLOCK, "count") - 1
    return blocks.withColumn("copy", explode(sequence("first_copy", last_copy))).drop(
        "count"
    )
