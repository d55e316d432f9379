"""Stratified sharding: shuffled shards that each preserve the data mixture of the corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    isnull,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from quayside.frames import column
from quayside.llm.copies import split_copies_into_blocks, explode_copies
from quayside.llm.corpus import (
    Stage,
    doc_key,
    join_doc_results,
    pack_row,
    require_positive,
    staging,
    unpack_row,
)
from quayside.scratch import materialize

_ROWS_PER_CELL = 20_000
_CELLS_PER_PARTITION = 8

# JSON serialization truncates timestamps to milliseconds by default.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def assign_shards(
    docs: DataFrame, shards: int, strata: Sequence[str] = ("source",), seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous, zero-based position within its shard.

    The rows of each stratum are ranked by a seeded hash. Row ``r`` of ``n`` gets the fraction
    ``(r + phase) / n``, so sorting by it interleaves the strata evenly and any contiguous range
    has the corpus's mixture. The sorted rows are split into shards whose sizes differ by at most
    one. Each stratum has its own seeded phase, so that tiny strata do not cluster at the midpoint.

    Only keys are ranked. Texts are shuffled once to join them to their ranks, and once more if the
    table has duplicate rows. The result does not depend on partitioning.

    Nulls form their own stratum. Each copy of a duplicate row gets an independent draw and its own
    slot. Texts pass through unchanged. With fewer rows than shards, some shards are empty.
    """
    require_positive(shards=shards)
    key = _row_key(docs)
    stratum = struct(*map(column, strata)).alias("stratum")
    with staging(docs.sparkSession) as stage:
        key_counts = stage(docs.select(key, stratum).groupBy("key", "stratum").count())
        distinct_rows, total_rows = (
            key_counts.agg(count("*"), F.sum("count")).fillna(0).first()
        )
        ranks = materialize(
            _interleave_strata(
                _assign_random_draws(key_counts, seed), total_rows, seed, stage
            )
        )

    rows = docs.select(pack_row(docs), key, expr("1L").alias("count"))
    if distinct_rows < total_rows:
        rows = rows.groupBy("key").agg(
            first("row").alias("row"), F.sum("count").alias("count")
        )
    ranked_rows = join_doc_results(
        split_copies_into_blocks(rows), ranks, ["key", "first_copy"], "inner"
    )
    shard = _integer_divide(col("rank") * shards, max(total_rows, 1))
    first_rank = _integer_divide(shard * total_rows + shards - 1, shards)
    return unpack_row(
        ranked_rows, shard=shard.cast("int"), slot=col("rank") - first_rank
    )


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_part: int = 100_000
) -> None:
    """Write the result of ``assign_shards`` to a new ``output_dir``, as ``shard=S/part=P``.

    Each part is one file sorted by slot, so that multiple tasks can write a shard in parallel.
    """
    require_positive(rows_per_part=rows_per_part)
    parts = sharded.withColumn("part", _integer_divide(col("slot"), rows_per_part))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(output_dir)


def _row_key(docs: DataFrame) -> Column:
    """Build a ``key`` that rows share only if they are equal in all columns."""
    metadata_json = to_json(
        pack_row(docs).withField("text", isnull("text")), _MICROSECOND_TIMESTAMP_OPTIONS
    )
    return doc_key().withField("rest_hash", xxhash64(metadata_json)).alias("key")


def _assign_random_draws(key_counts: DataFrame, seed: int) -> DataFrame:
    """Explode ``key_counts`` into one row per copy, each with a seeded random ``draw``."""
    draw = _seeded_uniform(seed, col("key.doc_id"), col("key.text_hash"), col("copy"))
    return explode_copies(key_counts).select(
        "key", "first_copy", "stratum", draw.alias("draw")
    )


def _interleave_strata(
    draws: DataFrame, total_rows: int, seed: int, stage: Stage
) -> DataFrame:
    """Assign each row a global ``rank``, ordered by its fractional rank within its stratum.

    Both rankings number rows within small range buckets (cells) and add the row counts of preceding
    cells, so no task has to process a whole stratum.
    """
    num_partitions = int(draws.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_cells = max(_CELLS_PER_PARTITION * num_partitions, total_rows // _ROWS_PER_CELL)
    draws = draws.withColumn("cell", floor(col("draw") * num_cells))
    stratum_size = F.sum("count").over(Window.partitionBy("stratum"))
    draw_offsets = stage(
        _compute_cell_offsets(draws, "stratum").withColumn("size", stratum_size)
    )
    ranked = _rank_with_offsets(
        draws, draw_offsets, ["stratum", "cell"], ["draw", "key"]
    )

    def bucket_by_fraction(ranks: DataFrame, *passthrough_cols: str) -> DataFrame:
        fraction = (col("rank") + _seeded_uniform(seed, col("stratum"))) / col("size")
        cell = floor(fraction * num_cells)
        return ranks.select(
            *passthrough_cols, fraction.alias("fraction"), cell.alias("cell")
        )

    # Derive the fractions from the counts alone to avoid ranking the keys again.
    ranks = explode(sequence("offset", col("offset") + col("count") - 1))
    fraction_offsets = _compute_cell_offsets(
        bucket_by_fraction(
            draw_offsets.repartition(num_partitions).withColumn("rank", ranks)
        )
    )
    interleaved = bucket_by_fraction(ranked, "key", "first_copy", "stratum")
    global_ranks = _rank_with_offsets(
        interleaved, fraction_offsets, ["cell"], ["fraction", "stratum"]
    )
    return global_ranks.select("key", "first_copy", "rank")


def _seeded_uniform(seed: int, *values: Column) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *values), 11) / float(1 << 53)


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def _compute_cell_offsets(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return each cell's row ``count`` and ``offset``, the total of earlier cells in its group."""
    running_total = F.sum("count").over(Window.partitionBy(*group_cols).orderBy("cell"))
    return (
        df.groupBy(*group_cols, "cell")
        .count()
        .withColumn("offset", running_total - col("count"))
    )


def _rank_with_offsets(
    df: DataFrame, offsets: DataFrame, cell_cols: list[str], sort_cols: list[str]
) -> DataFrame:
    """Add a zero-based ``rank``. The window and the join share one shuffle."""
    row_number = F.row_number().over(Window.partitionBy(cell_cols).orderBy(sort_cols))
    numbered = df.withColumn("number", row_number).join(offsets, cell_cols)
    return numbered.withColumn("rank", col("offset") + col("number") - 1)
