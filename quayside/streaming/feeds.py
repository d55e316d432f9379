"""Read a directory of Parquet files as a stream and process streams in micro-batches.

These streams do not use watermarks. Changes and samples can arrive days late and must still be
processed, so state is kept in tables, where it uses storage rather than executor memory.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayside.sources.warehouse import Warehouse

# Takes a micro-batch and an idempotency token that is unique to it and stable across replays.
ApplyBatch = Callable[[DataFrame, str], None]

MAX_BATCH_BYTES = 1 << 30


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream existing and new Parquet files directly from ``path`` using an explicit schema.

    Each micro-batch contains as many whole files as fit in ``max_batch_bytes``, and at least one.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    # Use a glob pattern so that the path can be either a single file or a directory.
    parent, sep, name = path.rstrip("/").rpartition("/")
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(
        f"{parent}{sep}{{{name}}}"
    )


def _get_inbox_dir(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/_inbox/{name}"


def get_checkpoint_dir(warehouse: Warehouse, name: str) -> str:
    """Return the checkpoint directory for the stream ``name``."""
    return f"{warehouse.root}/_progress/{name}"


def write_to_inbox(warehouse: Warehouse, name: str, df: DataFrame) -> str:
    """Append ``df`` as new files to the warehouse's inbox ``name`` and return its directory."""
    df.write.mode("append").parquet(_get_inbox_dir(warehouse, name))
    return _get_inbox_dir(warehouse, name)


def follow(
    stream_df: DataFrame,
    apply_batch: ApplyBatch,
    checkpoint_dir: str,
    interval: timedelta | None,
) -> StreamingQuery:
    """Start a streaming query triggered every ``interval``, or with ``availableNow`` if None.

    Spark records completed batches in ``checkpoint_dir`` and resumes from there. An interrupted
    batch is replayed with the same token.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        apply_batch(batch_df, f"{query_id}:{batch_id}")

    writer = stream_df.writeStream.queryName(checkpoint_dir).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.foreachBatch(process_batch)
    if interval is None:
        return writer.trigger(availableNow=True).start()
    interval_ms = interval // timedelta(milliseconds=1)
    return writer.trigger(processingTime=f"{interval_ms} milliseconds").start()


def catch_up(
    stream_df: DataFrame, apply_batch: ApplyBatch, checkpoint_dir: str
) -> None:
    """Process all data available since the last checkpoint, then stop."""
    follow(stream_df, apply_batch, checkpoint_dir, interval=None).awaitTermination()
