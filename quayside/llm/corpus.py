"""Shared DataFrame helpers for the corpus operators."""

import os
import pickle
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from quayside.errors import ConfigError
from quayside.frames import column, alias_columns
from quayside.scratch import staged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def doc_key() -> Column:
    """Build the non-null join key for per-document results. It sorts by id, nulls last.

    Rows with the same id but different text get different keys.
    """
    is_null_id = col("doc_id").isNull().alias("unnamed")
    return struct(is_null_id, doc_id(), xxhash64("text").alias("text_hash")).alias(
        "key"
    )


def in_fold_zero(num_folds: int) -> Column:
    """Return whether the id string's CRC-32 is divisible by ``num_folds``; false for a null id."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % num_folds == 0, lit(False))


def pack_row(rows: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct(*[column(name) for name in rows.columns]).alias("row")


def unpack_row(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct. ``extra_columns`` replace same-named fields or are appended."""
    fields = rows.schema["row"].dataType.names
    columns = {
        name.lower() if name.lower() in extra_columns else name: col("row")[name]
        for name in fields
    }
    return rows.select(alias_columns(columns | extra_columns))


def join_doc_results(
    docs: DataFrame, results: DataFrame, join_key: str | list, how: str
) -> DataFrame:
    """Join documents to ``results``, which must have at most one narrow row per key.

    Results grow with the corpus, so they are not broadcast. A shuffle hash join avoids sorting the
    documents.
    """
    return docs.join(results.hint("shuffle_hash"), join_key, how)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to shared scratch space and reads it back.

    Staged data survives executor loss, so its shuffle files are cleaned up immediately. Staged
    files are deleted when the context exits, so materialize any result that is needed afterwards.
    """
    with ExitStack() as stack:
        stack.callback(
            spark.conf.set, _SHUFFLE_CLEANUP_CONF, spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        yield lambda rows: stack.enter_context(staged(rows))


class BroadcastValue:
    """A broadcast variable that can hold objects from this package. Callers must bound its size."""

    def __init__(self, spark: SparkSession, value: Any):
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    @property
    def value(self) -> Any:
        if self._value is None:
            self._value = pickle.loads(self._broadcast.value)
        return self._value

    def destroy(self) -> None:
        self._broadcast.destroy()


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return str(Path(directory, filename))


def require_positive(**settings: float) -> None:
    """Raise ``ConfigError`` if any setting is zero or negative."""
    for name, value in settings.items():
        if value <= 0:
            raise ConfigError(f"{name} must be positive, not {value}")
