"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns,
regardless of their names. Handling of nulls, empty and long texts, ties, duplicate rows and empty
tables is defined by each stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from quayside.llm.corpus import (
    WORD_PATTERN,
    pack_row,
    unpack_row,
    resolve_vocabulary_path,
)
from quayside.llm.decontamination import drop_contaminated
from quayside.llm.jobs import PACKING_VOCABULARY, prepare_for_text_processing
from quayside.llm.line_chunks import remove_repeated_chunks
from quayside.llm.packing import Tokenizer, pack_documents
from quayside.llm.simhash import drop_near_duplicates
from quayside.llm.toxicity import drop_toxic, train_toxicity
from quayside.scratch import materialize
from quayside.sources.datasets import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    training_tables = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return drop_toxic(
        prepare_for_text_processing(docs), train_toxicity(*training_tables)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks. A document is dropped only if the removal leaves no words.

    An integer ``n_chars`` column, if present, is recomputed for modified documents.
    """
    metadata = pack_row(docs).withField("text", lit("")).alias("row")
    deduped_df = remove_repeated_chunks(docs.select(metadata, "doc_id", "text"))
    is_modified = col("n_removed_chunks") > 0
    updates = {"text": col("text")}
    if (n_chars_type := dict(docs.dtypes).get("n_chars")) in ("int", "bigint"):
        length = F.length("text").cast(n_chars_type)
        updates["n_chars"] = when(is_modified, length).otherwise(col("row.n_chars"))
    return unpack_row(
        deduped_df.filter(~is_modified | col("text").rlike(WORD_PATTERN)), **updates
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(
        prepare_for_text_processing(docs), shingle_words=3, max_distance=2
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        prepare_for_text_processing(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per document segment."""
    tokenizer = Tokenizer(spark, resolve_vocabulary_path(PACKING_VOCABULARY))
    return pack_documents(prepare_for_text_processing(docs), tokenizer, capacity=2048)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
