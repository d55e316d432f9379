"""Predefined jobs that run each corpus operator on a full table with production settings.

Each job takes a Spark session and the directory containing the ``documents``, ``labels``,
``benchmark`` and ``pages`` tables, and returns one report row per document, page or packed piece.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
)

from quayside.frames import spread
from quayside.llm.corpus import in_fold_zero, text_bytes, resolve_vocabulary_path
from quayside.llm.decontamination import flag_contaminated
from quayside.llm.extraction import extract_main_text
from quayside.llm.lattice import Vocabulary
from quayside.llm.likelihood import score_likelihood
from quayside.llm.line_chunks import remove_repeated_chunks
from quayside.llm.packing import Tokenizer, pack_documents
from quayside.llm.quality import judge_quality
from quayside.llm.repeats import remove_repeats
from quayside.llm.sharding import assign_shards
from quayside.llm.simhash import near_duplicate_groups
from quayside.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from quayside.sources.datasets import read_table

SUBWORD_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "byte_bpe_50k.tiktoken"

_ARROW_BATCH_BYTES = 4 << 20


def prepare_for_text_processing(df: DataFrame) -> DataFrame:
    """Prepare a DataFrame for expensive per-document processing.

    Repartitions small inputs across all cores and caps the session's Arrow batch size, so that
    consecutive long texts do not inflate Python worker memory. Neither affects the results.
    """
    df.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES
    )
    return spread(df)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_for_text_processing(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the best match and its position."""
    return flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def lattice_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a subword model trained on 90% of them."""
    vocabulary = Vocabulary.load(resolve_vocabulary_path(SUBWORD_VOCABULARY))
    return score_likelihood(
        _read_documents(spark, data_dir), vocabulary, held_out=in_fold_zero(10)
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest for eight shards with equal row counts, stratified by source."""
    return assign_shards(read_table(spark, data_dir, "documents"), shards=8).select(
        "doc_id",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and report per-document statistics."""
    removed_bytes = aggregate(
        "removed", lit(0), lambda acc, span: acc + (span.end - span.start)
    )
    return remove_repeats(_read_documents(spark, data_dir), length=200).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out 20% of the labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold_zero(5)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    scored_df = score_toxicity(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def adaptive_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality thresholds for its language and source."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = judge_quality(spread(read_table(spark, data_dir, "documents")))
    return quality_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failed_rules"
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that already appear in an earlier document."""
    deduplicated_df = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "text", "n_removed_chunks", "n_removed_lines"
    )


def conflict_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences that mix sources and contain no duplicates."""
    tokenizer = Tokenizer(spark, resolve_vocabulary_path(PACKING_VOCABULARY))
    return pack_documents(_read_documents(spark, data_dir), tokenizer, capacity=2048)


def template_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(
        prepare_for_text_processing(read_table(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
