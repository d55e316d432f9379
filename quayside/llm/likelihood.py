"""Language-model scores: the marginal probability of each text under a subword unigram model.

Subword pieces never cross whitespace, so a text's lattice is the concatenation of its word lattices
and its probability is the product of the word probabilities. Each distinct word in the corpus is
therefore scored only once.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
)

from quayside.llm.arrays import chunk_by_size, iter_rows
from quayside.llm.corpus import (
    BroadcastValue,
    doc_id,
    require_positive,
    staging,
    text_bytes,
)
from quayside.llm.lattice import END, Lattice, Vocabulary
from quayside.scratch import materialize

# Additive smoothing constant for the word-count baseline.
BASE_SMOOTHING = 0.1

_MAX_COMMON_WORD_LENGTH = 32
_SUM_COLUMNS = ("n_known", "base_score", "score")
_PARTIAL_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, rare array<binary>,"
    " n_known double, base_score double, score double"
)


def score_likelihood(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    fitting_steps: int = 2,
    common_words: int = 1 << 21,
) -> DataFrame:
    """Fit the model on rows where ``held_out`` is not true, then score the full text of every row.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended. The set
    of vocabulary pieces is fixed. Their probabilities are initialized from the vocabulary's scores
    and refined by ``fitting_steps`` iterations of expectation maximization over all training words.

    Returns one row per input row with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    counts), ``score`` (log10 probability summed over all segmentations) and ``score_per_token``,
    which is comparable across text lengths. A null or empty text has only the end token. Duplicate
    rows are each counted. If there is no training text, the vocabulary's own scores are used.

    Short words with a relative frequency of at least ``1 / common_words`` are broadcast. This
    bounds the broadcast size and removes hot keys from the join on the remaining words. It does not
    affect the result.
    """
    require_positive(common_words=common_words)
    held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select(
        doc_id(), held_out.alias("held_out"), text_bytes().alias("data")
    )
    with staging(docs.sparkSession) as stage:
        partial_counts = texts.mapInArrow(
            _count_tokens, "token binary, uses long, trained long"
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("uses", "trained")]
        token_counts = stage(partial_counts.groupBy("token").agg(*sum_exprs))
        totals = (
            token_counts.agg(*sum_exprs, count_if(col("trained") > 0)).fillna(0).first()
        )
        total_tokens, train_tokens, train_vocab_size = totals

        log_probs = fit_piece_log_probs(token_counts, vocabulary, fitting_steps)
        smoothed_total = train_tokens + BASE_SMOOTHING * (train_vocab_size + 1)
        is_short = length("token") <= _MAX_COMMON_WORD_LENGTH
        token_scores = stage(
            token_counts.select(
                "token",
                (is_short & (col("uses") >= total_tokens / common_words)).alias(
                    "common"
                ),
                (col("trained") > 0).cast("double").alias("n_known"),
                log10((col("trained") + BASE_SMOOTHING) / smoothed_total).alias(
                    "base_score"
                ),
                _log10_likelihood(
                    BroadcastValue(docs.sparkSession, (vocabulary, log_probs))
                ).alias("score"),
            )
        )

        common = BroadcastValue(
            docs.sparkSession, token_scores.filter("common").toArrow().combine_chunks()
        )
        partial_scores = texts.mapInArrow(
            partial(_score_common_tokens, common=common), _PARTIAL_SCORE_SCHEMA
        )
        partial_scores = stage(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        common.destroy()
        rare = partial_scores.select("row", explode("rare").alias("token"))
        rare = rare.join(token_scores.filter("NOT common"), "token").groupBy("row")
        rare = rare.agg(
            struct(*[F.sum(name).alias(name) for name in _SUM_COLUMNS]).alias("rest")
        )
        n_known, base_score, score = [
            col(name) + coalesce(f"rest.{name}", lit(0.0)) for name in _SUM_COLUMNS
        ]
        return materialize(
            partial_scores.join(rare, "row", "left").select(
                "doc_id",
                "held_out",
                "n_tokens",
                n_known.cast("long").alias("n_known"),
                lit(train_tokens).cast("long").alias("train_tokens"),
                base_score.alias("base_score"),
                score.alias("score"),
                (score / col("n_tokens")).alias("score_per_token"),
            )
        )


def fit_piece_log_probs(
    token_counts: DataFrame, vocabulary: Vocabulary, steps: int
) -> np.ndarray:
    """Fit piece log probabilities to each ``token`` and its ``trained`` count using EM.

    The vocabulary's probabilities serve as both the initial estimate and a prior whose total
    pseudocount equals the number of pieces.
    """
    log_probs = np.log(vocabulary.prior)
    train_counts = token_counts.filter("trained > 0").select("token", "trained")
    for _ in range(steps):
        shared = BroadcastValue(token_counts.sparkSession, (vocabulary, log_probs))
        partials = train_counts.mapInArrow(
            partial(_compute_expected_counts, shared=shared), "piece long, uses double"
        )
        expected_counts = partials.groupBy("piece").sum("uses").toArrow()
        shared.destroy()
        piece_counts = vocabulary.prior * len(log_probs)
        piece_counts[expected_counts[0].to_numpy()] += expected_counts[1].to_numpy()
        log_probs = np.log(piece_counts / piece_counts.sum())
    return log_probs


def _compute_expected_counts(
    batches: Iterable[pa.RecordBatch], shared: BroadcastValue
) -> Iterator[pa.RecordBatch]:
    vocabulary, log_probs = shared.value
    piece_counts = np.zeros(len(log_probs))
    for chunk in chunk_by_size(iter_rows(batches), lambda row: len(row[0])):
        tokens, counts = zip(*chunk, strict=True)
        piece_counts += Lattice(vocabulary, list(tokens)).expected_counts(
            log_probs, np.array(counts)
        )
    yield pa.record_batch(
        [np.flatnonzero(piece_counts), piece_counts[piece_counts > 0]],
        ["piece", "uses"],
    )


def _log10_likelihood(shared: BroadcastValue) -> Column:
    @arrow_udf("double")
    def score_tokens(tokens: pa.Array) -> pa.Array:
        vocabulary, log_probs = shared.value
        lattices = (
            Lattice(vocabulary, chunk) for chunk in chunk_by_size(tokens.to_pylist())
        )
        chunk_scores = [lattice.log_likelihoods(log_probs) for lattice in lattices]
        return pa.array(np.concatenate([[], *chunk_scores]) / math.log(10))

    return score_tokens("token")


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, plus the dictionary index and row index of each occurrence."""
    words = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    row_indices = pc.list_parent_indices(words)
    words = words.flatten().view(pa.binary())
    non_empty = pc.not_equal(words, b"")
    end_tokens = pa.repeat(END, len(texts))
    tokens = pa.concat_arrays([words.filter(non_empty), end_tokens]).dictionary_encode()
    row_indices = np.append(
        row_indices.filter(non_empty).to_numpy(), np.arange(len(texts))
    )
    return tokens.dictionary, tokens.indices.to_numpy(), row_indices


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dictionary, token_ids, row_indices = _tokenize(batch["data"])
        train_mask = ~batch["held_out"].to_numpy(zero_copy_only=False)[row_indices]
        counts = [
            np.bincount(ids, minlength=len(dictionary))
            for ids in (token_ids, token_ids[train_mask])
        ]
        yield pa.record_batch([dictionary, *counts], ["token", "uses", "trained"])


def _score_common_tokens(
    batches: Iterable[pa.RecordBatch], common: BroadcastValue
) -> Iterator:
    """Sum the scores of each text's common tokens and collect its remaining tokens in ``rare``."""
    lookups = {
        name: np.append(common.value[name].to_numpy(), 0.0) for name in _SUM_COLUMNS
    }
    for batch in batches:
        dictionary, token_ids, row_indices = _tokenize(batch["data"])
        lookup_indices = (
            pc.index_in(dictionary, common.value["token"])
            .fill_null(-1)
            .to_numpy()[token_ids]
        )
        rare_indices = np.flatnonzero(lookup_indices < 0)
        rare_indices = rare_indices[
            np.argsort(row_indices[rare_indices], kind="stable")
        ]
        offsets = np.searchsorted(row_indices[rare_indices], np.arange(len(batch) + 1))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": np.bincount(row_indices),
                "rare": pa.ListArray.from_arrays(
                    offsets, dictionary.take(token_ids[rare_indices])
                ),
                **{
                    name: np.bincount(row_indices, values[lookup_indices])
                    for name, values in lookups.items()
                },
            }
        )
