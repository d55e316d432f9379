"""Detect benchmark contamination in training text, including edited or partly paraphrased items.

Rare word n-grams from the benchmark items are used as seeds to find candidate passages. Word-level
local alignment then filters out coincidental matches. Case, punctuation and whitespace are ignored.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, min_by, struct
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from quayside.frames import literal_rows, estimate_num_partitions, union_all
from quayside.llm.arrays import (
    HashIndex,
    chunk_by_size,
    concat_ranges,
    to_record_batches,
    iter_rows,
    find_run_starts,
)
from quayside.llm.corpus import (
    BroadcastValue,
    doc_key,
    pack_row,
    require_positive,
    text_bytes,
    unpack_row,
)
from quayside.llm.words import TokenizedTexts
from quayside.scratch import materialize

# Alignment reward for a matching word, and penalty for a substitution, insertion or deletion.
MATCH, PENALTY = 2, 1

_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "score": pa.int32(),
    "similarity": pa.float64(),
    "start": pa.int32(),
    "end": pa.int32(),
}


@dataclass(frozen=True)
class LeakSettings:
    """Match thresholds and search parameters for leak detection.

    A passage leaks an item if its alignment score is at least ``min_similarity`` times that of an
    exact copy, or at least that of ``ample_words`` matching words. It must always reach the score
    of ``min_words`` matching words, so shorter items never match.

    An n-gram of ``seed_words`` words is rare if its probability under the corpus unigram
    frequencies is at most ``max_seed_chance`` and it occurs in at most ``max_seed_items`` items.
    Using unigram frequencies preserves an item's seeds even if it has leaked into a third of the
    corpus. The rarer half of each item's n-grams are always used as seeds.

    Items are broadcast in blocks of at most ``block_bytes`` of text. An oversized item gets its own
    block.
    """

    min_similarity: float = 0.5
    min_words: int = 5
    ample_words: int = 13
    seed_words: int = 3
    max_seed_chance: float = 1e-8
    max_seed_items: int = 16
    block_bytes: int = 1 << 23

    def least_score(self, num_words: int) -> float:
        return MATCH * max(
            self.min_words, min(self.min_similarity * num_words, self.ample_words)
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (``item_id``, ``text``).

    Each row has the document's ``key`` (with ``key.doc_id``), ``item_id``, and the best alignment's
    ``score``, ``similarity`` (1 for an exact copy), and ``start`` and ``end`` in code points.
    Each block of items requires two scans of the corpus, and no document text is shuffled.

    Items are deduplicated by text, keeping the smallest id. Null and empty texts never match on
    either side. Ties between passages go to the first one.
    """
    require_positive(**vars(settings))
    spark = docs.sparkSession
    texts = docs.select(doc_key(), text_bytes().alias("data"))
    schema = pa.schema(
        {
            "key": to_arrow_type(texts.schema.toNullable()["key"].dataType),
            **_LEAK_FIELDS,
        }
    )
    items = benchmark.groupBy(text_bytes().alias("data")).agg(
        F.min("item_id").cast("long")
    )
    items = (
        items.repartition(estimate_num_partitions(benchmark))
        .sortWithinPartitions("data")
        .toLocalIterator()
    )
    leak_dfs = [literal_rows(spark, [], from_arrow_schema(schema))]
    for block in chunk_by_size(
        items, lambda item: len(item.data), settings.block_bytes
    ):
        words = TokenizedTexts([bytes(data) for data, _ in block])
        ids = [item_id for _, item_id in block]
        seeds = BroadcastValue(
            spark,
            _SeedIndex(ids, words, _compute_log_frequencies(texts, words), settings),
        )
        search_partition = partial(_find_leaks_in_batches, seeds=seeds, schema=schema)
        leak_dfs.append(
            materialize(texts.mapInArrow(search_partition, from_arrow_schema(schema)))
        )
        seeds.destroy()
    return union_all(leak_dfs)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items`` and most similar leak, if any.

    Similarity ties go to the smallest ``item_id``.
    """
    best_leak = min_by(
        struct(*_LEAK_FIELDS), struct(-col("similarity"), "item_id")
    ).alias("best")
    leaks_by_doc = find_leaks(docs, benchmark, settings).distinct().groupBy("key")
    joined_df = docs.select(doc_key()).join(
        leaks_by_doc.agg(best_leak, count("*").alias("n")), "key", "left"
    )
    flags = isnotnull("n").alias("contaminated"), coalesce("n", lit(0)).alias("n_items")
    return joined_df.select("key.doc_id", *flags, "best.*").fillna(
        0, ["score", "similarity"]
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows of ``docs`` that leak a benchmark item, leaving the others unchanged."""
    contaminated_keys = find_leaks(docs, benchmark, settings).select("key")
    return unpack_row(
        docs.select(pack_row(docs), doc_key()).join(
            contaminated_keys, "key", "left_anti"
        )
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment score and its earliest end offsets in the item and passage.

    Only one row of the scoring matrix is stored. With a linear gap penalty, the dependency on the
    left cell reduces to a running maximum, so each row can be vectorized.
    """
    gap_costs = PENALTY * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, -PENALTY)
        row[1:] = np.maximum(diagonal, np.maximum(row[1:] - PENALTY, 0))
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = (int(row[passage_end]), item_end, passage_end)
    return best


def _compute_log_frequencies(texts: DataFrame, items: TokenizedTexts) -> np.ndarray:
    """Return the smoothed log relative frequency in the corpus of each word in ``items``."""
    vocabulary, word_indices = np.unique(items.hashes, return_inverse=True)
    index = BroadcastValue(texts.sparkSession, HashIndex(vocabulary))
    oov_index = len(vocabulary)

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(oov_index + 1, np.int64)
        for chunk in chunk_by_size(data for (data,) in iter_rows(batches)):
            hashes = TokenizedTexts(chunk).hashes
            _, vocab_indices = index.value.find(hashes)
            np.add.at(counts, vocab_indices, 1)
            counts[oov_index] += len(hashes) - len(vocab_indices)
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["word", "count"]
        )

    partial_counts = texts.select("data").mapInArrow(
        count_words, "word long, count long"
    )
    totals = partial_counts.groupBy("word").sum("count").toArrow()
    index.destroy()
    counts = np.ones(oov_index + 1)
    counts[totals[0].to_numpy()] += totals[1].to_numpy()
    return np.log(counts / counts.sum())[word_indices]


class _SeedIndex:
    """A block of benchmark items with an inverted index from seed n-grams to items."""

    def __init__(
        self,
        ids: list,
        words: TokenizedTexts,
        log_frequencies: np.ndarray,
        settings: LeakSettings,
    ):
        self._ids = ids
        self._words = words.hashes
        self._bounds = words.bounds
        self._settings = settings
        self._offsets = tuple(range(settings.seed_words))
        ngram_starts, ngrams = words.grams(self._offsets)
        order = np.argsort(ngrams, kind="stable")
        order = order[find_run_starts(ngrams[order], words.owners[ngram_starts[order]])]
        ngram_starts, ngrams, items = (
            ngram_starts[order],
            ngrams[order],
            words.owners[ngram_starts[order]],
        )

        log_probabilities = sum(
            log_frequencies[ngram_starts + offset] for offset in self._offsets
        )
        items_per_ngram = np.diff(find_run_starts(ngrams), append=len(ngrams))
        is_common = np.repeat(
            items_per_ngram > settings.max_seed_items, items_per_ngram
        )
        is_seed = (log_probabilities <= np.log(settings.max_seed_chance)) & ~is_common
        ngrams_per_item = np.bincount(items)
        rarer_halves = concat_ranges(
            np.cumsum(ngrams_per_item) - ngrams_per_item, (ngrams_per_item + 1) // 2
        )
        is_seed[np.lexsort((log_probabilities, is_common, items))[rarer_halves]] = True

        starts = find_run_starts(ngrams[is_seed])
        self._index = HashIndex(ngrams[is_seed][starts])
        self._items = items[is_seed]
        self._starts, self._counts = starts, np.diff(starts, append=len(self._items))

    def leaks(self, words: TokenizedTexts) -> Iterator[tuple[int, tuple]]:
        """Return ``(text index, leak fields)`` for the best match of each item leaked by a text."""
        best_leaks = {}
        for text_idx, item_idx, start, end in self._passages(words):
            item_words = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ]
            passage = words.hashes[start:end]
            min_score = self._settings.least_score(len(item_words))
            passage_words = set(passage.tolist())
            if (
                MATCH * sum(word in passage_words for word in item_words.tolist())
                < min_score
            ):
                continue
            score, item_end, match_end = smith_waterman(item_words, passage)
            if (
                score >= min_score
                and score > best_leaks.get((text_idx, item_idx), (None, 0))[1]
            ):
                *_, length = smith_waterman(
                    item_words[:item_end][::-1], passage[:match_end][::-1]
                )
                span = words.characters(
                    start + match_end - length, start + match_end - 1
                )
                best_leaks[text_idx, item_idx] = (
                    self._ids[item_idx],
                    score,
                    score / MATCH / len(item_words),
                    *span,
                )
        return ((text_idx, leak) for (text_idx, _), leak in best_leaks.items())

    def _passages(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Return a candidate passage around each cluster of nearby seed hits.

        Each is ``(text index, item index, start, end)``, with offsets in words.
        """
        ngram_starts, ngrams = words.grams(self._offsets)
        hits, seeds = self._index.find(ngrams)
        items = self._items[concat_ranges(self._starts[seeds], self._counts[seeds])]
        order = np.argsort(items, kind="stable")
        items, positions = (
            items[order],
            np.repeat(ngram_starts[hits], self._counts[seeds])[order],
        )
        texts = words.owners[positions]
        radius = 3 * np.diff(self._bounds)[items] // 2
        first_hits = find_run_starts(
            items, texts, np.cumsum(np.diff(positions, prepend=0) > radius)
        )
        last_hits = np.append(first_hits, len(positions))[1:] - 1
        starts = np.maximum(positions - radius, words.bounds[texts])[first_hits]
        ends = np.minimum(positions + radius, words.bounds[texts + 1])[last_hits]
        return zip(
            *(
                values.tolist()
                for values in (texts[first_hits], items[first_hits], starts, ends)
            )
        )


def _find_leaks_in_batches(
    batches: Iterable[pa.RecordBatch], seeds: BroadcastValue, schema: pa.Schema
) -> Iterator:
    leaks = (
        (chunk[text_idx][0], *leak)
        for chunk in chunk_by_size(iter_rows(batches), lambda row: len(row[1]))
        for text_idx, leak in seeds.value.leaks(
            TokenizedTexts([data for _, data in chunk])
        )
    )
    return to_record_batches(leaks, schema)
