"""A sparse toxicity classifier: FTRL-proximal logistic regression over hashed word features.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    xxhash64,
)

from quayside.llm.arrays import HashIndex, chunk_by_size, distinct, iter_rows
from quayside.llm.corpus import (
    BroadcastValue,
    Stage,
    doc_id,
    require_positive,
    staging,
    text_bytes,
)
from quayside.llm.words import TokenizedTexts

# Word offsets for unigrams, bigrams, trigrams, and skip-grams that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))

# Word prefixes of these lengths are also features, to match unseen inflections of known insults.
STEM_LENGTHS = (4, 5, 6, 7, 8)

THRESHOLD = 0.5

# Text length at which an occurrence counts double. Chance matches are less likely in short texts.
SHORT_TEXT_WORDS = 50

# A feature is the high 44 bits of a hash. The low bits hold the text index during sorting.
_TEXT_BITS = 20


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling, feature selection and optimizer settings for the classifier.

    Training uses at most ``max_examples`` untruncated labelled documents, sampled by a seeded hash.
    Candidate features must occur in at least ``min_count`` toxic examples; the ``max_candidates``
    most frequent are also counted in the clean examples. Of those whose G statistic against the
    label is at least ``min_evidence``, the top ``max_features`` are fitted. Without feature
    selection, the thousands of neutral features in a long text would outweigh a single insult.
    The default ``min_evidence`` is the critical value for a significance level of 0.001.

    ``alpha`` and ``beta`` set the per-coordinate learning rates, ``l1`` and ``l2`` the penalties.
    """

    max_examples: int = 20_000
    min_count: int = 2
    max_candidates: int = 500_000
    min_evidence: float = 10.83
    max_features: int = 100_000
    epochs: int = 10
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the sorted features with nonzero weight, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, data: Column) -> Column:
        """Return the probability that UTF-8 ``data`` is toxic, using ``compute_feature_values``."""
        broadcast_model = BroadcastValue(
            spark, (HashIndex(self.features), self.weights, self.bias)
        )

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            index, weights, bias = broadcast_model.value
            margins = [[]]
            for chunk in chunk_by_size(texts.to_pylist()):
                text_ids, indices, values = _extract_indexed_features(chunk, index)
                margins.append(
                    bias + np.bincount(text_ids, weights[indices] * values, len(chunk))
                )
            return pa.array(_sigmoid(np.concatenate(margins)))

        return toxicity(data)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 that depends only on the document's full text.

    Null or empty texts are scored from the bias alone. Requires no shuffle.
    """
    return docs.withColumn("score", model.score(docs.sparkSession, text_bytes()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score(docs.sparkSession, text_bytes()) < threshold)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit a model to the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Spark hashes and counts the features. The sequential updates then run in one task, on the
    selected features of the bounded sample. The model does not depend on partitioning.

    Label rows containing a null are ignored, and an id with conflicting labels is treated as toxic.
    Examples are deduplicated by id, then by text and label. No features are selected unless both
    classes are present; with no toxic examples, every text scores below 0.5.
    """
    require_positive(max_examples=settings.max_examples, alpha=settings.alpha)
    spark = docs.sparkSession
    with staging(spark) as stage:
        examples = stage(_sample_examples(docs, labels, settings))
        features = _select_features(examples, settings, stage)
        index = BroadcastValue(spark, HashIndex(features))
        encode = partial(_encode, index=index)
        schema = "draw long, places array<long>, values array<double>, toxic boolean"
        encoded = stage(examples.mapInArrow(encode, schema))
        index.destroy()
        fit = partial(_fit, size=len(features), settings=settings)
        ordered = encoded.coalesce(1).sortWithinPartitions("draw")
        coefficients = ordered.mapInArrow(fit, "weight double").toArrow()[0].to_numpy()
    *weights, bias = (
        coefficients if len(coefficients) else fit_ftrl([], len(features), settings)
    )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(features[nonzero], np.array(weights)[nonzero], float(bias))


def compute_feature_values(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Compute log-scaled term frequencies from feature ``counts`` in texts of ``n_words`` words.

    Values grow sublinearly with the count. A single occurrence has a value of at least 1 at any
    text length, so padding a text with harmless words cannot cancel out an insult.
    """
    return np.log2(1 + counts * (1 + SHORT_TEXT_WORDS / n_words))


def fit_ftrl(
    examples: list[tuple], size: int, settings: TrainingSettings
) -> np.ndarray:
    """Fit (feature indices, values, label) examples and return ``size`` weights, then the bias.

    The bias has no L1 penalty and is initialized to the smoothed log-odds of the labels.
    """
    n_toxic = sum(label for *_, label in examples)
    prior = np.log((n_toxic + 1) / (len(examples) - n_toxic + 2))
    z, n = np.zeros(size + 1), np.zeros(
        size + 1
    )  # Accumulators, named as in McMahan et al.
    l1 = np.append(np.full(size, settings.l1), 0.0)

    def compute_weights(indices: np.ndarray) -> np.ndarray:
        inverse_rates = (settings.beta + np.sqrt(n[indices])) / settings.alpha
        thresholded = np.maximum(np.abs(z[indices]) - l1[indices], 0.0)
        return -np.copysign(thresholded, z[indices]) / (inverse_rates + settings.l2)

    examples = [
        (np.append(indices, size), np.append(values, 1), label)
        for indices, values, label in examples
    ]
    for _ in range(settings.epochs):
        for indices, values, label in examples:
            weights = compute_weights(indices)
            old_n = n[indices]
            gradient = (_sigmoid(prior + (weights * values).sum()) - label) * values
            n[indices] = new_n = old_n + gradient**2
            z[indices] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / settings.alpha * weights
            )
    weights = compute_weights(np.arange(size + 1))
    weights[-1] += prior
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample examples as (``draw``, ``toxic``, ``data``), broadcasting the bounded set of ids."""
    labelled = labels.select(
        doc_id(), col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    labelled = labelled.join(docs.select(doc_id()), "doc_id", "left_semi")
    labelled = labelled.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled = labelled.withColumn("draw", xxhash64(lit(settings.seed), "doc_id"))
    sampled = broadcast(sampled.orderBy("draw").limit(settings.max_examples))
    texts = docs.select(doc_id(), text_bytes().alias("data")).join(sampled, "doc_id")
    texts = texts.groupBy("draw", "toxic").agg(F.max("data").alias("data"))
    # Deduplicate texts: copies of one toxic text would make all its features look significant.
    texts = texts.groupBy("data", "toxic").agg(F.min("draw").alias("draw"))
    return texts.select("draw", "toxic", "data")


def _extract_features(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, feature hashes) for each feature type, with one entry per occurrence."""
    for word_indices, hashes in [
        *map(words.grams, NGRAM_OFFSETS),
        *map(words.stems, STEM_LENGTHS),
    ]:
        yield words.owners[word_indices], hashes >> _TEXT_BITS


def _extract_indexed_features(
    texts: list[bytes], index: HashIndex
) -> tuple[np.ndarray, ...]:
    """Return (text indices, feature indices, values) for each text's features in ``index``."""
    words, pairs = TokenizedTexts(texts), []
    for text_ids, features in _extract_features(words):
        matched, indices = index.find(features)
        pairs.append(text_ids[matched] << 32 | indices)
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    text_ids, indices = np.divmod(pairs, 1 << 32)
    return (
        text_ids,
        indices,
        compute_feature_values(counts, np.diff(words.bounds)[text_ids]),
    )


def _select_features(
    examples: DataFrame, settings: TrainingSettings, stage: Stage
) -> np.ndarray:
    toxic_df, clean_df = (
        examples.filter(label).select("data") for label in ("toxic", "NOT toxic")
    )
    doc_freqs = (
        toxic_df.mapInArrow(_list_distinct_features, "feature long")
        .groupBy("feature")
        .count()
    )
    doc_freqs = doc_freqs.filter(col("count") >= settings.min_count)
    candidates = stage(
        doc_freqs.orderBy(desc("count"), "feature").limit(settings.max_candidates)
    )
    candidates = candidates.toArrow().sort_by("feature")
    features = candidates[0].to_numpy().view(np.uint64)
    toxic_counts = candidates[1].to_numpy()

    index = BroadcastValue(examples.sparkSession, HashIndex(features))
    counts = clean_df.mapInArrow(
        partial(_count_features, index=index), "place long, count long"
    )
    counts = counts.groupBy("place").sum("count").toArrow()
    index.destroy()
    clean_counts = np.zeros(len(features), np.int64)
    clean_counts[counts[0].to_numpy()] = counts[1].to_numpy()

    totals = examples.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    g_scores = _g_statistic(
        np.array([toxic_counts, clean_counts]), np.array([*totals])[:, None]
    )
    top_indices = np.argsort(-g_scores, kind="stable")[: settings.max_features]
    return np.sort(
        features[top_indices[g_scores[top_indices] >= settings.min_evidence]]
    )


def _g_statistic(doc_freqs: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute the G-test of independence from per-class document frequencies and class totals."""
    observed = np.array([doc_freqs, totals - doc_freqs])
    expected = observed.sum(axis=1, keepdims=True) * totals / max(totals.sum(), 1)
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    return 2 * (observed * np.log(ratios)).sum(axis=(0, 1))


def _list_distinct_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of features, deduplicated within each text."""
    for chunk in chunk_by_size(data for (data,) in iter_rows(batches)):
        extracted = _extract_features(TokenizedTexts(chunk))
        pairs = [
            features << _TEXT_BITS | text_ids.view(np.uint64)
            for text_ids, features in extracted
        ]
        features = distinct(np.concatenate(pairs)) >> _TEXT_BITS
        yield pa.record_batch([features.view(np.int64)], ["feature"])


def _count_features(
    batches: Iterable[pa.RecordBatch], index: BroadcastValue
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(index.value.keys), np.int64)
    for chunk in chunk_by_size(data for (data,) in iter_rows(batches)):
        np.add.at(counts, _extract_indexed_features(chunk, index.value)[1], 1)
    yield pa.record_batch(
        [np.flatnonzero(counts), counts[counts > 0]], ["place", "count"]
    )


def _encode(
    batches: Iterable[pa.RecordBatch], index: BroadcastValue
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_size(iter_rows(batches), lambda row: len(row[2])):
        sample_keys, labels, texts = map(list, zip(*chunk, strict=True))
        text_ids, *flat_arrays = _extract_indexed_features(texts, index.value)
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        lists = [pa.ListArray.from_arrays(offsets, array) for array in flat_arrays]
        yield pa.record_batch(
            [sample_keys, *lists, labels], ["draw", "places", "values", "toxic"]
        )


def _fit(
    batches: Iterable[pa.RecordBatch], size: int, settings: TrainingSettings
) -> Iterator:
    examples = [
        (np.array(indices, np.int32), np.array(values, np.float32), label)
        for _, indices, values, label in iter_rows(batches)
    ]
    yield pa.record_batch([fit_ftrl(examples, size, settings)], ["weight"])
