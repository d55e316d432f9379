"""Near-duplicate document detection using SimHash fingerprints and Golay-code fuzzy hashing."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, min_by

from quayside.errors import ConfigError
from quayside.frames import row_hash
from quayside.llm.arrays import distinct, find_run_starts, rebatch_by_key
from quayside.llm.components import connected_components, local_connected_components
from quayside.llm.corpus import (
    doc_key,
    join_doc_results,
    pack_row,
    require_positive,
    staging,
    text_bytes,
    unpack_row,
)
from quayside.llm.golay import MAX_DISTANCE, fuzzy_keys
from quayside.scratch import materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15

# Buckets with at most this many fingerprints are compared pairwise.
_SMALL_BUCKET_THRESHOLD = 16


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, signed 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    ``component_id`` is the smallest id in the connected component. Only distinct fingerprints are
    searched, so the number of exact duplicates does not affect the search.

    Null texts and texts without words have fingerprint 0 and so form one group. Duplicate rows are
    all returned. ``component_id`` is null only if every id in the group is null.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return members.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, choosing the smallest id."""
    members = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("key", "first")
        .count()
    )
    duplicate_keys = materialize(members.filter("key <> first OR count > 1"))
    rows = docs.select(pack_row(docs), doc_key(), row_hash(docs).alias("tie"))
    deduplicated = join_doc_results(rows, duplicate_keys, "key", "left_anti").select(
        "row"
    )
    tied_keys = duplicate_keys.filter("key = first")
    if not tied_keys.isEmpty():
        tied_rows = join_doc_results(rows, tied_keys, "key", "left_semi").groupBy("key")
        deduplicated = deduplicated.union(
            tied_rows.agg(min_by("row", "tie")).drop("key")
        )
    return unpack_row(deduplicated)


def fingerprint(data: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of UTF-8 ``data``, the strict bitwise majority of its shingles' XXH64.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(data)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``first``, the smallest key in its group."""
    require_positive(shingle_words=shingle_words)
    fingerprints = docs.select(
        doc_key(), fingerprint(text_bytes(), shingle_words).alias("fingerprint")
    )
    with staging(docs.sparkSession) as stage:
        fingerprints = stage(fingerprints)
        edges = find_near_duplicate_edges(
            fingerprints.select("fingerprint"), max_distance
        )
        roots = connected_components(edges, stage).withColumnRenamed(
            "node", "fingerprint"
        )
        members = fingerprints.join(roots, "fingerprint", "left")
        members = stage(members.withColumn("root", coalesce("root", "fingerprint")))
        groups = members.groupBy("root").agg(
            F.min("key").alias("first"), count("*").alias("n")
        )
        members = members.join(stage(groups.filter("n > 1")), "root", "left")
        canonical_key = coalesce("first", "key").alias("first")
        return materialize(members.select("key", "fingerprint", canonical_key))


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (``node``, ``root``) edges with the same components as all near-duplicate pairs.

    Fingerprints are bucketed by fuzzy key. Those in a bucket are distinct, share a third of their
    bits and lie near the same two codewords, so bucket size is bounded regardless of corpus size.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ConfigError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    keys = fingerprints.distinct().mapInArrow(
        _explode_fuzzy_keys, "bucket long, fingerprint long"
    )
    buckets = keys.repartition("bucket").sortWithinPartitions("bucket")
    return buckets.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance),
        "node long, root long",
    )


def _explode_fuzzy_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(fuzzy_keys(batch[0].to_numpy())), ["bucket", "fingerprint"]
        )


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "bucket"):
        pairs = _generate_candidate_pairs(
            table["bucket"].to_numpy(), table["fingerprint"].to_numpy()
        )
        left, right = map(np.concatenate, zip(*pairs, strict=True))
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        yield pa.record_batch(
            list(local_connected_components(left[is_match], right[is_match])),
            ["node", "root"],
        )


def _generate_candidate_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs to verify. The number of pairs is linear in the bucket size."""
    sizes = np.diff(find_run_starts(buckets), append=len(buckets))
    sizes = np.repeat(sizes, sizes)
    yield _pair_via_bit_flips(distinct(fingerprints[sizes > _SMALL_BUCKET_THRESHOLD]))
    in_small_bucket = (sizes > 1) & (sizes <= _SMALL_BUCKET_THRESHOLD)
    buckets = buckets[in_small_bucket]
    fingerprints = fingerprints[in_small_bucket]
    for offset in range(1, _SMALL_BUCKET_THRESHOLD):
        same_bucket = buckets[offset:] == buckets[:-offset]
        yield fingerprints[offset:][same_bucket], fingerprints[:-offset][same_bucket]


def _pair_via_bit_flips(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair all fingerprints within one bit flip of a probe value with the one nearest to it."""
    flip_masks = np.append(0, 1 << np.arange(64))
    probes = (flip_masks[:, None] ^ fingerprints).ravel()
    _, first_indices, groups = np.unique(probes, return_index=True, return_inverse=True)
    sources = np.tile(fingerprints, len(flip_masks))
    representatives = sources[first_indices[groups]]
    return (
        sources[sources != representatives],
        representatives[sources != representatives],
    )
