"""Packing of documents into training sequences, separating duplicates and capping each source."""

import base64
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    least,
    lit,
    nvl2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from quayside.llm.copies import explode_copies
from quayside.llm.corpus import BroadcastValue, doc_key, require_positive, text_bytes
from quayside.scratch import materialize

# Pre-tokenization regex used by GPT-2 style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The split regex overflows its stack on very long runs, so longer texts are encoded in chunks.
_CHARS_PER_BATCH = 100_000

# Number of low bits of a bin id that hold its index within the group. The high bits hold the group.
_BIN_BITS = 24


class Tokenizer:
    """A byte-level BPE tokenizer from a tiktoken rank file. The end-of-text id is max rank + 1."""

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_of_text = max(ranks.values()) + 1
        self._ranks = BroadcastValue(spark, ranks)
        self._pattern = pattern

    def tokens(self, data: Column) -> Column:
        """Encode UTF-8 ``data`` as token ids, followed by the end-of-text token."""

        @arrow_udf("array<int>")
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(list(encoded), pa.list_(pa.int32()))
                for encoded in self._encode(batches)
            )

        return tokenize(data)

    def count(self, data: Column) -> Column:
        """Count the tokens in ``data``, including the end-of-text token."""

        @arrow_udf("long")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(map(len, encoded), pa.int64())
                for encoded in self._encode(batches)
            )

        return count_tokens(data)

    def _encode(self, batches: Iterable[pa.Array]) -> Iterator[Iterator[list[int]]]:
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=self._pattern,
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )

        def encode(data: pa.BinaryScalar) -> list[int]:
            tokens = []
            for chunk in _parts(data.as_py().decode("utf-8", "replace")):
                tokens += encoding.encode_ordinary(chunk)
            return [*tokens, self.end_of_text]

        return (map(encode, batch) for batch in batches)


def _parts(text: str) -> Iterator[str]:
    """Split a text into chunks, before a space where possible, since tokens start there anyway."""
    start = 0
    while (limit := start + _CHARS_PER_BATCH) < len(text):
        last_space = text.rfind(" ", start + 1, limit)
        end = limit if last_space < 0 else last_space
        yield text[start:end]
        start = end
    yield text[start:]


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    max_per_source: int = 2,
    cluster: Column | None = None,
    pieces_per_group: int = 4096,
) -> DataFrame:
    """Assign every token of every document to a bin of ``capacity`` tokens.

    A bin holds at most one piece per duplicate ``cluster`` (identical texts by default) and at most
    ``max_per_source`` pieces per ``source``. Only documents longer than a bin are split, into
    full-size pieces and a remainder. Pieces are hash-partitioned into groups of about
    ``pieces_per_group``, which spreads large sources, large clusters and duplicate rows across all
    groups. Each group is packed with ``pack_best_fit``.

    Returns one row per piece with ``doc_id``, ``source``, ``cluster_id``, ``piece``,
    ``token_start`` (within its document), ``n_tokens``, ``text_hash``, ``bin_id`` (unique but not
    consecutive) and ``bin_offset``. A null or empty text has only the end-of-text token. Null
    sources count as one source; a null cluster falls back to the text hash. Duplicate rows are all
    packed, into separate bins. Ties in size are broken by document id.
    """
    require_positive(
        capacity=capacity, max_per_source=max_per_source, group=pieces_per_group
    )
    text_hash = xxhash64(text_bytes())
    cluster_id = (
        text_hash if cluster is None else nvl2(cluster, xxhash64(cluster), text_hash)
    )
    doc_sizes = docs.select(
        doc_key(),
        col("source").cast("string").alias("source"),
        cluster_id.alias("cluster_id"),
        tokenizer.count(text_bytes()).alias("size"),
    )
    doc_sizes = explode_copies(
        materialize(doc_sizes.groupBy(doc_sizes.columns).count())
    )
    starts = sequence(lit(0).cast("long"), col("size") - 1, lit(capacity))
    pieces = doc_sizes.select("*", posexplode(starts).alias("piece", "token_start"))
    n_tokens = least(col("size") - col("token_start"), lit(capacity)).alias("n_tokens")
    fields = (
        "key.doc_id",
        "source",
        "cluster_id",
        "piece",
        "token_start",
        n_tokens,
        "key.text_hash",
    )
    n_groups = pieces.count() // pieces_per_group + 1
    piece_hash = xxhash64("key", "copy", "piece")
    partitioned = pieces.select(*fields, pmod(piece_hash, n_groups).alias("group"))
    schema = (
        partitioned.drop("group")
        .schema.toNullable()
        .add("bin_id", "long")
        .add("bin_offset", "long")
    )
    return partitioned.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, capacity, max_per_source), schema
    )


def build_sequences(
    docs: DataFrame, placements: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build the token sequence for each bin assigned by ``pack_documents``.

    Returns ``bin_id``, ``tokens``, ``doc_ids`` and ``offsets``.
    """
    texts = docs.select(doc_key(), "text").dropDuplicates(["key"])
    join_key = struct("key.doc_id", "key.text_hash").alias("document")
    tokenized = texts.select(
        join_key, tokenizer.tokens(text_bytes()).alias("all_tokens")
    )
    pieces = placements.withColumn("document", struct("doc_id", "text_hash"))
    start = (col("token_start") + 1).cast("int")
    length = col("n_tokens").cast("int")
    part = struct(
        "bin_offset", "doc_id", F.slice("all_tokens", start, length).alias("tokens")
    )
    bins = pieces.join(tokenized, "document").groupBy("bin_id")
    return bins.agg(sort_array(collect_list(part)).alias("parts")).select(
        "bin_id",
        flatten("parts.tokens").alias("tokens"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.bin_offset").alias("offsets"),
    )


@dataclass
class _Bin:
    """Bitmaps of a bin's sources and clusters. ``sources[k]`` marks sources with over k pieces."""

    sources: list[int]
    clusters: int = 0

    def accepts(self, source_bit: int, cluster_bit: int) -> bool:
        return not (self.sources[-1] & source_bit or self.clusters & cluster_bit)

    def add(self, source_bit: int, cluster_bit: int) -> None:
        self.sources[
            sum(bool(bitmap & source_bit) for bitmap in self.sources)
        ] |= source_bit
        self.clusters |= cluster_bit


def pack_best_fit(
    pieces: Iterable[tuple[int, Hashable, Hashable]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Pack (size, source, cluster) pieces in input order, yielding each one's bin index and offset.

    Open bins are sorted by remaining capacity. The search starts at the tightest fit and continues
    until a bin has no source or cluster conflict. A new bin is opened only if none qualifies.
    """
    bins = []
    open_bins = []
    source_bits = {}
    cluster_bits = {}
    for size, source, cluster in pieces:
        source = source_bits.setdefault(source, 1 << len(source_bits))
        cluster = cluster_bits.setdefault(cluster, 1 << len(cluster_bits))
        pos = bisect_left(open_bins, (size, 0))
        while pos < len(open_bins) and not bins[open_bins[pos][1]].accepts(
            source, cluster
        ):
            pos += 1
        if pos < len(open_bins):
            remaining, bin_index = open_bins.pop(pos)
        else:
            remaining, bin_index = capacity, len(bins)
            bins.append(_Bin([0] * min(max_per_source, capacity)))
        bins[bin_index].add(source, cluster)
        if remaining > size:
            insort(open_bins, (remaining - size, bin_index))
        yield bin_index, capacity - remaining


def _candidate_orderings(pieces: list[tuple], capacity: int) -> list[list[int]]:
    """Return two packing orders for pieces sorted largest first: as given, and most conflicts first.

    Ordered by size alone, many small conflicting pieces would come last, when all bins are full,
    and each open a nearly empty bin. Packed first, they open bins that other pieces then fill.
    """
    remainders = [piece for piece in pieces if piece[0] < capacity]
    source_counts, cluster_counts = (
        Counter(piece[field] for piece in remainders) for field in (1, 2)
    )
    max_source_count = max(source_counts.values(), default=0)
    cluster_sizes = [cluster_counts[cluster] for *_, cluster in pieces]
    is_frequent_source = [
        2 * source_counts[source] > max_source_count for _, source, _ in pieces
    ]
    size_order = list(range(len(pieces)))
    return [
        size_order,
        sorted(
            size_order, key=lambda i: (-cluster_sizes[i], not is_frequent_source[i])
        ),
    ]


def _pack_group(group: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    """Pack a group in both ``_candidate_orderings`` and keep the packing with fewer bins."""
    tiebreakers = [
        (name, "ascending")
        for name in ("doc_id", "text_hash", "piece", "source", "cluster_id")
    ]
    group = group.sort_by([("n_tokens", "descending"), *tiebreakers])
    pieces = list(
        zip(*(group[name].to_pylist() for name in ("n_tokens", "source", "cluster_id")))
    )
    packings = [
        (
            *zip(*pack_best_fit((pieces[i] for i in order), capacity, max_per_source)),
            order,
        )
        for order in _candidate_orderings(pieces, capacity)
    ]
    bin_indices, offsets, order = min(packings, key=lambda packing: max(packing[0]))
    base_bin_id = group["group"][0].as_py() << _BIN_BITS
    packed = group.take(order).append_column(
        "bin_id", [[base_bin_id + i for i in bin_indices]]
    )
    return packed.drop_columns("group").append_column("bin_offset", [offsets])
