"""Exact substring deduplication using run-length indexes over blocks of a corpus.

The corpus is too large to index on one machine, so equal substrings are first co-located in blocks:

1. The anchor of each ``length``-byte window is its minimizer, the substring with the smallest hash.
   Equal windows have equal anchors. Consecutive windows that share an anchor form a *piece*.
2. Anchors are counted. A piece whose anchor occurs only once has no duplicates and is skipped.
3. All pieces of a repeated anchor are assigned to the block of its first occurrence. The anchors
   of a shared passage therefore land in one block, where their pieces are merged into *segments*.
4. Each block, which is small and highly repetitive, is indexed and searched for long matches.

Identical texts are indexed once. An anchor that is too frequent for one block is *hot*. Each task
deduplicates its own hot pieces. The remainder are sorted by anchor and indexed in chunks, which
finds the duplicates within each chunk and leaves one representative of each distinct window. Only
those representatives are processed recursively, as standalone texts with longer, more selective
anchors.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    get,
    inline,
    lit,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.frames import evaluate_once, alias_columns
from quayside.llm.arrays import (
    SpanHasher,
    chunk_by_size,
    to_record_batches,
    iter_rows,
    find_run_starts,
)
from quayside.llm.corpus import (
    Stage,
    join_doc_results,
    pack_row,
    require_positive,
    staging,
    text_bytes,
    unpack_row,
)
from quayside.llm.run_index import find_long_matches, find_matches_and_representatives
from quayside.scratch import materialize

# Number of windows per strip. Anchors of long texts are computed one strip at a time.
_STRIP_SIZE = 1 << 14

# A block covers 1 KiB of the text where its anchors first occur, or 16 KiB for rare anchors.
_NARROW_BITS, _WIDER_BITS = 10, 4

# Each task clears its cache of hot pieces once it exceeds this size.
_MAX_CACHED_PIECES = 1 << 16

_PIECE_TYPE = pa.struct(
    {
        "anchor": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "occurrences": pa.int32(),
    }
)
_PIECE_METADATA_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "tag": pa.int64(),
        "size": pa.int32(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)
_SPAN_SCHEMA = pa.schema(
    {"digest": pa.binary(), "start": pa.int32(), "end": pa.int32()}
)
_SPAN_DATA_SCHEMA = pa.schema([*_SPAN_SCHEMA, pa.field("data", pa.binary())])
_SEGMENT_SCHEMA = pa.schema(
    [pa.field("block", pa.int64()), pa.field("anchor", pa.int64()), *_SPAN_DATA_SCHEMA]
)


def remove_repeats(
    docs: DataFrame, length: int = 200, anchor_bytes: int = 1 << 17
) -> DataFrame:
    """Remove every ``length``-byte substring that occurs more than once in the corpus.

    All occurrences are removed, including the first and any within one text, overlapping or not.
    Adds ``removed``, the maximal removed runs as ``start`` and ``end`` UTF-8 byte offsets, and
    ``kept``, the remaining bytes. ``kept`` is binary because a run may end mid-character.

    ``anchor_bytes`` caps the text that one anchor contributes to a block. It bounds task memory and
    does not affect the result. Null, empty and short texts have nothing removed. Rows with the same
    text count as duplicates regardless of their ids.
    """
    require_positive(length=length, anchor_bytes=anchor_bytes)
    digest = _digest(text_bytes())
    texts = docs.select(
        digest, xxhash64("doc_id").alias("tag"), text_bytes().alias("data")
    )
    widths = sorted({max(1, length // 3), length - length // 12, length})
    with staging(docs.sparkSession) as stage:
        runs = materialize(
            _merge_spans_by_digest(
                _find_repeated_spans(texts, length, widths, anchor_bytes, stage)
            )
        )
    rows = join_doc_results(docs.select(pack_row(docs), digest), runs, "digest", "left")
    data = coalesce("row.text", lit("")).cast("binary")
    removed = coalesce("runs", array())
    return unpack_row(
        rows, removed=removed, kept=evaluate_once(data, partial(_remove_runs, removed))
    )


def _digest(data: Column) -> Column:
    return unhex(substring(sha2(data, 256), 1, 32)).alias("digest")


def _find_repeated_spans(
    texts: DataFrame, length: int, widths: list[int], anchor_bytes: int, stage: Stage
) -> DataFrame:
    """Return spans covering all duplicates, by ``digest``. ``tag`` selects one copy of each text."""
    compute_metadata = partial(_compute_piece_metadata, length=length, width=widths[0])
    metadata = texts.mapInArrow(
        compute_metadata, from_arrow_schema(_PIECE_METADATA_SCHEMA)
    ).groupBy("digest", "size")
    dedup_aggs = {"copies": count("*"), "tag": F.min("tag"), "pieces": first("pieces")}
    metadata = stage(metadata.agg(*alias_columns(dedup_aggs)))
    duplicate_texts = metadata.where((col("copies") > 1) & (col("size") >= length))
    spans = duplicate_texts.select(
        "digest", lit(0).alias("start"), col("size").alias("end")
    )

    pieces = metadata.select("digest", inline("pieces"))
    assigned_pieces = pieces.join(stage(_blocks(pieces, anchor_bytes)), "anchor")
    if widths[0] == length:
        # The anchor covers the whole window, so no further comparison is needed.
        return spans.union(assigned_pieces.select("digest", "start", "end"))
    piece_ranges = sort_array(collect_list(array("block", "start", "end"))).alias(
        "cuts"
    )
    candidates = (
        assigned_pieces.groupBy("digest")
        .agg(piece_ranges)
        .join(metadata.select("digest", "tag"), "digest")
    )
    candidates = join_doc_results(
        texts, stage(candidates), ["digest", "tag"], "inner"
    ).drop("tag")
    extract = partial(_extract_segments, length=length, width=widths[0])
    segments = stage(candidates.mapInArrow(extract, from_arrow_schema(_SEGMENT_SCHEMA)))

    blocks = segments.where("block IS NOT NULL").drop("anchor", "end")
    blocks = blocks.repartition("block").sortWithinPartitions("block")
    matches = blocks.mapInArrow(
        partial(_search_blocks, length=length), from_arrow_schema(_SPAN_SCHEMA)
    )
    spans = spans.union(matches).union(
        segments.where("data IS NULL").select(spans.columns)
    )

    hot_segments = segments.where("block IS NULL AND data IS NOT NULL")
    if hot_segments.isEmpty():
        return spans
    # Range partitioning co-locates similar segments while spreading a hot anchor across tasks.
    sort_cols = ["anchor", "digest", "start"]
    hot_segments = (
        hot_segments.select(*sort_cols, "data")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    deduplicate = partial(_deduplicate_hot_segments, length=length)
    deduplicated = stage(
        hot_segments.drop("anchor").mapInArrow(
            deduplicate, from_arrow_schema(_SPAN_DATA_SCHEMA)
        )
    )
    spans = spans.union(deduplicated.where("data IS NULL").select(spans.columns))

    representatives = deduplicated.where("data IS NOT NULL")
    representatives = representatives.select(
        struct("digest", "start").alias("origin"), "data"
    )
    representatives = representatives.select(
        _digest(col("data")), xxhash64("origin").alias("tag"), "*"
    )
    relative_spans = _find_repeated_spans(
        representatives.drop("origin"), length, widths[1:], anchor_bytes, stage
    )
    relative_spans = representatives.join(
        stage(_merge_spans_by_digest(relative_spans)), "digest"
    ).select("origin", inline("runs"))
    absolute_bounds = [col("origin.start") + col(bound) for bound in ("start", "end")]
    return spans.union(relative_spans.select("origin.digest", *absolute_bounds))


def _merge_spans_by_digest(spans: DataFrame) -> DataFrame:
    """Merge the spans of each ``digest`` into maximal ``runs``."""
    sorted_bounds = [sort_array(collect_list(bound)) for bound in ("start", "end")]
    runs = evaluate_once(
        array(*sorted_bounds), lambda bounds: _merge_intervals(bounds[0], bounds[1])
    )
    return spans.groupBy("digest").agg(runs.alias("runs"))


def _blocks(pieces: DataFrame, anchor_bytes: int) -> DataFrame:
    """Assign each repeated ``anchor`` a ``block``, or null if its pieces exceed ``anchor_bytes``."""
    text_prefix = shiftleft(xxhash64("digest"), 32 - _NARROW_BITS)
    anchors = pieces.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum(col("end") - col("start")).alias("bytes"),
        F.min(text_prefix.bitwiseOR(shiftright("start", _NARROW_BITS))).alias("home"),
    )
    is_rare = col("bytes") <= anchor_bytes >> _WIDER_BITS
    block = when(is_rare, shiftright("home", _WIDER_BITS))
    block = block.when(col("bytes") <= anchor_bytes, col("home"))
    return anchors.where("occurrences > 1").select("anchor", block.alias("block"))


def _compute_piece_metadata(
    batches: Iterable[pa.RecordBatch], length: int, width: int
) -> Iterator:
    """Replace each text with its size and piece metadata."""
    for batch in batches:
        texts = batch["data"].to_pylist()
        piece_arrays, offsets = [np.empty((_PIECE_TYPE.num_fields, 0), np.int64)], [0]
        for text in texts:
            strip_starts = range(0, len(text) - length + 1, _STRIP_SIZE)
            text_pieces = [
                _pieces(text, strip_start, length, width)
                for strip_start in strip_starts
            ]
            piece_arrays += text_pieces
            offsets.append(
                offsets[-1] + sum(strip_pieces.shape[1] for strip_pieces in text_pieces)
            )
        fields = [
            pa.array(row, field.type)
            for row, field in zip(np.hstack(piece_arrays), _PIECE_TYPE)
        ]
        pieces = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, type=_PIECE_TYPE)
        )
        sizes = pa.array(map(len, texts), pa.int32())
        yield pa.record_batch(
            [batch["digest"], batch["tag"], sizes, pieces],
            schema=_PIECE_METADATA_SCHEMA,
        )


def _pieces(text: bytes, strip_start: int, length: int, width: int) -> np.ndarray:
    """Return the anchor, start, end and anchor occurrence count of each piece in one strip."""
    strip = np.frombuffer(text, np.uint8)[
        strip_start : strip_start + _STRIP_SIZE + length - 1
    ]
    num_hashes = len(strip) - width + 1
    hashes = SpanHasher(strip)(slice(0, num_hashes), slice(width, None)).view(np.int64)
    # Pack the position into the low bits so that ties resolve to the leftmost minimum hash.
    position_mask = (1 << (_STRIP_SIZE + length).bit_length()) - 1
    positions = (
        _sliding_minimum(
            hashes & ~position_mask | np.arange(num_hashes), length - width + 1
        )
        & position_mask
    )
    position_changes = find_run_starts(positions)
    anchors = hashes[positions[position_changes]]
    anchor_changes = find_run_starts(anchors)
    starts = position_changes[anchor_changes]
    ends = np.append(starts[1:], len(positions)) + length - 1
    occurrences = np.diff(anchor_changes, append=len(position_changes))
    return np.array(
        [anchors[anchor_changes], strip_start + starts, strip_start + ends, occurrences]
    )


def _sliding_minimum(values: np.ndarray, window: int) -> np.ndarray:
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_segments(
    batches: Iterable[pa.RecordBatch], length: int, width: int
) -> Iterator:
    """Extract candidate pieces as segments. Hot pieces duplicated within this task get null data.

    Other hot pieces are emitted in strips that fit in a chunk, each keyed by its smallest anchor.
    """
    seen: dict[bytes, tuple | None] = {}

    def iter_segments(
        digest: bytes, data: bytes, piece_ranges: list[list]
    ) -> Iterator[tuple]:
        unresolved, duplicates = [], defaultdict(list)
        if len(seen) > _MAX_CACHED_PIECES:
            seen.clear()
        for block, start, end in piece_ranges:
            current = (digest, start, end)
            first_seen = (
                current
                if block is not None
                else seen.setdefault(data[start:end], current)
            )
            if first_seen == current:
                unresolved.append((block, start, end))
                continue
            seen[data[start:end]] = None
            for source_digest, *span in filter(None, (first_seen, current)):
                duplicates[source_digest].append((None, *span))
        # Merge hot pieces only if consecutive, to avoid reintroducing already resolved windows.
        for block, start, end in _merge_pieces(unresolved, length - 1):
            if block is not None:
                yield block, None, digest, start, end, data[start:end]
                continue
            for strip_start in range(start, end - length + 1, _STRIP_SIZE):
                strip = data[
                    strip_start : min(end, strip_start + _STRIP_SIZE + length - 1)
                ]
                anchor = int(_pieces(strip, 0, length, width)[0].min())
                yield None, anchor, digest, strip_start, strip_start + len(strip), strip
        for source_digest, spans in duplicates.items():
            yield from (
                (None, None, source_digest, *span, None)
                for _, *span in _merge_pieces(sorted(spans))
            )

    return to_record_batches(
        (segment for row in iter_rows(batches) for segment in iter_segments(*row)),
        _SEGMENT_SCHEMA,
    )


def _merge_pieces(piece_ranges: list[tuple], min_overlap: int = 0) -> list[list]:
    """Merge sorted, contiguous pieces per block. Null-block pieces need ``min_overlap`` bytes."""
    segments = []
    for block, start, end in piece_ranges:
        required_overlap = min_overlap if block is None else 0
        if (
            segments
            and segments[-1][0] == block
            and segments[-1][2] - start >= required_overlap
        ):
            segments[-1][2] = end
        else:
            segments.append([block, start, end])
    return segments


def _search_blocks(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Index the blocks, batching small ones together, and map matches back to their source texts."""
    blocks = (set(rows) for _, rows in groupby(iter_rows(batches), itemgetter(0)))
    for chunk in chunk_by_size(
        blocks, lambda block: sum(len(data) for *_, data in block)
    ):
        locations = defaultdict(list)
        for digest, start, data in _merge_overlapping_segments(
            row[1:] for block in chunk for row in block
        ):
            locations[data].append((digest, start))
        # Two copies of a segment are enough for the index to detect it as a duplicate.
        segments = list(locations)
        duplicates = [data for data in segments if len(locations[data]) > 1]
        spans = (
            (digest, offset + start, offset + end)
            for segment_id, start, end in find_long_matches(
                segments + duplicates, length
            )
            if segment_id < len(segments)
            for digest, offset in locations[segments[segment_id]]
        )
        yield from to_record_batches(spans, _SPAN_SCHEMA)


def _deduplicate_hot_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Index hot segments in chunks, emitting matches (null data) and one copy of each window.

    No two segments contain the same window of a text, unless the whole text is already a duplicate.
    """

    def deduplicate_chunk(chunk: list[tuple]) -> Iterator[tuple]:
        locations = defaultdict(list)
        for digest, start, data in chunk:
            locations[data].append((digest, start))
        segments = list(locations)
        matches, representatives = find_matches_and_representatives(segments, length)
        matches += [
            (i, 0, len(data))
            for i, data in enumerate(segments)
            if len(locations[data]) > 1
        ]
        for segment_id, start, end in matches:
            for digest, offset in locations[segments[segment_id]]:
                yield digest, offset + start, offset + end, None
        for segment_id, start, end in representatives:
            digest, offset = locations[segments[segment_id]][0]
            yield digest, offset + start, offset + end, segments[segment_id][start:end]

    chunks = chunk_by_size(iter_rows(batches), lambda row: len(row[-1]))
    return to_record_batches(
        (span for chunk in chunks for span in deduplicate_chunk(chunk)),
        _SPAN_DATA_SCHEMA,
    )


def _merge_overlapping_segments(segments: Iterable[tuple]) -> list[list]:
    """Merge overlapping segments of the same text so that a substring cannot match itself."""
    merged = []
    for digest, start, data in sorted(segments):
        same_text = merged and merged[-1][0] == digest
        overlap = merged[-1][1] + len(merged[-1][2]) - start if same_text else -1
        if overlap >= 0:
            merged[-1][2] += data[overlap:]
        else:
            merged.append([digest, start, data])
    return merged


def _merge_intervals(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans into maximal runs, given sorted starts and sorted ends."""

    def has_gap_before(i: Column) -> Column:
        return coalesce(get(starts, i) > get(ends, i - 1), lit(True))

    def build_run(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    run_starts = F.filter(starts, lambda _, i: has_gap_before(i))
    return zip_with(
        run_starts, F.filter(ends, lambda _, i: has_gap_before(i + 1)), build_run
    )


def _remove_runs(runs: Column, data: Column) -> Column:
    def slice_data(start: Column, end: Column) -> Column:
        return substring(data, start + 1, end - start).cast("string")

    starts = concat(array(lit(0)), runs.end)
    ends = concat(runs.start, array(F.length(data)))
    return array_join(zip_with(starts, ends, slice_data), "").cast("binary")
