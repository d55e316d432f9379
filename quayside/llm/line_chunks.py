"""Corpus-wide deduplication of multi-line blocks using content-defined chunking."""

from collections.abc import Callable
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    isnull,
    lit,
    nvl2,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quayside.frames import evaluate_once
from quayside.llm.corpus import (
    WORD_PATTERN,
    doc_key,
    join_doc_results,
    pack_row,
    require_positive,
    staging,
    text_or_empty,
    unpack_row,
)
from quayside.scratch import materialize


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Remove from ``text`` every multi-line chunk that duplicates an earlier one in the corpus.

    Texts are split by ``line_chunks``. Only hashes are counted across the corpus; chunks with a
    repeated hash are then compared byte for byte to confirm the match. The first occurrence in the
    document with the smallest id is kept. A single line is never removed by itself.

    Returns every row, with ``n_removed_chunks`` and ``n_removed_lines`` added. Texts without
    duplicates, including null, empty and very long ones, are unchanged. Rows with the same id and
    text count as one document and get the same result. Null ids sort last.
    """
    require_positive(window=window, radius=radius)
    with staging(docs.sparkSession) as stage:
        chunks = line_chunks(text_or_empty(), window, radius).alias("chunks")
        chunks = stage(docs.select(doc_key(), chunks)).select("key", inline("chunks"))
        duplicate_hashes = stage(
            chunks.groupBy("hash").count().filter("count > 1").select("hash")
        )
        candidates = chunks.join(duplicate_hashes, "hash", "left_semi").groupBy("key")
        candidates = stage(candidates.agg(collect_set("span").alias("spans")))

        bodies = join_doc_results(
            docs.select(doc_key(), "text"), candidates, "key", "inner"
        )
        bodies = bodies.select(
            "key", inline(_extract_span_bodies(col("text"), col("spans")))
        )
        originals = bodies.groupBy("body").agg(
            F.min(struct("key", "span")).alias("first")
        )
        originals = originals.groupBy("first.key").agg(
            collect_list("first.span").alias("own")
        )
        duplicate_spans = nvl2("own", _other_spans(col("spans"), col("own")), "spans")
        removals = candidates.join(originals, "key", "left").select(
            "key", duplicate_spans.alias("cuts")
        )
        removals = materialize(removals.filter(size("cuts") > 0))

    rows = join_doc_results(
        docs.select(pack_row(docs), doc_key()), removals, "key", "left"
    )
    text = col("row.text")
    spans = coalesce("cuts", array())
    return unpack_row(
        rows,
        text=when(isnull("cuts"), text).otherwise(
            _remove_spans(text, sort_array("cuts"))
        ),
        n_removed_chunks=size(spans),
        n_removed_lines=aggregate(
            spans, lit(0), lambda acc, span: acc + span.end - span.start
        ),
    )


def line_chunks(text: Column, window: int = 2, radius: int = 1) -> Column:
    """Split a text into an array of chunks, each with a ``hash`` and a half-open line ``span``.

    Each line gets a rolling hash of the last ``window`` line hashes. A chunk ends where that hash
    is a strict local minimum within ``radius`` lines, about every ``2 * radius + 1`` lines, so
    boundaries do not depend on a passage's position. A run of identical lines has no such minimum,
    so a chunk over twice the expected length is split into pairs of lines, counted from its start.

    Blank lines are ignored. Every chunk has at least two lines, so a one-line text has no chunks.
    """
    max_lines = 2 * (2 * radius + 1)

    def split_oversized(start: Column, end: Column) -> Column:
        return sequence(
            start, when(end - start > max_lines, end - 2).otherwise(start), lit(2)
        )

    def hash_line(line: Column, line_number: Column) -> Column:
        digest = when(line.rlike(WORD_PATTERN), xxhash64(line))
        return struct(line_number.alias("number"), digest.alias("hash"))

    def build_chunks(lines: Column) -> Column:
        def compute_rolling_hash(_: Column, index: Column) -> Column:
            rotated = [
                _rotate_left(get(lines, index - lag).hash, lag) for lag in range(window)
            ]
            return reduce(lambda left, right: left.bitwiseXOR(right), rotated)

        def find_chunk_starts(hashes: Column) -> Column:
            def is_chunk_start(index: Column) -> Column:
                offsets = [offset for offset in range(-radius, radius + 1) if offset]
                is_lower = [
                    get(hashes, index - 1) < get(hashes, index - 1 + offset)
                    for offset in offsets
                ]
                return (index + 2 <= size(lines)) & (
                    (index == 0) | reduce(and_, is_lower)
                )

            return F.filter(transform(lines, lambda _, index: index), is_chunk_start)

        def build_chunk(start: Column, end: Column) -> Column:
            span = _span(lines[start].number, lines[end - 1].number + 1)
            digest = xxhash64(_slice_array(lines, start, end).hash)
            return struct(digest.alias("hash"), span.alias("span"))

        def map_ranges(
            func: Callable[[Column, Column], Column], starts: Column
        ) -> Column:
            ends = F.slice(concat(starts, array(size(lines))), 2, size(starts))
            return zip_with(starts, ends, func)

        initial_starts = evaluate_once(
            transform(lines, compute_rolling_hash), find_chunk_starts
        )
        starts = flatten(
            evaluate_once(initial_starts, partial(map_ranges, split_oversized))
        )
        return evaluate_once(starts, partial(map_ranges, build_chunk))

    lines = transform(split(text, "\n"), hash_line)
    return evaluate_once(
        F.filter(lines, lambda line: line.hash.isNotNull()), build_chunks
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _other_spans(spans: Column, excluded: Column) -> Column:
    """Return the ``spans`` that are not in ``excluded``.

    Spans within a text never overlap, so starts and ends can be compared separately. This lets
    ``array_except`` use hash lookups, whereas structs would need a linear search.
    """
    return zip_with(
        *(array_except(spans[field], excluded[field]) for field in ("start", "end")),
        _span
    )


def _slice_array(items: Column, start: Column, end: Column) -> Column:
    """Return ``items[start:end]``. Inside a lambda, ``slice`` would copy the whole array."""
    return transform(
        array_repeat(start, end - start), lambda base, offset: items[base + offset]
    )


def _extract_span_bodies(text: Column, spans: Column) -> Column:
    """Pair each ``span`` with its ``body``, the bytes of the lines it covers."""

    def with_body(lines: Column, span: Column) -> Column:
        body = array_join(_slice_array(lines, span.start, span.end), "\n")
        return struct(span.alias("span"), body.cast("binary").alias("body"))

    return evaluate_once(
        split(text, "\n"),
        lambda lines: transform(spans, lambda span: with_body(lines, span)),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove from ``text`` the lines covered by ``spans``, which must be sorted."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = concat(array(lit(0)), spans.end)
        ends = concat(spans.start, array(size(lines)))
        gaps = zip_with(
            starts, ends, lambda start, end: _slice_array(lines, start, end)
        )
        return array_join(flatten(gaps), "\n")

    return evaluate_once(split(text, "\n"), join_remaining_lines)
