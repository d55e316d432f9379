"""Tests that packing places every token exactly once, in the best-fitting conflict-free bin."""

from collections import Counter, defaultdict
from itertools import accumulate

import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from quayside.llm.corpus import resolve_vocabulary_path
from quayside.llm.packing import (
    _BIN_BITS,
    pack_best_fit,
    build_sequences,
    pack_documents,
)
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCS, prose

PIECES = st.lists(
    st.tuples(st.integers(1, 10), st.sampled_from("abc"), st.integers(0, 6))
)

# A third of the rows come from one source, and a tenth are duplicates of one text.
ROWS = [
    (
        n,
        prose(n % 10 and n, n * 7 % 90 if n % 10 else 5),
        "en",
        f"source {n % 3 and n % 11}",
    )
    for n in range(600)
]


def reference_best_fit(
    pieces: list[tuple], capacity: int, max_per_source: int
) -> list[tuple]:
    bins, placements = [], []
    for size, source, cluster in pieces:
        loads = {
            bin_id: sum(piece[0] for piece in bin_pieces)
            for bin_id, bin_pieces in enumerate([*bins, []])
            if all(piece[2] != cluster for piece in bin_pieces)
            and sum(piece[1] == source for piece in bin_pieces) < max_per_source
        }
        bin_id = max((i for i in loads if loads[i] + size <= capacity), key=loads.get)
        bins += [[]] if bin_id == len(bins) else []
        bins[bin_id].append((size, source, cluster))
        placements.append((bin_id, loads[bin_id]))
    return placements


def validate_bins(placements, capacity: int, max_per_source: int = 2) -> list[list]:
    bins = defaultdict(list)
    for piece in placements.orderBy("bin_offset").collect():
        bins[piece.bin_id].append(piece)
    for bin_pieces in bins.values():
        *offsets, load = accumulate((piece.n_tokens for piece in bin_pieces), initial=0)
        assert [
            piece.bin_offset for piece in bin_pieces
        ] == offsets and load <= capacity
        assert len({piece.cluster_id for piece in bin_pieces}) == len(bin_pieces)
        assert (
            max(Counter(piece.source for piece in bin_pieces).values())
            <= max_per_source
        )
    return list(bins.values())


def test_best_fit_skips_tighter_bins_with_conflicts():
    pieces = [
        (8, "web", 1),
        (7, "code", 2),
        (6, "books", 3),
        (2, "web", 2),
        (2, "news", 4),
    ]
    assert list(pack_best_fit(pieces, 10, 1)) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 6),
        (0, 8),
    ]


@settings(deadline=None, database=None)
@given(PIECES, st.integers(1, 3))
def test_best_fit_matches_brute_force(pieces, max_per_source):
    assert list(pack_best_fit(pieces, 10, max_per_source)) == reference_best_fit(
        pieces, 10, max_per_source
    )


def test_packing_has_low_bin_overhead_and_is_independent_of_partitioning(
    table, tokenizer
):
    placements = pack_documents(table(ROWS), tokenizer, 256, pieces_per_group=250)
    bins = validate_bins(placements, 256)
    sizes = sorted(
        (piece.n_tokens for bin_pieces in bins for piece in bin_pieces), reverse=True
    )
    unconstrained = reference_best_fit(
        [(size, n, n) for n, size in enumerate(sizes)], 256, 1
    )
    assert len(bins) <= 1.03 * len({bin_id for bin_id, _ in unconstrained})
    rerun = pack_documents(
        table(ROWS[::-1]).repartition(5), tokenizer, 256, pieces_per_group=250
    )
    assert collect_sorted_rows(rerun) == collect_sorted_rows(placements)


def test_duplicate_rows_are_distributed_across_groups(table, tokenizer):
    rows = ROWS[:200] + [(None, "again", "en", "web")] * 400
    placements = pack_documents(table(rows), tokenizer, 2048, pieces_per_group=100)
    pieces = [
        piece for bin_pieces in validate_bins(placements, 2048) for piece in bin_pieces
    ]
    group_sizes = Counter(piece.bin_id >> _BIN_BITS for piece in pieces)
    assert group_sizes.total() == 600 and max(group_sizes.values()) < 150


def test_custom_cluster_members_go_to_separate_bins(corpus, tokenizer):
    cluster = when(col("doc_id") < 5, "near copies")
    placements = pack_documents(corpus(list("abcdefghi")), tokenizer, 64, 9, cluster)
    assert len(validate_bins(placements, 64, 9)) == 5


def test_sequences_round_trip_edge_case_texts(table, tokenizer):
    rows = [*EDGE_CASE_DOCS, (12, " " * 250_000, "en", "web")]
    placements = pack_documents(table(rows), tokenizer, 2048)
    sequence_rows = build_sequences(table(rows), placements, tokenizer).collect()
    sequences = {row.bin_id: row for row in sequence_rows}
    pieces = defaultdict(list)
    for bin_pieces in validate_bins(placements, 2048):
        sequence = sequences.pop(bin_pieces[0].bin_id)
        assert sequence.doc_ids == [row.doc_id for row in bin_pieces]
        for row in bin_pieces:
            tokens = sequence.tokens[row.bin_offset : row.bin_offset + row.n_tokens]
            pieces[row.doc_id, row.text_hash].append((row.piece, tokens))
    decoder = tokenizers.Tokenizer.from_file(
        resolve_vocabulary_path("byte_bpe_50k.json")
    )
    texts = []
    for (doc_id, _), parts in pieces.items():
        tokens = [token for _, part in sorted(parts) for token in part]
        while tokens:
            end = tokens.index(tokenizer.end_of_text)
            texts.append((doc_id, decoder.decode(tokens[:end])))
            tokens = tokens[end + 1 :]
    assert not sequences
    assert sort_rows(texts) == sort_rows(
        (doc_id, text or "") for doc_id, text, *_ in rows
    )
