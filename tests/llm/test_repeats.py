"""Tests that repeated substring removal matches a brute-force sliding window count."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import repeats, run_index
from quayside.llm.repeats import remove_repeats
from quayside.llm.run_index import (
    build_run_index,
    encode,
    find_long_matches,
    matching_statistics,
)
from tests.compare import sort_rows
from tests.llm.samples import EDGE_CASE_DOCS, prose

SEGMENTS = st.lists(
    st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=5
)
hypothesis_settings = settings(deadline=None, database=None)


def reference_repeated_bytes(texts: list[bytes], length: int) -> list[set[int]]:
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for doc in windows for window in doc)
    starts = [
        [i for i, window in enumerate(doc) if counts[window] > 1] for doc in windows
    ]
    return [
        {i + offset for i in doc_starts for offset in range(length)}
        for doc_starts in starts
    ]


def assert_matches_reference(docs, length: int, **options):
    input_rows = docs.collect()
    texts = [(row.text or "").encode() for row in input_rows]
    expected = []
    for row, text, removed in zip(
        input_rows, texts, reference_repeated_bytes(texts, length)
    ):
        starts = sorted(i for i in removed if i - 1 not in removed)
        ends = sorted(i + 1 for i in removed if i + 1 not in removed)
        kept = bytes(byte for i, byte in enumerate(text) if i not in removed)
        expected.append((row.doc_id, list(zip(starts, ends)), kept))
    actual = remove_repeats(docs, length, **options).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept)) for row in actual
    ]
    assert sort_rows(actual) == sort_rows(expected)


@hypothesis_settings
@given(SEGMENTS)
def test_text_can_be_restored_from_bwt_runs(segments):
    text, _ = encode(segments)
    index = build_run_index(text)
    bwt = np.repeat(index.symbols, index.lengths)
    successors = np.argsort(bwt, kind="stable")
    row = bwt.argmin()
    restored = []
    for _ in text:
        row = successors[row]
        restored.append(bwt[row])
    assert restored == text.tolist()


def test_duplicate_segments_add_few_runs():
    single, duplicated = (
        build_run_index(encode([prose(1, 300).encode()] * n)[0]) for n in (1, 40)
    )
    assert len(duplicated.symbols) <= len(single.symbols) + 3


@hypothesis_settings
@given(SEGMENTS)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(segments):
    text, _ = encode(segments)
    suffixes = [text[i:].tolist() for i in range(len(text))]
    expected = [
        max(len(commonprefix([a, b])) for b in suffixes if b is not a) for a in suffixes
    ]
    assert matching_statistics(build_run_index(text), text).tolist() == expected


@hypothesis_settings
@given(SEGMENTS, st.integers(1, 9))
def test_long_matches_stay_within_segments(segments, length):
    actual = [set() for _ in segments]
    for segment_id, start, end in find_long_matches(segments, length):
        actual[segment_id].update(range(start, end))
    assert actual == reference_repeated_bytes(segments, length)


@hypothesis_settings
@given(SEGMENTS, st.integers(1, 9))
def test_representatives_contain_each_distinct_window_once(segments, length):
    def get_windows(texts) -> list[bytes]:
        return [
            text[i : i + length]
            for text in texts
            for i in range(len(text) - length + 1)
        ]

    matches, representatives = run_index.find_matches_and_representatives(
        segments, length
    )
    actual = get_windows(segments[i][start:end] for i, start, end in representatives)
    assert sorted(actual) == sorted(set(get_windows(segments)))
    assert matches == find_long_matches(segments, length)


def test_length_threshold_is_exact_and_all_occurrences_are_removed(corpus):
    passage = prose("passage", 90).replace("é", "e")
    long, short = passage[:200], passage[300:499]
    texts = [f"A{long}B", f"C{long}D", f"E{short}F", f"G{short}H", "a" * 200, "b" * 201]
    actual = {
        row.doc_id: row.kept.decode() for row in remove_repeats(corpus(texts)).collect()
    }
    assert actual == {0: "AB", 1: "CD", 2: texts[2], 3: texts[3], 4: texts[4], 5: ""}


@pytest.mark.parametrize(
    "length, anchor_bytes", [(200, 1 << 17), (200, 1500), (24, 60)]
)
def test_shared_edited_and_periodic_passages_match_reference(
    corpus, length, anchor_bytes
):
    rng = random.Random(5)
    passage = prose("passage", 70)
    line = prose("line", 20)
    texts = [
        f"{prose(n, 30)} {passage[rng.randrange(99) :]} {prose(-n, 9)}"
        for n in range(1, 25)
    ]
    texts += [f"{prose(n, 30)}\n{line}\n{prose(n + 0.5, 30)}" for n in range(30, 50)]
    long = prose("long", 6000)
    texts += [
        long,
        long,
        long.replace(" ba", " xx"),
        prose("own", 50) * 3,
        "ab" * 300,
        "é" * 101,
    ]
    assert_matches_reference(corpus(texts), length, anchor_bytes=anchor_bytes)


def test_frequent_phrase_does_not_inflate_later_passes(corpus, monkeypatch):
    counts, original_blocks = [], repeats._blocks

    def blocks_spy(pieces, anchor_bytes):
        counts.append(pieces.count())
        return original_blocks(pieces, anchor_bytes)

    monkeypatch.setattr(repeats, "_blocks", blocks_spy)
    phrases = ["bade kilo " * (30 + n) for n in range(150)]
    texts = [f"{prose(n)} {phrase}{prose(n + 0.5)}" for n, phrase in enumerate(phrases)]
    assert_matches_reference(corpus(texts), 200, anchor_bytes=1 << 13)
    repeated_windows = sum(len(phrase) - 199 for phrase in phrases)
    assert 0 < sum(counts[1:]) < repeated_windows / 20


def test_long_passages_with_oversized_anchor_groups_lose_no_windows(corpus):
    long = prose("long", 5000)
    texts = [
        f"{prose(n, n)} {long.replace(' ' + prefix, ' xx')}"
        for n, prefix in enumerate(["ba", "de"])
    ]
    assert_matches_reference(corpus(texts), 200, anchor_bytes=1)


def test_edge_case_rows_match_reference(table):
    assert_matches_reference(table(EDGE_CASE_DOCS), 200)
