"""Test that decontamination detects edited copies of benchmark items and keeps clean documents."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.decontamination import (
    LeakSettings,
    smith_waterman,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.compare import assert_rows
from tests.llm.samples import EDGE_CASE_DOCS, prose, words

ITEM_SCHEMA = "item_id bigint, text string"
ITEM = words("item", 30)
SYMBOLS = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment(item: list, passage: list) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_token in enumerate(item, 1):
        for j, passage_token in enumerate(passage, 1):
            diagonal = scores[i - 1][j - 1] + (2 if item_token == passage_token else -1)
            scores[i][j] = max(0, diagonal, scores[i - 1][j] - 1, scores[i][j - 1] - 1)
    return max(map(max, scores))


def within(seed: int, passage: list[str]) -> str:
    return f"{prose(seed, 80)} {' '.join(passage)} {prose(seed + 0.5, 40)}"


@settings(deadline=None, database=None)
@given(SYMBOLS, SYMBOLS)
def test_smith_waterman_matches_reference(item, passage):
    assert smith_waterman(np.array(item), np.array(passage))[0] == reference_alignment(
        item, passage
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_seeded_search_matches_brute_force_alignment(corpus, table, block_bytes):
    items = [ITEM, words("other", 12), words("long", 120)]
    passages = [
        ITEM,
        [word if i % 5 else "changed" for i, word in enumerate(ITEM)],
        [word for i, word in enumerate(ITEM) if i % 7],
        [
            token
            for i, word in enumerate(ITEM)
            for token in ([word] if i % 6 else ["added", word])
        ],
        ITEM[18:] + ITEM[:18],
        ITEM[:8],
        sorted(ITEM),
        items[1] + ITEM,
        items[2][50:75],
        [],
    ]
    texts = [within(doc_id, passage) for doc_id, passage in enumerate(passages)]
    config = LeakSettings(block_bytes=block_bytes)
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_alignment(item, text.split()))
        >= config.least_score(len(item))
    ]
    assert {doc_id for doc_id, *_ in expected} == {0, 1, 2, 3, 4, 7, 8}
    benchmark_df = table(
        [(i, " ".join(item)) for i, item in enumerate(items)], ITEM_SCHEMA
    )
    leaks_df = find_leaks(corpus(texts), benchmark_df, config)
    assert_rows(leaks_df.select("key.doc_id", "item_id", "score"), expected)


def test_ignores_case_and_punctuation_and_reports_match_span(corpus, table):
    variant = "“" + ",\n".join(ITEM).upper() + "”"
    texts = [
        f"🙂 before {variant} after",
        "前文请问北京到上海的距离是多少后文",
        prose(1),
    ]
    items = [
        (9, " ".join(ITEM)),
        (4, " ".join(ITEM)),
        (5, "请问北京到上海的距离是多少?"),
    ]
    flagged_df = flag_contaminated(corpus(texts), table(items, ITEM_SCHEMA))
    expected = [
        (0, True, 1, 4, 60, 1.0, 10, 8 + len(variant)),
        (1, True, 1, 5, 26, 1.0, 2, 15),
        (2, False, 0, None, 0, 0.0, None, None),
    ]
    assert_rows(flagged_df, expected)


def test_detects_item_present_in_most_documents(corpus, table):
    texts = [within(doc_id, ITEM if doc_id % 4 else []) for doc_id in range(200)]
    clean_df = drop_contaminated(
        corpus(texts), table([(1, " ".join(ITEM))], ITEM_SCHEMA)
    )
    assert_rows(clean_df.select("doc_id"), [(doc_id,) for doc_id in range(0, 200, 4)])


def test_handles_edge_case_documents_and_benchmark_items(odd_docs, table):
    items = [
        (None, prose("unnamed")),
        (1, None),
        (2, ""),
        (3, "one"),
        (4, prose("first of an id")),
    ]
    benchmark_df = table(items + [(5, EDGE_CASE_DOCS[8][1][-300:])] * 2, ITEM_SCHEMA)
    clean_rows = [row for i, row in enumerate(EDGE_CASE_DOCS) if i not in (3, 6, 8)]
    assert_rows(drop_contaminated(odd_docs, benchmark_df), clean_rows)


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_empty_or_null_benchmark_keeps_all_documents(odd_docs, table, items):
    assert_rows(drop_contaminated(odd_docs, table(items, ITEM_SCHEMA)), EDGE_CASE_DOCS)
