"""Tests that quality metrics match a reference and thresholds adapt per language and source."""

import re
from collections import Counter

import numpy as np
import pytest

from quayside.llm.corpus import WORD_PATTERN
from quayside.llm.quality import (
    QualityRule,
    filter_by_quality,
    judge_quality,
    compute_doc_metrics,
    sketch,
    compute_thresholds,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCS, lines, prose, words

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text: str) -> tuple:
    tokens = re.findall(WORD_PATTERN, text)
    content_lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(tokens) < 50 or 2 * len(repeated) > len(tokens)
    n_dup_lines = len(content_lines) - len(set(content_lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        base_failed,
    )


def make_text_with_symbols(seed) -> str:
    return " ".join(f"<{word}>" for word in words(seed, 60))


def test_metrics_match_reference(table):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "A b c a b c",
        "x\n\n \n \nx\nx \nx\r\nx",
    ]
    texts += [
        prose(1, 49),
        prose(1, 50),
        *(f"{prose(2, 15)} {prose(2, n)}" for n in (44, 45)),
    ]
    rows = EDGE_CASE_DOCS + [
        (100 + n, text, "en", "web") for n, text in enumerate(texts)
    ]
    evaluated = judge_quality(table(rows))
    expected = [(doc_id, *reference_metrics(text or "")) for doc_id, text, *_ in rows]
    assert_rows(evaluated.select("doc_id", *METRIC_COLUMNS), expected)
    assert evaluated.filter("base_failed AND kept").isEmpty()


def test_same_text_passes_in_one_source_and_fails_in_another(table):
    rows = [(n, prose(n), "en", "web") for n in range(140)]
    rows += [(n, make_text_with_symbols(n), "en", "code") for n in range(200, 235)]
    rows += [(n, make_text_with_symbols(n), None, None) for n in range(300, 335)]
    repeated_line_text = "\n".join([*lines(1, 10), *["menu"] * 9])
    expected_failures = {
        (900, make_text_with_symbols(200), "en", "web"): ["word_length", "symbols"],
        (901, prose(1).upper(), "en", "web"): ["capitals"],
        (902, repeated_line_text, "en", "web"): ["duplicate_lines"],
        (903, " ".join(word[:2] for word in words(3, 60)), "en", "web"): [
            "word_length"
        ],
        (904, prose(4).replace(" ", "# "), "en", "too small to have own limits"): [
            "symbols"
        ],
    }
    docs = table([*rows, *expected_failures])
    rejected = judge_quality(docs).filter("NOT kept").select("doc_id", "failed_rules")
    assert_rows(rejected, [(row[0], rules) for row, rules in expected_failures.items()])
    assert_rows(
        filter_by_quality(docs, compute_thresholds(sketch(compute_doc_metrics(docs)))),
        rows,
    )


def test_sketches_are_mergeable_and_approximate_exact_quartiles(corpus):
    sizes = range(50, 450, 3)
    rules = [QualityRule("size", "n_words", "n_lines", 0, 0, two_sided=True)]
    metrics = compute_doc_metrics(corpus([prose(size, size) for size in sizes]))
    sketches = [
        sketch(metrics.filter(f"doc_id % 2 = {parity}"), rules) for parity in (0, 1)
    ]
    merged = collect_sorted_rows(
        compute_thresholds(sketches[0].union(sketches[1]), rules)
    )
    assert merged == collect_sorted_rows(
        compute_thresholds(sketch(metrics, rules), rules)
    )
    quartiles = list(merged[0][1]["size"].values())
    assert quartiles == pytest.approx(np.quantile(sizes, [0.25, 0.75]), rel=0.01)
