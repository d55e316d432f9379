"""Test lattice sums against brute-force segmentation, and baseline scores against word counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from quayside.llm.corpus import in_fold_zero
from quayside.llm.lattice import END, Lattice, Vocabulary
from quayside.llm.likelihood import score_likelihood
from tests.compare import assert_rows
from tests.llm.samples import DOC_SCHEMA, EDGE_CASE_DOCS, prose


def enumerate_segmentations(
    text: bytes, piece_ids: dict[bytes, int]
) -> list[list[int]]:
    if not text:
        return [[]]
    prefix_lengths = [end for end in range(1, len(text) + 1) if text[:end] in piece_ids]
    return [
        [piece_ids[text[:n]], *rest]
        for n in prefix_lengths
        for rest in enumerate_segmentations(text[n:], piece_ids)
    ]


def test_lattice_likelihoods_match_hand_computed_values():
    vocabulary = Vocabulary({b" ": 1, b"a": 1, b"b": 1, b" a": 2, b"ab": 4, b" ab": 8})
    total = 256 + 2 + 4 + 8
    expected = 1 / total**3 + 2 / total**2 + 4 / total**2 + 8 / total
    actual = Lattice(vocabulary, [b"ab", END]).log_likelihoods(np.log(vocabulary.prior))
    assert np.exp(actual) == pytest.approx([expected, 1 / total])


def test_forward_backward_matches_brute_force_segmentation(vocabulary):
    tokens = [b"the", b"interesting", "é東🙂".encode(), b"\xff", b"a"]
    counts = [5, 2, 1, 1, 3]
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}
    likelihoods = []
    piece_counts = np.zeros(len(piece_ids))
    for token, count in zip(tokens, counts):
        paths = enumerate_segmentations(b" " + token, piece_ids)
        path_probs = [vocabulary.prior[path].prod() for path in paths]
        likelihoods.append(sum(path_probs))
        for path, prob in zip(paths, path_probs):
            np.add.at(piece_counts, path, count * prob / likelihoods[-1])
    lattice = Lattice(vocabulary, tokens)
    log_probs = np.log(vocabulary.prior)
    assert vocabulary.prior.sum() == pytest.approx(1)
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    assert np.allclose(
        lattice.expected_counts(log_probs, np.array(counts)), piece_counts
    )


def test_likelihood_factorizes_for_multi_megabyte_word():
    vocabulary = Vocabulary({b"a": 1, b"b": 1, b"ab": 4})
    n_repeats = 1_000_000
    lattice = Lattice(vocabulary, [b"ab" * n_repeats])
    log_probs = np.log(vocabulary.prior)
    merged_prob, split_prob = 4 / 260, 1 / 260**2
    expected = math.log(1 / 260) + n_repeats * math.log(merged_prob + split_prob)
    assert lattice.log_likelihoods(log_probs) == pytest.approx([expected])
    piece_count = lattice.expected_counts(log_probs, np.array([3]))[
        vocabulary.pieces.index(b"ab")
    ]
    assert piece_count == pytest.approx(
        3 * n_repeats * merged_prob / (merged_prob + split_prob)
    )


@pytest.mark.parametrize("common_words", [1, 20_000, 1 << 21])
def test_scores_match_reference_for_any_broadcast_size(frame, vocabulary, common_words):
    rows = EDGE_CASE_DOCS + [
        (n, prose(n % 25, 20).title(), "en", "web") for n in range(20, 70)
    ]
    held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, *_ in rows
    ]
    doc_tokens = [[*(text or "").encode().lower().split(), END] for _, text, *_ in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(doc_tokens, held_out)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            *(
                row[0],
                is_held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            ),
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
            sum(
                Lattice(vocabulary, tokens)
                .log_likelihoods(np.log(vocabulary.prior))
                .tolist()
            )
            / math.log(10),
        )
        for row, tokens, is_held_out in zip(rows, doc_tokens, held_out)
    ]
    assert any(held_out)
    docs = frame(rows, DOC_SCHEMA)
    scores_df = score_likelihood(docs, vocabulary, in_fold_zero(10), 0, common_words)
    assert_rows(scores_df.drop("score_per_token"), expected)


def test_fitting_improves_in_domain_score_and_ignores_held_out_text(corpus, vocabulary):
    def compute_scores(last_text: str, fitting_steps: int) -> list[float]:
        docs = corpus([*(prose(n, 30) for n in range(21)), last_text])
        scores_df = score_likelihood(
            docs, vocabulary, col("doc_id") >= 20, fitting_steps
        )
        return [row.score for row in scores_df.orderBy("doc_id").collect()]

    english_text = "which of these would you choose " * 50
    unfitted = compute_scores(english_text, 0)
    fitted = compute_scores(english_text, 2)
    assert fitted[20] > unfitted[20] and fitted[21] < unfitted[21]
    assert compute_scores(prose(20, 30) * 9, 2)[:21] == pytest.approx(fitted[:21])
