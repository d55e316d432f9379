"""Tests that a sparse classifier detects synthetic toxic terms in held-out texts."""

import math

import numpy as np
import pytest

from quayside.llm.toxicity import (
    TrainingSettings,
    drop_toxic,
    compute_feature_values,
    fit_ftrl,
    score_toxicity,
    train_toxicity,
)
from tests.compare import assert_rows
from tests.llm.samples import EDGE_CASE_DOCS, prose

LABEL_SCHEMA = "doc_id bigint, toxic int"


def example(number: int) -> tuple[str, int]:
    """Return a synthetic (text, label) pair.

    Toxic texts contain a specific word, a stem with any suffix, or two individually harmless words.
    """
    filler = prose(f"other {number}", 1)
    phrases = [
        "Xyxx!",
        f"wyqch{filler}",
        f"you {filler} cow",
        f"cow {filler} you",
        "you",
        "cow",
    ]
    phrase = phrases[number % 10] if number % 10 < len(phrases) else ""
    return f"{prose(number, 30)} {phrase} {prose(-number - 0.5, 30)}", int(
        number % 10 < 3
    )


@pytest.fixture(scope="module")
def training(corpus, table):
    texts, labels = zip(*map(example, range(400)))
    return corpus(texts), table(list(enumerate(labels)), LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


def test_single_ftrl_update_matches_manual_calculation():
    settings = TrainingSettings(epochs=1, alpha=0.5, beta=1.0, l1=0.2, l2=0.1)
    weights = fit_ftrl([(np.array([1]), np.ones(1), True)], 2, settings)
    inverse_rate = (1.0 + math.sqrt(0.25)) / 0.5 + 0.1
    assert weights == pytest.approx([0, (0.5 - 0.2) / inverse_rate, 0.5 / inverse_rate])


def test_feature_value_scales_gradient_and_per_coordinate_learning_rate():
    settings = TrainingSettings(epochs=1, alpha=0.5, beta=1.0, l1=0.2, l2=0.1)
    weights = fit_ftrl([(np.array([0, 1]), np.array([1.0, 4.0]), True)], 2, settings)
    assert weights[:2] == pytest.approx([0.3 / 3.1, 1.8 / 6.1])


def test_feature_values_increase_for_repeats_and_short_texts_and_are_at_least_one():
    values = compute_feature_values(np.array([1, 7, 1]), np.array([10**9, 10**9, 25]))
    assert values == pytest.approx([1, 3, 2]) and values.min() >= 1


def test_distinguishes_repeated_toxic_term_from_single_occurrence(corpus, table):
    def make_text(number: int) -> str:
        # The synthetic toxic term appears at most once in non-toxic texts.
        occurrences = (6, 1, 0)[number % 3]
        parts = (
            f"{prose(f'{number} {n}', 10)} {'xyxx' * (n < occurrences)}"
            for n in range(8)
        )
        return " ".join(parts)

    labels = table(
        [(number, int(number % 3 == 0)) for number in range(150)], LABEL_SCHEMA
    )
    model = train_toxicity(corpus([make_text(number) for number in range(150)]), labels)
    filtered = drop_toxic(
        corpus([make_text(number) for number in range(300, 330)]), model
    )
    assert_rows(
        filtered.select("doc_id"), [(number,) for number in range(30) if number % 3]
    )


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(0)
    noise = [rng.choice(np.arange(1, 200), 3, replace=False) for _ in range(400)]
    features = [
        np.append(indices, 0) if n % 2 else indices for n, indices in enumerate(noise)
    ]
    examples = [
        (indices, np.ones(len(indices)), n % 2) for n, indices in enumerate(features)
    ]
    sparse, dense = (
        fit_ftrl(examples, 200, TrainingSettings(l1=l1))[:-1] for l1 in (2.0, 0.0)
    )
    assert (
        sparse[0] > 5
        and np.count_nonzero(sparse) < 10
        and np.count_nonzero(dense) > 150
    )


def test_sparse_model_classifies_held_out_texts(corpus, model):
    texts, labels = zip(*map(example, range(1000, 1200)))
    scores = [
        row.score
        for row in score_toxicity(corpus(texts), model).orderBy("doc_id").collect()
    ]
    assert [int(score >= 0.5) for score in scores] == list(labels)
    assert 3 <= len(model.weights) < 30


def test_drops_long_text_ending_in_toxic_term_and_keeps_edge_case_rows(table, model):
    docs = table([*EDGE_CASE_DOCS, (99, EDGE_CASE_DOCS[8][1] + " XYXX", "en", "web")])
    assert_rows(drop_toxic(docs, model), EDGE_CASE_DOCS)
    blank_scores = score_toxicity(docs.filter("doc_id IN (1, 2, 3)"), model).select(
        "score"
    )
    assert_rows(blank_scores, [(1 / (1 + math.exp(-model.bias)),)] * 3)


def test_partitioning_and_edge_case_labels_do_not_change_model(training, table, model):
    docs, labels = training
    edge_case_labels = table(
        [(None, 1), (7, None), (0, 0), (0, 1), (123456, 1)], LABEL_SCHEMA
    )
    retrained = train_toxicity(
        docs.union(docs).repartition(5), labels.union(edge_case_labels)
    )
    assert retrained.features.tolist() == model.features.tolist()
    assert retrained.weights.tolist() == model.weights.tolist()


def test_max_examples_limits_training_sample(training):
    assert not len(train_toxicity(*training, TrainingSettings(max_examples=5)).weights)


@pytest.mark.parametrize("labels", [[], [(1, 0), (5, 0), (7, 0)]])
def test_drops_nothing_when_trained_without_toxic_examples(odd_docs, table, labels):
    model = train_toxicity(odd_docs, table(labels, LABEL_SCHEMA))
    assert_rows(drop_toxic(odd_docs, model), EDGE_CASE_DOCS)
