"""Test the solver for optimality and the quality classifier on held-out texts.

Low-quality examples are deliberately corrupted copies of synthetic text.
"""

import random
from itertools import product

import numpy as np
import pyarrow
import pytest

from crewledger.llm import quality
from crewledger.llm.quality import (
    dual_coordinate_descent,
    score_quality,
    train_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    words_of,
)

CORRUPTIONS = [
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!!! "),
    lambda text: " ".join(text.split()[:2] * 40),
]


def generate_labelled_texts(seed, size):
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.7) for _ in range(size)]
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in labels]
    return [
        t if is_clean else rng.choice(CORRUPTIONS)(t)
        for t, is_clean in zip(texts, labels)
    ], labels


def test_perturbing_solver_weights_does_not_significantly_reduce_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 5))
    labels = np.sign(points @ [2, -1, 0, 0, 1] + 0.5 + rng.normal(size=200))

    def loss(weights):
        hinge_losses = np.maximum(1 - labels * (points @ weights[:-1] + weights[-1]), 0)
        return weights @ weights / 2 + 0.1 * hinge_losses.sum()

    weights = dual_coordinate_descent(
        [(np.arange(5), p) for p in points], list(labels), 5, cost=0.1
    )
    assert loss(weights) < 1.005 * min(
        map(loss, weights + rng.normal(0, 0.03, (2000, 6)))
    )


@pytest.mark.parametrize("sample_rows", [20_000, 100])
def test_classifies_held_out_texts_accurately(spark, sample_rows):
    texts, labels = generate_labelled_texts(1, 500)
    texts = [*texts, *texts[:9], None, "x"]
    labels = [*labels, *labels[:9], 0, None]
    model = train_classifier(
        documents(spark, texts, label=labels), sample_rows=sample_rows
    )
    texts, labels = generate_labelled_texts(2, 200)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(3), 100_000),
    ]
    docs = documents(spark, texts, score=texts)
    scores = [row.score for row in collect_sorted_by_id(score_quality(docs, model))]
    assert np.mean((np.array(scores[:200]) >= 0.7) == labels) >= 0.98
    assert all(0 <= score <= 1 for score in scores) and scores[200] == scores[201]


@pytest.mark.parametrize(
    ("label", "low", "high"), [(7, 0.5, 0.5), (1, 0.7, 1), (0, 0, 0.3)]
)
def test_returns_scores_when_trained_on_fewer_than_two_classes(spark, label, low, high):
    docs = documents(
        spark, [f"text {n}" for n in range(10)], label=[label] * 9 + [None]
    )
    model = train_classifier(docs)
    assert low <= collect_sorted_by_id(score_quality(docs, model))[-1].score <= high
    assert score_quality(docs.limit(0), model).collect() == []


def features_by_hand(text):
    def ngrams(kind, symbols, order):
        return {
            (kind, *symbols[i : i + order]) for i in range(len(symbols) - order + 1)
        }

    words = words_of(text)
    windows = [words[max(i - 8, 0) : i][::-1] for i in range(len(words))]
    repeat_lags = [
        window.index(word) + 1 if word in window else 0
        for word, window in zip(words, windows)
    ]
    features = (
        ngrams("word", words, 1)
        | ngrams("word", words, 2)
        | ngrams("byte", text.encode(), 3)
    )
    for order in range(3, 7):
        features |= ngrams("ago", repeat_lags, order) | ngrams(
            "again", list(map(bool, repeat_lags)), order
        )
    return features


def test_hashed_feature_overlap_matches_reference():
    texts = [
        "",
        "a",
        "A b a b a B c",
        "a b c d e f g h i a b",
        "b a b é😀 é😀",
        "c d e f g",
    ]
    features, offsets = quality._extract_binary_features(pyarrow.array(texts))
    hashed = map(set, np.split(features, offsets[1:-1]))
    expected = map(features_by_hand, texts)
    for (a, expected_a), (b, expected_b) in product(zip(hashed, expected), repeat=2):
        assert len(a & b) == len(expected_a & expected_b)


def test_max_sampled_text_size_is_configurable(spark):
    texts, labels = generate_labelled_texts(3, 20)
    model = train_classifier(
        documents(spark, texts, label=labels), sample_text_bytes=10
    )
    assert model.ratios.any() and not model.weights.any()
