"""Test attention model numerics, and validate scores on reference counts and held-out text."""

import random
from collections import Counter
from math import isfinite, log10

import numpy as np
import pytest

from crewledger.llm.attention import (
    ForwardPass,
    ModelConfig,
    init_weights,
    log_probabilities,
)
from crewledger.llm.lm_scoring import score_texts, train_model
from crewledger.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    words_of,
)

TINY_MODEL_SHAPE = ModelConfig(
    width=4, hidden=5, context=6, overlap=2, classes=3, slots=4
)


@pytest.fixture
def flat():
    n_params = len(
        init_weights(
            TINY_MODEL_SHAPE,
            np.full(TINY_MODEL_SHAPE.codes, 1 / TINY_MODEL_SHAPE.codes),
        )
    )
    return np.random.default_rng(0).normal(0, 0.7, n_params)


@pytest.fixture
def ranks():
    return resolve_tokenizer_path("byte_bpe_50k.tiktoken")


def test_gradients_match_finite_differences(flat):
    rng = np.random.default_rng(1)
    batch = rng.integers(0, 12, (3, 6)), rng.integers(0, 12, 15), np.arange(2, 17)

    def loss(weights):
        return (
            -ForwardPass(TINY_MODEL_SHAPE.unpack(weights), *batch)
            .log_probabilities()
            .mean()
        )

    gradient = np.zeros_like(flat)
    ForwardPass(TINY_MODEL_SHAPE.unpack(flat), *batch).backward(
        TINY_MODEL_SHAPE.unpack(gradient)
    )
    numerical_gradient = [
        (loss(flat + step) - loss(flat - step)) / 2e-6
        for step in 1e-6 * np.eye(len(flat))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_batched_scores_match_per_token_reference(flat):
    rng = np.random.default_rng(5)
    w = TINY_MODEL_SHAPE.unpack(flat)
    inputs, targets = rng.integers(0, 12, (2, 4, 6))

    def softmax(logits):
        return 2.0 ** np.array(logits) / sum(2.0**logit for logit in logits)

    expected = []
    for (row, position), target in np.ndenumerate(targets):
        context = [
            w.embedding[inputs[row, n]] + w.position[n] for n in range(position + 1)
        ]
        attention = softmax(
            [context[-1] @ w.query @ embedding for embedding in context]
        )
        attn_output = sum(
            weight * embedding for weight, embedding in zip(attention, context)
        )
        hidden = np.append(
            np.maximum(attn_output @ w.value + context[-1] @ w.current, 0)[:-1], 1
        )
        class_id, slot = divmod(target, TINY_MODEL_SHAPE.slots)
        class_probs = softmax(hidden @ w.class_weight)
        slot_probs = softmax(hidden @ w.slot_weight[class_id])
        expected.append(np.log(class_probs[class_id] * slot_probs[slot]))
    forward_pass = ForwardPass(w, inputs, targets.ravel(), np.arange(targets.size))
    assert forward_pass.log_probabilities() == pytest.approx(expected)


def test_rare_subwords_are_distributed_across_shared_codes(spark, ranks):
    docs_df = documents(spark, [" ".join(map(str, range(400)))])
    network = train_model(docs_df, ranks, ModelConfig(classes=8, slots=8)).network
    assert (
        np.bincount(network.codes) > 1
    ).sum() == 4 and 0.8 < network.shared_share < 0.9
    assert np.bincount(network.codes, np.exp(network.within_code)) == pytest.approx(
        1, abs=1e-4
    )


def test_next_token_probabilities_sum_to_one(flat):
    inputs = np.tile([3, 1, 4, 1, 5, 9], (12, 1))
    last_positions = np.arange(5, 72, 6)
    log_probs = ForwardPass(
        TINY_MODEL_SHAPE.unpack(flat), inputs, np.arange(12), last_positions
    ).log_probabilities()
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_each_token_is_scored_once_from_preceding_context(flat):
    rng = np.random.default_rng(2)
    sequences = [[*rng.integers(1, 12, n), 0] for n in (0, 1, 5, 6, 9, 10, 23)]
    expected = []
    for sequence in sequences:
        for position, target in enumerate(sequence):
            start = max(position - TINY_MODEL_SHAPE.overlap, 0) // 4 * 4
            context = [0, *sequence][start : position + 1]
            window = np.array(
                [context + [7] * (TINY_MODEL_SHAPE.context - len(context))]
            )
            forward_pass = ForwardPass(
                TINY_MODEL_SHAPE.unpack(flat),
                window,
                np.array([target]),
                np.array([len(context) - 1]),
            )
            expected.extend(forward_pass.log_probabilities())
    codes = np.concatenate(sequences)
    offsets = np.cumsum([0, *map(len, sequences)])
    assert log_probabilities(TINY_MODEL_SHAPE, flat, codes, offsets) == pytest.approx(
        expected
    )


def test_unigram_baseline_counts_both_common_and_rare_words(spark, as_if_large, ranks):
    rng = random.Random(3)
    train_texts = [
        *(generate_text(rng, 50) for _ in range(40)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
    ]
    texts = [
        *train_texts,
        *(generate_text(rng, 50).title() for _ in range(9)),
        "z" * 70_000 + " ta" * 30_000,
    ]
    model = train_model(documents(spark, train_texts), ranks, common_words=20)
    rows = collect_sorted_by_id(
        score_texts(documents(spark, texts, score=texts, rare=texts), model)
    )

    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    smoothed_total = counts.total() + len(counts) + 1
    assert model.words.n_tokens == counts.total()
    for row, text in zip(rows, texts, strict=True):
        tokens = [*words_of(text), None]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(log10((counts[t] + 1) / smoothed_total) for t in tokens)
        )
        assert isfinite(row.score) and row.score < 0 and row.rare == text


@pytest.mark.parametrize("partitions", [1, 64])
def test_attention_learns_dependencies_across_several_words(spark, ranks, partitions):
    animals = random.Random(4).choices(["cat", "dog", "bird", "fish"], k=150_000)
    train_texts = [
        f"{animal} is just like a {animal} {n}" for n, animal in enumerate(animals)
    ]
    docs_df = documents(spark, train_texts).repartition(partitions)
    model = train_model(docs_df, ranks, shard_words=250_000)
    texts = [
        "cat is just like a cat 0",
        "cat is just like a dog 0",
        "like cat a just cat is 0",
    ]
    consistent, inconsistent, shuffled = collect_sorted_by_id(
        score_texts(documents(spark, texts), model)
    )
    assert consistent.score > inconsistent.score + 1 > shuffled.score


def test_empty_inputs_yield_uniform_model_and_no_rows(spark, ranks):
    model = train_model(documents(spark, []), ranks)
    assert score_texts(documents(spark, []), model).collect() == []
    row = score_texts(documents(spark, ["the"]).select("text"), model).first()
    assert row[:3] == (2, 0, 0.0) and row.score == pytest.approx(
        -2 * log10(50_257), abs=1e-4
    )


def test_log_probabilities_are_finite_for_extreme_weights(flat):
    weights = (300 * flat).astype(np.float32)
    log_probs = log_probabilities(
        TINY_MODEL_SHAPE, weights, np.array([5, 7, 2, 11, 3, 3, 8, 0]), np.array([0, 8])
    )
    assert np.isfinite(log_probs).all() and (log_probs <= 0).all()
