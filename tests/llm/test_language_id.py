"""Test language identification and mixture estimation on held-out synthetic text."""

import random
from math import exp

import numpy as np
import pyarrow
import pytest

from crewledger.llm.language_id import identify_languages, train_language_model
from crewledger.llm.words import hash_byte_ngrams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = list(SYLLABLES) * 30
    texts = [generate_text(rng, 100, label) for label in labels]
    noisy_data = {
        "texts": [*texts, "unlabelled", "123", None],
        "lang": [*labels, None, "digits", "north"],
    }
    return train_language_model(documents(spark, **noisy_data))


def test_identifies_monolingual_held_out_texts(spark, model):
    rng = random.Random(2)
    labels = list(SYLLABLES) * 40
    texts = [
        generate_text(rng, rng.choice([2, 30, 300]), label).upper() for label in labels
    ]
    texts[0] = generate_text(rng, 100_000)
    rows = collect_sorted_by_id(
        identify_languages(documents(spark, texts, score=labels), model)
    )
    assert model.languages == sorted(SYLLABLES)
    assert [(row.lang_pred, len(row.languages)) for row in rows] == [
        (label, 1) for label in labels
    ]
    assert min(row.score for row in rows) > 0.9


def test_recovers_proportions_and_penalty_prunes_minor_languages(spark, model):
    rng = random.Random(3)
    mixed_text = f"{generate_text(rng, 100, 'east')} {generate_text(rng, 296, 'south')} {generate_text(rng, 4, 'north')}"
    docs_df = documents(spark, [mixed_text, mixed_text])
    first, duplicate = identify_languages(docs_df, model, penalty=1.0).collect()
    expected = {"south": 0.74, "east": 0.25, "north": 0.01}
    assert dict(first.languages) == pytest.approx(expected, abs=0.005)
    assert first[1:] == duplicate[1:] and first.score == pytest.approx(0.74, abs=0.005)
    high_penalty_row = identify_languages(docs_df, model, penalty=50.0).first()
    assert [component.lang for component in high_penalty_row.languages] == [
        "south",
        "east",
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = collect_sorted_by_id(
        identify_languages(
            documents(spark, [*EDGE_CASE_TEXTS, "ξένη γλώσσα " * 9]), model
        )
    )
    for row in rows:
        assert (row.lang_pred in SYLLABLES) == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= 1 and row.lang_pred in (*SYLLABLES, "und")
    assert (rows[-1].known_share, rows[-1].score) == (0, 0)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, ["x"], lang=["north"]).limit(0)
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    rows = collect_sorted_by_id(
        identify_languages(documents(spark, ["word", "1"]), model)
    )
    assert [(row.lang_pred, row.known_share) for row in rows] == [
        ("und", None),
        ("und", 0),
    ]


def test_proportions_match_reference_expectation_maximization(spark, model):
    rng = random.Random(4)
    gains = [lang_gains.by_bucket() for lang_gains in model.gains]
    words = " ".join(
        generate_text(rng, 7, rng.choice(model.languages)) for _ in range(40)
    ).split()

    def compute_likelihoods(span):
        padded_words = pyarrow.array([f" {word} " for word in span])
        buckets = [
            bucket
            for order in (2, 3, 4)
            for bucket in hash_byte_ngrams(padded_words, order, 18)[0]
        ]
        log_scores = [
            sum(float(lang_gains[bucket]) for bucket in buckets) / 3
            for lang_gains in gains
        ]
        return [exp(log_score - max(log_scores)) for log_score in log_scores]

    likelihoods, weights = [
        compute_likelihoods(words[i : i + 4]) for i in range(0, len(words), 4)
    ], [1 / 3] * 3
    for _ in range(200):
        joint_probs = [
            [weight * value for weight, value in zip(weights, span)]
            for span in likelihoods
        ]
        weights = [
            sum(probs[k] / sum(probs) for probs in joint_probs) / len(likelihoods)
            for k in range(3)
        ]
    result = identify_languages(
        documents(spark, [" ".join(words)]), model, penalty=60.0
    ).first()
    assert dict(result.languages) == pytest.approx(
        dict(zip(model.languages, weights)), abs=0.003
    )


def test_noisy_labels_do_not_affect_other_languages_and_size_limit_is_enforced(spark):
    texts = [generate_text(random.Random(5), 500)]
    noisy_labels = [f"stray {n}" for n in range(1000)]
    noisy_df = documents(spark, texts + noisy_labels, lang=["north", *noisy_labels])
    clean_model = train_language_model(noisy_df.filter("lang = 'north'"))
    noisy_model = train_language_model(noisy_df)
    assert np.array_equal(
        clean_model.gains[0].by_bucket(), noisy_model.gains[0].by_bucket()
    )
    assert (
        identify_languages(documents(spark, texts), noisy_model).first().lang_pred
        == "north"
    )
    with pytest.raises(ValueError, match="1001 labels"):
        train_language_model(noisy_df, model_bytes=100_000)
