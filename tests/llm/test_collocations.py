"""Test collocation mining against a brute-force reference that counts and scores every phrase."""

import random
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from crewledger.llm import phrase_counts
from crewledger.llm.collocations import split_score, mine_collocations
from crewledger.llm.key_filter import KeyFilter
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def reference_collocations(texts, langs, top=2000, least_count=100, most_words=5):
    counts_by_lang = defaultdict(Counter)
    for text, lang in zip(texts, langs):
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^\x20\x09]+", segment))
            counts_by_lang["und" if lang is None else lang].update(
                list_ngrams(words, most_words)
            )
    rows = []
    for lang, counts in counts_by_lang.items():
        n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase in counts
            if len(phrase) > 1 and counts[phrase] >= least_count
        }
        subsumed = {
            ngram
            for c in candidates
            for ngram in list_ngrams(c, len(c) - 1)
            if counts[c] >= counts[ngram]
        }
        scored = []
        for ngram in candidates - subsumed:
            splits = [
                (k, counts[ngram[:k]], counts[ngram[k:]]) for k in range(1, len(ngram))
            ]
            score, _, left, right = min(
                (1000 * counts[ngram] * n_words // (x * y), k, x, y)
                for k, x, y in splits
            )
            scored.append((-score, -counts[ngram], b" ".join(ngram), left, right))
        for rank, (score, neg_count, phrase, left, right) in enumerate(
            sorted(scored)[:top], 1
        ):
            rows.append(
                (lang, rank, phrase.decode(), -neg_count, left, right, n_words, -score)
            )
    return sorted(rows)


def list_ngrams(words, max_size):
    sizes = range(1, max_size + 1)
    return [words[i : i + size] for size in sizes for i in range(len(words) - size + 1)]


def run_collocation_mining(spark, texts, langs, **limits):
    docs_df = documents(spark, texts, lang=langs, phrase=texts, f=langs)
    return sorted(map(tuple, mine_collocations(docs_df, **limits).collect()))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    phrases = [
        "New York",
        "ha ha ha ha ha ha",
        "é😀 ￮",
        "as a matter of plain fact",
        "of\ta",
    ]
    fragments = [
        "a",
        "of",
        "the",
        ",",
        ".",
        "\r",
        *phrases,
        *(f"w{n}" for n in range(40)),
    ]
    weights = [1 / (2 + n) for n in range(len(fragments))]
    texts = [
        " ".join(rng.choices(fragments, weights, k=60)) for _ in range(150)
    ] + EDGE_CASE_TEXTS * 12
    return texts, rng.choices(["en", "en", "en", "de", "", None, "und"], k=len(texts))


@pytest.mark.parametrize(
    "limits", [dict(top=900, least_count=3), dict(top=7, most_words=3)]
)
def test_collocations_match_brute_force(spark, as_if_large, corpus, limits):
    limits = {"least_count": 4, **limits}
    assert run_collocation_mining(spark, *corpus, **limits) == reference_collocations(
        *corpus, **limits
    )


def test_saturated_key_filters_do_not_affect_results(spark, corpus):
    with patch("crewledger.llm.key_filter.MOST_WORDS", 1):
        assert run_collocation_mining(
            spark, *corpus, least_count=8
        ) == reference_collocations(*corpus, least_count=8)


def test_frequent_words_are_expanded_only_if_score_bound_reaches_top_k(spark):
    def get_top_phrase_and_pass_count(text):
        with patch.object(
            phrase_counts, "pieces_with", wraps=phrase_counts.pieces_with
        ) as spy:
            (top_row,) = run_collocation_mining(
                spark, [text], ["en"], top=1, least_count=2
            )
        return top_row[2], spy.call_count

    assert get_top_phrase_and_pass_count("rare pair. " * 2 + "common one. " * 200) == (
        "rare pair",
        1,
    )
    # The score bound of "common" equals the score of "rare pair"; its higher count breaks the tie.
    assert get_top_phrase_and_pass_count(
        "rare pair. " * 2 + "pair. " * 198 + "common one. " * 200
    ) == (
        "common one",
        2,
    )


def test_handles_long_text_and_empty_input(spark):
    texts = ["tick tock " * 600_000 + "x" * 100_000]
    assert run_collocation_mining(spark, texts, ["en"]) == reference_collocations(
        texts, ["en"]
    )
    assert (
        mine_collocations(documents(spark, []).withColumn("lang", lit(None))).collect()
        == []
    )


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**13 - 1
    n_words = 3 * 10**14 + 1
    left = 10**13
    right = 10**13 + 7
    score = (
        spark.range(1)
        .select(split_score(*map(lit, (count, n_words, left, right))))
        .first()[0]
    )
    assert score == 1000 * count * n_words // (left * right) == 29_999


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).select("id", xxhash64("id").alias("key"))
    hashes = keys_df.toArrow().sort_by("id")["key"].to_numpy().view(np.uint64)
    matches = KeyFilter.of(keys_df.filter("id < 5000")).find(hashes)
    assert matches[:5000].tolist() == list(range(5000)) and len(matches) < 5100
    assert not KeyFilter.of(keys_df.filter("id < 0"))
