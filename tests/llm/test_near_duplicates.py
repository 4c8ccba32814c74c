"""Test near-duplicate grouping against a brute-force pairwise comparison of shingle sets."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from crewledger.llm import hyperminhash, near_duplicates
from crewledger.llm.components import connected_components
from crewledger.llm.hyperminhash import (
    SimilarityConfig,
    estimate_jaccard,
    compute_sketches,
)
from crewledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    words_of,
)


def reference_duplicate_groups(texts, similarity):
    shingle_size = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    component_ids = list(range(len(texts)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            component_ids[i] != component_ids[j]
            and a
            and len(a & b) >= threshold * len(a | b)
        ):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                low if component == high else component for component in component_ids
            ]
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(texts))
    ]


@pytest.fixture(scope="module")
def texts():
    """Near-duplicates around the threshold, a chain of edits, templated texts and edge cases."""
    rng = random.Random(4)

    def replace_words(text, num_edits):
        words = text.split()
        for index in rng.sample(range(len(words)), num_edits):
            words[index] = generate_text(rng, 1, "south")
        return " ".join(words)

    base_text = generate_text(rng, 150)
    template = generate_text(rng, 100)
    chain = [generate_text(rng, 120)]
    for _ in range(40):
        chain.append(replace_words(chain[-1], 2))
    templated_texts = [
        f"{template} {generate_text(rng, rng.randint(3, 40))}" for _ in range(80)
    ]
    corpus = (
        [replace_words(base_text, rng.randint(0, 7)) for _ in range(150)]
        + chain
        + templated_texts
    )
    corpus += [replace_words(text, rng.randint(1, 4)) for text in templated_texts[:40]]
    corpus += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords ",
        "a b " * 30,
        "b a " * 40,
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("similarity", "tile_shingles"),
    [(SimilarityConfig(), 1 << 21), (SimilarityConfig(3, 0.85), 4000)],
    ids=["roomy tiles", "crowded buckets"],
)
def test_groups_match_all_pairs_reference(
    spark, as_if_large, texts, similarity, tile_shingles
):
    groups_df = find_near_duplicates(
        documents(spark, texts), similarity, tile_shingles=tile_shingles
    )
    assert collect_sorted_by_id(groups_df) == reference_duplicate_groups(
        texts, similarity
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(22)]
    long_text = generate_text(random.Random(1), 60_000)
    texts = [
        " ".join(words),
        " ".join(words[:19]),
        " ".join(words[4:]),
        long_text,
        long_text[:-50_000],
    ]
    docs = documents(spark, [*texts, long_text[:100_000]])
    rows = collect_sorted_by_id(find_near_duplicates(docs, SimilarityConfig(3, 0.85)))
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 3, 5]


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    text_a, text_b, text_c = (
        generate_text(random.Random(seed), 100) for seed in range(3)
    )
    rows = [
        (7, text_a),
        (7, text_a),
        (7, text_a + " more"),
        (9, text_a),
        (None, text_a),
        (7, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (1, None), (1, None), (2, "")]
    ids, texts = zip(*rows)
    docs = documents(spark, texts, doc_id=ids, component_id=["own"] * len(rows))
    deduplicated = [
        row for row in drop_near_duplicates(docs).collect() if row.component_id == "own"
    ]
    assert sort_rows(
        (row.doc_id, row.text and row.text.removesuffix(" more"))
        for row in deduplicated
    ) == (
        sort_rows(
            [(7, text_a), (7, text_b), (None, text_c), (1, None), (1, None), (2, "")]
        )
    )


def test_skewed_group_is_split_across_tiles(spark, monkeypatch):
    rng = random.Random(5)
    base_text = generate_text(rng, 60)
    texts = [f"{base_text} w{n}" for n in range(600)] + [
        generate_text(rng, 20) for _ in range(1200)
    ]
    tile_count = spark.sparkContext.accumulator(0)
    link_tile = hyperminhash.link_tile

    def spy_link_tile(*args):
        tile_count.add(1)
        return link_tile(*args)

    monkeypatch.setattr(near_duplicates, "link_tile", spy_link_tile)
    rows = collect_sorted_by_id(find_near_duplicates(documents(spark, texts)))
    assert [row.component_id for row in rows] == [0] * 600 + list(range(600, 1800))
    assert tile_count.value >= 8


def test_near_threshold_tile_visits_are_deduplicated_across_bands(spark, monkeypatch):
    rng = random.Random(6)
    similarity = SimilarityConfig(1, 0.85)
    texts = [" ".join(f"w{n}" for n in rng.sample(range(200), 176)) for _ in range(300)]
    visits = []
    find_visits = near_duplicates._NearDuplicateSearch._visits

    def spy_visits(*args):
        visits.extend((visits_df := find_visits(*args)).collect())
        return visits_df

    monkeypatch.setattr(near_duplicates._NearDuplicateSearch, "_visits", spy_visits)
    groups_df = find_near_duplicates(
        documents(spark, texts), similarity, tile_shingles=8000
    )
    assert collect_sorted_by_id(groups_df) == reference_duplicate_groups(
        texts, similarity
    )
    assert 0 < len(visits) < 0.6 * len(texts) * len({visit.host for visit in visits})


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [20, 300, 20_000])
@pytest.mark.parametrize("jaccard", [0.0, 0.5, 0.9])
def test_jaccard_estimates_are_unbiased_across_set_sizes(size, jaccard):
    unions = np.random.default_rng(size).integers(0, 2**64, (100, size), np.uint64)
    num_exclusive = round(size * (1 - jaccard) / 2)
    a = compute_sketches(list(unions[:, num_exclusive:]))
    b = compute_sketches(list(unions[:, :-num_exclusive]))
    errors = (
        estimate_jaccard(a, size - num_exclusive, b, size - num_exclusive) - jaccard
    )
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.04


def test_connected_components_handles_graph_too_large_for_one_task(spark, as_if_large):
    path = [(n, n + 1) for n in range(150)]
    star = [(1000, n) for n in range(1001, 1200)]
    edges = spark.createDataFrame(
        [*path, *star, (5000, 5001), (7, 7)], "a long, b long"
    )
    groups = connected_components(edges, task_edges=60).groupBy("component")
    assert collect_sorted(
        groups.agg({"node": "min", "*": "count"}), "min(node)", "count(1)"
    ) == [
        (0, 151),
        (1000, 200),
        (5000, 2),
    ]
