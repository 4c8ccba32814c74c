"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest.mock import patch

import pyarrow
import pytest

from crewledger.llm import jaccard_join as module
from crewledger.llm.incidence import IncidenceMatrix
from crewledger.llm.jaccard_join import JoinSettings, jaccard_components, jaccard_join
from tests.helpers import sort_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    words_of,
)

SMALL_BLOCK_SETTINGS = JoinSettings(4, 85, block_rows=6, block_shingles=600)


def shingles(text, size):
    words = words_of(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def reference_similar_pairs(texts, settings):
    shingle_sets = [shingles(text, settings.shingle_words) for text in texts]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= settings.percent * (
            len(left) + len(right) - overlap
        ):
            yield a, b, overlap, len(left) + len(right) - overlap


def reference_components(texts, settings):
    labels = list(range(len(texts)))
    for a, b, *_ in reference_similar_pairs(texts, settings):
        endpoint_labels = labels[a], labels[b]
        labels = [
            min(endpoint_labels) if label in endpoint_labels else label
            for label in labels
        ]
    return [
        (i, len(shingles(text, settings.shingle_words)), labels[i])
        for i, text in enumerate(texts)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"new{rng.randrange(10**6)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        "two words two",
        "a a a a",
        "a a a a a a",
    ]
    for _ in range(12):
        original = generate_text(rng, rng.randint(8, 150))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 4))
            for _ in range(rng.randint(1, 25))
        ]
    words = generate_text(rng, 260).split()
    template = generate_text(rng, 80)
    texts += [" ".join(words[i : i + rng.randint(95, 105)]) for i in range(0, 160, 4)]
    texts += [f"{template} {generate_text(rng, rng.randint(3, 18))}" for _ in range(40)]
    rng.shuffle(texts)
    return texts


def test_incidence_matrix_product_counts_shared_shingles(texts):
    texts = [text or "" for text in texts]
    left, right = (
        IncidenceMatrix.of(pyarrow.array(block), 2) for block in (texts, texts[:150])
    )
    shingle_sets = [shingles(text, 2) for text in texts]
    with patch.multiple(
        "crewledger.llm.incidence", _DENSE_COLUMNS=50, _SPARSE_TERMS=999
    ):
        assert left.overlaps(right).tolist() == [
            [len(a & b) for b in shingle_sets[:150]] for a in shingle_sets
        ]


@pytest.mark.parametrize(
    "settings", [SMALL_BLOCK_SETTINGS, JoinSettings(2, 93, block_rows=3)]
)
def test_components_match_brute_force(spark, as_if_large, texts, settings):
    actual = collect_sorted_by_id(
        jaccard_components(documents(spark, texts, node=texts, id=texts), settings)
    )
    assert actual == reference_components(texts, settings)


def test_join_returns_each_similar_pair_of_distinct_texts_once(spark, texts):
    members_df, pairs_df = jaccard_join(documents(spark, texts), SMALL_BLOCK_SETTINGS)
    nodes = [row.node for row in collect_sorted_by_id(members_df)]
    edges = [
        pair
        for pair in reference_similar_pairs(texts, SMALL_BLOCK_SETTINGS)
        if texts[pair[0]] != texts[pair[1]]
    ]
    expected = {(*sorted([nodes[a], nodes[b]]), *sizes) for a, b, *sizes in edges}
    assert (
        sorted(map(tuple, pairs_df.collect())) == sorted(expected)
        and len(expected) > 200
    )
    assert [node is None for node in nodes] == [not words_of(text) for text in texts]


def test_handles_threshold_boundary_long_texts_and_edge_case_ids(spark):
    def make_range_text(start, end):
        return " ".join(map(str, range(start, end)))

    texts = [
        make_range_text(0, 103),
        make_range_text(0, 88),
        make_range_text(19, 106),
        None,
        None,
        "copy",
        "copy",
    ]
    texts += [make_range_text(200, 300_000), make_range_text(9_000, 310_000)]
    docs_df = documents(spark, texts, doc_id=[5, -3, 1, 7, 8, None, 9, 9, 2])
    assert sort_rows(
        jaccard_components(docs_df, SMALL_BLOCK_SETTINGS).collect()
    ) == sort_rows(
        [
            (5, 100, -3),
            (-3, 85, -3),
            (1, 84, 1),
            (7, 0, 7),
            (8, 0, 8),
            (None, 1, 9),
            (9, 1, 9),
        ]
        + [(9, 299_797, 2), (2, 300_997, 2)]
    )


def test_large_near_duplicate_cluster_needs_few_block_comparisons(spark):
    rng = random.Random(2)
    counts = []
    original_visits = module._visits

    def record_visit_count(df):
        counts.append((visits_df := original_visits(df)).count())
        return visits_df

    original = generate_text(rng, 200)
    docs_df = documents(
        spark, [f"{apply_random_edits(rng, original, 1)} {n}" for n in range(1500)]
    )
    with patch.object(module, "_visits", record_visit_count):
        rows = jaccard_components(docs_df, JoinSettings(4, 85, block_rows=16)).collect()
    # Comparing every row with every earlier block would take about 70,000 comparisons.
    assert {row.component_id for row in rows} == {0} and sum(counts) < 1500


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
