"""Tests that compare the hierarchy operators with a naive Python traversal."""

import random
from collections import defaultdict

import pytest

from crewledger.datatypes import BIGINT, build_schema
from crewledger.operators import hierarchy
from crewledger.operators.hierarchy import aggregate_descendants, trace_to_root
from crewledger.session import run_concurrently
from crewledger.sources.literals import create_literal_df
from tests.helpers import assert_same_rows


def chain(start, length, last_parent):
    return {n: n + 1 for n in range(start, start + length - 1)} | {
        start + length - 1: last_parent
    }


def generate_random_parents(seed, size):
    rng = random.Random(seed)
    return {n: rng.choice([None, -1, *range(size)]) for n in range(size)}


HIERARCHY_CASES = {
    "nobody manages": {0: None, 1: 99},
    "self-manager alone": {0: 0},
    "loops of every small length": {
        node: parent
        for n in range(1, 10)
        for node, parent in chain(100 * n, n, 100 * n).items()
    },
    "long loop and shallow trees": chain(0, 70, 0)
    | {100: 3, 101: 100, 102: 60, 103: None},
    "short loop and a long tail": chain(0, 3, 0) | chain(10, 64, 1) | chain(100, 5, 2),
    "long chains, one broken": chain(0, 33, None) | chain(100, 31, 999),
    "random": generate_random_parents(1, 300),
}


def get_reporting_chain(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def run_on_all_hierarchies(spark, operator):
    def run_case(shape):
        rows = [
            (node, parent, 1, node % 3)
            for node, parent in HIERARCHY_CASES[shape].items()
        ]
        schema = build_schema(node=BIGINT, parent=BIGINT, one=BIGINT, amount=BIGINT)
        return operator(create_literal_df(spark, rows, schema)).collect()

    return run_concurrently(spark, run_case, HIERARCHY_CASES)


@pytest.fixture(scope="module")
def traced(spark):
    return run_on_all_hierarchies(spark, trace_to_root)


@pytest.fixture(scope="module")
def totalled(spark):
    return run_on_all_hierarchies(
        spark, lambda nodes: aggregate_descendants(nodes, ["one", "amount"])
    )


@pytest.mark.parametrize(
    ("shape", "parents"), HIERARCHY_CASES.items(), ids=HIERARCHY_CASES
)
def test_trace_to_root(traced, shape, parents):
    expected = []
    for node in parents:
        path = get_reporting_chain(parents, node)
        last_parent = parents[path[-1]]
        if last_parent in parents:
            expected.append(
                (node, "in_loop" if last_parent == node else "below_loop", None, None)
            )
        else:
            expected.append(
                (
                    node,
                    "top" if last_parent is None else "broken",
                    path[-1],
                    len(path) - 1,
                )
            )
    assert_same_rows(traced[shape], expected)


@pytest.mark.parametrize(
    ("shape", "parents"), HIERARCHY_CASES.items(), ids=HIERARCHY_CASES
)
def test_aggregate_descendants(totalled, shape, parents):
    descendant_depths = defaultdict(dict)
    for node in parents:
        for depth, ancestor in enumerate(
            get_reporting_chain(parents, node)[1:], start=1
        ):
            descendant_depths[ancestor][node] = depth
    expected = [
        (
            node,
            len(descendants),
            sum(n % 3 for n in descendants),
            max(descendants.values()),
        )
        for node, descendants in descendant_depths.items()
    ]
    assert_same_rows(totalled[shape], expected)


def test_deep_hierarchy_needs_few_materializations(spark, monkeypatch):
    calls = []
    materialize = hierarchy.materialize
    monkeypatch.setattr(
        hierarchy, "materialize", lambda *a: calls.append(a) or materialize(*a)
    )
    nodes = spark.range(5000).selectExpr("id AS node", "id - 1 AS parent", "1L AS one")
    assert tuple(aggregate_descendants(nodes, ["one"]).filter("node = 0").first()) == (
        0,
        4999,
        4999,
    )
    assert len(calls) < 20
