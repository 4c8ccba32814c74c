"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from crewledger.llm.batches import reduce_partitions
from crewledger.operators.skew import lookup
from crewledger.sources.scratch import materialize


def connected_components(edges: DataFrame, task_edges: int = 500_000) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with a representative of its ``component``.

    Each round contracts nodes into the neighbor with the lowest random priority, which removes a
    constant fraction of them regardless of graph topology. Once at most ``task_edges`` edges remain,
    they are solved in a single task.
    """
    levels = []
    edges = materialize(edges.select("a", "b"), "edges")
    while edges.count() > task_edges:
        levels.append(materialize(_select_parents(edges, seed=len(levels)), "parents"))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", levels[-1]), "b", levels[-1]
        ).filter("a != b")
        canonical_edges = contracted.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.distinct(), "edges")
    base_components = reduce_partitions(
        edges.coalesce(1), _solve, "node long, component long"
    )
    components = materialize(base_components, "components")
    for parents in reversed(levels):
        components = materialize(
            _relabel_nodes(parents, "component", components), "components"
        )
    return components


def local_components(endpoints: np.ndarray) -> list[np.ndarray]:
    """Return the nodes of an in-memory 2 x N edge array and the smallest node in each one's component."""
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return [nodes, nodes[roots]]


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    def with_priority(col_name: str) -> Column:
        return struct(
            xxhash64(lit(seed), col_name).alias("priority"), col(col_name).alias("id")
        )

    symmetric_edges = edges.union(edges.select("b", "a"))
    parent = least(F.min(with_priority("b")), with_priority("a"))["id"]
    return symmetric_edges.groupBy("a").agg(parent).toDF("node", "component")


def _relabel_nodes(df: DataFrame, col_name: str, components: DataFrame) -> DataFrame:
    joined = lookup(
        df, components.select("node", "component").toDF(col_name, "new_name"), col_name
    )
    return joined.withColumn(col_name, coalesce("new_name", col_name)).select(
        *df.columns
    )


def _solve(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
    yield local_components(
        np.hstack([np.empty((2, 0), np.int64), *map(np.array, batches)])
    )
