"""Exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

The matrix has one row per distinct text and one column per shingle, so multiplying it by its
transpose gives the pairwise overlaps. Sets of sizes ``x`` and ``y`` match when their overlap is at
least ``(x + y) * percent / (100 + percent)``, and this bound is used to prune the product:

1. Drop a row if a single column block already contains too many shingles unique to that row.
2. Sort the remaining rows by minimum shingle hash, which co-locates similar rows, and split them
   into blocks of equal weight. Multiply every block by itself.
3. Apply a prefix filter: a row probes another block only if they share a column early enough, in
   rare-to-common order, for the overlap to reach the bound.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from crewledger.llm.batches import with_arrow_columns, text_or_empty
from crewledger.llm.bloom import BloomFilter
from crewledger.llm.components import connected_components, local_components
from crewledger.llm.incidence import IncidenceMatrix
from crewledger.llm.key_filter import KeyFilter
from crewledger.llm.words import sorted_distinct
from crewledger.operators.buckets import bloom_semi_join
from crewledger.operators.frames import alias_columns, total, union_all
from crewledger.operators.ranks import running_sum
from crewledger.operators.skew import lookup
from crewledger.sources.scratch import materialize, materialize_with_cleanup

# Width of the first column block, as a multiple of the fraction of shingles a match may not share.
_PREFILTER_MARGIN = 1.5
# Small inputs use smaller blocks, down to this fraction of the full size, to keep all tasks busy.
_MIN_BLOCK_FRACTION = 1 / 16
_OVERLAPS_SCHEMA = "a long, b long, n_shared long, n_either long"


@dataclass(frozen=True)
class JoinSettings:
    """Sets of ``shingle_words``-word shingles match at a Jaccard similarity of ``percent`` or more.

    Blocks are capped at roughly ``block_rows`` rows and ``block_shingles`` nonzero entries. These
    limits bound task memory and do not affect the results.
    """

    shingle_words: int = 5
    percent: int = 80
    block_rows: int = 512
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingles need a word, and percent must be from 1 to 100")


class JaccardJoinResult(NamedTuple):
    """``members`` maps each row to its text's node id, and ``pairs`` lists matching node ids."""

    members: DataFrame
    pairs: DataFrame


def jaccard_components(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (minimum connected id).

    Texts are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    hash. Null texts and texts without words match nothing, not even their exact duplicates. Texts
    are never truncated or split across rows. The threshold is inclusive. Duplicate ids and rows are
    allowed, and null ids are ignored when taking the minimum. Other columns are neither read nor
    returned, and an empty input gives an empty result.

    Edges that cannot change a component are skipped. In the first pass, only each column's hub row
    probes other blocks. In the second, only rows outside the column's largest component do. The
    cost of a large near-duplicate cluster is therefore linear in its size.
    """
    text_stats = _compute_text_stats(docs, settings, doc_id, text)

    def compute_component_ids() -> DataFrame:
        matrix = _BlockMatrix(
            text_stats, docs.select(text_or_empty(text).alias("text")), settings
        )
        edges = matrix.spanning_links(matrix.visits_of_hubs(), with_diagonal=True)
        remaining_probes = matrix.visits_of_strays(connected_components(edges))
        components = connected_components(
            edges.union(matrix.spanning_links(remaining_probes, False))
        )
        clustered = matrix.distinct.join(components, "node", "left")
        clustered = clustered.filter("copies > 1 OR component IS NOT NULL")
        component = coalesce("component", "node").alias("component")
        clustered = materialize(
            clustered.select("digest", "id", component), "grouped-texts"
        )
        min_ids = clustered.groupBy("component").agg(F.min("id").alias("component_id"))
        return lookup(clustered, min_ids, "component").select("digest", "component_id")

    rows = lookup(
        text_stats,
        materialize_with_cleanup(compute_component_ids, "linked-groups"),
        "digest",
    )
    component_id = coalesce("component_id", "id").alias("component_id")
    return rows.select(col("id").alias(doc_id), "n_shingles", component_id)


def jaccard_join(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> JaccardJoinResult:
    """Find all matching pairs of distinct texts, using the same rules as ``jaccard_components``.

    ``members`` has ``doc_id``, ``n_shingles`` and ``node``. Exact duplicates share a node, and it
    is null for texts without words. ``pairs`` has nodes ``a`` < ``b``, ``n_shared`` and
    ``n_either``. The number of pairs is quadratic in the size of a near-duplicate cluster, so
    prefer ``jaccard_components`` on raw corpora.
    """
    text_stats = _compute_text_stats(docs, settings, doc_id, text)
    matrix = _BlockMatrix(
        text_stats, docs.select(text_or_empty(text).alias("text")), settings
    )
    members = lookup(
        text_stats.drop("node"), matrix.distinct.select("digest", "node"), "digest"
    )
    return JaccardJoinResult(
        members.select(col("id").alias(doc_id), "n_shingles", "node"), matrix.pairs()
    )


def _digest() -> Column:
    return unhex(sha2("text", 256))


def _compute_text_stats(
    docs: DataFrame, settings: JoinSettings, doc_id: str, text: str
) -> DataFrame:
    """Compute each row's digest, shingle count, minimum shingle and ``may_link`` prefilter flag."""
    hash_cutoff = (
        round(_PREFILTER_MARGIN * (100 - settings.percent) / 100 * 2**64) - 2**63
    )

    def extract_first_block(texts: pa.Array) -> list:
        matrix = IncidenceMatrix.of(texts, settings.shingle_words)
        min_shingles = np.append(matrix.columns, 0)[matrix.offsets[:-1]]
        return [
            matrix.sizes,
            min_shingles,
            matrix.as_lists(np.flatnonzero(matrix.columns < hash_cutoff)),
        ]

    def apply_prefilter() -> DataFrame:
        rows = docs.select(*alias_columns(id=col(doc_id), text=text_or_empty(text)))
        rows = rows.withColumns({"digest": _digest(), "owner": xxhash64("text")})
        schema = "n_shingles long, least long, columns array<long>"
        rows = with_arrow_columns(
            rows, [col("text")], extract_first_block, schema
        ).drop("text")
        rows = materialize(
            rows.withColumn("node", monotonically_increasing_id()), "first-block"
        )
        by_column = rows.select("owner", explode("columns").alias("column")).groupBy(
            "column"
        )
        owners = by_column.agg(
            *alias_columns(owner=F.min("owner"), last=F.max("owner"))
        )
        unique_counts = materialize(
            owners.filter("owner = last").groupBy("owner").count(), "lone-shingles"
        )
        size = col("n_shingles")
        may_link = 100 * (size - zeroifnull("count")) >= settings.percent * size
        rows = lookup(rows.drop("columns"), unique_counts, "owner").withColumn(
            "may_link", may_link
        )
        return rows.drop("owner", "count")

    return materialize_with_cleanup(apply_prefilter, "screened-texts")


class _BlockMatrix:
    """The rows that pass the prefilter, partitioned into blocks. A ``node`` is a distinct text."""

    def __init__(self, texts: DataFrame, docs: DataFrame, settings: JoinSettings):
        self.settings = settings
        self.tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        min_weight = -(-settings.block_shingles // settings.block_rows)
        self.weight = greatest("n_shingles", lit(min_weight)).alias("weight")

        min_aggs = [F.min(name).alias(name) for name in texts.drop("digest").columns]
        by_digest = texts.filter("n_shingles > 0").groupBy("digest")
        self.distinct = materialize(
            by_digest.agg(count("*").alias("copies"), *min_aggs), "nodes"
        )
        nodes = self.distinct.filter("may_link")
        nodes = nodes.select("digest", "node", "n_shingles", "least", self.weight)
        blocks_per_task = (
            nodes.agg(total("weight")).first()[0] / self.tasks / settings.block_shingles
        )
        self.capacity = settings.block_shingles * min(
            max(blocks_per_task, _MIN_BLOCK_FRACTION), 1.0
        )

        ordered = running_sum(nodes, [], ["least", "n_shingles", "node"], "weight")
        nodes = ordered.withColumn("block", floor(col("before") / self.capacity))
        nodes = materialize(
            nodes.select("digest", "node", "n_shingles", "block"), "blocks"
        )
        hashed_docs = docs.withColumn("digest", _digest())
        candidate_docs = BloomFilter(nodes, "digest").possible(hashed_docs, "digest")
        rows = candidate_docs.dropDuplicates(["digest"]).join(nodes, "digest")
        self.rows = materialize(rows.drop("digest"), "matrix-rows")
        self.openings = materialize(self._openings(), "openings")

    def _openings(self) -> DataFrame:
        """Return the prefix entries, where a row's overlap with a cross-block match can start.

        In rare-to-common order, two rows overlap only from their rarest shared column onward. The
        number of columns remaining from there bounds the overlap, which in turn gives ``reach``,
        the maximum size of a matching row.
        """
        shingle_words = self.settings.shingle_words
        percent = self.settings.percent

        def get_distinct_columns(block: pa.Table) -> pa.Table:
            matrix = IncidenceMatrix.of(block["text"].combine_chunks(), shingle_words)
            return pa.table({"column": sorted_distinct(matrix.columns)})

        def find_shared_columns(texts: pa.Array) -> list:
            matrix = IncidenceMatrix.of(texts, shingle_words)
            indices = broadcast_filter.value.find(matrix.columns.view(np.uint64))
            counts = np.diff(indices.searchsorted(matrix.offsets))
            return [
                matrix.as_lists(
                    indices[np.repeat(100 * counts >= percent * matrix.sizes, counts)]
                )
            ]

        block_columns = self._dealt(self.rows, "block").applyInArrow(
            get_distinct_columns, "column long"
        )
        cross_block_columns = materialize(
            block_columns.groupBy("column").count().filter("count > 1"), "columns"
        )
        key_filter = KeyFilter.of(
            cross_block_columns.select(col("column").alias("key"))
        )
        broadcast_filter = cross_block_columns.sparkSession.sparkContext.broadcast(
            key_filter
        )
        shared = with_arrow_columns(
            self.rows, [col("text")], find_shared_columns, "columns array<long>"
        )
        shared = shared.select(
            "node", "block", "n_shingles", explode("columns").alias("column")
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "column")
        # Both join sides come directly from a shuffle, so AQE can split the skewed partitions.
        ranked = shared.join(cross_block_columns, "column").withColumn(
            "left", row_number().over(frequency_window)
        )
        reach = expr(f"{100 + percent}L * left div {percent} - n_shingles AS reach")
        prefixes = ranked.filter(f"100L * left >= {percent} * n_shingles")
        return prefixes.select("column", "node", "block", "n_shingles", reach)

    def pairs(self) -> DataFrame:
        """Return all matching pairs with their intersection and union sizes."""
        probes = _visits(self.openings.withColumn("travels", lit(True)))
        return self._multiplied(probes, True, _compute_overlaps, _OVERLAPS_SCHEMA)

    def spanning_links(self, probes: DataFrame, with_diagonal: bool) -> DataFrame:
        """Return spanning edges ``a``-``b`` for each tile's matches, at most one per tile row."""
        return self._multiplied(
            probes, with_diagonal, _compute_spanning_edges, "a long, b long"
        )

    def visits_of_hubs(self) -> DataFrame:
        """Return the probes for each column's hub, the row maximizing ``reach - n_shingles``."""
        hub = F.max(struct(expr("reach - n_shingles"), "node"))["node"].alias("hub")
        prefixes = lookup(
            self.openings, self.openings.groupBy("column").agg(hub), "column"
        )
        return _visits(prefixes.withColumn("travels", expr("node = hub")))

    def visits_of_strays(self, components: DataFrame) -> DataFrame:
        """Return the probes for rows outside each column's largest component."""
        labeled = self.openings.join(components, "node", "left")
        labeled = labeled.withColumn("component", coalesce("component", "node"))
        labeled = materialize(labeled, "linked-openings")
        component_sizes = (
            labeled.groupBy("column", "component").count().groupBy("column")
        )
        largest = F.max(struct("count", "component"))["component"].alias("largest")
        multi_component_columns = component_sizes.agg(
            largest, count("*").alias("parts")
        ).filter("parts > 1")
        prefixes = lookup(labeled, multi_component_columns, "column").dropna(
            subset="largest"
        )
        return _visits(prefixes.withColumn("travels", expr("component != largest")))

    def _multiplied(
        self,
        probes: DataFrame,
        with_diagonal: bool,
        multiply: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``multiply`` to each tile: a block plus a bounded shard of the rows probing it."""
        settings = self.settings
        rows = self.rows.select("node", "block", "text")
        num_shards = ceil(F.sum(self.weight) / self.capacity).alias("parties")
        shard_counts = materialize(probes.groupBy("block").agg(num_shards), "loads")
        probe_rows = lookup(probes, shard_counts, "block").select(
            "node", "block", *alias_columns(party=pmod(xxhash64("node"), "parties"))
        )
        probe_rows = probe_rows.join(
            bloom_semi_join(rows.drop("block"), probes, "node"), "node"
        )
        block_rows = lookup(rows, shard_counts, "block").fillna(
            int(with_diagonal), ["parties"]
        )
        shard_ids = explode(sequence(lit(0), col("parties") - 1))
        block_rows = (
            block_rows.filter("parties > 0")
            .withColumn("party", shard_ids)
            .drop("parties")
        )
        tile_rows = union_all(
            [block_rows, probe_rows.withColumn("is_visitor", lit(True))]
        ).fillna(False)

        def multiply_tile(tile: pa.Table) -> pa.Table:
            return multiply(
                tile, with_diagonal and tile["party"][0].as_py() == 0, settings
            )

        tiles = self._dealt(tile_rows, "block", "party")
        return materialize(tiles.applyInArrow(multiply_tile, schema), "links")

    def _dealt(self, rows: DataFrame, *key_columns: str) -> GroupedData:
        """Assign equal-weight groups to tasks round-robin, as hash partitioning would be uneven."""
        task = (sum(map(col, key_columns)) % self.tasks).cast("int")
        partitioned = rows.withColumn("task", task).repartitionById(self.tasks, "task")
        return partitioned.groupBy("task", *key_columns)


def _visits(openings: DataFrame) -> DataFrame:
    """Return the blocks that each row flagged with ``travels`` must probe.

    If both rows of a pair are flagged, the one in the later block probes the earlier block.
    """
    bound_aggs = alias_columns(
        smallest=F.min("n_shingles"), longest_reach=F.max("reach")
    )
    in_bounds = expr("smallest <= reach AND n_shingles <= longest_reach")
    openings = materialize(openings, "marked-openings")
    column_bounds = openings.groupBy("column").agg(*bound_aggs)
    candidates = (
        lookup(openings, column_bounds, "column")
        .filter(in_bounds)
        .select(*openings.columns)
    )
    target_blocks = candidates.groupBy("column", col("block").alias("host"))
    target_blocks = target_blocks.agg(
        *bound_aggs, bool_and("travels").alias("all_travel")
    )
    candidate_probes = (
        candidates.filter("travels").join(target_blocks, "column").filter(in_bounds)
    )
    probes = candidate_probes.filter("host < block OR host > block AND NOT all_travel")
    return materialize(
        probes.selectExpr("node", "n_shingles", "host AS block").distinct(), "visits"
    )


def _compute_overlaps(
    tile: pa.Table, with_diagonal: bool, settings: JoinSettings
) -> pa.Table:
    is_probe = tile["is_visitor"].to_numpy()
    sides = tile.filter(is_probe | with_diagonal), tile.filter(~is_probe)
    build_matrix = partial(IncidenceMatrix.of, shingle_words=settings.shingle_words)
    left, right = (build_matrix(side["text"].combine_chunks()) for side in sides)
    overlaps = left.overlaps(right)
    union_sizes = left.sizes[:, None] + right.sizes - overlaps
    a, b = np.broadcast_arrays(
        sides[0]["node"].to_numpy()[:, None], sides[1]["node"].to_numpy()
    )
    is_candidate = sides[0]["is_visitor"].to_numpy()[:, None] | (a < b)
    is_match = is_candidate & (100 * overlaps >= settings.percent * union_sizes)
    endpoints = np.sort([a[is_match], b[is_match]], axis=0)
    return pa.table(
        [*endpoints, overlaps[is_match], union_sizes[is_match]],
        ["a", "b", "n_shared", "n_either"],
    )


def _compute_spanning_edges(
    tile: pa.Table, with_diagonal: bool, settings: JoinSettings
) -> pa.Table:
    edges = _compute_overlaps(tile, with_diagonal, settings)
    nodes, roots = local_components(
        np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()])
    )
    return pa.table({"a": nodes, "b": roots}).filter(nodes != roots)
