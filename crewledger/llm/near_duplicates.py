"""Cluster near-duplicate documents with HyperMinHash LSH, verifying matches on full shingle sets.

Exact duplicates are treated as one text. Texts that share an LSH band are candidates, but candidate
pairs are never materialized: texts are compared in size-bounded *tiles* that emit only spanning edges.

1. Each candidate is assigned one home tile, based on the lowest node it shares a band with. This
   resolves most buckets and shuffles each shingle set once.
2. A bucket that spans both multiple components and multiple tiles becomes its own tile.
3. A bucket too large for one tile is split by rare shingles (prefix filtering). Of the texts this
   cannot separate, only those outside the bucket's heaviest component are replicated to the other
   texts' home tiles: at most once per tile, however many bands they share, and only if their set
   sizes allow a match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bitwise_not,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from crewledger.llm import hyperminhash
from crewledger.llm.batches import with_arrow_columns, text_or_empty
from crewledger.llm.bloom import BloomFilter, bloom_left_join
from crewledger.llm.components import connected_components
from crewledger.llm.hyperminhash import (
    REGISTER_DTYPE,
    NUM_REGISTERS,
    SimilarityConfig,
    link_tile,
)
from crewledger.operators.frames import alias_columns, union_all
from crewledger.operators.skew import lookup
from crewledger.sources.scratch import materialize, materialize_with_cleanup

TILE_SHINGLES = 1 << 21
# Minimum overhead added to each text's shingle count, which bounds the number of texts per tile.
_MIN_TEXT_WEIGHT = 256
# A tile cannot be split across tasks, so limit each to a fraction of the average task load.
_TILES_PER_TASK = 4
# Smaller tiles would consist mostly of texts replicated from other tiles.
_MIN_TILE_TEXTS = 64
_DIGEST_COLUMN = "_text_digest"
_TILE_ASSIGNMENT_COLUMNS = ("tile", "node", "n_shingles", "component", "compared_in")
# Tolerance that keeps floating-point error from inflating a lower bound on overlap.
_EPSILON = 1e-6


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the minimum id in the connected component, and rows with that id are kept.
    Text is split on ASCII whitespace with A-Z lowercased. A null or blank text matches nothing, not
    even its exact duplicates. Rows are keyed by text, so ids need not be unique; null ids sort last.
    Texts are never truncated. Other columns are dropped.
    """
    sketches = _build_sketches(docs, similarity, doc_id, text)
    groups = _NearDuplicateSearch(sketches, similarity, tile_shingles).groups(
        docs, text
    )
    joined = lookup(
        sketches.select("id", _DIGEST_COLUMN, "n_shingles"), groups, _DIGEST_COLUMN
    )
    component_id = coalesce("component_id", "id")
    is_kept = component_id.eqNullSafe(col("id"))
    result_cols = alias_columns(component_id=component_id, kept=is_kept)
    return joined.select(col("id").alias(doc_id), "n_shingles", *result_cols)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep the row with the minimum id in each group, plus all rows with null or blank text.

    Ties on id are broken by the lowest SHA-256 of the text, and then arbitrarily.
    """
    sketches = _build_sketches(docs, similarity, doc_id, text)
    groups = _NearDuplicateSearch(sketches, similarity, tile_shingles).groups(
        docs, text
    )
    keyed = docs.select(_digest(text), struct("*").alias("row"))
    candidates, unmatched = BloomFilter(groups, _DIGEST_COLUMN).split(
        keyed, _DIGEST_COLUMN
    )
    is_canonical = col("is_first_text") & col("row")[doc_id].eqNullSafe(
        col("component_id")
    )
    retained = lookup(candidates, groups, _DIGEST_COLUMN).filter(
        col("is_first_text").isNull() | is_canonical
    )
    return (
        retained.dropDuplicates([_DIGEST_COLUMN])
        .select("row.*")
        .union(unmatched.select("row.*"))
    )


def _digest(text: str) -> Column:
    """Return the SHA-256 digest of the text, or null if it has no words."""
    text_col = text_or_empty(text)
    return when(text_col.rlike(r"[^ \x09-\x0D]"), unhex(sha2(text_col, 256))).alias(
        _DIGEST_COLUMN
    )


def _build_sketches(
    docs: DataFrame, similarity: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list:
        shingle_sets = hyperminhash.shingle_sets(texts, similarity.shingle_words)
        return [
            list(map(len, shingle_sets)),
            [row.tobytes() for row in hyperminhash.compute_sketches(shingle_sets)],
        ]

    df = docs.select(
        col(doc_id).alias("id"), _digest(text), text_or_empty(text).alias("text")
    )
    df = with_arrow_columns(
        df, [col("text")], sketch_batch, "n_shingles long, registers binary"
    )
    sketches = df.drop("text").withColumn("node", monotonically_increasing_id())
    return materialize(sketches, "sketches")


def _max_texts_per_tile(rows: DataFrame) -> int:
    """Return the cap on texts per tile. Even a tile that fits in memory can cause a straggler."""
    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(rows.count() // (_TILES_PER_TASK * n_tasks), _MIN_TILE_TEXTS)


class _NearDuplicateSearch:
    """Find connected components of near-duplicate texts.

    A ``node`` is a distinct text, a member is a (node, LSH bucket) pair, and an assignment is a
    (node, tile) pair.
    """

    def __init__(
        self, sketches: DataFrame, similarity: SimilarityConfig, tile_shingles: int
    ):
        self.sketches = sketches
        self.similarity = similarity
        self.capacity = tile_shingles
        text_weight = max(
            tile_shingles // _max_texts_per_tile(sketches), _MIN_TEXT_WEIGHT
        )
        self.weight = F.sum(col("n_shingles") + text_weight)

    def groups(self, docs: DataFrame, text: str) -> DataFrame:
        """Return digest, ``component_id`` and ``is_first_text`` for texts with exact or near duplicates."""
        return materialize_with_cleanup(
            lambda: self._run(docs, text), "duplicate-groups"
        )

    def _run(self, docs: DataFrame, text: str) -> DataFrame:
        min_aggs = [
            F.min(name).alias(name)
            for name in ("node", "id", "n_shingles", "registers")
        ]
        by_digest = self.sketches.dropna(subset=_DIGEST_COLUMN).groupBy(_DIGEST_COLUMN)
        nodes = materialize(
            by_digest.agg(count("*").alias("copies"), *min_aggs), "distinct-texts"
        )
        members = self._members(nodes)
        home_tiles = self._homes(members, nodes)
        shingle_sets = self._sets(home_tiles, docs, text)

        home_edges = self._links(self._home_tiles(home_tiles, members), shingle_sets)
        initial_components = home_tiles.join(
            connected_components(home_edges), "node", "left"
        ).select(
            "node",
            *alias_columns(
                compared_in=col("tile"), component=coalesce("component", "node")
            ),
        )
        members = materialize(
            members.join(initial_components, "node"), "linked-members"
        )
        bucket_edges = self._links(
            self._bucket_tiles(members, shingle_sets), shingle_sets
        )
        components = connected_components(home_edges.union(bucket_edges))

        texts = nodes.join(components, "node", "left").filter(
            "copies > 1 OR component IS NOT NULL"
        )
        texts = texts.select(
            _DIGEST_COLUMN, "id", coalesce("component", "node").alias("component")
        )
        texts = materialize(texts, "grouped-texts")
        canonical = F.min(struct(col("id").isNull(), "id", _DIGEST_COLUMN)).alias(
            "first"
        )
        return lookup(
            texts, texts.groupBy("component").agg(canonical), "component"
        ).select(
            _DIGEST_COLUMN,
            col("first.id").alias("component_id"),
            (col("first")[_DIGEST_COLUMN] == col(_DIGEST_COLUMN)).alias(
                "is_first_text"
            ),
        )

    def _members(self, nodes: DataFrame) -> DataFrame:
        """Return members of non-singleton buckets, with each bucket's ``first`` and ``last`` node."""
        band_bytes = self.similarity.band_size * REGISTER_DTYPE.itemsize
        starts = range(
            1, NUM_REGISTERS * REGISTER_DTYPE.itemsize - band_bytes + 2, band_bytes
        )
        band_hashes = [
            xxhash64(lit(start), substring("registers", start, band_bytes))
            for start in starts
        ]
        members = nodes.select(
            "node", "n_shingles", explode(array(*band_hashes)).alias("bucket")
        )
        aggs = alias_columns(
            first=F.min("node"), last=F.max("node"), crowded=self.weight > self.capacity
        )
        buckets = materialize(
            members.groupBy("bucket").agg(*aggs).filter("first < last"), "buckets"
        )
        matched = bloom_left_join(members, buckets, "bucket").dropna(subset="first")
        return materialize(matched, "members")

    def _homes(self, members: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return each candidate's digest and home ``tile``, salting groups that exceed tile capacity."""
        home_tiles = members.groupBy("node", "n_shingles").agg(
            F.min("first").alias("home")
        )
        block_counts = home_tiles.groupBy("home").agg(
            self._blocks(self.weight).alias("blocks")
        )
        oversized = materialize(block_counts.filter("blocks > 1"), "split-homes")
        tile = xxhash64("home", _block(coalesce("blocks", lit(1)))).alias("tile")
        home_tiles = lookup(home_tiles, oversized, "home").select("node", tile)
        return materialize(
            home_tiles.join(nodes.select("node", _DIGEST_COLUMN), "node"), "homes"
        )

    def _sets(self, home_tiles: DataFrame, docs: DataFrame, text: str) -> DataFrame:
        """Compute full shingle sets for the candidates, which are the only texts shuffled."""
        shingle_words = self.similarity.shingle_words

        def shingle_batch(texts: pa.Array) -> list:
            shingle_sets = hyperminhash.shingle_sets(texts, shingle_words)
            registers = [
                row.tobytes() for row in hyperminhash.compute_sketches(shingle_sets)
            ]
            return [[shingles.view(np.int64) for shingles in shingle_sets], registers]

        texts = docs.select(_digest(text), text_or_empty(text).alias("text"))
        texts = (
            BloomFilter(home_tiles, _DIGEST_COLUMN)
            .possible(texts, _DIGEST_COLUMN)
            .dropDuplicates([_DIGEST_COLUMN])
        )
        schema = "shingles array<long>, registers binary"
        shingle_sets = with_arrow_columns(
            texts.join(home_tiles, _DIGEST_COLUMN), [col("text")], shingle_batch, schema
        )
        return materialize(
            shingle_sets.select("node", "shingles", "registers"), "shingle-sets"
        )

    def _home_tiles(self, home_tiles: DataFrame, members: DataFrame) -> DataFrame:
        """Return the home tile assignments.

        Two nodes of each oversized bucket are replicated to all its members' tiles to connect them.
        """
        bridge_nodes = explode(array("first", "last")).alias("node")
        replicas = (
            members.filter("crowded")
            .join(home_tiles, "node")
            .select("tile", bridge_nodes)
        )
        assignments = home_tiles.select("tile", "node").union(replicas).distinct()
        return assignments.withColumns(
            {"component": col("node"), "compared_in": col("node")}
        )

    def _bucket_tiles(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        assignments = _assign_candidate_tiles(members.filter("NOT crowded"))
        oversized = members.filter("crowded")
        if not oversized.isEmpty():
            oversized = materialize(
                _assign_candidate_tiles(oversized), "crowded-members"
            )
            rare_members, residual = self._by_rare_shingles(oversized, shingle_sets)
            assignments = assignments.union(
                _assign_candidate_tiles(rare_members)
            ).union(self._visit_seats(residual))
        return assignments

    def _by_rare_shingles(
        self, assignments: DataFrame, shingle_sets: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Re-bucket by shingles rare enough to fit one tile; return members and residual assignments.

        This is prefix filtering. With each text's shingles sorted from rare to common, the overlap of
        two texts starts at their rarest shared shingle, so a match requires it to rank early in both.
        If even that shingle is common, both texts consist almost entirely of common shingles and keep
        their existing assignments.
        """
        texts = (
            assignments.drop("tile")
            .distinct()
            .join(shingle_sets.select("node", "shingles"), "node")
        )
        postings = texts.withColumn("bucket", explode("shingles")).drop("shingles")
        postings = materialize(postings, "shingle-uses")
        min_size = F.min("n_shingles").alias("smallest")
        shingle_stats = postings.groupBy("bucket").agg(
            self.weight.alias("weight"), min_size
        )
        is_common = col("weight") > self.capacity
        node_window = Window.partitionBy("node")
        rank = row_number().over(node_window.orderBy("weight", "bucket"))
        ranked = lookup(postings, shingle_stats, "bucket").withColumns(
            {"rank": rank, "n_common": count_if(is_common).over(node_window)}
        )
        is_rare_prefix = ~is_common & self._is_enough(
            col("n_shingles") - col("rank") + 1
        )
        ranked = materialize(
            ranked.filter(is_rare_prefix | (col("rank") == 1)), "rarest-shingles"
        )

        assignments = assignments.join(
            ranked.filter("rank = 1").select("node", "n_common"), "node"
        )
        assignments = assignments.filter(
            self._is_enough(col("n_common"), smallest=lit(0))
        )
        assignments = lookup(
            assignments, assignments.groupBy("tile").agg(min_size), "tile"
        )
        assignments = materialize(
            assignments.filter(self._is_enough(col("n_common"))), "inseparable-members"
        )
        return ranked.filter(is_rare_prefix), assignments

    def _is_enough(
        self, overlap: Column, smallest: Column | str = "smallest"
    ) -> Column:
        """Check if ``overlap`` can meet the threshold against a text of at least ``smallest`` shingles."""
        threshold = self.similarity.threshold
        size = col("n_shingles")
        min_other_size = greatest(smallest, threshold * size)
        return (
            overlap >= threshold / (1 + threshold) * (size + min_other_size) - _EPSILON
        )

    def _visit_seats(self, assignments: DataFrame) -> DataFrame:
        """Build tiles that pair one home tile's texts with a size-bounded block of replicas.

        Replicas are compared only with the host tile's texts, not with each other.
        """
        replicas = materialize(self._visits(assignments), "visits")
        block_counts = replicas.groupBy("host").agg(
            self._blocks(self.weight).alias("parties")
        )
        salted_replicas = lookup(replicas, block_counts, "host").withColumns(
            {"party": _block(col("parties")), "compared_in": bitwise_not("host")}
        )
        hosts = (
            assignments.drop("tile").distinct().withColumn("host", col("compared_in"))
        )
        all_salts = explode(sequence(lit(0), col("parties") - 1))
        combined = union_all(
            [
                salted_replicas,
                hosts.join(block_counts, "host").withColumn("party", all_salts),
            ]
        )
        return combined.withColumn("tile", xxhash64("host", "party")).select(
            *_TILE_ASSIGNMENT_COLUMNS
        )

    def _visits(self, assignments: DataFrame) -> DataFrame:
        """Pair each text outside its bucket's heaviest component with the ``host`` tiles to copy it to.

        Between two such texts, only the one from the smaller home tile is replicated, so small tiles
        receive few replicas.
        """
        home_sizes = assignments.groupBy("compared_in").agg(
            count_distinct("node").alias("residents")
        )
        component_weights = assignments.groupBy("tile", "component").agg(
            self.weight.alias("weight")
        )
        core = F.max(struct("weight", "component"))["component"].alias("core")
        assignments = lookup(
            assignments, component_weights.groupBy("tile").agg(core), "tile"
        ).join(home_sizes, "compared_in")
        is_outside_core = col("component") != col("core")
        size = col("n_shingles")
        aggs = alias_columns(
            all_loose=bool_and(is_outside_core), least=F.min(size), most=F.max(size)
        )
        home_key = struct("residents", "compared_in")
        hosts = assignments.groupBy(
            "tile", *alias_columns(host=col("compared_in"), other=home_key)
        ).agg(*aggs)
        nearest_size = least(greatest(size, "least"), "most")
        size_ratio = least(size, nearest_size) / greatest(size, nearest_size)
        pairs = assignments.filter(is_outside_core).join(hosts, "tile")
        pairs = pairs.filter(
            (home_key < col("other")) | (home_key > col("other")) & ~col("all_loose")
        )
        candidates = pairs.filter(size_ratio >= self.similarity.threshold - _EPSILON)
        return candidates.select("host", "node", "n_shingles", "component").distinct()

    def _links(self, assignments: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        similarity = self.similarity
        band_size = self.similarity.band_size

        def find_edges(tile: pa.Table) -> pa.Table:
            return link_tile(tile, similarity, band_size)

        # Range partitioning balances rows across tasks; hashing would give some several full tiles.
        tiles = (
            assignments.join(shingle_sets, "node")
            .repartitionByRange("tile")
            .groupBy("tile")
        )
        return materialize(tiles.applyInArrow(find_edges, "a long, b long"), "links")

    def _blocks(self, weight: Column) -> Column:
        return ceil(weight / self.capacity)


def _assign_candidate_tiles(members: DataFrame) -> DataFrame:
    """Assign a tile to each bucket that may hold a new edge. Buckets with the same members share one."""
    has_multiple = [F.min(name) < F.max(name) for name in ("component", "compared_in")]
    aggs = alias_columns(
        tile=bit_xor(xxhash64("node")), is_open=has_multiple[0] & has_multiple[1]
    )
    tiles = members.groupBy("bucket").agg(*aggs).filter("is_open")
    return (
        lookup(members, tiles, "bucket")
        .filter("is_open")
        .select(*_TILE_ASSIGNMENT_COLUMNS)
        .distinct()
    )


def _block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)
