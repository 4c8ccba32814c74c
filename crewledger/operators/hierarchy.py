"""Traverse parent-child hierarchies of any depth, handling cycles and dangling parent references.

Both operators take one row per ``node`` with its ``parent``. They use pointer jumping: each
iteration joins every node to its current ancestor, so a depth of d takes about log2(d) iterations
with never more than one row per node. The transitive closure is never materialized. Leaf nodes,
which make up most of an organisation, are excluded from the iterations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from crewledger.operators.frames import alias_columns, total, union_all
from crewledger.operators.ranks import running_max
from crewledger.operators.skew import lookup
from crewledger.sources.scratch import materialize


def trace_to_root(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``status``, ``root`` and ``depth``.

    The status is ``top`` if the root has no parent and ``broken`` if its parent does not exist.
    Nodes in or below a cycle are ``in_loop`` or ``below_loop`` and have a null root and depth.
    """
    flagged_df = _flag_parent_links(nodes)
    resolved_df = _run_pointer_jumping(flagged_df, [])
    flag_cols = ["is_rooted", "is_dangling"]
    internal_df = resolved_df.select("node", "ancestor", "steps", *flag_cols, "in_loop")
    parents_df = resolved_df.select(
        col("node").alias("parent"),
        "ancestor",
        (col("steps") + 1).alias("steps"),
        *flag_cols,
    )
    leaves_df = flagged_df.filter("NOT has_children")
    attached_df = lookup(
        leaves_df.filter("has_parent").select("node", "parent"), parents_df, "parent"
    )
    isolated_df = leaves_df.filter("NOT has_parent").select(
        "node", *_initial_state_columns()
    )
    is_rooted = col("is_rooted")
    status = (
        when(is_rooted, when(col("is_dangling"), "broken").otherwise("top"))
        .when(col("in_loop"), "in_loop")
        .otherwise("below_loop")
    )
    return union_all([internal_df, attached_df, isolated_df]).select(
        "node",
        *alias_columns(
            status=status,
            root=when(is_rooted, col("ancestor")),
            depth=when(is_rooted, col("steps")),
        ),
    )


def aggregate_descendants(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the integer ``measures`` over each ``node``'s descendants and add its ``height``.

    Nodes without descendants are omitted. ``height`` is the distance to the farthest descendant.
    A node is never its own descendant. In a cycle, every member is a descendant of every other
    member, and each node is still counted once.
    """
    flagged_df = _flag_parent_links(nodes)
    resolved_df = _run_pointer_jumping(flagged_df, measures)
    subtree_totals_df = resolved_df.filter("NOT in_loop").select(
        "node", *measures, "height"
    )
    if not resolved_df.filter("in_loop").isEmpty():
        subtree_totals_df = subtree_totals_df.unionByName(
            _aggregate_cycles(flagged_df, resolved_df, measures)
        )
    node_measures_df = flagged_df.filter("has_children").select(
        "node", struct(*measures).alias("own")
    )
    return (
        subtree_totals_df.filter("height > 0")
        .join(node_measures_df, "node")
        .select(
            "node", *[(col(m) - col(f"own.{m}")).alias(m) for m in measures], "height"
        )
    )


def _flag_parent_links(nodes: DataFrame) -> DataFrame:
    """Add ``has_parent`` (the parent exists as a node) and ``has_children`` flags."""
    parents_df = nodes.select(col("parent").alias("node")).distinct()
    node_ids_df = nodes.select(*alias_columns(parent=col("node"), has_parent=lit(True)))
    flagged_df = lookup(nodes, node_ids_df, "parent").join(
        parents_df.withColumn("has_children", lit(True)), "node", "left"
    )
    return materialize(
        flagged_df.fillna(False, ["has_parent", "has_children"]), "hierarchy"
    )


def _initial_state_columns() -> list[Column]:
    """Return the initial state columns: each node points to its parent, and a root to itself."""
    has_parent = col("has_parent")
    return alias_columns(
        ancestor=when(has_parent, col("parent")).otherwise(col("node")),
        steps=has_parent.cast("long"),
        is_rooted=~has_parent,
        is_dangling=~has_parent & col("parent").isNotNull(),
    )


def _aggregate_to_ancestor(
    rows: DataFrame, ancestor_col: str, measures: Sequence[str], distance: int
) -> DataFrame:
    """Roll up measures and height to the node in ``ancestor_col``, ``distance`` levels above."""
    rollup = struct(
        *[F.sum(m).alias(m) for m in measures],
        (F.max("height") + distance).alias("height"),
    )
    return rows.groupBy(col(ancestor_col).alias("node")).agg(rollup.alias("below"))


def _merge_aggregates(
    rows: DataFrame, rollup_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Merge the output of ``_aggregate_to_ancestor`` into each node's measures and height."""
    sums = {m: col(m) + zeroifnull(f"below.{m}") for m in measures}
    height = greatest("height", "below.height")
    return (
        rows.join(rollup_df, "node", "left")
        .withColumns({**sums, "height": height})
        .drop("below")
    )


def _run_pointer_jumping(flagged_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Double each internal node's jump length until every path reaches a root or completes a cycle.

    At jump length r, a node holds its r-th ``ancestor`` (or its root), the ``lowest`` id among
    the r nodes from itself upward, and the aggregated measures and height of the internal nodes
    fewer than r levels below it, including their leaves.
    """
    base_df = flagged_df.withColumn("height", lit(0).cast("long"))
    lowest = struct(*alias_columns(id=col("node"), steps=lit(0).cast("long"))).alias(
        "lowest"
    )
    internal_df = base_df.filter("has_children").select(
        "node", *_initial_state_columns(), lowest, *measures, "height"
    )
    leaf_totals_df = _aggregate_to_ancestor(
        base_df.filter("has_parent AND NOT has_children"), "parent", measures, 1
    )
    # Every internal node has a child, so its height is at least 1 even if no child is a leaf.
    state_df = _merge_aggregates(internal_df, leaf_totals_df, measures).withColumn(
        "height", lit(1).cast("long")
    )
    state_df = materialize(state_df, "hierarchy")
    jump_length = 1
    while True:
        state_df = materialize(
            _pointer_jump_step(state_df, measures, jump_length), "hierarchy"
        )
        jump_length = 2 * jump_length
        # Heights are capped at the jump length and are contiguous within a tree. So once no node
        # is exactly one below the cap, any node at the cap must be in a cycle.
        in_cycle = col("height") == jump_length
        is_unresolved = (col("height") == jump_length - 1) | (
            in_cycle & ~col("went_around")
        )
        if state_df.filter(is_unresolved).isEmpty():
            return state_df.withColumn("in_loop", in_cycle)


def _pointer_jump_step(
    state_df: DataFrame, measures: Sequence[str], jump_length: int
) -> DataFrame:
    """Run one iteration: roll sums up to each node's ancestor and jump to that ancestor's ancestor."""
    pointer_cols = ["ancestor", "steps", "is_rooted", "is_dangling", "lowest"]
    ancestors_df = state_df.select(
        col("node").alias("ancestor"), struct(*pointer_cols).alias("up")
    )
    active_df = state_df.filter("NOT is_rooted")
    ancestor_lowest = col("up.lowest").withField(
        "steps", col("up.lowest.steps") + jump_length
    )
    advanced_df = lookup(active_df, ancestors_df, "ancestor").select(
        "node",
        "up.ancestor",
        "up.is_rooted",
        "up.is_dangling",
        *alias_columns(
            steps=col("steps") + col("up.steps"),
            lowest=least("lowest", ancestor_lowest),
            went_around=col("lowest.id") == col("up.lowest.id"),
        ),
        *measures,
        "height",
    )
    next_state_df = union_all([advanced_df, state_df.filter("is_rooted")])
    return _merge_aggregates(
        next_state_df,
        _aggregate_to_ancestor(active_df, "ancestor", measures, jump_length),
        measures,
    )


def _aggregate_cycles(
    flagged_df: DataFrame, resolved_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Recompute self-inclusive totals and heights for cycle members, which pointer jumping overcounts.

    A cycle is identified by its lowest id, and a member's ``position`` is its distance to that node.
    """
    members_df = resolved_df.filter("in_loop").select(
        "node", *alias_columns(loop=col("lowest.id"), position=col("lowest.steps"))
    )
    base_df = flagged_df.withColumn("height", lit(0).cast("long"))
    subtrees_df = union_all(
        [
            resolved_df.filter("NOT in_loop AND NOT is_rooted")
            .select("node", *measures, "height")
            .join(flagged_df.select("node", "parent"), "node"),
            base_df.filter("has_parent AND NOT has_children").select(
                "parent", *measures, "height"
            ),
        ]
    )
    members_df = members_df.join(base_df.select("node", *measures, "height"), "node")
    members_df = _merge_aggregates(
        members_df, _aggregate_to_ancestor(subtrees_df, "parent", measures, 1), measures
    )
    members_df = materialize(
        members_df.withColumn("farthest", expr("position + height")), "loops"
    )

    cycle_totals_df = members_df.groupBy("loop").agg(
        count("*").alias("length"), *[total(m).alias(m) for m in measures]
    )
    joined_df = lookup(
        members_df.select("node", "loop", "position", "farthest"),
        cycle_totals_df,
        "loop",
    )
    # Paths from the subtree of a member at a lower position wrap around the cycle, so add its length.
    height = expr("greatest(overall, before + length) - position").alias("height")
    return running_max(joined_df, ["loop"], ["position"], "farthest").select(
        "node", *measures, height
    )
