"""Exact order statistics that avoid sorting a large group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from crewledger.operators.frames import is_broadcastable, alias_columns
from crewledger.operators.skew import lookup
from crewledger.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def _preceding_rows_window(keys: Sequence[str], order_by: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: str,
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the aggregate of ``value`` over the group's preceding rows and over the whole group.

    Input too large for one task is range-partitioned into blocks. The window runs within each
    block and is then combined with the aggregate of the preceding blocks. Blocks are materialized
    because the range boundaries are sampled and both steps must see the same partitioning.
    """
    if is_broadcastable(rows):
        return rows.withColumns(
            {
                "before": combine_fn(
                    agg_fn(value).over(_preceding_rows_window(keys, order_by)),
                    lit(None),
                ),
                "overall": agg_fn(value).over(Window.partitionBy(*keys)),
            }
        )
    block_id = struct(*keys, spark_partition_id().alias("_number"))
    partitioned_df = rows.repartitionByRange(*keys, *order_by)
    blocks_df = materialize(partitioned_df.withColumn("_block", block_id), "blocks")
    group_cols = [f"_block.{key}" for key in keys]
    offsets_df = (
        blocks_df.groupBy("_block")
        .agg(agg_fn(value).alias(value))
        .select(
            "_block",
            agg_fn(value)
            .over(_preceding_rows_window(group_cols, ["_block._number"]))
            .alias("_offset"),
            agg_fn(value).over(Window.partitionBy(*group_cols)).alias("overall"),
        )
    )
    partial_df = blocks_df.withColumn(
        "before", agg_fn(value).over(_preceding_rows_window(["_block"], order_by))
    )
    return partial_df.join(offsets_df, "_block").select(
        *rows.columns,
        combine_fn(col("before"), col("_offset")).alias("before"),
        "overall",
    )


def running_sum(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, value: str
) -> DataFrame:
    """Add ``before`` (sum of the group's preceding rows) and ``overall`` (group sum)."""
    return _running_aggregate(
        rows, keys, order_by, value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def running_max(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, value: str
) -> DataFrame:
    """Add ``before`` (maximum of the group's preceding rows) and ``overall`` (group maximum)."""
    return _running_aggregate(rows, keys, order_by, value, F.max, greatest)


def running_min(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, value: str
) -> DataFrame:
    """Add ``before`` (minimum of the group's preceding rows) and ``overall`` (group minimum)."""
    return _running_aggregate(rows, keys, order_by, value, F.min, least)


def mean_and_median(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the non-null count ``n``, the ``mean`` and the exact ``median`` per group."""
    counts_df = rows.filter(col(value).isNotNull()).groupBy(*keys, value).count()
    preceding_count = col("before")
    count = col("count")
    midpoint = col("overall") / 2
    spans_midpoint = (preceding_count <= midpoint) & (
        preceding_count + count >= midpoint
    )
    return (
        running_sum(counts_df, keys, [value], "count")
        .groupBy(*keys)
        .agg(
            *alias_columns(
                n=F.sum(count),
                mean=F.sum(col(value) * count) / F.sum(count),
                median=avg(when(spans_midpoint, col(value))),
            )
        )
    )


def spearman(
    rows: DataFrame,
    keys: Sequence[str],
    x_col: str,
    y_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Return the Spearman correlation ``rho`` and the number of non-null pairs ``n`` per group.

    ``weight_col`` holds optional frequency weights. Ties get their average rank, and ``rho`` is
    null if either column is constant. Ranks are computed per distinct value, so heavily tied data
    is reduced to a few rows before sorting.
    """
    grouped_pairs = rows.dropna(subset=[x_col, y_col]).groupBy(
        *keys, *alias_columns(x=col(x_col), y=col(y_col))
    )
    pair_counts_df = materialize(
        grouped_pairs.agg(F.sum(weight_col or lit(1)).alias("n")), "pairs"
    )
    centred_rank = expr("before + (n - overall) / 2")
    join_key = struct(*keys, "x").alias("x_value")

    x_counts_df = pair_counts_df.groupBy(*keys, "x").agg(F.sum("n").alias("n"))
    x_ranks_df = running_sum(x_counts_df, keys, ["x"], "n").select(
        join_key, centred_rank.alias("x_rank")
    )
    y_totals_df = (
        lookup(pair_counts_df.select("*", join_key), x_ranks_df, "x_value")
        .groupBy(*keys, "y")
        .agg(
            F.sum("n").alias("n"),
            expr("sum(n * x_rank) AS x_ranks"),
            expr("sum(n * x_rank * x_rank) AS x_squares"),
        )
    )
    rho_sql = "try_divide(sum(x_ranks * y_rank), sqrt(sum(x_squares) * sum(n * y_rank * y_rank)))"
    return (
        running_sum(y_totals_df, keys, ["y"], "n")
        .withColumn("y_rank", centred_rank)
        .groupBy(*keys)
        .agg(*alias_columns(n=F.sum("n"), rho=expr(rho_sql)))
    )
