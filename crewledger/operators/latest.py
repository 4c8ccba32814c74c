"""Per-key deduplication and top-k selection. Rows are reduced map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, row_number, struct, when


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by ``order_by``, keeping its null values. Nulls sort first."""
    value_cols = [name for name in df.columns if name not in keys]
    other_cols = [name for name in value_cols if name not in order_by]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest_df.select(*keys, *[f"_latest.{name}" for name in value_cols])


def get_latest_non_null_values(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest non-null value of each column per key, ordered by ``order_by``."""
    sort_key = struct(*order_by)
    return df.groupBy(*keys).agg(
        *[
            max_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
            for name in df.columns
            if name not in keys
        ]
    )


def get_mode_by_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the most frequent non-null value per key, breaking ties by the lowest value."""
    counts_df = df.filter(col(value_col).isNotNull()).groupBy(key, value_col).count()
    return counts_df.groupBy(key).agg(
        min_by(value_col, struct(-col("count"), value_col)).alias(value_col)
    )


def smallest(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return the ``k`` rows per key with the smallest ``value_col``, ranked from 1 in ``rank_col``.

    Spark applies the limit before and after the shuffle, so a large group is never shuffled in full.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(value_col))
    )
    return ranked_df.filter(col(rank_col) <= k).withColumn(
        rank_col, col(rank_col).cast("long")
    )
