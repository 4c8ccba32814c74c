"""Row-preserving joins that handle skewed join keys by salting.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle
and nothing downstream reuses the partitioning, and it never splits a window. This module
therefore detects and salts hot keys explicitly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from crewledger.operators.frames import is_broadcastable, union_all

SALT_COLUMN = "_salt"

# Fraction of rows sampled to estimate key frequencies. The estimate affects only how rows are
# partitioned, never the result.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 5


@dataclass(frozen=True)
class HotKeys:
    """Keys that would fill over half of an average partition, grouped by salt bucket count."""

    key: str
    key_type: DataType
    hashes_by_pieces: Mapping[int, Sequence[int]]

    @classmethod
    def find(
        cls, df: DataFrame, key: str, num_partitions: int | None = None
    ) -> HotKeys:
        """Detect hot keys by sampling the key column.

        At most two keys per shuffle partition can be hot, including null. Pass ``num_partitions``
        if the shuffle will not use the session's partition count.
        """
        key_type = df.schema[key].dataType
        if is_broadcastable(df):
            return cls(key, key_type, {})
        max_hot_keys = 2 * int(
            num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sample_df = (
            df.select(key)
            .sample(_SAMPLE_FRACTION, seed=0)
            .select(xxhash64(key).alias("hash"))
        )
        top_keys = (
            sample_df.rollup("hash")
            .count()
            .orderBy(desc("count"), "hash")
            .limit(max_hot_keys + 1)
        )
        counts_by_hash = dict(top_keys.collect())
        sample_size = counts_by_hash.pop(None, 0)
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, count in counts_by_hash.items():
            skew_ratio = count * max_hot_keys / sample_size
            if skew_ratio > 1 and count >= _MIN_SAMPLE_COUNT:
                # Double the bucket count, because some buckets hash to the same partition. Round up
                # to a power of two, so any number of keys needs only a few CASE branches.
                hashes_by_bucket_count[2 ** ceil(log2(2 * skew_ratio))].append(key_hash)
        return cls(key, key_type, dict(hashes_by_bucket_count))

    @classmethod
    def find_across(cls, dfs: Sequence[DataFrame], key: str) -> HotKeys:
        """Detect hot keys across DataFrames that will be shuffled together."""
        return cls.find(union_all(df.select(key) for df in dfs), key)

    def __bool__(self) -> bool:
        return bool(self.hashes_by_pieces)

    def pieces(self) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        key_hash = xxhash64(col(self.key).try_cast(self.key_type))
        cases = [
            when(key_hash.isin(hashes), n)
            for n, hashes in self.hashes_by_pieces.items()
        ]
        return coalesce(*cases, lit(1))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into regular and hot-key rows. The latter is None if no key is hot."""
        if not self:
            return df, None
        return df.filter(self.pieces() == 1), df.filter(self.pieces() > 1)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is derived from the input partition id. This also spreads exact duplicates, and a
        retried task assigns the same salt regardless of row order.
        """
        return df.withColumn(SALT_COLUMN, spark_partition_id() % self.pieces())

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return df.withColumn(SALT_COLUMN, explode(sequence(lit(0), self.pieces() - 1)))


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left-join ``lookup_df``, which must be unique on ``key``, so no row is dropped or duplicated.

    Uses a broadcast join if ``lookup_df`` is within the session's broadcast threshold, and otherwise
    a shuffle join with hot keys salted. Pass ``hot_keys`` if ``df`` is expensive to recompute.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key, "left")
    if hot_keys is None:
        hot_keys = HotKeys.find(df, key)
    if not hot_keys:
        return df.join(lookup_df, key, "left")
    return (
        hot_keys.scatter(df)
        .join(hot_keys.replicate(lookup_df), [key, SALT_COLUMN], "left")
        .drop(SALT_COLUMN)
    )
