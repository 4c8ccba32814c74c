"""Joins that reduce shuffling: bucketed lookup tables and Bloom filters applied at scan time."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    broadcast,
    call_function,
    col,
    count,
    getbit,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from crewledger.operators.checksums import union_sides, compare_checksums, hash_columns
from crewledger.operators.frames import alias_columns
from crewledger.operators.skew import HotKeys
from crewledger.sources.scratch import materialize, materialize_in_buckets

FILTER_WORDS = 1 << 20


class BucketedTable:
    """A table with one row per ``key``, bucketed once so that lookups do not reshuffle it."""

    def __init__(self, table: DataFrame, key: str):
        self.rows = materialize_in_buckets(table, key)
        self.key = key

    def lookup(self, df: DataFrame, *columns: str) -> DataFrame:
        """Left-join ``columns`` onto ``df`` without dropping or duplicating rows.

        Salting would defeat the bucketing, so hot keys use a broadcast join instead. Only the
        table's rows for those keys are broadcast, at most two per shuffle partition.
        """
        lookup_df = self.rows.select(self.key, *columns)
        hot_keys = HotKeys.find(df, self.key)
        regular_df, hot_df = hot_keys.split(df)
        joined_df = regular_df.join(lookup_df, self.key, "left")
        if hot_df is None:
            return joined_df
        return joined_df.union(
            hot_df.join(broadcast(hot_keys.split(lookup_df)[1]), self.key, "left")
        )


class TablePatch(NamedTuple):
    """A partial update: ``renewed`` replaces ``outdated`` in a table that had ``earlier_rows`` rows."""

    earlier_rows: int
    outdated: DataFrame
    renewed: DataFrame


class IncrementalLookup:
    """A lookup in ``buckets`` that reuses ``earlier``, the result for an older version of the table.

    ``on_patch`` is called with the replaced rows, provided all other rows are unchanged in every column.
    """

    def __init__(
        self,
        buckets: BucketedTable,
        earlier: DataFrame,
        on_patch: Callable[[TablePatch], None] | None = None,
    ):
        self.buckets = buckets
        self.earlier = earlier
        self.on_patch = on_patch

    def lookup(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return the same rows as ``BucketedTable.lookup``.

        If a checksum shows that the previous result has exactly the rows of ``df``, only rows whose
        lookup values changed are shuffled. Otherwise this falls back to a full lookup.
        """
        key = self.buckets.key
        lookup_dtypes = self.buckets.rows.select(*columns).dtypes
        if not {*df.dtypes, *lookup_dtypes} <= set(self.earlier.dtypes):
            return self.buckets.lookup(df, *columns)
        previous_count, rows_match = self._holds(df)
        if not rows_match:
            return self.buckets.lookup(df, *columns)
        stale_keys = materialize(self._stale_keys(columns), "stale-keys")
        outdated_df = materialize(
            bloom_semi_join(self.earlier, stale_keys, key), "outdated-rows"
        )
        refreshed_df = self.buckets.lookup(outdated_df.select(*df.columns), *columns)
        if self.on_patch and set(refreshed_df.columns) == set(outdated_df.columns):
            refreshed_df = materialize(refreshed_df, "renewed-rows")
            self.on_patch(TablePatch(previous_count, outdated_df, refreshed_df))
        return refreshed_df.union(
            bloom_anti_join(self.earlier, stale_keys, key).select(*refreshed_df.columns)
        )

    def _holds(self, df: DataFrame) -> tuple[int, bool]:
        """Return the previous result's row count and whether its rows match ``df`` by checksum."""
        combined_df = union_sides(df, self.earlier).withColumn(
            "_digest", hash_columns(df.schema)
        )
        return compare_checksums(combined_df, "_digest")[1:]

    def _stale_keys(self, columns: Sequence[str]) -> DataFrame:
        """Return keys whose lookup is not unique or differs from any of their previous rows."""
        key, table = self.buckets.key, self.buckets.rows
        digest = hash_columns(table.select(*columns).schema)
        previous_digests = self.earlier.groupBy(key).agg(
            *alias_columns(_low=F.min(digest), _high=F.max(digest))
        )
        is_unchanged = (col("_low") == digest) & (col("_high") == digest)
        is_current = (bool_and(is_unchanged) & (count("*") == 1)).alias("is_current")
        joined_df = previous_digests.join(table.select(key, *columns), key, "left")
        return (
            joined_df.groupBy(key).agg(is_current).filter("NOT is_current").select(key)
        )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``.

    Each key sets one bit in a Bloom filter of at most ``FILTER_WORDS`` 64-bit words, so the
    broadcast size is bounded; more keys only raise the false positive rate.
    """
    return _bloom_join(df, keys_df, key, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` excludes."""
    return _bloom_join(df, keys_df, key, "left_anti")


def _bloom_join(df: DataFrame, keys_df: DataFrame, key: str, how: str) -> DataFrame:
    word_index = xxhash64(key).bitwiseAND(FILTER_WORDS - 1)
    bit_index = shiftrightunsigned(xxhash64(key), 58).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (getbit("_bits", bit_index) == 1)
    return df.join(broadcast(bloom_filter), is_bit_set, how)
