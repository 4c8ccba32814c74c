"""A blocked Bloom filter stored in a DataFrame, and a join that uses it to reduce shuffling."""

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from crewledger.llm.batches import unique_column_name
from crewledger.operators.frames import is_broadcastable
from crewledger.operators.skew import SALT_COLUMN, HotKeys, lookup
from crewledger.sources.scratch import materialize

MAX_FILTER_BYTES = 32 << 20
_WORD_COLUMNS = [f"_bloom_word_{i}" for i in range(8)]
_BLOCK_COLUMN = "_bloom_block"
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)


class BloomFilter:
    """Hashes each key to a block of eight 64-bit words (a cache line) and sets one bit per word.

    The size is capped at ``most_bytes``, so the filter is safe to broadcast. If the cap leaves
    fewer than ``bits_per_key`` bits per key, the only effect is a higher false positive rate. Null
    is never a member.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        key: str,
        bits_per_key: int = 16,
        most_bytes: int = MAX_FILTER_BYTES,
    ):
        self.key_type = keys_df.schema[key].dataType
        filter_bytes = min(ceil(keys_df.count() * bits_per_key / 8), most_bytes)
        self.n_blocks = max(filter_bytes // _BLOCK_BYTES, 1)
        block_id, bit_positions = self._address(key)
        one = lit(1).cast("long")
        masks = [bit_or(call_function("shiftleft", one, pos)) for pos in bit_positions]
        blocks_df = (
            keys_df.groupBy(block_id.alias(_BLOCK_COLUMN))
            .agg(*masks)
            .toDF(_BLOCK_COLUMN, *_WORD_COLUMNS)
        )
        self.blocks = materialize(blocks_df, "bloom-filter")

    def possible(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return self.split(df, key)[0]

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the filter and definite non-matches."""
        block_id, bit_positions = self._address(key)
        probed_df = df.drop(*_WORD_COLUMNS).withColumn(_BLOCK_COLUMN, block_id)
        probed_df = probed_df.join(broadcast(self.blocks), _BLOCK_COLUMN, "left")
        bit_checks = [
            getbit(word, pos).eqNullSafe(1)
            for word, pos in zip(_WORD_COLUMNS, bit_positions)
        ]
        is_hit = reduce(and_, bit_checks, col(key).isNotNull())
        hits_df = probed_df.filter(is_hit)
        misses_df = probed_df.filter(~is_hit)
        return hits_df.drop(_BLOCK_COLUMN, *_WORD_COLUMNS), misses_df.drop(
            _BLOCK_COLUMN, *_WORD_COLUMNS
        )

    def _address(self, key: str) -> tuple[Column, list[Column]]:
        block_hash = xxhash64(col(key).cast(self.key_type))
        bit_hash = xxhash64(block_hash)
        bit_positions = [
            shiftright(bit_hash, 6 * i).bitwiseAND(63)
            for i in range(len(_WORD_COLUMNS))
        ]
        return pmod(block_hash, self.n_blocks), [
            pos.cast("int") for pos in bit_positions
        ]


def bloom_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left-join ``df`` to a materialized ``lookup_df`` that has one row per ``key``.

    Intended for wide rows with a low match rate. If ``lookup_df`` is too large to broadcast, its
    Bloom filter prefilters ``df`` so that only candidate matches are shuffled, with hot keys salted.
    """
    if is_broadcastable(lookup_df):
        return lookup(df, lookup_df, key)
    conflicting_cols = [
        name
        for name in df.columns
        if name.lower() in (SALT_COLUMN, _BLOCK_COLUMN, *_WORD_COLUMNS)
    ]
    temp_names = {
        name: unique_column_name(df, name.lower()) for name in conflicting_cols
    }
    candidates_df, unmatched_df = BloomFilter(lookup_df, key).split(
        df.withColumnsRenamed(temp_names), key
    )
    joined_df = lookup(candidates_df, lookup_df, key, hot_keys).unionByName(
        unmatched_df, allowMissingColumns=True
    )
    return joined_df.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )
