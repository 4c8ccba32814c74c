"""A Bloom filter of 64-bit hashes, built with Spark and probed with NumPy inside tasks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftrightunsigned

MOST_WORDS = 1 << 22
# A key's low bits select a filter word. The six bits at each of these offsets select a bit in it.
_BIT_OFFSETS = (46, 52, 58)


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter capped at ``MOST_WORDS`` 64-bit words, so always safe to broadcast.

    There are no false negatives. The false positive rate is about 0.1%, and rises once the filter
    holds several keys per word.
    """

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> KeyFilter:
        """Build a filter from the ``key`` column, collecting only nonzero words to the driver."""
        one = lit(1).cast("long")
        bits = [
            call_function("shiftleft", one, _bit_index(offset))
            for offset in _BIT_OFFSETS
        ]
        by_word = keys.groupBy(col("key").bitwiseAND(MOST_WORDS - 1))
        nonzero_words = by_word.agg(
            bit_or(reduce(lambda a, b: a.bitwiseOR(b), bits))
        ).toArrow()
        word_indices, masks = (column.to_numpy() for column in nonzero_words.columns)
        words = np.zeros(
            min(1 << len(word_indices).bit_length(), MOST_WORDS), np.uint64
        )
        np.bitwise_or.at(words, word_indices % len(words), masks.view(np.uint64))
        return cls(words)

    def __bool__(self) -> bool:
        return bool(self.words.any())

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``keys`` that may be in the filter."""
        words = self.words.take((keys & np.uint64(len(self.words) - 1)).view(np.int64))
        found = np.uint64(1)
        for offset in _BIT_OFFSETS:
            found = found & (words >> (keys >> offset & 63))
        return np.flatnonzero(found.astype(bool))


def _bit_index(offset: int) -> Column:
    return shiftrightunsigned("key", offset).bitwiseAND(63).cast("int")
