"""Blocks of the sparse binary text-by-shingle incidence matrix, and their products."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewledger.llm.words import (
    WordSpans,
    hash_ngrams,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    sorted_distinct,
)

# Approximate cost of one term of a sparse product relative to one cell of a dense product.
_DENSE_SPEEDUP = 256
_DENSE_COLUMNS = 2048
_SPARSE_TERMS = 1 << 21


@dataclass(frozen=True)
class IncidenceMatrix:
    """A binary CSR matrix whose column ids are 64-bit shingle hashes.

    The nonzero columns of row ``i`` are ``columns[offsets[i]:offsets[i + 1]]``.
    """

    columns: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> IncidenceMatrix:
        """Build a matrix with one row per text and each row's columns in ascending order.

        A text shorter than ``shingle_words`` has one shingle, and a text without words has none.
        """
        words = WordSpans.of(pc.ascii_lower(texts))
        # Zero-pad each text so that shingles do not cross text boundaries.
        starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
        padded = np.zeros(words.offsets[-1] + shingle_words * len(texts), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.hashes()
        shingles = hash_ngrams(padded, shingle_words).view(np.int64)
        ends = starts + np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        rows = [
            sorted_distinct(shingles[start:end]) for start, end in zip(starts, ends)
        ]
        return cls(
            np.concatenate([shingles[:0], *rows]),
            lengths_to_offsets([len(row) for row in rows]),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of nonzero entries in each row."""
        return np.diff(self.offsets)

    def as_lists(self, indices: np.ndarray) -> pa.Array:
        """Return ``columns[indices]`` as one list per row. ``indices`` must be ascending."""
        return pa.ListArray.from_arrays(
            indices.searchsorted(self.offsets), self.columns[indices]
        )

    def overlaps(self, other: IncidenceMatrix) -> np.ndarray:
        """Multiply by the transpose of ``other`` to count the shingles each pair of rows shares.

        The product is accumulated over bounded column blocks, using dense multiplication for
        frequent columns and sparse multiplication for the rest.
        """
        encoded = pa.array(other.columns).dictionary_encode()
        column_indices = (
            pc.index_in(self.columns, encoded.dictionary).fill_null(-1).to_numpy()
        )
        left = _CscBlock(column_indices, self.sizes, len(encoded.dictionary))
        right = _CscBlock(
            encoded.indices.to_numpy(), other.sizes, len(encoded.dictionary)
        )
        product = np.zeros((left.n_rows, right.n_rows), np.int64)
        term_counts = left.counts * right.counts
        is_dense = term_counts * _DENSE_SPEEDUP > product.size

        for block in _blocks(is_dense.astype(int), _DENSE_COLUMNS):
            product += (left.dense(block) @ right.dense(block).T).astype(np.int64)
        for block in _blocks(np.where(is_dense, 0, term_counts), _SPARSE_TERMS):
            entry_columns = np.repeat(block, left.counts[block])
            left_rows = np.repeat(left.rows_in(block), right.counts[entry_columns])
            cell_counts = np.bincount(
                left_rows * right.n_rows + right.rows_in(entry_columns),
                minlength=product.size,
            )
            product += cell_counts.reshape(product.shape)
        return product


class _CscBlock:
    """A block in compressed sparse column (CSC) format. Negative column indices are dropped."""

    def __init__(
        self, column_indices: np.ndarray, row_sizes: np.ndarray, n_columns: int
    ):
        valid = np.flatnonzero(column_indices >= 0)
        self.n_rows = len(row_sizes)
        self.rows = segment_ids(row_sizes)[valid[np.argsort(column_indices[valid])]]
        self.counts = np.bincount(column_indices[valid], minlength=n_columns)
        self.starts = lengths_to_offsets(self.counts)

    def rows_in(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[concat_ranges(self.starts[columns], self.counts[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        block = np.zeros((self.n_rows, len(columns)), np.float32)
        block[self.rows_in(columns), segment_ids(self.counts[columns])] = 1
        return block


def _blocks(costs: np.ndarray, budget: int) -> Iterator[np.ndarray]:
    """Split the indices of columns with nonzero cost into blocks costing about ``budget`` each."""
    columns = np.flatnonzero(costs)
    split_points = 1 + np.flatnonzero(np.diff(np.cumsum(costs[columns]) // budget))
    return filter(len, np.split(columns, split_points))
