"""HyperMinHash sketches of word shingles (Yu and Weber, 2017) and per-task near-duplicate matching.

Each shingle is hashed to a bucket. The bucket's register stores the minimum hash in floating-point
form: its leading-zero count and the ten bits after the leading one, using 16 bits instead of 64.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewledger.llm.words import (
    EncodedWords,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    mix64,
    sorted_distinct,
    texts_to_utf8,
)

NUM_REGISTERS = 256
REGISTER_DTYPE = np.dtype("<u2")
_MANTISSA_BITS = 10
# Register collision probability for disjoint sets of equal size, using the paper's approximation.
_COLLISION_RATE = 0.169919487 / 2**_MANTISSA_BITS
# Pairs estimated up to this many standard deviations below the threshold are still verified.
_ESTIMATE_MARGIN = 5.5
_INITIAL_CANDIDATES = 64
_EMPTY_SENTINEL = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match when the Jaccard similarity of their shingle sets is at least ``threshold``.

    The LSH band size is chosen so that a pair exactly at the threshold shares no band with
    probability at most ``miss_rate``. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 5e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    @property
    def band_size(self) -> int:
        """The number of registers per LSH band."""
        sizes = range(1, NUM_REGISTERS + 1)
        miss_rates = {
            size: (1 - self.threshold**size) ** (NUM_REGISTERS // size)
            for size in sizes
        }
        return max(
            (size for size in sizes if miss_rates[size] <= self.miss_rate), default=1
        )

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair to be verified."""
        std_dev = sqrt(self.threshold * (1 - self.threshold) / NUM_REGISTERS)
        return self.threshold - _ESTIMATE_MARGIN * std_dev - 1 / NUM_REGISTERS


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes.

    A text shorter than ``shingle_words`` yields one shingle, and a text without words yields none.
    """
    words = EncodedWords.of(texts)
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = words.offsets[:-1] + np.arange(len(texts)) * shingle_words
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * shingle_words, np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    shingle_hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for step in range(shingle_words):
        shingle_hashes = mix64(
            shingle_hashes + padded[step : step + len(shingle_hashes)]
        )
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    return [
        sorted_distinct(shingle_hashes[start : start + n])
        for start, n in zip(starts, counts)
    ]


def compute_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the sketch registers of each set. An empty set gets all zeros.

    Small sets leave buckets empty, and empty bands would match each other. Sketches are therefore
    densified: elements are rehashed into the empty buckets, with twice as many seeds each round.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets)
    offsets = lengths_to_offsets(sizes)
    min_hashes = np.full((len(sets), NUM_REGISTERS), _EMPTY_SENTINEL, np.uint64)
    unfilled = np.flatnonzero(sizes)
    seeds = np.arange(1, dtype=np.uint64)
    while len(unfilled):
        hashes = mix64(
            elements[concat_ranges(offsets[unfilled], sizes[unfilled])] + seeds[:, None]
        )
        cells = segment_ids(sizes[unfilled]) * NUM_REGISTERS + (
            hashes & (NUM_REGISTERS - 1)
        ).view(np.int64)
        round_mins = np.full(len(unfilled) * NUM_REGISTERS, _EMPTY_SENTINEL, np.uint64)
        np.minimum.at(round_mins, cells.ravel(), hashes.ravel())
        current = min_hashes[unfilled]
        current = min_hashes[unfilled] = np.where(
            current == _EMPTY_SENTINEL, round_mins.reshape(current.shape), current
        )
        unfilled = unfilled[(current == _EMPTY_SENTINEL).any(axis=1)]
        seeds = np.arange(seeds[-1] + 1, 2 * seeds[-1] + 2, dtype=np.uint64)
    fraction, bit_length = np.frexp((min_hashes >> 1 | 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    return ((64 - bit_length) << _MANTISSA_BITS | mantissa).astype(REGISTER_DTYPE)


def estimate_jaccard(
    registers: np.ndarray,
    size: np.ndarray,
    other_registers: np.ndarray,
    other_size: np.ndarray,
) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of equal registers, corrected for collisions."""
    match_rate = np.count_nonzero(registers == other_registers, axis=-1) / NUM_REGISTERS
    collision_rate = _COLLISION_RATE * 4 * size * other_size / (size + other_size) ** 2
    return (match_rate - collision_rate) / (1 - collision_rate)


def link_tile(tile: pa.Table, similarity: SimilarityConfig, band_size: int) -> pa.Table:
    """Return spanning edges ``a``-``b`` for the matches in a tile, always fewer edges than rows.

    Pairs with the same ``component`` (already connected) or ``compared_in`` (already compared) are
    skipped. Other pairs are verified if they share a band and their estimate is high enough.
    """
    nodes = tile["node"].to_numpy()
    compared_in = tile["compared_in"].to_numpy()
    components = tile["component"].to_numpy().copy()
    registers = texts_to_utf8(tile["registers"].combine_chunks())[0].view(
        REGISTER_DTYPE
    )
    registers = registers.reshape(-1, NUM_REGISTERS)
    bands = registers[:, : NUM_REGISTERS - NUM_REGISTERS % band_size].reshape(
        len(nodes), -1, band_size
    )
    band_hashes = bands @ mix64(np.arange(1, band_size + 1, dtype=np.uint64)).astype(
        np.uint32
    )
    sets = _DeltaEncodedSets(tile["shingles"].combine_chunks())
    numerator, denominator = (
        Fraction(similarity.threshold).limit_denominator().as_integer_ratio()
    )

    edges = [np.empty((2, 0), np.int64)]
    for row, batch in _iter_candidate_slices(len(nodes)):
        is_eligible = (components[batch] != components[row]) & (
            compared_in[batch] != compared_in[row]
        )
        candidates = batch.start + np.flatnonzero(is_eligible)
        candidates = candidates[
            (band_hashes[candidates] == band_hashes[row]).any(axis=1)
        ]
        if not len(candidates):
            continue
        size = sets.sizes[row]
        estimates = estimate_jaccard(
            registers[row], size, registers[candidates], sets.sizes[candidates]
        )
        candidates = candidates[estimates >= similarity.least_estimate]
        overlaps = sets.intersections(row, candidates)
        matches = candidates[
            overlaps * denominator
            >= numerator * (size + sets.sizes[candidates] - overlaps)
        ]
        if len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            edges.append(
                np.stack(
                    [
                        np.full(len(first_indices), nodes[row]),
                        nodes[matches[first_indices]],
                    ]
                )
            )
            components[np.isin(components, matched_components)] = components[row]
    return pa.table(list(np.hstack(edges)), names=["a", "b"])


def _iter_candidate_slices(num_rows: int) -> Iterator[tuple[int, slice]]:
    """Yield each row with geometrically growing slices of the preceding rows.

    A match in an early slice lets the caller skip most of the remaining comparisons.
    """
    for row in range(1, num_rows):
        start, end = 0, _INITIAL_CANDIDATES
        while start < row:
            yield row, slice(start, min(end, row))
            start, end = end, 8 * end


class _DeltaEncodedSets:
    """Sets stored as symmetric differences from the majority set, compact for near-duplicates."""

    def __init__(self, sets: pa.Array):
        self.sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        elements = sets.flatten().dictionary_encode().indices.to_numpy()
        is_majority = 2 * np.bincount(elements) > len(sets)
        majority = np.flatnonzero(is_majority)
        self.marked = np.zeros(len(is_majority), bool)
        differences = []
        for members in np.split(elements, lengths_to_offsets(self.sizes)[1:-1]):
            missing = majority[~self._contains(members, majority)]
            differences.append(
                np.concatenate([members[~is_majority[members]], missing])
            )
        self.lengths = np.array([len(delta) for delta in differences])
        self.differences, self.offsets = np.concatenate(
            differences
        ), lengths_to_offsets(self.lengths)

    def intersections(self, row: int, others: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of set ``row`` with each set in ``others``."""
        row_delta = self.differences[self.offsets[row] : self.offsets[row + 1]]
        other_deltas = self.differences[
            concat_ranges(self.offsets[others], self.lengths[others])
        ]
        delta_overlaps = segment_sums(
            self._contains(row_delta, other_deltas),
            lengths_to_offsets(self.lengths[others]),
            np.int64,
        )
        symmetric_diff_sizes = (
            self.lengths[row] + self.lengths[others] - 2 * delta_overlaps
        )
        return (self.sizes[row] + self.sizes[others] - symmetric_diff_sizes) // 2

    def _contains(self, members: np.ndarray, queries: np.ndarray) -> np.ndarray:
        self.marked[members] = True
        found = self.marked[queries]
        self.marked[members] = False
        return found
