"""Vectorized tokenization, hashing and ragged-array operations for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Appended to each text so that an 8-byte read from the start of any word stays in bounds.
_PADDING = "\n" * 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Lowercase A-Z, split on ASCII whitespace and dictionary-encode the words."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = tokens.flatten().dictionary_encode()
        offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
        words = cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)
        return words.only(pc.binary_length(words.distinct).to_numpy() > 0)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def only(self, mask: np.ndarray) -> EncodedWords:
        """Filter each text to the words selected by ``mask``, a boolean array over ``distinct``."""
        indices = np.flatnonzero(mask[self.codes])
        return EncodedWords(
            self.distinct, self.codes[indices], np.searchsorted(indices, self.offsets)
        )

    def frequencies(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, deterministic across processes."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]


@dataclass(frozen=True)
class WordSpans:
    """Words as byte spans of ``data``, which is cheaper than encoding when only hashes are needed.

    Word ``i`` spans ``edges[2 * i]`` to ``edges[2 * i + 1]``, and text ``t`` contains the words from
    ``offsets[t]`` to ``offsets[t + 1]``. Every text is followed by a line feed.
    """

    data: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSpans:
        """Split on ASCII whitespace, preserving case."""
        padding, separator = (pa.scalar(text, texts.type) for text in (_PADDING, ""))
        data, text_offsets = texts_to_utf8(
            pc.binary_join_element_wise(texts, padding, separator)
        )
        in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls(data, edges, np.searchsorted(edges, text_offsets) // 2)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices``. The index one past the last word gives an empty string."""
        words_and_gaps = utf8_to_texts(
            self.data, np.append(self.edges, [len(self.data)] * 2)
        )
        return words_and_gaps.take(2 * indices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, deterministic across processes."""
        starts = self.edges[::2].copy()
        lengths = self.edges[1::2] - starts
        hashes = self._eight_bytes(starts, lengths) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        counts = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        tail_hashes = self._eight_bytes(
            starts[word_ids] + byte_offsets, lengths[word_ids] - byte_offsets
        )
        hashes[long_words] += segment_sums(
            mix64(tail_hashes + byte_offsets.view(np.uint64)),
            lengths_to_offsets(counts),
        )
        return hashes

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=1
        )
        excess_bits = (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
        return mix64(uint64_windows[starts] << excess_bits)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each word, zero-padding past the end."""
    ngram_hashes = hashes.copy()
    for step in range(1, length):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes[:-step] += hashes[step:]
    return ngram_hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment of the last axis. Segments must cover the axis; empty ones sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype or values.dtype)
    sums[..., non_empty] = np.add.reduceat(
        values, offsets[non_empty], axis=-1, dtype=sums.dtype
    )
    return sums


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order. Sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def texts_to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the byte offsets of each text."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def utf8_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of ``texts_to_utf8``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_byte_ngrams(
    texts: pa.Array, order: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``bits``-bit hashes of byte n-grams, and per-text offsets. ``order`` is at most 7."""
    data, offsets = texts_to_utf8(texts)
    counts = np.maximum(np.diff(offsets) - order + 1, 0)
    packed = np.full(max(len(data) - order + 1, 0), order, np.uint64)
    for step in range(order):
        packed <<= 8
        packed |= data[step : step + len(packed)]
    buckets = (mix64(packed) >> (64 - bits)).view(np.int64)
    return buckets[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)
