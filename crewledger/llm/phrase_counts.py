"""Corpus scans that count selected phrases in a DataFrame with ``lang`` and ``text`` columns.

Texts are ASCII-lowercased, split into segments at punctuation and line breaks, and tokenized into
words at spaces and tabs. A phrase is a word n-gram within one segment, and its ``key`` is a hash of
its words and language. Key filters select what a scan counts, so false positives only add rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.llm.batches import reduce_partitions
from crewledger.llm.key_filter import KeyFilter
from crewledger.llm.words import (
    WordSpans,
    utf8_to_texts,
    hash_ngrams,
    segment_ids,
    texts_to_utf8,
)

_SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_NORMALIZATION_TABLE = bytes(
    ord("\n") if byte in _SEGMENT_DELIMITERS else byte for byte in range(256)
).lower()
_SLICE_BYTES = 4 << 20
_SPACE, _LINE_FEED = (pa.scalar(text, pa.large_string()) for text in " \n")


def count_words(corpus: DataFrame) -> DataFrame:
    """Return the count ``f`` per ``lang`` and unigram ``phrase``; the empty phrase is the total."""

    def count_batch(segments: _SegmentedWords, _: None) -> Iterator[list]:
        words = segments.words
        yield [segments.langs, [""] * len(segments.langs), words.counts]
        encoded = words.spelled(np.arange(words.offsets[-1])).dictionary_encode()
        packed_keys = (segments.lang_of_word << 32) + encoded.indices.to_numpy()
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        unigrams = encoded.dictionary.take(packed_keys & 0xFFFFFFFF)
        yield [segments.langs.dictionary.take(packed_keys >> 32), unigrams, counts]

    return _sum_partial_counts(
        _scan_corpus(corpus, None, count_batch, "lang string, phrase string, f long")
    )


def count_phrases(
    corpus: DataFrame, phrase_filter: KeyFilter, lengths: range
) -> DataFrame:
    """Return the count ``f`` per ``lang`` and matching ``phrase`` of the given word lengths."""

    def count_batch(segments: _SegmentedWords, key_filter: KeyFilter) -> Iterator[list]:
        for length in lengths:
            yield segments.grouped(segments.find(key_filter, length), length)

    return _sum_partial_counts(
        _scan_corpus(
            corpus, phrase_filter, count_batch, "lang string, phrase string, f long"
        )
    )


def count_with_neighbours(
    corpus: DataFrame, filters_by_length: Mapping[int, KeyFilter]
) -> DataFrame:
    """Count phrases like ``count_phrases``, with one filter per length, and add ``is_attached``.

    A phrase is attached if it is always preceded by the same word or always followed by the same word.
    """

    def count_batch(
        segments: _SegmentedWords, filters: Mapping[int, KeyFilter]
    ) -> Iterator[list]:
        sentinel = len(segments.room)
        for length, key_filter in filters.items():
            starts = segments.find(key_filter, length)
            before = np.where(segments.room[starts - 1] > 1, starts - 1, sentinel)
            after = np.where(segments.room[starts] > length, starts + length, sentinel)
            yield segments.grouped(starts, length, before=before, after=after)

    sides = ("before", "after")
    min_max_type = "struct<min: string, max: string>"
    schema = f"lang string, phrase string, f long, before {min_max_type}, after {min_max_type}"
    is_constant = [
        (F.min(f"{s}.min") == F.max(f"{s}.max")) & (F.min(f"{s}.min") != "")
        for s in sides
    ]
    return _sum_partial_counts(
        _scan_corpus(corpus, filters_by_length, count_batch, schema),
        (is_constant[0] | is_constant[1]).alias("is_attached"),
    )


def count_extensions(
    corpus: DataFrame, prefix_filter: KeyFilter, length: int
) -> DataFrame:
    """Return the ``key`` and count ``f`` of each one-word extension of a ``length``-word prefix.

    Nearly all extensions are rare, so their text is not materialized. Hash collisions inflate counts.
    """

    def count_batch(
        segments: _SegmentedWords, key_filter: KeyFilter
    ) -> Iterator[Iterable]:
        starts = segments.find(key_filter, length)
        extension_keys = hash_ngrams(segments.hashes, length + 1)[
            starts[segments.room[starts] > length]
        ]
        yield np.unique(extension_keys.view(np.int64), return_counts=True)

    partial_counts = _scan_corpus(
        corpus, prefix_filter, count_batch, "key long, f long"
    )
    return partial_counts.groupBy("key").agg(F.sum("f").alias("f"))


def pieces_with(corpus: DataFrame, words: KeyFilter) -> DataFrame:
    """Filter the corpus to the segments that contain at least one word matching ``words``."""

    def filter_batch(
        segments: _SegmentedWords, key_filter: KeyFilter
    ) -> Iterator[list]:
        yield [segments.langs, segments.texts_around(segments.find(key_filter, 1))]

    return _scan_corpus(corpus, words, filter_batch, "lang string, text string").filter(
        "text != ''"
    )


def build_phrase_filter(phrases: DataFrame) -> KeyFilter:
    """Build a key filter from ``lang`` and ``phrase`` pairs. Phrases must not be empty."""

    def compute_keys(segments: _SegmentedWords, _: None) -> Iterator[list]:
        for length in np.unique(segments.words.counts):
            starts = segments.words.offsets[:-1][segments.words.counts == length]
            yield [hash_ngrams(segments.hashes, length)[starts].view(np.int64)]

    return KeyFilter.of(
        _scan_corpus(phrases.select("lang", "phrase"), None, compute_keys, "key long")
    )


def _scan_corpus(
    corpus: DataFrame, filters: object, process_batch: Callable, schema: str
) -> DataFrame:
    broadcast_filters = corpus.sparkSession.sparkContext.broadcast(filters)

    def scan_partition(batches: Iterator[list[pa.Array]]) -> Iterator[Iterable]:
        for langs, texts in batches:
            yield from process_batch(
                _SegmentedWords(langs, texts), broadcast_filters.value
            )

    return reduce_partitions(corpus, scan_partition, schema, _SLICE_BYTES)


def _sum_partial_counts(partial_counts: DataFrame, *others: Column) -> DataFrame:
    return partial_counts.groupBy("lang", "phrase").agg(F.sum("f").alias("f"), *others)


class _SegmentedWords:
    """A tokenized batch of texts. ``room[i]`` counts the words from ``i`` to its segment's end."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        data, offsets = texts_to_utf8(texts)
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        self.langs = langs.dictionary_encode()
        self.words = WordSpans.of(utf8_to_texts(normalized, offsets))
        self.lang_of_word = np.repeat(
            self.langs.indices.to_numpy().astype(int), self.words.counts
        )
        seeds = [
            xxhash.xxh3_64_intdigest(lang.as_buffer()) for lang in self.langs.dictionary
        ]
        self.hashes = self.words.hashes() + np.array(seeds, np.uint64).take(
            self.lang_of_word
        )

        ends = np.searchsorted(
            self.words.edges[::2], np.flatnonzero(self.words.data == ord("\n"))
        )
        self.bounds = np.append(0, ends[np.diff(ends, prepend=0) > 0])
        self.room = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            self.bounds[-1]
        )

    def find(self, key_filter: KeyFilter, length: int) -> np.ndarray:
        """Return the start indices of the ``length``-word phrases that match the filter."""
        starts = key_filter.find(hash_ngrams(self.hashes, length))
        return starts[self.room[starts] >= length]

    def grouped(
        self, starts: np.ndarray, length: int, **neighbours: np.ndarray
    ) -> list[pa.Array]:
        """Group by language and phrase, returning counts and the min and max neighbouring words."""
        words = [self.words.spelled(starts + offset) for offset in range(length)]
        columns = {
            name: self.words.spelled(indices) for name, indices in neighbours.items()
        }
        columns["lang"] = self.lang_of_word[starts]
        columns["phrase"] = pc.binary_join_element_wise(*words, _SPACE)
        groups = pa.table(columns).group_by(["lang", "phrase"], use_threads=False)
        aggregated = groups.aggregate(
            [([], "count_all"), *((name, "min_max") for name in neighbours)]
        )
        lang_ids, *other_columns = (
            column.combine_chunks() for column in aggregated.columns
        )
        return [self.langs.dictionary.take(lang_ids), *other_columns]

    def texts_around(self, word_indices: np.ndarray) -> pa.Array:
        """Rebuild each text from only the segments that contain one of the given words."""
        word_segment_ids = segment_ids(np.diff(self.bounds))
        segment_mask = np.zeros(len(self.bounds) - 1, bool)
        segment_mask[word_segment_ids[word_indices]] = True
        selected_words = np.flatnonzero(segment_mask[word_segment_ids])
        segment_starts = self.bounds[:-1][segment_mask]
        offsets = np.append(
            np.searchsorted(selected_words, segment_starts), len(selected_words)
        )
        segments = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.words.spelled(selected_words)),
            _SPACE,
        )
        segments_by_text = pa.ListArray.from_arrays(
            np.searchsorted(segment_starts, self.words.offsets), segments
        )
        return pc.binary_join(segments_by_text, _LINE_FEED)
