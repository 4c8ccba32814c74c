"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

If a run with period ``q`` starts at word ``i``, the suffixes at ``i`` and ``i + q`` have a longest
common prefix (LCP) of at least ``q`` words. Suffixes are merged into disjoint sets by decreasing LCP,
as in Kruskal's algorithm, and each set keeps its positions sorted. Two positions one minimal period
apart become adjacent exactly when their sets merge, so every run is detected once.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    sha2,
    transform,
    when,
)

from crewledger.llm.batches import with_arrow_columns, text_or_empty
from crewledger.llm.words import WordSpans, hash_ngrams, segment_ids, mix64
from crewledger.operators.frames import alias_columns

RUN_FIELDS = ("start", "length", "period")
_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


def find_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3, text: str = "text"
) -> DataFrame:
    """Add each text's ``runs``, sorted by ``start`` and ``period``, and its ``collapsed`` form.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a span of
    ``length`` words that cannot be extended in either direction under its minimal period, with at
    least ``min_words`` words and ``min_repeats`` full periods. Runs may overlap and nest. The
    collapsed text drops everything after each run's first period and joins words with single spaces.

    A null or empty text has no runs and collapses to an empty string. Texts are never truncated, and
    memory use is proportional to the longest one. Each input row, including duplicates, produces one
    output row, so empty input gives empty output. Other columns are preserved unless they share a
    name with an output column. No shuffle is required.
    """
    if min_repeats < 2:
        raise ValueError("a run has at least two periods")

    def process_batch(texts: pa.Array) -> list[pa.Array]:
        words = WordSpans.of(texts)
        runs = _detect_runs(words, min_words, min_repeats)
        return [_group_runs_by_text(runs, words), _collapse_runs(runs, words)]

    return with_arrow_columns(docs, [text_or_empty(text)], process_batch, _SCHEMA)


def strongest_run(runs: Column) -> Column:
    """Return the first run with the highest exact length/period ratio, or null if there are none."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        has_higher_exponent = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_higher_exponent, run).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_exponent)


def run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, strongest run, and digests of its runs and collapsed text."""
    runs_df = find_runs(docs.select("doc_id", "text")).withColumn(
        "best", strongest_run(col("runs"))
    )

    def to_csv_line(run: Column) -> Column:
        return concat(concat_ws(",", *(run[field] for field in RUN_FIELDS)), lit("\n"))

    return runs_df.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        *alias_columns(
            exponent_milli=expr("1000 * best.length div best.period"),
            runs_sha256=sha2(array_join(transform("runs", to_csv_line), ""), 256),
            collapsed_sha256=sha2("collapsed", 256),
        ),
    )


def _detect_runs(words: WordSpans, min_words: int, min_repeats: int) -> np.ndarray:
    """Return stacked run starts, lengths and periods. Starts are word indices across the batch."""
    min_lcp = max(min_words - min_words // min_repeats, 1)
    word_indices, symbols = _find_repeated_segments(words, min_lcp)
    suffixes, lcps = _build_suffix_array(symbols)
    edges = np.flatnonzero(lcps >= min_lcp)
    edges = edges[np.argsort(-lcps[edges], kind="stable")]
    unions = zip(
        *(arr.tolist() for arr in (lcps[edges], suffixes[edges], suffixes[edges + 1]))
    )

    prev_symbols = np.roll(symbols, 1).tolist()
    runs = [
        (left, lcp + right - left, right - left)
        for lcp, left, right in _iter_new_neighbours(unions, len(symbols))
        if prev_symbols[left] != prev_symbols[right]
        and lcp + right - left >= max(min_words, min_repeats * (right - left))
    ]
    starts, lengths, periods = np.array(sorted(runs), np.int64).reshape(-1, 3).T
    return np.stack([word_indices[starts], lengths, periods])


def _find_repeated_segments(
    words: WordSpans, min_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and symbols of words covered by an n-gram that repeats within its text.

    No other word can be part of a run, so each gap is replaced by a unique sentinel symbol. Hashes
    are only a prefilter; equal symbols always mean identical words in the same text.
    """
    text_ids = segment_ids(words.counts)
    ngram_hashes = hash_ngrams(words.hashes(), min_lcp) + mix64(
        text_ids.view(np.uint64)
    )
    sorted_hashes = np.sort(ngram_hashes)
    repeated_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    starts = np.flatnonzero(pc.is_in(ngram_hashes, repeated_hashes))
    word_indices = np.flatnonzero(
        _coverage_mask(starts, starts + min_lcp, len(ngram_hashes))
    )
    symbols = words.spelled(word_indices).dictionary_encode().indices.to_numpy() + (
        text_ids[word_indices] << 32
    )
    breaks = 1 + np.flatnonzero(np.diff(word_indices, append=-1) != 1)
    return np.insert(word_indices, breaks, -1), np.insert(symbols, breaks, -breaks)


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its LCP array by prefix doubling.

    The last symbol must be unique.
    """
    keys, levels = symbols, []
    while True:
        distinct, ranks = np.unique(keys, return_inverse=True)
        if len(distinct) == len(keys):
            break
        keys = (ranks << 32) + np.roll(ranks, -(1 << len(levels)))
        levels.append(ranks.astype(np.int32))
    suffixes = np.argsort(ranks)
    lcps = np.zeros_like(suffixes[1:])
    for level, ranks in reversed(list(enumerate(levels))):
        matches = ranks[suffixes[:-1] + lcps] == ranks[suffixes[1:] + lcps]
        lcps[matches] += 1 << level
    return suffixes, lcps


def _iter_new_neighbours(
    unions: Iterable[tuple], size: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(lcp, left, right)`` for positions a union makes adjacent, if at most ``lcp`` apart.

    Each position references its set's sorted list directly, and sets are merged small-to-large.
    """
    set_by_position = [[position] for position in range(size)]
    for lcp, a, b in unions:
        smaller = set_by_position[a]
        merged = set_by_position[b]
        if len(smaller) > len(merged):
            smaller, merged = merged, smaller
        if len(smaller) < 64:
            for position in smaller:
                insort(merged, position)
        else:
            merged += smaller
            merged.sort()
        for position in smaller:
            index = bisect_left(merged, position)
            for left, right in pairwise(merged[index - (index > 0) : index + 2]):
                if (
                    right - left <= lcp
                    and set_by_position[left] is not set_by_position[right]
                ):
                    yield lcp, left, right
        for position in smaller:
            set_by_position[position] = merged


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    deltas = (
        np.bincount(starts, minlength=size)[:size]
        - np.bincount(ends, minlength=size)[:size]
    )
    return np.cumsum(deltas) > 0


def _group_runs_by_text(runs: np.ndarray, words: WordSpans) -> pa.Array:
    starts, lengths, periods = runs
    offsets = np.searchsorted(starts, words.offsets)
    relative_starts = starts - np.repeat(words.offsets[:-1], np.diff(offsets))
    run_structs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], RUN_FIELDS
    )
    return pa.ListArray.from_arrays(offsets, run_structs)


def _collapse_runs(runs: np.ndarray, words: WordSpans) -> pa.Array:
    starts, lengths, periods = runs
    keep_indices = np.flatnonzero(
        ~_coverage_mask(starts + periods, starts + lengths, words.offsets[-1])
    )
    words_by_text = pa.ListArray.from_arrays(
        np.searchsorted(keep_indices, words.offsets), words.spelled(keep_indices)
    )
    return pc.binary_join(words_by_text, pa.scalar(" ", pa.large_string()))
