"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. The
automaton's alphabet is the benchmark vocabulary, so match positions are word indices.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    octet_length,
    sha2,
    struct,
)

from crewledger.llm.automaton import NO_SYMBOL, Automaton
from crewledger.llm.batches import (
    with_arrow_columns,
    reduce_partitions,
    text_or_empty,
    unique_column_name,
)
from crewledger.llm.bloom import bloom_left_join
from crewledger.llm.key_filter import KeyFilter
from crewledger.llm.words import (
    EncodedWords,
    WordSpans,
    utf8_to_texts,
    hash_ngrams,
    segment_ids,
    texts_to_utf8,
)
from crewledger.operators.frames import alias_columns, total
from crewledger.sources.scratch import materialize, materialize_with_cleanup

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
# Fixed per-item overhead, so that the size limit also applies to a benchmark of empty items.
_ITEM_BYTES = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    automaton_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans``, describing benchmark window matches.

    A window is ``window`` consecutive words from one of an item's ``item_texts`` columns, such as its
    question or answer, or the entire text if it is shorter. ``spans`` are the maximal runs of matched
    words, with end-exclusive code point offsets into the original text. ``item_ids`` are deduplicated
    and sorted as strings. Documents and items are never truncated, and those that are null or have no
    words match nothing. An item with a null id still matches but is omitted from ``item_ids``.

    A single broadcast automaton scans the corpus once, with no shuffle. It needs about five times the
    benchmark's size in memory per Python worker, so a benchmark larger than ``automaton_bytes`` is not
    broadcast. Its windows are instead joined with the corpus windows, which gives the same result and
    still avoids shuffling or copying the document text.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    exploded_texts = explode(array(*map(text_or_empty, item_texts)))
    items = benchmark.select(
        col(item_id).cast("string").alias("id"), exploded_texts.alias("text")
    )
    item_size = octet_length(concat_ws(" ", "id", "text")) + _ITEM_BYTES
    if items.agg(total(item_size)).first()[0] > automaton_bytes:
        return _find_contamination_by_join(docs, text, items, window)
    matcher = docs.sparkSession.sparkContext.broadcast(
        _WindowMatcher(items.toArrow(), window)
    )
    return with_arrow_columns(
        docs,
        [text_or_empty(text)],
        lambda texts: zip(*matcher.value.scan(texts)),
        _SCHEMA,
    )


class _WindowMatcher:
    def __init__(self, items: pa.Table, window: int):
        words = EncodedWords.of(_normalize_texts(items["text"].combine_chunks()))
        self.item_ids = items["id"].combine_chunks()
        self.vocabulary = words.distinct
        pa.default_memory_pool().release_unused()
        self.automaton = Automaton(words.codes, words.offsets, window)

    def scan(self, texts: pa.Array) -> list[tuple]:
        words = EncodedWords.of(_normalize_texts(texts))
        # This argument order builds the hash table from the batch rather than from the benchmark.
        batch_codes = (
            pc.index_in(self.vocabulary, words.distinct).fill_null(-1).to_numpy()
        )
        symbols = np.full(len(words.distinct) + 1, NO_SYMBOL)
        symbols[batch_codes] = np.arange(len(batch_codes))
        delimited_symbols = np.insert(
            symbols.take(words.codes), words.offsets[1:], NO_SYMBOL
        )
        matches = self.automaton.matches(delimited_symbols)

        order = np.argsort(matches.firsts)
        starts = words.offsets + np.arange(len(words.offsets))
        bounds = matches.firsts[order].searchsorted(starts)
        results = [(n_words, 0, [], []) for n_words in words.counts.tolist()]
        for row in np.flatnonzero(np.diff(bounds)):
            row_matches = order[bounds[row] : bounds[row + 1]]
            hits = (
                np.stack(
                    [matches.firsts[row_matches], matches.ends[row_matches]], axis=1
                )
                - starts[row]
            )
            ids = self.item_ids.take(
                self.automaton.sequences_of(matches.states[row_matches])
            )
            results[row] = _build_result_row(
                texts[row].as_py(), hits.tolist(), ids.to_pylist()
            )
        return results


def _find_contamination_by_join(
    docs: DataFrame, text: str, items: DataFrame, window: int
) -> DataFrame:
    """Shuffle only windows that pass the benchmark's key filter, then join hits back on text digest."""
    digest_col, hits_col = (
        unique_column_name(docs, name) for name in ("_digest", "_hits")
    )
    docs = docs.withColumn(digest_col, sha2(text_or_empty(text), 256))

    def find_hits_by_digest() -> DataFrame:
        windows = materialize(
            _extract_passages(items, window, None), "benchmark-windows"
        )
        widths = windows.agg(collect_set(expr("end - first"))).first()[0]
        texts = docs.select(digest_col, text_or_empty(text))
        candidates = (
            _extract_passages(texts, window, (widths, KeyFilter.of(windows)))
            .drop("key")
            .distinct()
        )
        matches = candidates.join(
            windows.selectExpr("passage", "id AS item").distinct(), "passage"
        )
        agg_cols = alias_columns(
            places=collect_set(array("first", "end")), items=collect_set("item")
        )
        return matches.groupBy(col("id").alias(digest_col)).agg(
            struct(*agg_cols).alias(hits_col)
        )

    def build_results(texts: pa.Array, hits: pa.Array) -> Iterator[tuple]:
        word_counts = WordSpans.of(_normalize_texts(texts)).counts
        for doc, n_words, hit in zip(texts, word_counts, hits.to_pylist()):
            yield (
                _build_result_row(doc.as_py(), *hit.values())
                if hit
                else (n_words, 0, [], [])
            )

    df = bloom_left_join(
        docs,
        materialize_with_cleanup(find_hits_by_digest, "benchmark-hits"),
        digest_col,
    )
    df = with_arrow_columns(
        df,
        [text_or_empty(text), col(hits_col)],
        lambda *cols: zip(*build_results(*cols)),
        _SCHEMA,
    )
    return df.drop(digest_col, hits_col)


def _extract_passages(
    df: DataFrame, window: int, prefilter: tuple[list, KeyFilter] | None
) -> DataFrame:
    """Extract all windows from (id, text) rows, or only n-grams matching ``prefilter``'s widths and keys."""
    broadcast_prefilter = df.sparkSession.sparkContext.broadcast(prefilter)

    def extract_partition(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        for ids, texts in batches:
            words = WordSpans.of(_normalize_texts(texts))
            hashes = words.hashes()
            word_rows = segment_ids(words.counts)
            row_widths = words.counts.clip(1, window)
            widths, key_filter = broadcast_prefilter.value or (
                np.unique(row_widths),
                None,
            )
            for width in widths:
                ngrams = hash_ngrams(hashes, width)
                starts = (
                    np.flatnonzero(row_widths[word_rows] == width)
                    if key_filter is None
                    else key_filter.find(ngrams)
                )
                starts = starts[starts + width <= words.offsets[word_rows[starts] + 1]]
                ngram_words = [
                    words.spelled(starts + offset) for offset in range(width)
                ]
                passage = pc.binary_join_element_wise(
                    *ngram_words, pa.scalar(" ", pa.large_string())
                )
                first = starts - words.offsets[word_rows[starts]]
                key = ngrams[starts].view(np.int64)
                yield [ids.take(word_rows[starts]), passage, key, first, first + width]

    return reduce_partitions(
        df,
        extract_partition,
        "id string, passage string, key long, first long, end long",
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    data, offsets = texts_to_utf8(texts)
    return utf8_to_texts(
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8), offsets
    )


def _build_result_row(
    text: str, hits: list[list[int]], item_ids: Iterable[str | None]
) -> tuple:
    runs: list[list[int]] = []
    for first, end in sorted(hits):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([first, end])
    word_offsets = np.fromiter(
        map(re.Match.span, _WORD_PATTERN.finditer(text)), (np.int64, 2)
    )
    spans = [
        (first, end, word_offsets[first, 0], word_offsets[end - 1, 1])
        for first, end in runs
    ]
    n_hit = sum(end - first for first, end in runs)
    return len(word_offsets), n_hit, sorted(set(item_ids) - {None}), spans
