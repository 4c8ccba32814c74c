"""Language identification that models each document as a mixture of languages.

Each language is a distribution over the byte n-grams of its words. A document is a sequence of
short single-language spans. Expectation-maximisation (EM) estimates the mixture weights, and a
language is added to a document's mixture only if it improves the log-likelihood by more than a
penalty. A uniform background component absorbs text that no trained language explains.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length, size, struct

from crewledger.llm.batches import (
    SLICE_BYTES,
    with_arrow_columns,
    reduce_partitions,
    text_or_empty,
)
from crewledger.llm.words import (
    EncodedWords,
    hash_byte_ngrams,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from crewledger.operators.frames import total
from crewledger.sources.scratch import materialize

UNDETERMINED_LANGUAGE = "und"
_NGRAM_ORDERS = (2, 3, 4)
_HASH_BITS = 18
_CELL_BYTES = 12
_LABELS_PER_BATCH = 16
_SPAN_WORDS = 4
_EM_STEPS = 30
_CONVERGENCE_TOLERANCE = 1e-3
# Floor each span's log-likelihood so that an unusual name or code cannot rule out a language.
_MIN_LOG_LIKELIHOOD = -20.0
_SCHEMA = (
    "lang_pred string, score double, known_share double, "
    "languages array<struct<lang: string, share: double>>"
)


class LogLikelihoodRatios(NamedTuple):
    """A language's log-probabilities of hashed n-grams, relative to the uniform distribution."""

    buckets: np.ndarray
    values: np.ndarray
    unseen: float

    @classmethod
    def of(cls, buckets: np.ndarray, counts: np.ndarray) -> LogLikelihoodRatios:
        """Apply Witten-Bell smoothing, weighting the uniform prior by the distinct n-gram count."""
        n_types = len(counts)
        normalizer = counts.sum() + len(counts)
        values = np.log((counts * (1 << _HASH_BITS) + n_types) / normalizer).astype(
            np.float32
        )
        return cls(buckets, values, float(np.log(n_types / normalizer)))

    def by_bucket(self) -> np.ndarray:
        """Return a dense array of log-likelihood ratios for all buckets, including unseen ones."""
        log_ratios = np.full(1 << _HASH_BITS, self.unseen, np.float32)
        log_ratios[self.buckets] = self.values
        return log_ratios


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in lexicographic order, with the log-likelihood ratios of each."""

    languages: list[str]
    gains: list[LogLikelihoodRatios]


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    model_bytes: int = 256 << 20,
) -> LanguageModel:
    """Train a model by counting n-grams over the full text of every labelled row.

    Each language stores only its nonzero buckets, so a spurious label is cheap and does not affect
    other languages. Raises ``ValueError`` before collecting if the counts exceed ``model_bytes``.
    Labels whose texts contain no letters are skipped. An empty input gives no languages.
    """
    labelled = docs.select(
        col(label).cast("string").alias("label"), text_or_empty(text)
    ).dropna()
    partial_counts = reduce_partitions(
        labelled, _count_ngrams, "label string, bucket int, n double"
    )
    ngram_counts = (
        partial_counts.groupBy("label", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("label")
    )
    ngram_counts = materialize(
        ngram_counts.agg(collect_list(struct("bucket", "n")).alias("cells")), "grams"
    )
    row_bytes = octet_length("label") + _CELL_BYTES * size("cells")
    n_labels, n_bytes = ngram_counts.agg(F.count("*"), total(row_bytes)).first()
    if n_bytes > model_bytes:
        raise ValueError(
            f"the counts of {n_labels} labels take {n_bytes} bytes; "
            f"clean the column {label} or raise model_bytes"
        )
    labels, counts = ngram_counts.toArrow().sort_by("label").columns
    log_ratios = [
        LogLikelihoodRatios.of(
            *(field.to_numpy() for field in label_counts.values.flatten())
        )
        for label_counts in counts
    ]
    return LanguageModel(labels.to_pylist(), log_ratios)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 6.0
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``known_share`` and ``languages`` (by descending share).

    Each additional language must improve the log-likelihood by ``penalty`` nats plus half the log
    of the span count. ``score`` is the share of ``lang_pred`` times the probability that its spans
    are in that language. ``known_share`` is the combined share of all trained languages. Ties go
    to the lexicographically first label.

    Null texts and texts without letters get ``und`` with a score and known share of 0. If the model
    has no languages, every text is ``und`` and texts with letters get a null known share. All spans
    are scored, regardless of text length.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    slice_bytes = SLICE_BYTES * 8 // max(len(model.languages), 8)

    def identify(texts: pa.Array) -> Iterator[tuple]:
        return zip(*_identify_batch(texts, broadcast_model.value, penalty))

    return with_arrow_columns(
        docs, [text_or_empty(text)], identify, _SCHEMA, slice_bytes
    )


def _count_ngrams(slices: Iterator[list[pa.Array]]) -> Iterator[list]:
    counts_by_label = defaultdict(lambda: np.zeros(1 << _HASH_BITS))

    def flush_counts() -> Iterator[list]:
        while counts_by_label:
            label, counts = counts_by_label.popitem()
            nonzero_buckets = np.flatnonzero(counts)
            yield [
                pa.repeat(label, len(nonzero_buckets)),
                nonzero_buckets,
                counts[nonzero_buckets],
            ]

    for labels, texts in slices:
        for label in labels.unique():
            words = _extract_words_with_letters(texts.filter(pc.equal(labels, label)))
            for buckets, offsets in _hash_ngrams(words):
                weights = np.repeat(words.frequencies(), np.diff(offsets))
                counts_by_label[label.as_py()] += np.bincount(
                    buckets, weights, 1 << _HASH_BITS
                )
            if len(counts_by_label) > _LABELS_PER_BATCH:
                yield from flush_counts()
    yield from flush_counts()


def _identify_batch(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> list[tuple]:
    words = _extract_words_with_letters(texts)
    results = [
        (UNDETERMINED_LANGUAGE, 0.0, None if count else 0.0, [])
        for count in words.counts
    ]
    if not model.languages or not len(words.codes):
        return results
    log_likelihoods, span_counts = _span_log_likelihoods(words, model)
    nonempty_rows = np.flatnonzero(span_counts)
    spans = _SpanLikelihoods(np.exp(log_likelihoods), span_counts[nonempty_rows])
    shares = spans.select(penalty)

    known_shares = shares[:-1]
    fallback_langs = segment_sums(log_likelihoods[:-1], spans.offsets).argmax(axis=0)
    top_langs = np.where(
        known_shares.any(axis=0), known_shares.argmax(axis=0), fallback_langs
    )
    weighted = np.repeat(shares, spans.counts, axis=1) * spans.likelihoods
    top_posteriors = weighted[
        np.repeat(top_langs, spans.counts), np.arange(spans.offsets[-1])
    ] / weighted.sum(0)
    log_evidence = segment_sums(log_likelihoods * top_posteriors, spans.offsets)
    odds = np.exp(log_evidence - log_evidence.max(axis=0))
    scores = (shares * odds / odds.sum(axis=0))[
        top_langs, np.arange(len(top_langs))
    ].clip(0, 1)

    for row, lang_index, score, mixture in zip(
        nonempty_rows, top_langs, scores.tolist(), known_shares.T.tolist()
    ):
        lang_shares = sorted(
            (p for p in zip(model.languages, mixture) if p[1]), key=lambda p: -p[1]
        )
        results[row] = (
            model.languages[lang_index],
            score,
            min(sum(mixture), 1.0),
            lang_shares,
        )
    return results


class _SpanLikelihoods:
    """Likelihoods indexed by mixture component and span. ``counts`` holds spans per document."""

    def __init__(self, likelihoods: np.ndarray, counts: np.ndarray):
        self.likelihoods = likelihoods
        self.counts = counts
        self.offsets = lengths_to_offsets(counts)

    def select(self, penalty: float) -> np.ndarray:
        """Return mixture weights by component and document, using greedy forward selection.

        Components are added in descending weight order while the penalized log-likelihood improves.
        """
        n_components = len(self.likelihoods)
        full_shares = self.fit(
            np.full((n_components, len(self.counts)), 1 / n_components, np.float32)
        )
        ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
        best_shares = (ranks == 0).astype(np.float32)
        best_scores = self.log_likelihood(best_shares)
        active_docs = np.arange(len(self.counts))
        for rank in range(1, n_components):
            # A component with far less than one expected span cannot offset its penalty.
            expected_spans = (full_shares * (ranks == rank)).sum(axis=0) * self.counts
            active_docs = active_docs[expected_spans[active_docs] > 0.1]
            if not len(active_docs):
                break
            spans = self.of(active_docs)
            shares = spans.fit((full_shares * (ranks <= rank))[:, active_docs])
            scores = spans.log_likelihood(shares) - rank * (
                penalty + np.log(spans.counts) / 2
            )
            improved = scores > best_scores[active_docs]
            active_docs = active_docs[improved]
            best_shares[:, active_docs], best_scores[active_docs] = (
                shares[:, improved],
                scores[improved],
            )
        return best_shares

    def fit(self, initial_shares: np.ndarray) -> np.ndarray:
        """Fit the mixture weights with EM, checking convergence separately for each document."""
        shares = initial_shares.copy()
        spans = self
        active_docs = np.arange(len(self.counts))
        for _ in range(_EM_STEPS):
            weighted = (
                np.repeat(shares[:, active_docs], spans.counts, axis=1)
                * spans.likelihoods
            )
            updated = (
                segment_sums(weighted / weighted.sum(axis=0), spans.offsets)
                / spans.counts
            )
            unconverged = np.flatnonzero(
                np.abs(updated - shares[:, active_docs]).max(axis=0)
                > _CONVERGENCE_TOLERANCE
            )
            shares[:, active_docs] = updated
            if not len(unconverged):
                break
            spans = spans.of(unconverged)
            active_docs = active_docs[unconverged]
        return shares

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        mixture_likelihoods = (
            np.repeat(shares, self.counts, axis=1) * self.likelihoods
        ).sum(axis=0)
        return segment_sums(np.log(mixture_likelihoods), self.offsets, np.float64)

    def of(self, doc_indices: np.ndarray) -> _SpanLikelihoods:
        span_indices = concat_ranges(
            self.offsets[doc_indices], self.counts[doc_indices]
        )
        return _SpanLikelihoods(
            self.likelihoods.take(span_indices, axis=1), self.counts[doc_indices]
        )


def _span_log_likelihoods(
    words: EncodedWords, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihoods by component and span, and the number of spans in each text.

    Log-likelihoods are relative to each span's most likely component.
    """
    word_scores = np.zeros((len(model.languages) + 1, len(words.distinct)), np.float32)
    ngrams = list(_hash_ngrams(words))
    for row, log_ratios in zip(
        word_scores, map(LogLikelihoodRatios.by_bucket, model.gains)
    ):
        for buckets, offsets in ngrams:
            row += segment_sums(log_ratios.take(buckets), offsets) / len(_NGRAM_ORDERS)
    counts = -(-words.counts // _SPAN_WORDS)
    starts = words.offsets[segment_ids(counts)] + _SPAN_WORDS * concat_ranges(
        np.zeros_like(counts), counts
    )
    span_scores = segment_sums(
        word_scores.take(words.codes, axis=1), np.append(starts, len(words.codes))
    )
    return (
        np.maximum(span_scores - span_scores.max(axis=0), _MIN_LOG_LIKELIHOOD),
        counts,
    )


def _extract_words_with_letters(texts: pa.Array) -> EncodedWords:
    words = EncodedWords.of(texts)
    return words.only(np.asarray(pc.match_substring_regex(words.distinct, r"\pL")))


def _hash_ngrams(words: EncodedWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lowercased = pc.utf8_lower(words.distinct).cast(pa.string())
    padded = pc.binary_join_element_wise("", lowercased, "", " ")
    return (hash_byte_ngrams(padded, order, _HASH_BITS) for order in _NGRAM_ORDERS)
