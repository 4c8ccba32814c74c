"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features over words, bytes and word recurrence
distances. The latter capture repetition, which binary features would otherwise lose. Features are
scaled by their log-count ratio between high- and low-quality texts, then L2-normalized. A linear
model with hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008), and Platt scaling
on held-out rows converts its margins to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from crewledger.llm.batches import with_arrow_columns, reduce_partitions, text_or_empty
from crewledger.llm.words import (
    EncodedWords,
    utf8_to_texts,
    hash_byte_ngrams,
    segment_ids,
    segment_sums,
    mix64,
    sorted_distinct,
)
from crewledger.sources.scratch import materialize

_HASH_BITS = 20
_SLICE_BYTES = 1 << 18
_BYTE_NGRAM_ORDER = 3
_RECURRENCE_ORDERS = (3, 4, 5, 6)
_RECURRENCE_WINDOW = 8
_CALIBRATION_FOLDS = 5
_MARGIN_DIGITS = 2
_MAX_EPOCHS = 100
_TOLERANCE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights. The score is ``sigmoid(slope * margin + shift)``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's signed margin relative to the separating hyperplane."""
        features, values, offsets = _vectorize(texts, self.ratios)
        return (
            segment_sums(values * self.weights[features], offsets, np.float64)
            + self.bias
        )


def train_classifier(
    examples: DataFrame,
    label_col: str = "label",
    text_col: str = "text",
    cost: float = 1.0,
    sample_rows: int = 20_000,
    sample_bytes: int = 16 << 20,
    sample_text_bytes: int = 1 << 20,
) -> QualityModel:
    """Train on rows labelled 1 (high quality) or 0 (low quality), ignoring all other rows.

    Feature counting and calibration together use all rows. The SVM is fitted in a single task on a
    random sample of at most ``sample_rows`` rows and ``sample_bytes`` of text. Texts larger than
    ``sample_text_bytes`` are counted but not sampled, so that no single text dominates the sample.
    Texts are deduplicated per label, and nulls are treated as empty. With no rows, every score is 0.5.
    """
    labelled_df = examples.select(
        text_or_empty(text_col), col(label_col).cast("int")
    ).toDF("text", "label")
    labelled_df = labelled_df.filter(col("label").isin(0, 1)).withColumn(
        "draw", xxhash64("text", "label")
    )
    labelled_df = materialize(labelled_df.dropDuplicates(["draw"]), "quality-examples")
    is_holdout = pmod("draw", _CALIBRATION_FOLDS) == 0
    ratios = _log_count_ratios(labelled_df.filter(~is_holdout))
    eligible_df = labelled_df.filter(
        ~is_holdout & (octet_length("text") <= sample_text_bytes)
    )
    sample_df = _bounded_sample(eligible_df, sample_rows, sample_bytes)
    return _calibrate(_fit_svm(sample_df, ratios, cost), labelled_df.filter(is_holdout))


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, computed on the full text without truncation.

    Null and empty texts are scored from the bias term alone.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list:
        model = broadcast_model.value
        return [_sigmoid(model.slope * model.margins(texts) + model.shift)]

    return with_arrow_columns(
        docs, [text_or_empty(text_col)], score_batch, "score double", _SLICE_BYTES
    )


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    signs: list[int],
    num_features: int,
    cost: float,
) -> np.ndarray:
    """Minimize ``|w|^2 / 2 + cost * sum of hinge losses`` and return the weights, with the bias last.

    Each sparse vector is a pair of distinct feature indices and their values. Each sign is 1 or -1.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = [0.0] * len(vectors)
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(vectors)).tolist():
            features, values = vectors[i]
            gradient = signs[i] * (weights.take(features) @ values + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[features] += step * signs[i] * values
                bias += step * signs[i]
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return np.append(weights, bias)


def _extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct feature indices and per-text offsets. Only byte n-grams are case-sensitive."""
    words = EncodedWords.of(texts)
    hashes = words.hashes()
    text_ids = segment_ids(words.counts)
    bigram_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
    bigram_hashes = mix64(mix64(hashes[bigram_starts]) + hashes[bigram_starts + 1])
    keys = [
        text_ids << _HASH_BITS | (hashes >> (64 - _HASH_BITS)).view(np.int64),
        text_ids[bigram_starts] << _HASH_BITS
        | (bigram_hashes >> (64 - _HASH_BITS)).view(np.int64),
    ]
    ngram_inputs = [
        (texts, _BYTE_NGRAM_ORDER),
        *product(_encode_recurrences(words), _RECURRENCE_ORDERS),
    ]
    for sequences, order in ngram_inputs:
        ngram_hashes, offsets = hash_byte_ngrams(sequences, order, _HASH_BITS)
        keys.append(segment_ids(np.diff(offsets)) << _HASH_BITS | ngram_hashes)
    # A batch has few enough texts for the keys to fit in 32 bits, which sort twice as fast.
    keys = sorted_distinct(np.concatenate(keys).astype(np.uint32)).astype(np.int64)
    return keys & (1 << _HASH_BITS) - 1, np.searchsorted(
        keys, np.arange(len(texts) + 1) << _HASH_BITS
    )


def _encode_recurrences(words: EncodedWords) -> list[pa.Array]:
    """Return two one-byte-per-word encodings: distance to the last occurrence and a repeat flag."""
    word_keys = segment_ids(words.counts) * len(words.distinct) + words.codes
    distances = np.zeros(len(word_keys), np.uint8)
    for distance in range(_RECURRENCE_WINDOW, 0, -1):
        distances[distance:][word_keys[distance:] == word_keys[:-distance]] = distance
    flags = np.minimum(distances, 1) + 2 * _RECURRENCE_WINDOW
    return [utf8_to_texts(symbols, words.offsets) for symbols in (distances, flags)]


def _vectorize(
    texts: pa.Array, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features, offsets = _extract_binary_features(texts)
    values = ratios[features]
    norms = np.sqrt(segment_sums(values * values, offsets)).clip(1e-6)
    return features, values / np.repeat(norms, np.diff(offsets)), offsets


def _log_count_ratios(df: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        totals = np.zeros(2 << _HASH_BITS, np.int64)
        for texts, labels in batches:
            features, offsets = _extract_binary_features(texts)
            np.add.at(
                totals,
                np.repeat(labels.to_numpy(), np.diff(offsets)) << _HASH_BITS | features,
                1,
            )
        yield [np.flatnonzero(totals), totals[totals > 0]]

    partial_counts = reduce_partitions(
        df.select("text", "label"), count_partition, "cell int, n long", _SLICE_BYTES
    )
    sparse_counts = partial_counts.groupBy("cell").sum("n").toArrow()
    counts = np.bincount(
        sparse_counts[0].to_numpy(), sparse_counts[1].to_numpy(), 2 << _HASH_BITS
    ).reshape(2, -1)
    # Scale smoothing by class size so that a feature unseen in both classes has a log ratio of 0.
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    negative_freqs, positive_freqs = counts / class_totals + 1 / class_totals.min()
    return np.log(positive_freqs / negative_freqs).astype(np.float32)


def _bounded_sample(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Return the rows with the lowest ``draw`` hashes, up to the row and byte limits."""
    candidates = (
        df.select("draw", octet_length("text"))
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    sample_hashes = candidates[0].to_numpy()[
        np.cumsum(candidates[1].to_numpy()) <= max_bytes
    ]
    return df.filter(
        col("draw") <= int(sample_hashes[-1]) if len(sample_hashes) else lit(False)
    )


def _fit_svm(sample_df: DataFrame, ratios: np.ndarray, cost: float) -> QualityModel:
    def fit_partition(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        vectors, signs = [], []
        for texts, labels in batches:
            features, values, offsets = _vectorize(texts, ratios)
            split_points = offsets[1:-1]
            vectors += zip(
                np.split(features.astype(np.int32), split_points),
                np.split(values, split_points),
            )
            signs += [2 * label - 1 for label in labels.to_pylist()]
        yield [
            [
                dual_coordinate_descent(vectors, signs, len(ratios), cost)
                .astype("<f4")
                .tobytes()
            ]
        ]

    sorted_df = (
        sample_df.repartition(1).sortWithinPartitions("draw").select("text", "label")
    )
    solution = reduce_partitions(
        sorted_df, fit_partition, "weights binary", _SLICE_BYTES
    ).first()
    weights = (
        np.frombuffer(solution.weights, "<f4")
        if solution
        else np.zeros(len(ratios) + 1)
    )
    return QualityModel(ratios, weights[:-1], float(weights[-1]))


def _calibrate(model: QualityModel, holdout_df: DataFrame) -> QualityModel:
    """Fit a logistic regression to a histogram of margins. A weak prior handles scarce data."""
    broadcast_model = holdout_df.sparkSession.sparkContext.broadcast(model)
    margin_bin = F.round(greatest(least("margin", lit(10)), lit(-10)), _MARGIN_DIGITS)
    holdout_df = with_arrow_columns(
        holdout_df,
        [col("text")],
        lambda t: [broadcast_model.value.margins(t)],
        "margin double",
        _SLICE_BYTES,
    )
    histogram = holdout_df.groupBy(margin_bin, "label").count().toArrow()
    margins, labels, counts = (column.to_numpy() for column in histogram.columns)
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = coefs = np.array([2.5, 0.0])
    # Using an upper bound on the Hessian guarantees that every Newton step reduces the loss.
    hessian_bound = design.T * counts @ design / 4 + np.eye(2)
    for _ in range(2000):
        gradient = (
            design.T @ (counts * (_sigmoid(design @ coefs) - labels)) + coefs - prior
        )
        coefs = coefs - np.linalg.solve(hessian_bound, gradient)
    return replace(model, slope=max(float(coefs[0]), 0.01), shift=float(coefs[1]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
