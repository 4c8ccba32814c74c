"""A small causal self-attention language model in NumPy, with manual backpropagation.

One masked attention head attends over the context window. Its output and the current token go
through a ReLU layer into a two-level hierarchical softmax, which predicts the next token's class
and then its slot within that class. A token's code is ``class * slots + slot``. With one head, the
query and key matrices act only through their product, and the value matrix only through the next
layer, so each pair is fused into a single matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise, repeat, starmap
from math import ceil, log, prod, sqrt
from types import SimpleNamespace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from crewledger.llm.words import lengths_to_offsets, segment_ids, concat_ranges

_FLOAT_DTYPE = np.float32
# Softmax denominators between this and its reciprocal have neither underflowed nor overflowed.
_MIN_SOFTMAX_DENOMINATOR = 1e-20
# Batch size warmup: start small for sample efficiency, then ramp up to the highest-throughput size.
_FIRST_BATCH_TOKENS = 1024
_BATCH_TOKENS = 7680
# BLAS has much faster kernels for matrix multiplications with at most this many rows.
_MATMUL_CHUNK_ROWS = 1920


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. Consecutive scoring windows share ``overlap`` tokens."""

    width: int = 16
    hidden: int = 16
    context: int = 16
    overlap: int = 4
    classes: int = 32
    slots: int = 32

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.context:
            raise ValueError("the overlap must be shorter than the context")

    @property
    def codes(self) -> int:
        """The vocabulary size, i.e. the number of distinct token codes."""
        return self.classes * self.slots

    @property
    def layers(self) -> dict[str, tuple[int, ...]]:
        """The shape of each weight array, keyed by name."""
        return {
            "embedding": (self.codes, self.width),
            "position": (self.context, self.width),
            "query": (self.width, self.width),
            "value": (self.width, self.hidden),
            "current": (self.width, self.hidden),
            "class_weight": (self.hidden, self.classes),
            "slot_weight": (self.classes, self.hidden, self.slots),
        }

    def unpack(self, flat: np.ndarray) -> SimpleNamespace:
        """Return named per-layer views of a flat weight or gradient vector."""
        parts = np.split(
            flat, np.cumsum([prod(shape) for shape in self.layers.values()])[:-1]
        )
        layers = zip(self.layers.items(), parts)
        return SimpleNamespace(
            **{name: part.reshape(shape) for (name, shape), part in layers}
        )


def init_weights(
    config: ModelConfig, unigram_probs: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Initialize random weights, with output biases set to the corpus unigram distribution."""
    flat_weights = np.zeros(sum(map(prod, config.layers.values())), _FLOAT_DTYPE)
    weights = config.unpack(flat_weights)
    rng = np.random.default_rng(seed)
    for name in ("embedding", "position", "query", "value", "current"):
        getattr(weights, name)[:] = rng.normal(
            0, 1 / sqrt(config.width), config.layers[name]
        )
    probs = unigram_probs.reshape(config.classes, config.slots)
    weights.class_weight[-1] = np.log2(probs.sum(axis=1))
    weights.slot_weight[:, -1] = np.log2(probs / probs.sum(axis=1, keepdims=True))
    return flat_weights


def log_probabilities(
    config: ModelConfig,
    flat_weights: np.ndarray,
    codes: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return each token's natural log-probability. All sequences must end in the same EOS code."""
    weights = config.unpack(flat_weights)
    log_probs = [np.empty(0, _FLOAT_DTYPE)]
    for inputs, targets, positions in _iter_batches(
        codes, offsets, config.context, config.overlap
    ):
        log_probs.append(
            ForwardPass(weights, inputs, targets, positions).log_probabilities()
        )
    return np.concatenate(log_probs)


class Trainer:
    """Minimizes the mean negative log-likelihood using Adam with learning rate decay.

    ``state`` holds the weights, their second-moment estimates and the step count. Training resumes
    smoothly from a saved state or from the average of several.
    """

    def __init__(
        self, config: ModelConfig, state: np.ndarray, learning_rate: float = 0.02
    ):
        self.shape = config
        self.steps = float(state[-1])
        self.rate = learning_rate
        self.flat, self._square = state[:-1].astype(_FLOAT_DTYPE).reshape(2, -1)
        self._gradient, self._mean = np.zeros((2, len(self.flat)), _FLOAT_DTYPE)

    @classmethod
    def starting_at(cls, config: ModelConfig, flat_weights: np.ndarray) -> Trainer:
        """Create a trainer at step zero from the given weights."""
        return cls(config, np.append(flat_weights, np.zeros(len(flat_weights) + 1)))

    @property
    def state(self) -> np.ndarray:
        """A checkpoint from which another trainer can resume."""
        return np.concatenate([self.flat, self._square, [self.steps]])

    def learn(self, codes: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one epoch over the sequences, shuffling their windows."""
        weights = self.shape.unpack(self.flat)
        gradient = self.shape.unpack(self._gradient)
        rng = np.random.default_rng(int(self.steps))
        batch_tokens = min(_FIRST_BATCH_TOKENS * (1 + self.steps / 500), _BATCH_TOKENS)
        batches = _iter_batches(
            codes, offsets, self.shape.context, 0, batch_tokens, rng
        )
        for batch_idx, batch in enumerate(batches):
            ForwardPass(weights, *batch).backward(gradient)
            self.steps += 1
            self._mean += 0.1 * (self._gradient - self._mean)
            self._square += 0.01 * (self._gradient**2 + 1e-12 - self._square)
            step_size = self.rate / sqrt(1 + self.steps / 100)
            step_size *= sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
            self.flat -= step_size * self._mean / np.sqrt(self._square)
            if batch_idx % 100 == 0:
                # Flush to zero: moments of unused weights decay into subnormals, which are slow.
                self._mean[np.abs(self._mean) < 1e-20] = 0


class ForwardPass:
    """Activations for a batch of windows, with predictions at the flat ``target_positions``.

    Logits are in base 2 because ``exp2`` is the fastest exponential. Matrix multiplications are
    kept small, with contiguous right operands, so that BLAS uses its fast kernels.
    """

    def __init__(
        self,
        weights: SimpleNamespace,
        inputs: np.ndarray,
        targets: np.ndarray,
        target_positions: np.ndarray,
    ):
        w = weights
        self.weights = weights
        self.inputs = inputs
        self.embedded = w.embedding.take(inputs, axis=0)
        self.embedded += w.position
        self.keys = np.ascontiguousarray(self.embedded.swapaxes(1, 2))
        self.queries = self.embedded @ w.query
        self.attention, denominators = _softmax_terms(
            lambda: self.queries @ self.keys, _causal_mask(len(w.position))
        )
        self.attention *= 1 / denominators.reshape(*inputs.shape, 1)
        self.read = self.attention @ self.embedded
        hidden = self.read @ w.value
        hidden += self.embedded @ w.current

        # Sort the target positions by class so that each class needs only one matmul.
        n_classes, _, n_slots = w.slot_weight.shape
        classes = (targets // n_slots).astype(np.min_scalar_type(n_classes))
        self.order = np.argsort(classes, kind="stable")
        self.counted, targets = target_positions.take(self.order), targets.take(
            self.order
        )
        classes = targets // n_slots
        rows = np.arange(len(targets))
        self.by_class = list(
            starmap(slice, pairwise(classes.searchsorted(range(n_classes + 1))))
        )
        self.chosen = [rows * n_classes + classes, (rows - classes) * n_slots + targets]
        self.state = _flatten_to_2d(hidden).take(self.counted, axis=0)
        np.maximum(self.state, 0, out=self.state)
        # Fix the last hidden unit at 1 so that its weights act as the biases.
        self.state[:, -1] = 1
        self.odds, self.totals = zip(
            _softmax_terms(
                lambda: _chunked_matmul(
                    self.state, repeat(w.class_weight), _chunk_slices(self.state)
                )
            ),
            _softmax_terms(
                lambda: _chunked_matmul(self.state, w.slot_weight, self.by_class)
            ),
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log-probability of each target token."""
        log_probs = np.empty_like(self.totals[0])
        log_probs[self.order] = sum(
            np.log(
                numerators.take(target_idx) / denominators + np.finfo(_FLOAT_DTYPE).tiny
            )
            for numerators, target_idx, denominators in zip(
                self.odds, self.chosen, self.totals
            )
        )
        return log_probs

    def backward(self, gradient: SimpleNamespace) -> None:
        """Backpropagate the targets' mean negative log-likelihood into ``gradient``.

        Overwrites the activations in place, so the forward pass cannot be reused afterwards.
        """
        w, g = self.weights, gradient
        d_hidden = self._back_through_softmax(gradient)
        d_attn_output = d_hidden @ w.value.T.copy()
        g.value[:] = _sum_outer_products(self.read, d_hidden)
        g.current[:] = _sum_outer_products(self.embedded, d_hidden)
        d_embedded = d_hidden @ w.current.T.copy()
        d_embedded += self.attention.swapaxes(1, 2) @ d_attn_output

        d_attn_output *= log(2)
        d_scores = d_attn_output @ self.keys
        d_attn_output *= self.read
        d_scores -= _row_sums(d_attn_output).reshape(*self.inputs.shape, 1)
        d_scores *= self.attention
        d_queries = d_scores @ self.embedded
        g.query[:] = _sum_outer_products(self.embedded, d_queries)
        d_embedded += d_scores.swapaxes(1, 2) @ self.queries
        d_embedded += d_queries @ w.query.T.copy()

        g.position[:] = d_embedded.sum(axis=0)
        g.embedding[:] = 0
        inputs = self.inputs.ravel().astype(np.intp)
        for sums, values in zip(
            _view_as_complex(g.embedding).T,
            _view_as_complex(_flatten_to_2d(d_embedded)).T,
        ):
            np.add.at(sums, inputs, values)

    def _back_through_softmax(self, g: SimpleNamespace) -> np.ndarray:
        w, scale = self.weights, log(2) / len(self.state)
        for numerators, target_idx, denominators in zip(
            self.odds, self.chosen, self.totals
        ):
            numerators *= scale / denominators[:, None]
            np.subtract.at(numerators.ravel(), target_idx, numerators.dtype.type(scale))
        d_class, d_slot = self.odds
        g.class_weight[:] = _sum_outer_products(self.state, d_class)
        for d_slot_weight, rows in zip(g.slot_weight, self.by_class):
            np.matmul(self.state[rows].T, d_slot[rows], out=d_slot_weight)
        d_state = _chunked_matmul(
            d_class, repeat(w.class_weight.T.copy()), _chunk_slices(d_class)
        )
        d_state += _chunked_matmul(
            d_slot, w.slot_weight.swapaxes(1, 2).copy(), self.by_class
        )
        self.state[:, -1] = 0
        d_state *= self.state > 0

        source_rows = np.full(self.inputs.size, -1)
        source_rows[self.counted] = np.arange(len(d_state))
        d_hidden = d_state.take(source_rows, axis=0)
        d_hidden[np.flatnonzero(source_rows < 0)] = 0
        return d_hidden.reshape(*self.inputs.shape, -1)


def _iter_batches(
    codes: np.ndarray,
    offsets: np.ndarray,
    context: int,
    overlap: int,
    batch_tokens: float = _BATCH_TOKENS,
    rng: np.random.Generator | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of windows as ``(inputs, targets, target_positions)``.

    Every token is predicted exactly once, using only context from its own sequence.
    """
    # Every sequence is preceded by an EOS code, which doubles as its start token.
    stream = np.concatenate([codes[-1:], codes, np.zeros(context + 1, codes.dtype)])
    sliding_windows = sliding_window_view(stream, context + 1)
    stride = context - overlap
    n_windows = np.maximum(-(-(np.diff(offsets) - overlap) // stride), 1)
    seq_ids = segment_ids(n_windows)
    index_in_seq = concat_ranges(np.zeros_like(n_windows), n_windows)
    starts = offsets[seq_ids] + index_in_seq * stride
    lengths = np.minimum(offsets[seq_ids + 1] - starts, context)
    prefix_masks = np.tri(context + 1, context, -1, bool)
    target_mask = prefix_masks.take(lengths, axis=0) > prefix_masks.take(
        overlap * (index_in_seq > 0), axis=0
    )
    window_ids = np.arange(lengths_to_offsets(n_windows)[-1])
    if rng:
        rng.shuffle(window_ids)
    for batch in np.array_split(
        window_ids, ceil(len(window_ids) * context / batch_tokens)
    ):
        windows = sliding_windows[starts[batch]]
        positions = np.flatnonzero(target_mask.take(batch, axis=0))
        if len(positions):
            yield windows[:, :-1].astype(np.intp), windows[:, 1:].take(
                positions
            ), positions


def _softmax_terms(
    compute_logits: Callable[[], np.ndarray], mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the numerators and per-row denominators of a row-wise softmax over the logits."""
    numerators = compute_logits()
    with np.errstate(over="ignore", invalid="ignore"):
        np.exp2(numerators, out=numerators)
        if mask is not None:
            numerators *= mask
        denominators = _row_sums(numerators)
    # Subtracting the row maximum for stability is slow, so do it only on overflow or underflow.
    if (
        not _MIN_SOFTMAX_DENOMINATOR
        < denominators.min()
        <= denominators.max()
        < 1 / _MIN_SOFTMAX_DENOMINATOR
    ):
        logits = np.where(True if mask is None else mask, compute_logits(), -np.inf)
        numerators = np.exp2(logits - logits.max(axis=-1, keepdims=True))
        denominators = _row_sums(numerators)
    return numerators, denominators


@cache
def _causal_mask(context: int) -> np.ndarray:
    return np.tri(context, dtype=_FLOAT_DTYPE)


def _chunk_slices(rows: np.ndarray) -> list[slice]:
    return [
        slice(start, start + _MATMUL_CHUNK_ROWS)
        for start in range(0, len(rows), _MATMUL_CHUNK_ROWS)
    ]


def _chunked_matmul(
    rows: np.ndarray, matrices: Iterable[np.ndarray], chunks: list[slice]
) -> np.ndarray:
    """Multiply each chunk of rows by its corresponding matrix."""
    pairs = list(zip(chunks, matrices))
    result = np.empty((len(rows), pairs[0][1].shape[1]), rows.dtype)
    for chunk, matrix in pairs:
        np.matmul(rows[chunk], matrix, out=result[chunk])
    return result


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left, right = _flatten_to_2d(left), _flatten_to_2d(right)
    return sum(left[chunk].T @ right[chunk] for chunk in _chunk_slices(left))


def _view_as_complex(rows: np.ndarray) -> np.ndarray:
    """View column pairs as complex numbers, if possible, so one scatter-add updates two columns."""
    return rows if rows.shape[1] % 2 else rows.view(np.result_type(rows, np.complex64))


def _flatten_to_2d(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum each row via a matmul with ones, which is much faster than ``sum`` on a short axis."""
    return _flatten_to_2d(values) @ np.ones(values.shape[-1], values.dtype)
