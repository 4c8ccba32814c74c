"""Exact token counts for every prefix of a text, computed by dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning it encodes to the same two tokens in isolation. So exactly one token ending at a position is
compatible with the last token of the preceding prefix, and the count is that prefix's count plus one.
"""

from functools import cached_property
from itertools import accumulate
from math import inf
from operator import sub
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, get, least, size, transform, when

from crewledger.llm.batches import BoundedCache, with_arrow_columns, text_or_empty
from crewledger.llm.vocabulary import Vocabulary

_PIECE_CACHE_SIZE = 690_000
_PAIR_CACHE_SIZE = 340_000
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    budget: int,
    text_col: str = "text",
    keep_prefixes: bool = False,
) -> DataFrame:
    """Add ``n_tokens``, ``over_limit`` and ``fit_chars``, the longest prefix length within ``budget``.

    ``tokenizer_path`` points to a byte-level BPE file. Each special token counts as one token.
    With ``keep_prefixes``, ``prefix_tokens[i]`` is the token count of the first ``i`` code points
    encoded in isolation, for later use with ``count_prefix_tokens`` and ``max_prefix_length``.
    A null or empty text has 0 tokens. Time and memory are linear in the text length.
    """
    if budget < 0:
        raise ValueError("the budget must not be negative")
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        PrefixTokenCounter(Vocabulary.load(tokenizer_path))
    )

    def count_batch(texts: pa.Array) -> list:
        prefix_counts = [
            broadcast_counter.value.prefix_counts(text) for text in texts.to_pylist()
        ]
        totals = np.array([counts[-1] for counts in prefix_counts], np.int64)
        fit_chars = [np.flatnonzero(counts <= budget)[-1] for counts in prefix_counts]
        return [totals, totals > budget, fit_chars] + [prefix_counts] * keep_prefixes

    schema = "n_tokens long, over_limit boolean, fit_chars long"
    schema += ", prefix_tokens array<int>" * keep_prefixes
    return with_arrow_columns(docs, [text_or_empty(text_col)], count_batch, schema)


def count_prefix_tokens(prefix_tokens: Column, n_chars: Column) -> Column:
    """Return the token count of the first ``n_chars`` code points, or of the whole text if shorter."""
    return get(prefix_tokens, least(n_chars, size(prefix_tokens) - 1).cast("int"))


def max_prefix_length(prefix_tokens: Column, budget: Column) -> Column:
    """Return the length in code points of the longest prefix within ``budget``.

    Counts are not monotonic: they can decrease as a word is completed.
    """
    return array_max(
        transform(prefix_tokens, lambda count, i: when(count <= budget, i))
    )


class PrefixTokenCounter:
    """Counts prefix tokens for one vocabulary. Lookup tables are built lazily on first use."""

    def __init__(self, vocabulary: Vocabulary):
        if not vocabulary.keeps_spaces or vocabulary.word_end:
            raise ValueError(
                "prefix counts need a tokenizer that encodes the text unchanged"
            )
        self.vocabulary = vocabulary

    def prefix_counts(self, text: str) -> np.ndarray:
        """Return the number of tokens in ``text[:i]`` for every ``i`` from 0 to ``len(text)``."""
        parts = self.vocabulary.split_specials(text)
        part_counts, base_count = [], 0
        for ordinary, special in zip(parts[::2], [*parts[1::2], ""]):
            # An incomplete special token is encoded as ordinary text.
            part_counts.append(
                base_count + self._ordinary_counts(ordinary + special[:-1])
            )
            base_count = part_counts[-1][len(ordinary)] + 1
        return np.concatenate(part_counts)

    def _ordinary_counts(self, text: str) -> np.ndarray:
        pieces = self.vocabulary.piece_pattern(text).findall(text)
        deltas = b"".join(map(self._steps.__getitem__, pieces))
        counts = np.zeros(len(text) + 1, np.int32)
        np.cumsum(np.frombuffer(deltas, np.int16), dtype=np.int32, out=counts[1:])
        # Pre-tokenization splits the last character off a whitespace run, unless the prefix ends there.
        for run in self._space_runs.finditer(text):
            counts[run.end()] = counts[run.start()] + sum(
                memoryview(self._steps[run[0]]).cast("h")
            )
        return counts

    def _solve(self, piece: str) -> bytes:
        """Return the token count delta for each character of a piece, packed as 16-bit integers."""
        data = piece if piece.isascii() else piece.encode().decode("latin-1")
        is_compatible = self._stay_apart
        last_tokens, counts, solved_end = [None], [0], -1
        for end, (token, end_offset) in self._token_finder.iter(data):
            if end > solved_end and (
                end == end_offset or is_compatible[last_tokens[end - end_offset], token]
            ):
                last_tokens.append(token)
                counts.append(counts[end - end_offset] + 1)
                solved_end = end
        if data is not piece:
            counts = [
                counts[i]
                for i in accumulate(map(len, map(str.encode, piece)), initial=0)
            ]
        elif piece in _LONG_CONTRACTIONS:
            # A truncated contraction is pre-tokenized as two pieces: the apostrophe and a letter.
            counts[2] = 2
        return pack(f"{len(piece)}h", *map(sub, counts[1:], counts))

    def _never_merge(self, pair: tuple[int, int], before: float = inf) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes their merges in reverse order, checking that no merge across the boundary takes priority.
        """
        left, right = pair
        while self.vocabulary.merges.get((left, right), (inf,))[0] >= before:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                before, left = left_rank, left_tail
            elif right_rank >= 0:
                # When the same merge applies at two positions, the leftmost is applied first.
                before, right = right_rank + 1, right_head
            else:
                return True
        return False

    @cached_property
    def _origins(self) -> dict[int, tuple[int, int, int]]:
        """The (rank, left, right) of the merge that produces each token. Byte tokens have rank -1."""
        merges_by_token = {
            token: (rank, *pair)
            for pair, (rank, token) in self.vocabulary.merges.items()
        }
        return {
            token: (-1, token, token) for token in self.vocabulary.byte_tokens
        } | merges_by_token

    @cached_property
    def _token_finder(self) -> ahocorasick.Automaton:
        """An Aho-Corasick automaton for the tokens ending at each byte, excluding unreachable ones."""
        reachable = set(self.vocabulary.byte_tokens)
        for pair, (rank, token) in self.vocabulary.merges.items():
            if reachable.issuperset(pair) and self._never_merge(pair, before=rank):
                reachable.add(token)
        automaton = ahocorasick.Automaton()
        for token in reachable:
            data = self.vocabulary.token_bytes(token)
            automaton.add_word(data.decode("latin-1"), (token, len(data) - 1))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _steps(self) -> BoundedCache:
        return BoundedCache(self._solve, _PIECE_CACHE_SIZE)

    @cached_property
    def _stay_apart(self) -> BoundedCache:
        return BoundedCache(self._never_merge, _PAIR_CACHE_SIZE)

    @cached_property
    def _space_runs(self):
        return self.vocabulary.compile("[{S}][{S}]+")
