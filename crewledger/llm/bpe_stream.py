"""Streaming BPE encoding and decoding, using transducers whose state is independent of text length.

Tokens are passed between steps packed as little-endian unsigned 32-bit integers.
"""

import codecs
import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crewledger.llm.batches import BoundedCache, with_arrow_columns, text_or_empty
from crewledger.llm.vocabulary import Vocabulary
from crewledger.llm.words import texts_to_utf8

TOKEN_DTYPE = np.dtype("<u4")
_CHUNK_SIZE = 1 << 15
_SLICE_BYTES = 1 << 19
_PIECE_CACHE_SIZE = 340_000
# Later input can still change pieces that end within this many characters, e.g. "'l" vs. "'ll".
_PIECE_LOOKAHEAD = 2


def encode(
    docs: DataFrame, tokenizer: str, text: str = "text", packed: bool = False
) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` by encoding the full text with the BPE file at ``tokenizer``.

    ``ids`` is an integer array or, if ``packed`` is set, a binary value ready for a training shard.
    Special strings in the text map to their special tokens; no others are inserted. Null or empty
    text yields no tokens. The encoder uses constant memory for any text length, with one exception:
    normalization may reorder combining marks, so a contiguous run of them is buffered in full.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(Vocabulary.load(tokenizer)))

    def encode_batch(texts: pa.Array) -> list:
        blobs = [
            b"".join(codec.value.encode(_iter_chunks(doc))) for doc in texts.to_pylist()
        ]
        ids = [np.frombuffer(blob, "<i4") for blob in blobs]
        return [blobs if packed else ids, list(map(len, ids))]

    schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return with_arrow_columns(
        docs, [text_or_empty(text)], encode_batch, schema, _SLICE_BYTES
    )


def decode(
    df: DataFrame, tokenizer: str, ids: str = "ids", readable: bool = False
) -> DataFrame:
    """Add ``decoded``, the text decoded from an id array or packed ids, including special tokens.

    If the tokenizer file has no decoder, token strings are joined with spaces; set ``readable`` to
    reconstruct the words instead. Null or empty input yields an empty string, null and unknown ids
    are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    codec = df.sparkSession.sparkContext.broadcast(Codec(Vocabulary.load(tokenizer)))

    def decode_batch(sequences: pa.Array) -> list:
        return [
            [
                "".join(codec.value.decode(_iter_chunks(_unpack_tokens(seq)), readable))
                for seq in sequences
            ]
        ]

    return with_arrow_columns(df, [col(ids)], decode_batch, "decoded string")


def round_trip(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Apply the equivalent of ``encode`` with packed ids, then ``decode``, in one Python worker."""
    codec = docs.sparkSession.sparkContext.broadcast(Codec(Vocabulary.load(tokenizer)))

    def round_trip_text(doc: str) -> tuple[bytes, int, str]:
        packed = b"".join(codec.value.encode(_iter_chunks(doc)))
        ids = np.frombuffer(packed, TOKEN_DTYPE)
        return packed, len(ids), "".join(codec.value.decode(_iter_chunks(ids)))

    def round_trip_batch(texts: pa.Array) -> Iterator[tuple]:
        return zip(*map(round_trip_text, texts.to_pylist()))

    schema = "ids binary, n_tokens long, decoded string"
    return with_arrow_columns(
        docs, [text_or_empty(text)], round_trip_batch, schema, _SLICE_BYTES
    )


class Codec:
    """BPE codec shared by all streams of a vocabulary. Lookup tables are built lazily on first use."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.sizes = [1] * len(vocabulary.spellings)
        for (left, right), (_, token) in vocabulary.merges.items():
            self.sizes[token] = self.sizes[left] + self.sizes[right]
        self.lookahead = self._sufficient_lookahead()

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield a text's packed tokens as soon as later input can no longer change them."""
        stream = _EncodingStream(self)
        chunks = iter(chunks)
        chunk = next(chunks, "")
        for next_chunk in chunks:
            yield stream.feed(chunk, is_last=False)
            chunk = next_chunk
        yield stream.feed(chunk, is_last=True)

    def decode(
        self, chunks: Iterable[np.ndarray], readable: bool = False
    ) -> Iterator[str]:
        """Yield decoded text, buffering only the bytes of an incomplete character between chunks."""
        as_bytes = readable or self.vocabulary.decodes_to_bytes
        table = self._token_bytes if as_bytes else self._spaced_spellings
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        leading_spaces = 0 if as_bytes else 1
        for ids in chunks:
            data, _ = texts_to_utf8(table.take(ids[(ids >= 0) & (ids < len(table))]))
            if len(data):
                yield utf8_decoder.decode(data[leading_spaces:].tobytes())
                leading_spaces = 0
        yield utf8_decoder.decode(b"", final=True)

    def merge(self, data: bytes, ends_word: bool) -> list[int]:
        """Tokenize one piece by applying merges in rank order, left to right within a rank."""
        get_merge = self.vocabulary.merges.get
        tokens = [*map(self.vocabulary.byte_tokens.__getitem__, data), None]
        if ends_word:
            tokens[-2] = self.vocabulary.final_byte_tokens[data[-1]]
        previous = list(range(-1, len(data)))
        queue = [
            (rule, i) for i, rule in enumerate(map(get_merge, pairwise(tokens))) if rule
        ]
        heapify(queue)
        while queue:
            rule, start = heappop(queue)
            if tokens[start] is None:
                continue
            middle = start + self.sizes[tokens[start]]
            if get_merge((tokens[start], tokens[middle])) is not rule:
                continue
            token = tokens[start] = rule[1]
            end = start + self.sizes[token]
            tokens[middle], previous[end] = None, start
            if rule := get_merge((tokens[previous[start]], token)):
                heappush(queue, (rule, previous[start]))
            if rule := get_merge((token, tokens[end])):
                heappush(queue, (rule, start))
        return [token for token in tokens if token is not None]

    @cached_property
    def pieces(self) -> BoundedCache:
        """Cache mapping complete pieces to their packed tokens."""
        return BoundedCache(self._encode_piece, _PIECE_CACHE_SIZE)

    def _encode_piece(self, piece: str) -> bytes:
        return _pack_tokens(self.merge(piece.encode(), True))

    def _sufficient_lookahead(self) -> int:
        """Return the maximum number of trailing bytes whose tokens can change with more input.

        The unstable region starts at the end of the input and extends one token to the left whenever
        a merge could join that token to an unstable one. Merges apply in rank order, so a single pass
        finds the longest such chain.
        """
        chain_bytes = [0] * len(self.sizes)
        for (left, right), (_, token) in self.vocabulary.merges.items():
            chain_bytes[left] = chain_bytes[token] = max(
                chain_bytes[left], chain_bytes[right] + self.sizes[left]
            )
        return max(chain_bytes)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        tokens = range(len(self.sizes))
        return pa.array(map(self.vocabulary.token_bytes, tokens), pa.large_binary())

    @cached_property
    def _spaced_spellings(self) -> pa.Array:
        space_prefixed = [
            token_str and f" {token_str}" for token_str in self.vocabulary.spellings
        ]
        return pa.array(space_prefixed, pa.large_binary())


class _EncodingStream:
    """Four-stage encoder in which each stage buffers only what later input could still change.

    Special token splitting buffers a possible special string prefix, normalization buffers one
    character with its combining marks, pre-tokenization buffers the trailing pieces, and merging
    buffers about twice the lookahead of a very long piece.
    """

    def __init__(self, codec: Codec):
        self.codec = codec
        self.vocabulary = codec.vocabulary
        self.unsplit = self.unnormalized = self.uncut = ""
        self.unmerged = b""

    def feed(self, chunk: str, is_last: bool) -> bytes:
        *parts, rest = self.vocabulary.split_specials(self.unsplit + chunk)
        output = []
        for ordinary, special in zip(parts[::2], parts[1::2]):
            output += [
                self._ordinary(ordinary, True),
                _pack_tokens([self.vocabulary.specials[special]]),
            ]
        n_buffered = (
            0 if is_last else max(map(len, self.vocabulary.specials), default=1) - 1
        )
        stable_end = max(len(rest) - n_buffered, 0)
        self.unsplit = rest[stable_end:]
        return b"".join([*output, self._ordinary(rest[:stable_end], is_last)])

    def _ordinary(self, text: str, is_last: bool) -> bytes:
        text = self.unnormalized + text
        stable_end = len(text)
        if not is_last and not self.vocabulary.keeps_spaces:
            stable_end = _find_last_starter(text, len(self.unnormalized))
        self.unnormalized = text[stable_end:]
        pieces = self._cut(
            self.uncut + self.vocabulary.normalize(text[:stable_end]), is_last
        )
        carryover = b""
        if self.unmerged and pieces:
            carryover = _pack_tokens(
                self.codec.merge(self.unmerged + pieces.pop(0).encode(), True)
            )
            self.unmerged = b""
        return (
            carryover
            + b"".join(map(self.codec.pieces.__getitem__, pieces))
            + self._drain()
        )

    def _cut(self, text: str, is_last: bool) -> list[str]:
        pattern = self.vocabulary.piece_pattern(text)
        self.uncut = ""
        if is_last:
            return pattern.findall(text)
        matches = deque(pattern.finditer(text))
        while matches and matches[-1].end() > len(text) - _PIECE_LOOKAHEAD:
            self.uncut = text[matches.pop().start() :]
        return [match[0] for match in matches]

    def _drain(self) -> bytes:
        """Flush the tokens of an incomplete piece that precede the lookahead window."""
        # Retain enough characters for the pattern to identify the piece type and continue matching.
        n_retained = 3 * _PIECE_LOOKAHEAD
        self.unmerged += self.uncut[:-n_retained].encode()
        self.uncut = self.uncut[-n_retained:]
        stable_bytes = len(self.unmerged) - self.codec.lookahead
        if stable_bytes <= self.codec.lookahead:
            return b""
        stable_tokens, end = [], 0
        for token in self.codec.merge(self.unmerged, False):
            if end + self.codec.sizes[token] > stable_bytes:
                break
            stable_tokens.append(token)
            end += self.codec.sizes[token]
        self.unmerged = self.unmerged[end:]
        return _pack_tokens(stable_tokens)


def _find_last_starter(text: str, start: int) -> int:
    """Return the last index >= ``start`` whose character cannot combine with the previous one, or 0."""
    for position in reversed(range(start, len(text))):
        character = text[position]
        is_conjoining_hangul = "\u1160" <= character <= "\u11ff"
        if not is_conjoining_hangul and not unicodedata.category(character).startswith(
            "M"
        ):
            return position
    return 0


def _pack_tokens(tokens: list[int]) -> bytes:
    return pack(f"<{len(tokens)}I", *tokens)


def _unpack_tokens(sequence: pa.Scalar) -> np.ndarray:
    if isinstance(sequence, pa.ListScalar) and sequence.is_valid:
        return sequence.values.drop_null().to_numpy()
    return np.frombuffer(sequence.as_py() or b"", TOKEN_DTYPE)


def _iter_chunks(sequence: str | np.ndarray) -> Iterator:
    return (
        sequence[start : start + _CHUNK_SIZE]
        for start in range(0, len(sequence), _CHUNK_SIZE)
    )
