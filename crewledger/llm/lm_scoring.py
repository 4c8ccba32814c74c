"""Score texts with a self-attention language model and a word-unigram baseline.

Both models split text on ASCII whitespace, lowercase A-Z and append an end token. The network
consumes words as subword ids. The most frequent subwords each get a dedicated code. The rest map to
shared codes, whose probability is split by corpus frequency, so every text has nonzero probability.

Texts are tokenized once and stored as packed ids. For training they are hashed into fixed-size
shards, regardless of input partitioning. Each round trains as many shards in parallel as all earlier
rounds combined and then averages their weights, so parallelism only grows as the model converges.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from math import ceil, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from crewledger.llm.attention import (
    ModelConfig,
    Trainer,
    init_weights,
    log_probabilities,
)
from crewledger.llm.batches import with_arrow_columns, reduce_partitions, text_or_empty
from crewledger.llm.words import (
    EncodedWords,
    lengths_to_offsets,
    segment_sums,
    texts_to_utf8,
)
from crewledger.operators.frames import alias_columns, total
from crewledger.operators.skew import lookup
from crewledger.sources.scratch import materialize

SHARD_WORDS = 1 << 20
COMMON_WORDS = 400_000
_SHARED_CODE_FRACTION = 1 / 16
# Trainer state is averaged with this many values per row to amortize Spark's per-row overhead.
_VALUE_COLUMNS = [f"value_{i}" for i in range(16)]
_MAX_COMMON_WORD_LENGTH = 32
_SLICE_BYTES = 5 << 20
# Process ids in batches small enough to stay in the CPU cache and reuse allocated memory.
_ID_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class WordCounts:
    """Unigram baseline: a materialized ``table`` of ``word`` and count ``n``, plus corpus totals."""

    table: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


@dataclass(frozen=True)
class Network:
    """Model weights, the subword-to-code mapping and each subword's log-probability given its code.

    ``shared_share`` is the fraction of training subwords that map to a shared code.
    """

    shape: ModelConfig
    weights: np.ndarray
    codes: np.ndarray
    within_code: np.ndarray
    shared_share: float


@dataclass(frozen=True)
class CorpusModel:
    """The word counts, broadcast tokenizer and network fitted on a corpus."""

    words: WordCounts
    speller: Broadcast
    network: Network


def train_model(
    docs: DataFrame,
    ranks_file: str,
    config: ModelConfig = ModelConfig(),
    text: str = "text",
    common_words: int = COMMON_WORDS,
    shard_words: int = SHARD_WORDS,
) -> CorpusModel:
    """Count all words and train the network for one epoch over every token of every row.

    ``ranks_file`` is a subword vocabulary in tiktoken's format. The word counts stay distributed;
    at most ``common_words`` frequent short words are broadcast. Duplicate rows count each time, a
    null text is just an end token, long texts are not truncated, and empty input gives a uniform
    model. Input partitioning determines shard assignment, so it acts as a random seed.
    """
    df = _wrap_in_struct(docs.select(text), text, lit(True))
    return _fit_corpus_model(df, ranks_file, config, common_words, shard_words)[0]


def score_texts(docs: DataFrame, model: CorpusModel, text: str = "text") -> DataFrame:
    """Replace the text with ``n_tokens``, ``n_known``, ``base_score``, ``n_subwords`` and ``score``.

    Both scores are log10 probabilities of the full, untruncated text. The baseline uses add-one
    smoothing with one extra slot for out-of-vocabulary words. A null or empty text is a single end
    token. Common words are looked up map-side; only rare words are shuffled.
    """
    tokenized_df = _tokenize_rows(
        _wrap_in_struct(docs, text, lit(False)), model.speller
    )
    return _scored(materialize(tokenized_df, "spelled-texts"), model)


def train_and_score(
    docs: DataFrame,
    ranks_file: str,
    train_filter: Column,
    config: ModelConfig = ModelConfig(),
    text: str = "text",
) -> tuple[CorpusModel, DataFrame]:
    """Train on rows matching ``train_filter`` and score all rows, tokenizing each text only once."""
    df = _wrap_in_struct(docs, text, train_filter)
    model, tokenized_df = _fit_corpus_model(
        df, ranks_file, config, COMMON_WORDS, SHARD_WORDS
    )
    return model, _scored(tokenized_df, model)


def _wrap_in_struct(docs: DataFrame, text: str, train_filter: Column) -> DataFrame:
    # Nest the caller's columns to avoid name collisions with internal ones. The struct can't be empty.
    passthrough = struct("*").withField("n_tokens", lit(0)).dropFields(text)
    return docs.select(
        *alias_columns(
            text=text_or_empty(text), teaches=train_filter, others=passthrough
        )
    )


def _fit_corpus_model(
    df: DataFrame,
    ranks_file: str,
    config: ModelConfig,
    common_words: int,
    shard_words: int,
) -> tuple[CorpusModel, DataFrame]:
    word_counts = _count_words(df.filter("teaches").select("text"))
    top_words = _most_frequent_words(word_counts.table, common_words)
    with open(ranks_file, "rb") as file:
        tokenizer = df.sparkSession.sparkContext.broadcast(
            _SubwordTokenizer(file.read(), top_words)
        )

    n_shards = max(ceil(word_counts.n_tokens / shard_words), 1)
    shard = when(col("teaches"), pmod(xxhash64("row"), n_shards))
    df = _tokenize_rows(df, tokenizer).withColumn("shard", shard)
    # A shard's training round is the bit length of its index.
    df = df.withColumn("round", length(F.bin(2 * col("shard") + 1)) - 1)
    df = materialize(df, "spelled-texts", split_by="round")

    network = _init_network(
        config, tokenizer.value, _count_subwords(df.filter("round >= 0"), tokenizer)
    )
    state = Trainer.starting_at(config, network.weights).state
    for round_idx in range((n_shards - 1).bit_length() + 1):
        round_df = df.filter(col("round") == round_idx)
        state = _train_shards(
            round_df,
            ceil(2 ** (round_idx - 1)),
            network,
            state,
            tokenizer.value.id_type,
        )
    return (
        CorpusModel(
            word_counts,
            tokenizer,
            replace(network, weights=Trainer(config, state).flat),
        ),
        df,
    )


def _tokenize_rows(df: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Add a unique ``row`` id and replace the text with the features both models need."""

    def tokenize_batch(texts: pa.Array) -> list:
        words = EncodedWords.of(texts)
        common_indices = tokenizer.value.places(words)
        log_counts = np.log10(
            np.append(tokenizer.value.common_counts, 0)[common_indices] + 1.0
        )
        rare_words = words.only(common_indices < 0)
        return [
            words.counts,
            words.counts - rare_words.counts,
            segment_sums(log_counts.take(words.codes), words.offsets),
            pa.ListArray.from_arrays(
                rare_words.offsets, rare_words.distinct.take(rare_words.codes)
            ),
            tokenizer.value.sequences(words, common_indices),
        ]

    schema = (
        "n_words long, n_common long, common_sum double, rare array<string>, ids binary"
    )
    df = with_arrow_columns(
        df, [col("text")], tokenize_batch, schema, _SLICE_BYTES
    ).drop("text")
    return df.withColumn("row", monotonically_increasing_id())


def _scored(df: DataFrame, model: CorpusModel) -> DataFrame:
    word_counts = model.words
    id_type = model.speller.value.id_type
    broadcast_network = df.sparkSession.sparkContext.broadcast(model.network)

    def score_batch(packed: pa.Array) -> list:
        network, (ids, offsets) = broadcast_network.value, _unpack_ids(packed, id_type)
        log_probs = log_probabilities(
            network.shape, network.weights, network.codes.take(ids), offsets
        )
        log_probs += network.within_code.take(ids)
        return [
            np.diff(offsets),
            segment_sums(log_probs, offsets, np.float64) / log(10),
        ]

    rare_words_df = lookup(
        df.select("row", explode("rare").alias("word")), word_counts.table, "word"
    )
    aggs = alias_columns(n_rare=count("n"), rare_sum=F.sum(F.log10(col("n") + 1)))
    rare_stats_df = rare_words_df.dropna(subset="n").groupBy("row").agg(*aggs)
    schema = "n_subwords long, score double"
    df = with_arrow_columns(
        df.drop("rare"), [col("ids")], score_batch, schema, _ID_SLICE_BYTES
    )
    df = (
        df.drop("ids")
        .join(rare_stats_df, "row", "left")
        .fillna(0, ["n_rare", "rare_sum"])
    )
    n_tokens = col("n_words") + 1
    log_numerator = col("common_sum") + col("rare_sum") + log10(word_counts.n_texts + 1)
    log_denominator = log10(word_counts.n_tokens + word_counts.n_distinct + 1)
    result = (
        col("others")
        .withField("n_tokens", n_tokens)
        .withField(
            "n_known", col("n_common") + col("n_rare") + min(word_counts.n_texts, 1)
        )
        .withField("base_score", log_numerator - n_tokens * log_denominator)
        .withField("n_subwords", col("n_subwords"))
        .withField("score", col("score"))
    )
    return df.select(result.alias("result")).select("result.*")


class _SubwordTokenizer:
    """Encode words as subword ids, caching the ``common`` words. The last id is the end token."""

    def __init__(self, ranks_text: bytes, common: pa.Table):
        self.ranks_text = ranks_text
        self.common = common["word"].combine_chunks()
        self.common_counts = common["n"].to_numpy()

    @cached_property
    def subwords(self) -> list[bytes]:
        lines = sorted(
            map(bytes.split, self.ranks_text.splitlines()), key=lambda x: int(x[-1])
        )
        return [b64decode(b"".join(line[:-1])) for line in lines] + [b""]

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.subwords))

    def spell(self, words: pa.Array) -> pa.Array:
        """Return the packed subword ids of each word, encoded with a leading space."""
        data, offsets = texts_to_utf8(
            pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        )
        ids = self._encoding.encode_to_numpy(data.tobytes().decode()).astype(
            self.id_type
        )
        return _pack_ids(
            ids, np.searchsorted(lengths_to_offsets(self._sizes[ids]), offsets)
        )

    def places(self, words: EncodedWords) -> np.ndarray:
        """Return each distinct word's index in the common-word list, or -1 if absent."""
        # This argument order builds the hash table from the shorter list.
        matches = pc.index_in(self.common, words.distinct).fill_null(-1).to_numpy()
        common_indices = np.full(len(words.distinct) + 1, -1, np.int32)
        common_indices[matches] = np.arange(len(matches))
        return common_indices[:-1]

    def sequences(self, words: EncodedWords, common_indices: np.ndarray) -> pa.Array:
        """Return the packed subword ids of each text, terminated by the end token."""
        rare_indices = np.flatnonzero(common_indices < 0)
        end_token = _pack_ids(
            np.array([len(self.subwords) - 1], self.id_type), lengths_to_offsets([1])
        )
        encodings = pa.concat_arrays(
            [
                self._common_spellings,
                self.spell(words.distinct.take(rare_indices)),
                end_token,
            ]
        )
        indices = common_indices.copy()
        indices[rare_indices] = len(self.common) + np.arange(len(rare_indices))
        indices = np.insert(indices[words.codes], words.offsets[1:], len(encodings) - 1)
        ids, offsets = _unpack_ids(encodings.take(indices), self.id_type)
        return _pack_ids(ids, offsets[words.offsets + np.arange(len(words.offsets))])

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {subword: rank for rank, subword in enumerate(self.subwords) if subword}
        # Pre-tokenize at word boundaries, and cap piece length to keep BPE merging fast.
        pattern = " ?[^ ]{1,48}| "
        return tiktoken.Encoding(
            "words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.array([len(subword) for subword in self.subwords])

    @cached_property
    def _common_spellings(self) -> pa.Array:
        return self.spell(self.common)


def _count_words(texts_df: DataFrame) -> WordCounts:
    """Count word frequencies, representing the end token as the empty string."""

    def count_partition(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        for (texts,) in batches:
            words = EncodedWords.of(texts)
            yield [words.distinct, words.frequencies()]
            yield [[""], [len(texts)]]

    partial_df = reduce_partitions(
        texts_df, count_partition, "word string, n long", 2 * _SLICE_BYTES
    )
    counts_df = materialize(
        partial_df.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    end_token_count = when(col("word") == "", col("n"))
    return WordCounts(
        counts_df,
        *counts_df.agg(total(end_token_count), total("n"), count("*")).first(),
    )


def _most_frequent_words(counts_df: DataFrame, max_words: int) -> pa.Table:
    """Collect at most ``max_words`` of the most frequent short words.

    The cutoff comes from a histogram of the counts, which stays small for any vocabulary size.
    """
    short_df = counts_df.filter(
        octet_length("word").between(1, _MAX_COMMON_WORD_LENGTH)
    )
    histogram = (
        short_df.groupBy("n").count().orderBy(desc("n")).limit(max_words).toArrow()
    )
    counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= max_words
    ]
    return short_df.filter(
        col("n") >= int(counts[-1]) if len(counts) else lit(False)
    ).toArrow()


def _count_subwords(df: DataFrame, tokenizer: Broadcast) -> np.ndarray:
    vocab_size = len(tokenizer.value.subwords)
    id_type = tokenizer.value.id_type

    def count_partition(batches: Iterator[list[pa.Array]]) -> Iterator[list]:
        totals = np.zeros(vocab_size)
        for (packed,) in batches:
            totals += np.bincount(_unpack_ids(packed, id_type)[0], minlength=vocab_size)
        yield [np.flatnonzero(totals), totals[totals > 0]]

    partial_df = reduce_partitions(
        df.select("ids"), count_partition, "id long, n double", _ID_SLICE_BYTES
    )
    counts = partial_df.groupBy("id").sum("n").toArrow()
    return np.bincount(counts[0].to_numpy(), counts[1].to_numpy(), vocab_size).astype(
        float
    )


def _init_network(
    config: ModelConfig, tokenizer: _SubwordTokenizer, counts: np.ndarray
) -> Network:
    """Assign a code to each subword and initialize the weights.

    Codes follow lexicographic order to group similar subwords. Shared codes are balanced by frequency.
    """
    end_id, smoothed = len(counts) - 1, counts + 0.01
    n_shared = ceil(config.codes * _SHARED_CODE_FRACTION)
    ranked_ids = [end_id, *np.argsort(-counts[:end_id], kind="stable")]
    frequent_ids = sorted(
        ranked_ids[: config.codes - n_shared], key=tokenizer.subwords.__getitem__
    )
    rare_ids = sorted(
        ranked_ids[config.codes - n_shared :], key=tokenizer.subwords.__getitem__
    )
    codes = np.empty(len(counts), np.min_scalar_type(config.codes))
    codes[frequent_ids] = range(len(frequent_ids))
    prefix_sums = np.cumsum(smoothed[rare_ids]) - smoothed[rare_ids]
    codes[rare_ids] = len(frequent_ids) + n_shared * prefix_sums // (
        smoothed[rare_ids].sum() + 1
    )

    code_counts = np.bincount(codes, smoothed, config.codes).clip(1e-9)
    weights = init_weights(config, code_counts / code_counts.sum())
    within_code = np.log(smoothed / code_counts[codes]).astype(np.float32)
    return Network(
        config,
        weights,
        codes,
        within_code,
        counts[rare_ids].sum() / max(counts.sum(), 1),
    )


def _train_shards(
    df: DataFrame, n_shards: int, network: Network, state: np.ndarray, id_type: np.dtype
) -> np.ndarray:
    """Train each shard from ``state`` and return the average state, weighted by token count."""
    row_indices = np.arange(ceil(len(state) / len(_VALUE_COLUMNS)))

    def train_shard(shard: pa.Table) -> pa.Table:
        ids, offsets = _unpack_ids(
            shard.sort_by("row")["ids"].combine_chunks(), id_type
        )
        trainer = Trainer(network.shape, state)
        # Indexing avoids the 64-bit copy of the whole shard that ``take`` would make.
        trainer.learn(network.codes[ids], offsets)
        values = dict(
            zip(
                _VALUE_COLUMNS,
                np.resize(trainer.state, (len(_VALUE_COLUMNS), len(row_indices))),
            )
        )
        return pa.table(
            {
                "place": row_indices,
                "tokens": np.full(len(row_indices), len(ids)),
                **values,
            }
        )

    n_tasks = min(
        n_shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    df = df.select(
        "row", "ids", "shard", (col("shard") % n_tasks).cast("int").alias("task")
    )
    shards = df.repartitionById(n_tasks, "task").groupBy("task", "shard")
    schema = ", ".join(
        ["place long, tokens long", *(f"{name} double" for name in _VALUE_COLUMNS)]
    )
    means = [
        F.sum(col(name) * col("tokens")) / F.sum("tokens") for name in _VALUE_COLUMNS
    ]
    averaged = (
        shards.applyInArrow(train_shard, schema).groupBy("place").agg(*means).toArrow()
    )
    return (
        np.concatenate(averaged.sort_by("place").columns[1:])[: len(state)]
        if len(averaged)
        else state
    )


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _unpack_ids(packed: pa.Array, id_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = texts_to_utf8(packed)
    return data.view(id_type), offsets // id_type.itemsize
