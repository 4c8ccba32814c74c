"""Test streaming BPE encoding and decoding against the tokenizers library across chunk sizes."""

import itertools
import json
import random
import unicodedata
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from crewledger.llm.bpe_stream import TOKEN_DTYPE, Codec, decode, encode
from crewledger.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

FRAGMENTS = [*" \n'.!7AelrsvΣỊ̇́가😀", "......", "tionthe", "<|", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def codec(path):
    return Codec(Vocabulary.load(path))


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def cut(sequence, chunk_size):
    return [
        sequence[start : start + chunk_size]
        for start in range(0, len(sequence), chunk_size)
    ]


def streamed(codec, text, chunk_size):
    return np.frombuffer(b"".join(codec.encode(cut(text, chunk_size))), TOKEN_DTYPE)


@given(
    strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join)
    | strategies.text(),
    strategies.integers(1, 20),
)
@settings(max_examples=400, deadline=None)
def test_codec_matches_reference_tokenizer_for_any_chunk_size(
    codec, library, text, size
):
    ids = streamed(codec, text, size)
    assert list(ids) == library.encode(text, add_special_tokens=False).ids
    assert "".join(codec.decode(cut(ids, size))) == library.decode(
        ids, skip_special_tokens=False
    )


def test_long_word_is_encoded_incrementally(codec, library):
    word = "".join(
        random.Random(1).choices(["th", "e", "ing", "é", "aa"], k=50 * codec.lookahead)
    )
    expected_ids = library.encode(word, add_special_tokens=False).ids
    assert list(streamed(codec, word, 500)) == expected_ids
    first_half = b"".join(
        itertools.islice(codec.encode(cut(word, 500)), len(word) // 1000)
    )
    emitted_size = sum(
        codec.sizes[token] for token in np.frombuffer(first_half, TOKEN_DTYPE)
    )
    assert emitted_size > len(word) // 2 - 2 * codec.lookahead - 1000 > 0


def test_lookahead_covers_chained_merges(tmp_path):
    """Adjacent merges compete for a character, so the last character determines the first token."""
    with open(resolve_tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        config = json.load(file)
    merges = list(itertools.pairwise("abcdefghijklmnop"))[::-1]
    alphabet = [token for token in config["model"]["vocab"] if len(token) == 1]
    tokens = [*alphabet, *map("".join, merges)]
    config["model"] |= {"merges": merges, "vocab": dict(zip(tokens, itertools.count()))}
    (tmp_path / "chain.json").write_text(json.dumps(config | {"added_tokens": []}))
    codec = Codec(Vocabulary.load(tmp_path / "chain.json"))
    assert codec.lookahead == len(merges)
    text = "abcdefghijklmnop" * 5 + "abcdefghijklmno" * 5
    assert list(streamed(codec, text, 1)) == codec.merge(text.encode(), ends_word=True)


@pytest.mark.parametrize("packed", [False, True])
def test_dataframe_round_trip_matches_reference_tokenizer(spark, path, library, packed):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "They'll go... " * 9_000]
    docs_df = documents(spark, texts, ids=["clashes"] * len(texts))
    rows = collect_sorted_by_id(decode(encode(docs_df, path, packed=packed), path))
    for row, text in zip(rows, texts, strict=True):
        expected_ids = library.encode(text or "", add_special_tokens=False).ids
        assert (
            list(np.frombuffer(row.ids, TOKEN_DTYPE) if packed else row.ids)
            == expected_ids
        )
        assert (row.n_tokens, row.decoded) == (
            len(expected_ids),
            library.decode(expected_ids, False),
        )
    assert decode(encode(docs_df.limit(0), path), path).collect() == []


def test_readable_decode_restores_words_and_skips_invalid_ids(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    ids = Tokenizer.from_file(path).encode("Naïve 日本", add_special_tokens=False).ids
    rows = [(0, [-1, None, *ids, 10**6]), (1, None), (2, ids[:-1])]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id int, ids array<int>"), path, readable=True
    )
    complete, empty, truncated = [
        row.decoded for row in collect_sorted_by_id(decoded_df)
    ]
    assert (complete, empty) == ("naïve 日本 ", "") and truncated.endswith("�")


def test_long_run_of_combining_marks_is_not_rescanned(codec, library):
    text = "e" + "\u0301\u0323" * 2000 + " end"
    with patch("unicodedata.category", wraps=unicodedata.category) as category_spy:
        assert (
            list(streamed(codec, text, 50))
            == library.encode(text, add_special_tokens=False).ids
        )
    assert category_spy.call_count <= len(text)
