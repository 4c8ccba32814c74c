"""Test prefix token counts against encoding each prefix with the ``tokenizers`` library."""

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from crewledger.llm.token_counts import (
    PrefixTokenCounter,
    count_tokens,
    max_prefix_length,
    count_prefix_tokens,
)
from crewledger.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

FRAGMENTS = [
    *" \n\t'.=0aelrsv\xa0é日😀",
    "the",
    "tion",
    "<|",
    "<|endoftext|>",
    "  ",
    "aaa",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter(path):
    return PrefixTokenCounter(Vocabulary.load(path))


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@given(
    strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join)
    | strategies.text()
)
@settings(max_examples=300, deadline=None)
def test_prefix_counts_match_reference_tokenizer(counter, count, text):
    assert list(counter.prefix_counts(text)) == [
        count(text[:i]) for i in range(len(text) + 1)
    ]


def test_counts_all_tokens_in_edge_case_duplicate_and_long_texts(spark, path, count):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "=" * 40_001,
        "word " * 50_000,
        " " * 9_999 + "x",
    ]
    docs = documents(spark, texts, n_tokens=["clashes"] * len(texts))
    rows = collect_sorted_by_id(count_tokens(docs, path, budget=3))
    assert [(r.n_tokens, r.over_limit) for r in rows] == [
        (n, n > 3) for n in map(count, texts)
    ]
    assert count_tokens(docs.limit(0), path, budget=3).collect() == []


def test_stored_prefix_counts_support_budget_and_length_lookups(spark, path, count):
    text = "An internationalization  effort"
    counts_df = count_tokens(
        documents(spark, [text]), path, budget=2, keep_prefixes=True
    )
    prefix_counts = col("prefix_tokens")
    result_df = counts_df.select(
        "fit_chars",
        max_prefix_length(prefix_counts, lit(3)),
        count_prefix_tokens(prefix_counts, lit(12)),
        count_prefix_tokens(prefix_counts, lit(99)),
    )
    expected_lengths = [
        max(i for i in range(len(text)) if count(text[:i]) <= n) for n in (2, 3)
    ]
    assert result_df.first() == (*expected_lengths, count(text[:12]), count(text))


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="unchanged"):
        PrefixTokenCounter(Vocabulary.load(resolve_tokenizer_path("word_bpe_49k.json")))
