"""Test the built-in queries on the sample corpus against reference results or held-out labels."""

import zlib
from hashlib import sha256
from statistics import mean

import duckdb
import numpy as np
import pyarrow.parquet
import pytest
from tokenizers import Tokenizer

from crewledger.llm import corpus_queries as queries
from crewledger.llm.vocabulary import resolve_tokenizer_path
from crewledger.plain_sql import load_plain_sql
from tests.helpers import assert_same_rows
from tests.llm.corpus import collect_sorted_by_id, words_of
from tests.llm.test_decontamination import reference_contamination


@pytest.fixture(scope="module")
def table(sample_dir):
    def read_sorted_rows(name, *columns):
        arrow_table = pyarrow.parquet.read_table(
            f"{sample_dir}/{name}.parquet", columns=list(columns)
        )
        return sorted(tuple(row.values()) for row in arrow_table.to_pylist())

    return read_sorted_rows


def digest(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = conn.sql(queries.URL_VERDICTS_SQL).fetchall()
    assert_same_rows(queries.url_verdicts(spark, sample_dir).collect(), expected)


def test_token_counts_and_digests_match_reference_tokenizer(spark, sample_dir, table):
    files = (queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER)
    byte_tokenizer, word_tokenizer = (
        Tokenizer.from_file(resolve_tokenizer_path(name)) for name in files
    )
    counts, digests = [], []
    for doc_id, text in table("documents", "doc_id", "text"):
        n_tokens = len(byte_tokenizer.encode(text))
        ids = np.array(word_tokenizer.encode(text).ids, "<u4")
        counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 1024))
        digests.append(
            (doc_id, len(ids), digest(ids), digest(word_tokenizer.decode(ids, False)))
        )
    assert [
        row[:4] for row in collect_sorted_by_id(queries.token_counts(spark, sample_dir))
    ] == counts
    assert collect_sorted_by_id(queries.bpe_round_trip(spark, sample_dir)) == digests


def test_contamination_matches_brute_force(spark, sample_dir, table):
    rows = collect_sorted_by_id(queries.benchmark_contamination(spark, sample_dir))
    items = table("benchmark", "item_id", "text")
    for row, (_, text) in zip(rows, table("documents", "doc_id", "text"), strict=True):
        n_words, n_hit, item_ids = reference_contamination(text, items, window=10)
        assert row[1:6] == (
            n_words,
            n_hit,
            len(item_ids),
            digest(",".join(item_ids)),
            n_hit > 0,
        )
    assert any(row.contaminated for row in rows)


def test_language_and_quality_accuracy_on_held_out_data(spark, sample_dir, table):
    languages = dict(table("documents", "doc_id", "lang"))
    held_out = collect_sorted_by_id(
        queries.document_languages(spark, sample_dir).filter("held_out")
    )
    assert [r.doc_id for r in held_out] == [
        doc_id for doc_id in languages if zlib.crc32(b"%d" % doc_id) % 5 == 0
    ]
    assert mean(row.lang_pred == languages[row.doc_id] for row in held_out) >= 0.98

    labels = dict(table("labels", "doc_id", "quality"))
    held_out = collect_sorted_by_id(
        queries.quality_scores(spark, sample_dir).filter("held_out")
    )
    assert [r.doc_id for r in held_out] == [
        doc_id for doc_id in languages if zlib.crc32(b"%d" % doc_id) % 4 == 2
    ]
    assert (
        mean(r.predicted == labels[r.doc_id] for r in held_out if r.doc_id in labels)
        >= 0.95
    )


def test_language_model_training_excludes_held_out_fold(spark, sample_dir, table):
    token_counts = {
        doc_id: len(words_of(text)) + 1
        for doc_id, text in table("documents", "doc_id", "text")
    }
    held_out = [
        doc_id for doc_id in token_counts if zlib.crc32(b"%d" % doc_id) % 7 == 2
    ]
    rows = collect_sorted_by_id(queries.language_model_scores(spark, sample_dir))
    assert [row.doc_id for row in rows if row.held_out] == held_out
    assert {row.train_tokens for row in rows} == {
        sum(token_counts[doc_id] for doc_id in token_counts.keys() - held_out)
    }
    assert all(row.n_known == row.n_tokens for row in rows if not row.held_out)


@pytest.mark.parametrize(
    "query", [queries.similar_text_components, queries.top_collocations]
)
def test_document_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(load_plain_sql(query.__name__))
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns and not result_df.isEmpty()
        assert_same_rows(result_df.collect(), expected.fetchall())
