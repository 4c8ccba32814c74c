"""Test the pipeline and built-in queries on a synthetic corpus with injected test cases."""

import random
from pathlib import Path

import pyarrow
import pyarrow.parquet
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from crewledger.llm import corpus_queries
from crewledger.llm.vocabulary import resolve_tokenizer_path
from crewledger.session import run_concurrently
from tests.llm.corpus import collect_sorted_by_id, generate_text

RNG = random.Random(1)
CLEAN_TEXTS = [generate_text(RNG, 80, language) for language in ["north", "south"] * 10]
BENCHMARK_QUESTION = generate_text(RNG, 15)
INJECTED_TEXTS = {
    20: None,
    21: "1 2 3",
    22: "ξένη γλώσσα " * 20,
    23: CLEAN_TEXTS[0],
    24: CLEAN_TEXTS[2] + " skor",
    25: f"{generate_text(RNG, 40)} {BENCHMARK_QUESTION.capitalize()}. {generate_text(RNG, 40)}",
    # Dummy password, not a real credential.
    26: f"{generate_text(RNG, 40)} password=not-a-real-one",
}
SCHEMA = pyarrow.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "n_chars": "int64",
        "score": "string",
    }
)


def write_corpus(folder, rows):
    tables = {
        "documents": pyarrow.Table.from_pylist(
            [dict(zip(SCHEMA.names, r)) for r in rows], SCHEMA
        ),
        "benchmark": pyarrow.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
        "labels": pyarrow.table(
            {"doc_id": [0, 1, 1, 21, None], "quality": [1, 1, None, 0, 1]}
        ),
    }
    for name, table in tables.items():
        pyarrow.parquet.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = [
        (n, text, ["north", "south"][n % 2], len(text), "own")
        for n, text in enumerate(CLEAN_TEXTS)
    ]
    rows += [
        rows[5],
        *((n, text, None, None, "own") for n, text in INJECTED_TEXTS.items()),
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows)


def test_each_stage_affects_only_its_injected_cases(spark, folder, tmp_path):
    docs = source_df = corpus_queries.read_table(spark, folder, "documents")
    remaining_injected_ids = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source_df.dtypes
        texts = [row.text for row in collect_sorted_by_id(docs)]
        assert docs.filter("n_chars <> length(text) OR score <> 'own'").isEmpty()
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        remaining_injected_ids.append(
            [
                row.doc_id
                for row in collect_sorted_by_id(docs)
                if row.doc_id in INJECTED_TEXTS
            ]
        )
    assert remaining_injected_ids == [[23, 24, 25, 26], [25, 26], [26], [26], [26]]
    assert texts == [
        *CLEAN_TEXTS,
        INJECTED_TEXTS[26].replace("password=not-a-real-one", "[REDACTED]"),
    ]
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(corpus_queries.WORD_TOKENIZER)
    )
    assert [row.ids for row in collect_sorted_by_id(docs)] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_publish_resumes_after_interruption_and_reruns_on_new_input(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def publish(last_stage):
        stages = [
            ("decontamination", corpus_pipeline.drop_contaminated),
            ("last", last_stage),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.publish(
            spark, str(tmp_path), str(tmp_path / "target")
        ).collect()

    rows = [
        (n, text, "north", 0, "")
        for n, text in enumerate([BENCHMARK_QUESTION, *CLEAN_TEXTS[:3]])
    ]
    write_corpus(tmp_path, rows)
    with pytest.raises(InterruptedError):
        publish(raise_interrupted)
    resumed = publish(corpus_pipeline.tokenize)
    assert [row[:4] for row in resumed] == [
        ("decontamination", 4, 3, True),
        ("last", 3, 3, False),
    ]
    assert [row.folder for row in publish(raise_interrupted)] == [
        row.folder for row in resumed
    ]

    write_corpus(tmp_path, rows[:2])
    recomputed = publish(corpus_pipeline.tokenize)
    assert [row[1:4] for row in recomputed] == [(2, 1, False), (1, 1, False)]
    assert [
        row.doc_id for row in spark.read.parquet(recomputed[-1].folder).collect()
    ] == [1]


def test_language_filter_keeps_selected_languages_regardless_of_labels(spark, folder):
    docs = corpus_queries.read_table(spark, folder, "documents")
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs, folder, languages=["north"]
    )
    assert [row.doc_id for row in collect_sorted_by_id(filtered_df)] == [
        *range(0, 20, 2),
        23,
        24,
        25,
        26,
    ]


def test_long_texts_are_not_truncated_and_only_final_checkpoint_remains(
    spark, tmp_path
):
    text_a = generate_text(RNG, 150_000)
    text_b = generate_text(RNG, 150_000)
    texts = [
        f"{text_a} {INJECTED_TEXTS[26]}",
        f"{text_a} skor",
        f"{text_b} {BENCHMARK_QUESTION}",
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("*/"))
    folder = write_corpus(
        tmp_path, [(n, text, "north", 0, "") for n, text in enumerate(texts)]
    )
    (row,) = corpus_pipeline.run(spark, folder).collect()
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(corpus_queries.WORD_TOKENIZER)
    )
    assert (
        row.ids
        == tokenizer.encode(
            texts[0].replace("password=not-a-real-one", "[REDACTED]")
        ).ids
    )
    assert [
        path.name.split("-")[0]
        for path in set(checkpoint_dir.glob("*/")) - existing_dirs
    ] == ["bpe_encoding"]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (None,) * 5,
            (None, "a b", "north", 3, None),
            *[(1, CLEAN_TEXTS[0], "north", 0, "")] * 2,
        ],
    ],
    ids=["empty", "nulls and repeats"],
)
def test_document_queries_preserve_row_count(spark, tmp_path, rows):
    folder = write_corpus(tmp_path, rows)
    queries = [
        corpus_queries.token_counts,
        corpus_queries.near_duplicate_groups,
        corpus_queries.bpe_round_trip,
        corpus_queries.document_languages,
        corpus_queries.language_model_scores,
        corpus_queries.benchmark_contamination,
        corpus_queries.secret_findings,
        corpus_queries.quality_scores,
        corpus_queries.similar_text_components,
    ]
    for query, result in run_concurrently(
        spark, lambda q: q(spark, folder).collect(), queries
    ).items():
        assert len(result) == len(rows), query.__name__
        assert all(None not in row for row in result if row.doc_id), query.__name__
