"""Corpus pipeline: language filtering, near-deduplication, decontamination, redaction and BPE.

Every stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input schema and return an empty DataFrame for empty input. Texts are
processed in full, without truncation.

``python corpus_pipeline.py DATA TARGET`` persists each stage's output and resumes interrupted runs.
"""

from argparse import ArgumentParser
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    coalesce,
    col,
    length,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from crewledger.datatypes import BIGINT, BOOLEAN, STRING, build_schema
from crewledger.llm import bpe_stream
from crewledger.llm.corpus_queries import WORD_TOKENIZER, read_table
from crewledger.llm.decontamination import find_contamination
from crewledger.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from crewledger.llm.near_duplicates import drop_near_duplicates
from crewledger.llm.secret_ledger import BlobLedger, redact
from crewledger.llm.vocabulary import resolve_tokenizer_path
from crewledger.session import start_session
from crewledger.sources.files import join_path
from crewledger.sources.literals import create_literal_df
from crewledger.sources.scratch import materialize_steps, create_working_folder
from crewledger.sources.table import Table

MIN_KNOWN_SHARE = 0.5
_REPORT_SCHEMA = build_schema(
    stage=STRING, rows_in=BIGINT, rows_out=BIGINT, reused=BOOLEAN, folder=STRING
)


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Keep documents that are at least half in ``languages`` (default: all the model's languages).

    Language is detected from the text, not taken from the row's label. If ``model`` is omitted, one
    is trained on the ``lang`` labels. Null texts and texts without letters are dropped. If no
    language is learned or requested, all texts with letters are kept. Duplicate rows are kept or
    dropped together.
    """
    classified_df = identify_languages(
        _wrap_in_struct(docs), model or train_language_model(docs)
    )
    share = coalesce("known_share", lit(1.0))
    if languages is not None:
        matching_languages = F.filter(
            "languages", lambda entry: entry["lang"].isin(*languages)
        )
        share = aggregate(matching_languages["share"], lit(0.0), lambda acc, x: acc + x)
    return classified_df.filter(share >= MIN_KNOWN_SHARE).select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ``doc_id`` per cluster.

    The near-duplicate threshold is a similarity of 0.8 on five-word shingles. Ties on ``doc_id``
    are broken by the lowest SHA-256 of the text, and identical rows are reduced to one. Null texts
    and texts without words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item.

    Null and empty texts are kept, as are all rows if the benchmark is empty. Duplicate rows are
    kept or dropped together.
    """
    contamination_df = find_contamination(
        _wrap_in_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter("n_hit = 0").select("doc.*")


def redact_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger: str | None = None
) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for the redacted rows.

    All rows are kept, including duplicates. Null texts and texts without secrets are unchanged.
    Pass a ``ledger`` directory to reuse earlier scan results.
    """
    scanned_df = BlobLedger(
        spark, ledger or create_working_folder(spark, "ledger")
    ).scan(_wrap_in_struct(docs))
    redacted_doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        redacted_doc = redacted_doc.withField("n_chars", n_chars)
    doc = when(size("secrets") > 0, redacted_doc).otherwise(col("doc"))
    scanned_df = scanned_df.withColumn("text", redact(col("doc.text"), col("secrets")))
    return scanned_df.select(doc.alias("doc")).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with token ``ids`` and the token count ``n_tokens``.

    All rows are kept, including duplicates. Null and empty texts produce no tokens. Existing
    ``ids`` and ``n_tokens`` columns are overwritten.
    """
    return bpe_stream.encode(docs, resolve_tokenizer_path(WORD_TOKENIZER)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared storage.

    A stage's intermediate input and temporary files are deleted once its output is written.
    """
    steps = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return materialize_steps(read_table(spark, sf_dir, "documents"), steps)


def publish(
    spark: SparkSession,
    data_dir: str,
    target: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Write each stage's output to the table ``<target>/<stage>`` and report row counts and paths.

    Each table is versioned by the input file fingerprints and ``languages``. If these are
    unchanged, a rerun resumes after the last completed stage. Otherwise all stages run again, but
    the secret scan skips texts already recorded in ``<target>/ledger``. Changes to the stage code
    or the tokenizer are not detected and require a new target.
    """
    docs = read_table(spark, data_dir, "documents")
    fingerprints = map(
        _fingerprint_files, [docs, read_table(spark, data_dir, "benchmark")]
    )
    version = repr([*fingerprints, languages and sorted(languages)])
    stage_options = {
        "language_id": {"languages": languages},
        "secret_scan": {"ledger": join_path(target, "ledger")},
    }
    report_rows = []
    rows_in = docs.count()
    reused = True
    for name, stage in STAGES:
        table = Table(spark, join_path(target, name))
        reused = reused and version in table.parts()
        if not reused:
            table.replace(
                stage(spark, docs, data_dir, **stage_options.get(name, {})), version
            )
        docs = table.read()
        rows_out = docs.count()
        report_rows.append((name, rows_in, rows_out, reused, table.path()))
        rows_in = rows_out
    return create_literal_df(spark, report_rows, _REPORT_SCHEMA)


def main() -> None:
    """Parse the command-line arguments, publish all stages and print the report."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="the folder that gets one table per stage")
    parser.add_argument(
        "--languages", nargs="+", help="the languages to keep (default: all known)"
    )
    args = parser.parse_args()
    publish(start_session(), args.data, args.target, args.languages).show(
        truncate=False
    )


def _fingerprint_files(df: DataFrame) -> str:
    """Hash the path, size and modification time of each file with rows, reading no data columns."""
    metadata = df.metadataColumn("_metadata")
    file_hash = xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    return str(
        df.select(file_hash.alias("stamp")).distinct().agg(bit_xor("stamp")).first()[0]
    )


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``doc`` struct so that operator output cannot overwrite them."""
    return docs.select("text", struct("*").alias("doc"))


if __name__ == "__main__":
    main()
