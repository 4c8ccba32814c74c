"""Predefined jobs over a directory containing the documents, pages, benchmark and labels tables."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    explode,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from crewledger.llm import bpe_stream
from crewledger.llm.bloom import bloom_left_join
from crewledger.llm.collocations import mine_collocations
from crewledger.llm.decontamination import find_contamination
from crewledger.llm.hyperminhash import SimilarityConfig
from crewledger.llm.jaccard_join import JoinSettings, jaccard_components
from crewledger.llm.language_id import identify_languages, train_language_model
from crewledger.llm.lm_scoring import train_and_score
from crewledger.llm.near_duplicates import find_near_duplicates
from crewledger.llm.quality import score_quality, train_classifier
from crewledger.llm.secret_ledger import BASE_RULES, BlobLedger
from crewledger.llm.token_counts import count_tokens
from crewledger.llm.url_filter import classify_urls
from crewledger.llm.vocabulary import resolve_tokenizer_path
from crewledger.sources.files import join_path
from crewledger.sources.scratch import materialize, new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SUBWORD_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 1024
QUALITY_THRESHOLD = 0.7
# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# DuckDB reference query for ``url_verdicts``; evaluates every rule against every page.
URL_VERDICTS_SQL = f"""
WITH rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['h', 'p']) AS part,
           translate(part['h'], '{ascii_uppercase}', '{ascii_lowercase}') AS host,
           part['p'] AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN LATERAL (
    SELECT rule_host || rule_path AS rule, verdict FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and how much of it fits the context window."""
    counts = count_tokens(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        CONTEXT_TOKENS,
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    return counts.select("doc_id", n_bytes, "n_tokens", "over_limit", "fit_chars")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, and whether the crawl policy allows it."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_array).toDF("verdict", "host", "path")
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a similarity threshold of 0.85."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicates(_read_texts(spark, data_dir), config)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe_stream.round_trip(
        _read_texts(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        array_join("languages.lang", ",").alias("languages"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability, holding out one of seven folds from training."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _in_fold(2, folds=7))
    model, scored = train_and_score(
        docs, resolve_tokenizer_path(SUBWORD_RANKS), ~col("held_out")
    )
    train_tokens = lit(model.words.n_tokens).cast("long").alias("train_tokens")
    count_cols = ("n_tokens", "n_known", train_tokens)
    score_cols = ("base_score", "score")
    return scored.select("doc_id", "held_out", *count_cols, *score_cols, "n_subwords")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark passages, and which items they match."""
    matches = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_spans(col("spans"), "start", "end").alias("spans"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Locate secrets in each document. Pass a ``ledger`` directory to reuse earlier scan results."""
    ledger_dir = ledger or new_scratch_path(spark, "ledger")
    findings = BlobLedger(spark, ledger_dir).scan(_read_texts(spark, data_dir))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    kinds = [rule.kind for rule in BASE_RULES]
    fields = ("kind", "start", "end")
    return findings.select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(_format_spans(filter_by_kind(*kinds), *fields), 256).alias("base_sha256"),
        _format_spans(col("secrets"), *fields).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out one of four folds from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    labels = read_table(spark, data_dir, "labels").filter(
        ~held_out & col("quality").isin(0, 1)
    )
    labels = labels.groupBy("doc_id").agg(collect_set("quality").alias("labels"))
    labeled_docs = bloom_left_join(docs, materialize(labels, "labels"), "doc_id")
    examples = labeled_docs.select("text", explode("labels").alias("label"))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(docs, train_classifier(examples))
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def similar_text_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at exact Jaccard similarity 0.85 on 4-word shingles."""
    return jaccard_components(
        _read_texts(spark, data_dir), JoinSettings(shingle_words=4, percent=85)
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language among phrases that occur at least 100 times."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, folds: int) -> Column:
    """Test fold membership. A null ``doc_id`` yields null, so the row is scored but never trained on."""
    return crc32(col("doc_id").cast("string")) % folds == fold


def _format_spans(spans: Column, *fields: str) -> Column:
    def format_span(span: Column) -> Column:
        return concat_ws(":", *(span[field] for field in fields))

    return array_join(transform(spans, format_span), ",")
