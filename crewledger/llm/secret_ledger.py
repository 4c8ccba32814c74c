"""Incremental secret scanning over every version of every file, using only DataFrame functions.

Each distinct text is a *blob*, content-addressed by its SHA-256 hash. A ledger records the rule
versions each blob has been scanned with and their findings. A text is therefore scanned once, however
many paths and revisions contain it, and adding or changing a rule rescans with only that rule.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from crewledger.llm.batches import unique_column_name
from crewledger.llm.bloom import BloomFilter, bloom_left_join
from crewledger.operators.frames import alias_columns
from crewledger.sources.literals import create_literal_df
from crewledger.sources.scratch import materialize
from crewledger.sources.table import Table

_BLOB_COLUMN = "_blob"
_CHUNK_CHARS = 512
_LEDGER_ENTRY_SCHEMA = (
    f"{_BLOB_COLUMN} binary, rules array<string>, "
    "findings array<struct<rule: string, start: long, end: long>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds leftmost non-overlapping matches of a Java regex, which must not match "".

    A match whose ``group`` has fewer than ``shortest`` characters is dropped but still consumes input.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of the rule that changes whenever any field does."""
        return sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Credential assignments, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Secrets with a recognizable format. A private key with no END line matches to the end of the text.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"(?s)-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----.*?(?:-----END [A-Z0-9 ]++-----|\z)",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "prefixed_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
    SecretRule("url_password", r"://[^\s/:@]*+:[^\s/]+@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """A ledger of scan results stored in ``folder``. Each scan's entries are committed atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = Table(spark, folder)

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the versions of the ``rules`` run and the findings."""
        if self.table.exists():
            return self.table.read()
        return create_literal_df(
            self.spark, [], StructType.fromDDL(_LEDGER_ENTRY_SCHEMA)
        )

    def scan(
        self,
        file_versions: DataFrame,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
        text_col: str = "text",
    ) -> DataFrame:
        """Scan incrementally and add a ``secrets`` array of ``kind``, ``start`` and ``end`` to each row.

        Other columns, such as path and revision, are passed through. Spans are end-exclusive code
        point offsets, sorted by start and then by rule order. A null text is treated as empty and
        has no secrets. Texts and secrets may be of any length. The ledger stores only positions,
        never secret values.
        """
        rules = list(dict.fromkeys(rules))
        if not rules:
            raise ValueError("a scan needs at least one rule")
        content = coalesce(col(text_col).cast("string"), lit(""))
        blob_col = unique_column_name(file_versions, _BLOB_COLUMN)
        hashed_df = file_versions.withColumn(blob_col, unhex(sha2(content, 256)))
        self._record(
            hashed_df.select(col(blob_col).alias(_BLOB_COLUMN), content.alias("text")),
            rules,
        )
        secrets_df = materialize(
            self._secrets(rules).withColumnRenamed(_BLOB_COLUMN, blob_col), "secrets"
        )
        empty_array = array().cast(secrets_df.schema["secrets"].dataType)
        joined_df = bloom_left_join(hashed_df.drop("secrets"), secrets_df, blob_col)
        return joined_df.withColumn("secrets", coalesce("secrets", empty_array)).drop(
            blob_col
        )

    def _record(self, blobs: DataFrame, rules: Sequence[SecretRule]) -> None:
        """Scan blobs with any rules not yet applied to them and append the results to the ledger.

        Only hashes are joined to the ledger; a text is shuffled only if it is likely to need a scan.
        """
        scanned_df = (
            self.entries()
            .groupBy(_BLOB_COLUMN)
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        rule_versions = lit([rule.version for rule in rules])
        missing_rules = coalesce(
            array_except(rule_versions, "seen"), rule_versions
        ).alias("rules")
        pending_df = (
            blobs.select(_BLOB_COLUMN)
            .distinct()
            .join(scanned_df, _BLOB_COLUMN, "left")
            .select(_BLOB_COLUMN, missing_rules)
        )
        pending_df = materialize(pending_df.filter(size("rules") > 0), "unseen-blobs")
        if pending_df.isEmpty():
            return
        texts_df = (
            BloomFilter(pending_df, _BLOB_COLUMN)
            .possible(blobs, _BLOB_COLUMN)
            .dropDuplicates([_BLOB_COLUMN])
        )
        self.table.add(
            _scan_blobs(texts_df.join(pending_df, _BLOB_COLUMN), rules),
            f"scan-{uuid4().hex}",
        )

    def _secrets(self, rules: Sequence[SecretRule]) -> DataFrame:
        rule_position = array_position(
            lit([rule.version for rule in rules]), col("rule")
        )
        findings_df = (
            self.entries()
            .select(_BLOB_COLUMN, inline("findings"))
            .filter(rule_position > 0)
        )
        kind = element_at(lit([rule.kind for rule in rules]), rule_position.cast("int"))
        secret = struct(kind.alias("kind"), "start", "end").alias("secret")
        sorted_findings = sort_array(
            collect_list(struct("start", rule_position, secret))
        )
        return findings_df.groupBy(_BLOB_COLUMN).agg(
            sorted_findings["secret"].alias("secrets")
        )


def redact(text: Column, secrets: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each contiguous range covered by secrets with one marker. A null text stays null.

    Spans may be overlapping, adjacent or unordered: with starts and ends sorted independently,
    text is retained exactly where an end precedes the next start.
    """
    gap_starts = array_prepend(sort_array(secrets["end"]), 0)
    gap_ends = array_append(sort_array(secrets["start"]), length(text))
    gaps = F.filter(
        arrays_zip(*alias_columns(start=gap_starts, end=gap_ends)),
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(secrets)),
    )
    return when(
        size(secrets) > 0, array_join(_extract_spans(text, gaps), marker)
    ).otherwise(text)


def _extract_spans(text: Column, spans: Column) -> Column:
    """Return the substring for each span.

    ``substring`` scans from the start of the text, which is quadratic for many spans of a long
    text. Instead, the text is split once into fixed-size chunks and each span reads only its own.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        first, last = (
            floor(span[field] / _CHUNK_CHARS).cast("int") for field in ("start", "end")
        )
        covering_text = array_join(F.slice(chunks, first + 1, last - first + 1), "")
        return substring(
            covering_text, span["start"] % _CHUNK_CHARS + 1, span["end"] - span["start"]
        )

    text_chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    # Bind the chunks to a lambda argument so they are evaluated once rather than per span.
    return transform(
        array(text_chunks),
        lambda chunks: transform(spans, lambda s: extract_span(chunks, s)),
    )[0]


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan blobs into ledger entries. End offsets are the running sum of gap and match lengths."""
    matches_df = blobs.select(
        _BLOB_COLUMN, "rules", inline_outer(concat(*map(_find_matches, rules)))
    )
    window = Window.partitionBy(_BLOB_COLUMN, "rule").orderBy("number")
    end = F.sum(col("gap") + col("size")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    finding = struct("rule", (col("end") - col("size")).alias("start"), "end")
    findings = collect_list(when(col("counts"), finding)).alias("findings")
    return (
        matches_df.withColumn("end", end).groupBy(_BLOB_COLUMN, "rules").agg(findings)
    )


def _find_matches(rule: SecretRule) -> Column:
    def to_match_struct(match: Column, index: Column) -> Column:
        lengths = alias_columns(gap=length(match["gap"]), size=length(match["whole"]))
        meets_min_length = length(match["group"]) >= rule.shortest
        return struct(
            *alias_columns(
                rule=lit(rule.version), number=index, counts=meets_min_length
            ),
            *lengths,
        )

    match_arrays = alias_columns(
        gap=split("text", rule.pattern),
        whole=regexp_extract_all("text", lit(rule.pattern), 0),
        group=regexp_extract_all("text", lit(rule.pattern), rule.group),
    )
    rule_applies = array_contains("rules", rule.version) & col("text").rlike(
        rule.pattern
    )
    return when(
        rule_applies, transform(arrays_zip(*match_arrays), to_match_struct)
    ).otherwise(array())
