"""URL filtering against allowlists and blocklists of any size, using only DataFrame functions.

Every list entry is a canonical URL, and a page has only a few candidate keys: its own canonical URL
and its host suffixes combined with its path prefixes. A blocked Bloom filter built from the list
discards nearly all candidates before the shuffle, and an exact join removes the false positives.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from crewledger.llm.batches import unique_column_name
from crewledger.llm.bloom import MAX_FILTER_BYTES, BloomFilter, bloom_left_join
from crewledger.operators.skew import lookup
from crewledger.sources.scratch import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
_URL_COLUMN = "_judged_url"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    url_col: str = "url",
    filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and a ``verdict`` of allow or block.

    ``rules`` has ``host``, ``path`` (empty or starting with a slash) and ``verdict`` columns. A rule
    matches its host and all subdomains when its path is a prefix of the page's. The longest rule wins;
    ties go to block, then to the lexicographically last rule. If no rule matches, a page is blocked
    when its canonical URL equals that of a ``url`` in ``blocked_urls``, and is allowed otherwise.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed. Rules without a
    host or verdict are ignored, null paths are treated as empty, and entries are deduplicated. Very
    long URLs are handled normally, as the candidate count is bounded regardless of URL length.
    """
    lookup_df = materialize(_build_rule_lookup(rules, blocked_urls), "url-list")
    urls_df = pages.select(col(url_col).cast("string").alias(_URL_COLUMN))
    candidates_df = _generate_rule_candidates(urls_df, lookup_df)
    if blocked_urls is not None:
        candidates_df = candidates_df.unionByName(
            urls_df.withColumn("entry", canonicalize_url(col(_URL_COLUMN)))
        )
    bloom = BloomFilter(lookup_df, "entry", most_bytes=filter_bytes)
    matches_df = lookup(
        bloom.possible(candidates_df, "entry"), lookup_df.hint("shuffle_hash"), "entry"
    )
    precedence = struct(F.length("rule"), col("verdict") == "block", "rule", "verdict")
    best_match_df = (
        matches_df.filter(col("verdict").isNotNull())
        .groupBy(_URL_COLUMN)
        .agg(F.max(precedence).alias("it"))
    )
    verdicts_df = materialize(
        best_match_df.select(_URL_COLUMN, "it.rule", "it.verdict"), "url-verdicts"
    )

    join_key = unique_column_name(pages, _URL_COLUMN)
    keyed_df = pages.withColumn(join_key, col(url_col).cast("string")).drop(
        "rule", "verdict"
    )
    verdict = coalesce("verdict", lit("allow"))
    output_columns = {
        "host": url_host(col(join_key)),
        "path": url_path(col(join_key)),
        "verdict": verdict,
    }
    joined_df = bloom_left_join(
        keyed_df, verdicts_df.withColumnRenamed(_URL_COLUMN, join_key), join_key
    )
    return joined_df.withColumns(output_columns).drop(join_key)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Normalize common variants of a URL to ``//host/path?query``, or null if it has no host.

    Strips the scheme, userinfo, ``www.``, default port, trailing slash, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = rtrim(url_path(url), lit("/"))
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(lit("//"), host, path), query))


def _build_rule_lookup(rules: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    """Return one row per ``entry`` with its ``verdict``. ``rule`` is null for exact-URL blocks."""
    rule = concat(_ascii_lower(col("host")), coalesce("path", lit("")))
    valid_rules_df = rules.filter(
        (col("host") != "") & col("verdict").isin("allow", "block")
    )
    entries_df = valid_rules_df.select(
        rule.alias("entry"), rule.alias("rule"), "verdict"
    )
    if blocked_urls is not None:
        blocked_df = blocked_urls.select(
            canonicalize_url(col("url")).alias("entry")
        ).dropna()
        entries_df = entries_df.unionByName(
            blocked_df.withColumn("verdict", lit("block")), True
        )
    return entries_df.groupBy("entry").agg(
        *(F.max(name).alias(name) for name in ("rule", "verdict"))
    )


def _generate_rule_candidates(urls_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Explode each URL into join keys for every host label count and path length used by a rule."""
    rule_host = substring_index("rule", "/", 1)
    label_counts, path_lengths = (
        lookup_df.filter(col("rule").isNotNull())
        .agg(
            collect_set(size(split(rule_host, r"\."))),
            collect_set(F.length("rule") - F.length(rule_host)),
        )
        .first()
    )
    host, path = col("host"), col("path")
    host_suffixes = transform(
        lit(label_counts).cast("array<int>"),
        lambda count: call_function("substring_index", host, lit("."), -count),
    )
    path_prefixes = transform(
        lit(path_lengths).cast("array<int>"), lambda length: left(path, length)
    )
    return (
        urls_df.withColumns(
            {"host": url_host(col(_URL_COLUMN)), "path": url_path(col(_URL_COLUMN))}
        )
        .withColumn("host", explode(array_distinct(host_suffixes)))
        .withColumn("path", explode(array_distinct(path_prefixes)))
        .select(_URL_COLUMN, concat(host, path).alias("entry"))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
