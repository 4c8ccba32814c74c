"""Test URL filtering against brute-force rule matching. All URLs are fictitious."""

import itertools
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crewledger.llm.bloom import BloomFilter, bloom_left_join
from crewledger.llm.url_filter import classify_urls
from tests.helpers import sort_rows, get_physical_plan, collect_sorted, written_plans

RULES = [
    ("test", "/", "allow"),
    ("shop.test", "/en/", "block"),
    ("shop.test", "/en/", "allow"),
    ("WWW.shop.test", "/en/", "allow"),
    ("a.test", "/e", "allow"),
    ("test", "/en/", "block"),
    ("invalid", None, "block"),
    (None, "/", "block"),
    ("shop.test", "/fr/", None),
]
HOSTS = [
    "test",
    "a.test",
    "Shop.TEST",
    "myshop.test",
    "x.www.shop.test",
    "test:8",
    "É.invalid",
    "",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/en/1?x=/fr/#y",
    "/fr/",
    "?q=http://a.test/en/",
    "/\n",
]
URLS = [
    None,
    "",
    "shop.test/en/",
    *(f"http://{h}{p}" for h, p in itertools.product(HOSTS, PATHS)),
]


def make_rules_df(spark, rules):
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def judged_by_hand(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    rules = [(h.lower(), p or "", verdict) for h, p, verdict in RULES if h and verdict]
    matching_rules = [
        (len(h + p), verdict, h + p)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize(
    "filter_bytes", [64, 1 << 20], ids=["saturated filter", "roomy filter"]
)
def test_longest_matching_rule_takes_precedence(spark, as_if_large, filter_bytes):
    unrelated_rules = spark.range(3000).selectExpr(
        "concat('site', id)", "'/x'", "'block'"
    )
    rules = make_rules_df(spark, RULES).union(unrelated_rules)
    pages = spark.createDataFrame(
        [(url, 1, 2) for url in URLS * 2], ["url", "rule", "host"]
    )
    with written_plans() as plans:
        classified_df = classify_urls(pages, rules, filter_bytes=filter_bytes)
    expected = sort_rows(map(judged_by_hand, URLS * 2))
    assert (
        collect_sorted(classified_df, "url", "host", "path", "rule", "verdict")
        == expected
    )
    assert not re.search(
        "EvalPython|InArrow|InPandas", str(plans) + get_physical_plan(classified_df)
    )


def test_blocklist_matches_normalized_urls(spark):
    verdicts = {
        "HTTPS://user@WWW.Bad.example:443/page/?b=2&utm_source=x&a=1#top": "block",
        "http://bad.example/page?a=1&b=2": "block",
        "http://bad.example/page?a=1": "allow",
        "http://bad.example/page/2?a=1&b=2": "allow",
        "http://spared.test/": "allow",
    }
    blocklist = [
        ["http://bad.example/page?a=1&b=2"],
        ["http://spared.test/"],
        [None],
        ["no scheme"],
    ]
    pages = spark.createDataFrame([[url] for url in verdicts], "url string")
    classified_df = classify_urls(
        pages,
        make_rules_df(spark, RULES),
        spark.createDataFrame(blocklist, "url string"),
    )
    assert dict(collect_sorted(classified_df, "url", "verdict")) == verdicts


def test_empty_rules_allow_all_and_empty_input_returns_no_rows(spark):
    pages = spark.createDataFrame([["http://a.test/"]], "url string")
    assert collect_sorted(
        classify_urls(pages, make_rules_df(spark, [])), "rule", "verdict"
    ) == [(None, "allow")]
    assert classify_urls(pages.limit(0), make_rules_df(spark, RULES)).collect() == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter(spark.range(5000), "id")
    candidates_df, absent_df = bloom.split(
        spark.range(100_000).select(col("id").cast("int")), "id"
    )
    assert (
        absent_df.agg(F.min("id")).first()[0] >= 5000 and candidates_df.count() < 5300
    )


def test_classifies_long_urls_and_preserves_input_columns(spark):
    urls = [
        f"http://{'a.' * 200_000}shop.test/{part}/{'b/' * 200_000}"
        for part in ("en", "de")
    ]
    pages = spark.createDataFrame(
        zip(urls, ["block", "allow"]), "url string, _judged_url string"
    )
    classified_df = classify_urls(pages, make_rules_df(spark, RULES), pages.limit(0))
    assert collect_sorted(classified_df, "_judged_url", "verdict") == [
        ("allow",) * 2,
        ("block",) * 2,
    ]


def test_bloom_join_preserves_columns_that_collide_with_internal_names(
    spark, as_if_large
):
    left_df = spark.range(9000).selectExpr(
        "id % 2 AS id", "'a' AS _salt", "'b' AS _Bloom_Block"
    )
    joined_df = bloom_left_join(
        left_df, spark.range(1).selectExpr("id", "'c' AS value"), "id"
    )
    assert joined_df.columns == [*left_df.columns, "value"]
    assert collect_sorted(joined_df.distinct()) == [
        (0, "a", "b", "c"),
        (1, "a", "b", None),
    ]
