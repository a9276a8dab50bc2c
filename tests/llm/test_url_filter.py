"""Tests for URL rules, canonicalization and the Bloom filter. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from strata.llm.url_filter import (
    ALLOW,
    BLOCK,
    URLS_PER_BLOCK,
    Rule,
    canonicalize_url,
    classify_urls,
    probe_bloom_filter,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import values

RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(ALLOW, "tie.test"),
    Rule(BLOCK, "tie.test"),
)


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        table(spark, enumerate(urls), "page_id bigint, url string")
    )


def test_equivalent_urls_have_same_canonical_form(spark):
    expected = {
        "HTTPS://user@WWW.Example.com.:443//a//B/?utm_source=x&z=1&&a=2#top": "example.com/a/B?a=2&z=1",
        "http://example.com/a/B?a=2&gclid=7&z=1": "example.com/a/B?a=2&z=1",
        "http://example.com:8080/?": "example.com:8080",
        "http://example.com?next=http://other.test/": "example.com?next=http://other.test/",
        "example.com/a": None,
        "file:///a": None,
        None: None,
    }
    result_df = make_pages_df(spark, expected).select(
        "url", canonicalize_url(F.col("url"))
    )
    assert dict(result_df.collect()) == expected


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    long_path = "/x" * 50_000
    cases = {
        "http://A.Example.ORG/es/1?q#f": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
            False,
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW, False),
        "http://example.org/ES/listed": (
            "example.org",
            "/ES/listed",
            "org/",
            ALLOW,
            True,
        ),
        "http://example.org?x=/es/": ("example.org", "", None, ALLOW, False),
        "http://tie.test/": ("tie.test", "/", "tie.test/", BLOCK, False),
        "https://www.spam.test/win/#top": ("www.spam.test", "/win/", None, BLOCK, True),
        "http://É.test/a\nb": ("É.test", "/a\nb", None, ALLOW, False),
        f"http://spam.test{long_path}": ("spam.test", long_path, None, ALLOW, False),
        "example.org/es/": ("", "", None, ALLOW, False),
        "": ("", "", None, ALLOW, False),
        None: ("", "", None, ALLOW, False),
    }
    blocklist_urls = [
        "http://spam.test/win",
        "http://spam.test/win",
        "https://example.org/ES/listed",
        None,
        "",
    ]
    blocklist_df = make_pages_df(spark, blocklist_urls)
    pages_df = make_pages_df(spark, cases)
    result_df = classify_urls(
        pages_df.union(pages_df).union(pages_df.withColumn("page_id", F.lit(None))),
        blocklist_df,
        RULES,
    )
    actual = values(result_df, *result_df.columns)
    assert actual[: 2 * len(cases)] == [
        (page_id, *case)
        for page_id, case in enumerate(cases.values())
        for _ in range(2)
    ]
    assert len(actual) == 3 * len(cases)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(50_000).selectExpr(
        "id", "concat('site.test/', id) AS canonical"
    )
    candidates_df = probe_bloom_filter(
        urls_df, urls_df.filter("id < 10000"), 10_000 // URLS_PER_BLOCK
    ).filter("possible")
    assert candidates_df.filter("id < 10000").count() == 10_000
    assert candidates_df.count() < 10_000 + 0.005 * 40_000


def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages_df = make_pages_df(spark, [f"http://site.test/{i}" for i in range(2_000)])
    result_df = classify_urls(pages_df, pages_df.filter("page_id < 1000"), max_blocks=1)
    assert values(result_df, "page_id", "verdict") == [
        (n, BLOCK if n < 1_000 else ALLOW) for n in range(2_000)
    ]


@pytest.mark.parametrize("urls", [[], ["http://site.test/"]])
def test_empty_tables(spark, urls):
    assert values(
        classify_urls(make_pages_df(spark, urls), make_pages_df(spark, [])), "verdict"
    ) == [(ALLOW,)] * len(urls)
