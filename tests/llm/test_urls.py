"""Tests for URL canonicalization, the Bloom filter, rules and blocklists. All URLs are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from metricmill.llm.urls.bloom import BlockedBloomFilter
from metricmill.llm.urls.canonical import canonicalize_url, extract_host, extract_path
from metricmill.llm.urls.filtering import ALLOW, BLOCK, UrlRule, classify_urls
from metricmill.operators.reshape import create_literal_df
from tests.llm.corpus import make_pages, with_conflicting_columns


def make_urls(spark, urls):
    return create_literal_df(spark, zip(urls), "url string")


def test_extracts_host_and_path_without_canonicalizing(spark):
    expected = {
        "HTTP://WWW.Éx.COM:80/A/b?x=/1#/y": ("www.Éx.com:80", "/A/b"),
        "x://a.org?next=http://b.org/c": ("a.org", ""),
        "see ://a.org#/p": ("a.org", ""),
        "file:///p": ("", "/p"),
        "a.org/p": ("", ""),
        None: ("", ""),
    }
    result_df = make_urls(spark, expected).select(
        "url", F.struct(extract_host("url"), extract_path("url"))
    )
    assert dict(result_df.collect()) == expected


def test_equivalent_urls_have_same_canonical_form(spark):
    expected = {
        " HTTPS://me@WWW.Example.org.:443//a/./x/../b/": "example.org/a/b",
        "http://example.org/a/b?z=1&utm_source=m&a=2#c": "example.org/a/b?a=2&z=1",
        "http://example.org/%61/b/index.html?a=2&z=%31": "example.org/a/b?a=2&z=1",
        "http://example.org": "example.org/",
        "http://example.org/../?ref=x": "example.org/",
        "http://example.org:8080/A%2fb%c3%a9%zz%": "example.org:8080/A%2Fb%C3%A9%zz%",
        "http://example.org/?reference=1": "example.org/?reference=1",
        "example.org/a": None,
        None: None,
    }
    assert (
        dict(
            make_urls(spark, expected).select("url", canonicalize_url("url")).collect()
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).select(F.col("id").cast("string").alias("key"), "id")
    probed_df = BlockedBloomFilter(keys_df.filter("id < 20000"), "key").probe(
        keys_df, "passes"
    )
    hit_counts = dict(
        probed_df.filter("passes").groupBy(F.col("id") < 20_000).count().collect()
    )
    assert hit_counts[True] == 20_000
    assert 0 < hit_counts[False] < 0.005 * 80_000


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(
    spark, as_if_large
):
    blocklist_df = make_urls(
        spark, [f"http://www.example.org/{n}/" for n in range(0, 3000, 2)] * 2 + [None]
    )
    rows = [
        (n, f"https://example.org/{n}#top", None) for n in [*range(3000), *[8] * 1500]
    ]
    actual = (
        classify_urls(make_pages(spark, rows), blocklist_df)
        .select("page_id", "verdict")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (n, ALLOW if n % 2 else BLOCK) for n, *_ in rows
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    rules = [
        UrlRule(ALLOW, "com"),
        UrlRule(BLOCK, "a.com", "/en/"),
        UrlRule(ALLOW, "www.a.com", "/en/"),
    ]
    expected = {
        "http://A.com/en/1": ("a.com/en/", BLOCK),
        "http://m.a.com/en/": ("a.com/en/", BLOCK),
        "http://m.www.a.com/en/1": ("www.a.com/en/", ALLOW),
        "http://ba.com/en/1": ("com/", ALLOW),
        "http://a.com/EN/1": ("com/", ALLOW),
        "http://listed.com/": ("com/", ALLOW),
        "http://listed.com": (None, BLOCK),
        "http://a.org/" + "x/" * 2000: (None, ALLOW),
        "": (None, ALLOW),
        None: (None, ALLOW),
    }
    pages_df = with_conflicting_columns(
        make_pages(spark, [(None, url, None) for url in expected]), "host", "_block"
    )
    actual = classify_urls(
        pages_df, make_urls(spark, ["https://listed.com/", ""]), rules
    ).collect()
    assert {row.url: (row.rule, row.verdict) for row in actual} == expected
    assert {row["_block"] for row in actual} == {"mine"}
    assert "mine" not in {row.host for row in actual}


def test_classify_urls_matches_brute_force(spark):
    rng = random.Random(0)
    hosts = ["a.com", "b.a.com", "ba.com", "a.net", "b.a.net"]
    pages = [
        (host, f"/{segment}/{n}")
        for host in hosts
        for segment in "xy"
        for n in range(900)
    ]
    blocklisted = set(rng.sample(pages, 2000))
    input_pages = rng.sample(pages, 8000)
    # The last two rules tie on length, and both match b.a.net pages under /x/.
    rules = [
        UrlRule(BLOCK, "a.com", "/x/"),
        UrlRule(ALLOW, "b.a.net"),
        UrlRule(BLOCK, "a.net", "/x/"),
    ]

    def classify_page(host, path):
        host_rules = (rule for rule in rules if f".{host}".endswith(f".{rule.host}"))
        matching_rules = (rule for rule in host_rules if path.startswith(rule.path))
        fallback_rule = UrlRule(BLOCK if (host, path) in blocklisted else ALLOW, "")
        return max(
            matching_rules, key=lambda rule: len(rule.name), default=fallback_rule
        ).verdict

    rows = [
        (n, f"https://{host}{path}?ref=x", None)
        for n, (host, path) in enumerate(input_pages)
    ]
    blocklist_df = make_urls(
        spark, [f"HTTP://www.{host.upper()}:80{path}/" for host, path in blocklisted]
    )
    actual = sorted(
        classify_urls(make_pages(spark, rows), blocklist_df, rules).collect()
    )
    assert [row.verdict for row in actual] == [
        classify_page(*page) for page in input_pages
    ]
    assert [row.listed for row in actual] == [
        page in blocklisted for page in input_pages
    ]
    assert 0 < sum(row.possible_hit and not row.listed for row in actual) < 40


def test_classify_urls_handles_empty_inputs(spark):
    assert (
        classify_urls(make_pages(spark, []), make_urls(spark, ["http://a.org"])).count()
        == 0
    )
    (row,) = classify_urls(
        make_pages(spark, [(1, "http://a.org", "")]), make_urls(spark, [])
    ).collect()
    assert row.verdict == ALLOW
