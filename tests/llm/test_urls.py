"""Test URL classification against a linear scan of all rules."""

from itertools import product

from mapstead.llm import reports
from mapstead.llm.urls import classify_urls
from mapstead.settings import BROADCAST_BYTES, configured
from tests.llm.corpus import lower, sample_folder, sample_rows

RULES_SCHEMA = "verdict string, host string, path string"
PAGES_SCHEMA = "page_id long, url string, host string, best string"


def reference_verdict(url, rules):
    host_and_path = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, rest = host_and_path.partition("/")
    host, path = lower(host), slash + rest
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "a://example.com/de/\nb://c": (
            "example.com",
            "/de/\nb://c",
            "example.com/de/",
            "block",
        ),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = spark.createDataFrame(
        [(None, url, "x", "x") for url in expected] * 2, PAGES_SCHEMA
    )
    rules_df = spark.createDataFrame(
        [*reports.URL_RULES, ("block", None, "/"), (None, "com", "")], RULES_SCHEMA
    )
    assert [row[1:] for row in classify_urls(pages_df, rules_df).collect()] == [
        *expected.values()
    ] * 2
    assert classify_urls(pages_df.limit(0), rules_df).collect() == []
    default_verdicts_df = classify_urls(pages_df, rules_df.limit(0), default="block")
    assert {row.verdict for row in default_verdicts_df.collect()} == {"block"}


def test_trie_and_join_strategies_match_reference(spark):
    rules = [
        ("allow", "a.b", ""),
        ("block", "b", "/x"),
        ("allow", "b", "/x/y"),
        ("block", "b", "/x/y"),
    ]
    rules += [("allow", "c.a.b", "/x/"), ("block", "a.b", "//"), ("allow", "b", "/xy")]
    hosts = "b", "a.b", "ca.b", "c.a.b", ".b", "b.", "", "a.b:80"
    paths = "", "/", "//", "/x", "/xyz", "/x/", "/x/y", "/x/yy/" + "z/" * 20_000
    urls = [f"http://{host}{path}" for host, path in product(hosts, paths)]
    pages_df = spark.createDataFrame(
        [(n, url, None, None) for n, url in enumerate(urls)], PAGES_SCHEMA
    )
    for broadcast_threshold in 1 << 20, 0:
        with configured(spark, {BROADCAST_BYTES.key: broadcast_threshold}):
            actual = sorted(
                classify_urls(
                    pages_df, spark.createDataFrame(rules, RULES_SCHEMA)
                ).collect()
            )
        assert actual == [
            (n, *reference_verdict(url, rules)) for n, url in enumerate(urls)
        ]


def test_report_matches_reference_on_sample_pages(spark):
    assert set(reports.url_verdicts(spark, sample_folder()).collect()) == {
        (page["page_id"], *reference_verdict(page["url"], reports.URL_RULES))
        for page in sample_rows("pages")
    }
