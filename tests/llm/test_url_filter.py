import re

import pytest
from pyspark.sql.functions import col

from marketlake.llm import queries
from marketlake.llm.bloom_cascade import BloomCascade
from marketlake.llm.url_filter import apply_url_rules
from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.support import assert_rows, make_df, rows, read_records

PAGE = "page_id long, url string"
RULE = "host string, path string, verdict string"
URLS = [
    None,
    "",
    "example.net/en/",
    "http://example.net",
    "http://example.net?x=/en/",
    "HTTP://WWW.Example.NET/en/1#top",
    "http://example.net/EN/",
    "http://badexample.net/en/",
    "http://internet/",
    "http://net/",
    "http://.net/\n",
    "http://example.net:8080/",
    "http://ÄÖ.example.com/de/?next=http://example.org/fr/",
    "http://example.com/de",
    "http://a.example.com/de/news/1",
    "://org/fr/",
    "http://" + "a." * 30_000 + "org/fr/" + "b" * 30_000,
]


def brute_force(url, rules):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def test_query_matches_brute_force_without_join_or_python_udf(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    pages = read_records(sample_dir, "pages")
    expected = [
        (page["page_id"], *brute_force(page["url"], queries.URL_RULES))
        for page in pages
    ]
    assert_rows(verdicts_df, expected)
    assert not re.search("Join|Exchange|Python|html", get_physical_plan(verdicts_df))


@pytest.mark.parametrize("rules_per_cascade", [100, 4])
def test_handles_edge_case_urls_and_rules(spark, rules_per_cascade):
    rules = [
        *queries.URL_RULES,
        ("org", "/fr/", "block"),
        ("a.example.com", "", "allow"),
    ]
    rules += [("com", "/de/news/1", "allow")]
    invalid_rules = [(None, "/", "block"), ("com", "/", None)]
    records = [*enumerate(URLS), (5, URLS[5]), (None, URLS[9])]
    pages = with_conflicting_columns(
        make_df(spark, PAGE, records), "host", "key", "best"
    )
    verdicts_df = apply_url_rules(
        pages, make_df(spark, RULE, rules + invalid_rules), "allow", rules_per_cascade
    )
    assert_rows(
        verdicts_df.select("page_id", "host", "path", "rule", "verdict", "key"),
        [(page_id, *brute_force(url, rules), "mine") for page_id, url in records],
    )


def test_cascade_is_exact_despite_bloom_filter_false_positives(spark):
    universe_df = spark.range(40_000).select(
        "id", col("id").cast("string").alias("key")
    )
    cascade = BloomCascade.of(
        universe_df.filter("id % 50 = 0"), universe_df, shrink=3.0
    )
    assert len(cascade.filters) >= 3
    assert universe_df.filter(cascade.filters[0].accepts(col("key"))).count() > 800
    members_df = universe_df.filter(cascade.contains(col("key")))
    assert rows(members_df, "id") == [(n,) for n in range(0, 40_000, 50)]


def test_handles_empty_rules_and_empty_pages(spark):
    verdicts_df = apply_url_rules(
        make_df(spark, PAGE, [(1, "http://a/")]), make_df(spark, RULE, []), "block"
    )
    assert rows(verdicts_df, "rule", "verdict") == [(None, "block")]
    assert (
        rows(
            apply_url_rules(
                make_df(spark, PAGE, []), make_df(spark, RULE, queries.URL_RULES)
            )
        )
        == []
    )
