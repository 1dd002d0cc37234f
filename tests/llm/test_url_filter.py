"""Tests for URL filtering against brute-force rule matching. All URLs are synthetic."""

import re
from collections import Counter
from itertools import product

import pytest

from stockflow.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm.texts import with_conflicting_columns
from tests.support import make_df, collect_sorted

RULES = [
    ("allow", "test", "/"),
    ("block", "shop.test", "/en/"),
    ("block", "shop.test", "/en/"),
    ("allow", "WWW.shop.test", "/en/"),
    ("allow", "shop.test", "/en/ab"),
    ("block", "m.shop.test", "/en/"),
    ("block", "invalid", None),
    ("allow", "invalid", ""),
    ("block", None, "/"),
    (None, "test", "/fr/"),
    *[("block", f"site{i}.example", "/") for i in range(600)],
]
HOSTS = [
    "test",
    "shop.test",
    "WWW.Shop.TEST",
    "m.shop.test",
    "myshop.test",
    "shop.test:80",
    "É.invalid",
    "",
    "site7.example",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/en/abc",
    "/fr/?/en/",
    "?x=/en/",
    "#/en/",
    "/en/a\nb#c",
]
URLS = [
    None,
    "",
    "shop.test/en/",
    "a://b://shop.test/en/",
    f"x://{'a.' * 20_000}shop.test{'/en' * 20_000}",
]
URLS += [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
PAGES = [*enumerate(URLS), (9, URLS[9]), (None, URLS[20])]


def brute_force_match(page_id: int | None, url: str | None) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    rules = [
        (verdict, domain.lower(), prefix or "")
        for verdict, domain, prefix in RULES
        if verdict and domain
    ]
    matching_rules = [
        (
            len(domain + prefix),
            verdict == "block",
            len(domain),
            domain + prefix,
            verdict,
        )
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


@pytest.mark.parametrize("prefix_bytes", [4, 1], ids=["usual", "colliding"])
def test_longest_matching_rule_takes_precedence(spark, prefix_bytes):
    pages = with_conflicting_columns(make_df(spark, "page_id long, url string", PAGES))
    rules = make_df(spark, "verdict string, host string, path string", RULES)
    result = apply_url_rules(pages, rules, prefix_bytes=prefix_bytes)
    assert Counter(collect_sorted(result)) == Counter(
        brute_force_match(*page) for page in PAGES
    )


def test_handles_empty_rules_and_empty_pages(spark):
    pages = make_df(spark, "page_id long, url string", [(1, "http://a.test/x")])
    assert collect_sorted(
        apply_url_rules(pages, create_rule_table(spark, []), default="block")
    ) == [(1, "a.test", "/x", None, "block")]
    assert (
        apply_url_rules(pages.limit(0), create_rule_table(spark, RULES[:2])).count()
        == 0
    )
