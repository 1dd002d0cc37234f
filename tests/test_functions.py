"""Unit tests for the column functions. The malformed inputs are synthetic."""

import csv
import io
import math
import random
import re
import time
from datetime import date

import pytest
from pyspark.sql import functions as F

from stockflow.functions import blocks, stock, text, times
from stockflow.functions.markup import parse_listing, parse_listing_html
from stockflow.functions.object_literals import parse_variants_literal
from stockflow.functions.urls import resolve_url
from tests.odd_tables import block, variant
from tests.support import make_df


def evaluate(spark, column_fn, inputs, data_type="string") -> list:
    input_df = make_df(spark, f"position int, value {data_type}", enumerate(inputs))
    results = input_df.select(
        "position", column_fn(F.col("value")).alias("result")
    ).toArrow()
    return results.sort_by("position")["result"].to_pylist()


def assert_cases(spark, column_fn, cases: dict, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_weekday_and_month_names(spark):
    assert_cases(
        spark,
        times.weekday_name,
        {date(2025, 6, 28): "Saturday", date(2025, 6, 30): "Monday"},
        "date",
    )
    assert_cases(
        spark,
        times.month_name,
        {date(2025, 1, 1): "January", date(2024, 12, 31): "December"},
        "date",
    )


def test_splits_tags(spark):
    cases = {
        "a, b": ["a", "b"],
        "a,": ["a", ""],
        "\N{NO-BREAK SPACE}a b\t": ["a b"],
        "": [""],
        None: [],
    }
    assert_cases(spark, text.split_tags, cases)


def test_money_is_rounded_half_even_on_the_binary_value(spark):
    assert_cases(
        spark,
        stock.round_money,
        {0.125: 0.12, 0.545: 0.55, 1.005: 1.0, 1.015: 1.01, None: None},
        "double",
    )


def test_liability_at_price_zero_is_not_negative_zero(spark):
    [amount] = evaluate(
        spark, lambda price: stock.refund_liability(F.lit(-2), price), [0.0], "double"
    )
    assert math.copysign(1, amount) == 1


def test_resolves_urls(spark):
    base_url = "https://shop.example"
    cases = {
        "": base_url,
        "?page=2": f"{base_url}?page=2",
        "#top": f"{base_url}#top",
        "products/x": f"{base_url}/products/x",
        " /A%d7/b//c?q=/../#": f"{base_url}/A%d7/b//c?q=/../#",
        "../collections/../products/./x": f"{base_url}/products/x",
        "/a/b/..": f"{base_url}/a/",
        "..": f"{base_url}/",
        "/a/.b/..c": f"{base_url}/a/.b/..c",
        "//cdn.example/a/../b": "https://cdn.example/b",
        "HTTP://Other.example": "HTTP://Other.example",
        "javascript:void(0)": "javascript:void(0)",
    }
    assert_cases(spark, lambda href: resolve_url(F.lit(base_url), href), cases)


def test_flat_parser_drops_untracked_variant_and_assigns_its_availability_to_the_next(
    spark,
):
    page = block(
        "bag",
        variant("A", -2),
        variant("B", "null", available="true"),
        variant("C", 0, "1,299.90"),
        variant("D", 1),
    )
    [variants] = evaluate(
        spark,
        lambda html: blocks.block_variants(blocks.page_blocks(html)[0]["block"]),
        [page],
    )
    assert [tuple(row.values()) for row in variants] == [
        ("true", "-2", "9.90", "ILS", "A"),
        ("true", "0", "1299.90", "ILS", "C"),
        ("false", "1", "9.90", "ILS", "D"),
    ]


def test_block_without_variant_titles_returns_empty_without_hanging(spark):
    malformed_block = block("bag", *[variant("x", 1).replace("title", "name")] * 500)
    assert evaluate(spark, blocks.block_variants, [malformed_block]) == [[]]


@pytest.mark.parametrize(
    "page, variants",
    [
        (
            block("bag", *[variant("x", 1)] * 2000)
            .replace("title: `Day bag `,", "")
            .replace("\n", " "),
            2000,
        ),
        (block("bag", *[variant("x", 1).replace("title", "name")] * 20_000), 0),
        (block("bag", "tags: [" * 100_000 + "\n" * 200_000).replace("]", ""), 0),
        (block("bag").removesuffix("});</script>") * 20_000, 0),
    ],
    ids=[
        "no product title",
        "no variant titles",
        "open tags and blank lines",
        "blocks cut off",
    ],
)
def test_malformed_pages_parse_in_linear_time(spark, page, variants):
    def parse_block(match):
        return F.struct(
            *blocks.extract_block_fields(match["block"]),
            F.size(blocks.block_variants(match["block"])).alias("n"),
        )

    start_time = time.perf_counter()
    [products] = evaluate(
        spark, lambda html: F.transform(blocks.page_blocks(html), parse_block), [page]
    )
    assert sum(product["n"] for product in products) == variants
    assert time.perf_counter() - start_time < 10


@pytest.mark.parametrize(
    "field, plain, pieces",
    [
        (
            "title",
            r"title\s*:\s*`(.*?)`[\s\S]*?variants\s*:",
            ["title:", "title: `", "`", "variants :"],
        ),
        ("tags", r"tags\s*:\s*\[([^\]]*)\]", ["tags:", "tags: [", "[", "]"]),
        (
            "product_id",
            r"""\n\s*id\s*:\s*["'](\d{8,})["']""",
            ["id: '12345678'", "id:\n'87654321\"", "id:", "\r"],
        ),
    ],
)
def test_linear_time_patterns_match_reference_regexes(spark, field, plain, pieces):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*pieces, "\n", " ", "x"], k=rng.randrange(14)))
        for _ in range(20_000)
    ]
    actual = evaluate(
        spark,
        lambda block: blocks._find_first(
            block, getattr(blocks.DEFAULT_BLOCK_PATTERNS, field)
        ),
        texts,
    )
    assert actual == [
        match and match[1] for match in map(re.compile(plain).search, texts)
    ]


def test_block_extraction_handles_unicode_noncharacters(spark):
    rng = random.Random(0)
    reference_pattern = r"(?s)aco_allProducts\.set\(`([^`]+)`\s*,\s*(\{.*?\})\);"
    fragments = [
        "aco_allProducts.set(`h`, {",
        "aco_allProducts.set(`",
        "`,{",
        "});",
        "$1\\",
        "x\n",
    ] * 4
    fragments += ["\ufdd0", "\ufdd1"]
    pages = ["".join(rng.choices(fragments, k=10)) for _ in range(5000)]
    actual = [
        [tuple(match.values()) for match in matches]
        for matches in evaluate(spark, blocks.page_blocks, pages)
    ]
    assert actual == [re.findall(reference_pattern, page) for page in pages]
    assert evaluate(spark, blocks.has_block, pages) == list(map(bool, actual))


@pytest.mark.parametrize(
    ("html", "cards"),
    [
        (
            '<PRODUCT-CARD HANDLE=a><a>x</a><A title=">" HREF=\'/a&amp;b\'></A><a href="/c">',
            [("a", "/a&b")],
        ),
        ('<product-card handle="a"></product-card><a href="/outside">', [("a", None)]),
        (
            '<product-card handle="a"><a href="?b=1&section=2&#38;c=3">',
            [("a", "?b=1&section=2&c=3")],
        ),
        ('<product-card handle="a"><img><a href></product-card>', [("a", "")]),
        (
            '<product-card handle="a"><product-card handle="b"><a href="/b">',
            [("a", "/b"), ("b", "/b")],
        ),
        (
            '<product-card handle="a"><product-card></product-card><a href="/a">',
            [("a", "/a"), (None, None)],
        ),
        ('<div><product-card handle="a"></div><a href="/outside">', [("a", None)]),
        ('<product-card handle="a"></p><![junk]><a href="/a">', [("a", "/a")]),
        (
            '<script>"<product-card>"</script><product-card-skeleton><!-- > <product-card handle="cut">',
            [],
        ),
    ],
)
def test_parses_product_cards(html, cards):
    assert [tuple(card.values()) for card in parse_listing_html(html)["cards"]] == cards


def test_parse_listing_uses_first_next_link(spark):
    cases = {
        '<a rel="next" href="/a"><link rel="nextish" href="/b"><link href=/c rel="prefetch next">': "/c",
        '<link rel="next"><link rel="next" href="/late">': "",
        "<LINK REL = 'n&#101;xt' HREF='/coded'>": "/coded",
        '<!-- <link rel="next" href="/old"> -->': None,
        None: None,
    }
    assert_cases(spark, lambda html: parse_listing(html)["next_href"], cases)


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (
            "{title: 'a]}\\'', availableForSale: false, quantityAvailable: null,},",
            [("a]}\\'", False, None)],
        ),
        (
            "{title: `a`, title: `b`, price: {title: `c`}, quantityAvailable: -3}",
            [("b", None, -3)],
        ),
        (
            f"{{title: 1, availableForSale: 'true', quantityAvailable: {2**63}}}",
            [(None, None, None)],
        ),
        (
            "7, {quantityAvailable: 2.0}, {quantityAvailable: true}",
            [None, (None, None, None), (None, None, None)],
        ),
    ],
)
def test_nested_parser_reads_top_level_keys_of_each_variant(body, expected):
    variants = parse_variants_literal(
        f"{{ availableForSale: true, variants: [{body}] }}"
    )
    assert [parsed and tuple(parsed.values()) for parsed in variants] == expected


@pytest.mark.parametrize(
    "literal",
    [
        "{a: `cut }",
        "{a: [}",
        "{a: 1 2}",
        "{a: [,]}",
        "{a: [1,,]}",
        "{a: f()}",
        "{a: NaN}",
        "{}{}",
    ],
)
def test_malformed_literal_returns_none(literal):
    assert parse_variants_literal(literal) is None
