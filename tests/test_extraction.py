"""Extraction tests using a synthetic crawl small enough to verify by hand."""

from dataclasses import replace
from datetime import date

import pytest

from stockflow.extraction.crawls import (
    TraversedCrawls,
    compute_crawl_coverage,
    failed_links,
    extract_scraped_rows,
    traverse_crawls,
)
from stockflow.functions.blocks import DEFAULT_BLOCK_PATTERNS
from stockflow.schemas import CRAWLS, SHOP_PAGES
from tests.odd_tables import (
    block,
    card,
    make_crawl,
    make_listing_html,
    make_page,
    variant,
)
from tests.support import make_df, add_row_numbers, collect_sorted


def walk_single_crawl(spark, pages: list[dict], **options: object) -> TraversedCrawls:
    pages_df = make_df(spark, SHOP_PAGES, add_row_numbers(pages, "fetch_id"))
    return traverse_crawls(
        make_df(spark, CRAWLS, [make_crawl(1)]), pages_df, with_products=True, **options
    )


@pytest.fixture(scope="module")
def walked(spark) -> TraversedCrawls:
    bag_html = block(
        "day-bag", variant("Black", -2, "99.90"), variant("Tan", 0, "1,299.90")
    ) + block("no-variants")
    pages = [
        make_page(
            "/all",
            make_listing_html(
                card("", "/products/no-handle"), card("bag"), next_href="/all?page=2"
            ),
        ),
        make_page(
            "/all?page=2",
            make_listing_html(
                card("plain", "products/plain"), card("gone"), next_href="/all"
            ),
        ),
        make_page("/products/bag", bag_html),
        make_page("/products/plain", "<p>Nothing here</p>"),
        make_page("/products/no-handle", bag_html),
    ]
    return walk_single_crawl(spark, pages)


def test_finds_failed_links(walked):
    assert collect_sorted(
        failed_links(walked), "depth", "card_pos", "product_handle", "error"
    ) == [
        (1, 0, "plain", None),
        (1, 1, "gone", "page not captured"),
    ]


def test_computes_crawl_coverage(walked):
    assert collect_sorted(compute_crawl_coverage(walked)) == [
        (1, 1, 2, "loop", 3, 3, 1, 1)
    ]


def test_supports_custom_storefront_theme(spark):
    pages = [
        make_page("/all", card("bag").replace("product-card", "shop-tile")),
        make_page(
            "/products/bag",
            f"catalog['bag'] = {{ variants: [{variant('Black', 3)}] }};",
        ),
    ]
    patterns = replace(DEFAULT_BLOCK_PATTERNS, block=r"catalog\['(\w+)'\] = (\{.*?\});")
    scraped_df = extract_scraped_rows(
        walk_single_crawl(spark, pages, patterns=patterns, card_element="shop-tile")
    )
    assert collect_sorted(
        scraped_df, "product_handle", "variant_qty", "product_id", "tags"
    ) == [("bag", "3", None, "")]
