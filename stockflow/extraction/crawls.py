"""Crawl-level extraction: pagination traversal, snapshot rows, failed links and coverage metrics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.extraction.listings import (
    parse_listings,
    extract_valid_links,
    traverse_listings,
)
from stockflow.extraction.pages import page_html
from stockflow.extraction.products import extract_page_products, flatten_page_variants
from stockflow.functions.blocks import DEFAULT_BLOCK_PATTERNS, BlockPatterns, has_block
from stockflow.functions.markup import CARD_ELEMENT
from stockflow.operators.ranking import SORT_BLOCK_COL, with_running_totals
from stockflow.schemas import CAPTURE_TIME_COL, PAGE_KEY, SCRAPED_COLUMNS, SNAPSHOT_KEY
from stockflow.session import materialize, ensure_parallelism

PAGE_NOT_CAPTURED = "page not captured"

# Maximum number of cards from one listing page per sort block. Each block is numbered in a single task.
_CARDS_PER_BLOCK = 1024


@dataclass(frozen=True)
class TraversedCrawls:
    """Crawls with their parsed ``pages`` and the ``visits`` made while following pagination."""

    crawls: DataFrame
    pages: DataFrame
    visits: DataFrame


def traverse_crawls(
    crawls: DataFrame,
    pages: DataFrame,
    with_products: bool = False,
    patterns: BlockPatterns = DEFAULT_BLOCK_PATTERNS,
    card_element: str = CARD_ELEMENT,
) -> TraversedCrawls:
    """Parse the pages and follow listing pagination. This is the only pass over the HTML.

    ``with_products`` also extracts the product data required by :func:`extract_scraped_rows`.
    """
    if with_products:
        variant_count = F.aggregate(
            "products", F.lit(0), lambda acc, product: acc + F.size(product["variants"])
        )
        parsed = parse_listings(
            pages, card_element, products=extract_page_products(patterns)
        )
        parsed = parsed.withColumns(
            {"has_block": F.size("products") > 0, "variant_count": variant_count}
        )
    else:
        parsed = parse_listings(
            pages, card_element, has_block=has_block(page_html(), patterns)
        )
    parsed = materialize(parsed)
    visits = traverse_listings(crawls, parsed).select(
        *PAGE_KEY, "depth", "status", "listing"
    )
    return TraversedCrawls(
        crawls.withColumnRenamed("captured_at", CAPTURE_TIME_COL),
        parsed,
        materialize(visits),
    )


def get_reachable_product_links(traversed: TraversedCrawls) -> DataFrame:
    """Return one row per valid card on the visited listing pages, including duplicates."""
    return extract_valid_links(
        ensure_parallelism(traversed.visits).join(traversed.crawls, "crawl_id"),
        ["crawl_id", *SNAPSHOT_KEY, "depth"],
    )


def join_pages(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Left join links to pages on crawl ID and exact URL."""
    return links.join(
        pages.withColumnRenamed("url", "product_link"),
        ["crawl_id", "product_link"],
        "left",
    )


def extract_scraped_rows(traversed: TraversedCrawls) -> DataFrame:
    """Return one row of raw strings per card, block and variant, numbered per crawl in traversal order.

    Rows are not deduplicated: a product that is linked or embedded twice appears twice.
    """
    linked_pages = join_pages(
        get_reachable_product_links(traversed), traversed.pages
    ).withColumnRenamed("product_link", "product_page")
    # Compute running totals before exploding the cards, so the totals need no product data.
    sort_block = F.struct("depth", F.floor(F.col("card_pos") / _CARDS_PER_BLOCK))
    cards = linked_pages.filter(F.col("variant_count") > 0).withColumn(
        SORT_BLOCK_COL, sort_block
    )
    cards_with_totals = with_running_totals(
        cards, ["crawl_id"], ["card_pos"], rows_through=F.col("variant_count")
    )
    exploded = cards_with_totals.select(
        "*",
        F.posexplode(flatten_page_variants(F.col("products"))).alias(
            "position", "found"
        ),
    )
    row_no = F.col("rows_through") - F.col("variant_count") + F.col("position") + 1
    flattened = exploded.drop("product_handle").select(
        "*", "found.product.*", "found.variant.*"
    )
    return flattened.select(
        "crawl_id", row_no.alias("row_no"), *SNAPSHOT_KEY, *SCRAPED_COLUMNS
    )


def failed_links(traversed: TraversedCrawls) -> DataFrame:
    """Return one row per card whose page is missing, failed to fetch, or has no block (null ``error``)."""
    is_missing = F.isnull("fetch_id")
    error = (
        F.when(is_missing, PAGE_NOT_CAPTURED)
        .otherwise(F.col("fetch_error"))
        .alias("error")
    )
    return (
        join_pages(get_reachable_product_links(traversed), traversed.pages)
        .filter(is_missing | ~F.col("has_block"))
        .select(
            "crawl_id",
            "depth",
            "card_pos",
            *SNAPSHOT_KEY,
            "product_handle",
            "product_link",
            error
        )
    )


def compute_crawl_coverage(traversed: TraversedCrawls) -> DataFrame:
    """Return each crawl's pagination stop reason and counts of listing pages, links, usable links and unlinked pages."""
    status = F.col("status")
    stop_reason = (
        F.when(status != "read", status)
        .when(F.col("listing.next_href") != "", "loop")
        .otherwise("end")
    )
    pagination_stats = traversed.visits.groupBy("crawl_id").agg(
        F.count_if(status == "read").alias("listing_pages"),
        F.max_by(stop_reason, "depth").alias("stop_reason"),
    )

    linked_urls = get_reachable_product_links(traversed).select(
        "crawl_id", F.col("product_link").alias("url"), F.lit("link").alias("role")
    )
    visited_urls = traversed.visits.select(*PAGE_KEY, F.lit("visit").alias("role"))
    stored_urls = traversed.pages.select(
        *PAGE_KEY, F.when(F.col("has_block"), "usable").otherwise("other").alias("role")
    )
    role_counts = [
        F.count_if(F.col("role") == role).alias(role)
        for role in ("link", "visit", "usable")
    ]
    url_stats = (
        linked_urls.unionByName(visited_urls)
        .unionByName(stored_urls)
        .groupBy(PAGE_KEY)
        .agg(*role_counts)
    )
    is_linked = F.col("link") > 0
    link_stats = url_stats.groupBy("crawl_id").agg(
        F.sum("link").alias("links"),
        F.count_if(is_linked).alias("distinct_links"),
        F.count_if(is_linked & (F.col("usable") > 0)).alias("usable_links"),
        F.count_if(~is_linked & (F.col("visit") == 0)).alias("unlinked_pages"),
    )
    return (
        traversed.crawls.select("crawl_id", "shop_id")
        .join(pagination_stats, "crawl_id")
        .join(link_stats, "crawl_id")
    )
