"""Extract product cards and next-page links from listing pages, and follow their pagination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.extraction.pages import page_html, parse_latest_pages
from stockflow.functions.markup import CARD_ELEMENT, parse_listing
from stockflow.functions.urls import resolve_url
from stockflow.operators.chains import follow_chains
from stockflow.operators.joins import splittable_join
from stockflow.schemas import PAGE_KEY
from stockflow.session import materialize, ensure_parallelism


def parse_listings(
    pages: DataFrame, card_element: str = CARD_ELEMENT, **extra_cols: Column
) -> DataFrame:
    """Return one row per page with its ``fetch_error``, its parsed ``listing`` and any ``extra_cols``."""
    listing = parse_listing(page_html(), card_element)
    return parse_latest_pages(
        ensure_parallelism(pages),
        fetch_error=F.col("fetch_error"),
        listing=listing,
        **extra_cols,
    )


def is_valid_card(card: Column) -> Column:
    """Check whether a card has both a handle and a link."""
    return (card["handle"] != "") & card["href"].isNotNull()


def extract_valid_links(listings: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Return one row per valid card, with its absolute link. ``card_pos`` also counts invalid cards."""
    cards = listings.select(
        *keep_cols, "base_url", F.posexplode("listing.cards").alias("card_pos", "card")
    )
    return cards.filter(is_valid_card(F.col("card"))).select(
        *keep_cols,
        "card_pos",
        F.col("card.handle").alias("product_handle"),
        resolve_url(F.col("base_url"), F.col("card.href")).alias("product_link"),
    )


def extract_product_links(crawls: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the handle and absolute link of every valid card on the crawls' stored pages."""
    return extract_valid_links(listings.join(crawls, "crawl_id"), PAGE_KEY)


def extract_next_page_links(crawls: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the edge from each page to its next page. Links resolve against the site root, not the page URL."""
    href = F.col("listing.next_href")
    next_url = resolve_url(F.col("base_url"), href).alias("next_url")
    return splittable_join(listings.filter(href != ""), crawls, ["crawl_id"]).select(
        *PAGE_KEY, next_url
    )


def traverse_listings(crawls: DataFrame, listings: DataFrame) -> DataFrame:
    """Return every URL that each crawl visits, with its ``depth``, ``status`` and parsed columns.

    Traversal stops at a page that is ``missing``, has ``failed``, has no next link, or links to a visited page.
    """
    start_nodes = crawls.select("crawl_id", F.col("start_url").alias("start"))
    edges = extract_next_page_links(crawls, listings).toDF(
        "crawl_id", "node", "successor"
    )
    visits = follow_chains(start_nodes, edges, ["crawl_id"]).select(
        "crawl_id", "depth", F.col("node").alias("url")
    )
    status = (
        F.when(F.isnull("fetch_id"), "missing")
        .when(F.isnotnull("fetch_error"), "failed")
        .otherwise("read")
    )
    return visits.join(listings, PAGE_KEY, "left").withColumn("status", status)


def follow_pagination(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Follow each crawl's pagination from the first listing page to the last, with no depth limit."""
    listings = materialize(parse_listings(pages))
    return traverse_listings(crawls, listings).select(
        "crawl_id", "depth", "url", "status"
    )
