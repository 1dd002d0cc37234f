"""Entry points that run each extraction step on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.extraction import crawls, listings, products
from stockflow.sources.tables import read_table


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_pages")


def _crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawls")


def listing_product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the handle and absolute link of every valid product card on the stored pages."""
    return listings.extract_product_links(
        _crawls(spark, data_dir), listings.parse_listings(_load_pages(spark, data_dir))
    )


def next_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge from each stored listing page to its next page."""
    return listings.extract_next_page_links(
        _crawls(spark, data_dir), listings.parse_listings(_load_pages(spark, data_dir))
    )


def follow_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing pages that each crawl visits, with their pagination depth."""
    return listings.follow_pagination(
        _crawls(spark, data_dir), _load_pages(spark, data_dir)
    )


def product_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product data blocks embedded in the stored pages."""
    return products.product_blocks(_load_pages(spark, data_dir))


def product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product fields of every block as raw strings."""
    return products.product_fields(product_blocks(spark, data_dir))


def explode_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of raw strings per variant in each block."""
    return products.explode_variants(product_blocks(spark, data_dir))


def variant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's scraped rows, numbered in traversal order, before type validation rejects any."""
    traversed = crawls.traverse_crawls(
        _crawls(spark, data_dir), _load_pages(spark, data_dir), with_products=True
    )
    return crawls.extract_scraped_rows(traversed)


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage metrics for each crawl."""
    return crawls.compute_crawl_coverage(
        crawls.traverse_crawls(_crawls(spark, data_dir), _load_pages(spark, data_dir))
    )


def changed_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each product page's data changes between crawls."""
    return products.count_product_page_changes(
        _crawls(spark, data_dir), _load_pages(spark, data_dir)
    )
