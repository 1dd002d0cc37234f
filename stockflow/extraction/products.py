"""Extract data blocks, products and variants from product pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.extraction.pages import page_html, parse_latest_pages
from stockflow.functions.blocks import (
    DEFAULT_BLOCK_PATTERNS,
    BlockPatterns,
    extract_block_fields,
    block_variants,
    page_blocks,
)
from stockflow.functions.object_literals import parse_variants
from stockflow.schemas import PAGE_KEY

BLOCK_KEY = [*PAGE_KEY, "block_pos"]


def product_blocks(
    pages: DataFrame, patterns: BlockPatterns = DEFAULT_BLOCK_PATTERNS
) -> DataFrame:
    """Return one row per data block in the latest fetch of each page."""
    return (
        parse_latest_pages(pages, blocks=page_blocks(page_html(), patterns))
        .select(*PAGE_KEY, F.posexplode("blocks").alias("block_pos", "found"))
        .select(*BLOCK_KEY, "found.*")
    )


def product_fields(
    blocks: DataFrame, patterns: BlockPatterns = DEFAULT_BLOCK_PATTERNS
) -> DataFrame:
    """Extract each block's product ID, title, availability, price range, publication time and tags as strings."""
    return blocks.select(
        *BLOCK_KEY, "product_handle", *extract_block_fields(F.col("block"), patterns)
    )


def explode_variants(
    blocks: DataFrame, patterns: BlockPatterns = DEFAULT_BLOCK_PATTERNS
) -> DataFrame:
    """Return one row of raw strings per match of the variant regex in a block, ignoring nesting."""
    variants = F.posexplode(block_variants(F.col("block"), patterns)).alias(
        "variant_pos", "variant"
    )
    exploded = blocks.select(*BLOCK_KEY, "product_handle", variants)
    return exploded.select(*BLOCK_KEY, "variant_pos", "product_handle", "variant.*")


def extract_page_products(
    patterns: BlockPatterns = DEFAULT_BLOCK_PATTERNS, with_fields: bool = True
) -> Column:
    """Parse a fetch's blocks into an array of product structs, each with its handle and ``variants``."""

    def build_product(page_block: Column) -> Column:
        return F.struct(
            page_block["product_handle"].alias("product_handle"),
            *(
                extract_block_fields(page_block["block"], patterns)
                if with_fields
                else []
            ),
            block_variants(page_block["block"], patterns).alias("variants"),
        )

    return F.transform(page_blocks(page_html(), patterns), build_product)


def flatten_page_variants(products: Column) -> Column:
    """Flatten a page's products into an array of (``product``, ``variant``) structs, preserving order."""

    def pair_with_variants(product: Column) -> Column:
        product_fields = product.dropFields("variants").alias("product")
        return F.transform(
            product["variants"],
            lambda variant: F.struct(product_fields, variant.alias("variant")),
        )

    return F.flatten(F.transform(products, pair_with_variants))


def explode_variant_rows(pages: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Explode a ``products`` column to one row per variant, repeating the product's fields."""
    return (
        pages.select(*keep_cols, F.posexplode("products").alias("block_pos", "product"))
        .select(*keep_cols, "block_pos", "product.*")
        .select("*", F.posexplode("variants").alias("variant_pos", "variant"))
        .select("*", "variant.*")
        .drop("variants", "variant")
    )


def parse_nested_blocks(blocks: DataFrame) -> DataFrame:
    """Parse blocks as nested objects, keeping the raw text only for those with a failure ``reason``."""
    parsed = blocks.withColumn("read", parse_variants(F.col("block"))).select(
        *blocks.columns, "read.*"
    )
    return parsed.withColumn("block", F.when(F.isnotnull("reason"), F.col("block")))


def get_malformed_blocks(parsed: DataFrame) -> DataFrame:
    """Return the blocks that :func:`parse_nested_blocks` failed to parse, with the ``reason``."""
    return parsed.filter(F.isnotnull("block")).drop("variants")


def explode_nested_variants(parsed: DataFrame) -> DataFrame:
    """Return one row per variant with its own availability, including variants with untracked stock."""
    return (
        parsed.select(
            *BLOCK_KEY, F.posexplode("variants").alias("variant_pos", "variant")
        )
        .filter(F.isnotnull("variant"))
        .select(*BLOCK_KEY, "variant_pos", "variant.*")
    )


def count_product_page_changes(
    crawls: DataFrame,
    pages: DataFrame,
    patterns: BlockPatterns = DEFAULT_BLOCK_PATTERNS,
) -> DataFrame:
    """Count how often each product page's data changed between crawls, ignoring markup-only changes.

    Only a hash of the data is shuffled, and a page's window partition has at most one row per crawl of its shop.
    """
    block_json = F.to_json(page_blocks(page_html(), patterns))
    page_window = Window.partitionBy("shop_id", "url").orderBy(
        "captured_at", "crawl_id"
    )
    return (
        parse_latest_pages(pages, digest=F.sha2(block_json, 256))
        .filter(F.col("digest") != F.sha2(F.lit("[]"), 256))
        .join(crawls, "crawl_id")
        .withColumn("changed", F.col("digest") != F.lag("digest").over(page_window))
        .groupBy("shop_id", "url")
        .agg(
            F.count("*").alias("captures"),
            F.count_if("changed").alias("changes"),
            F.count_distinct("digest").alias("versions"),
            F.max(F.when(F.col("changed"), F.col("captured_at"))).alias(
                "last_changed_at"
            ),
        )
    )
