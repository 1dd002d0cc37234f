"""Deduplicate fetch attempts to one row per page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.schemas import PAGE_KEY


def page_html() -> Column:
    """Return a fetch's HTML, or null if the fetch failed, even when partial content was received."""
    return F.when(F.isnull("fetch_error"), F.col("html"))


def latest_fetch(fetches: DataFrame) -> DataFrame:
    """Deduplicate fetches by crawl and URL, keeping one row with the highest ``fetch_id``."""
    value_cols = [name for name in fetches.columns if name not in PAGE_KEY]
    latest = fetches.groupBy(PAGE_KEY).agg(
        F.max_by(F.struct(value_cols), "fetch_id").alias("newest")
    )
    return latest.select(*PAGE_KEY, "newest.*")


def parse_latest_pages(pages: DataFrame, **exprs: Column) -> DataFrame:
    """Return one row per page, with the values of the named expressions for its latest fetch.

    Expressions are evaluated before deduplication, so it shuffles only their results, never the HTML.
    """
    aliased_cols = [expr.alias(name) for name, expr in exprs.items()]
    return latest_fetch(pages.select(*PAGE_KEY, "fetch_id", *aliased_cols))
