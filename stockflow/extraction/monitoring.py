"""Monitor fetch outcomes and detect product links that were not fetched."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.extraction.listings import is_valid_card
from stockflow.functions.markup import parse_listing
from stockflow.functions.times import utc_hour
from stockflow.functions.urls import resolve_url
from stockflow.operators.joins import splittable_join

FAILURE_KINDS = ["fetch_errors", "http_errors", "empty_pages"]
RETRY_WAIT_SECONDS = 30 * 60


def fetch_outcomes(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each fetch of a known crawl, with its shop, UTC hour and ``failure`` type, if any."""
    failure = (
        F.when(F.isnotnull("fetch_error"), "fetch_errors")
        .when(F.col("http_status") >= 400, "http_errors")
        .when(F.isnull("html") | (F.col("html") == ""), "empty_pages")
    )
    hour = utc_hour(F.col("fetched_at")).alias("window_start")
    outcomes = pages.select(
        "fetch_id", "crawl_id", "fetched_at", hour, failure.alias("failure")
    )
    return outcomes.join(crawls.select("crawl_id", "shop_id"), "crawl_id")


def compute_hourly_health(outcomes: DataFrame) -> DataFrame:
    """Count fetches and failures per shop and hour. Duplicate fetch records count once."""
    return (
        outcomes.select("shop_id", "window_start", "fetch_id", "failure")
        .distinct()
        .groupBy("shop_id", "window_start")
        .agg(
            F.count("*").alias("fetches"),
            *[
                F.count_if(F.col("failure") == kind).alias(kind)
                for kind in FAILURE_KINDS
            ],
            (F.count("failure") / F.count("*")).alias("failure_rate"),
        )
    )


def shown_links(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each successful fetch of a known crawl, with the product ``links`` on its page."""
    fetch_cols = ["fetch_id", "crawl_id", "url", "fetched_at"]
    hrefs = F.filter("listing.cards", is_valid_card)["href"]
    return (
        pages.filter(F.isnull("fetch_error"))
        .select(*fetch_cols, parse_listing(F.col("html")).alias("listing"))
        .join(crawls, "crawl_id")
        .select(
            *fetch_cols,
            F.transform(hrefs, lambda href: resolve_url(F.col("base_url"), href)).alias(
                "links"
            ),
        )
    )


def _time_bucket(timestamp_col: str) -> Column:
    """Return a timestamp's bucket index, using buckets of ``RETRY_WAIT_SECONDS``."""
    return F.floor(F.unix_seconds(timestamp_col) / RETRY_WAIT_SECONDS)


def _with_adjacent_buckets(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "slot", F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
    )


def find_nearby_listing_fetches(
    listing_fetches: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return listing fetches with links whose crawl has one of ``fetches`` in the same or an adjacent time bucket."""
    buckets = _with_adjacent_buckets(
        fetches.select("crawl_id", _time_bucket("fetched_at").alias("slot")).distinct()
    )
    bucketed_listings = listing_fetches.filter(F.size("links") > 0).withColumn(
        "slot", _time_bucket("fetched_at")
    )
    return splittable_join(
        bucketed_listings, buckets, ["crawl_id", "slot"], "left_semi"
    ).drop("slot")


def find_unfetched_links(listing_fetches: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return links that the crawl did not fetch within ``RETRY_WAIT_SECONDS`` before or after their listing fetch.

    Each URL's fetches are pre-aggregated to the first and last per time bucket, so a link joins to
    at most three rows, however often its URL was fetched.
    """
    fetched_micros = F.unix_micros("fetched_at")
    wait_micros = RETRY_WAIT_SECONDS * 1_000_000
    join_keys = ["crawl_id", "product_link", "slot"]
    fetch_intervals = fetches.groupBy(
        "crawl_id",
        F.col("url").alias("product_link"),
        _time_bucket("fetched_at").alias("slot"),
    ).agg(
        (F.min(fetched_micros) - wait_micros).alias("since"),
        (F.max(fetched_micros) + wait_micros).alias("until"),
    )
    links = listing_fetches.select(
        "fetch_id",
        F.explode("links").alias("product_link"),
        "crawl_id",
        F.col("fetched_at").alias("listed_at"),
    )
    is_fetched = F.unix_micros("listed_at").between(F.col("since"), F.col("until"))
    bucketed_links = links.withColumn("slot", _time_bucket("listed_at"))
    return (
        splittable_join(
            bucketed_links,
            _with_adjacent_buckets(fetch_intervals),
            join_keys,
            "left_anti",
            is_fetched,
        )
        .drop("slot")
        .distinct()
    )
