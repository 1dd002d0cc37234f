"""Streaming jobs over fetched pages: variant extraction, fetch health and the retry queue."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.extraction.monitoring import (
    RETRY_WAIT_SECONDS,
    fetch_outcomes,
    compute_hourly_health,
    find_nearby_listing_fetches,
    shown_links,
    find_unfetched_links,
)
from stockflow.extraction.pages import latest_fetch
from stockflow.extraction.products import (
    BLOCK_KEY,
    extract_page_products,
    explode_variant_rows,
)
from stockflow.functions.times import utc_day
from stockflow.operators.joins import splittable_join
from stockflow.schemas import CRAWLS, PAGE_KEY, SHOP_PAGES
from stockflow.sources.stored import StoredTable, empty_dataframe
from stockflow.sources.tables import read_path
from stockflow.streaming.job import StreamJob

DAY = "fetch_date"


class PageExtractionStream(StreamJob):
    """Extract variants from pages as they are fetched, keeping only the latest fetch of each page.

    The table has one row per page, including pages without variants, so that a late-arriving
    older fetch can be recognized as stale.
    """

    schema = SHOP_PAGES

    def __init__(self, spark: SparkSession, input_dir: str, output: str) -> None:
        super().__init__(spark, input_dir, output)
        self.table = StoredTable(
            spark,
            f"{output}/pages",
            self._extract(empty_dataframe(spark, SHOP_PAGES)).schema,
            key=PAGE_KEY,
        )

    def source(self) -> DataFrame:
        return self._extract(self.watch_parquet())

    def apply(self, batch_df: DataFrame, label: str) -> None:
        batch_df.persist()
        try:
            min_crawl_id, max_crawl_id = batch_df.select(
                F.min("crawl_id"), F.max("crawl_id")
            ).first()
            self.table.merge(
                batch_df,
                latest_fetch,
                label,
                scope=F.col("crawl_id").between(min_crawl_id, max_crawl_id),
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        variants_df = explode_variant_rows(self.table.read(), [*PAGE_KEY, "fetch_id"])
        key_cols = [*BLOCK_KEY, "variant_pos"]
        return variants_df.select(
            *key_cols, *[name for name in variants_df.columns if name not in key_cols]
        )

    @staticmethod
    def _extract(pages_df: DataFrame) -> DataFrame:
        return pages_df.select(
            *PAGE_KEY,
            "fetch_id",
            extract_page_products(with_fields=False).alias("products"),
        )


class _FetchLogStream(StreamJob):
    """Base class for jobs that log each fetch of a known crawl to a table partitioned by day."""

    schema = SHOP_PAGES

    def __init__(
        self, spark: SparkSession, input_dir: str, output: str, crawls: str
    ) -> None:
        super().__init__(spark, input_dir, output)
        self._crawls = read_path(spark, crawls, CRAWLS)
        empty_log_df = self._entries(empty_dataframe(spark, SHOP_PAGES))
        self._log = StoredTable(
            spark, f"{output}/fetches", empty_log_df.schema, partition_by=DAY
        )

    @staticmethod
    @abstractmethod
    def describe(crawls: DataFrame, pages_df: DataFrame) -> DataFrame:
        """Return the log entries, one row per fetch."""

    def source(self) -> DataFrame:
        return self._entries(self.watch_parquet())

    def _entries(self, pages_df: DataFrame) -> DataFrame:
        return self.describe(self._crawls, pages_df).withColumn(
            DAY, utc_day(F.col("fetched_at"))
        )

    def _logged_near(self, new_fetches_df: DataFrame, seconds: int = 0) -> DataFrame:
        """Read the daily log partitions within ``seconds`` of any new fetch. ``seconds`` must be under a day."""
        timestamps = (
            F.timestamp_seconds(F.unix_seconds("fetched_at") + offset)
            for offset in (-seconds, 0, seconds)
        )
        days = (
            new_fetches_df.select(F.explode(F.array(*map(utc_day, timestamps))))
            .distinct()
            .collect()
        )
        return self._log.read().filter(F.col(DAY).isin([day for (day,) in days]))


class FetchHealthStream(_FetchLogStream):
    """Count fetches and failures per shop and hour while crawls are running."""

    describe = staticmethod(fetch_outcomes)

    def __init__(
        self, spark: SparkSession, input_dir: str, output: str, crawls: str
    ) -> None:
        super().__init__(spark, input_dir, output, crawls)
        health_df = compute_hourly_health(empty_dataframe(spark, self._log.schema))
        self.table = StoredTable(
            spark, f"{output}/health", health_df.schema, key=["shop_id", "window_start"]
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_fetches_df = self._log.append(batch_df, label)
        affected_keys_df = new_fetches_df.select(self.table.key).distinct()
        fetches_df = splittable_join(
            self._logged_near(new_fetches_df),
            affected_keys_df,
            self.table.key,
            "left_semi",
        )
        self.table.upsert(compute_hourly_health(fetches_df), label)


class RetryQueueStream(_FetchLogStream):
    """Queue links that were not successfully fetched around the time they appeared on a listing page.

    A link is enqueued immediately and removed if a matching fetch arrives, so the queue is complete
    whenever the stream stops and does not depend on arrival order.
    """

    describe = staticmethod(shown_links)

    def __init__(
        self, spark: SparkSession, input_dir: str, output: str, crawls: str
    ) -> None:
        super().__init__(spark, input_dir, output, crawls)
        empty_df = empty_dataframe(spark, self._log.schema)
        self.table = StoredTable(
            spark,
            f"{output}/queue",
            find_unfetched_links(empty_df, empty_df).schema,
            key=["fetch_id"],
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_fetches_df = self._log.append(batch_df, label)
        # A new fetch can match links on listings in adjacent time buckets, and re-evaluating
        # those listings requires fetches up to one bucket further out.
        nearby_fetches_df = self._logged_near(new_fetches_df, 3 * RETRY_WAIT_SECONDS)
        listings_df = find_nearby_listing_fetches(nearby_fetches_df, new_fetches_df)
        self.table.upsert(
            find_unfetched_links(listings_df, nearby_fetches_df),
            label,
            keys=listings_df,
        )
