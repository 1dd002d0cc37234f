"""Streaming queries that replay a table from the data directory in arrival order.

Each stream is stopped after every batch and restarted from its checkpoint for the next one.
"""

from pyspark.sql import DataFrame, SparkSession

from stockflow.session import create_scratch_folder
from stockflow.sources.replay import split_by_time
from stockflow.sources.tables import read_table, table_path
from stockflow.streaming.fetches import (
    FetchHealthStream,
    PageExtractionStream,
    RetryQueueStream,
)
from stockflow.streaming.job import StreamJob
from stockflow.streaming.snapshots import LatestSnapshotStream, SnapshotFileStream
from stockflow.streaming.stock import (
    DailySalesStream,
    InventoryReportStream,
    StockAlertStream,
)


def _create_stream_folders(spark: SparkSession) -> tuple[str, str]:
    return create_scratch_folder(spark, "inbox"), create_scratch_folder(spark, "stream")


def _replay_table(
    job: StreamJob, data_dir: str, table: str, arrival_col: str
) -> DataFrame:
    for batch in split_by_time(
        read_table(job.spark, data_dir, table), arrival_col
    ).values():
        batch.select(job.schema.names).write.mode("append").parquet(job.inbox)
        job.run()
    return job.result()


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the incoming snapshots and return each shop's current catalogue."""
    return _replay_table(
        LatestSnapshotStream(spark, *_create_stream_folders(spark)),
        data_dir,
        "incoming_snapshots",
        "arrived_at",
    )


def stream_inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stock history and return the final inventory report."""
    return _replay_table(
        InventoryReportStream(spark, *_create_stream_folders(spark)),
        data_dir,
        "stock_history",
        "arrived_at",
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stock history and return daily units sold and closing stock per shop."""
    return _replay_table(
        DailySalesStream(spark, *_create_stream_folders(spark)),
        data_dir,
        "stock_history",
        "arrived_at",
    )


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stock history and return the stock alerts that were not retracted."""
    return _replay_table(
        StockAlertStream(spark, *_create_stream_folders(spark)),
        data_dir,
        "stock_history",
        "arrived_at",
    )


def stream_page_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the page fetches and return the variants from the latest fetch of each page."""
    return _replay_table(
        PageExtractionStream(spark, *_create_stream_folders(spark)),
        data_dir,
        "shop_pages",
        "fetched_at",
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the page fetches and return fetch and failure counts per shop and hour."""
    job = FetchHealthStream(
        spark, *_create_stream_folders(spark), table_path(data_dir, "crawls")
    )
    return _replay_table(job, data_dir, "shop_pages", "fetched_at")


def stream_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the page fetches and return the product links queued for retry."""
    job = RetryQueueStream(
        spark, *_create_stream_folders(spark), table_path(data_dir, "crawls")
    )
    return _replay_table(job, data_dir, "shop_pages", "fetched_at")
