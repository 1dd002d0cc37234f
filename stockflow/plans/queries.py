"""Wrappers that run the batch jobs against the tables in a data directory.

Each function runs a job end to end, writes to a new scratch folder and returns the stored result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.analytics.segments import CALENDAR, INVENTORY, SegmentedReport
from stockflow.functions.aggregates import total
from stockflow.functions.times import format_stamp
from stockflow.operators.series import ATTRIBUTE_COLUMNS
from stockflow.operators.snapshots import overlay_snapshots, winning_runs
from stockflow.plans import current_stock, extract, history, maintenance
from stockflow.plans.incremental import IncrementalReport
from stockflow.schemas import (
    CAPTURE_TIME_COL,
    INCOMING_SNAPSHOTS,
    MONTH_COL,
    SNAPSHOT_COLUMNS,
    STOCK_HISTORY,
    VARIANT_KEY,
)
from stockflow.session import materialize, create_scratch_folder
from stockflow.sources.replay import split_by_time
from stockflow.sources.stored import open_table
from stockflow.sources.tables import read_table, snapshot_table, table_path


def _crawl_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "crawls"), table_path(data_dir, "shop_pages")


def _history_path(data_dir: str) -> str:
    return table_path(data_dir, "stock_history")


def extract_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed snapshots from all crawls."""
    archive = extract.extract_snapshots(
        spark, *_crawl_paths(data_dir), create_scratch_folder(spark, "extract")
    )
    return archive.drop("row_seq")


def failed_links_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product links whose page is missing, failed to load or has no data."""
    return extract.log_failed_links(
        spark, *_crawl_paths(data_dir), create_scratch_folder(spark, "failures")
    )


def nested_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each variant with its own availability, including variants with untracked stock."""
    return extract.extract_nested_variants(
        spark,
        table_path(data_dir, "shop_pages"),
        create_scratch_folder(spark, "nested"),
    )


def type_scraped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast scraped rows to the snapshot schema, excluding rejected snapshots."""
    return extract.type_snapshots(
        spark,
        table_path(data_dir, "scraped_variants"),
        create_scratch_folder(spark, "typed"),
    )


def scraped_value_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scraped values that cannot be cast to their target types."""
    scraped_path = table_path(data_dir, "scraped_variants")
    return extract.publish_value_errors(
        spark, scraped_path, create_scratch_folder(spark, "errors")
    )


def archive_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batches of incoming snapshots into an archive in arrival order and return the archive."""
    archive_path = create_scratch_folder(spark, "archive")
    for label, batch in split_by_time(
        read_table(spark, data_dir, "incoming_snapshots"), "arrived_at"
    ).items():
        history.merge_deliveries(batch, archive_path, label)
    snapshot_id = format_stamp(F.col(CAPTURE_TIME_COL)).alias("snapshot_id")
    archive = snapshot_table(spark, archive_path, INCOMING_SNAPSHOTS).read()
    return archive.select(
        "row_seq", "shop_id", snapshot_id, "run_no", *SNAPSHOT_COLUMNS
    )


def export_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export archived snapshots to timestamped CSV files and rebuild the history from them."""
    archive_path = create_scratch_folder(spark, "archive")
    export_path = create_scratch_folder(spark, "files")
    history.merge_deliveries(
        read_table(spark, data_dir, "incoming_snapshots"), archive_path
    )
    history.export_snapshot_files(spark, archive_path, export_path)
    return history.build_history(
        spark, export_path, create_scratch_folder(spark, "history")
    ).drop("row_seq")


def maintain_history_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history in batches, compact it, replay the last batch and return statistics per shop and month."""
    table = snapshot_table(spark, create_scratch_folder(spark, "store"), STOCK_HISTORY)
    group_cols = ["shop_id", F.col(MONTH_COL).alias("month_start")]

    def aggregate_by_shop_month(*agg_exprs: Column) -> DataFrame:
        return (
            table.read()
            .withColumn("file", F.input_file_name())
            .groupBy(group_cols)
            .agg(*agg_exprs)
        )

    batches = split_by_time(
        read_table(spark, data_dir, "stock_history"), "arrived_at", count=4
    )
    for label, batch in batches.items():
        table.append(batch, label)
    before_stats = materialize(
        aggregate_by_shop_month(F.count_distinct("file").alias("files_before"))
    )
    if batches:
        maintenance.compact_table(spark, table.path, retention=0)
        label, batch = batches.popitem()
        table.append(batch, label)
    after_stats = aggregate_by_shop_month(
        F.count("*").alias("stored_rows"),
        F.count_distinct(CAPTURE_TIME_COL).alias("snapshots"),
        total("variant_qty").alias("total_qty"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.count_distinct("file").alias("files_after"),
    )
    return after_stats.join(before_stats, ["shop_id", "month_start"]).select(
        *after_stats.columns[:-1], "files_before", "files_after"
    )


def merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming snapshots into the stored history and return the merge summary per snapshot."""
    target_path = create_scratch_folder(spark, "merged")
    history.store_history(spark, _history_path(data_dir), target_path)
    return history.merge_snapshots(
        spark, table_path(data_dir, "incoming_snapshots"), target_path
    )


def publish_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each shop's latest snapshot."""
    return history.publish_latest_snapshot(
        spark, _history_path(data_dir), create_scratch_folder(spark, "latest")
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history into intervals of unchanged stock and price."""
    return history.publish_compact_history(
        spark, _history_path(data_dir), create_scratch_folder(spark, "compact")
    )


def product_attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each product's handle, title and tags."""
    return history.publish_attribute_versions(
        spark, _history_path(data_dir), create_scratch_folder(spark, "versions")
    )


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as CSV and read it back."""
    return history.export_history_csv(
        spark, _history_path(data_dir), f"{create_scratch_folder(spark, 'export')}/csv"
    )


def export_ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stock series, globally sorted by variant and time."""
    return history.export_ordered_series(
        spark,
        _history_path(data_dir),
        f"{create_scratch_folder(spark, 'export')}/series",
    )


def _replay_deliveries(
    spark: SparkSession, data_dir: str, definition: SegmentedReport
) -> DataFrame:
    history_df, incoming_df = (
        read_table(spark, data_dir, name)
        for name in ("stock_history", "incoming_snapshots")
    )
    report = IncrementalReport(
        history_df, create_scratch_folder(spark, "report"), definition
    )
    report.start()
    for batch_id, batch in split_by_time(incoming_df, "arrived_at", count=2).items():
        report.apply(batch, batch_id)
    return report.read()


def incremental_inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply incoming snapshots in batches and return the stored inventory report."""
    return _replay_deliveries(spark, data_dir, INVENTORY)


def incremental_calendar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply incoming snapshots in batches and return the stored calendar report."""
    return _replay_deliveries(spark, data_dir, CALENDAR)


def upsert_current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert history batches in arrival order and return the latest stock for each variant."""
    table = current_stock.current_stock_table(
        spark, create_scratch_folder(spark, "stock")
    )
    for batch_id, batch in split_by_time(
        read_table(spark, data_dir, "stock_history"), "arrived_at"
    ).items():
        current_stock.upsert_sightings(table, batch, batch_id)
    return table.read()
