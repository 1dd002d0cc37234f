"""Jobs that build, merge and export the stock history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.analytics.catalog import build_product_attribute_versions
from stockflow.analytics.stock import compact_history
from stockflow.extraction.values import SHOP_ZONE
from stockflow.functions.aggregates import total
from stockflow.operators.series import ATTRIBUTE_COLUMNS, collapse_snapshots
from stockflow.operators.snapshots import (
    get_latest_snapshots,
    with_row_seq,
    winning_runs,
    with_month,
)
from stockflow.schemas import (
    CAPTURE_TIME_COL,
    FILE_SIGHTING,
    INCOMING_SNAPSHOTS,
    MONTH_COL,
    SIGHTING,
    SNAPSHOT_KEY,
    VARIANT_KEY,
)
from stockflow.session import default_settings, materialize, run_concurrently
from stockflow.sizing import get_tuned_session
from stockflow.sources import csv_export, history_csv
from stockflow.sources.filesystem import Folder, escape_glob
from stockflow.sources.ordered_export import publish_ordered
from stockflow.sources.snapshot_files import (
    FILE_PREFIX,
    impossible_stamps,
    snapshot_records,
    stamp_snapshots,
)
from stockflow.sources.snapshot_folders import (
    many_small_files,
    scan_snapshots,
    write_snapshots,
)
from stockflow.sources.stored import publish
from stockflow.sources.tables import read_path, scan_history, snapshot_table
from stockflow.sources.versions import RETENTION

logger = logging.getLogger(__name__)

# Even gzipped, a row takes several times more bytes as CSV than as Parquet.
_CSV_ROW_BYTES = 8
# Parsing all columns in one generated method would make it too long for the JVM to compile.
_WIDE_PARSING_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def build_history(
    spark: SparkSession,
    folder: str,
    output: str,
    prefix: str = FILE_PREFIX,
    shop_id: int | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild ``<output>/history`` from a folder of timestamped CSV snapshots and return it.

    Files with an invalid timestamp in their name are listed in ``<output>/impossible_stamps``. If
    there are no valid snapshot files, the stored history is left intact. Unchanged snapshots are
    not rewritten.
    """
    history_table = snapshot_table(spark, f"{output}/history", FILE_SIGHTING)
    if run_id and history_table.has(run_id):
        return history_table.read().drop(MONTH_COL)
    with many_small_files(spark):
        files = scan_snapshots(spark, folder, prefix, shop_id)
        file_metadata = materialize(files.drop("content"))
        if skipped_count := publish(
            impossible_stamps(file_metadata, prefix),
            f"{output}/impossible_stamps",
            run_id,
        ).count():
            logger.warning(
                "Skipped %d files with impossible stamps; see %s/impossible_stamps",
                skipped_count,
                output,
            )
        valid_files = stamp_snapshots(file_metadata, prefix).filter(
            F.isnotnull(CAPTURE_TIME_COL)
        )
        if not valid_files.isEmpty():
            records = with_row_seq(
                snapshot_records(files, file_metadata, prefix),
                valid_files,
                "file_path",
                "record_no",
            )
            history_table.synchronize(with_month(records), run_id)
    return history_table.read().drop(MONTH_COL)


def store_history(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Copy a history into a table that supports snapshot merges and return its contents."""
    history_df = with_month(read_path(spark, history, INCOMING_SNAPSHOTS))
    return snapshot_table(spark, output, INCOMING_SNAPSHOTS).overwrite(history_df)


def merge_deliveries(
    deliveries: DataFrame, table: str, label: str | None = None
) -> None:
    """Atomically upsert incoming snapshots into the archive or history at ``table``.

    For each shop and minute, the highest ``run_no`` fully replaces other runs, regardless of arrival
    order. A run's rows may be split across deliveries and may be delivered more than once.
    """
    target_table = snapshot_table(deliveries.sparkSession, table, INCOMING_SNAPSHOTS)
    target_table.merge(with_month(deliveries), winning_runs, label)


def merge_snapshots(
    spark: SparkSession, incoming: str, table: str, run_id: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and rerun snapshots into a stored history and return a merge summary.

    Snapshots in this delivery are marked ``inserted`` or ``replaced``, whichever run is retained; others are ``kept``.
    """
    target_table = snapshot_table(spark, table, INCOMING_SNAPSHOTS)
    before_df = target_table.read(before=run_id)
    deliveries = read_path(spark, incoming, INCOMING_SNAPSHOTS)
    merge_deliveries(deliveries, table, run_id)
    return _build_merge_summary(before_df, deliveries, target_table.read())


def _build_merge_summary(
    before_df: DataFrame, deliveries: DataFrame, after_df: DataFrame
) -> DataFrame:
    before_counts = before_df.groupBy(SNAPSHOT_KEY).agg(
        F.count("*").alias("rows_before")
    )
    delivered_counts = deliveries.groupBy(SNAPSHOT_KEY).agg(
        F.count("run_no").alias("delivered")
    )
    after_stats = after_df.groupBy(SNAPSHOT_KEY).agg(
        F.max("run_no").alias("run_no"),
        F.count("*").alias("rows_after"),
        total("variant_qty").alias("total_qty"),
    )
    is_delivered = F.col("delivered") > 0
    merge_action = (
        F.when(~is_delivered, "kept")
        .when(F.col("rows_before") == 0, "inserted")
        .otherwise("replaced")
    )
    return (
        after_stats.join(before_counts, SNAPSHOT_KEY, "left")
        .join(delivered_counts, SNAPSHOT_KEY, "left")
        .fillna({"rows_before": 0, "delivered": 0})
        .withColumns(
            {
                "merge_action": merge_action,
                "run_no": F.when(is_delivered, F.col("run_no")),
            }
        )
        .select(
            *SNAPSHOT_KEY,
            "merge_action",
            "run_no",
            "rows_before",
            "rows_after",
            "total_qty",
        )
    )


def publish_latest_snapshot(
    spark: SparkSession, history: str, output: str
) -> DataFrame:
    """Overwrite the current product catalog table with each shop's latest snapshot."""
    return publish(get_latest_snapshots(read_path(spark, history, SIGHTING)), output)


def publish_compact_history(
    spark: SparkSession, history: str, output: str
) -> DataFrame:
    """Publish the history as intervals of unchanged stock and price, without modifying the source."""
    return publish(compact_history(scan_history(spark, history)), output)


def bucket_stock_series(
    spark: SparkSession, history: str, table: str, output: str, buckets: int = 256
) -> DataFrame:
    """Save the collapsed history as a new catalog table, bucketed by variant, and return it.

    The table can replace the history in any report that needs only stock, price, handle, title and
    availability. Shuffling once here lets those reports build their series without a shuffle.
    """
    stock = collapse_snapshots(
        scan_history(spark, history), ATTRIBUTE_COLUMNS
    ).withColumn("row_seq", F.lit(1).cast("long"))
    writer = stock.repartition(buckets, *VARIANT_KEY).write.bucketBy(
        buckets, *VARIANT_KEY
    )
    writer.saveAsTable(table, "parquet", path=Folder(spark, output).full_path)
    return spark.table(table)


def publish_attribute_versions(
    spark: SparkSession, history: str, output: str
) -> DataFrame:
    """Publish the validity periods of each product's handle, title and tags."""
    return publish(
        build_product_attribute_versions(scan_history(spark, history)), output
    )


def export_history_csv(
    spark: SparkSession,
    history: str,
    output: str,
    retention: int = RETENTION,
    compression: str = "gzip",
) -> DataFrame:
    """Export the history as CSV, overwriting ``output``, and read it back.

    The CSV is dozens of times larger than the stored history, so files are gzipped unless ``compression`` is ``none``.
    """
    csv_export.publish_csv(
        read_path(spark, history, SIGHTING),
        output,
        retention=retention,
        compression=compression,
    )
    return csv_export.read_csv(spark, output, SIGHTING)


def export_snapshot_files(
    spark: SparkSession,
    snapshots: str,
    output: str,
    prefix: str = FILE_PREFIX,
    zone: str = SHOP_ZONE,
) -> None:
    """Export an archive or history in ``build-history`` input format: a file per snapshot, plus each shop's latest."""
    sightings = read_path(spark, snapshots, SIGHTING)
    if not sightings.isEmpty():
        with many_small_files(spark):
            write_snapshots(sightings, output, prefix, zone)


def import_history_csv(
    spark: SparkSession, csv: str, output: str, shop_id: int | None = None
) -> DataFrame:
    """Upsert snapshots from a history CSV file or folder into ``<output>/history`` and return the table.

    Values that fail to cast become null and are listed in ``<output>/untypable_values``. Records
    without a valid shop or capture time have no snapshot key, so they appear only in that table.
    """
    spark = get_tuned_session(spark, escape_glob(csv), row_size=_CSV_ROW_BYTES)
    with default_settings(spark, _WIDE_PARSING_CONF):
        raw_df = materialize(history_csv.read_history_text(spark, csv, shop_id))
        history_table = snapshot_table(spark, f"{output}/history", SIGHTING)
        error_count, _ = run_concurrently(
            spark,
            lambda: publish(
                history_csv.untypable_values(raw_df), f"{output}/untypable_values"
            ).count(),
            lambda: history_table.upsert(
                history_csv.type_history(raw_df).dropna(subset=SNAPSHOT_KEY)
            ),
        )
    if error_count:
        logger.warning(
            "Could not type %d values; see %s/untypable_values", error_count, output
        )
    return history_table.read().drop(MONTH_COL)


def export_ordered_series(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Export all stock series sorted by variant and time. Read the files in name order to preserve the sort."""
    stock = collapse_snapshots(scan_history(spark, history)).drop("source_rows")
    return publish_ordered(stock, output, [*VARIANT_KEY, CAPTURE_TIME_COL])
