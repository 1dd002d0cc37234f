"""Maintenance and export jobs for any published table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.times import format_stamp
from stockflow.schemas import CAPTURE_TIME_COL
from stockflow.sources.csv_export import publish_csv
from stockflow.sources.stored import TARGET_FILE_BYTES, open_table
from stockflow.sources.versions import RETENTION

logger = logging.getLogger(__name__)


def compact_table(
    spark: SparkSession,
    table: str,
    file_bytes: int = TARGET_FILE_BYTES,
    retention: int = RETENTION,
) -> DataFrame:
    """Compact a table's small files and upserts, and expire data not needed by its last ``retention`` versions.

    Rows are unchanged, and data that is already compact is not rewritten. Expired folders are deleted
    only if this run created them; those from other runs are logged as safe to remove.
    """
    target_table = open_table(spark, table)
    target_table.compact(file_bytes)
    for path in target_table.expire(retention):
        logger.warning("No longer needed, and safe to remove: %s", path)
    return target_table.read()


def export_table_csv(
    spark: SparkSession, table: str, output: str, by_snapshot: bool = False
) -> None:
    """Export a table as CSV, overwriting ``output``. Optionally partition by shop and capture minute."""
    df = open_table(spark, table).read()
    partition_cols = None
    if by_snapshot:
        partition_cols = ["shop_id", "snapshot_id"]
        df = df.withColumn("snapshot_id", format_stamp(F.col(CAPTURE_TIME_COL))).hint(
            "rebalance", *partition_cols
        )
    publish_csv(df, output, partition_cols)
