"""Export a globally sorted table for tools that read its files sequentially."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.sources.versions import UnversionedFolder

# Spark pads part file numbers to five digits; beyond that, file name order no longer matches row order.
MAX_FILES = 100_000


def publish_ordered(df: DataFrame, path: str, order: list[str]) -> DataFrame:
    """Overwrite the export with Parquet files that are sorted by ``order`` when read in file name order.

    Returns the written rows with a 1-based ``row_position``. The sort is range-partitioned and
    positions are derived from per-file row counts, so no task processes more than one range.
    """
    spark = df.sparkSession
    num_files = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_FILES)
    writer = (
        df.repartitionByRange(num_files, *order)
        .sortWithinPartitions(order)
        .write.option("maxRecordsPerFile", 0)
    )
    UnversionedFolder(spark, path).publish(writer.parquet)

    written_df = spark.read.schema(df.schema).parquet(path)
    indexed_df = written_df.select("*", "_metadata.file_name", "_metadata.row_index")
    preceding_files_window = Window.orderBy("file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_offset = F.coalesce(
        F.sum("count").over(preceding_files_window), F.lit(0)
    ).alias("rows_before")
    offsets_df = indexed_df.groupBy("file_name").count().select("file_name", row_offset)
    row_position = (F.col("rows_before") + F.col("row_index") + 1).alias("row_position")
    # One row per file, so at most MAX_FILES rows are broadcast.
    return indexed_df.join(F.broadcast(offsets_df), "file_name").select(
        row_position, *df.columns
    )
