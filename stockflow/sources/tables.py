"""Read input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from stockflow.functions.times import month_start
from stockflow.schemas import (
    CAPTURE_TIME_COL,
    MONTH_COL,
    SNAPSHOT_KEY,
    STOCK_HISTORY,
    TABLES,
)
from stockflow.sizing import get_tuned_session
from stockflow.sources.stored import StoredTable, open_table

# Number of partitions in a state table. Aim for about one per gigabyte when the table is first written.
SHOP_BUCKETS = 8


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    path = table_path(data_dir, table_name)
    schema = TABLES[table_name]
    return _get_session_for_table(spark, path, schema).read.schema(schema).parquet(path)


def _get_session_for_table(
    spark: SparkSession, path: str, schema: StructType
) -> SparkSession:
    """Use a tuned session for snapshot tables, which are highly repetitive and hold many rows for their size."""
    return get_tuned_session(spark, path) if CAPTURE_TIME_COL in schema.names else spark


def read_path(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read either plain Parquet or a table published by another job."""
    spark = _get_session_for_table(spark, path, schema)
    if StoredTable(spark, path, schema).versions.newest():
        return open_table(spark, path, schema).read()
    return spark.read.schema(schema).parquet(path)


def scan_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the stock history from a path, or from a catalog table (``table:<name>``) whose bucketing avoids shuffles."""
    if path.startswith("table:"):
        return spark.table(path.removeprefix("table:"))
    return read_path(spark, path, STOCK_HISTORY)


def snapshot_table(spark: SparkSession, path: str, schema: StructType) -> StoredTable:
    """Return a table keyed by shop and capture minute, so each snapshot can be replaced independently.

    The table is partitioned by capture month. Partitioning by shop and minute would create millions
    of small files.
    """
    schema_with_month = StructType([*schema, StructField(MONTH_COL, DateType())])
    return StoredTable(
        spark,
        path,
        schema_with_month,
        SNAPSHOT_KEY,
        MONTH_COL,
        month_start(F.col(CAPTURE_TIME_COL)),
    )


def shop_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key_cols: list[str],
    buckets: int = SHOP_BUCKETS,
) -> StoredTable:
    """Return a state table hash-partitioned by shop, so an update scans only the affected buckets."""
    bucket = F.pmod(F.xxhash64("shop_id"), F.lit(buckets))
    return StoredTable(
        spark, path, schema, key_cols, f"shop_bucket_of_{buckets}", bucket
    )
