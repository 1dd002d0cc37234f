"""Maintain the latest known stock for each variant."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from stockflow.functions.aggregates import total
from stockflow.operators.series import collapse_snapshots, get_latest_stock
from stockflow.schemas import SIGHTING, VARIANT_KEY, make_schema, select_fields
from stockflow.session import materialize
from stockflow.sources.stored import StoredTable
from stockflow.sources.tables import SHOP_BUCKETS, scan_history, shop_table

CURRENT_STOCK = StructType(
    [
        *select_fields(SIGHTING, VARIANT_KEY),
        *make_schema(
            first_seen=TimestampNTZType(),
            last_seen=TimestampNTZType(),
            variant_qty=LongType(),
        ),
    ]
)


def current_stock_table(
    spark: SparkSession, path: str, buckets: int = SHOP_BUCKETS
) -> StoredTable:
    """Return the current stock table at ``path``, with one row per variant ever seen."""
    return shop_table(spark, path, CURRENT_STOCK, VARIANT_KEY, buckets)


def upsert_sightings(table: StoredTable, sightings: DataFrame, batch_id: str) -> None:
    """Upsert one batch of history rows. Retries with the same ``batch_id`` are idempotent."""
    label = f"batch-{batch_id}"
    if not table.has(label):
        table.merge(
            materialize(get_latest_stock(collapse_snapshots(sightings))),
            _merge_stock_records,
            label,
        )


def _merge_stock_records(rivals: DataFrame) -> DataFrame:
    """Merge records per variant, summing the latest snapshot's quantities. Older ones only affect ``first_seen``."""
    is_latest = F.col("last_seen") == F.max("last_seen").over(
        Window.partitionBy(VARIANT_KEY)
    )
    return (
        rivals.withColumn("is_newest", is_latest)
        .groupBy(VARIANT_KEY)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            total("variant_qty", where=F.col("is_newest")).alias("variant_qty"),
        )
    )


def upsert_current_stock(
    spark: SparkSession,
    batch: str,
    output: str,
    batch_id: str,
    buckets: int = SHOP_BUCKETS,
) -> DataFrame:
    """Upsert a batch of history rows into the current stock table and return its contents."""
    table = current_stock_table(spark, output, buckets)
    upsert_sightings(table, scan_history(spark, batch), batch_id)
    return table.read()
