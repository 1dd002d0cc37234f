"""Streaming jobs that ingest CSV snapshots into the history and merge incoming snapshots into the catalogue."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType, TimestampType

from stockflow.operators.snapshots import filter_max_per_group, with_row_seq
from stockflow.schemas import (
    CAPTURE_TIME_COL,
    FILE_SIGHTING,
    INCOMING_SNAPSHOTS,
    MONTH_COL,
    SIGHTING,
    SNAPSHOT_KEY,
    make_schema,
    select_fields,
)
from stockflow.session import materialize
from stockflow.sources.snapshot_files import (
    FILE_PREFIX,
    impossible_stamps,
    snapshot_records,
    stamp_snapshots,
)
from stockflow.sources.snapshot_folders import many_small_files, watch_snapshots
from stockflow.sources.stored import StoredTable
from stockflow.sources.tables import SHOP_BUCKETS, shop_table, snapshot_table
from stockflow.streaming.job import BATCH_BYTES, StreamJob

_SEEN_FILE_SCHEMA = make_schema(
    file_path=StringType(),
    shop_id=LongType(),
    snapshot_timestamp=TimestampNTZType(),
    seen_at=TimestampType(),
)
_INVALID_TIMESTAMP_SCHEMA = make_schema(
    file_path=StringType(), shop_id=LongType(), stamp=StringType()
)


class SnapshotFileStream(StreamJob):
    """Append each CSV snapshot that lands in a folder to the history table, exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        prefix: str = FILE_PREFIX,
        shop_id: int | None = None,
    ) -> None:
        super().__init__(spark, inbox, output)
        self._prefix = prefix
        # Defining the stream triggers a full directory listing, so cache the definition for resumed runs.
        self._watch = cache(partial(watch_snapshots, spark, inbox, prefix, shop_id))
        self._files = snapshot_table(spark, f"{output}/files", _SEEN_FILE_SCHEMA)
        self._impossible = StoredTable(
            spark, f"{output}/impossible_stamps", _INVALID_TIMESTAMP_SCHEMA
        )
        self.table = snapshot_table(spark, f"{output}/history", FILE_SIGHTING)

    def source(self) -> DataFrame:
        return self._watch(**self.watch_options)

    def apply(self, batch: DataFrame, label: str) -> None:
        file_metadata = materialize(batch.drop("content"))
        self._impossible.append(impossible_stamps(file_metadata, self._prefix), label)
        # Files of the same snapshot are numbered in arrival order, so stored sequence numbers stay stable.
        timestamped_files = stamp_snapshots(file_metadata, self._prefix).filter(
            F.isnotnull(CAPTURE_TIME_COL)
        )
        new_files = self._files.append(
            timestamped_files.withColumn("seen_at", F.current_timestamp()), label
        )
        snapshot_parts = self._files.lookup(new_files, SNAPSHOT_KEY)
        records = snapshot_records(batch, file_metadata, self._prefix)
        numbered_records = with_row_seq(
            records, snapshot_parts, "file_path", "record_no", ["seen_at", "file_path"]
        )
        self.table.append(numbered_records, label)

    def run(self, interval: str | None = None, batch_bytes: int = BATCH_BYTES) -> None:
        with many_small_files(self.spark):
            super().run(interval, batch_bytes)

    def result(self) -> DataFrame:
        return self.table.read().drop(MONTH_COL)


class LatestSnapshotStream(StreamJob):
    """Maintain each shop's current catalogue, handling reruns, late snapshots and duplicate deliveries."""

    schema = select_fields(INCOMING_SNAPSHOTS, [*SIGHTING.names, "run_no"])

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, buckets: int = SHOP_BUCKETS
    ) -> None:
        super().__init__(spark, inbox, output)
        self.table = shop_table(
            spark, f"{output}/catalogue", self.schema, ["shop_id"], buckets
        )

    def source(self) -> DataFrame:
        return self.watch_parquet()

    def apply(self, batch: DataFrame, label: str) -> None:
        self.table.merge(batch, self._newest_run, label)

    @staticmethod
    def _newest_run(snapshots: DataFrame) -> DataFrame:
        return filter_max_per_group(
            snapshots, ["shop_id"], [CAPTURE_TIME_COL, "run_no"]
        ).distinct()
