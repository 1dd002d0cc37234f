"""Base class for streaming jobs.

Rows can arrive months late and must still be processed, which rules out watermarks. Without them,
Spark's state store would grow unbounded, so jobs keep their state in Parquet tables and read only
the subset affected by each micro-batch. Every write is labelled with the batch ID, which gives
exactly-once semantics when a batch is replayed after a restart.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stockflow.session import scratch_scope
from stockflow.sources.stored import StoredTable

BATCH_BYTES = 32 * 2**30


class StreamJob(ABC):
    """A job that streams files from ``input_dir`` and stores its tables and checkpoint under ``output``.

    ``schema`` declares the input columns to read, and ``table`` holds the result.
    """

    schema: StructType
    table: StoredTable

    def __init__(self, spark: SparkSession, input_dir: str, output: str) -> None:
        self.spark = spark
        self.inbox = input_dir
        self.output = output
        self.watch_options = {"maxFileAge": "36500d"}

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the input stream with only the data that :meth:`apply` needs."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the stored tables."""

    def result(self) -> DataFrame:
        """Read the latest version of the result table."""
        return self.table.read()

    def start(
        self, interval: str | None = None, batch_bytes: int = BATCH_BYTES
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or, if omitted, stopping once caught up.

        Each micro-batch reads up to about ``batch_bytes`` of files; any backlog is left for later batches.
        """
        self.watch_options["maxBytesPerTrigger"] = str(batch_bytes)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source()
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, interval: str | None = None, batch_bytes: int = BATCH_BYTES) -> None:
        """Call :meth:`start` and block until the query terminates."""
        self.start(interval, batch_bytes).awaitTermination()

    def watch_parquet(self) -> DataFrame:
        """Stream Parquet files from the input directory, regardless of file age."""
        return (
            self.spark.readStream.schema(self.schema)
            .options(**self.watch_options)
            .parquet(self.inbox)
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch_df, f"batch-{batch_id}")
