"""Tune Spark settings to bound the number of rows per task as the history grows.

Spark sizes tasks by compressed bytes. Stock observations are highly repetitive: each takes under ten
bytes in Parquet but hundreds in a sort or aggregation. Default-sized tasks therefore use gigabytes
of memory and spill. These overrides reduce task size and never exceed user-configured limits.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from stockflow.sources.filesystem import Folder

# Maximum input split size, and target size when coalescing small shuffle partitions.
SPLIT_BYTES = 16 * 2**20
SHUFFLE_BYTES = 8 * 2**20
# Bytes of Parquet input per shuffle partition.
INPUT_BYTES_PER_PARTITION = 4 * 2**20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def get_tuned_session(
    spark: SparkSession, *paths: str, row_size: float = 1
) -> SparkSession:
    """Return a copy of ``spark`` tuned for the data at ``paths``, or ``spark`` itself if no tuning is needed.

    DataFrames read through the copy use its settings whenever they are evaluated; ``spark`` is not modified.
    ``row_size`` is the approximate size of an input row relative to a Parquet observation with all columns.
    """
    if not (overrides := _get_conf_overrides(spark, paths, row_size)):
        return spark
    tuned_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - tuned_session.conf.getAll.items():
        # Application-level settings cannot be set per session, and already apply to the new session.
        with suppress(AnalysisException):
            tuned_session.conf.set(key, value)
    return tuned_session


@contextmanager
def sized_tasks(
    spark: SparkSession, *paths: str, row_size: float = 1
) -> Iterator[None]:
    """Temporarily tune task sizes on ``spark`` itself for the data at ``paths``."""
    overrides = _get_conf_overrides(spark, paths, row_size)
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_conf_overrides(
    spark: SparkSession, paths: Sequence[str], row_size: float
) -> dict[str, str]:
    """Return the required config overrides, or an empty dict if the input fits in one task."""
    input_bytes = sum(Folder(spark, path).total_bytes() for path in paths)
    split_bytes = int(SPLIT_BYTES * min(row_size, 1))
    if input_bytes <= split_bytes:
        return {}
    to_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES,
        # Row groups are not splittable, so cap them at the split size when writing.
        "parquet.block.size": split_bytes,
    }
    current = {key: spark.conf.get(key, None) for key in limits}
    overrides = {
        key: str(limit)
        for key, limit in limits.items()
        if not current[key] or to_bytes(current[key]) > limit
    }
    num_partitions = int(input_bytes / row_size) // INPUT_BYTES_PER_PARTITION
    if num_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)):
        overrides[_SHUFFLE_PARTITIONS_KEY] = str(num_partitions)
    return overrides
