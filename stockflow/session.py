"""Spark session setup and shared scratch storage for truncating DataFrame lineage."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stockflow.sources.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MAX_CONCURRENT_STEPS = 32
_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_local_session(
    cores: int | str = "*",
    memory: str = "8g",
    partitions: int = 8,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Create a session tuned for a single machine. On a cluster, use the session configured by ``spark-submit``."""
    default_conf = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "4m",
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": False,
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("stockflow")
    return builder.config(map=default_conf | (settings or {})).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder accessible to all executors and return its path.

    The folder is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is none.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        root = tempfile.gettempdir()
    folder = Folder(spark, root) / f"stockflow-{purpose}-{uuid.uuid4().hex}"
    cleanup = folder.create_temporary()
    if scope := _scratch_scope.get():
        scope.callback(cleanup)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created within this context on exit. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(df: DataFrame, **options: str | int) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed only once.

    The result survives executor loss, supports column pruning, and gives the planner accurate
    size statistics for choosing a join strategy. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has so few file splits that most would be idle.

    Text compresses so well that one small file can take minutes to parse. Larger inputs already
    have enough splits and are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that short stages can use otherwise idle cores.

    Waits for all steps to finish, then returns their results or raises the first error in step order.
    """
    with ThreadPoolExecutor(min(len(steps), _MAX_CONCURRENT_STEPS)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module by value so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
