"""Operators for selecting, replacing and sequencing whole snapshots.

Data can be heavily skewed towards one shop or snapshot, so these operators avoid windows over its
rows. They aggregate and join back instead, which lets Spark split skewed keys. When the other side
is the full history, the aggregate is materialized first so that Spark knows its size and can
broadcast it if it is small, avoiding a shuffle of the history.
"""

from collections.abc import Callable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.times import month_start
from stockflow.operators.joins import splittable_join
from stockflow.operators.series import series_window
from stockflow.schemas import CAPTURE_TIME_COL, MONTH_COL, SNAPSHOT_KEY
from stockflow.session import materialize

ROWS_PER_PART = 2**40
# Number of consecutive snapshot rows kept in the same partition during deduplication.
BLOCK_ROWS = 512


def filter_max_per_group(
    df: DataFrame, group_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Return the rows with the maximum value of ``order_cols`` in each group, including ties."""
    group_max = df.groupBy(group_cols).agg(F.max(F.struct(order_cols)).alias("winner"))
    return splittable_join(
        df,
        group_max.select(*group_cols, "winner.*"),
        [*group_cols, *order_cols],
        "left_semi",
    )


def get_latest_snapshots(df: DataFrame) -> DataFrame:
    """Return the rows of each shop's latest snapshot."""
    latest_keys = materialize(
        df.groupBy("shop_id").agg(F.max(CAPTURE_TIME_COL).alias(CAPTURE_TIME_COL))
    )
    return splittable_join(df, latest_keys, SNAPSHOT_KEY, "left_semi")


def winning_runs(deliveries: DataFrame) -> DataFrame:
    """Return the rows with each snapshot's highest ``run_no``, dropping exact duplicates.

    Adjacent rows repeat the same product text, so shuffling in blocks improves compression here and downstream.
    """
    numbered_runs = deliveries.filter(F.isnotnull("run_no"))
    block_cols = {
        "block_month": month_start(F.col(CAPTURE_TIME_COL)),
        "block_no": F.floor(F.col("row_seq") / BLOCK_ROWS),
    }
    latest_runs = filter_max_per_group(
        numbered_runs, SNAPSHOT_KEY, ["run_no"]
    ).withColumns(block_cols)
    return latest_runs.repartition("shop_id", *block_cols).distinct().drop(*block_cols)


def union_snapshots(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def overlay_snapshots(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing``, fully replacing any snapshot with the same shop and minute."""
    unchanged = splittable_join(
        existing,
        materialize(updates.select(SNAPSHOT_KEY).distinct()),
        SNAPSHOT_KEY,
        "left_anti",
    )
    return union_snapshots(unchanged, updates)


def with_row_seq(
    df: DataFrame,
    parts: DataFrame,
    part_col: str,
    position_col: str,
    part_order: list[str] | None = None,
) -> DataFrame:
    """Add a ``row_seq`` that orders each snapshot by ``part_col`` (e.g. a file path), then ``position_col``.

    ``parts`` has one row per part. Most snapshots have a single part, so only parts after the first
    are joined, which avoids shuffling ``df`` as long as there are few of them.
    """
    part_index = (
        F.row_number().over(series_window(part_order or part_col, SNAPSHOT_KEY)) - 1
    )
    ranked_parts = parts.select(part_col, part_index.alias("parts_before"))
    extra_parts = materialize(ranked_parts.filter(F.col("parts_before") > 0))
    row_seq = F.coalesce("parts_before", F.lit(0)) * ROWS_PER_PART + F.col(position_col)
    return splittable_join(df, extra_parts, [part_col], "left").select(
        row_seq.alias("row_seq"), *df.columns
    )


def get_shop_captures(*dfs: DataFrame) -> DataFrame:
    """Return each shop's distinct capture times, numbered from 1, with the previous and next capture time."""
    shop_window = series_window(key=["shop_id"])
    captures = union_snapshots(*[df.select(SNAPSHOT_KEY) for df in dfs]).distinct()
    return captures.withColumns(
        {
            "capture_no": F.row_number().over(shop_window),
            "previous_capture": F.lag(CAPTURE_TIME_COL).over(shop_window),
            "next_capture": F.lead(CAPTURE_TIME_COL).over(shop_window),
        }
    )


def with_month(df: DataFrame) -> DataFrame:
    """Add the capture month, the partition column of stored snapshots, if it is missing."""
    return (
        df
        if MONTH_COL in df.columns
        else df.withColumn(MONTH_COL, month_start(F.col(CAPTURE_TIME_COL)))
    )


def build_pruning_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that prunes scans to the months, shop range and any capture time range of ``keys``."""
    range_cols = [name for name in SNAPSHOT_KEY if name in keys.columns]
    min_max_exprs = [
        F.array(F.min(name), F.max(name)).cast("array<string>") for name in range_cols
    ]
    months, *ranges = (
        with_month(keys).agg(F.collect_set(MONTH_COL), *min_max_exprs).first()
    )

    def prune(df: DataFrame) -> DataFrame:
        for name, bounds in zip(range_cols, ranges):
            df = df.filter(
                F.col(name).between(
                    *(F.lit(bound).cast(keys.schema[name].dataType) for bound in bounds)
                )
            )
        return filter_by_months(df, sorted(months))

    return prune


def filter_by_months(df: DataFrame, months: list[date]) -> DataFrame:
    """Keep rows captured in the given months, using a predicate that is pushed down to the file scan."""
    if MONTH_COL in df.columns:
        return df.filter(F.col(MONTH_COL).isin(months))

    def is_in_month(month: date) -> Column:
        start, end = (
            F.add_months(F.lit(month), offset).cast("timestamp_ntz")
            for offset in (0, 1)
        )
        return (F.col(CAPTURE_TIME_COL) >= start) & (F.col(CAPTURE_TIME_COL) < end)

    return with_month(df.filter(reduce(or_, map(is_in_month, months), F.lit(False))))
