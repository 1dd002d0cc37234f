"""Replay a stored table to an incremental job in arrival order, e.g. for a backfill."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from stockflow.functions.times import from_wall_seconds, wall_seconds

NUM_BATCHES = 3


def split_by_time(
    df: DataFrame, time_col: str, count: int = NUM_BATCHES
) -> dict[str, DataFrame]:
    """Split ``df`` into ``count`` equal intervals of a non-null timestamp column, oldest first.

    Each batch is keyed by a label derived from its bounds, so splitting the same table again
    produces the same labels for the same rows.
    """
    timestamp = F.col(time_col)
    if isinstance(df.schema[time_col].dataType, TimestampNTZType):
        to_seconds, from_seconds = wall_seconds, from_wall_seconds
    else:
        to_seconds, from_seconds = F.unix_seconds, F.timestamp_seconds
    min_ts, max_ts = df.select(
        to_seconds(F.min(timestamp)), to_seconds(F.max(timestamp))
    ).first()
    if min_ts is None:
        return {}
    bounds = sorted(
        {min_ts - 1 + (max_ts - min_ts + 2) * i // count for i in range(count + 1)}
    )
    return {
        f"{start}_{end}": df.filter(
            (timestamp >= from_seconds(F.lit(start)))
            & (timestamp < from_seconds(F.lit(end)))
        )
        for start, end in pairwise(bounds)
    }
