"""Ranks and running totals over groups too large for one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.session import materialize

SORT_BLOCK_COL = "sort_block"


def with_sort_blocks(df: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` into similarly sized blocks and add the partition ID as ``sort_block``.

    Range boundaries are sampled, so the result is materialized to keep them stable across task retries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            SORT_BLOCK_COL, F.spark_partition_id()
        )
    )


def with_running_totals(
    df: DataFrame, group: list[str], order_by: list[Column | str], **measures: Column
) -> DataFrame:
    """Add each measure's running sum within its group, and its group total as ``<name>_total``.

    ``df`` needs a ``sort_block`` column that is non-decreasing when sorted by ``order_by``. Each block is
    summed independently and offset by the totals of preceding blocks, so no task processes a whole group.
    Use a constant measure of 1 to compute a rank.
    """
    group_window = Window.partitionBy(group)
    preceding_blocks = group_window.orderBy(SORT_BLOCK_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_window = (
        Window.partitionBy(*group, SORT_BLOCK_COL)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    block_totals = df.groupBy(*group, SORT_BLOCK_COL).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    offsets = block_totals.select(
        *group,
        SORT_BLOCK_COL,
        *[
            F.coalesce(F.sum(name).over(preceding_blocks), F.lit(0)).alias(name)
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in measures],
    )
    running_totals = {
        name: F.col(name) + F.sum(expr).over(block_window)
        for name, expr in measures.items()
    }
    return df.join(offsets, [*group, SORT_BLOCK_COL]).withColumns(running_totals)
