"""Mergeable partial aggregates for incremental updates of the inventory and calendar reports.

A *segment* aggregates one variant's series over one calendar month and records its opening and
closing stock. Later partial aggregates (``stretches``) are merged into it without rereading its source
rows. The final report is derived from the segments and the stock changes between them.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.analytics.reports import (
    CALENDAR_ATTRIBUTES,
    INVENTORY_ATTRIBUTES,
    calendar_columns,
    inventory_columns,
    sum_into_buckets,
    with_latest,
)
from stockflow.functions.aggregates import last_non_null, sums_by_weekday
from stockflow.functions.stock import units_added, units_sold
from stockflow.operators.series import (
    daily_sales,
    partition_by_series,
    series_window,
    compute_movements,
)
from stockflow.operators.snapshots import with_month
from stockflow.schemas import CAPTURE_TIME_COL, MONTH_COL, VARIANT_KEY

SEGMENT_KEY = [*VARIANT_KEY, MONTH_COL]


@dataclass(frozen=True)
class SegmentedReport:
    """The attribute columns and aggregation steps of an incrementally updated report.

    ``measure`` computes partial aggregates, ``splice`` merges them into segments, and ``combine``
    builds the report from the segments. Partial aggregates can be merged only if their inclusive
    ``first_seen`` to ``last_seen`` ranges do not overlap.
    """

    attributes: list[str]
    measure: Callable[[DataFrame], DataFrame]
    splice: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]

    @property
    def input_columns(self) -> list[str]:
        """The history columns that the report reads."""
        return [
            "row_seq",
            *VARIANT_KEY,
            CAPTURE_TIME_COL,
            "variant_qty",
            *self.attributes,
        ]

    def summarise(self, history: DataFrame) -> DataFrame:
        """Aggregate ``history`` into one segment per variant and month."""
        history_with_month = with_month(history)
        return with_latest(
            self.measure(partition_by_series(history_with_month, SEGMENT_KEY)),
            history_with_month,
            self.attributes,
            SEGMENT_KEY,
            gathered=True,
        )


def _with_carry_over(stretches: DataFrame, key: list[str]) -> DataFrame:
    """Add ``carry_over``: opening stock minus the closing stock of the key's previous partial aggregate."""
    previous_qty = F.lag("variant_qty").over(series_window("first_seen", key))
    return stretches.withColumn("carry_over", F.col("opening_qty") - previous_qty)


def _boundary_aggregates(
    start_col: str, end_col: str, opening_qty_col: str
) -> list[Column]:
    return [
        F.min(start_col).alias("first_seen"),
        F.max(end_col).alias("last_seen"),
        F.min_by(opening_qty_col, start_col).alias("opening_qty"),
        F.max_by("variant_qty", end_col).alias("variant_qty"),
    ]


def _merge_aggregates(attributes: list[str]) -> list[Column]:
    return _boundary_aggregates("first_seen", "last_seen", "opening_qty") + [
        last_non_null(name, "last_seen") for name in attributes
    ]


def _aggregate_inventory(history: DataFrame) -> DataFrame:
    unit_aggs = F.sum("units_sold").alias("total_sales"), F.sum("units_added").alias(
        "total_added"
    )
    return (
        compute_movements(history, key=SEGMENT_KEY)
        .groupBy(SEGMENT_KEY)
        .agg(
            *unit_aggs,
            *_boundary_aggregates(CAPTURE_TIME_COL, CAPTURE_TIME_COL, "variant_qty"),
        )
    )


def _merge_inventory_partials(
    stretches: DataFrame, key: list[str] = SEGMENT_KEY
) -> DataFrame:
    carry_over = F.col("carry_over")
    return (
        _with_carry_over(stretches, key)
        .groupBy(key)
        .agg(
            F.sum(F.col("total_sales") + units_sold(carry_over)).alias("total_sales"),
            F.sum(F.col("total_added") + units_added(carry_over)).alias("total_added"),
            *_merge_aggregates(INVENTORY_ATTRIBUTES),
        )
    )


def _combine_inventory(segments: DataFrame) -> DataFrame:
    return inventory_columns(_merge_inventory_partials(segments, VARIANT_KEY))


def _aggregate_calendar(history: DataFrame) -> DataFrame:
    unit_aggs = F.sum("qty_sold").alias("units"), sums_by_weekday(
        "qty_sold", "sale_date"
    ).alias("weekday_units")
    sales_by_day = daily_sales(history, key=SEGMENT_KEY)
    return sales_by_day.groupBy(SEGMENT_KEY).agg(
        *unit_aggs, *_boundary_aggregates("sale_date", "sale_date", "variant_qty")
    )


def _calendar_units() -> tuple[Column, list[Column]]:
    """Return a partial aggregate's total and per-weekday units, including carry-over sales on its first date."""
    carry_over_units = units_sold(F.col("carry_over"))
    weekday_units = [
        F.col("weekday_units")[weekday]
        + F.when(F.weekday("first_seen") == weekday, carry_over_units).otherwise(0)
        for weekday in range(7)
    ]
    return F.col("units") + carry_over_units, weekday_units


def _merge_calendar_partials(stretches: DataFrame) -> DataFrame:
    units, weekday_units = _calendar_units()
    unit_aggs = F.sum(units).alias("units"), F.array(*map(F.sum, weekday_units)).alias(
        "weekday_units"
    )
    return (
        _with_carry_over(stretches, SEGMENT_KEY)
        .groupBy(SEGMENT_KEY)
        .agg(*unit_aggs, *_merge_aggregates(CALENDAR_ATTRIBUTES))
    )


def _combine_calendar(segments: DataFrame) -> DataFrame:
    units, weekday_units = _calendar_units()
    buckets = {
        "Weekday": weekday_units,
        "Month": [F.when(F.month(MONTH_COL) == month, units) for month in range(1, 13)],
    }
    latest_attributes = [last_non_null(name, MONTH_COL) for name in CALENDAR_ATTRIBUTES]
    return calendar_columns(
        sum_into_buckets(
            _with_carry_over(segments, VARIANT_KEY), buckets, *latest_attributes
        )
    )


INVENTORY = SegmentedReport(
    INVENTORY_ATTRIBUTES,
    _aggregate_inventory,
    _merge_inventory_partials,
    _combine_inventory,
)
CALENDAR = SegmentedReport(
    CALENDAR_ATTRIBUTES,
    _aggregate_calendar,
    _merge_calendar_partials,
    _combine_calendar,
)
