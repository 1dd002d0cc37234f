"""Build a stock time series for each variant from raw observations.

Observations can be heavily skewed: an add-on shown on every page of a large shop appears thousands
of times per snapshot. Such variants are always pre-aggregated with a map-side combine, so their
window input is at most one row per capture and is bounded by the length of the history.

The ``key`` parameter defaults to the variant key. Add a period column to it to get a separate
series for each period.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockflow.functions.aggregates import last_non_null, total
from stockflow.functions.stock import units_added, units_sold
from stockflow.functions.times import local_date, wall_seconds
from stockflow.schemas import CAPTURE_TIME_COL, VARIANT_KEY
from stockflow.session import materialize

OrderSpec = str | Column | list[str | Column]

# Variant attributes recorded in each snapshot, other than the stock quantity.
ATTRIBUTE_COLUMNS = [
    "variant_price",
    "product_handle",
    "product_title_he",
    "product_available",
    "variant_available",
]

# Hot key threshold: series with more observations are pre-aggregated before being shuffled to one task.
CROWDED_SIGHTINGS = 100_000

# Sorting by date first lets downstream date-ordered windows reuse the sort.
_DATE_ORDER = ["sale_date", CAPTURE_TIME_COL]


def series_window(
    order_by: OrderSpec = CAPTURE_TIME_COL, key: Sequence[str] = VARIANT_KEY
) -> WindowSpec:
    """Return a window partitioned by series key, in chronological order by default."""
    return Window.partitionBy(*key).orderBy(order_by)


def cumulative_window(
    order_by: OrderSpec = CAPTURE_TIME_COL, key: Sequence[str] = VARIANT_KEY
) -> WindowSpec:
    """Return a window from the start of the series through the current row."""
    return series_window(order_by, key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def preceding_window(
    order_by: OrderSpec = CAPTURE_TIME_COL, key: Sequence[str] = VARIANT_KEY
) -> WindowSpec:
    """Return a window over all rows of the series before the current row."""
    return series_window(order_by, key).rowsBetween(Window.unboundedPreceding, -1)


def peer_window(
    order_by: OrderSpec = CAPTURE_TIME_COL, key: Sequence[str] = VARIANT_KEY
) -> WindowSpec:
    """Return a window over the rows of the series with the same ``order_by`` value as the current row."""
    return series_window(order_by, key).rangeBetween(
        Window.currentRow, Window.currentRow
    )


def get_last_rows_per_period(
    df: DataFrame,
    period: Column,
    order_by: OrderSpec = CAPTURE_TIME_COL,
    key: Sequence[str] = VARIANT_KEY,
    count: int = 1,
) -> DataFrame:
    """Return the last ``count`` rows per series and period, reusing any existing sort on ``order_by``."""
    is_period_end = ~period.eqNullSafe(
        F.lead(period, count).over(series_window(order_by, key))
    )
    return (
        df.withColumn("ends_period", is_period_end)
        .filter("ends_period")
        .drop("ends_period")
    )


def has_variant_key() -> Column:
    """Return whether a row has both a product ID and a non-empty variant title. Never evaluates to null."""
    title = F.col("variant_title")
    return F.col("product_id").isNotNull() & title.isNotNull() & (title != "")


def drop_null_keys(history: DataFrame) -> DataFrame:
    """Drop observations with a missing shop ID, product ID, variant title or capture time."""
    return history.filter(
        has_variant_key() & F.isnotnull("shop_id") & F.isnotnull(CAPTURE_TIME_COL)
    )


def collapse_snapshots(
    history: DataFrame,
    carry: Sequence[str] = (),
    key: Sequence[str] = VARIANT_KEY,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate observations to one row per variant and snapshot.

    Quantities of duplicate observations are summed, defaulting to 0 if all are null. Each column
    in ``carry`` takes its last non-null value within the snapshot.

    Delegates to :func:`aggregate_snapshots` if ``sort_by`` is set or ``carry`` includes a string column.
    """
    observations = drop_null_keys(history)
    if sort_by or _has_string_column(history, carry):
        with_counts = observations.withColumn("source_rows", F.lit(1))
        return aggregate_snapshots(
            with_counts,
            ["variant_qty", "source_rows"],
            carry,
            key,
            sort_by or [CAPTURE_TIME_COL],
        )
    return observations.groupBy(*key, CAPTURE_TIME_COL).agg(
        total("variant_qty").alias("variant_qty"),
        F.count("*").alias("source_rows"),
        *[last_non_null(name, "row_seq") for name in carry],
    )


def aggregate_snapshots(
    observations: DataFrame,
    sum_cols: Sequence[str] = (),
    carry: Sequence[str] = (),
    key: Sequence[str] = VARIANT_KEY,
    sort_by: Sequence[str] = (CAPTURE_TIME_COL,),
) -> DataFrame:
    """Return one row per series and snapshot, with totals of ``sum_cols`` and the last non-null ``carry`` values.

    A regular aggregation would buffer nearly a whole file split in memory while combining few rows. Instead,
    scans stream rows to the shuffle, and each series is aggregated in a sort that downstream windows over
    ``sort_by`` reuse. ``sort_by`` must be the capture time, optionally preceded by periods derived from it.
    """
    order_by = list(sort_by)
    seq_cols = ["row_seq"] if carry else []

    def preaggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*key, *order_by).agg(
            *[F.max(name).alias(name) for name in seq_cols],
            *[F.sum(name).alias(name) for name in sum_cols],
            *[last_non_null(name, "row_seq") for name in carry],
        )

    hot_keys = materialize(_find_hot_keys(observations, key))
    snapshot_window = peer_window(order_by, key)
    aggregated = _repartition_with_preaggregation(
        observations.select(*key, *order_by, *seq_cols, *sum_cols, *carry),
        hot_keys,
        preaggregate,
    ).select(
        *key,
        *order_by,
        *[
            F.coalesce(F.sum(name).over(snapshot_window), F.lit(0)).alias(name)
            for name in sum_cols
        ],
        *[last_non_null(name, "row_seq", over=snapshot_window) for name in carry],
    )
    return get_last_rows_per_period(aggregated, F.col(CAPTURE_TIME_COL), order_by, key)


def partition_by_series(
    history: DataFrame, key: Sequence[str] = VARIANT_KEY
) -> DataFrame:
    """Repartition stock quantities by series key so that downstream aggregation and sorting need no further shuffle.

    Most variants appear once per snapshot, so pre-aggregating them would shuffle all their rows
    twice. Only hot keys, which are necessarily few, are pre-aggregated.
    """
    observations = drop_null_keys(history).select(*key, CAPTURE_TIME_COL, "variant_qty")
    hot_keys = _find_hot_keys(observations, key)
    return _repartition_with_preaggregation(
        observations,
        hot_keys,
        lambda df: collapse_snapshots(df, key=key).drop("source_rows"),
    )


def _find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*key).count().filter(F.col("count") > CROWDED_SIGHTINGS).select(*key)
    )


def _repartition_with_preaggregation(
    df: DataFrame, hot_keys: DataFrame, preaggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``preaggregate`` to the rows matching ``hot_keys``, then repartition all rows by series key."""
    key = hot_keys.columns
    hot_keys = F.broadcast(hot_keys)
    preaggregated = preaggregate(df.join(hot_keys, key, "left_semi"))
    return (
        df.join(hot_keys, key, "left_anti")
        .unionByName(preaggregated)
        .repartition(*_product_first_sort_key(key))
    )


def _has_string_column(df: DataFrame, columns: Sequence[str]) -> bool:
    return any(dtype == "string" for name, dtype in df.dtypes if name in columns)


def deduplicate_snapshots(history: DataFrame) -> DataFrame:
    """Drop null quantities and deduplicate by variant and snapshot, keeping the last quantity by ``row_seq``."""
    return (
        drop_null_keys(history)
        .filter(F.isnotnull("variant_qty"))
        .groupBy(*VARIANT_KEY, CAPTURE_TIME_COL)
        .agg(F.max_by("variant_qty", "row_seq").alias("variant_qty"))
    )


def with_snapshot_changes(
    snapshots: DataFrame, key: Sequence[str] = VARIANT_KEY
) -> DataFrame:
    """Add the quantity change since the variant's previous snapshot, along with units sold and added.

    Missing snapshots are not treated as zero stock, so changes span gaps. Opening stock does not count as a change.
    """
    window = series_window(key=key)
    qty_change = F.col("variant_qty") - F.col("previous_qty")
    return snapshots.withColumns(
        {
            "previous_timestamp": F.lag(CAPTURE_TIME_COL).over(window),
            "previous_qty": F.lag("variant_qty").over(window),
        }
    ).withColumns(
        {
            "qty_change": qty_change,
            "units_sold": units_sold(qty_change),
            "units_added": units_added(qty_change),
        }
    )


def get_daily_close(
    snapshots: DataFrame, carry: Sequence[str] = (), key: Sequence[str] = VARIANT_KEY
) -> DataFrame:
    """Return the closing stock, last non-null ``carry`` values and ``next_date`` per variant and observed date."""
    return _select_daily_close(_with_sale_date(snapshots), carry, key)


def _with_sale_date(df: DataFrame) -> DataFrame:
    return df.withColumn("sale_date", local_date(F.col(CAPTURE_TIME_COL)))


def _select_daily_close(
    snapshots: DataFrame, carry: Sequence[str], key: Sequence[str]
) -> DataFrame:
    date_window = peer_window("sale_date", key)
    return (
        snapshots.withColumn(
            "next_date", F.lead("sale_date").over(series_window(_DATE_ORDER, key))
        )
        .withColumns(
            {
                name: last_non_null(name, CAPTURE_TIME_COL, over=date_window)
                for name in carry
            }
        )
        .filter(~F.col("sale_date").eqNullSafe(F.col("next_date")))
        .select(*key, "sale_date", "next_date", "variant_qty", *carry)
    )


def with_daily_changes(
    closes: DataFrame, key: Sequence[str] = VARIANT_KEY
) -> DataFrame:
    """Add the quantity change and units sold since the previous daily close (0 for the first close)."""
    window = series_window("sale_date", key)
    qty_change = F.coalesce(F.col("variant_qty") - F.col("previous_qty"), F.lit(0))
    return closes.withColumns(
        {
            "previous_date": F.lag("sale_date").over(window),
            "previous_qty": F.lag("variant_qty").over(window),
        }
    ).withColumns(
        {
            "gap_days": F.datediff("sale_date", "previous_date"),
            "qty_change": qty_change,
            "qty_sold": units_sold(qty_change),
        }
    )


def compute_movements(
    history: DataFrame, carry: Sequence[str] = (), key: Sequence[str] = VARIANT_KEY
) -> DataFrame:
    """Compute stock changes between consecutive snapshots from raw observations."""
    return with_snapshot_changes(collapse_snapshots(history, carry, key), key)


def daily_sales(
    history: DataFrame, carry: Sequence[str] = (), key: Sequence[str] = VARIANT_KEY
) -> DataFrame:
    """Compute stock changes and units sold between daily closes from raw observations."""
    if _has_string_column(history, carry):
        snapshots = collapse_snapshots(
            _with_sale_date(history), carry, key, sort_by=_DATE_ORDER
        )
        return with_daily_changes(_select_daily_close(snapshots, carry, key), key)
    return with_daily_changes(
        get_daily_close(collapse_snapshots(history, carry, key), carry, key), key
    )


def compute_movement_totals(
    history: DataFrame, carry: Sequence[str] = (), key: Sequence[str] = VARIANT_KEY
) -> DataFrame:
    """Return total units sold and added, opening and latest stock, and last non-null ``carry`` values per series."""
    return (
        compute_movements(history, carry, key)
        .groupBy(*key)
        .agg(
            F.sum("units_sold").alias("total_sales"),
            F.sum("units_added").alias("total_added"),
            F.min_by("variant_qty", CAPTURE_TIME_COL).alias("opening_qty"),
            F.max_by("variant_qty", CAPTURE_TIME_COL).alias("variant_qty"),
            *[last_non_null(name, CAPTURE_TIME_COL) for name in carry],
        )
    )


def with_run_numbers(
    df: DataFrame, columns: Sequence[str], key: Sequence[str] = VARIANT_KEY
) -> DataFrame:
    """Identify runs of consecutive rows with equal ``columns``, adding a ``starts_run`` flag and 1-based ``run_no``."""
    window = series_window(key=key)
    unchanged = [F.col(name).eqNullSafe(F.lag(name).over(window)) for name in columns]
    continues_run = reduce(
        and_, unchanged, F.lag(CAPTURE_TIME_COL).over(window).isNotNull()
    )
    flagged = df.withColumn("starts_run", ~continues_run)
    return flagged.withColumn(
        "run_no", F.count_if("starts_run").over(cumulative_window(key=key))
    )


def get_latest_stock(
    snapshots: DataFrame, key: Sequence[str] = VARIANT_KEY
) -> DataFrame:
    """Return the first and last capture times and the latest stock quantity per series."""
    return snapshots.groupBy(*key).agg(
        F.min(CAPTURE_TIME_COL).alias("first_seen"),
        F.max(CAPTURE_TIME_COL).alias("last_seen"),
        F.max_by("variant_qty", CAPTURE_TIME_COL).alias("variant_qty"),
    )


def get_latest_values(
    df: DataFrame, columns: Sequence[str], key: Sequence[str] = VARIANT_KEY
) -> DataFrame:
    """Return the last non-null value of each column per key, ordered by capture time and then ``row_seq``.

    Aggregating strings forces a sort-based aggregation. Values rarely change, so grouping by them
    first lets a hash aggregate reduce the input to a few rows per key before the sort.
    """
    return (
        df.groupBy(*key, *columns)
        .agg(F.max(_capture_sort_key()).alias("position"))
        .groupBy(*key)
        .agg(*[last_non_null(name, "position") for name in columns])
    )


def get_latest_values_partitioned(
    df: DataFrame, columns: Sequence[str], key: Sequence[str] = VARIANT_KEY
) -> DataFrame:
    """Return the same values as :func:`get_latest_values`, partitioned like :func:`partition_by_series`.

    Each task sorts its rows locally instead, so the string values for a key are shuffled only once.
    """
    with_position = df.withColumn("position", _capture_sort_key())
    return with_position.groupBy(_product_first_sort_key(key)).agg(
        *[last_non_null(name, "position") for name in columns]
    )


def _capture_sort_key() -> Column:
    """Encode capture time and ``row_seq``, in that order, as a single numeric sort key."""
    seconds = wall_seconds(F.col(CAPTURE_TIME_COL)).cast("decimal(12,0)")
    return seconds * F.expr(f"{2**64}BD") + F.col("row_seq")


def _product_first_sort_key(key: Sequence[str]) -> list[str]:
    """Move ``product_id`` to the front, since Spark sorts fastest with a high-cardinality leading column."""
    return sorted(key, key=lambda name: name != "product_id")
