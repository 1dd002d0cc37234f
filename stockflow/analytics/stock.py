"""Inventory analytics: stockouts, restocks, days of cover, stock age and valuation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.aggregates import last_non_null, total
from stockflow.functions.stock import to_cents
from stockflow.functions.times import local_date, minutes_between, month_start
from stockflow.operators.series import (
    preceding_window,
    collapse_snapshots,
    get_daily_close,
    daily_sales,
    drop_null_keys,
    series_window,
    get_last_rows_per_period,
    compute_movements,
    with_run_numbers,
    cumulative_window,
)
from stockflow.schemas import CAPTURE_TIME_COL, VARIANT_KEY


def _get_latest_captures(history: DataFrame) -> DataFrame:
    return (
        drop_null_keys(history)
        .groupBy("shop_id")
        .agg(F.max(CAPTURE_TIME_COL).alias("last_seen"))
    )


def compact_history(history: DataFrame) -> DataFrame:
    """Compact each series to one row per run of unchanged stock and price, preserving sales totals."""
    tracked_cols = ["variant_qty", "variant_price"]
    return (
        with_run_numbers(collapse_snapshots(history, ["variant_price"]), tracked_cols)
        .groupBy(*VARIANT_KEY, "run_no")
        .agg(
            F.min(CAPTURE_TIME_COL).alias("first_seen"),
            F.max(CAPTURE_TIME_COL).alias("last_seen"),
            F.count("*").alias("snapshots"),
            *[F.any_value(name).alias(name) for name in tracked_cols],
        )
        .drop("run_no")
    )


def forward_fill_daily_stock(history: DataFrame) -> DataFrame:
    """Forward-fill each variant's daily closing stock between its first and last observed dates."""
    days_to_fill = F.coalesce(F.datediff("next_date", "sale_date"), F.lit(1))
    stock_date = F.date_add("sale_date", F.col("days_since_seen")).alias("stock_date")
    return (
        get_daily_close(collapse_snapshots(history))
        .withColumn(
            "days_since_seen", F.explode(F.sequence(F.lit(0), days_to_fill - 1))
        )
        .select(*VARIANT_KEY, stock_date, "variant_qty", "days_since_seen")
    )


def find_stockout_episodes(history: DataFrame) -> DataFrame:
    """Find each period in which a variant was sold out or oversold, with its duration and lowest stock."""
    return _number_stockout_episodes(history).drop("episode")


def _number_stockout_episodes(history: DataFrame) -> DataFrame:
    """Return one row per stockout, keyed by variant and ``episode``.

    ``episode`` counts the preceding in-stock snapshots, so it is 0 if the series starts out of stock.
    """
    in_stock = F.col("variant_qty") > 0
    duration = minutes_between(
        F.col("started_at"), F.coalesce("restocked_at", "last_seen")
    )
    return (
        collapse_snapshots(history)
        .withColumns(
            {
                "episode": F.count_if(in_stock).over(cumulative_window()),
                "next_seen": F.lead(CAPTURE_TIME_COL).over(series_window()),
            }
        )
        .filter(~in_stock)
        .groupBy(*VARIANT_KEY, "episode")
        .agg(
            F.min(CAPTURE_TIME_COL).alias("started_at"),
            F.max_by("next_seen", CAPTURE_TIME_COL).alias("restocked_at"),
            F.count("*").alias("snapshots"),
            F.min("variant_qty").alias("lowest_stock"),
            F.max(CAPTURE_TIME_COL).alias("last_seen"),
        )
        .withColumn("duration_minutes", duration)
        .drop("last_seen")
    )


def restock_wait_curve(history: DataFrame) -> DataFrame:
    """Compute each shop's Kaplan-Meier estimate of the share of stockouts lasting beyond ``wait_days``.

    Ongoing stockouts are right-censored at their last observation. Stockouts already in progress at a
    variant's first observation have no known start and are excluded.
    """
    wait_window = series_window("wait_days", ["shop_id"])
    at_risk = F.sum(F.col("restocked") + F.col("unfinished")).over(
        series_window(F.desc("wait_days"), ["shop_id"])
    )
    return (
        _number_stockout_episodes(history)
        .filter(F.col("episode") > 0)
        .groupBy(
            "shop_id", F.ceil(F.col("duration_minutes") / (24 * 60)).alias("wait_days")
        )
        .agg(
            F.count("restocked_at").alias("restocked"),
            F.count_if(F.isnull("restocked_at")).alias("unfinished"),
        )
        .select(
            "shop_id", "wait_days", at_risk.alias("at_risk"), "restocked", "unfinished"
        )
        .withColumn(
            "still_out_share",
            F.product(1 - F.col("restocked") / F.col("at_risk")).over(wait_window),
        )
    )


def estimate_lost_sales(history: DataFrame) -> DataFrame:
    """Estimate each variant's unmet demand during stockouts from its in-stock sales rate."""
    elapsed_minutes = minutes_between(
        F.col("previous_timestamp"), F.col(CAPTURE_TIME_COL)
    )
    was_in_stock = F.col("previous_qty") > 0
    unmet_demand = F.try_divide(
        F.col("in_stock_units").cast("double") * F.col("out_of_stock_minutes"),
        "in_stock_minutes",
    )
    return (
        compute_movements(history)
        .groupBy(VARIANT_KEY)
        .agg(
            total(elapsed_minutes, where=was_in_stock).alias("in_stock_minutes"),
            total(elapsed_minutes, where=~was_in_stock).alias("out_of_stock_minutes"),
            total("units_sold", where=was_in_stock).alias("in_stock_units"),
            total("units_sold", where=~was_in_stock).alias("backordered_units"),
        )
        .filter(F.col("out_of_stock_minutes") > 0)
        .withColumn("unserved_units", unmet_demand)
    )


def restock_cycles(history: DataFrame) -> DataFrame:
    """Return each restock with the prior stock level, units added and units sold before the next restock."""
    cycles = (
        compute_movements(history)
        .withColumns(
            {
                "cycle": F.count_if(F.col("units_added") > 0).over(cumulative_window()),
                "next_seen": F.lead(CAPTURE_TIME_COL).over(series_window()),
            }
        )
        .filter(F.col("cycle") > 0)
    )
    return (
        cycles.groupBy(*VARIANT_KEY, "cycle")
        .agg(
            F.min(CAPTURE_TIME_COL).alias("restocked_at"),
            F.min_by("previous_qty", CAPTURE_TIME_COL).alias("stock_before"),
            F.sum("units_added").alias("units_added"),
            F.max_by("next_seen", CAPTURE_TIME_COL).alias("next_restock_at"),
            F.sum("units_sold").alias("units_sold"),
            F.min(F.when(F.col("variant_qty") <= 0, F.col(CAPTURE_TIME_COL))).alias(
                "sold_out_at"
            ),
        )
        .drop("cycle")
    )


def days_of_cover(history: DataFrame) -> DataFrame:
    """Estimate how many days each listed variant's stock will last at its trailing 28-day sales rate."""
    lookback_days = 28
    stock_qty = F.col("variant_qty")
    days_ago = F.datediff("as_of", "sale_date")
    latest_capture_dates = _get_latest_captures(history).select(
        "shop_id", local_date(F.col("last_seen")).alias("as_of")
    )
    days_of_cover = F.try_divide(
        stock_qty.cast("double") * F.col("tracked_days"), "units_28d"
    )
    return (
        daily_sales(history)
        .withColumn("as_of", F.max("sale_date").over(Window.partitionBy(VARIANT_KEY)))
        .groupBy(*VARIANT_KEY, "as_of")
        .agg(
            F.max_by(stock_qty, "sale_date").alias("variant_qty"),
            total("qty_sold", where=days_ago < lookback_days).alias("units_28d"),
            F.least(F.max(days_ago), F.lit(lookback_days)).alias("tracked_days"),
        )
        .join(latest_capture_dates, ["shop_id", "as_of"])
        .withColumn(
            "days_of_cover", F.when(stock_qty <= 0, 0.0).otherwise(days_of_cover)
        )
        .select(
            *VARIANT_KEY,
            "as_of",
            stock_qty,
            "units_28d",
            "tracked_days",
            "days_of_cover",
        )
    )


def dead_stock(history: DataFrame, min_idle_days: int = 60) -> DataFrame:
    """Find listed, in-stock variants with no sales for at least ``min_idle_days``, with their inventory value."""
    idle_since = F.coalesce("last_sold_at", "first_seen")
    inventory_value = (F.col("variant_qty") * F.col("variant_price")).alias(
        "tied_value"
    )
    return (
        compute_movements(history, ["variant_price"])
        .groupBy(VARIANT_KEY)
        .agg(
            F.min(CAPTURE_TIME_COL).alias("first_seen"),
            F.max(CAPTURE_TIME_COL).alias("last_seen"),
            F.max(F.when(F.col("units_sold") > 0, F.col(CAPTURE_TIME_COL))).alias(
                "last_sold_at"
            ),
            F.max_by("variant_qty", CAPTURE_TIME_COL).alias("variant_qty"),
            last_non_null("variant_price", CAPTURE_TIME_COL),
        )
        .withColumn(
            "idle_days",
            F.datediff(local_date(F.col("last_seen")), local_date(idle_since)),
        )
        .filter((F.col("variant_qty") > 0) & (F.col("idle_days") >= min_idle_days))
        .join(_get_latest_captures(history), ["shop_id", "last_seen"])
        .select(
            *VARIANT_KEY, "variant_qty", "last_sold_at", "idle_days", inventory_value
        )
    )


def compute_monthly_sell_through(history: DataFrame) -> DataFrame:
    """Compute each variant's monthly stock balance and sell-through rate (units sold / units available)."""
    available_units = F.col("opening_stock") + F.col("units_added")
    return (
        compute_movements(history)
        .groupBy(
            *VARIANT_KEY, month_start(F.col(CAPTURE_TIME_COL)).alias("month_start")
        )
        .agg(
            F.min_by(F.coalesce("previous_qty", "variant_qty"), CAPTURE_TIME_COL).alias(
                "opening_stock"
            ),
            F.sum("units_added").alias("units_added"),
            F.sum("units_sold").alias("units_sold"),
            F.max_by("variant_qty", CAPTURE_TIME_COL).alias("closing_stock"),
        )
        .withColumn(
            "sell_through",
            F.when(available_units > 0, F.col("units_sold") / available_units),
        )
    )


def month_end_valuation(history: DataFrame) -> DataFrame:
    """Compute each shop's month-end stock, inventory value and refund liability.

    A variant's last known stock carries forward indefinitely. To avoid repeating it for every later
    month, each variant contributes only deltas (amounts in integer cents) to a running total per shop.
    """
    stock_qty = F.col("variant_qty")
    price_cents = F.coalesce(to_cents(F.col("variant_price")), F.lit(0))
    on_hand_qty = F.greatest(stock_qty, F.lit(0))
    oversold_qty = F.least(stock_qty, F.lit(0))
    metrics = {
        "variants": F.lit(1),
        "unpriced_variants": F.isnull("variant_price").cast("int"),
        "units_in_stock": on_hand_qty,
        "inventory_value": on_hand_qty * price_cents,
        "units_oversold": oversold_qty,
        "refund_liability": oversold_qty * price_cents,
    }
    snapshots = collapse_snapshots(
        history, ["variant_price"], sort_by=[CAPTURE_TIME_COL]
    ).withColumns(
        {
            "month": month_start(F.col(CAPTURE_TIME_COL)),
            "variant_price": F.last("variant_price", ignorenulls=True).over(
                cumulative_window()
            ),
        }
    )
    monthly_deltas = (
        get_last_rows_per_period(snapshots, F.col("month"))
        .withColumns(metrics)
        .withColumns(
            {
                name: F.col(name) - F.lag(name, 1, 0).over(series_window())
                for name in metrics
            }
        )
        .groupBy("shop_id", "month")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )
    valid_until = F.coalesce(
        F.add_months(F.lead("month").over(series_window("month", ["shop_id"])), -1),
        "month",
    )
    running_totals = monthly_deltas.select(
        "shop_id",
        F.sequence("month", valid_until, F.expr("INTERVAL 1 MONTH")).alias("months"),
        *[
            F.sum(name).over(cumulative_window("month", ["shop_id"])).alias(name)
            for name in metrics
        ],
    )
    return (
        running_totals.withColumn("month", F.explode("months"))
        .select("shop_id", F.last_day("month").alias("month_end"), *metrics)
        .withColumns(
            {
                name: F.col(name) / 100
                for name in ("inventory_value", "refund_liability")
            }
        )
    )


def stock_age(history: DataFrame) -> DataFrame:
    """Allocate each variant's on-hand stock to received lots, assuming FIFO, and compute each lot's age."""
    variant_window = Window.partitionBy(VARIANT_KEY)
    lot_units = F.coalesce("qty_change", "variant_qty")
    newer_lot_units = F.coalesce(
        F.sum("lot_units").over(preceding_window(F.desc("received_at"))), F.lit(0)
    )
    age_days = F.datediff(
        local_date(F.col("last_seen")), local_date(F.col("received_at"))
    ).alias("age_days")
    return (
        compute_movements(history)
        .select(
            *VARIANT_KEY,
            F.col(CAPTURE_TIME_COL).alias("received_at"),
            lot_units.alias("lot_units"),
            F.max_by("variant_qty", CAPTURE_TIME_COL)
            .over(variant_window)
            .alias("on_hand"),
            F.max(CAPTURE_TIME_COL).over(variant_window).alias("last_seen"),
        )
        .filter((F.col("lot_units") > 0) & (F.col("on_hand") > 0))
        .withColumn(
            "remaining_units", F.least("lot_units", F.col("on_hand") - newer_lot_units)
        )
        .filter(F.col("remaining_units") > 0)
        .select(*VARIANT_KEY, "received_at", "lot_units", "remaining_units", age_days)
    )


def detect_stock_alerts(changes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Emit an alert row each time a variant sells out, becomes oversold or comes back into stock."""
    previous_qty = F.col("previous_qty")
    current_qty = F.col("variant_qty")
    alert_types = F.array(
        F.when((previous_qty > 0) & (current_qty <= 0), "sold_out"),
        F.when((previous_qty >= 0) & (current_qty < 0), "oversold"),
        F.when((previous_qty <= 0) & (current_qty > 0), "back_in_stock"),
    )
    sign_changes = changes.filter(F.signum(previous_qty) != F.signum(current_qty))
    alerts = sign_changes.select(
        *VARIANT_KEY,
        CAPTURE_TIME_COL,
        F.explode(alert_types).alias("alert"),
        previous_qty,
        current_qty,
        *carry,
    )
    return alerts.filter(F.isnotnull("alert"))
