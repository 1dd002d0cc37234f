"""Demand estimates that need no training: exponential smoothing, anomaly detection and price elasticity."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.operators.series import daily_sales, series_window, cumulative_window
from stockflow.schemas import VARIANT_KEY


def smoothed_demand(history: DataFrame, daily_decay: float = 0.9) -> DataFrame:
    """Compute each variant's exponentially smoothed daily demand over the dates with opening stock.

    After ``gap`` days, the previous level has weight ``daily_decay ** gap`` and the current sales
    rate has the remaining weight. The recurrence is unrolled into a cumulative sum of rates, scaled
    up by elapsed time and scaled back down afterwards. The scale factor resets every epoch to prevent
    overflow, and anything older than the previous epoch is negligible at double precision.
    """
    epoch_days = int(math.log(1e-200) / math.log(daily_decay))

    def decay_factor(days: Column | int) -> Column:
        return F.pow(F.lit(daily_decay), F.lit(days))

    gap, elapsed = F.col("gap_days"), F.col("elapsed")
    weight = F.when(elapsed == gap, 1.0).otherwise(1 - decay_factor(gap))
    scale = decay_factor(elapsed % epoch_days)
    current_epoch_sum = F.sum("term").over(
        cumulative_window("sale_date", [*VARIANT_KEY, "epoch"])
    )
    previous_epoch_sum = F.coalesce(
        F.sum("term").over(series_window("epoch").rangeBetween(-1, -1)), F.lit(0)
    )
    level = (current_epoch_sum + previous_epoch_sum * decay_factor(epoch_days)) * scale
    return (
        daily_sales(history)
        .filter(F.col("previous_qty") > 0)
        .withColumns(
            {
                "daily_rate": F.col("qty_sold") / gap,
                "elapsed": F.sum(gap).over(cumulative_window("sale_date")),
            }
        )
        .withColumns(
            {
                "epoch": F.floor(elapsed / epoch_days),
                "term": weight * F.col("daily_rate") / scale,
            }
        )
        .select(*VARIANT_KEY, "sale_date", "daily_rate", level.alias("demand_level"))
    )


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        sorted_values[F.shiftright(size - 1, 1)].cast("double")
        + sorted_values[F.shiftright(size, 1)]
    ) / 2


def sales_anomalies(
    history: DataFrame, min_selling_days: int = 10, threshold: float = 5
) -> DataFrame:
    """Return the dates when a variant sold more than ``threshold`` median absolute deviations above its median."""
    units = F.col("days.units_sold")
    score = (F.col("units_sold") - F.col("median_units")) / F.greatest(
        "median_deviation", F.lit(1)
    )
    return (
        daily_sales(history)
        .filter(F.col("qty_sold") > 0)
        .groupBy(VARIANT_KEY)
        # The collected list has one entry per date, so its size is bounded by the date range.
        .agg(
            F.collect_list(
                F.struct("sale_date", F.col("qty_sold").alias("units_sold"))
            ).alias("days")
        )
        .filter(F.size("days") >= min_selling_days)
        .withColumn("median_units", _median(units))
        .withColumn(
            "median_deviation",
            _median(F.transform(units, lambda qty: F.abs(qty - F.col("median_units")))),
        )
        .select(*VARIANT_KEY, F.inline("days"), "median_units", "median_deviation")
        .withColumn("score", score)
        .filter(F.col("score") > threshold)
    )


def price_elasticity(history: DataFrame) -> DataFrame:
    """Estimate price elasticity per shop by regressing log sales on log price with variant fixed effects."""
    price = F.col("variant_price")
    log_price = F.log(price)
    log_sales = F.log1p(F.col("qty_sold") / F.col("gap_days"))
    return (
        daily_sales(history, ["variant_price"])
        .filter((F.col("previous_qty") > 0) & (price > 0))
        .groupBy(VARIANT_KEY)
        .agg(
            F.count("*").alias("observations"),
            F.regr_sxy(log_sales, log_price).alias("sxy"),
            F.regr_sxx(log_sales, log_price).alias("sxx"),
            (F.min(price) < F.max(price)).alias("was_repriced"),
        )
        .filter("was_repriced")
        .groupBy("shop_id")
        .agg(
            F.count("*").alias("variants"),
            F.sum("observations").alias("observations"),
            F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
        )
    )
