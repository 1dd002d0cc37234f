"""Feature engineering and train/test splits for the forecasting models.

History is bucketed into 14-day periods aligned to end on the cutoff date. Each variant has one
example per period, with features as of the period end and labels from subsequent periods. Examples
at the cutoff form the test set; those whose labels were known by the cutoff form the training set.
"""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.aggregates import total
from stockflow.functions.stock import units_sold
from stockflow.functions.times import local_date
from stockflow.operators.joins import splittable_join
from stockflow.operators.series import (
    preceding_window,
    daily_sales,
    drop_null_keys,
    series_window,
)
from stockflow.schemas import CAPTURE_TIME_COL, VARIANT_KEY
from stockflow.session import materialize

PERIOD_DAYS = 14

_ACTIVITY_COLUMNS = "units days units_in_stock days_in_stock damped_units closes closes_out closes_unread sellouts".split()

# Lookback length of each feature group, in periods. None means the full history.
_LOOKBACK_PERIODS = {"28d": 2, "84d": 6, "ever": None}
_LOOKBACK_FEATURES = [
    "rate",
    "in_stock_rate",
    "steady_rate",
    "cover",
    "out_share",
    "sellout_rate",
]

FEATURES = [
    "log_stock",
    "is_out",
    "log_days_unseen",
    "log_days_tracked",
    "newness",
    "log_recent_closes",
    "unread_share",
    *[
        f"{name}_{lookback}"
        for lookback in _LOOKBACK_PERIODS
        for name in _LOOKBACK_FEATURES
    ],
]


@dataclass(frozen=True)
class Examples:
    """Train/test sets with ``FEATURES``, ``stock``, ``past_units`` and the labels ``future_units`` and ``sold_out``."""

    training: DataFrame
    test: DataFrame


def build_feature_assembler() -> VectorAssembler:
    """Build the feature assembler used as the first stage of each model pipeline."""
    return VectorAssembler(inputCols=FEATURES, outputCol="features")


def split_examples(history: DataFrame, horizon_days: int) -> Examples:
    """Build train/test sets for a forecast horizon, holding out the last ``horizon_days`` of history."""
    examples = materialize(
        build_examples(history, horizon_days, held_out_days=horizon_days).filter(
            "is_seen_again"
        )
    )
    return Examples(
        training=examples.filter(F.col("period") * PERIOD_DAYS <= -horizon_days),
        test=examples.filter(F.col("period") == 0),
    )


def build_inference_examples(history: DataFrame, horizon_days: int) -> DataFrame:
    """Build features as of the end of history for variants observed within 14 days of their shop's latest capture.

    Recency is measured per shop, so an outage increases a variant's days unseen without dropping it.
    """
    examples = build_examples(
        history, horizon_days, held_out_days=0, fill_to_cutoff=True
    )
    current = materialize(examples.filter(F.col("period") == 0))
    shops = current.groupBy("shop_id").agg(F.max("last_date").alias("last_capture"))
    return splittable_join(current, shops, ["shop_id"]).filter(
        F.datediff("last_capture", "last_date") < PERIOD_DAYS
    )


def build_examples(
    history: DataFrame,
    horizon_days: int,
    held_out_days: int,
    fill_to_cutoff: bool = False,
) -> DataFrame:
    """Build one example per variant and period, up to the cutoff (``period`` 0).

    A variant's examples stop at its last observed period unless ``fill_to_cutoff`` is set.
    """
    horizon_periods, remainder = divmod(horizon_days, PERIOD_DAYS)
    if remainder or horizon_periods < 1:
        raise ValueError(
            f"The horizon must be a positive multiple of {PERIOD_DAYS} days."
        )
    last_date = (
        drop_null_keys(history).select(local_date(F.max(CAPTURE_TIME_COL))).first()[0]
    )
    cutoff = F.date_sub(F.lit(last_date).cast("date"), held_out_days)
    label_window = series_window("period").rowsBetween(1, horizon_periods)
    window_totals = _aggregate_by_period(history, cutoff, fill_to_cutoff).select(
        *VARIANT_KEY,
        "period",
        "stock",
        "last_date",
        _rolling_sum("units", horizon_periods).alias("past_units"),
        F.sum("units").over(label_window).alias("future_units"),
        (F.sum("closes_out").over(label_window) > 0).alias("sold_out"),
        (F.sum("closes").over(label_window) > 0).alias("is_seen_again"),
        *[
            F.struct(
                [
                    _rolling_sum(name, periods).cast("double").alias(name)
                    for name in _ACTIVITY_COLUMNS
                ]
            ).alias(lookback)
            for lookback, periods in _LOOKBACK_PERIODS.items()
        ],
    )
    days_unseen = F.datediff(cutoff, "last_date") + F.col("period") * PERIOD_DAYS
    return (
        window_totals.filter(F.col("period") <= 0)
        .select(
            "*",
            F.log1p(F.greatest("stock", F.lit(0))).alias("log_stock"),
            (F.col("stock") <= 0).cast("double").alias("is_out"),
            F.log1p(days_unseen).alias("log_days_unseen"),
            F.log1p("ever.days").alias("log_days_tracked"),
            (1 / F.col("ever.closes")).alias("newness"),
            F.log1p("28d.closes").alias("log_recent_closes"),
            (F.col("ever.closes_unread") / (F.col("ever.closes") + 10)).alias(
                "unread_share"
            ),
            *[
                feature
                for lookback in _LOOKBACK_PERIODS
                for feature in _lookback_features(lookback)
            ],
        )
        .drop(*_LOOKBACK_PERIODS)
    )


def _aggregate_by_period(
    history: DataFrame, cutoff: Column, fill_to_cutoff: bool
) -> DataFrame:
    """Aggregate activity by variant and period, filling missing periods with zero activity.

    Null or duplicate quantities look like large sales, so in-stock demand uses deduplicated,
    non-null readings. Dates without a reading are counted as a separate signal.
    """
    previous_reading = F.last("reading", ignorenulls=True).over(
        preceding_window("sale_date")
    )
    daily = daily_sales(
        history.withColumn("reading", F.col("variant_qty")), ["reading"]
    )
    daily = daily.withColumn("previous_reading", previous_reading)
    sold = units_sold(F.col("reading") - F.col("previous_reading"))
    gap_days = F.col("gap_days")
    had_stock = F.col("previous_reading") > 0
    is_out_of_stock = F.col("variant_qty") <= 0
    activity_aggs = {
        "units": F.sum("qty_sold"),
        "days": total(gap_days),
        "units_in_stock": total(sold, where=had_stock),
        "days_in_stock": total(gap_days, where=had_stock),
        # Log-transform so that bulk orders and write-offs do not dominate the sum.
        "damped_units": total(F.log1p(sold / gap_days) * gap_days, where=had_stock),
        "closes": F.count("*"),
        "closes_out": F.count_if(is_out_of_stock),
        "closes_unread": F.count_if(F.isnull("reading")),
        "sellouts": F.count_if(had_stock & is_out_of_stock),
    }
    is_observed = F.col("period") == F.col("observed")
    last_period = F.lit(0) if fill_to_cutoff else F.col("observed")
    next_observed = F.coalesce(
        F.lead("observed").over(series_window("observed")), last_period + 1
    )
    return (
        daily.groupBy(
            *VARIANT_KEY,
            F.ceil(F.datediff("sale_date", cutoff) / PERIOD_DAYS).alias("observed"),
        )
        .agg(
            F.max_by("variant_qty", "sale_date").alias("stock"),
            F.max("sale_date").alias("last_date"),
            *[expr.alias(name) for name, expr in activity_aggs.items()],
        )
        .withColumn("next_observed", next_observed)
        .withColumn(
            "period", F.explode(F.sequence("observed", F.col("next_observed") - 1))
        )
        .withColumns(
            {
                name: F.when(is_observed, F.col(name)).otherwise(0)
                for name in activity_aggs
            }
        )
    )


def _rolling_sum(column: str, periods: int | None) -> Column:
    frame_start = Window.unboundedPreceding if periods is None else 1 - periods
    return F.sum(column).over(series_window("period").rowsBetween(frame_start, 0))


def _lookback_features(lookback: str) -> list[Column]:
    totals = F.col(lookback)

    def monthly_rate(amount_field: str, days_field: str) -> Column:
        return 28 * totals[amount_field] / (totals[days_field] + 1)

    in_stock_rate = monthly_rate("units_in_stock", "days_in_stock")
    features = {
        "rate": F.log1p(monthly_rate("units", "days")),
        "in_stock_rate": F.log1p(in_stock_rate),
        "steady_rate": F.log1p(monthly_rate("damped_units", "days_in_stock")),
        "cover": in_stock_rate / (in_stock_rate + 2 * F.greatest("stock", F.lit(1))),
        "out_share": totals["closes_out"] / (totals["closes"] + 1),
        "sellout_rate": F.log1p(monthly_rate("sellouts", "days")),
    }
    return [features[name].alias(f"{name}_{lookback}") for name in _LOOKBACK_FEATURES]
