"""Estimate sales masked by restocks or returns between consecutive snapshots.

A stock decrease equals sales minus inbound units, so summing decreases undercounts sales,
especially for frequently restocked variants. Sales are modelled as a Poisson process whose
rate is estimated from intervals without a restock.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockflow.functions.aggregates import total
from stockflow.functions.times import minutes_between, month_start
from stockflow.operators.joins import splittable_join
from stockflow.operators.series import deduplicate_snapshots, with_snapshot_changes
from stockflow.schemas import CAPTURE_TIME_COL, VARIANT_KEY
from stockflow.session import materialize

# Prior weight, in days, for shrinking a monthly rate towards the variant's overall rate.
PRIOR_DAYS = 14


def hidden_sales_estimate(history: DataFrame, max_return_units: int = 2) -> DataFrame:
    """Return observed sales, estimated sales hidden by restocks and returns, and their total per variant.

    A stock increase of up to ``max_return_units`` is classified as a return, and a larger one as a restock.
    Duplicate observations and null quantities are dropped because either would produce false
    restocks, so ``observed_sales`` can be lower than the figure in the inventory report.
    """
    increase = F.col("units_added")
    demand = F.col("demand")
    is_restock = increase > max_return_units
    is_return = increase.between(1, max_return_units)
    in_stock_no_restock = ~is_restock & (F.col("previous_qty") > 0)
    intervals = _with_expected_demand(
        with_snapshot_changes(deduplicate_snapshots(history)), is_restock
    )
    no_sale_prob = F.exp(-demand)
    variant_totals = materialize(
        intervals.groupBy(VARIANT_KEY).agg(
            F.sum("units_sold").alias("observed_sales"),
            F.count_if(is_restock).alias("restocks"),
            F.count_if(is_return).alias("returns"),
            F.max("daily_rate").alias("daily_rate"),
            total(_expected_restock_sales(), where=is_restock).alias(
                "hidden_by_restocks"
            ),
            total(increase, where=in_stock_no_restock & is_return).alias(
                "returned_units"
            ),
            total(demand * no_sale_prob, where=in_stock_no_restock).alias(
                "quiet_demand"
            ),
            total(demand * (1 - no_sale_prob), where=in_stock_no_restock).alias(
                "busy_demand"
            ),
        )
    )

    # Returns are only observable in intervals with no sales, which are rare for fast sellers, so the
    # per-unit return rate is estimated per shop. The +1 smooths the rate for shops with little data.
    return_rate = F.least(
        F.sum("returned_units") / (F.sum("quiet_demand") + 1), F.lit(1)
    )
    shop_return_rates = variant_totals.groupBy("shop_id").agg(
        return_rate.alias("return_rate")
    )
    hidden_by_returns = F.col("return_rate") * F.col("busy_demand")
    return splittable_join(variant_totals, shop_return_rates, ["shop_id"]).select(
        *VARIANT_KEY,
        "observed_sales",
        "restocks",
        "returns",
        "daily_rate",
        "hidden_by_restocks",
        hidden_by_returns.alias("hidden_by_returns"),
        (
            F.col("observed_sales") + F.col("hidden_by_restocks") + hidden_by_returns
        ).alias("estimated_sales"),
    )


def _with_expected_demand(changes: DataFrame, is_restock: Column) -> DataFrame:
    """Add the expected units per interval: ``demand`` when in stock and ``backorders`` when out of stock."""
    days = minutes_between(F.col("previous_timestamp"), F.col(CAPTURE_TIME_COL)) / (
        24 * 60
    )
    sold = F.col("units_sold")
    had_stock = F.col("previous_qty") > 0
    # If n sales caused a stockout, the expected time of the last sale is n/(n+1) of the interval.
    days_in_stock = F.when(
        F.col("variant_qty") == 0, days * sold / (sold + 1)
    ).otherwise(days)
    overall = Window.partitionBy(VARIANT_KEY)
    monthly = Window.partitionBy(*VARIANT_KEY, "month")

    def non_restock_sum(value: Column, condition: Column, window: WindowSpec) -> Column:
        return F.sum(F.when(~is_restock & condition, value).otherwise(0)).over(window)

    def rate(units: Column, exposure: Column) -> Column:
        return F.coalesce(F.try_divide(units, exposure), F.lit(0.0))

    monthly_rate = rate(
        non_restock_sum(sold, had_stock, monthly) + PRIOR_DAYS * F.col("daily_rate"),
        non_restock_sum(days_in_stock, had_stock, monthly) + PRIOR_DAYS,
    )
    return changes.withColumns(
        {
            "month": month_start(F.col(CAPTURE_TIME_COL)),
            "daily_rate": rate(
                non_restock_sum(sold, had_stock, overall),
                non_restock_sum(days_in_stock, had_stock, overall),
            ),
            "backorders": rate(
                non_restock_sum(sold, ~had_stock, overall),
                non_restock_sum(days, ~had_stock, overall),
            )
            * days,
        }
    ).withColumn("demand", monthly_rate * days)


def _expected_restock_sales() -> Column:
    """Return the expected sales for an interval with a restock at an unknown time.

    On average, half the demand arrives after the restock and is fulfilled. The earlier half is fulfilled
    from opening stock until it runs out, after which sales continue at the variant's backorder rate.
    """
    demand = F.col("demand")
    stock = F.greatest("previous_qty", F.lit(0))
    share_in_stock = F.when(stock >= demand, F.signum(stock)).otherwise(
        1 - F.pow(1 - stock / demand, 2)
    )
    return (
        demand * (1 + share_in_stock) + F.col("backorders") * (1 - share_in_stock)
    ) / 2
