"""Sales trends, inferred from decreases in daily closing stock."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.aggregates import total
from stockflow.functions.times import WEEKDAYS, month_number, month_start
from stockflow.operators.series import (
    preceding_window,
    with_daily_changes,
    get_daily_close,
    daily_sales,
    drop_null_keys,
    series_window,
    cumulative_window,
)
from stockflow.schemas import PRODUCT_KEY

GRAINS = ["day", "week", "month", "year"]


def aggregate_monthly_product_sales(history: DataFrame) -> DataFrame:
    """Aggregate units sold by product and observed calendar month."""
    month = month_start(F.col("sale_date")).alias("month_start")
    return (
        daily_sales(history)
        .groupBy(*PRODUCT_KEY, month)
        .agg(F.sum("qty_sold").alias("units_sold"))
    )


def aggregate_daily_shop_sales(stock_series: DataFrame) -> DataFrame:
    """Aggregate a stock series into variant count, closing stock and units sold per shop and observed date."""
    return (
        with_daily_changes(get_daily_close(stock_series))
        .groupBy("shop_id", "sale_date")
        .agg(
            F.count("*").alias("variants"),
            F.sum("variant_qty").alias("closing_stock"),
            F.sum("qty_sold").alias("units_sold"),
        )
    )


def roll_up_sales_by_period(history: DataFrame) -> DataFrame:
    """Roll up each shop's units sold and active variants by day, week, month and year.

    Counting each variant only on its first date in a period makes the distinct counts additive,
    so all four grains roll up from one small daily aggregate per shop.
    """
    sale_date = F.col("sale_date")
    has_sales = F.col("qty_sold") > 0
    period_starts = {
        grain: sale_date if grain == "day" else F.trunc(sale_date, grain)
        for grain in GRAINS
    }

    def is_first_in_period(grain: str, previous_date_col: str) -> Column:
        return F.isnull(previous_date_col) | (
            F.col(previous_date_col) < period_starts[grain]
        )

    daily_shop_sales = (
        daily_sales(history)
        .withColumn(
            "previous_sale",
            F.max(F.when(has_sales, sale_date)).over(preceding_window("sale_date")),
        )
        .groupBy("shop_id", "sale_date")
        .agg(
            F.sum("qty_sold").alias("units_sold"),
            *[
                F.struct(
                    F.lit(grain).alias("grain"),
                    period_starts[grain].alias("period_start"),
                    F.count_if(is_first_in_period(grain, "previous_date")).alias(
                        "observed"
                    ),
                    F.count_if(
                        has_sales & is_first_in_period(grain, "previous_sale")
                    ).alias("selling"),
                ).alias(grain)
                for grain in GRAINS
            ],
        )
    )
    return (
        daily_shop_sales.select("shop_id", "units_sold", F.inline(F.array(GRAINS)))
        .groupBy("shop_id", "grain", "period_start")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            F.sum("observed").alias("observed_variants"),
            F.sum("selling").alias("selling_variants"),
            F.count("*").alias("observed_days"),
        )
    )


def rank_top_sellers(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the best-selling products per shop and month, with their share of the shop's units sold.

    Spark applies the rank limit before the shuffle, so even a large shop shuffles at most ``top_n``
    rows per month from each task.
    """
    shop_month_key = ["shop_id", "month_start"]
    monthly_sales = aggregate_monthly_product_sales(history).filter(
        F.isnotnull("month_start") & (F.col("units_sold") > 0)
    )
    shop_totals = monthly_sales.groupBy(shop_month_key).agg(
        F.sum("units_sold").alias("shop_units")
    )
    rank_window = series_window([F.desc("units_sold"), "product_id"], shop_month_key)
    shop_share = (F.col("units_sold") / F.col("shop_units")).alias("shop_share")
    return (
        monthly_sales.withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= top_n)
        .join(shop_totals, shop_month_key)
        .select(*shop_month_key, "sales_rank", "product_id", "units_sold", shop_share)
    )


def compute_rolling_product_sales(history: DataFrame) -> DataFrame:
    """Compute units sold per product and observed date, with rolling 7-day, 28-day and cumulative totals."""
    daily_product_sales = (
        daily_sales(history)
        .groupBy(*PRODUCT_KEY, "sale_date")
        .agg(F.sum("qty_sold").alias("units_sold"))
    )
    units_sum = F.sum("units_sold")
    return daily_product_sales.withColumn("day_no", F.unix_date("sale_date")).select(
        *daily_product_sales.columns,
        units_sum.over(series_window("day_no", PRODUCT_KEY).rangeBetween(-6, 0)).alias(
            "units_7d"
        ),
        units_sum.over(series_window("day_no", PRODUCT_KEY).rangeBetween(-27, 0)).alias(
            "units_28d"
        ),
        units_sum.over(cumulative_window("day_no", PRODUCT_KEY)).alias("units_to_date"),
    )


def compute_monthly_sales_growth(history: DataFrame) -> DataFrame:
    """Compare each product's monthly units sold month over month and year over year."""
    monthly_sales = aggregate_monthly_product_sales(history).withColumn(
        "month_no", month_number(F.col("month_start"))
    )

    def lag_units(months: int) -> Column:
        return F.sum("units_sold").over(
            series_window("month_no", PRODUCT_KEY).rangeBetween(-months, -months)
        )

    sales_with_lags = monthly_sales.withColumns(
        {"previous_month_units": lag_units(1), "previous_year_units": lag_units(12)}
    )
    return sales_with_lags.drop("month_no").withColumns(
        {
            "month_ratio": F.try_divide("units_sold", "previous_month_units"),
            "year_ratio": F.try_divide("units_sold", "previous_year_units"),
        }
    )


def compute_launch_cohort_sales(history: DataFrame) -> DataFrame:
    """Aggregate units sold by publication month cohort and product age in months."""
    cohort_month = F.trunc(F.min("published_date"), "month").alias("cohort_month")
    cohorts = drop_null_keys(history).groupBy(PRODUCT_KEY).agg(cohort_month)
    return (
        aggregate_monthly_product_sales(history)
        .join(cohorts, PRODUCT_KEY)
        .withColumn(
            "age_months",
            month_number(F.col("month_start")) - month_number(F.col("cohort_month")),
        )
        .filter(F.col("age_months") >= 0)
        .groupBy("cohort_month", "age_months")
        .agg(F.count("*").alias("products"), F.sum("units_sold").alias("units_sold"))
        .withColumn("units_per_product", F.col("units_sold") / F.col("products"))
    )


def gap_adjusted_weekday_sales(history: DataFrame) -> DataFrame:
    """Compute weekday sales per product, prorating each stock decrease over the dates in its capture gap.

    Weekday occurrences in a gap are calculated arithmetically, so gaps are never exploded into daily rows.
    """
    gap_days = F.col("gap_days")
    qty_sold = F.col("qty_sold")

    def build_weekday_metrics(weekday_index: int, weekday_name: str) -> Column:
        days_since_weekday = F.pmod(F.weekday("sale_date") - weekday_index, F.lit(7))
        occurrences = F.floor((gap_days - days_since_weekday + 6) / 7)
        return F.struct(
            F.lit(weekday_name).alias("weekday_name"),
            total(qty_sold, where=days_since_weekday == 0).alias("booked_units"),
            total(qty_sold / gap_days * occurrences).alias("spread_units"),
            total(occurrences).alias("covered_days"),
        )

    weekday_metrics = F.array(
        [build_weekday_metrics(index, name) for index, name in enumerate(WEEKDAYS)]
    )
    return (
        daily_sales(history)
        .groupBy(PRODUCT_KEY)
        .agg(weekday_metrics.alias("week"))
        .select(*PRODUCT_KEY, F.inline("week"))
    )
