"""Pricing reports: price changes, their effect on sales, and cross-shop comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.aggregates import total
from stockflow.functions.text import normalize_title
from stockflow.functions.times import month_start
from stockflow.operators.joins import splittable_join
from stockflow.operators.ranking import SORT_BLOCK_COL, with_running_totals
from stockflow.operators.series import (
    preceding_window,
    daily_sales,
    drop_null_keys,
    series_window,
    get_latest_values,
    compute_movements,
    cumulative_window,
)
from stockflow.operators.snapshots import get_latest_snapshots
from stockflow.schemas import CAPTURE_TIME_COL, VARIANT_KEY
from stockflow.session import materialize


def detect_price_changes(history: DataFrame) -> DataFrame:
    """Return every variant price change, with the time the previous price took effect."""
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    return (
        drop_null_keys(history)
        .filter(F.isnotnull("variant_price"))
        .groupBy(*VARIANT_KEY, CAPTURE_TIME_COL)
        .agg(F.max_by("variant_price", "row_seq").alias("new_price"))
        .withColumn("old_price", F.lag(new_price).over(series_window()))
        .filter(~new_price.eqNullSafe(old_price))
        .withColumn("old_price_since", F.lag(CAPTURE_TIME_COL).over(series_window()))
        .filter(old_price.isNotNull())
        .select(
            *VARIANT_KEY,
            CAPTURE_TIME_COL,
            old_price,
            new_price,
            F.try_divide(new_price, old_price).alias("price_ratio"),
            "old_price_since",
        )
    )


def compute_revenue_at_sale_price(history: DataFrame) -> DataFrame:
    """Compute monthly revenue at both the price in effect at the time of sale and the latest price."""
    price = F.col("price_in_force")
    units = F.col("units_sold")
    latest_price = F.max_by("closing_price", "month_start").over(
        Window.partitionBy(VARIANT_KEY)
    )
    return (
        compute_movements(history, ["variant_price"])
        .withColumn(
            "price_in_force",
            F.last("variant_price", ignorenulls=True).over(cumulative_window()),
        )
        .groupBy(
            *VARIANT_KEY, month_start(F.col(CAPTURE_TIME_COL)).alias("month_start")
        )
        .agg(
            F.sum(units).alias("units_sold"),
            total(units, where=price.isNull()).alias("unpriced_units"),
            total(units * price).alias("revenue"),
            F.max_by(price, CAPTURE_TIME_COL).alias("closing_price"),
        )
        .withColumn("revenue_at_latest_price", units * latest_price)
        .filter(units > 0)
        .drop("closing_price")
    )


def markdown_lift(history: DataFrame, days: int = 14) -> DataFrame:
    """Compare a variant's units sold in the ``days`` up to and including each price cut with the ``days`` after it."""
    day_window = series_window("day_no")
    variant_window = Window.partitionBy(VARIANT_KEY)
    day, units = F.col("day_no"), F.sum("qty_sold")
    days_to_boundary = F.least(
        day - F.min(day).over(variant_window), F.max(day).over(variant_window) - day
    )
    daily_metrics = (
        daily_sales(history, ["variant_price"])
        .withColumn("day_no", F.unix_date("sale_date"))
        .select(
            *VARIANT_KEY,
            F.col("sale_date").alias("cut_date"),
            F.last("variant_price", ignorenulls=True)
            .over(preceding_window("day_no"))
            .alias("old_price"),
            F.col("variant_price").alias("new_price"),
            units.over(day_window.rangeBetween(1 - days, 0)).alias("units_before"),
            F.coalesce(units.over(day_window.rangeBetween(1, days)), F.lit(0)).alias(
                "units_after"
            ),
            (days_to_boundary >= days).alias("is_complete"),
        )
    )
    lift = F.try_divide("units_after", "units_before").alias("lift")
    return daily_metrics.filter(F.col("new_price") < F.col("old_price")).select(
        *daily_metrics.columns[:-1], lift, "is_complete"
    )


def cross_shop_prices(history: DataFrame) -> DataFrame:
    """Rank the current prices of products that multiple shops offer with the same title and currency.

    A title may be offered by every shop, causing skew. Offers are therefore counted per price, and
    ranks and exact medians are derived from running totals over narrow price buckets.
    """
    group_key = ["title_key", "variant_currency"]
    offers = materialize(
        get_latest_snapshots(history)
        .filter((F.col("variant_price") > 0) & F.isnotnull("variant_currency"))
        .groupBy(
            normalize_title(F.col("product_title_he")).alias("title_key"),
            "variant_currency",
            "shop_id",
        )
        .agg(F.min("variant_price").alias("price"))
    ).filter(F.col("title_key") != "")
    price_counts = (
        offers.groupBy(*group_key, "price")
        .count()
        .withColumn(SORT_BLOCK_COL, F.floor(F.log2("price") * 16))
    )
    ranked = with_running_totals(
        price_counts, group_key, ["price"], shops=F.col("count")
    ).filter(F.col("shops_total") > 1)
    ranked = ranked.withColumn("price_rank", F.col("shops") - F.col("count") + 1)

    def get_price_at_rank(rank: Column) -> Column:
        return F.max(
            F.when(rank.between(F.col("price_rank"), F.col("shops")), F.col("price"))
        )

    median_rank = (F.col("shops_total") + 1) / 2
    median = (
        (
            get_price_at_rank(F.floor(median_rank))
            + get_price_at_rank(F.ceil(median_rank))
        )
        / 2
    ).alias("median_price")
    offers_with_median = splittable_join(
        offers.join(ranked, [*group_key, "price"]),
        ranked.groupBy(group_key).agg(median),
        group_key,
    )
    shop_count = F.col("shops_total").alias("shop_count")
    return offers_with_median.select(
        *group_key, "shop_id", "price", shop_count, "median_price", "price_rank"
    )


def chained_price_index(history: DataFrame, shops: DataFrame) -> DataFrame:
    """Compute a monthly chained price index (base 100) per segment from like-for-like price changes.

    A variant's quote is its last positive price of the month. Only quotes with a previous-month quote
    in the same currency affect the index, so adding or removing products does not change it.
    """
    month = F.col("month_start")
    month_window = series_window("month_start")
    quote_cols = ["variant_price", "variant_currency"]
    valid_prices = drop_null_keys(history).filter(
        (F.col("variant_price") > 0) & F.isnotnull("variant_currency")
    )
    prices_with_month = valid_prices.withColumn(
        "month_start", month_start(F.col(CAPTURE_TIME_COL))
    )
    quotes = get_latest_values(
        prices_with_month, quote_cols, [*VARIANT_KEY, "month_start"]
    )
    old_price, old_currency = (F.lag(name).over(month_window) for name in quote_cols)
    is_matched = (F.add_months(F.lag(month).over(month_window), 1) == month) & (
        old_currency == F.col("variant_currency")
    )
    by_shop = (
        quotes.withColumn(
            "change", F.when(is_matched, F.log("variant_price") - F.log(old_price))
        )
        .groupBy("shop_id", "month_start")
        .agg(
            F.count("*").alias("quoted"),
            F.count("change").alias("matched"),
            F.sum("change").alias("change"),
        )
    )
    by_segment = (
        by_shop.join(shops, "shop_id", "left")
        .groupBy(
            F.coalesce("segment", F.lit("(none)")).alias("segment"),
            month.alias("quoted_month"),
        )
        .agg(*[F.sum(name).alias(name) for name in ("quoted", "matched", "change")])
    )
    next_quoted_month = F.lead("quoted_month").over(
        series_window("quoted_month", ["segment"])
    )
    is_quoted = month == F.col("quoted_month")
    ratio = F.when(
        is_quoted & (F.col("matched") > 0), F.exp(F.col("change") / F.col("matched"))
    ).otherwise(1.0)
    return (
        by_segment.withColumn(
            "held_until",
            F.coalesce(F.add_months(next_quoted_month, -1), "quoted_month"),
        )
        .withColumn(
            "month_start",
            F.explode(
                F.sequence("quoted_month", "held_until", F.expr("INTERVAL 1 MONTH"))
            ),
        )
        .select(
            "segment",
            "month_start",
            F.when(is_quoted, F.col("quoted")).otherwise(0).alias("quoted_variants"),
            F.when(is_quoted, F.col("matched")).otherwise(0).alias("matched_variants"),
            ratio.alias("monthly_ratio"),
            (
                100
                * F.product(ratio).over(cumulative_window("month_start", ["segment"]))
            ).alias("price_index"),
        )
    )
