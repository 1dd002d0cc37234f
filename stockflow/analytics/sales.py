"""Sales aggregations by product, shop, tag and option."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.analytics.reports import with_latest
from stockflow.functions.aggregates import total
from stockflow.functions.stock import to_cents
from stockflow.functions.text import OPTION_SEPARATOR
from stockflow.operators.ranking import with_running_totals, with_sort_blocks
from stockflow.operators.series import compute_movement_totals
from stockflow.schemas import PRODUCT_KEY
from stockflow.session import materialize


def _compute_priced_totals(history: DataFrame) -> DataFrame:
    """Compute movement totals with the latest price in ``cents``, or 0 if the variant was never priced."""
    totals = compute_movement_totals(history, carry=["variant_price"])
    return totals.withColumn(
        "cents", F.coalesce(to_cents(F.col("variant_price")), F.lit(0))
    )


def _monetary_aggregates() -> list[Column]:
    """Build the monetary aggregates, summing integer cents so results do not depend on summation order."""
    stock_qty = F.col("variant_qty")
    price_cents = F.col("cents")
    return [
        (total(F.col("total_sales") * price_cents) / 100).alias("revenue"),
        (total(stock_qty * price_cents, where=stock_qty > 0) / 100).alias(
            "inventory_value"
        ),
        (total(stock_qty * price_cents, where=stock_qty < 0) / 100).alias(
            "refund_liability"
        ),
    ]


def summarize_product_sales(history: DataFrame) -> DataFrame:
    """Roll up the inventory report to product level, including each product's best-selling variant."""
    sales = F.col("total_sales")
    best_variant = F.min(F.when(sales > 0, F.struct(-sales, "variant_title")))
    return (
        _compute_priced_totals(history)
        .groupBy(PRODUCT_KEY)
        .agg(
            F.count("*").alias("variants"),
            F.count_if(F.col("variant_qty") <= 0).alias("sold_out_variants"),
            F.sum(sales).alias("total_sales"),
            F.sum("total_added").alias("total_added"),
            *_monetary_aggregates(),
            best_variant["variant_title"].alias("best_variant"),
        )
    )


def compute_shop_dashboard_totals(shops: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each tracked shop's dashboard metrics and its share of units sold in its market segment."""
    shop_metrics = (
        _compute_priced_totals(history)
        .groupBy("shop_id")
        .agg(
            F.count_distinct("product_id").alias("products"),
            F.count("*").alias("variants"),
            F.count_if(F.col("variant_qty") < 0).alias("oversold_variants"),
            F.sum("total_sales").alias("total_sales"),
            *_monetary_aggregates(),
        )
    )
    tracked_shops = materialize(
        shops.join(shop_metrics, "shop_id", "left").fillna(0, shop_metrics.columns)
    )
    segment_totals = tracked_shops.groupBy(F.col("segment").alias("trade")).agg(
        F.sum("total_sales").alias("trade_sales")
    )
    segment_share = F.try_divide("total_sales", "trade_sales").alias("segment_share")
    return tracked_shops.join(
        segment_totals, F.col("segment").eqNullSafe(F.col("trade"))
    ).select(*tracked_shops.columns, segment_share)


def abc_classes(
    history: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class by the cumulative revenue share of higher-ranked products in its shop."""
    revenue_cents = F.col("revenue_cents")
    order_by = [revenue_cents.desc(), "product_id"]
    revenue_agg = F.sum(F.col("total_sales") * F.col("cents")).alias("revenue_cents")
    products = with_sort_blocks(
        _compute_priced_totals(history).groupBy(PRODUCT_KEY).agg(revenue_agg),
        ["shop_id", *order_by],
    )
    ranked = with_running_totals(
        products,
        ["shop_id"],
        order_by,
        revenue_rank=F.lit(1),
        cumulative_cents=revenue_cents,
    )

    def is_within_threshold(percent: int) -> Column:
        preceding_cents = (F.col("cumulative_cents") - revenue_cents).cast(
            "decimal(20,0)"
        )
        return (revenue_cents > 0) & (
            preceding_cents * 100
            < F.col("cumulative_cents_total").cast("decimal(20,0)") * percent
        )

    abc_class = (
        F.when(is_within_threshold(a_percent), "A")
        .when(is_within_threshold(b_percent), "B")
        .otherwise("C")
    )
    return ranked.select(
        *PRODUCT_KEY,
        revenue_cents,
        "revenue_rank",
        "cumulative_cents",
        abc_class.alias("abc_class"),
    )


def aggregate_sales_by_tag(history: DataFrame) -> DataFrame:
    """Aggregate units sold by shop and tag.

    A product counts in full under each of its latest tags, or under ``''`` if it has none.
    """
    product_sales = (
        compute_movement_totals(history)
        .groupBy(PRODUCT_KEY)
        .agg(F.sum("total_sales").alias("units_sold"))
    )
    tags = F.array_distinct(F.filter("tags_list", lambda tag: tag != ""))
    return (
        with_latest(product_sales, history, ["tags_list"], PRODUCT_KEY)
        .withColumn("tag", F.explode_outer(tags))
        .groupBy("shop_id", F.coalesce("tag", F.lit("")).alias("tag"))
        .agg(
            F.count("*").alias("products"),
            F.count_if(F.col("units_sold") > 0).alias("selling_products"),
            F.sum("units_sold").alias("units_sold"),
        )
    )


def aggregate_sales_by_option(history: DataFrame) -> DataFrame:
    """Aggregate units sold by shop and option (such as colour or size) parsed from variant titles."""
    options = F.posexplode(F.split("variant_title", OPTION_SEPARATOR)).alias(
        "index", "option"
    )
    return (
        compute_movement_totals(history)
        .select("*", options)
        .withColumns(
            {"option_no": F.col("index") + 1, "option_value": F.trim(F.lower("option"))}
        )
        .filter(F.col("option_value") != "")
        .groupBy("shop_id", "option_no", "option_value")
        .agg(
            F.count("*").alias("variants"),
            F.sum("total_sales").alias("units_sold"),
            F.count_if(F.col("variant_qty") <= 0).alias("sold_out_variants"),
        )
    )
