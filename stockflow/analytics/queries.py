"""Query entry points that run each report against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.analytics import (
    catalog,
    failures,
    goods,
    matching,
    pricing,
    profiles,
    quality,
    sales,
    stock,
    trends,
)
from stockflow.operators import series
from stockflow.sources.tables import read_table


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_history")


def collapse_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the history to one row per variant and snapshot."""
    return series.collapse_snapshots(
        _history(spark, data_dir), series.ATTRIBUTE_COLUMNS
    )


def movement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's total units sold and added between its first and latest snapshots."""
    return series.compute_movement_totals(_history(spark, data_dir))


def latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's latest stock level with its first-seen and last-seen timestamps."""
    return series.get_latest_stock(series.collapse_snapshots(_history(spark, data_dir)))


def product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize units, revenue, inventory value and best-selling variant per product."""
    return sales.summarize_product_sales(_history(spark, data_dir))


def shop_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics for each tracked shop."""
    return sales.compute_shop_dashboard_totals(
        read_table(spark, data_dir, "shops"), _history(spark, data_dir)
    )


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to each shop's products by revenue contribution."""
    return sales.abc_classes(_history(spark, data_dir))


def sales_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold by shop and product tag."""
    return sales.aggregate_sales_by_tag(_history(spark, data_dir))


def sales_by_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold by shop and variant option, such as colour or size."""
    return sales.aggregate_sales_by_option(_history(spark, data_dir))


def sales_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each shop's units sold by day, week, month and year."""
    return trends.roll_up_sales_by_period(_history(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per shop and month."""
    return trends.rank_top_sellers(_history(spark, data_dir))


def rolling_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day, rolling 28-day and cumulative sales per product."""
    return trends.compute_rolling_product_sales(_history(spark, data_dir))


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's monthly units sold month over month and year over year."""
    return trends.compute_monthly_sales_growth(_history(spark, data_dir))


def launch_cohort_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by publication month cohort and product age."""
    return trends.compute_launch_cohort_sales(_history(spark, data_dir))


def gap_adjusted_weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekday sales per product, prorated across capture gaps."""
    return trends.gap_adjusted_weekday_sales(_history(spark, data_dir))


def dense_daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled daily stock series for each variant."""
    return stock.forward_fill_daily_stock(_history(spark, data_dir))


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a variant was sold out or oversold."""
    return stock.find_stockout_episodes(_history(spark, data_dir))


def restock_wait_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per shop, the probability that a stockout lasts beyond a given number of days."""
    return stock.restock_wait_curve(_history(spark, data_dir))


def lost_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the demand for each variant while it was out of stock."""
    return stock.estimate_lost_sales(_history(spark, data_dir))


def restock_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restock with the units sold before the next one."""
    return stock.restock_cycles(_history(spark, data_dir))


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many days each listed variant's stock will last."""
    return stock.days_of_cover(_history(spark, data_dir))


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed, in-stock variants with no sales for at least 60 days."""
    return stock.dead_stock(_history(spark, data_dir))


def monthly_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's monthly stock balance and sell-through rate."""
    return stock.compute_monthly_sell_through(_history(spark, data_dir))


def month_end_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's month-end inventory value and refund liability."""
    return stock.month_end_valuation(_history(spark, data_dir))


def stock_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of on-hand stock per lot, assuming FIFO."""
    return stock.stock_age(_history(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price changes for each variant."""
    return pricing.detect_price_changes(_history(spark, data_dir))


def revenue_at_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue using the prices in effect at the time of sale."""
    return pricing.compute_revenue_at_sale_price(_history(spark, data_dir))


def markdown_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales in the two weeks before and after each markdown."""
    return pricing.markdown_lift(_history(spark, data_dir))


def cross_shop_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the current prices of products that multiple shops list under the same title."""
    return pricing.cross_shop_prices(_history(spark, data_dir))


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly chained price index per market segment from like-for-like price changes."""
    return pricing.chained_price_index(
        _history(spark, data_dir), read_table(spark, data_dir, "shops")
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect variants that were listed, delisted or relisted."""
    return catalog.detect_catalog_changes(_history(spark, data_dir))


def renamed_variant_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each variant title to the first and last titles in its rename chain."""
    return catalog.trace_variant_renames(_history(spark, data_dir))


def shared_stock_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of listings that share the same physical inventory."""
    return catalog.find_shared_stock_groups(_history(spark, data_dir))


def similar_product_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products with near-duplicate titles."""
    return matching.find_similar_title_pairs(_history(spark, data_dir))


def similar_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products connected by near-duplicate titles, returning one row per product."""
    return matching.group_similar_titles(_history(spark, data_dir))


def match_products_across_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match products across shops into a canonical catalog with market-wide sales totals."""
    return goods.match_products_across_shops(
        _history(spark, data_dir), read_table(spark, data_dir, "option_glossary")
    )


def history_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on each snapshot."""
    return quality.check_history_quality(_history(spark, data_dir))


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crawler outages for each shop."""
    return quality.find_capture_gaps(_history(spark, data_dir))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the inventory report's higher unit counts with the calendar report."""
    return quality.reconcile_reports(_history(spark, data_dir))


def deduplicated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute sales excluding duplicate observations and missing quantities."""
    return quality.compute_deduplicated_sales(_history(spark, data_dir))


def suspect_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock movements that may be capture errors."""
    return quality.find_suspect_movements(_history(spark, data_dir))


def restated_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the published daily sales affected by incoming snapshots."""
    return quality.restated_daily_sales(
        _history(spark, data_dir), read_table(spark, data_dir, "incoming_snapshots")
    )


def link_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive captures in which a product link failed."""
    return failures.find_link_failure_streaks(
        read_table(spark, data_dir, "link_failures"), _history(spark, data_dir)
    )


def explain_missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain gaps in each product's history using the failure logs."""
    return failures.explain_missing_products(
        read_table(spark, data_dir, "link_failures"), _history(spark, data_dir)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price and stock level quantiles per currency and month."""
    return profiles.estimate_price_quantiles(_history(spark, data_dir))


def approx_dominant_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products that account for a large share of the history."""
    return profiles.find_dominant_products(_history(spark, data_dir))
