"""Test that physical plans are suitable for large, skewed datasets."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.analytics import queries as analytics
from stockflow.extraction.products import product_blocks
from stockflow.operators.series import collapse_snapshots
from stockflow.operators.snapshots import filter_by_months, get_latest_snapshots
from stockflow.plans.history import bucket_stock_series
from stockflow.sources.tables import read_table
from tests.support import parse_ts


def get_formatted_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffled_columns(df: DataFrame) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_formatted_plan(df))


@pytest.fixture
def history(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "stock_history")


@pytest.mark.parametrize(
    "query",
    [
        analytics.dense_daily_stock,
        analytics.stockout_episodes,
        analytics.restock_cycles,
        analytics.stock_age,
        analytics.markdown_lift,
        analytics.revenue_at_sale_price,
        analytics.report_reconciliation,
    ],
)
def test_series_queries_aggregate_once_and_then_shuffle_once(spark, data_dir, query):
    assert len(get_shuffled_columns(query(spark, data_dir))) == 2


def test_skewed_variant_is_partially_aggregated_before_shuffle(spark):
    row_id = F.col("id")
    skewed_df = spark.range(60_000).select(
        F.lit(1).alias("shop_id"),
        F.when(row_id % 3 == 0, 0).otherwise(row_id).alias("product_id"),
        F.lit("Black").alias("variant_title"),
        F.expr("TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(int(id % 100))").alias(
            "snapshot_timestamp"
        ),
        F.lit(1).alias("variant_qty"),
    )
    partial_sum_pos, shuffle_pos = (
        get_formatted_plan(collapse_snapshots(skewed_df)).index(marker)
        for marker in ("partial_sum", ") Exchange")
    )
    assert partial_sum_pos < shuffle_pos
    assert collapse_snapshots(skewed_df).filter("product_id = 0").count() == 100


def test_top_sellers_applies_partial_limit_before_shuffle(spark, data_dir):
    assert "row_number(), 10, Partial" in get_formatted_plan(
        analytics.top_sellers(spark, data_dir)
    )


def test_html_is_parsed_before_shuffle(spark, data_dir):
    [columns] = get_shuffled_columns(
        product_blocks(read_table(spark, data_dir, "shop_pages"))
    )
    assert "html" not in columns


def test_get_latest_snapshots_does_not_shuffle_history(history):
    assert get_shuffled_columns(get_latest_snapshots(history)) == []


def test_month_filters_are_pushed_down_to_scan(history):
    assert "GreaterThanOrEqual(snapshot_timestamp,2025-02-01" in get_formatted_plan(
        filter_by_months(history, [parse_ts("2025-02-01").date()])
    )
