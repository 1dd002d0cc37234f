"""Low-cost profiling of the full history using sketches and map-side aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.times import month_start
from stockflow.operators.series import drop_null_keys
from stockflow.schemas import CAPTURE_TIME_COL, PRODUCT_KEY, VARIANT_KEY

# 2^14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
SKETCH_BITS = 14

PERCENTILES = [10, 25, 50, 75, 90, 99]

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_activity_sketches(history: DataFrame) -> DataFrame:
    """Compute row counts and mergeable HyperLogLog sketches of products and variants per shop and month."""
    return (
        drop_null_keys(history)
        .select(
            "shop_id",
            month_start(F.col(CAPTURE_TIME_COL)).alias("month_start"),
            F.xxhash64(*PRODUCT_KEY).alias("product"),
            F.xxhash64(*VARIANT_KEY).alias("variant"),
        )
        .groupBy("shop_id", "month_start")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("product", SKETCH_BITS).alias("products"),
            F.hll_sketch_agg("variant", SKETCH_BITS).alias("variants"),
        )
    )


def estimate_active_variants(sketches: DataFrame) -> DataFrame:
    """Estimate distinct product and variant counts per shop and month, per shop, per month and overall."""
    return sketches.cube("shop_id", "month_start").agg(
        F.sum("row_count").alias("row_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("products", "variants")
        ],
    )


def estimate_price_quantiles(history: DataFrame) -> DataFrame:
    """Compute approximate quantiles of listed prices and stock quantities per currency and month."""
    group_key = ["variant_currency", "month_start"]
    fractions = [percent / 100 for percent in PERCENTILES]
    measures = [
        F.struct(
            F.lit(name).alias("measure_name"),
            F.count(name).alias("value_count"),
            F.percentile_approx(
                F.col(name).cast("double"), fractions, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for name in ("variant_price", "variant_qty")
    ]
    return (
        history.filter(F.isnotnull("variant_currency"))
        .withColumn("month_start", month_start(F.col(CAPTURE_TIME_COL)))
        .groupBy(group_key)
        .agg(F.array(measures).alias("measures"))
        .select(*group_key, F.inline("measures"))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .select(
            *group_key,
            "measure_name",
            F.lit(PERCENTILES)[F.col("index")].alias("pct"),
            "value_count",
            "estimate",
        )
    )


def find_dominant_products(history: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find heavy hitters: products with at least ``min_share`` of the history's rows, typically repeated add-ons.

    Map-side aggregation produces one count per product and task, which costs about the same as a
    frequency sketch, so exact counts are used.
    """
    counts = (
        history.filter(F.isnotnull("product_id"))
        .groupBy(PRODUCT_KEY)
        .agg(F.count("*").alias("estimated_rows"))
    )
    total_rows = history.select(F.count("product_id")).scalar()
    counts_with_total = counts.withColumn("total_rows", total_rows)
    return counts_with_total.filter(
        F.col("estimated_rows") >= F.col("total_rows") * min_share
    )
