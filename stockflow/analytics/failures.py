"""Reports that relate crawler failure logs to the stock history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.joins import splittable_join
from stockflow.operators.series import series_window
from stockflow.operators.snapshots import get_shop_captures
from stockflow.schemas import CAPTURE_TIME_COL, PRODUCT_KEY, SNAPSHOT_KEY
from stockflow.session import materialize

LINK_KEY = ["shop_id", "product_link"]


def _aggregate_link_failures(failures: DataFrame) -> DataFrame:
    return failures.groupBy(*LINK_KEY, CAPTURE_TIME_COL).agg(
        F.bool_or(F.isnotnull("error")).alias("had_error")
    )


def find_link_failure_streaks(failures: DataFrame, history: DataFrame) -> DataFrame:
    """Find streaks of consecutive shop captures in which the same product link failed."""
    return (
        _aggregate_link_failures(failures)
        .join(get_shop_captures(history, failures), SNAPSHOT_KEY)
        .withColumn(
            "streak",
            F.col("capture_no") - F.row_number().over(series_window(key=LINK_KEY)),
        )
        .groupBy(*LINK_KEY, "streak")
        .agg(
            F.min(CAPTURE_TIME_COL).alias("first_failed_at"),
            F.max(CAPTURE_TIME_COL).alias("last_failed_at"),
            F.count("*").alias("captures"),
            F.count_if("had_error").alias("error_captures"),
            F.bool_or(F.isnull("next_capture")).alias("is_open"),
        )
        .drop("streak")
    )


def find_product_gaps(history: DataFrame, captures: DataFrame) -> DataFrame:
    """Find captures where a product is missing between two observations, with its ``last_seen`` time."""
    missing_capture_numbers = F.sequence(F.col("capture_no") + 1, F.col("next_no") - 1)
    return (
        history.filter(F.isnotnull("product_id"))
        .select(*PRODUCT_KEY, CAPTURE_TIME_COL)
        .distinct()
        .join(captures, SNAPSHOT_KEY)
        .withColumn(
            "next_no", F.lead("capture_no").over(series_window(key=PRODUCT_KEY))
        )
        .filter(F.col("next_no") > F.col("capture_no") + 1)
        .select(
            *PRODUCT_KEY,
            F.col(CAPTURE_TIME_COL).alias("last_seen"),
            F.explode(missing_capture_numbers).alias("capture_no")
        )
        .join(captures, ["shop_id", "capture_no"])
        .select(*PRODUCT_KEY, CAPTURE_TIME_COL, "last_seen")
    )


def explain_missing_products(failures: DataFrame, history: DataFrame) -> DataFrame:
    """Classify each gap in a product's history using the crawl failures of the pages it was last seen on."""
    captures = materialize(get_shop_captures(history, failures))
    gaps = materialize(find_product_gaps(history, captures))
    pages = history.select(
        *PRODUCT_KEY,
        F.col(CAPTURE_TIME_COL).alias("last_seen"),
        F.col("product_page").alias("product_link")
    )
    gap_key = [*PRODUCT_KEY, "last_seen"]
    gap_reasons = (
        splittable_join(pages, gaps, gap_key, "left_semi")
        .distinct()
        .join(gaps, gap_key)
        .join(_aggregate_link_failures(failures), [*LINK_KEY, CAPTURE_TIME_COL])
        .groupBy(*PRODUCT_KEY, CAPTURE_TIME_COL)
        .agg(
            F.when(F.bool_or("had_error"), "fetch_error")
            .otherwise("no_block")
            .alias("reason")
        )
    )
    return gaps.join(gap_reasons, [*PRODUCT_KEY, CAPTURE_TIME_COL], "left").fillna(
        {"reason": "unexplained"}
    )
