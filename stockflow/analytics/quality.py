"""Data quality checks for the stock history and the sales derived from it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.aggregates import last_non_null, total
from stockflow.functions.stock import units_added, units_sold
from stockflow.functions.times import local_date, minutes_between
from stockflow.operators.joins import splittable_join
from stockflow.operators.series import (
    preceding_window,
    collapse_snapshots,
    with_daily_changes,
    drop_null_keys,
    aggregate_snapshots,
    series_window,
    compute_movements,
    has_variant_key,
    with_snapshot_changes,
)
from stockflow.operators.snapshots import get_shop_captures, winning_runs
from stockflow.schemas import CAPTURE_TIME_COL, SNAPSHOT_KEY, VARIANT_KEY
from stockflow.session import materialize


def check_history_quality(history: DataFrame) -> DataFrame:
    """Count missing keys, duplicates, nulls and inconsistent values per snapshot, and flag sharp row count drops."""
    has_key = has_variant_key()
    stock = F.col("variant_qty")
    price = F.col("variant_price")
    quality_checks = {
        "null_qty_rows": stock.isNull(),
        "null_price_rows": price.isNull(),
        "oversold_rows": stock < 0,
        "price_conflicts": (price < F.col("price_min")) | (price > F.col("price_max")),
        "flag_conflicts": F.col("variant_available") != (stock > 0),
    }
    counts = history.groupBy(SNAPSHOT_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_if(~has_key).alias("keyless_rows"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ],
    )
    # Only the duplicate count requires a per-variant aggregation, and it needs just the key columns.
    variant_counts = aggregate_snapshots(
        history.filter(has_key).withColumn("rows", F.lit(1)), ["rows"]
    )
    duplicate_counts = (
        variant_counts.filter(F.col("rows") > 1)
        .groupBy(SNAPSHOT_KEY)
        .agg(F.sum(F.col("rows") - 1).alias("repeats"))
    )
    return (
        splittable_join(counts, duplicate_counts, SNAPSHOT_KEY, "left")
        .select(
            *SNAPSHOT_KEY,
            "row_count",
            "keyless_rows",
            F.coalesce("repeats", F.lit(0)).alias("repeated_rows"),
            *quality_checks,
        )
        .withColumn(
            "previous_row_count",
            F.lag("row_count").over(series_window(key=["shop_id"])),
        )
        .withColumn(
            "looks_partial",
            F.coalesce(
                F.col("row_count") * 2 < F.col("previous_row_count"), F.lit(False)
            ),
        )
    )


def find_capture_gaps(history: DataFrame, factor: float = 3) -> DataFrame:
    """Find crawler outages: snapshot intervals longer than ``factor`` times the shop's median interval."""
    intervals = get_shop_captures(history).filter(F.isnotnull("next_capture"))
    return (
        intervals.select(
            "shop_id",
            F.col(CAPTURE_TIME_COL).alias("gap_start"),
            F.col("next_capture").alias("gap_end"),
        )
        .withColumn(
            "gap_minutes", minutes_between(F.col("gap_start"), F.col("gap_end"))
        )
        .withColumn(
            "median_minutes",
            F.median("gap_minutes").over(Window.partitionBy("shop_id")),
        )
        .filter(F.col("gap_minutes") > factor * F.col("median_minutes"))
    )


def reconcile_reports(history: DataFrame) -> DataFrame:
    """Split the units counted only by the inventory report into first-day and netted sales."""
    daily_totals = (
        compute_movements(history)
        .groupBy(*VARIANT_KEY, local_date(F.col(CAPTURE_TIME_COL)).alias("sale_date"))
        .agg(
            F.max_by("variant_qty", CAPTURE_TIME_COL).alias("variant_qty"),
            F.sum("units_sold").alias("units_sold"),
        )
    )
    return (
        with_daily_changes(daily_totals)
        .groupBy(VARIANT_KEY)
        .agg(
            F.sum("units_sold").alias("snapshot_sales"),
            F.sum("qty_sold").alias("daily_sales"),
            total("units_sold", where=F.isnull("previous_date")).alias(
                "first_day_sales"
            ),
        )
        .withColumn(
            "netted_sales",
            F.col("snapshot_sales") - F.col("daily_sales") - F.col("first_day_sales"),
        )
    )


def compute_deduplicated_sales(history: DataFrame) -> DataFrame:
    """Recompute sales after deduplicating observations and skipping null quantities."""
    previous_qty = F.last("clean_qty", ignorenulls=True).over(preceding_window())
    return (
        compute_movements(
            history.withColumn("clean_qty", F.col("variant_qty")), ["clean_qty"]
        )
        .withColumn("clean_change", F.col("clean_qty") - previous_qty)
        .groupBy(VARIANT_KEY)
        .agg(
            F.sum(units_sold(F.col("clean_change"))).alias("clean_sales"),
            F.sum(units_added(F.col("clean_change"))).alias("clean_added"),
            last_non_null("clean_qty", CAPTURE_TIME_COL),
            F.sum("units_sold").alias("reported_sales"),
        )
        .withColumn("overcount", F.col("reported_sales") - F.col("clean_sales"))
    )


def find_suspect_movements(history: DataFrame) -> DataFrame:
    """Find stock changes that coincide with a change in the number of non-null quantity readings."""
    stock = (
        drop_null_keys(history)
        .groupBy(*VARIANT_KEY, CAPTURE_TIME_COL)
        .agg(
            total("variant_qty").alias("variant_qty"),
            F.count("variant_qty").alias("readings"),
        )
    )
    reason = F.when(
        F.least("readings", "previous_readings") == 0, "missing_quantity"
    ).otherwise("repeat_count")
    return (
        with_snapshot_changes(stock)
        .withColumn("previous_readings", F.lag("readings").over(series_window()))
        .filter(
            (F.col("qty_change") != 0)
            & (F.col("readings") != F.col("previous_readings"))
        )
        .select(
            *VARIANT_KEY,
            CAPTURE_TIME_COL,
            "qty_change",
            "readings",
            "previous_readings",
            reason.alias("reason"),
        )
    )


def restated_daily_sales(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return corrections to published daily sales after merging late-arriving and rerun snapshots.

    Only shops that received a snapshot for an already published date are processed. Their pre-merge
    and post-merge series share a single shuffle.
    """
    capture_date = local_date(F.col(CAPTURE_TIME_COL))
    published_cutoffs = (
        drop_null_keys(history)
        .groupBy("shop_id")
        .agg(F.max(capture_date).alias("published_until"))
    )
    late_snapshots = (
        deliveries.select(SNAPSHOT_KEY)
        .distinct()
        .join(published_cutoffs, "shop_id")
        .filter(capture_date <= F.col("published_until"))
    )
    late_snapshots = materialize(late_snapshots)
    affected_shops = late_snapshots.select("shop_id", "published_until").distinct()

    existing = collapse_snapshots(
        splittable_join(history, affected_shops, ["shop_id"], "left_semi")
    ).join(late_snapshots, SNAPSHOT_KEY, "left")
    existing = existing.withColumns(
        {"before": F.lit(True), "after": F.isnull("published_until")}
    ).drop("published_until")
    incoming = collapse_snapshots(
        winning_runs(
            splittable_join(deliveries, late_snapshots, SNAPSHOT_KEY, "left_semi")
        )
    )
    incoming = incoming.withColumns({"before": F.lit(False), "after": F.lit(True)})

    def get_closing_qty(version: str) -> Column:
        return F.max_by(
            "variant_qty", F.when(F.col(version), F.col(CAPTURE_TIME_COL))
        ).alias(version)

    def compute_units_sold(version: str) -> Column:
        previous_qty = F.last(version, ignorenulls=True).over(
            preceding_window("sale_date")
        )
        return units_sold(F.col(version) - previous_qty).alias(f"units_{version}")

    return (
        existing.unionByName(incoming)
        .repartition(*VARIANT_KEY)
        .groupBy(*VARIANT_KEY, capture_date.alias("sale_date"))
        .agg(get_closing_qty("before"), get_closing_qty("after"))
        .select(
            *VARIANT_KEY,
            "sale_date",
            compute_units_sold("before"),
            compute_units_sold("after"),
        )
        .withColumn("correction", F.col("units_after") - F.col("units_before"))
        .join(affected_shops, "shop_id")
        .filter(
            (F.col("correction") != 0)
            & (F.col("sale_date") <= F.col("published_until"))
        )
        .drop("published_until")
    )
