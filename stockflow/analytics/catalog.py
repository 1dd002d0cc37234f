"""Catalogue reports: attribute history, listing changes, variant renames and shared stock."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.times import month_start, wall_seconds
from stockflow.operators.chains import follow_chains
from stockflow.operators.components import (
    connected_components,
    build_edges_by_match_key,
    flatten_components,
)
from stockflow.operators.series import (
    collapse_snapshots,
    drop_null_keys,
    aggregate_snapshots,
    series_window,
    with_run_numbers,
    cumulative_window,
)
from stockflow.operators.snapshots import get_shop_captures
from stockflow.schemas import CAPTURE_TIME_COL, PRODUCT_KEY, SNAPSHOT_KEY, VARIANT_KEY
from stockflow.session import materialize

VERSIONED_ATTRIBUTES = ["product_handle", "product_title_he", "tags"]


def build_product_attribute_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's handle, title and tags. Nulls are forward-filled."""
    forward_filled = {
        name: F.last(name, ignorenulls=True).over(cumulative_window(key=PRODUCT_KEY))
        for name in VERSIONED_ATTRIBUTES
    }
    observations = history.filter(F.isnotnull("product_id"))
    product_snapshots = aggregate_snapshots(
        observations, carry=VERSIONED_ATTRIBUTES, key=PRODUCT_KEY
    ).withColumns(forward_filled)
    return (
        with_run_numbers(product_snapshots, VERSIONED_ATTRIBUTES, PRODUCT_KEY)
        .filter("starts_run")
        .select(
            *PRODUCT_KEY,
            F.col("run_no").cast("int").alias("version_no"),
            F.col(CAPTURE_TIME_COL).alias("valid_from"),
            F.lead(CAPTURE_TIME_COL)
            .over(series_window(key=PRODUCT_KEY))
            .alias("valid_to"),
            *VERSIONED_ATTRIBUTES,
        )
    )


def detect_catalog_changes(history: DataFrame) -> DataFrame:
    """Find the snapshots at which a variant was first listed, dropped or relisted.

    Each observation's previous and next timestamps are compared with the shop's adjacent captures,
    which detects absences without cross joining variants and snapshots.
    """
    observations = drop_null_keys(history)
    capture_time = F.col(CAPTURE_TIME_COL)
    previous_seen = F.col("seen_before")
    next_seen = F.col("seen_after")
    is_added = F.isnotnull("previous_capture") & ~previous_seen.eqNullSafe(
        F.col("previous_capture")
    )
    is_dropped = F.isnotnull("next_capture") & ~next_seen.eqNullSafe(
        F.col("next_capture")
    )
    added_event = F.struct(
        capture_time,
        F.when(previous_seen.isNull(), "listed")
        .otherwise("returned")
        .alias("change_kind"),
        previous_seen.alias("last_seen"),
    )
    dropped_event = F.struct(
        F.col("next_capture").alias(CAPTURE_TIME_COL),
        F.lit("dropped").alias("change_kind"),
        capture_time.alias("last_seen"),
    )
    return (
        observations.select(*VARIANT_KEY, CAPTURE_TIME_COL)
        .distinct()
        .join(materialize(get_shop_captures(observations)), SNAPSHOT_KEY)
        .withColumns(
            {
                "seen_before": F.lag(capture_time).over(series_window()),
                "seen_after": F.lead(capture_time).over(series_window()),
            }
        )
        .filter(is_added | is_dropped)
        .select(
            *VARIANT_KEY,
            F.inline(
                F.array_compact(
                    F.array(
                        F.when(is_added, added_event), F.when(is_dropped, dropped_event)
                    )
                )
            ),
        )
    )


def trace_variant_renames(history: DataFrame) -> DataFrame:
    """Map each variant title to the original and current titles in its rename chain.

    A rename is inferred when exactly one title of a product is seen for the last time and, at the
    product's next snapshot, exactly one is seen for the first time.
    """
    observations = drop_null_keys(history)
    lifespans = materialize(
        observations.groupBy(VARIANT_KEY).agg(
            F.min(CAPTURE_TIME_COL).alias("born"),
            F.max(CAPTURE_TIME_COL).alias("ended"),
        )
    )
    capture_intervals = (
        observations.select(*PRODUCT_KEY, F.col(CAPTURE_TIME_COL).alias("ended"))
        .distinct()
        .withColumn("born", F.lead("ended").over(series_window("ended", PRODUCT_KEY)))
    )

    def get_unambiguous_titles(event_time_col: str, output_col: str) -> DataFrame:
        titles = lifespans.groupBy(*PRODUCT_KEY, event_time_col).agg(
            F.min("variant_title").alias(output_col), F.count("*").alias("n")
        )
        return titles.filter(F.col("n") == 1).drop("n")

    renames = materialize(
        capture_intervals.join(
            get_unambiguous_titles("ended", "node"), [*PRODUCT_KEY, "ended"]
        )
        .join(get_unambiguous_titles("born", "successor"), [*PRODUCT_KEY, "born"])
        .select(*PRODUCT_KEY, "node", "successor")
    )
    original_titles = renames.select(*PRODUCT_KEY, "node").subtract(
        renames.select(*PRODUCT_KEY, "successor")
    )
    chains = follow_chains(
        original_titles.withColumnRenamed("node", "start"), renames, PRODUCT_KEY
    )
    chains = chains.withColumn(
        "end", F.max_by("node", "depth").over(Window.partitionBy(*PRODUCT_KEY, "start"))
    )
    return lifespans.join(
        chains.withColumnRenamed("node", "variant_title"), VARIANT_KEY, "left"
    ).select(
        *VARIANT_KEY,
        F.coalesce("start", "variant_title").alias("original_title"),
        F.coalesce("end", "variant_title").alias("current_title"),
        F.coalesce("depth", F.lit(0)).alias("renames_before"),
    )


def find_shared_stock_groups(history: DataFrame, min_levels: int = 5) -> DataFrame:
    """Group the variants of a shop that share the same physical stock.

    Two variants are linked if their stock was identical throughout a month and had at least
    ``min_levels`` distinct values in it. Series are matched by hash to avoid pairwise comparison.
    """
    stock_series = F.sort_array(
        F.collect_list(F.struct(wall_seconds(F.col(CAPTURE_TIME_COL)), "variant_qty"))
    )
    series_hashes = materialize(
        collapse_snapshots(history)
        .repartition(*VARIANT_KEY)
        .groupBy(*VARIANT_KEY, month_start(F.col(CAPTURE_TIME_COL)))
        .agg(stock_series.alias("trace"))
        .filter(F.size(F.array_distinct("trace.variant_qty")) >= min_levels)
        .select(
            F.struct(VARIANT_KEY).alias("node"),
            "shop_id",
            F.sha2(F.col("trace").cast("string"), 256).alias("digest"),
        )
    )
    components = connected_components(
        build_edges_by_match_key(series_hashes, ["shop_id", "digest"])
    )
    return flatten_components(components, ["product_id", "variant_title"])
