"""Jobs that convert crawled pages and scraped text into archived snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.extraction import products
from stockflow.extraction.crawls import (
    TraversedCrawls,
    failed_links,
    extract_scraped_rows,
    traverse_crawls,
)
from stockflow.extraction.values import (
    SHOP_ZONE,
    malformed_prices,
    type_rows,
    value_errors,
)
from stockflow.operators.joins import splittable_join
from stockflow.operators.snapshots import with_row_seq
from stockflow.schemas import (
    CAPTURE_TIME_COL,
    CRAWLS,
    EXTRACTED_SIGHTING,
    MONTH_COL,
    SCRAPED_VARIANTS,
    SHOP_PAGES,
    SIGHTING,
    SNAPSHOT_KEY,
    select_fields,
)
from stockflow.session import materialize, run_concurrently, ensure_parallelism
from stockflow.sources.stored import StoredTable, publish
from stockflow.sources.tables import read_path, snapshot_table


def extract_snapshots(
    spark: SparkSession,
    crawls: str,
    pages: str,
    output: str,
    zone: str = SHOP_ZONE,
    run_id: str | None = None,
) -> DataFrame:
    """Extract a typed snapshot from each crawl's stored pages and return the archive.

    Writes these tables under ``output``: ``archive``, ``latest`` (each shop's latest snapshot),
    ``latest_stamps`` (its key), ``failed_links`` and ``rejected_crawls`` (crawls with a malformed price).
    An accepted rerun replaces the snapshot for its shop and minute even if it has no variants; a rejected
    rerun leaves the existing snapshot intact. Restarting with the same ``run_id`` skips completed writes.
    """
    archive = snapshot_table(spark, f"{output}/archive", EXTRACTED_SIGHTING)
    latest_table = StoredTable(
        spark, f"{output}/latest", EXTRACTED_SIGHTING, key=["shop_id"]
    )
    if not (run_id and latest_table.has(run_id)):
        traversal = traverse_crawls(
            read_path(spark, crawls, CRAWLS),
            read_path(spark, pages, SHOP_PAGES),
            with_products=True,
        )
        (snapshots, latest_keys), _ = run_concurrently(
            spark,
            lambda: _archive_accepted(traversal, archive, output, zone, run_id),
            lambda: _write_failures(traversal, f"{output}/failed_links", run_id),
        )
        latest_table.upsert(
            splittable_join(snapshots, latest_keys, SNAPSHOT_KEY, "left_semi"),
            run_id,
            keys=latest_keys,
        )
    return archive.read().drop(MONTH_COL)


def _archive_accepted(
    traversal: TraversedCrawls,
    archive: StoredTable,
    output: str,
    zone: str,
    label: str | None,
) -> list[DataFrame]:
    """Archive accepted crawls. Return their rows and the snapshot keys of those that are now their shop's latest."""
    scraped_rows = materialize(extract_scraped_rows(traversal))
    price_errors = malformed_prices(scraped_rows, ["crawl_id", *SNAPSHOT_KEY])
    rejected_table = StoredTable(
        archive.spark,
        f"{output}/rejected_crawls",
        price_errors.schema,
        key=["crawl_id"],
    )
    rejected_crawls = rejected_table.upsert(price_errors, label, keys=traversal.crawls)
    accepted_crawls, accepted_rows = (
        df.join(rejected_crawls, "crawl_id", "left_anti")
        for df in (traversal.crawls, ensure_parallelism(scraped_rows))
    )

    latest_keys_table = StoredTable(
        archive.spark,
        f"{output}/latest_stamps",
        select_fields(SIGHTING, SNAPSHOT_KEY),
        key=["shop_id"],
    )
    latest_keys = (
        accepted_crawls.select(SNAPSHOT_KEY)
        .union(latest_keys_table.read())
        .groupBy("shop_id")
        .agg(F.max(CAPTURE_TIME_COL).alias(CAPTURE_TIME_COL))
    )

    def write_archive() -> DataFrame:
        sequenced_rows = with_row_seq(
            type_rows(accepted_rows, zone), traversal.crawls, "crawl_id", "row_no"
        )
        return archive.upsert(sequenced_rows, label, keys=accepted_crawls)

    return run_concurrently(
        archive.spark,
        write_archive,
        lambda: latest_keys_table.upsert(
            latest_keys.join(accepted_crawls, SNAPSHOT_KEY, "left_semi"), label
        ),
    )


def log_failed_links(
    spark: SparkSession, crawls: str, pages: str, output: str
) -> DataFrame:
    """Log product links whose page is missing, failed to load or has no data, and return the log."""
    traversal = traverse_crawls(
        read_path(spark, crawls, CRAWLS), read_path(spark, pages, SHOP_PAGES)
    )
    return _write_failures(traversal, output).read().drop(MONTH_COL)


def _write_failures(
    traversal: TraversedCrawls, path: str, label: str | None = None
) -> StoredTable:
    """Replace the logged failures of each crawled snapshot. Skip the write if there are none to add or remove."""
    failures = materialize(failed_links(traversal))
    log_table = snapshot_table(failures.sparkSession, path, failures.schema)
    if not (
        failures.isEmpty()
        and log_table.lookup(traversal.crawls, SNAPSHOT_KEY).isEmpty()
    ):
        log_table.upsert(failures, label, keys=traversal.crawls)
    return log_table


def extract_nested_variants(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Publish the variants parsed from nested product blocks, writing malformed blocks to ``quarantine``."""
    parsed_blocks = materialize(
        products.parse_nested_blocks(
            products.product_blocks(read_path(spark, pages, SHOP_PAGES))
        )
    )
    publish(products.get_malformed_blocks(parsed_blocks), f"{output}/quarantine")
    return publish(
        products.explode_nested_variants(parsed_blocks), f"{output}/variants"
    )


def type_snapshots(
    spark: SparkSession, scraped: str, output: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Cast scraped rows and upsert into ``snapshots``. A malformed price sends the whole snapshot to ``quarantine``."""
    scraped_rows = read_path(spark, scraped, SCRAPED_VARIANTS)
    price_errors = materialize(malformed_prices(scraped_rows, SNAPSHOT_KEY))
    quarantine_table = StoredTable(
        spark, f"{output}/quarantine", SCRAPED_VARIANTS, key=SNAPSHOT_KEY
    )
    quarantine_table.upsert(
        scraped_rows.join(price_errors, SNAPSHOT_KEY, "left_semi"), keys=scraped_rows
    )
    target_table = snapshot_table(spark, f"{output}/snapshots", SIGHTING)
    target_table.upsert(
        type_rows(
            ensure_parallelism(scraped_rows).join(
                price_errors, SNAPSHOT_KEY, "left_anti"
            ),
            zone,
        )
    )
    return target_table.read().drop(MONTH_COL)


def publish_value_errors(spark: SparkSession, scraped: str, output: str) -> DataFrame:
    """Publish every scraped value that cannot be cast to its target type."""
    return publish(value_errors(read_path(spark, scraped, SCRAPED_VARIANTS)), output)
