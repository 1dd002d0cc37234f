"""Command-line interface: ``python -m stockflow <job> --option value ...``.

Each job's options are generated from its signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stockflow.analytics import queries as analytics_queries
from stockflow.extraction import queries as extraction_queries
from stockflow.models import clusters, forecast, stockout
from stockflow.models import queries as model_queries
from stockflow.plans import (
    current_stock,
    extract,
    history,
    incremental,
    maintenance,
    reports,
)
from stockflow.plans import queries as plan_queries
from stockflow.sources.stored import publish
from stockflow.streaming import fetches, snapshots, stock
from stockflow.streaming import queries as stream_queries
from stockflow.streaming.job import BATCH_BYTES

QUERIES = {
    name: function
    for module in (
        extraction_queries,
        analytics_queries,
        model_queries,
        plan_queries,
        stream_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a named query against the tables in a data directory and publish the result."""
    if name not in QUERIES:
        raise ValueError(
            f"Unknown query {name!r}. Choose from: {', '.join(sorted(QUERIES))}"
        )
    return publish(QUERIES[name](spark, data_dir), output)


BATCH_JOBS = [
    extract.extract_snapshots,
    extract.log_failed_links,
    extract.extract_nested_variants,
    extract.type_snapshots,
    extract.publish_value_errors,
    history.build_history,
    history.store_history,
    history.merge_snapshots,
    history.publish_latest_snapshot,
    history.publish_compact_history,
    history.bucket_stock_series,
    history.publish_attribute_versions,
    history.import_history_csv,
    history.export_history_csv,
    history.export_snapshot_files,
    history.export_ordered_series,
    reports.publish_inventory_report,
    reports.publish_calendar_report,
    reports.publish_reports,
    reports.report_history_csv,
    reports.publish_activity_sketches,
    reports.refresh_reports,
    incremental.update_inventory_report,
    incremental.update_calendar_report,
    current_stock.upsert_current_stock,
    forecast.train_demand_forecast,
    forecast.forecast_demand,
    stockout.train_stockout_risk,
    stockout.score_stockout_risk,
    clusters.cluster_weekday_patterns,
    maintenance.compact_table,
    maintenance.export_table_csv,
    run_query,
]

STREAM_JOBS = {
    "stream-snapshot-files": snapshots.SnapshotFileStream,
    "stream-latest-snapshot": snapshots.LatestSnapshotStream,
    "stream-inventory-report": stock.InventoryReportStream,
    "stream-daily-sales": stock.DailySalesStream,
    "stream-stock-alerts": stock.StockAlertStream,
    "stream-page-extraction": fetches.PageExtractionStream,
    "stream-fetch-health": fetches.FetchHealthStream,
    "stream-retry-queue": fetches.RetryQueueStream,
}


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = f"--{name.replace('_', '-')}"
        arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True)
        else:
            parser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="stockflow", description="Estimate shop sales from stock snapshots."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    jobs = {job.__name__.replace("_", "-"): job for job in BATCH_JOBS} | STREAM_JOBS
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        if name in STREAM_JOBS:
            subparser.add_argument(
                "--interval", help="such as '1 minute'; by default, catch up and stop"
            )
            subparser.add_argument(
                "--batch-bytes",
                type=int,
                default=BATCH_BYTES,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName("stockflow").getOrCreate()
    if job in STREAM_JOBS.values():
        trigger_args = options.pop("interval"), options.pop("batch_bytes")
        job(spark, **options).run(*trigger_args)
    else:
        job(spark, **options)
