"""Tests for the persisted output of batch jobs, including after interruptions, restarts and reruns."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockflow import cli
from stockflow.plans import current_stock, extract, history, incremental, maintenance
from stockflow.schemas import SNAPSHOT_HEADER
from stockflow.sources.stored import open_table
from tests.odd_tables import (
    BASE_URL,
    block,
    card,
    make_crawl,
    make_listing_html,
    make_page,
    variant,
)
from tests.support import (
    assert_rows_equal,
    parse_ts,
    connect_duckdb,
    add_row_numbers,
    collect_sorted,
    make_series,
    make_sighting,
    write_table,
)


def read_stored_rows(spark, path: Path, *columns: str) -> list[tuple]:
    return collect_sorted(open_table(spark, str(path)).read(), *columns)


def read_parquet_column(path: Path, column: str) -> list:
    return pq.ParquetFile(path).read([column])[column].to_pylist()


def write_crawl(
    folder: Path, crawl_id: int, timestamp: str, **products: str | None
) -> tuple[str, str]:
    """Write a crawl of ``products`` and return the crawls and pages paths. Products without HTML count as unfetched."""
    pages = [
        make_page(f"/products/{handle}", html, crawl_id)
        for handle, html in products.items()
        if html
    ]
    pages.append(make_page("/all", make_listing_html(*map(card, products)), crawl_id))
    crawls_path = write_table(folder, "crawls", [make_crawl(crawl_id, timestamp)])
    return crawls_path, write_table(
        folder, "shop_pages", add_row_numbers(pages, "fetch_id")
    )


def write_snapshot_file(folder: Path, filename: str, qty: int) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / filename).write_text(
        f"Variant_Qty,Product_ID,Variant_Title\n{qty},10000001,Black\n"
    )


def test_recrawl_overwrites_only_snapshot_with_same_timestamp(spark, tmp_path):
    def run_extraction(
        crawl_id: int, timestamp: str, **products: str | None
    ) -> list[tuple]:
        archive_df = extract.extract_snapshots(
            spark,
            *write_crawl(tmp_path, crawl_id, timestamp, **products),
            str(tmp_path),
        )
        return collect_sorted(archive_df, "crawl_id", "variant_title")

    run_extraction(
        1,
        "2025-07-31 09:00",
        bag=block("bag", variant("Black", 5), variant("Tan", 1)),
        gone=None,
    )
    run_extraction(
        2, "2025-07-30 09:00", bag=block("bag", variant("Old", 5)), lost=None
    )
    assert read_stored_rows(spark, tmp_path / "latest", "variant_title") == [
        ("Black",),
        ("Tan",),
    ]

    assert run_extraction(
        3, "2025-07-31 09:00", bag=block("bag", variant("Black", 4))
    ) == [(2, "Old"), (3, "Black")]
    assert read_stored_rows(spark, tmp_path / "failed_links", "product_link") == [
        (f"{BASE_URL}/products/lost",)
    ]

    assert run_extraction(
        4, "2025-07-31 09:00", bag=block("bag", variant("Black", 3, "1.2.3"))
    ) == [(2, "Old"), (3, "Black")]
    assert read_stored_rows(
        spark, tmp_path / "rejected_crawls", "crawl_id", "example"
    ) == [(4, "1.2.3")]
    assert read_stored_rows(
        spark, tmp_path / "latest", "variant_title", "variant_qty"
    ) == [("Black", 4)]


def test_accepted_recrawl_without_variants_clears_snapshot(spark, tmp_path):
    def run_extraction(
        crawl_id: int, timestamp: str, *variants: str
    ) -> tuple[list[tuple], list[tuple]]:
        input_paths = write_crawl(
            tmp_path, crawl_id, timestamp, bag=block("bag", *variants)
        )
        archive_df = extract.extract_snapshots(spark, *input_paths, str(tmp_path))
        return collect_sorted(archive_df, "crawl_id"), read_stored_rows(
            spark, tmp_path / "latest", "crawl_id"
        )

    assert run_extraction(1, "2025-07-31 09:00", variant("Black", 5)) == (
        [(1,)],
        [(1,)],
    )
    assert run_extraction(2, "2025-07-31 09:00") == ([], [])
    assert run_extraction(3, "2025-07-30 09:00", variant("Older", 5)) == ([(3,)], [])


def test_no_failure_log_is_written_when_nothing_failed(spark, tmp_path):
    input_paths = write_crawl(tmp_path, 1, "2025-07-30 09:00", bag=block("bag"))
    assert extract.log_failed_links(
        spark, *input_paths, str(tmp_path / "log")
    ).isEmpty()
    assert not (tmp_path / "log").exists()


def test_malformed_blocks_are_quarantined(spark, tmp_path):
    blocks = [
        block("bag", variant("Black", "null")),
        block("cut", variant("});", 1)),
        block("deep", "[" * 200_000),
    ]
    _, pages_path = write_crawl(tmp_path, 1, "2025-07-30 09:00", bag="".join(blocks))
    variants_df = extract.extract_nested_variants(spark, pages_path, str(tmp_path))
    assert collect_sorted(
        variants_df, "variant_title", "variant_available", "variant_qty"
    ) == [("Black", False, None)]
    assert read_stored_rows(
        spark, tmp_path / "quarantine", "product_handle", "reason"
    ) == [
        ("cut", "malformed"),
        ("deep", "nested too deeply"),
    ]


def test_malformed_price_quarantines_entire_snapshot(spark, tmp_path):
    prices = [(1, "5"), (1, "1.249.90"), (2, "1,249.90")]
    rows = add_row_numbers(
        {
            "shop_id": shop_id,
            "snapshot_timestamp": parse_ts("2025-07-25 10:00"),
            "price_min": price,
        }
        for shop_id, price in prices
    )
    typed_df = extract.type_snapshots(
        spark, write_table(tmp_path, "scraped_variants", rows), str(tmp_path)
    )
    assert collect_sorted(typed_df, "price_min") == [(1249.9,)]
    assert read_stored_rows(spark, tmp_path / "quarantine", "price_min") == [
        ("1.249.90",),
        ("5",),
    ]


def test_folder_without_valid_snapshots_leaves_history_unchanged(spark, tmp_path):
    write_snapshot_file(tmp_path / "good", "my[shop]_2025-06-28_09-00.csv", 3)
    write_snapshot_file(tmp_path / "bad", "my[shop]_2025-13-28_09-00.csv", 4)
    write_snapshot_file(tmp_path / "bad", "my[shop]_latest.csv", 5)
    for folder in ("good", "bad"):
        history_df = history.build_history(
            spark, str(tmp_path / folder), str(tmp_path), prefix="my[shop]", shop_id=7
        )
        assert collect_sorted(history_df, "shop_id", "variant_qty") == [(7, 3)]
    assert read_stored_rows(spark, tmp_path / "impossible_stamps", "stamp") == [
        ("2025-13-28_09-00",)
    ]


def test_snapshot_file_without_shop_id_raises(spark, tmp_path):
    write_snapshot_file(tmp_path / "in", "shop_products_2025-06-28_09-00.csv", 3)
    with pytest.raises(Exception, match="Not below a shop_id"):
        history.build_history(spark, str(tmp_path / "in"), str(tmp_path))


def test_merge_recovers_from_interruption_and_ignores_stale_runs(
    spark, tmp_path, stop_at
):
    table_path = str(tmp_path / "table")

    def merge(*rows: dict) -> list[tuple]:
        summary_df = history.merge_snapshots(
            spark, write_table(tmp_path, "incoming_snapshots", list(rows)), table_path
        )
        return collect_sorted(summary_df, "total_qty", "merge_action", "run_no")

    history.store_history(
        spark,
        write_table(
            tmp_path,
            "stock_history",
            add_row_numbers(make_series("2025-06-01", [9, 8])),
        ),
        table_path,
    )
    rerun = make_sighting("2025-06-02", 5, run_no=2, row_seq=1)
    with stop_at("table"):
        merge(rerun)
    assert read_stored_rows(spark, table_path, "variant_qty") == [(8,), (9,)]
    assert merge(rerun) == [(5, "replaced", 2), (9, "kept", None)]
    assert merge(rerun, make_sighting("2025-06-02", 70, run_no=1, row_seq=2)) == [
        (5, "replaced", 2),
        (9, "kept", None),
    ]
    assert merge(make_sighting("2025-06-02", 1, run_no=2, row_seq=3)) == [
        (6, "replaced", 2),
        (9, "kept", None),
    ]
    assert merge(make_sighting("2025-06-03", 1, run_no=0, row_seq=4))[:2] == [
        (1, "inserted", 0),
        (6, "kept", None),
    ]


@pytest.mark.parametrize("stage", ["deliveries", "segments", "report"])
def test_incremental_report_resumes_after_interruption_at_any_stage(
    spark, tmp_path, stop_at, stage
):
    rows = add_row_numbers(
        [
            *make_series("2025-01-15", [9, 8, 7], days=60),
            make_sighting("2025-03-16", 1, variant_title="Ghost"),
        ]
    )
    incoming_rows = add_row_numbers(
        [
            make_sighting("2025-03-16", 20, run_no=1),
            make_sighting("2025-02-01", 2, run_no=1),
        ]
    )
    history_path = write_table(tmp_path, "stock_history", rows)

    def update_report(batch_rows: list[dict], batch_id: str):
        batch_path = write_table(tmp_path, "incoming_snapshots", batch_rows)
        return incremental.update_inventory_report(
            spark, history_path, batch_path, str(tmp_path), batch_id
        )

    update_report([], "none")
    with stop_at(f"/{stage}/"):
        update_report(incoming_rows, "late")
    for batch_id in ("late", "late", "late-again"):
        report_df = update_report(incoming_rows, batch_id)
        assert collect_sorted(
            report_df, "variant_title", "total_sales", "total_added"
        ) == [("Black", 20, 18)]


def test_interrupted_batch_can_be_retried_after_later_batch(spark, tmp_path, stop_at):
    history_path = write_table(
        tmp_path, "stock_history", add_row_numbers(make_series("2025-01-15", [9]))
    )

    def update_report(timestamp: str, qty: int) -> list[tuple]:
        batch_path = write_table(
            tmp_path,
            "incoming_snapshots",
            [make_sighting(timestamp, qty, run_no=1, row_seq=qty)],
        )
        return collect_sorted(
            incremental.update_inventory_report(
                spark, history_path, batch_path, str(tmp_path), timestamp
            ),
            "total_sales",
        )

    update_report("2025-01-14", 9)
    with stop_at("/report/"):
        update_report("2025-01-16", 1)
    update_report("2025-01-17", 5)
    assert update_report("2025-01-16", 1) == [(8,)]


def test_incremental_report_is_not_rebuilt_after_initial_load_files_expire(
    spark, tmp_path
):
    history_path = write_table(
        tmp_path, "stock_history", add_row_numbers(make_series("2025-01-15", [9, 8]))
    )

    def update_report(output_dir: str, timestamp: str, qty: int) -> list[tuple]:
        batch_path = write_table(
            tmp_path,
            "incoming_snapshots",
            [make_sighting(timestamp, qty, run_no=1, row_seq=qty)],
        )
        report_df = incremental.update_inventory_report(
            spark, history_path, batch_path, str(tmp_path / output_dir), timestamp
        )
        return collect_sorted(report_df, "total_sales")

    update_report("kept", "2025-02-01", 2)
    for table in ("segments", "report"):
        maintenance.compact_table(spark, str(tmp_path / "kept" / table), retention=0)
    assert not list(tmp_path.glob("kept/*/rows/*-full-start"))
    assert update_report("kept", "2025-03-01", 5) == [(7,)]


@pytest.mark.parametrize(
    "when, sales", [("2025-02-20", 8), ("2025-01-20", 9)], ids=["in order", "late"]
)
def test_single_row_batch_reads_one_bucket_and_rewrites_one_variant(
    spark, tmp_path, when, sales
):
    keys = [
        {"shop_id": shop_id, "product_id": product_id}
        for shop_id in range(20)
        for product_id in range(3)
    ]
    rows = add_row_numbers(
        row
        for key in keys
        for row in make_series("2025-01-15", [9, 8, 7], days=10, **key)
    )
    history_path = write_table(tmp_path, "stock_history", rows)

    def update_report(batch_id: str, *batch_rows: dict) -> None:
        batch_path = write_table(tmp_path, "incoming_snapshots", list(batch_rows))
        incremental.update_inventory_report(
            spark, history_path, batch_path, str(tmp_path / "out"), batch_id
        )

    update_report("none")
    # Corrupt the unrelated files so that the update fails if it reads them.
    unrelated_files = [
        file
        for file in tmp_path.glob("out/**/*.parquet")
        if 1 not in read_parquet_column(file, "shop_id")
    ]
    assert len(unrelated_files) > 8
    for file in unrelated_files:
        file.write_bytes(b"unreadable")
    update_report("one", make_sighting(when, 1, run_no=1, row_seq=1))
    for table, column, expected in (
        ("report", "total_sales", [sales]),
        ("segments", "product_id", [1]),
    ):
        [file] = tmp_path.glob(f"out/{table}/rows/*-batch-one/*/*.parquet")
        assert read_parquet_column(file, column) == expected


def test_current_stock_upsert_is_idempotent_for_retried_batch(spark, tmp_path):
    batches = {
        "first": make_sighting("2025-06-02", 5),
        "rest": make_sighting("2025-06-02", 2),
        "late": make_sighting("2025-06-01", 50),
    }
    for batch_id in ("first", "rest", "late", "rest"):
        batch_path = write_table(
            tmp_path, "stock_history", add_row_numbers([batches[batch_id]])
        )
        stock_df = current_stock.upsert_current_stock(
            spark, batch_path, str(tmp_path), batch_id
        )
    assert collect_sorted(stock_df, "first_seen", "last_seen", "variant_qty") == [
        (parse_ts("2025-06-01"), parse_ts("2025-06-02"), 7)
    ]


def test_ordered_export_is_globally_sorted_in_filename_order(spark, tmp_path):
    rows = [
        row
        for product_id in range(30, 0, -1)
        for row in make_series("2025-06-01", range(5), product_id=product_id)
    ]
    history.export_ordered_series(
        spark,
        write_table(tmp_path, "stock_history", add_row_numbers(rows)),
        str(tmp_path / "out"),
    )
    files = sorted((tmp_path / "out").glob("**/*.parquet"))
    exported_rows = [
        (row["product_id"], row["variant_qty"])
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert (
        len(files) > 1
        and len(exported_rows) == len(rows)
        and exported_rows == sorted(exported_rows)
    )


def test_jobs_can_be_chained_via_cli(spark, tmp_path):
    csv_lines = [
        ",".join([*SNAPSHOT_HEADER, "Snapshot_Timestamp"]),
        ',bag,,10000001,True,,,2022-11-27 13:42:00+02:00,"a, b",Black ,True,9,10.0,ILS,,,,2025-06-28 21:16:00',
        ",bag,,10000001,True,,,,,Black ,True,1,20.0,ILS,,,,2025-06-29 21:16:00",
        ",bag,,10000001,True,,,,,Black ,True,3,30.0,ILS,,,,2025-06-29 21:16:00",
    ]
    (tmp_path / "all.csv").write_text("\r\n".join(csv_lines))
    cli.main(
        f"import-history-csv --csv {tmp_path}/all.csv --shop-id 3 --output {tmp_path}".split()
    )
    cli.main(
        f"publish-inventory-report --history {tmp_path}/history --output {tmp_path}/report".split()
    )
    assert read_stored_rows(
        spark, tmp_path / "report/table", "shop_id", "variant_title", "revenue"
    ) == [(3, "Black ", 150)]

    maintenance.export_table_csv(
        spark, f"{tmp_path}/history", f"{tmp_path}/csv", by_snapshot=True
    )
    assert {file.parent.name for file in tmp_path.glob("csv/shop_id=3/*/*.csv")} == {
        "snapshot_id=2025-06-28_21-16",
        "snapshot_id=2025-06-29_21-16",
    }


def test_maintenance_preserves_aggregates_and_reduces_file_count(spark, data_dir):
    result = cli.QUERIES["maintain_history_store"](spark, data_dir).toArrow()
    expected = connect_duckdb(data_dir).sql("""
        SELECT shop_id, date_trunc('month', snapshot_timestamp)::DATE AS month_start, count(*) AS stored_rows,
               count(DISTINCT snapshot_timestamp) AS snapshots, coalesce(sum(variant_qty), 0)::BIGINT AS total_qty,
               max(arrived_at) AS last_arrived_at
        FROM stock_history GROUP BY ALL
    """)
    assert_rows_equal(
        result.drop(["files_before", "files_after"]), expected.to_arrow_table()
    )
    assert (
        set(result["files_after"].to_pylist())
        == {1}
        < set(result["files_before"].to_pylist())
    )
