"""Boundary-case tests for the analytics queries, using histories small enough to verify by hand."""

import math
from datetime import date
from itertools import accumulate

import pytest

from stockflow.cli import QUERIES
from tests.support import (
    parse_ts,
    add_row_numbers,
    collect_sorted,
    make_series,
    make_sighting,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(
        name: str, history: list[dict], columns: str, **tables: list[dict]
    ) -> list[tuple]:
        data_dir = write_tables(
            tmp_path, stock_history=add_row_numbers(history), **tables
        )
        return collect_sorted(QUERIES[name](spark, data_dir), *columns.split())

    return run_query


def make_sales_series(
    start: str, daily_units: list[int], **columns: object
) -> list[dict]:
    return make_series(
        start,
        [1000 - total_sold for total_sold in accumulate([0, *daily_units])],
        **columns,
    )


def test_next_abc_class_starts_after_exactly_80_or_95_percent(run):
    units_by_product = {1: 15, 2: 40, 3: 40, 4: 5, 5: 0}
    history = [
        row
        for product_id, units in units_by_product.items()
        for row in make_sales_series(
            "2025-01-01", [units], product_id=product_id, variant_price=1
        )
    ]
    assert run(
        "abc_classes", history, "revenue_rank product_id cumulative_cents abc_class"
    ) == [
        (1, 2, 4000, "A"),
        (2, 3, 8000, "A"),
        (3, 1, 9500, "B"),
        (4, 4, 10000, "C"),
        (5, 5, 10000, "C"),
    ]


def test_fifo_stock_age_allocates_on_hand_units_to_newest_lots(run):
    history = make_series("2025-01-01", [10, 2, 7, 4, 7, 6], days=10) + make_series(
        "2025-01-01", [4, -1], product_id=2
    )
    assert run("stock_age", history, "age_days lot_units remaining_units") == [
        (10, 3, 3),
        (30, 5, 3),
    ]


@pytest.mark.parametrize(
    "days_after, expected",
    [(13, (14, 39, 39 / 14, False)), (14, (14, 42, 3, True)), (15, (14, 42, 3, True))],
)
def test_markdown_lift_compares_14_days_before_and_after_price_cut(
    run, days_after, expected
):
    rows = make_sales_series("2025-01-01", [50] + [1] * 14 + [3] * days_after)
    history = [
        row | {"variant_price": 10 if day < 15 else 8} for day, row in enumerate(rows)
    ]
    assert run(
        "markdown_lift", history, "cut_date units_before units_after lift is_complete"
    ) == [(date(2025, 1, 16), *expected)]


def test_month_end_valuation_forward_fills_stock_and_prices_over_missing_months(run):
    history = [
        make_sighting("2024-01-31 23:59", 2, variant_price=1.015),
        make_sighting("2024-03-01 00:00", -3),
        make_sighting("2024-03-31", 5, product_id=2),
    ]
    columns = "month_end variants unpriced_variants units_in_stock inventory_value units_oversold refund_liability"
    assert run("month_end_valuation", history, columns) == [
        (date(2024, 1, 31), 1, 0, 2, 2.02, 0, 0),
        (date(2024, 2, 29), 1, 0, 2, 2.02, 0, 0),
        (date(2024, 3, 31), 2, 1, 5, 0, -3, pytest.approx(-3.03)),
    ]


def test_restock_that_only_fills_backorders_is_immediately_sold_out(run):
    history = make_series("2025-01-01", [-2, 0, 9, 4, 0, -1, 5])
    assert run(
        "restock_cycles",
        history,
        "restocked_at stock_before units_added units_sold sold_out_at next_restock_at",
    ) == [
        (
            parse_ts("2025-01-02"),
            -2,
            2,
            0,
            parse_ts("2025-01-02"),
            parse_ts("2025-01-03"),
        ),
        (
            parse_ts("2025-01-03"),
            0,
            9,
            10,
            parse_ts("2025-01-05"),
            parse_ts("2025-01-07"),
        ),
        (parse_ts("2025-01-07"), -1, 6, 0, None, None),
    ]


def test_days_of_cover_uses_28_day_window_ending_on_latest_shop_date(run):
    history = make_sales_series("2025-01-01", [944, 28] + [0] * 27)
    for product_id, quantities in {
        2: [9, 9, 6],
        3: [4, 4, 4],
        4: [4, 4, -1],
        5: [9, 1],
    }.items():
        history += make_series("2025-01-28", quantities, product_id=product_id)
    assert run(
        "days_of_cover", history, "product_id units_28d tracked_days days_of_cover"
    ) == [
        (1, 28, 28, 28),
        (2, 3, 2, 4),
        (3, 0, 2, None),
        (4, 5, 2, 0),
    ]


def test_dead_stock_requires_at_least_60_idle_days(run):
    history = [
        make_sighting("2025-01-01", 9, product_id=product_id, variant_price=2.5)
        for product_id in range(1, 6)
    ]
    history += [
        make_sighting("2025-01-30 23:59", 4),
        make_sighting("2025-01-31", 4, product_id=2),
        make_sighting("2025-01-02", 0, product_id=4),
    ]
    history += [
        make_sighting("2025-03-31", qty, product_id=product_id)
        for product_id, qty in enumerate([4, 4, 9, 0], 1)
    ]
    assert run(
        "dead_stock", history, "product_id last_sold_at idle_days tied_value"
    ) == [
        (1, parse_ts("2025-01-30 23:59"), 60, 10),
        (3, None, 89, 22.5),
    ]


def test_median_price_averages_middle_values_for_even_shop_count_despite_duplicates(
    run,
):
    offers = [
        (1, 10, "ILS"),
        (1, 10, "ILS"),
        (1, 99, "ILS"),
        (2, 10, "ILS"),
        (3, 15, "ILS"),
        (4, 40, "ILS"),
        (5, 1, "USD"),
    ]
    history = [
        make_sighting(
            "2025-01-01",
            1,
            shop_id=shop_id,
            variant_price=price,
            variant_currency=currency,
            product_title_he=f"Day{' ' * shop_id}BAG",
        )
        for shop_id, price, currency in offers
    ]
    assert run(
        "cross_shop_prices",
        history,
        "shop_id title_key shop_count median_price price_rank",
    ) == [
        (shop_id, "day bag", 4, 12.5, rank)
        for shop_id, rank in enumerate([1, 1, 3, 4], 1)
    ]


def test_price_elasticity_uses_only_within_variant_variation(run):
    history = []
    for product_id, (units, prices) in enumerate(
        [([7, 1], [1, 2]), ([399, 99], [50, 100]), ([1, 80], [5, 5])]
    ):
        rows = make_sales_series("2025-01-01", units, product_id=product_id)
        history += [
            row | {"variant_price": price} for row, price in zip(rows, [None, *prices])
        ]
    expected_slope = math.log(2 / 8) / math.log(2)
    assert run("price_elasticity", history, "variants observations elasticity") == [
        (2, 4, pytest.approx(expected_slope))
    ]


def test_sales_anomaly_requires_10_days_with_sales_and_score_above_5(run):
    history = make_sales_series("2025-01-01", [2, 2, 2, 2, 2, 0, 4, 4, 4, 8, 9])
    history += make_sales_series("2025-01-01", [1] * 8 + [500], product_id=2)
    assert run(
        "sales_anomalies",
        history,
        "product_id units_sold median_units median_deviation score",
    ) == [(1, 9, 3, 1, 6)]


def test_gap_adjusted_weekday_sales_preserve_total_booked_units(run):
    history = make_series("2025-01-06", [18, 0], days=9)
    weekdays_covered_once = [
        (weekday, 0, 2, 1)
        for weekday in ("Friday", "Monday", "Saturday", "Sunday", "Thursday")
    ]
    assert run(
        "gap_adjusted_weekday_sales",
        history,
        "weekday_name booked_units spread_units covered_days",
    ) == [
        *weekdays_covered_once,
        ("Tuesday", 0, 4, 2),
        ("Wednesday", 18, 4, 2),
    ]


def test_late_snapshot_restates_own_and_next_date_but_not_new_dates(run):
    incoming_rows = [
        make_sighting("2025-01-02", 1, run_no=1),
        make_sighting("2025-01-02", 7, run_no=2),
        make_sighting("2025-01-09", 0, run_no=1),
    ]
    history = make_series("2025-01-01", [10, 5, 4], days=2)
    columns = "sale_date units_before units_after correction"
    assert run(
        "restated_daily_sales",
        history,
        columns,
        incoming_snapshots=add_row_numbers(incoming_rows) * 2,
    ) == [
        (date(2025, 1, 2), 0, 3, 3),
        (date(2025, 1, 3), 5, 2, -3),
    ]


def test_survival_curve_censors_ongoing_stockouts_and_excludes_unknown_starts(run):
    quantity_series = [
        [5, 0, 5],
        [5, 0, 0],
        [5, 0, 0, 5],
        [5, 0, -1, 0, 5],
        [0, 5],
        [5, 0],
    ]
    history = [
        row
        for product_id, quantities in enumerate(quantity_series)
        for row in make_series("2025-01-01", quantities, product_id=product_id)
    ]
    assert run(
        "restock_wait_curve",
        history,
        "wait_days at_risk restocked unfinished still_out_share",
    ) == [
        (0, 5, 0, 1, 1),
        (1, 4, 1, 1, 0.75),
        (2, 2, 1, 0, 0.375),
        (3, 1, 1, 0, 0),
    ]


def test_chained_price_index_uses_only_like_for_like_quotes(run):
    quotes = [
        (1, 1, 10, "ILS"),
        (1, 2, 20, "ILS"),
        (1, 4, 99, "ILS"),
        (2, 1, 1, "ILS"),
        (2, 2, 8, "ILS"),
    ]
    quotes += [
        (3, 1, 5, "USD"),
        (3, 2, 50, "ILS"),
        (4, 2, 1000, "ILS"),
        (5, 1, 0, "ILS"),
    ]
    history = [
        make_sighting(
            f"2025-0{month}-28",
            1,
            product_id=product_id,
            variant_price=price,
            variant_currency=currency,
        )
        for product_id, month, price, currency in quotes
    ]
    assert run(
        "chained_price_index",
        history,
        "month_start segment quoted_variants matched_variants price_index",
    ) == [
        (date(2025, month, 1), "(none)", quoted, matched, pytest.approx(price_index))
        for month, (quoted, matched, price_index) in enumerate(
            [(3, 0, 100), (4, 2, 400), (0, 0, 400), (1, 0, 400)], 1
        )
    ]
