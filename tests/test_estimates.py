"""Accuracy tests for sketches, estimates and trained models."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockflow.analytics.profiles import (
    estimate_active_variants,
    build_activity_sketches,
    estimate_price_quantiles,
)
from stockflow.models.demand import smoothed_demand
from stockflow.models.features import FEATURES, build_inference_examples, split_examples
from stockflow.models.hidden_sales import hidden_sales_estimate
from stockflow.schemas import VARIANT_KEY
from stockflow.sources.tables import read_table, table_path
from tests.support import (
    assert_rows_equal,
    parse_ts,
    connect_duckdb,
    make_history_df,
    collect_sorted,
    make_series,
    make_sighting,
)


@pytest.fixture
def history(spark, data_dir):
    return read_table(spark, data_dir, "stock_history")


@pytest.fixture
def history_path(data_dir) -> str:
    return table_path(data_dir, "stock_history")


def test_distinct_counts_are_within_five_percent(history, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT shop_id, date_trunc('month', snapshot_timestamp)::DATE AS month, count(*),
               count(DISTINCT (shop_id, product_id)), count(DISTINCT (shop_id, product_id, variant_title))
        FROM stock_history WHERE product_id IS NOT NULL AND variant_title <> ''
        GROUP BY CUBE (shop_id, month) ORDER BY shop_id NULLS FIRST, month NULLS FIRST
    """)
    for actual, expected in zip(
        collect_sorted(estimate_active_variants(build_activity_sketches(history))),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(history, data_dir):
    groups = connect_duckdb(data_dir).sql("""
        SELECT variant_currency, date_trunc('month', snapshot_timestamp)::DATE, name, list(value)
        FROM (UNPIVOT stock_history ON variant_price, variant_qty) WHERE variant_currency IS NOT NULL GROUP BY ALL
    """)
    values_by_key = {tuple(key): np.array(values) for *key, values in groups.fetchall()}
    estimates = collect_sorted(estimate_price_quantiles(history))
    assert len(estimates) == 6 * len(values_by_key)
    for *key, percentile, count, estimate in estimates:
        group = values_by_key[tuple(key)]
        assert count == len(group) and estimate in group
        assert (
            100 * np.mean(group < estimate) - 0.5
            <= percentile
            <= 100 * np.mean(group <= estimate) + 0.5
        )


def test_smoothed_demand_matches_recurrence_across_epochs(spark):
    gaps = [3, 1, 190, 2, 5, 1, 1, 450, 1, 2, 140, 1, 1, 1, 1, 1]
    retention = 0.1
    days = np.cumsum([0, *gaps]).tolist()
    rows = [
        make_sighting(str(parse_ts("2020-01-01") + timedelta(day)), 900 - step**2)
        for step, day in enumerate(days)
    ]
    expected = []
    for step, gap in enumerate(gaps):
        rate = (2 * step + 1) / gap
        decay_factor = retention**gap
        expected.append(
            decay_factor * expected[-1] + (1 - decay_factor) * rate
            if expected
            else rate
        )
    actual = collect_sorted(
        smoothed_demand(make_history_df(spark, rows), retention),
        "sale_date",
        "demand_level",
    )
    assert [level for _, level in actual] == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("horizon", [14, 28])
def test_no_data_leakage_from_holdout_period(history, horizon):
    snapshot_date = F.col("snapshot_timestamp").cast("date")
    is_held_out = snapshot_date > history.select(F.max(snapshot_date)).first()[
        0
    ] - timedelta(horizon)
    perturbed_df = history.withColumn(
        "variant_qty",
        F.when(is_held_out, F.col("row_seq") % 9).otherwise(F.col("variant_qty")),
    )
    baseline = split_examples(history, horizon)
    perturbed = split_examples(perturbed_df, horizon)
    assert_rows_equal(baseline.training, perturbed.training)
    assert_rows_equal(
        baseline.test.select(*VARIANT_KEY, *FEATURES),
        perturbed.test.select(*VARIANT_KEY, *FEATURES),
    )


def test_hidden_sales_estimate_reduces_error_on_simulated_sales(spark):
    rng = np.random.default_rng(0)
    rows = []
    true_sales = defaultdict(int)
    for product_id in range(40):
        stock = 60
        quantities = []
        hourly_rate = (0.1 + product_id / 8) / 24
        for hour in range(300 * 24):
            sold = min(stock, rng.poisson(hourly_rate))
            restocked = 60 if stock < 10 and rng.random() < 1 / 72 else 0
            stock += restocked + rng.poisson(0.03 * hourly_rate) - sold
            true_sales[product_id] += sold
            if hour % 48 == 0:
                quantities.append(int(stock))
        rows += make_series("2024-01-01", quantities, days=2, product_id=product_id)
    rows += make_series("2024-01-01", [9, None, 7, 7, 1], shop_id=2, product_id=40) * 2
    *simulated_rows, never_restocked = collect_sorted(
        hidden_sales_estimate(make_history_df(spark, rows)),
        "product_id",
        "observed_sales",
        "estimated_sales",
    )
    _, observed, estimated = np.array(simulated_rows).T
    ground_truth = np.array(list(true_sales.values()))
    assert (
        np.abs(estimated - ground_truth).sum()
        < 0.3 * np.abs(observed - ground_truth).sum()
    )
    assert never_restocked == (40, 8, 8)


def test_hidden_sales_estimate_compensates_for_held_out_snapshots(history):
    def compute_sales_totals(df) -> tuple[float, float]:
        return (
            hidden_sales_estimate(df)
            .agg(F.sum("observed_sales"), F.sum("estimated_sales"))
            .first()
        )

    # Both histories must cover the same time range, because sales before or after a series are not estimated.
    snapshot_ts = F.col("snapshot_timestamp")
    variant_window = Window.partitionBy(VARIANT_KEY)
    sampled_ts = F.when(F.xxhash64(snapshot_ts) % 2 == 0, snapshot_ts)
    in_span = snapshot_ts.between(
        F.min(sampled_ts).over(variant_window), F.max(sampled_ts).over(variant_window)
    )
    observed, estimated = compute_sales_totals(
        history.withColumn("in_span", in_span).filter("in_span")
    )
    sampled_observed, sampled_estimated = compute_sales_totals(
        history.filter(sampled_ts.isNotNull())
    )
    assert sampled_observed < observed < estimated
    assert abs(sampled_estimated - estimated) < 0.5 * (observed - sampled_observed)


def test_inference_examples_include_listed_variants_during_shop_outage(spark):
    rows = make_series("2025-01-01", [9] * 60) + make_series(
        "2025-01-01", [9] * 20, shop_id=2
    )
    rows += make_series("2025-01-01", [9] * 5, shop_id=2, variant_title="Delisted")
    examples_df = build_inference_examples(make_history_df(spark, rows), 14)
    assert collect_sorted(
        examples_df, "shop_id", "variant_title", "log_days_unseen"
    ) == [
        (1, "Black", 0),
        (2, "Black", pytest.approx(np.log1p(40))),
    ]
