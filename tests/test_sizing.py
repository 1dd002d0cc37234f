"""Task count scales with history size while task size stays bounded. Limits are scaled down for small test tables."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from stockflow import sizing
from stockflow.cli import QUERIES
from stockflow.operators import series as operators
from stockflow.session import default_settings
from stockflow.sources.tables import read_table, table_path
from stockflow.streaming.stock import StockAlertStream
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    make_history_df,
    add_row_numbers,
    make_series,
    make_sighting,
    write_tables,
)
from tests.test_scale import get_formatted_plan

NUM_TASKS = 12


@pytest.fixture
def large(spark, tmp_path, monkeypatch):
    """Yield a data directory whose history is sized for ``NUM_TASKS`` tasks, but which Spark alone would read in one."""
    rows = add_row_numbers(
        row
        for product_id in range(60)
        for row in make_series("2025-01-30", [9, 0, 5, -1], product_id=product_id)
    )
    late_rows = add_row_numbers([make_sighting("2025-01-30 12:00", 2, run_no=1)])
    data_dir = write_tables(
        tmp_path / "tables", stock_history=rows, incoming_snapshots=late_rows
    )
    path = Path(table_path(data_dir, "stock_history"))
    pq.write_table(pq.read_table(path), path, row_group_size=10)
    for limit_name in ("SPLIT_BYTES", "INPUT_BYTES_PER_PARTITION"):
        monkeypatch.setattr(sizing, limit_name, path.stat().st_size // NUM_TASKS)
    with default_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield data_dir


def get_series_partition_counts(steps: list[tuple[str, DataFrame]]) -> list[int]:
    """Return the partition count of each shuffle keyed by product or variant."""
    shuffle_pattern = r"hashpartitioning\((?:shop_id#\w+, )?product_id#[^)]*, (\d+)\)"
    return [
        int(count) for plan, _ in steps for count in re.findall(shuffle_pattern, plan)
    ]


def test_large_history_is_read_in_small_splits_and_preserves_user_settings(
    spark, large
):
    user_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, user_settings):
        history_df = read_table(spark, large, "stock_history")
    assert history_df.rdd.getNumPartitions() >= NUM_TASKS
    assert {
        name: history_df.sparkSession.conf.get(name) for name in user_settings
    } == user_settings
    assert (
        spark.read.parquet(table_path(large, "stock_history")).rdd.getNumPartitions()
        == 1
    )


@pytest.fixture
def small_batches(large, monkeypatch):
    """Set size limits so the inbox and log (about 15 KB combined) also require ``NUM_TASKS`` tasks."""
    monkeypatch.setattr(sizing, "SPLIT_BYTES", 20_000)
    monkeypatch.setattr(sizing, "INPUT_BYTES_PER_PARTITION", 3000)


def test_only_skewed_series_are_preaggregated_before_repartitioning(spark, monkeypatch):
    monkeypatch.setattr(operators, "CROWDED_SIGHTINGS", 10)
    skewed_rows, normal_rows = (
        make_series("2025-01-30", [3, None], product_id=product_id)
        for product_id in (1, 2)
    )
    history_df = make_history_df(spark, skewed_rows * 50 + normal_rows * 2)
    partitioned_df = operators.partition_by_series(history_df)
    assert dict(partitioned_df.groupBy("product_id").count().collect()) == {1: 2, 2: 4}
    assert_rows_equal(
        operators.compute_movement_totals(partitioned_df),
        operators.compute_movement_totals(history_df),
    )


def shuffles_directly_by_series(steps: list[tuple[str, DataFrame]]) -> bool:
    """Return whether sightings are shuffled directly by series key, without first being shuffled by snapshot."""
    shuffle_pattern = (
        r"variant_title#\w+, (snapshot_month#\w+, )?\d+\), REPARTITION_BY_COL"
    )
    return any(re.search(shuffle_pattern, plan) for plan, _ in steps)


def get_plan_tree(df: DataFrame) -> str:
    """Return the physical plan before execution, with one operator per line and the final operator first."""
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


def find_buffering_operators(plan: str) -> list[str]:
    """Return the sorts and hash aggregates that buffer one row per snapshot of each product or variant."""
    return re.findall(
        r"(Sort|HashAggregate)(?: |\(keys=)\[[^\]]*product_id#[^\]]*snapshot_timestamp#",
        plan,
    )


def sorts_after_series_shuffle(df: DataFrame) -> bool:
    """Return whether sightings are sorted only after the shuffle by series key, ignoring skewed series."""
    post_shuffle, shuffle, pre_shuffle = get_plan_tree(df).partition(
        "REPARTITION_BY_COL"
    )
    return (
        bool(shuffle)
        and set(find_buffering_operators(post_shuffle)) == {"Sort"}
        and not find_buffering_operators(pre_shuffle.partition("FileScan")[0])
    )


@pytest.mark.parametrize("crowded_above", [0, 2, 100])
def test_carried_values_are_independent_of_skew_threshold(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr(operators, "CROWDED_SIGHTINGS", crowded_above)
    rows = [
        make_sighting(
            "2025-01-30 12:00", 2, product_id=1, product_handle="old", variant_price=1.0
        ),
        make_sighting(
            "2025-01-30 12:00",
            3,
            product_id=1,
            product_handle="new",
            variant_price=None,
        ),
        make_sighting(
            "2025-01-30 12:00",
            None,
            product_id=1,
            product_handle=None,
            variant_price=None,
        ),
        make_sighting(
            "2025-01-31 12:00",
            None,
            product_id=1,
            product_handle=None,
            variant_price=4.0,
        ),
        make_sighting(
            "2025-01-30 12:00",
            7,
            product_id=2,
            product_handle="other",
            variant_price=5.0,
        ),
    ]
    carry_columns = ["product_handle", "variant_price"]
    collapsed_df = operators.collapse_snapshots(
        make_history_df(spark, rows), carry_columns
    )
    actual = sorted(
        map(
            tuple,
            collapsed_df.select(
                "product_id", "variant_qty", "source_rows", *carry_columns
            ).collect(),
        )
    )
    assert actual == [
        (1, 0, 1, None, 4.0),
        (1, 5, 3, "new", 1.0),
        (2, 7, 1, "other", 5.0),
    ]


def sorts_once(df: DataFrame) -> bool:
    """Return whether all operators after the shuffle by series key share a single sort."""
    sorts = re.findall(
        r"Sort \[[^\]]*product_id#",
        get_plan_tree(df).partition("REPARTITION_BY_COL")[0],
    )
    return sorts_after_series_shuffle(df) and len(sorts) == 1


def test_large_micro_batch_is_read_in_small_splits(spark, large, tmp_path, monkeypatch):
    inbox, partition_counts = tmp_path / "inbox", []
    inbox.mkdir()
    shutil.copy(table_path(large, "stock_history"), inbox)
    job = StockAlertStream(spark, str(inbox), str(tmp_path / "output"))
    monkeypatch.setattr(
        job,
        "apply",
        lambda batch_df, _: partition_counts.append(batch_df.rdd.getNumPartitions()),
    )
    job.run()
    assert min(partition_counts) >= NUM_TASKS
