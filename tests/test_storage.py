"""Tests for stored tables, CSV exports and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from stockflow.plans.maintenance import compact_table
from stockflow.session import (
    CHECKPOINT_DIR_KEY,
    default_settings,
    create_scratch_folder,
    scratch_scope,
)
from stockflow.sources import stored
from stockflow.sources.stored import StoredTable, open_table
from stockflow.sources.tables import shop_table
from tests.support import assert_rows_equal, make_df, collect_sorted
from tests.test_scale import get_formatted_plan

SCHEMA = "key int, value string, part int"


@pytest.fixture(params=[None, "part"])
def table(spark, tmp_path, request) -> StoredTable:
    stored_table = StoredTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], request.param
    )
    stored_table.overwrite(
        make_df(spark, SCHEMA, [(1, "a", 1), (1, "b", 1), (2, "c", 2), (3, "d", 2)])
    )
    return stored_table


def values(df) -> str:
    return "".join(value for (value,) in collect_sorted(df, "value"))


def count_live_versions(table: StoredTable) -> int:
    return len({part.version for part in table.parts()})


def list_data_files(table: StoredTable) -> set[Path]:
    return set(Path(table.path).glob("**/*.parquet"))


def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, table):
    table.upsert(make_df(spark, SCHEMA, [(1, "e", 1), (4, "f", 3)]), "first")
    table.upsert(
        make_df(spark, SCHEMA, []),
        "second",
        keys=make_df(spark, "key int, part int", [(2, 2), (4, 3)]),
    )
    table.append(make_df(spark, SCHEMA, [(2, "g", 2)]))
    assert [values(table.read(before)) for before in ("first", "second", None)] == [
        "abcd",
        "cdef",
        "deg",
    ]
    assert_rows_equal(open_table(spark, table.path).read(), table.read())
    open_table(spark, table.path).compact()
    assert (values(table.read()), count_live_versions(table)) == ("deg", 1)


def test_read_by_key_drops_superseded_rows_without_extra_shuffle(spark, table):
    table.upsert(
        make_df(spark, SCHEMA, [(1, "e", 1), (4, "f", 3), (None, "x", 1)]), "first"
    )
    table.upsert(
        make_df(spark, SCHEMA, []),
        "second",
        keys=make_df(spark, "key int, part int", [(2, 2), (None, 1)]),
    )
    table.append(make_df(spark, SCHEMA, [(2, "g", 2)]))
    version_dfs = [
        table.read(before, by=["key"]) for before in ("first", "second", None)
    ]
    assert [
        get_formatted_plan(df.groupBy("key").count()).count(") Exchange")
        for df in version_dfs
    ] == [1, 1, 1]
    assert [values(df) for df in version_dfs] == ["abcd", "cdefx", "defg"]


def test_interrupted_write_is_invisible_and_retry_is_idempotent(spark, table, stop_at):
    batch_df = make_df(spark, SCHEMA, [(5, "e", 1)])
    with stop_at("rows"):
        table.append(batch_df, "batch-1")
    assert values(table.read()) == "abcd"
    table.append(batch_df, "batch-1")
    table.append(batch_df, "batch-1")
    assert values(table.read()) == "abcde"


@pytest.mark.parametrize("write, expected", [("upsert", "cdz"), ("append", "abcdxyz")])
def test_upsert_and_append_trigger_auto_compaction(
    spark, table, monkeypatch, write, expected
):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 2)
    for value in "xyz":
        getattr(table, write)(make_df(spark, SCHEMA, [(1, value, 1)]))
    assert (values(table.read()), count_live_versions(table)) == (
        expected,
        3 if table.partition_by else 2,
    )


def test_compaction_removes_superseded_and_uncommitted_files_and_keeps_batch_labels(
    spark, table, stop_at
):
    batch_df = make_df(spark, SCHEMA, [(5, "e", 1)])
    table.append(batch_df, "batch-1")
    with stop_at("rows"):
        compact_table(spark, table.path, retention=0)
    assert values(table.read()) == "abcde"

    compact_table(spark, table.path, retention=0)
    files = list_data_files(table)
    assert len(files) == (2 if table.partition_by else 1)
    table.append(batch_df, "batch-1")
    assert (
        values(compact_table(spark, table.path, retention=0)),
        list_data_files(table),
    ) == ("abcde", files)


def test_compaction_skips_parts_with_well_sized_files(spark, table):
    table.overwrite(
        spark.range(50_000, numPartitions=1).selectExpr(
            "int(id) AS key", "uuid() AS value", "1 AS part"
        )
    )
    [large_file] = Path(table.versions.newest().path).glob("**/*.parquet")
    for value in "xy":
        table.append(make_df(spark, SCHEMA, [(-1, value, 1)]))
    assert (
        compact_table(spark, table.path, file_bytes=2**20, retention=0).count()
        == 50_002
    )
    assert len(list_data_files(table) - {large_file}) == 1 and large_file.exists()


def test_compaction_merges_small_files_without_shuffle_or_sort(
    spark, table, monkeypatch
):
    table.append(make_df(spark, SCHEMA, [(5, "e", 1), (6, "f", 2)]))
    original_write = DataFrameWriter.parquet
    plans = []

    def record_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_formatted_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    assert values(compact_table(spark, table.path, retention=0)) == "abcdef"
    assert plans and not any(") Exchange" in plan or ") Sort" in plan for plan in plans)


def test_retention_keeps_previous_versions_readable(spark, table):
    previous_df = table.read()
    table.overwrite(make_df(spark, SCHEMA, [(1, "z", 1)]))
    assert (table.expire(retention=1), values(previous_df)) == ([], "abcd")


def test_state_table_rejects_mismatched_bucket_count(spark, tmp_path):
    shops_df = make_df(spark, "shop_id long", [(1,)])
    shop_table(spark, str(tmp_path), shops_df.schema, ["shop_id"], buckets=4).overwrite(
        shops_df
    )
    with pytest.raises(ValueError, match="not partitioned by"):
        shop_table(spark, str(tmp_path), shops_df.schema, ["shop_id"], buckets=5).read()


def test_append_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.append(make_df(spark, SCHEMA, []), "../elsewhere")


def test_scratch_folders_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    with default_settings(spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}):
        outer_dir = Path(create_scratch_folder(spark, "test"))
        with scratch_scope():
            scoped_dir = Path(create_scratch_folder(spark, "test"))
            assert scoped_dir.is_dir()
        assert outer_dir.is_dir() and not scoped_dir.exists()
        assert outer_dir.parent == Path(spark.conf.get(CHECKPOINT_DIR_KEY))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_default_settings_preserve_user_settings_and_reset_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    with default_settings(spark, {user_key: "77", unset_key: "1m"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("4", "1m")
    assert spark.conf.get(unset_key, None) is None
