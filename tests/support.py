"""Helpers for building test data and comparing results."""

import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockflow.definitions import load_sql_definitions
from stockflow.schemas import TABLES
from stockflow.sources.tables import table_path

SQL_DEFINITIONS = load_sql_definitions()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        conn.read_parquet(table_path(data_dir, name)).create_view(name)
    return conn


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(struct_type, records), struct_type)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def write_table(folder: Path, name: str, rows: list[dict]) -> str:
    """Write one input table to a new Parquet file in ``folder`` and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    path = str(folder / f"{name}-{uuid.uuid4().hex}.parquet")
    pq.write_table(make_arrow_table(TABLES[name], rows), path)
    return path


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_sighting(timestamp: str, qty: int | None, **overrides: object) -> dict:
    """Build a stock history row, defaulting to variant ``Black`` of product 1 in shop 1."""
    defaults = {
        "shop_id": 1,
        "product_id": 1,
        "variant_title": "Black",
        "arrived_at": parse_ts(timestamp),
    }
    return {
        **defaults,
        "snapshot_timestamp": parse_ts(timestamp),
        "variant_qty": qty,
        **overrides,
    }


def make_series(
    start: str, quantities: Iterable[int | None], days: float = 1, **overrides: object
) -> list[dict]:
    """Build stock history rows for one variant, spaced ``days`` apart."""
    steps = enumerate(quantities)
    return [
        make_sighting(
            str(parse_ts(start) + timedelta(days=days * step)), qty, **overrides
        )
        for step, qty in steps
    ]


def make_history_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, TABLES["stock_history"], add_row_numbers(rows))


def add_row_numbers(rows: Iterable[dict], column: str = "row_seq") -> list[dict]:
    """Return the rows with 1-based row numbers in ``column``, preserving any existing values."""
    return [{column: row_number, **row} for row_number, row in enumerate(rows, 1)]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    table = df.select(*columns or df.columns).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    if isinstance(expected, list):
        assert not expected or set(expected[0]) == set(schema.names)
        expected = pa.Table.from_pylist(expected, schema)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows

    float_columns = [field.name for field in schema if pa.types.is_floating(field.type)]
    order_by = ", ".join(
        f'"{name}"'
        for name in sorted(schema.names, key=lambda name: name in float_columns)
    )
    actual, expected = (
        duckdb.from_arrow(table.cast(schema)).order(order_by).to_arrow_table()
        for table in (actual, expected)
    )
    for name in schema.names:
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist()
            ):
                assert (
                    actual_row[name] == expected_row[name]
                ), f"{name}: {actual_row} != {expected_row}"
