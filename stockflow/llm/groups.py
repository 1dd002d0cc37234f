"""Apply a Python function to many small groups without a JVM-Python round trip per group."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockflow.llm.columns import deal
from stockflow.session import register_module_by_value

register_module_by_value(__name__)

_BATCH_ROWS = 4096


def map_groups(
    rows: DataFrame, key: str, func: Callable[[pa.Table], Iterable[tuple]], schema: str
) -> DataFrame:
    """Group by ``key`` and return the rows that ``func`` yields for each group. Group size must be bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(_iter_key_runs(batches, key), itemgetter(0))
        output_rows = (
            row
            for _, runs in groups
            for row in func(pa.Table.from_batches(map(itemgetter(1), runs)))
        )
        while batch := list(islice(output_rows, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*batch)), schema=arrow_schema)

    return (
        deal(rows, key).sortWithinPartitions(key).mapInArrow(process_partition, schema)
    )


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[object, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch[key])
        ends = runs.run_ends.to_pylist()
        for value, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield value, batch.slice(start, end - start)
