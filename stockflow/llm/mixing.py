"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed
word count. Output slots are assigned to sources by mapping van der Corput points through the
cumulative weights, and a source's n-th slot holds its n-th block. Any contiguous range of the mix is
therefore within a few blocks of the target proportions, and the full mix matches them to the word.

Documents, slots and sources are never collected on a single node: all ranks and running totals are
computed in blocks. Running totals read their input twice, and Spark replans a query after each
stage, so intermediate results are materialized to keep query planning memory low.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.columns import text_or_empty, integer_divide, word_count
from stockflow.operators.joins import splittable_join
from stockflow.operators.ranking import (
    SORT_BLOCK_COL,
    with_running_totals,
    with_sort_blocks,
)
from stockflow.session import materialize

# Maps a source's name and zero-based rank (code point order, nulls last) to its weight.
Weights = Callable[[Column, Column], Column]

# Approximate rows per sort block within a source, and points per range join bucket.
_SORT_ROWS = 256
_CELL_POINTS = 64


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weights:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""

    def get_weight(source: Column, _: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(default_weight)))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights from a repeating cycle to the sources in name order."""
    return lambda _, rank: F.lit([float(value) for value in cycle])[
        (rank % len(cycle)).cast("int")
    ]


@dataclass(frozen=True)
class Mix:
    """A mixing plan for ``docs``.

    ``sizes`` identifies each document by ``row``, and ``sources`` holds each source's size and target.
    ``spans`` defines the mix: ordered by ``slot, offset``, each row selects ``length`` words of document
    ``doc_id`` beginning at word ``start``. Slot numbers are increasing but not consecutive.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` per document. ``taken`` includes repeats."""
        sampled_words = self.spans.groupBy("row").agg(F.sum("length").alias("taken"))
        rows = splittable_join(
            self.sizes.join(sampled_words, "row", "left"), self.sources, ["source"]
        )
        return rows.fillna({"taken": 0}).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return each row of ``docs`` unchanged, once per epoch that samples at least half of its words."""
        key = F.struct("doc_id", "source", "text_hash").alias("key")
        spans = self.spans.join(self.sizes.select("row", "size", key), "row")
        sampled_words = spans.groupBy("row", "epoch", "size", "key").agg(
            F.sum("length").alias("taken")
        )
        epochs = sampled_words.filter(2 * F.col("taken") >= F.col("size")).select(
            "key", "epoch"
        )
        rows = self.docs.select(
            F.struct("*").alias("doc"), "doc_id", "source", _text_hash()
        ).select("doc", key)
        # Deduplicate rows and count their epochs in one aggregation so the texts are shuffled only once.
        grouped = rows.unionByName(epochs, allowMissingColumns=True).groupBy("key")
        copy_counts = grouped.agg(
            F.first("doc", ignorenulls=True).alias("doc"),
            F.count("epoch").alias("copies"),
        )
        selected = copy_counts.filter(F.col("doc").isNotNull() & (F.col("copies") > 0))
        return selected.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select(
            "doc.*"
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``docs(doc_id, source, text)`` with ``volume`` times their total word count.

    That budget is allocated to sources by weight. Each target is capped at ``max_epochs`` times the
    source's size; the excess is redistributed by weight, or dropped if all sources are capped. Each source
    contributes its target, rounded to a whole word, and no document is sampled more than ``max_epochs`` times.

    Null is treated as a separate source. Null and blank texts have no words and are never sampled,
    nor are sources without a positive weight. Long texts span multiple blocks. Duplicate rows and
    rows with null IDs are treated as ordinary documents. Other columns are ignored, and empty input
    produces an empty mix. The result depends on the rows and ``seed``, not on the partitioning.
    """
    word_counts = docs.select(
        "doc_id", "source", _text_hash(), word_count(text_or_empty()).alias("size")
    )
    sizes = materialize(word_counts.withColumn("row", F.monotonically_increasing_id()))
    sources = materialize(
        _with_blocks(
            _compute_source_targets(sizes, weights, volume, max_epochs), block_words
        )
    )
    schedule = materialize(_schedule_blocks(sources))
    scheduled_spans = _split_into_blocks(sizes, sources, block_words, seed).join(
        schedule, ["source_no", "block"]
    )
    spans = materialize(
        scheduled_spans.select(
            "slot", "offset", "source", "doc_id", "row", "epoch", "start", "length"
        )
    )
    return Mix(
        docs, sizes, sources.select("source", "source_size", "weight", "target"), spans
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _compute_source_targets(
    sizes: DataFrame, weights: Weights, volume: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: all sources below capacity get the same words per unit of weight."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    name_order = [F.asc_nulls_last("source")]
    ranked = with_running_totals(
        with_sort_blocks(totals, name_order), [], name_order, source_no=F.lit(1)
    )
    weight = F.greatest(weights(F.col("source"), F.col("source_no") - 1), F.lit(0.0))
    weighted = ranked.select(
        "source", "source_no", "source_size", "documents", weight.alias("weight")
    )

    capacity = F.when(F.col("weight") > 0, max_epochs * F.col("source_size")).otherwise(
        0
    )
    # Sources that reach capacity last sort first, so the running totals cover those still below capacity.
    capacity_order = [
        F.try_divide(capacity, "weight").desc_nulls_last(),
        F.col("source_no"),
    ]
    sum_exprs = {
        "open_room": capacity,
        "open_weight": F.col("weight"),
        "words": F.col("source_size"),
    }
    bucketed = with_sort_blocks(weighted, capacity_order)
    running_totals = with_running_totals(bucketed, [], capacity_order, **sum_exprs)
    remaining_words = volume * F.col("words_total") - (
        F.col("open_room_total") - F.col("open_room")
    )
    words_per_weight = (
        running_totals.agg(F.max(F.try_divide(remaining_words, "open_weight"))).first()[
            0
        ]
        or 0.0
    )
    return bucketed.select(
        *weighted.columns,
        F.least(capacity.cast("double"), words_per_weight * F.col("weight")).alias(
            "target"
        )
    )


def _with_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota`` and its cumulative weight, measured in blocks."""
    quota = F.round("target").cast("long")
    num_blocks = integer_divide(quota + (block_words - 1), block_words)
    quotas = sources.withColumns(
        {"quota": quota, SORT_BLOCK_COL: integer_divide(F.col("source_no"), 1 << 16)}
    )
    running_totals = with_running_totals(
        quotas, [], ["source_no"], end_point=num_blocks
    )
    return running_totals.withColumn(
        "first_point", F.col("end_point") - num_blocks
    ).drop(SORT_BLOCK_COL, "end_point_total")


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a ``slot`` to every ``block`` of every source.

    The first 2^k van der Corput points, scaled by 2^k, are the bit-reversed slot numbers.
    Bit reversal is a permutation, so every source gets exactly as many slots as it has blocks.
    """
    num_blocks = sources.agg(F.max("end_point")).first()[0] or 0
    num_bits = max(num_blocks - 1, 1).bit_length()
    reversed_bits = [
        F.shiftleft(F.getbit("id", F.lit(bit)).cast("long"), num_bits - 1 - bit)
        for bit in range(num_bits)
    ]
    slots = sources.sparkSession.range(1 << num_bits).withColumn(
        "point", reduce(Column.bitwiseOR, reversed_bits)
    )
    slots = slots.withColumn("cell", integer_divide(F.col("point"), _CELL_POINTS))

    first = F.col("first_point")
    last = F.col("end_point") - 1
    point_ranges = sources.filter(first <= last).select(
        "source_no", "first_point", "end_point"
    )
    range_buckets = _explode_range(
        point_ranges,
        "cell",
        integer_divide(first, _CELL_POINTS),
        integer_divide(last, _CELL_POINTS),
    )
    assigned = slots.join(range_buckets.hint("merge"), "cell").filter(
        F.col("point").between(first, last)
    )
    assigned = assigned.select(
        "source_no",
        F.col("id").alias("slot"),
        F.shiftright("id", num_bits // 2 + 1).alias(SORT_BLOCK_COL),
    )
    ranked = with_running_totals(
        materialize(assigned), ["source_no"], ["slot"], rank=F.lit(1)
    )
    return ranked.select("source_no", (F.col("rank") - 1).alias("block"), "slot")


def _explode_range(
    rows: DataFrame, col_name: str, first: Column, last: Column, stride: int = 4096
) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last`` inclusive, spreading long ranges across tasks."""
    chunks = rows.withColumn(
        col_name, F.explode(F.sequence(first, last, F.lit(stride)))
    ).repartition(col_name)
    return chunks.withColumn(
        col_name,
        F.explode(
            F.sequence(F.col(col_name), F.least(F.col(col_name) + (stride - 1), last))
        ),
    )


def _split_into_blocks(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document spans that make up each source's blocks."""
    rows = splittable_join(
        sizes.filter(F.col("size") > 0), sources.filter(F.col("quota") > 0), ["source"]
    )
    epochs = F.sequence(
        F.lit(0), integer_divide(F.col("quota") - 1, F.col("source_size"))
    )
    sort_hash = F.xxhash64("doc_id", "text_hash", "epoch", F.lit(seed))
    # Cap the bucket count at the square root of the document count to limit both the number and size of buckets.
    num_buckets = F.ceil(F.least(F.col("documents") / _SORT_ROWS, F.sqrt("documents")))
    epoch_rows = rows.withColumn("epoch", F.explode(epochs)).withColumns(
        {"draw": sort_hash, SORT_BLOCK_COL: F.pmod(sort_hash, num_buckets)}
    )
    columns = [
        "source",
        "source_no",
        "source_size",
        "quota",
        "doc_id",
        "row",
        "size",
        "epoch",
        "draw",
        SORT_BLOCK_COL,
    ]
    materialized = materialize(epoch_rows.select(columns))
    running_totals = with_running_totals(
        materialized, ["source_no", "epoch"], ["draw", "row"], through=F.col("size")
    )

    doc_start = F.col("epoch") * F.col("source_size") + F.col("through") - F.col("size")
    doc_end = F.least(doc_start + F.col("size"), "quota")
    overlapping_blocks = F.sequence(
        integer_divide(doc_start, block_words), integer_divide(doc_end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(doc_start, block_start)
    return (
        running_totals.filter(doc_start < doc_end)
        .withColumn("block", F.explode(overlapping_blocks))
        .withColumns(
            {
                "start": span_start - doc_start,
                "offset": span_start - block_start,
                "length": F.least(doc_end, block_start + block_words) - span_start,
            }
        )
    )
