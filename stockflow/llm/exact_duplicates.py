"""Find exact duplicate documents with a skew-safe salted aggregation, using only DataFrame operations.

Duplicates are aggregated in three stages: map-side within each task, per digest and salt, and then
across salts. The content is part of the grouping key at every stage, so a hash collision never
merges different texts. However often a text repeats, the first shuffle carries it once per task
and the second once per salt. A text with a unique digest has no duplicates, so its content does
not need to be shuffled.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.columns import WHITE_SPACE, text_or_empty
from stockflow.llm.sieve import BloomFilter
from stockflow.operators.joins import splittable_join
from stockflow.session import materialize

Transform = Callable[[Column], Column]

NUM_SALTS = 64

_TEXT_KEY = ["digest", "rival_content"]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def sha256(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded content."""
    return F.unhex(F.sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Transform = without_white_space,
    digest: Transform = sha256,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, digest`` for each row of ``docs(doc_id, text)``.

    Texts that are equal after ``normalize`` form a group. The longest original text is kept, with ties
    broken by lowest ``doc_id`` (nulls last). Null text is treated as empty, and all empty texts form one
    group. Identical rows are counted separately, and exactly one row per group is ``kept``. Texts are
    compared in full regardless of length, other columns are ignored, and empty input produces no rows.
    """
    rows, canonical = _select_canonical_rows(
        docs.select("doc_id", "text"), normalize, digest, salts
    )
    matched = splittable_join(rows.drop("row"), canonical, _TEXT_KEY)
    is_first_copy = (
        F.row_number().over(Window.partitionBy(*_TEXT_KEY, "claim").orderBy("claim"))
        == 1
    )
    return matched.select(
        "claim.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("claim") == F.col("winner")) & is_first_copy).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Transform = without_white_space,
    digest: Transform = sha256,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, preserving all columns regardless of name."""
    rows, canonical = _select_canonical_rows(docs, normalize, digest, salts)
    join_keys = [*_TEXT_KEY, "claim"]
    matched = rows.filter("contested").join(
        canonical.withColumnRenamed("winner", "claim"), join_keys, "left_semi"
    )
    return (
        rows.filter("NOT contested")
        .unionByName(matched.dropDuplicates(join_keys))
        .select("row.*")
    )


def _select_canonical_rows(
    docs: DataFrame, normalize: Transform, digest: Transform, salts: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their sort key (``claim``) and the minimum per text, both keyed by ``_TEXT_KEY``.

    ``rival_content`` is empty unless the digest has a hash collision, so rows can be joined exactly
    to their canonical row without shuffling the texts again. Rows that are not flagged ``contested``
    have a unique digest.
    """
    text = text_or_empty()
    sort_key = F.struct(
        (-F.length(text)).alias("shortness"),
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        sort_key.alias("claim"),
        normalize(text).alias("content"),
    )
    rows = rows.withColumn("digest", digest(F.col("content")))
    duplicate_digests = materialize(
        rows.groupBy("digest").count().filter(F.col("count") > 1)
    )
    rows = BloomFilter(duplicate_digests, "digest").flag(rows, "contested")

    groups = _aggregate_with_salt(
        rows.withColumn("content", F.when(F.col("contested"), F.col("content"))), salts
    )
    collision_content = (
        F.when(F.col("shared"), F.col("content")).otherwise("").alias("rival_content")
    )
    flagged_groups = groups.withColumn(
        "shared", F.count("*").over(Window.partitionBy("digest")) > 1
    )
    canonical = materialize(
        flagged_groups.select(
            "digest", collision_content, "shared", "winner", "group_size"
        )
    )

    collisions = materialize(
        canonical.filter("shared").select("digest", "shared").distinct()
    )
    keyed_rows = rows.join(collisions, "digest", "left").select(
        "row", "claim", "digest", collision_content
    )
    return keyed_rows, canonical.drop("shared")


def _aggregate_with_salt(rows: DataFrame, salts: int) -> DataFrame:
    """Compute the minimum sort key (``claim``) and the row count for each distinct content.

    All rows in a task share a salt, so the first aggregation's map-side combine deduplicates within the task.
    """
    salted = rows.withColumn("salt", F.spark_partition_id() % salts).groupBy(
        "digest", "salt", "content"
    )
    partial_aggregates = salted.agg(
        F.min("claim").alias("winner"), F.count("*").alias("copies")
    )
    by_text = partial_aggregates.repartition("digest").groupBy("digest", "content")
    return by_text.agg(
        F.min("winner").alias("winner"), F.sum("copies").alias("group_size")
    )
