"""Exact Jaccard similarity join with candidate pruning.

Uses the prefix and position filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008), and the extended prefixes of Wang et al., "Can We Beat the Prefix Filtering?"
(2012). With tokens sorted by ascending frequency, the first two tokens shared by similar sets must
fall within both prefixes, so only sets that share such a token pair are compared.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.operators.joins import splittable_join, tiled_join
from stockflow.session import materialize

# Larger sets would generate too many token pairs, so they use single-token signatures.
MAX_SIZE_FOR_PAIRS = 24


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each unique pair of sets with a Jaccard similarity of at least ``threshold``.

    ``sets`` must have a ``set_id`` and an array of distinct ``tokens``, with no duplicate sets.
    The result has ``set_id``, ``other_set_id`` and ``similarity`` columns.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0.5 and at most 1.")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    sorted_sets = materialize(_sort_tokens_by_frequency(sets))
    other_sets = sorted_sets.toDF("other_set_id", "other_tokens")
    intersection_size = F.size(F.array_intersect("tokens", "other_tokens")).cast("long")
    union_size = F.size("tokens") + F.size("other_tokens") - intersection_size
    return (
        _generate_candidate_pairs(sorted_sets, min_similarity)
        .join(sorted_sets, "set_id")
        .join(other_sets, "other_set_id")
        .filter(intersection_size >= _ceil_fraction(union_size, min_similarity))
        .select(
            "set_id",
            "other_set_id",
            (intersection_size / union_size).alias("similarity"),
        )
    )


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(size * fraction)`` without floating-point rounding error."""
    return F.ceil(size.cast("long") * fraction.numerator / fraction.denominator).cast(
        "int"
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    tokens = sets.select("set_id", F.explode("tokens").alias("token"))
    tokens_with_counts = splittable_join(
        tokens, tokens.groupBy("token").count(), ["token"]
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))
    return tokens_with_counts.groupBy("set_id").agg(
        sorted_tokens["token"].alias("tokens")
    )


def _generate_candidate_pairs(
    sorted_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Generate candidate pairs of sets. The smaller set in a pair determines the signature type."""
    size = F.col("size")
    other_size = F.col("other_size")
    sized_sets = sorted_sets.withColumn("size", F.size("tokens"))
    is_large = size > MAX_SIZE_FOR_PAIRS
    overlap_with_larger = _ceil_fraction(
        size, 2 * min_similarity / (1 + min_similarity)
    )
    overlap_with_smaller = _ceil_fraction(size, min_similarity)

    smaller_signatures = _generate_prefix_signatures(
        sized_sets, overlap_with_larger, pairs=~is_large, singles=is_large
    )
    larger_signatures = _generate_prefix_signatures(
        sized_sets,
        overlap_with_smaller,
        pairs=overlap_with_smaller <= MAX_SIZE_FOR_PAIRS,
        singles=is_large,
    ).toDF("other_set_id", "other_size", "signature", "other_reach")
    min_overlap = _ceil_fraction(
        size + other_size, min_similarity / (1 + min_similarity)
    )
    return (
        tiled_join(smaller_signatures, larger_signatures, "signature")
        .filter(
            (size < other_size)
            | ((size == other_size) & (F.col("set_id") < F.col("other_set_id")))
        )
        .filter(F.least("reach", "other_reach") >= min_overlap)
        .select("set_id", "other_set_id")
        .distinct()
    )


def _generate_prefix_signatures(
    sized_sets: DataFrame, min_overlap: Column, pairs: Column, singles: Column
) -> DataFrame:
    """Hash the tokens or token pairs that can start an overlap of at least ``min_overlap`` tokens.

    ``reach`` is the upper bound on the size of an overlap that starts with the signature.
    """
    size = F.col("size")
    first_pos = F.col("first")
    second_offset = F.col("second")
    prefix_length = size - min_overlap + 1
    prefix_tokens = sized_sets.select(
        "*",
        F.posexplode(F.slice("tokens", F.lit(1), prefix_length)).alias("first", "lead"),
    )
    single_signatures = prefix_tokens.filter(singles).select(
        "set_id",
        "size",
        F.xxhash64("lead").alias("signature"),
        (size - first_pos).alias("reach"),
    )
    next_tokens = F.posexplode(
        F.slice("tokens", first_pos + 2, prefix_length - first_pos)
    ).alias("second", "follower")
    pair_signatures = (
        prefix_tokens.filter(pairs)
        .select("*", next_tokens)
        .select(
            "set_id",
            "size",
            F.xxhash64("lead", "follower"),
            size - first_pos - second_offset,
        )
    )
    return single_signatures.union(pair_signatures)
