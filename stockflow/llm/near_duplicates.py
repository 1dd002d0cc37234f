"""Cluster near-duplicate documents using MinHash LSH with sequential Bayesian verification.

Based on Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search"
(2012). Texts whose signatures match in any band become candidates. Each candidate pair's signatures
are compared in batches, and the pair is pruned as soon as its posterior probability of reaching the
threshold is negligible. The remaining pairs are verified against their full shingle sets.

Buckets are never capped or exploded into one row per pair. Exact duplicates count as one text. The
first pass compares each text only with its bucket leaders, which resolves a large cluster of near
duplicates in linear time. The second pass takes the buckets that still span multiple components and
compares only their unconnected texts, in tiles of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.columns import text_or_empty
from stockflow.llm.exact_duplicates import sha256
from stockflow.llm.groups import map_groups
from stockflow.llm.shingles import compute_minhash_signatures, build_shingle_sets
from stockflow.llm.sieve import BloomFilter
from stockflow.llm.words import prepare_for_arrow, iter_text_slices
from stockflow.operators.components import connected_components
from stockflow.operators.joins import splittable_join
from stockflow.session import materialize, register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair exactly at the threshold shares no band with probability ``(1 - threshold ** band_rows) **
    bands`` (three in a million by default) and is pruned with probability at most ``miss_probability``.
    False negatives are far rarer for more similar pairs, and pairs below the threshold are never linked.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_rows: int = 6
    batch_hashes: int = 36
    miss_probability: float = 1e-5
    tile_texts: int = 256
    seed: int = 0

    @property
    def hashes(self) -> int:
        """Number of hashes in a MinHash signature."""
        return self.bands * self.band_rows

    def least_matches(self) -> dict[int, int]:
        """Map each cumulative hash count to the minimum matches a pair needs to avoid being pruned.

        Under a uniform prior, after m matches in n hashes the similarity reaches the threshold t
        with probability P(Binomial(n + 1, t) <= m). Pruning when this is below e drops a pair at
        the threshold with probability less than e / (1 - t) per batch.
        """
        t = self.threshold
        checkpoints = [
            *range(self.batch_hashes, self.hashes, self.batch_hashes),
            self.hashes,
        ]
        epsilon = self.miss_probability * (1 - t) / len(checkpoints)

        def compute_min_matches(n: int) -> int:
            pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            return sum(posterior < epsilon for posterior in accumulate(pmf))

        return {n: compute_min_matches(n) for n in checkpoints}


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs(doc_id, text)``.

    Texts are split on ASCII whitespace, and A to Z are lowercased. Each text is represented by its
    set of distinct shingles; a text shorter than the shingle width forms a single shingle. Two texts
    are linked if their Jaccard similarity is at least the threshold. ``component_id`` is the minimum
    ``doc_id`` in the connected component, and ``kept`` is true for rows with that id.

    Null and blank texts have no shingles and are never linked. Duplicate rows get the same result,
    rows that share only an id are evaluated independently, and a null id is kept only if its
    component has no other id. Texts are never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    clustered_df = _cluster_documents(docs, similarity)
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return clustered_df.select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, deduplicated and with all columns."""
    key_cols = ["doc_id", "digest"]
    is_kept = F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("stays")
    counts_df = (
        _cluster_documents(docs, similarity)
        .groupBy(key_cols)
        .agg(is_kept, F.count("*").alias("rows"))
    )
    duplicates_df = materialize(counts_df.filter("rows > 1 OR NOT stays"))
    candidates_df, unique_df = BloomFilter(duplicates_df, "digest").split(
        docs.select(F.struct("*").alias("row"), "doc_id", _digest())
    )
    deduped_df = splittable_join(
        candidates_df, duplicates_df.filter("NOT stays"), key_cols, "left_anti"
    ).dropDuplicates(key_cols)
    return unique_df.unionByName(deduped_df).select("row.*")


def _digest() -> Column:
    return sha256(text_or_empty()).alias("digest")


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute ``doc_id, digest, n_shingles, component_id`` for each row. Each distinct text is a graph ``node``."""
    texts_df = prepare_for_arrow(docs.select("doc_id", "text")).select("*", _digest())
    sketches_df = materialize(
        texts_df.withColumn(
            "sketch", _compute_minhash_sketch("text", similarity)
        ).select("doc_id", "digest", "sketch.*")
    )
    min_aggs = [
        F.min(name).alias(name) for name in ("doc_id", "n_shingles", "signature")
    ]
    distinct_df = (
        sketches_df.filter(F.col("n_shingles") > 0).groupBy("digest").agg(*min_aggs)
    )
    nodes = materialize(distinct_df.withColumn("node", F.monotonically_increasing_id()))
    members = _assign_bucket_leaders(nodes, similarity)
    candidates_df = _get_candidate_texts(members, nodes, texts_df)

    def verify_pairs(pairs_df: DataFrame) -> DataFrame:
        return _verify_candidate_pairs(
            splittable_join(pairs_df, candidates_df.select("node", "text"), ["node"]),
            similarity,
        )

    leaders = connected_components(
        verify_pairs(_screen_leaders(members, candidates_df, similarity))
    )
    tiles_df = _open_tiles(members, leaders, similarity.tile_texts)
    new_edges_df = materialize(
        verify_pairs(_screen_tiles(tiles_df, candidates_df, similarity))
    )
    if not new_edges_df.isEmpty():
        leaders = connected_components(leaders.union(new_edges_df))

    linked_df = candidates_df.join(leaders, "node").select("digest", "doc_id", "leader")
    component_ids_df = linked_df.groupBy("leader").agg(
        F.min("doc_id").alias("group_id")
    )
    digest_components_df = splittable_join(
        linked_df, component_ids_df, ["leader"]
    ).select("digest", "group_id")
    lookup_df = nodes.select("digest", F.col("doc_id").alias("copy_id")).join(
        digest_components_df, "digest", "left"
    )
    labelled_df = splittable_join(
        sketches_df.drop("signature"), lookup_df, ["digest"], "left"
    )
    return labelled_df.withColumn(
        "component_id", F.coalesce("group_id", "copy_id", "doc_id")
    )


def _get_candidate_texts(
    members: DataFrame, nodes: DataFrame, texts_df: DataFrame
) -> DataFrame:
    """Attach ``text`` to the nodes that share a bucket, using a Bloom filter to avoid shuffling other texts."""
    candidate_ids_df = members.select(
        F.explode(F.array("node", "head")).alias("node")
    ).distinct()
    candidates_df = materialize(nodes.join(candidate_ids_df, "node", "left_semi"))
    candidate_texts_df = (
        BloomFilter(candidates_df, "digest")
        .possible(texts_df.select("digest", "text"))
        .dropDuplicates(["digest"])
    )
    return materialize(candidates_df.join(candidate_texts_df, "digest"))


def _compute_minhash_sketch(text: str, similarity: SimilarityConfig) -> Column:
    @F.arrow_udf("n_shingles long, signature binary")
    def compute_sketch(batch: pa.Array) -> pa.Array:
        minhash_args = similarity.shingle_words, similarity.hashes, similarity.seed
        sizes, signatures = zip(
            *(
                compute_minhash_signatures(texts, *minhash_args)
                for texts in iter_text_slices(batch)
            )
        )
        signature_bytes = pa.array(
            [row.tobytes() for row in np.concatenate(signatures)], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [np.concatenate(sizes), signature_bytes], ["n_shingles", "signature"]
        )

    return compute_sketch(text)


def _assign_bucket_leaders(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``bucket, band, node, head`` for every LSH bucket member except the leader (``head``).

    The leader is the member with the largest total size across its shared buckets. This favours the
    original in a cluster of edited copies, which may all be similar to it but not to each other.
    """
    band = F.col("band")
    rows_per_band = similarity.band_rows
    bands_df = nodes.withColumn(
        "band", F.explode(F.lit(np.arange(similarity.bands, dtype=np.int32)))
    )
    bucket = F.xxhash64(
        band, F.substring("signature", band * rows_per_band + 1, rows_per_band)
    )
    bucketed_df = bands_df.select(bucket.alias("bucket"), band, "node")
    shared_buckets_df = materialize(
        bucketed_df.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members = splittable_join(
        BloomFilter(shared_buckets_df, "bucket").possible(bucketed_df),
        shared_buckets_df,
        ["bucket"],
    )
    members = materialize(
        members.withColumn("company", F.sum("count").over(Window.partitionBy("node")))
    )
    bucket_leaders_df = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("head")
    )
    non_leaders_df = splittable_join(members, bucket_leaders_df, ["bucket"]).filter(
        F.col("node") != F.col("head")
    )
    return materialize(non_leaders_df.select("bucket", "band", "node", "head"))


def _open_tiles(members: DataFrame, leaders: DataFrame, tile_texts: int) -> DataFrame:
    """Split buckets that span multiple components into tiles covering every pair of unconnected members.

    A bucket's largest component occupies the last blocks, which are never paired with each other.
    Every other block is paired with itself and with all remaining blocks.
    """
    labelled_df = members.join(leaders, "node", "left").withColumn(
        "group", F.coalesce("leader", "node")
    )
    component_sizes_df = labelled_df.groupBy("bucket", "group").count()
    block_counts_df = component_sizes_df.groupBy("bucket").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / tile_texts).alias("loose"),
        F.ceil(F.max("count") / tile_texts).alias("settled"),
    )
    n_other_blocks = F.col("loose")
    n_largest_blocks = F.col("settled")
    in_largest = F.col("group") == F.col("largest")
    block = F.when(
        in_largest, n_other_blocks + F.pmod(F.xxhash64("node"), n_largest_blocks)
    ).otherwise(F.pmod(F.xxhash64("node"), n_other_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, n_other_blocks).otherwise(n_other_blocks + n_largest_blocks)
        - 1,
    )
    replicated_df = splittable_join(
        labelled_df, block_counts_df.filter(n_other_blocks > 0), ["bucket"]
    ).withColumn("met", F.explode(paired_blocks))
    tile_key = F.concat_ws(
        "-", "bucket", F.least(block, "met"), F.greatest(block, "met")
    )
    side_flags = [
        (block <= F.col("met")).alias("left"),
        (block >= F.col("met")).alias("right"),
    ]
    return replicated_df.select(
        tile_key.alias("tile"), "band", "node", "group", *side_flags
    )


def _decode_signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
        len(column), -1
    )


def sequential_test(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: dict[int, int],
) -> np.ndarray:
    """Return the indices of the signature pairs that pass every batch. Pruned pairs skip later batches."""
    active = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    start = 0
    for end, required in min_matches.items():
        if not len(active):
            break
        matches += (
            signatures[left[active], start:end] == signatures[right[active], start:end]
        ).sum(axis=1)
        active = active[matches >= required]
        matches = matches[matches >= required]
        start = end
    return active


def _screen_leaders(
    members: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``tile, node, partners`` for the texts that may match their bucket leaders, and for those leaders."""
    min_matches = similarity.least_matches()

    @F.arrow_udf("boolean")
    def passes_sequential_test(
        node_signatures: pa.Array, leader_signatures: pa.Array
    ) -> pa.Array:
        pair_indices = np.arange(len(node_signatures))
        signatures = np.concatenate(
            [_decode_signatures(node_signatures), _decode_signatures(leader_signatures)]
        )
        return pa.array(
            np.isin(
                pair_indices,
                sequential_test(
                    signatures,
                    pair_indices,
                    pair_indices + len(node_signatures),
                    min_matches,
                ),
            )
        )

    bucket_leaders_df = nodes.select(
        F.col("node").alias("head"), F.col("signature").alias("head_signature")
    )
    pairs_df = (
        members.select("node", "head")
        .distinct()
        .join(nodes.select("node", "signature"), "node")
    )
    passed_df = splittable_join(pairs_df, bucket_leaders_df, ["head"]).filter(
        passes_sequential_test("signature", "head_signature")
    )
    adjacency_df = passed_df.groupBy(F.col("node").alias("tile")).agg(
        F.collect_list("head").alias("heads")
    )
    tile_members_df = adjacency_df.withColumn(
        "node", F.explode(F.array_append("heads", F.col("tile")))
    )
    return tile_members_df.select(
        "tile",
        "node",
        F.when(F.col("node") == F.col("tile"), F.col("heads")).alias("partners"),
    )


def _screen_tiles(
    tiles_df: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``tile, node, partners`` for texts in unpruned pairs. A pair is emitted only for its first shared band."""
    min_matches = similarity.least_matches()

    def screen_tile(tile: pa.Table) -> Iterator[tuple[str, int, list[int]]]:
        column_names = ("node", "group", "n_shingles", "left", "right")
        ids, components, sizes, on_left, on_right = (
            tile[name].to_numpy() for name in column_names
        )
        candidate_mask = (
            on_left[:, None]
            & on_right
            & (components[:, None] != components)
            & (~on_left | (ids[:, None] < ids))
        )
        candidate_mask &= np.minimum.outer(
            sizes, sizes
        ) + 1 > similarity.threshold * np.maximum.outer(sizes, sizes)
        left, right = np.nonzero(candidate_mask)
        signatures = _decode_signatures(tile["signature"])
        passed = sequential_test(signatures, left, right, min_matches)
        earlier_bands = signatures.reshape(len(ids), similarity.bands, -1)[
            :, : tile["band"][0].as_py()
        ]
        passed = passed[
            ~(earlier_bands[left[passed]] == earlier_bands[right[passed]])
            .all(axis=2)
            .any(axis=1)
        ]
        left, right = left[passed], right[passed]
        for index in np.union1d(left, right) if len(passed) else ():
            yield tile["tile"][0].as_py(), int(ids[index]), ids[
                right[left == index]
            ].tolist()

    tile_members_df = tiles_df.join(
        nodes.select("node", "n_shingles", "signature"), "node"
    )
    return map_groups(
        tile_members_df,
        "tile",
        screen_tile,
        "tile string, node long, partners array<long>",
    )


def _verify_candidate_pairs(
    candidates_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges for the candidate pairs whose exact Jaccard similarity meets the threshold.

    Pairs that are already connected within a tile are skipped, so each tile returns fewer edges
    than it has texts.
    """
    threshold = Fraction(str(similarity.threshold))

    def verify_tile(tile: pa.Table) -> Iterator[tuple[int, int]]:
        ids = tile["node"].to_pylist()
        shingle_sets = dict(
            zip(
                ids,
                build_shingle_sets(
                    tile["text"].combine_chunks(), similarity.shingle_words
                ),
            )
        )
        components = {node: {node} for node in ids}
        for node, partners in zip(ids, tile["partners"].to_pylist()):
            for partner in partners or ():
                if partner not in components[node]:
                    intersection_size = len(
                        np.intersect1d(
                            shingle_sets[node],
                            shingle_sets[partner],
                            assume_unique=True,
                        )
                    )
                    if intersection_size >= threshold * (
                        len(shingle_sets[node])
                        + len(shingle_sets[partner])
                        - intersection_size
                    ):
                        merged = components[node] | components[partner]
                        components.update(dict.fromkeys(merged, merged))
                        yield node, partner

    return map_groups(candidates_df, "tile", verify_tile, "node long, partner long")
