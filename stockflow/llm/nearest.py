"""Exact top-k maximum inner product search, implemented as a Voronoi kNN join.

Based on Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). Queries
and data are partitioned by nearest pivot. A vector at distance ``d`` from pivot ``p`` scores within
``|q| d`` of ``q . p``, so compact cell summaries give a lower bound on each query's k-th best score
and, for each query group, a distance from each pivot below which vectors can be pruned. Only the
remaining vectors are replicated to the group, in tiles that each compute a local top-k. Pruning
efficiency depends on how clustered the vectors are, but the result is always exact.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.columns import deal, integer_divide
from stockflow.session import materialize, register_module_by_value

register_module_by_value(__name__)

# Maximum number of scores or distances that a task holds in memory at once.
_MAX_MATRIX_ELEMENTS = 1 << 21
# Bounds are relaxed by this fraction of the largest vector norm to allow for floating-point error.
_TOLERANCE = 1e-9


class _CellSummaries(NamedTuple):
    """Maximum pivot distance and norm per cell, plus the cells and distances of the vectors nearest each pivot."""

    radius: np.ndarray
    longest: np.ndarray
    inner_cells: np.ndarray
    inner_distances: np.ndarray


def find_top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    skip_own: bool = False,
    max_pivots: int = 1024,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` data vectors by inner product as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``vector``, an array of integers. Ranks start at 1 and ties are
    broken by ascending ``vec_id``. If there are fewer than ``k`` candidates, all are returned.
    ``skip_own`` excludes data rows with the same id as the query.

    Rows with a null id, vector or vector element are dropped. Short and empty vectors are
    zero-padded, and scores are clamped to the 64-bit range. Duplicate rows count as separate queries
    or candidates. Other columns are ignored, and the result is empty if either input is empty.

    Only ``max_pivots`` vectors and ``k + 1`` distances per pivot are collected to the driver. Each
    task holds about ``tile_rows`` queries and as many data vectors, regardless of cell skew.
    """
    queries = _filter_valid_vectors(queries)
    data = _filter_valid_vectors(data)
    pivots = _choose_pivots(data, max_pivots)
    queries = _assign_cells(queries, pivots)
    data = _assign_cells(data, pivots)

    parallelism = data.sparkSession.sparkContext.defaultParallelism
    summaries = _summarize_cells(data, len(pivots), k + skip_own)
    query_groups_df = _pack_cells(
        queries, "group", tile_rows, at_least=math.isqrt(parallelism)
    )
    data_chunks_df = _pack_cells(data, "chunk", tile_rows, at_least=parallelism)
    bounds_df = _compute_group_bounds(query_groups_df, pivots, summaries, k + skip_own)
    radii_df = data_chunks_df.groupBy("cell", "chunk").agg(
        F.max("distance").alias("radius")
    )
    routes_df = materialize(
        bounds_df.join(radii_df, "cell").filter(
            F.col("radius") >= F.col("least_distance")
        )
    )

    tile_data_df = data_chunks_df.join(routes_df, ["cell", "chunk"]).filter(
        F.col("distance") >= F.col("least_distance")
    )
    tile_queries_df = query_groups_df.join(
        routes_df.select("group", "chunk").distinct(), "group"
    )
    tile_keys = ["group", "chunk"]
    tile_queries_df, tile_data_df = (
        deal(df.select(*tile_keys, "row", "vec_id", "vector"), *tile_keys)
        for df in (tile_queries_df, tile_data_df)
    )
    local_top_k_df = (
        tile_queries_df.groupBy(tile_keys)
        .cogroup(tile_data_df.toDF(*tile_data_df.columns).groupBy(tile_keys))
        .applyInArrow(
            lambda left, right: _compute_tile_top_k(left, right, k, skip_own),
            "row long, query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    step = max(1, _MAX_MATRIX_ELEMENTS // max(n_columns, 1))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _choose_pivots(data: DataFrame, max_pivots: int) -> np.ndarray:
    """Sample distinct vectors as pivots and order them by greedy nearest-neighbour traversal."""
    sample_size = min(max_pivots, math.isqrt(data.count()) + 1)
    sample = (
        data.orderBy(F.xxhash64("vec_id", "vector"))
        .limit(sample_size)
        .toArrow()["vector"]
    )
    remaining = np.unique(_to_padded_matrix(sample, 1), axis=0).astype(float)
    pivots = [remaining[0] if len(remaining) else np.zeros(1)]
    remaining = remaining[1:]
    while len(remaining):
        nearest = np.square(remaining - pivots[-1]).sum(axis=1).argmin()
        pivots.append(remaining[nearest].copy())
        remaining = np.delete(remaining, nearest, axis=0)
    return np.array(pivots)


def _assign_cells(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add a unique ``row`` id, the Voronoi ``cell``, the ``distance`` to its pivot and the vector norm (``length``)."""

    @F.arrow_udf("cell long, distance double, length double")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        points = _to_padded_matrix(vectors, pivots.shape[1]).astype(float)
        padded_pivots = np.pad(pivots, [(0, 0), (0, points.shape[1] - pivots.shape[1])])
        half_squared_norms = np.square(padded_pivots).sum(axis=1) / 2
        batches = _row_slices(len(points), len(padded_pivots))
        cells = np.concatenate(
            [
                (points[batch] @ padded_pivots.T - half_squared_norms).argmax(axis=1)
                for batch in batches
            ]
        )
        columns = [
            cells,
            np.linalg.norm(points - padded_pivots[cells], axis=1),
            np.linalg.norm(points, axis=1),
        ]
        return pa.StructArray.from_arrays(columns, ["cell", "distance", "length"])

    assigned_df = df.withColumn("place", find_nearest_pivot("vector")).select(
        "vec_id", "vector", "place.*"
    )
    return materialize(assigned_df.withColumn("row", F.monotonically_increasing_id()))


def _summarize_cells(data: DataFrame, n_cells: int, depth: int) -> _CellSummaries:
    """Collect cell summaries, deduplicating the nearest vectors by id so a query has at most one self-match."""
    radius = np.zeros(n_cells)
    max_norms = np.zeros(n_cells)
    for cell, distance, norm in (
        data.groupBy("cell").agg(F.max("distance"), F.max("length")).collect()
    ):
        radius[cell], max_norms[cell] = distance, norm
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    ranked_df = data.select("cell", "distance", "vec_id", rank.alias("place"))
    nearest = ranked_df.filter(F.col("place") <= depth).toArrow()
    nearest = nearest.take(
        np.unique(nearest["vec_id"].to_numpy(), return_index=True)[1]
    )
    return _CellSummaries(
        radius, max_norms, nearest["cell"].to_numpy(), nearest["distance"].to_numpy()
    )


def _pack_cells(
    df: DataFrame, output_col: str, max_rows: int, at_least: int
) -> DataFrame:
    """Assign rows to evenly sized buckets, combining adjacent cells and splitting oversized ones."""
    counts = dict(df.groupBy("cell").count().collect())
    sizes = [counts.get(cell, 0) for cell in range(max(counts, default=0) + 1)]
    bucket_size = max(1, min(max_rows, math.ceil(sum(sizes) / at_least)))
    cell = F.col("cell").cast("int")
    position = F.lit(np.cumsum([0, *sizes]))[cell] + F.pmod(
        F.xxhash64("row"), F.lit(np.array(sizes))[cell]
    )
    return df.withColumn(output_col, integer_divide(position, bucket_size))


def _compute_group_bounds(
    queries: DataFrame, pivots: np.ndarray, summaries: _CellSummaries, depth: int
) -> DataFrame:
    """Compute the minimum pivot distance of a top-k candidate for each query group and unpruned cell."""
    tolerance = _TOLERANCE * (1 + summaries.longest.max())

    def compute_bounds(group: pa.Table) -> pa.Table:
        points = _to_padded_matrix(group["vector"], pivots.shape[1]).astype(float)
        # A query's norm scales all of its scores equally, so normalizing preserves the ranking.
        unit_vectors = points / np.maximum(
            np.linalg.norm(points, axis=1, keepdims=True), 1
        )
        min_distances = np.full(len(pivots), np.inf)
        for batch in _row_slices(len(points), len(pivots) * depth):
            pivot_scores = unit_vectors[batch, : pivots.shape[1]] @ pivots.T
            lower_bounds = (
                pivot_scores[:, summaries.inner_cells] - summaries.inner_distances
            )
            lower_bounds = np.pad(
                lower_bounds, [(0, 0), (depth, 0)], constant_values=-np.inf
            )
            score_threshold = (
                np.partition(lower_bounds, -depth, axis=1)[:, [-depth]] - tolerance
            )
            min_distances = np.minimum(
                min_distances,
                np.where(
                    summaries.longest >= score_threshold,
                    score_threshold - pivot_scores,
                    np.inf,
                ).min(axis=0),
            )
        cells = np.flatnonzero(min_distances <= summaries.radius)
        group_ids = pa.repeat(group["group"][0], len(cells))
        return pa.table(
            {"group": group_ids, "cell": cells, "least_distance": min_distances[cells]}
        )

    groups = deal(queries.select("group", "vector"), "group").groupBy("group")
    return groups.applyInArrow(
        compute_bounds, "group long, cell long, least_distance double"
    )


def _compute_exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute integer inner products, using a floating-point fast path when it loses no precision."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    if (
        np.abs(left_float).sum(axis=1).max() * np.abs(right_float).max(initial=0)
        < 2.0**52
    ):
        return (left_float @ right_float.T).astype(np.int64)
    int64_max = np.iinfo(np.int64).max
    return np.clip(
        left.astype(object) @ right.astype(object).T, -int64_max, int64_max
    ).astype(np.int64)


def _compute_tile_top_k(
    queries: pa.Table, data: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    """Return each query's top ``k`` matches within one tile."""
    data = data.sort_by("vec_id")
    row_ids = queries["row"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    left = _to_padded_matrix(queries["vector"])
    right = _to_padded_matrix(data["vector"])
    width = min(left.shape[1], right.shape[1])
    effective_k = min(k, len(data))
    masked_score = np.iinfo(np.int64).min

    results = [np.empty((4, 0), np.int64)]
    for batch in _row_slices(len(left) if effective_k else 0, len(right)):
        scores = _compute_exact_inner_products(left[batch, :width], right[:, :width])
        if skip_own:
            scores[query_ids[batch, None] == data_ids] = masked_score
        kth_score = np.partition(scores, -effective_k, axis=1)[:, [-effective_k]]
        above = scores > kth_score
        tied = scores == kth_score
        remaining_slots = effective_k - above.sum(axis=1, keepdims=True)
        query_indices, data_indices = np.nonzero(
            (above | tied & (tied.cumsum(axis=1) <= remaining_slots))
            & (scores != masked_score)
        )
        results.append(
            np.stack(
                [
                    row_ids[batch][query_indices],
                    query_ids[batch][query_indices],
                    data_ids[data_indices],
                    scores[query_indices, data_indices],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), ["row", "query_id", "vec_id", "score"])
