"""Tests for the Voronoi k-NN join against a brute-force inner product search."""

from collections import Counter

import numpy as np
import pytest

from stockflow.llm import nearest
from stockflow.llm.nearest import find_top_inner_products
from tests.llm.texts import with_conflicting_columns
from tests.support import make_df, collect_sorted


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, vector array<long>", rows).repartition(3)
    )


def brute_force_knn(
    queries: list[tuple], data: list[tuple], k: int, exclude_self: bool
) -> Counter:
    queries, data = (
        [row for row in rows if None not in row and None not in row[1]]
        for rows in (queries, data)
    )
    neighbors = Counter()
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in data
            if not exclude_self or vec_id != query_id
        ]
        neighbors.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )
    return neighbors


@pytest.mark.parametrize("skip_own", [True, False])
def test_handles_ties_duplicates_and_edge_case_vectors(spark, skip_own):
    small_vectors = np.random.default_rng(0).integers(-2, 3, (300, 4)).tolist()
    edge_cases = [
        None,
        [1, None, 1, 1],
        [],
        [0, 0, 0, 0],
        [5],
        [1, 1, 1, 1, 9, 9],
        [2**30 + 1, 2**30 + 3, 1, 0],
    ]
    data = [
        *enumerate([*edge_cases, *small_vectors, *[[2, 2, -1, 0]] * 200]),
        (None, [9, 9, 9, 9]),
        *[(9, small_vectors[2])] * 12,
    ]
    queries = data[:40] + data[-20:-10]
    result = find_top_inner_products(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, data),
        5,
        skip_own,
        tile_rows=32,
    )
    assert Counter(collect_sorted(result)) == brute_force_knn(
        queries, data, 5, skip_own
    )


def test_pruning_limits_replication_of_clustered_data(spark, monkeypatch):
    rng = np.random.default_rng(1)
    shuffled_dfs = []
    original_deal = nearest.deal
    points = 1000 * np.eye(8)[rng.integers(8, size=2000)] + rng.normal(0, 10, (2000, 8))
    data = list(enumerate(points.astype(int).tolist()))
    monkeypatch.setattr(
        nearest,
        "deal",
        lambda df, *keys: shuffled_dfs.append(df) or original_deal(df, *keys),
    )

    result = find_top_inner_products(
        make_vectors_df(spark, data[::5]),
        make_vectors_df(spark, data),
        skip_own=True,
        tile_rows=50,
    )
    assert Counter(collect_sorted(result)) == brute_force_knn(data[::5], data, 10, True)
    num_groups = 400 // 50
    assert shuffled_dfs[-1].count() < len(data) * num_groups / 3


def test_handles_few_or_no_candidates(spark):
    two_vectors_df = make_vectors_df(spark, [(1, [1, 2]), (2, [-3, 1])])
    empty_df = make_vectors_df(spark, [])
    assert collect_sorted(
        find_top_inner_products(two_vectors_df, two_vectors_df, skip_own=True)
    ) == [(1, 1, 2, -1), (2, 1, 1, -1)]
    assert (
        find_top_inner_products(two_vectors_df, empty_df).count()
        == find_top_inner_products(empty_df, two_vectors_df).count()
        == 0
    )
