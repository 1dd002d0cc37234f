"""Test the generic operators against brute-force results, using low limits to exercise the large-data code paths."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockflow.operators.chains import follow_chains
from stockflow.operators.components import connected_components
from stockflow.operators.joins import splittable_join, tiled_join
from stockflow.operators.ranking import SORT_BLOCK_COL, with_running_totals
from stockflow.operators.similarity import find_similar_sets
from stockflow.session import default_settings
from tests.support import assert_rows_equal, make_df, collect_sorted


@pytest.mark.parametrize("max_edges_in_row", [1000, 2])
def test_follow_chains_stops_at_missing_edges_and_cycles(spark, max_edges_in_row):
    graphs = {
        "long": {node: node + 1 for node in range(130)},
        "power of two": {node: node + 1 for node in range(7)},
        "lasso": {node: node + 1 for node in range(20)} | {20: 9, 50: 3},
        "self loop": {0: 0},
        "unreached": {5: 6, 6: 7, 7: 5},
        "no edges": {},
    }
    expected = []
    for name, successors in graphs.items():
        path = [0]
        while successors.get(path[-1], 0) not in path:
            path.append(successors[path[-1]])
        expected += [(name, 0, depth, node) for depth, node in enumerate(path)]
    starts_df = make_df(
        spark, "graph string, start int", [(name, 0) for name in graphs]
    )
    edges_df = make_df(
        spark,
        "graph string, node int, successor int",
        [(name, *edge) for name in graphs for edge in graphs[name].items()],
    )
    assert collect_sorted(
        follow_chains(starts_df, edges_df, ["graph"], max_edges_in_row)
    ) == sorted(expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *[(500, leaf) for leaf in range(200, 400)]]
    edges += [tuple(rng.sample(range(600, 700), 2)) for _ in range(60)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(make_df(spark, "one int, other int", edges * 2))
    assert collect_sorted(actual_df) == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_running_totals_match_window_aggregation(spark):
    rng = random.Random(2)
    df = make_df(
        spark,
        "shop int, item int, amount long",
        [(rng.choice([1, 1, 1, 2]), item, rng.randrange(-5, 9)) for item in range(300)],
    )
    blocked_df = df.withColumn(SORT_BLOCK_COL, F.floor(F.col("item") / 7))
    window = Window.partitionBy("shop")
    expected_df = df.select(
        "item",
        F.sum("amount").over(window.orderBy("item")).alias("sum"),
        F.sum("amount").over(window).alias("sum_total"),
    )
    assert_rows_equal(
        with_running_totals(blocked_df, ["shop"], ["item"], sum=F.col("amount")).select(
            expected_df.columns
        ),
        expected_df,
    )


def test_skewed_key_is_split_when_aggregate_is_too_large_to_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(100_000).withColumn("key", F.least("id", F.lit(10_000)))
    with default_settings(spark, settings):
        joined_df = splittable_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        ).withColumn("task", F.spark_partition_id())
        assert joined_df.toPandas().groupby("task").size().max() < 30_000


def test_tiled_join_matches_inner_join_and_splits_skewed_key(spark):
    left_df = make_df(spark, "key int, a int", [(min(i, 3), i) for i in range(200)])
    right_df = make_df(spark, "key int, b int", [(min(i, 3), i) for i in range(1, 40)])
    joined_df = tiled_join(left_df, right_df, "key", tile_rows=10)
    assert_rows_equal(joined_df, left_df.join(right_df, "key"))
    assert (
        joined_df.filter("key = 3").select(F.spark_partition_id()).distinct().count()
        > 1
    )


@pytest.mark.parametrize("threshold", ["0.55", "0.7", "0.9"])
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(3)
    base_sets = [
        rng.sample(range(60), rng.choice([1, 2, 3, 5, 7, 10, 18, 24, 30, 50]))
        for _ in range(40)
    ]
    near_duplicates = (
        rng.sample(base, len(base) - rng.randrange(1 + len(base) // 3))
        + rng.sample(range(60), rng.randrange(3))
        for base in base_sets * 8
    )
    token_sets = list(enumerate({frozenset(tokens) for tokens in near_duplicates}))
    expected = [
        (id_a, id_b, len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(token_sets, 2)
        if Fraction(len(a & b), len(a | b)) >= Fraction(threshold)
    ]
    sets_df = make_df(
        spark,
        "set_id int, tokens array<int>",
        [(set_id, list(tokens)) for set_id, tokens in token_sets],
    )
    id_cols = ["set_id", "other_set_id"]
    assert (
        collect_sorted(
            find_similar_sets(sets_df, float(threshold)),
            F.least(*id_cols),
            F.greatest(*id_cols),
            "similarity",
        )
        == expected
    )
