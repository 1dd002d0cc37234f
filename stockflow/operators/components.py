"""Find connected components of nodes linked by shared match keys.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows and the iteration count is logarithmic
in practice. Neighbours are reduced with ``min`` rather than collected, so high-degree nodes are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.joins import splittable_join
from stockflow.session import materialize


def build_edges_by_match_key(nodes: DataFrame, match_key: list[str]) -> DataFrame:
    """Build edges from each ``node`` to the minimum node with the same ``match_key``.

    A group of n nodes produces n - 1 edges rather than one per pair.
    """
    leaders = nodes.groupBy(match_key).agg(
        F.min("node").alias("leader"), F.count("*").alias("members")
    )
    joined = splittable_join(nodes, leaders.filter(F.col("members") > 1), match_key)
    return joined.filter(F.col("node") != F.col("leader")).select("node", "leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node of its connected component, as ``leader``.

    ``edges`` has two columns of any orderable type. The result includes each leader, mapped to itself.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("leader"),
    )
    star_edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("leader")).distinct()
    )
    while not _has_converged(star_edges):
        star_edges = materialize(_small_star(_large_star(star_edges)))
    leaders = star_edges.select(F.col("leader").alias("node"), "leader").distinct()
    return star_edges.unionByName(leaders)


def flatten_components(components: DataFrame, leader_fields: list[str]) -> DataFrame:
    """Flatten each struct node and the selected fields of its leader into columns, and add ``group_size``."""
    sizes = components.groupBy("leader").agg(F.count("*").alias("group_size"))
    leader_cols = [
        F.col("leader")[name].alias(f"leader_{name}") for name in leader_fields
    ]
    return splittable_join(components, sizes, ["leader"]).select(
        "node.*", *leader_cols, "group_size"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("leader").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "leader")
    return splittable_join(edges, min_neighbours, ["leader"], "left").select(
        "node", F.coalesce("least", "leader").alias("leader")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("leader") == F.col("least"), F.col("node")).otherwise(
        F.col("leader")
    )
    joined = splittable_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), F.col("least").alias("leader")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form disjoint stars: each node either is a leader or has exactly one."""
    endpoints = edges.select(
        F.posexplode(F.array("leader", "node")).alias("follows", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.max("follows").alias("follows"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("follows") == 1) & (F.col("edges") > 1)).isEmpty()
