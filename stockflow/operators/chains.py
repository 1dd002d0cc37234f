"""Traverse chains of successor pointers, for any number of chains of any length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.operators.joins import splittable_join
from stockflow.session import materialize

# Maximum number of edges per group to collect into a single row.
MAX_EDGES_IN_ROW = 1000


def follow_chains(
    starts: DataFrame,
    edges: DataFrame,
    group_cols: list[str],
    max_edges_in_row: int = MAX_EDGES_IN_ROW,
) -> DataFrame:
    """Return the nodes reachable from each start node, stopping at the end of the chain or at a cycle.

    ``starts`` has the group columns and ``start``. ``edges`` has the group columns, ``node`` and
    ``successor``, with one row per node. The result has the group columns, ``start``, ``depth``
    (0 at the start) and ``node``.

    Edges are counted per group first. Small groups are traversed within a single row. Large groups use
    pointer doubling, which takes a logarithmic number of joins and never collects a group into one row.
    """
    edge_counts = edges.groupBy(group_cols).count()
    large_groups = edge_counts.filter(F.col("count") > max_edges_in_row).select(
        group_cols
    )
    if large_groups.isEmpty():
        return _traverse_in_row(starts, edges, group_cols)

    def filter_inputs(how: str) -> tuple[DataFrame, DataFrame]:
        return splittable_join(starts, large_groups, group_cols, how), splittable_join(
            edges, large_groups, group_cols, how
        )

    small_group_paths = _traverse_in_row(*filter_inputs("left_anti"), group_cols)
    return small_group_paths.unionByName(
        _traverse_by_pointer_doubling(*filter_inputs("left_semi"), group_cols)
    )


def _traverse_in_row(
    starts: DataFrame, edges: DataFrame, group_cols: list[str]
) -> DataFrame:
    def build_state(path: Column, node: Column) -> Column:
        return F.struct(
            path.alias("path"), F.try_element_at("successors", node).alias("next")
        )

    def advance(acc: Column, _: Column) -> Column:
        is_unvisited = acc["next"].isNotNull() & ~F.array_contains(
            acc["path"], acc["next"]
        )
        return F.when(
            is_unvisited,
            build_state(F.array_append(acc["path"], acc["next"]), acc["next"]),
        ).otherwise(acc)

    successors = F.map_from_entries(F.collect_list(F.struct("node", "successor")))
    successor_maps = edges.groupBy(group_cols).agg(successors.alias("successors"))
    final_state = F.aggregate(
        F.map_keys("successors"), build_state(F.array("start"), F.col("start")), advance
    )
    path = F.coalesce(final_state["path"], F.array("start"))
    return starts.join(successor_maps, group_cols, "left").select(
        *group_cols, "start", F.posexplode(path).alias("depth", "node")
    )


def _traverse_by_pointer_doubling(
    starts: DataFrame, edges: DataFrame, group_cols: list[str]
) -> DataFrame:
    # Loop invariant: ``visited`` holds every node fewer than ``stride`` hops from a start node, and
    # ``jumps`` maps each node to the node ``stride`` hops ahead.
    visited = starts.select(
        *group_cols, "start", F.lit(0).alias("depth"), F.col("start").alias("node")
    )
    jumps = edges.select(*group_cols, "node", "successor")
    stride = 1
    while True:
        next_nodes = visited.join(jumps, [*group_cols, "node"]).select(
            *group_cols,
            "start",
            (F.col("depth") + stride).alias("depth"),
            F.col("successor").alias("node")
        )
        visits_by_node = visited.unionByName(next_nodes).groupBy(
            *group_cols, "start", "node"
        )
        visited = materialize(visits_by_node.agg(F.min("depth").alias("depth")))
        stride *= 2
        active_groups = visited.filter(F.col("depth") == stride - 1).select(group_cols)
        if active_groups.isEmpty():
            return visited.select(*group_cols, "start", "depth", "node")
        first_jump = splittable_join(
            jumps, active_groups.distinct(), group_cols, "left_semi"
        ).withColumnRenamed("successor", "via")
        second_jump = jumps.withColumnRenamed("node", "via")
        jumps = materialize(
            first_jump.join(second_jump, [*group_cols, "via"]).drop("via")
        )
