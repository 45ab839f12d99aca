"""Iterative graph algorithms on edge tables.

Every step is an aggregation and a skew-safe join, so a node's neighbours are never collected in one task.
Each iteration is staged to truncate the lineage, and there is no limit on the number of iterations.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.operators.grouping import salted_join, union_by_name
from tapledger.sources.scratch import iterate, stage
from tapledger.sources.sizing import prefilter_by_keys, stage_for_reuse


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected components of the undirected ``edges`` (two columns), as (``node``, ``root``).

    The root is the component's smallest node and has no row of its own. Uses the large-star/small-star
    algorithm of Kiveris et al. (2014), whose iteration count grows logarithmically with path length.
    """
    canonical_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )

    def run_star_iteration(current: DataFrame) -> DataFrame | None:
        return (
            None
            if _is_star_forest(current)
            else _small_star(stage_for_reuse(_large_star(current), "large-star"))
        )

    return iterate(canonical_edges.distinct(), run_star_iteration, "components")


def find_bipartite_core(edges: DataFrame, min_degree: Mapping[str, int]) -> DataFrame:
    """Return the largest subset of the distinct ``edges`` in which each column's nodes meet their ``min_degree``.

    An initial pass over each side prunes most edges. The edge table then stays fixed: each iteration visits only the
    edges of nodes that just fell below their minimum degree, and lowers their neighbours' ``slack`` (excess degree).
    """
    sides = list(min_degree)

    def node_struct(side: str) -> Column:
        return F.struct(
            *(F.when(F.lit(name == side), F.col(name)).alias(name) for name in sides)
        )

    def filter_by_nodes(df: DataFrame, side: str, nodes: DataFrame) -> DataFrame:
        return stage(
            salted_join(df, nodes.select(side), [side], "left_semi"), "core-edges"
        )

    for side in sides:
        edges = filter_by_nodes(
            edges,
            side,
            edges.groupBy(side).count().filter(F.col("count") >= min_degree[side]),
        )
    directed = (
        edges.select(node_struct(src), node_struct(dst), F.lit(min_degree[src]))
        for src, dst in (sides, sides[::-1])
    )
    adjacency = union_by_name(
        *(df.toDF("node", "neighbour", "need") for df in directed)
    )

    def prune_low_degree_nodes(nodes: DataFrame) -> DataFrame | None:
        pruned_nodes = stage(nodes.filter("slack < 0").select("node"), "short-nodes")
        if pruned_nodes.isEmpty():
            return None
        pruned_edges = salted_join(
            prefilter_by_keys(adjacency, pruned_nodes, ["node"]),
            pruned_nodes,
            ["node"],
            "left_semi",
        )
        degree_decrements = pruned_edges.groupBy(
            F.col("neighbour").alias("node")
        ).count()
        remaining_nodes = nodes.filter("slack >= 0").join(
            degree_decrements, "node", "left"
        )
        return remaining_nodes.selectExpr("node", "slack - zeroifnull(count) AS slack")

    initial_slack = adjacency.groupBy("node").agg(
        (F.count("*") - F.min("need")).alias("slack")
    )
    core = iterate(initial_slack, prune_low_degree_nodes, "core").select("node.*")
    for side in sides:
        edges = filter_by_nodes(edges, side, core.filter(F.col(side).isNotNull()))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) > 1 AND bool_or(neighbour < node) AS is_inner"))
    )
    return nodes.filter("is_inner").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    adjacency = _symmetrize_edges(edges)
    roots = adjacency.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("root")
    )
    return salted_join(
        adjacency.filter("neighbour > node"), roots, ["node"]
    ).selectExpr("neighbour AS node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = salted_join(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()
