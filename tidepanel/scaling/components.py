"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations is logarithmic in a component's size, regardless of its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from tidepanel.scaling.joins import with_group_stats
from tidepanel.scaling.workspace import pin


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    edges = _canonicalize_edges(edges)
    while not _is_star_forest(edges):
        edges = _apply_small_star(_apply_large_star(edges))
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `root`; drop self-loops and duplicates."""
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("root")
    return pin(edges.toDF("a", "b").filter("a != b").select(*endpoints).distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "other").union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    violates_star = (count("*") > 1) & (F.min("other") < col("node"))
    nodes = _symmetrize_edges(edges).groupBy("node").agg(violates_star.alias("tangled"))
    return nodes.filter("tangled").isEmpty()


def _with_min_neighbour(neighbours: DataFrame) -> DataFrame:
    min_node = F.min(least("node", "other")).alias("lowest")
    return with_group_stats(neighbours, ["node"], min_node, spread_by=["other"])


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges))
    return _canonicalize_edges(
        neighbours.filter("other > node").select("other", "lowest")
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = _with_min_neighbour(edges.toDF("node", "other"))
    return _canonicalize_edges(
        neighbours.select(explode(array("node", "other")), "lowest")
    )
