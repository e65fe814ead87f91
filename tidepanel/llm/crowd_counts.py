"""Compute exact link counts in large clusters of similar vectors without materializing all pairs.

Members within half the threshold angle of a cluster's centroid form its *core*: by the triangle
inequality they are all linked. Only pairs with a non-core member are compared, in bounded tiles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tidepanel.llm.vectors import (
    cosine_similarities,
    normalize_rows,
    to_list_array,
    to_matrix,
)
from tidepanel.scaling.joins import attach, with_group_stats
from tidepanel.scaling.limits import get_shuffle_partitions
from tidepanel.scaling.tasks import pickle_by_value
from tidepanel.scaling.workspace import pin

_TILE_KEYS = ["crowd", "left_block", "right_block"]
_CENTROID_SAMPLE_ROWS = 128
# Safety margin that tightens the core's cosine threshold; well above any rounding error.
_TOLERANCE = 1e-6


def count_dense_cluster_links(
    members: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return (node, n_links, root) rows for the pinned `members` (crowd, node, copies, embedding).

    A node's `n_links` values sum to the total `copies` of its neighbours in its cluster. Each `root`
    is reachable from the node, and the (node, root) edges preserve the connected components.
    """

    def count_tile_links(tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(pc.equal(tile["block"], tile[side])) for side in _TILE_KEYS[1:]
        )
        is_similar = (
            cosine_similarities(
                to_matrix(left["embedding"]), to_matrix(right["embedding"])
            )
            >= threshold
        )
        nodes = (
            left
            if len(left) == len(right) == len(tile)
            else pa.concat_tables([left, right])
        )
        adjacency = np.zeros((len(nodes), len(nodes)), np.bool_)
        right_offset = len(nodes) - len(right)
        adjacency[: len(left), right_offset:] = is_similar
        adjacency[right_offset:, : len(left)] |= is_similar.T
        np.fill_diagonal(adjacency, False)
        n_links = np.einsum("ij,j->i", adjacency, nodes["copies"].to_numpy())
        roots = nodes["node"].take(find_component_roots(adjacency))
        link_counts = pa.table(
            {"node": nodes["node"], "n_links": n_links, "root": roots}
        )
        return link_counts.filter(n_links > 0)

    in_core, non_core_blocks, core_blocks = map(
        col, ["in_core", "rim_blocks", "core_blocks"]
    )
    members_with_stats = with_group_stats(
        _with_core_flag(members, threshold),
        ["crowd"],
        ceil(count_if(~in_core) / block_rows).alias("rim_blocks"),
        ceil(count_if(in_core) / block_rows).alias("core_blocks"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        F.min(when(in_core, col("node"))).alias("core_root"),
        spread_by=["node"],
    )
    bucket = pmod(
        xxhash64("node"), when(in_core, core_blocks).otherwise(non_core_blocks)
    )
    block = bucket + when(in_core, non_core_blocks).otherwise(0)
    num_paired_blocks = non_core_blocks + when(in_core, 0).otherwise(core_blocks)
    tile_links = (
        members_with_stats.filter(non_core_blocks > 0)
        .withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), num_paired_blocks - 1)))
        .select(
            *("crowd", "block", "node", "copies", "embedding"),
            least("block", "other").alias("left_block"),
            greatest("block", "other").alias("right_block"),
        )
        .repartition(get_shuffle_partitions(members.sparkSession), *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            pickle_by_value(count_tile_links), "node long, n_links long, root long"
        )
    )
    core_links = members_with_stats.filter(in_core).selectExpr(
        "node", "core_copies - copies", "core_root"
    )
    return tile_links.union(core_links)


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component; `adjacency` must be symmetric."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for start in np.flatnonzero(unvisited):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Add the `in_core` flag. Counts are exact for any centroid, so a small sample's mean is used."""

    def compute_centroid(sample: pa.Table) -> pa.Table:
        vector_sum = normalize_rows(to_matrix(sample["embedding"])).sum(
            axis=0, keepdims=True
        )
        return pa.table(
            {
                "crowd": sample["crowd"][:1],
                "centre": to_list_array(normalize_rows(vector_sum)),
            }
        )

    def compute_similarity(embeddings: pa.Array, centroids: pa.Array) -> pa.Array:
        points = normalize_rows(to_matrix(embeddings))
        centroids = to_matrix(centroids).astype(np.float64)
        width = min(points.shape[1], centroids.shape[1])
        return pa.array((points[:, :width] * centroids[:, :width]).sum(axis=1))

    centroids = pin(
        with_group_stats(members, ["crowd"], spread_by=["node"])
        .filter(
            f"node = crowd OR pmod(hash(node), group_rows) < {_CENTROID_SAMPLE_ROWS}"
        )
        .groupBy("crowd")
        .applyInArrow(
            pickle_by_value(compute_centroid), "crowd long, centre array<float>"
        )
    )
    cosine = arrow_udf(pickle_by_value(compute_similarity), "double")(
        "embedding", "centre"
    )
    return pin(
        attach(members, centroids, ["crowd"], spread_by=["node"])
        .withColumn("in_core", cosine >= math.sqrt((1 + threshold) / 2) + _TOLERANCE)
        .drop("centre")
    )
