"""Assign vectors to overlapping, size-bounded shards so that near neighbours usually share one.

An oversized shard is clustered on a bounded sample, and each of its vectors is assigned to several
of the nearest centroids. This repeats until every shard fits the limit, regardless of data density.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, lit, pmod, xxhash64

from tidepanel.llm.vectors import normalize_rows, to_matrix
from tidepanel.scaling.joins import attach
from tidepanel.scaling.tasks import pickle_by_value
from tidepanel.scaling.workspace import pin

SHARD_KEYS = ["label", "shard"]

_PIECE_KEYS = [*SHARD_KEYS, "piece"]
_MAX_CENTROIDS = 256
_KMEANS_ITERATIONS = 4


def assign_overlapping_shards(
    nodes: DataFrame,
    threshold: float,
    shard_rows: int,
    overlap: int,
    sample_rows: int,
    seed: int,
) -> DataFrame:
    """Expand the pinned `nodes` (label, node, embedding, ...) to one row per assigned `shard`.

    Each shard has a single label and at most `shard_rows` rows. Every split replicates its rows
    `overlap` times and is fitted on a sample of about `sample_rows` rows.
    """

    def fit_centroids(sample: pa.Table) -> pa.Table:
        target_clusters = math.ceil(
            1.5 * overlap * sample["count"][0].as_py() / shard_rows
        )
        points = normalize_rows(to_matrix(shuffled(sample)["embedding"]))
        centroids = compute_centroids(
            points, max(min(target_clusters, _MAX_CENTROIDS), 4 * overlap)
        )
        return sample.select(SHARD_KEYS)[:1].append_column(
            "centres", pa.array([list(centroids)])
        )

    pending = nodes.withColumn("shard", xxhash64(lit(seed)))
    completed = []
    schema = pending.schema
    for level in itertools.count():
        oversized = pin(
            pending.groupBy(*SHARD_KEYS).count().filter(col("count") > shard_rows)
        )
        if oversized.isEmpty():
            return functools.reduce(DataFrame.unionByName, completed, pending)
        with_counts = attach(
            pending, oversized, SHARD_KEYS, spread_by=["node"], how="left"
        )
        completed.append(with_counts.filter(col("count").isNull()).drop("count"))
        bucket = pmod(xxhash64("node", "shard"), ceil(col("count") / sample_rows))
        bucketed = with_counts.filter(col("count").isNotNull()).withColumn(
            "piece", bucket
        )
        shard_centroids = pin(
            bucketed.filter("piece = 0")
            .groupBy(*SHARD_KEYS)
            .applyInArrow(
                pickle_by_value(fit_centroids),
                "label string, shard long, centres array<array<float>>",
            )
        )
        bucket_keys = bucketed.select(*_PIECE_KEYS).distinct().toDF(*_PIECE_KEYS)
        bucket_centroids = pin(
            attach(bucket_keys, shard_centroids, SHARD_KEYS, spread_by=["piece"])
        )
        assign_shards = _make_shard_assigner(schema.names, threshold, overlap, level)
        pending = pin(
            bucketed.groupBy(*_PIECE_KEYS)
            .cogroup(bucket_centroids.groupBy(*_PIECE_KEYS))
            .applyInArrow(assign_shards, schema)
        )


def compute_centroids(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return the global mean, then `num_clusters` k-means centroids seeded from the first points."""
    centroids = np.vstack(
        [points.mean(axis=0), points[np.arange(num_clusters) % len(points)]]
    )
    for _ in range(_KMEANS_ITERATIONS):
        membership = (
            _cluster_affinities(points, centroids).argmax(axis=1)
            == np.arange(num_clusters)[:, None]
        )
        non_empty = np.flatnonzero(membership.any(axis=1))
        weights = membership[non_empty].astype(np.float32)
        centroids[non_empty + 1] = weights @ points / weights.sum(axis=1, keepdims=True)
    return centroids


def find_medoids(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return the unique indices of the points nearest the global mean and each cluster centroid."""
    return np.unique(
        (compute_centroids(points, num_clusters) @ points.T).argmax(axis=1)
    )


def shuffled(shard: pa.Table) -> pa.Table:
    """Return a shard's rows in a pseudorandom order that is deterministic across task retries."""
    return shard.sort_by("node").take(_shard_rng(shard).permutation(len(shard)))


def _make_shard_assigner(
    columns: list[str], threshold: float, overlap: int, level: int
) -> Callable:
    def assign_shards(bucket: pa.Table, centroid_table: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("node")
        centroids = to_matrix(centroid_table["centres"][0].values)
        points = normalize_rows(to_matrix(bucket["embedding"]))
        width = min(points.shape[1], centroids.shape[1])
        points = points[:, :width]
        centroids = centroids[:, :width]
        rng = _shard_rng(bucket)
        scores = _cluster_affinities(points, centroids)
        shard_ids = rng.integers(2**63, size=scores.shape[1])
        jitter = rng.random(scores.shape)
        # Increase the jitter at each level so that even a shard with no cluster structure is split.
        scores = scores + jitter * 10.0 ** (level - 7)
        # Rank centroids that meet the threshold randomly, to balance and mix dense clusters.
        in_range = points @ normalize_rows(centroids[1:]).T >= threshold
        assignments = np.argsort(
            -np.where(in_range, scores.max() + jitter, scores), axis=1
        )[:, :overlap]
        replicated = bucket.select(columns).take(
            np.repeat(np.arange(len(bucket)), overlap)
        )
        return replicated.set_column(
            columns.index("shard"), "shard", [shard_ids[assignments.ravel()]]
        )

    return pickle_by_value(assign_shards)


def _cluster_affinities(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Project each point onto each centroid's direction, both relative to the global mean.

    Embeddings often occupy a narrow cone. With plain distance, nearly all points would be assigned
    to the centroids near its axis, and the shards would never shrink.
    """
    return (points - centroids[0]) @ normalize_rows(centroids[1:] - centroids[0]).T


def _shard_rng(shard: pa.Table) -> np.random.Generator:
    return np.random.default_rng(shard["shard"][0].as_py() % 2**64)
