"""K-means clustering of liquidity profiles.

Clusters are initialised from equal-width bins of one feature and can only improve from there, so
no random seed is needed and cluster labels are stable across runs. To reduce passes over the data,
k-means first runs on the cell means of a coarse grid, then on the full dataset until convergence.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    get,
    lit,
    sqrt,
    struct,
    when,
)

from tidepanel.columns import STOCK_MONTH_KEYS
from tidepanel.functions.vectors import squared_distance

# Stop iterating once at most this fraction of the points would be reassigned.
_CONVERGENCE_THRESHOLD = 0.01


def cluster_profiles(
    points: DataFrame, features: Sequence[str], order_by: str, k: int = 5
) -> DataFrame:
    """Assign each stock-month a `cluster_id` and compute its `distance` from the cluster mean.

    `points` must be materialised, with `features` in (-1, 1). Clusters are numbered by their mean
    of the `order_by` feature. There are fewer than `k` clusters only if there are fewer than `k`
    distinct points.
    """
    order_index = list(features).index(order_by)
    centres = _init_centres(points, features, order_index, k)
    if len(centres) == 0:
        return points.selectExpr(*STOCK_MONTH_KEYS, "0 AS cluster_id", "0D AS distance")

    centres, means = _run_kmeans(points, features, centres, k)
    cluster_ids = np.argsort(np.argsort(means[:, order_index], kind="stable")).tolist()
    return points.withColumn("nearest", _nearest_centre(features, centres)).select(
        *STOCK_MONTH_KEYS,
        get(lit(cluster_ids), "nearest").alias("cluster_id"),
        sqrt(get(_squared_distances(features, means), "nearest")).alias("distance"),
    )


def _init_centres(
    points: DataFrame, features: Sequence[str], order_index: int, k: int
) -> np.ndarray:
    """Run weighted k-means on a grid of `k` bins per feature, which bounds the rows collected."""
    bins = [floor((col(name) + 1) / 2 * k) for name in features]
    cells = points.groupBy(*bins).agg(count("*"), *map(avg, features)).collect()
    if not cells:
        return np.empty((0, len(features)))
    grid = np.array(sorted(cells), dtype=float)
    labels, weights, means = (
        grid[:, order_index],
        grid[:, len(features)],
        grid[:, len(features) + 1 :],
    )
    inertia = np.inf
    while True:
        masks = [labels == label for label in np.unique(labels)]
        centres = np.array(
            [np.average(means[m], axis=0, weights=weights[m]) for m in masks]
        )
        distances = ((means[:, None] - centres) ** 2).sum(axis=2)
        labels, prev_inertia, inertia = (
            distances.argmin(axis=1),
            inertia,
            weights @ distances.min(axis=1),
        )
        if inertia >= prev_inertia:
            return centres


def _run_kmeans(
    points: DataFrame, features: Sequence[str], centres: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the centres used for assignment and the cluster means."""
    means, _ = _kmeans_step(points, features, centres, centres)
    while True:
        if (
            len(means) < k
            and (outlier := _find_farthest_point(points, features, centres)) is not None
        ):
            centres = np.vstack([means, outlier])
            means, _ = _kmeans_step(points, features, centres, centres)
            continue
        next_means, reassigned_fraction = _kmeans_step(points, features, means, centres)
        if reassigned_fraction <= _CONVERGENCE_THRESHOLD and len(means) == len(centres):
            return centres, means
        centres, means = means, next_means


def _kmeans_step(
    points: DataFrame,
    features: Sequence[str],
    centres: np.ndarray,
    prev_centres: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Assign points to `centres`; return non-empty cluster means and the fraction reassigned."""
    reassigned_count = count_if(
        col("nearest") != _nearest_centre(features, prev_centres)
    )
    clusters = (
        points.withColumn("nearest", _nearest_centre(features, centres))
        .groupBy("nearest")
        .agg(count("*"), reassigned_count, *map(avg, features))
    )
    cluster_stats = np.array(sorted(clusters.collect()), dtype=float)
    return cluster_stats[:, 3:], cluster_stats[:, 2].sum() / cluster_stats[:, 1].sum()


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> list[float] | None:
    """Return the point farthest from its centre among clusters with multiple distinct points."""
    point = array(*features)
    candidate = struct(array_min(_squared_distances(features, centres)), point)
    clusters = points.groupBy(_nearest_centre(features, centres)).agg(
        when(F.min(point) < F.max(point), F.max(candidate)).alias("candidate")
    )
    (farthest,) = clusters.agg(F.max("candidate")).first()
    return farthest[1] if farthest else None


def _squared_distances(features: Sequence[str], centres: np.ndarray) -> Column:
    return array(*[squared_distance(features, centre) for centre in centres])


def _nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    distances = _squared_distances(features, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
