"""Approximate nearest neighbours by liquidity within each month, linear in the number of stocks.

Each month's points are sorted along a Z-order curve and partitioned into blocks that are searched
independently. Nearby points can fall on opposite sides of a discontinuity in the curve, so the
search is repeated on shifted curves (Chan, 1998) and the closest candidates are kept. Recall is
about 99%.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from tidepanel.columns import STOCK_MONTH_KEYS
from tidepanel.functions.stats import int_divide
from tidepanel.scaling.ranks import with_ranks
from tidepanel.scaling.tasks import to_matrix, pickle_by_value

_NUM_CURVES = 5
# Z-order values must be exactly representable as doubles.
_CURVE_BITS = 50
_CANDIDATES_SCHEMA = "stock_id string, yearmon int, finds array<struct<distance: double, neighbour_id: string>>"


def find_nearest_neighbours(
    points: DataFrame, feature_cols: Sequence[str], k: int = 5, block_size: int = 256
) -> DataFrame:
    """Find the approximate `k` nearest other stocks for each stock-month.

    `points` should be pinned, and the values of `feature_cols` must lie in (-1, 1).
    """

    def search_block(block: pa.Table) -> pa.Table:
        indices, distances = _find_k_nearest(to_matrix(block.select(feature_cols)), k)
        stock_ids = block["stock_id"].combine_chunks().take(indices.ravel())
        neighbours = pa.StructArray.from_arrays(
            [distances.ravel(), stock_ids], ["distance", "neighbour_id"]
        )
        offsets = np.arange(len(block) + 1) * indices.shape[1]
        neighbour_lists = pa.ListArray.from_arrays(offsets, neighbours)
        return block.select(STOCK_MONTH_KEYS).append_column("finds", neighbour_lists)

    candidates = array_distinct(flatten(collect_list("finds")))
    return (
        _assign_blocks(
            points.select(*STOCK_MONTH_KEYS, *feature_cols), feature_cols, block_size
        )
        .groupBy("yearmon", "curve", "block")
        .applyInArrow(pickle_by_value(search_block), _CANDIDATES_SCHEMA)
        .groupBy(*STOCK_MONTH_KEYS)
        .agg(F.slice(sort_array(candidates), 1, k).alias("best"))
        .select(*STOCK_MONTH_KEYS, posexplode("best"))
        .selectExpr(
            *STOCK_MONTH_KEYS,
            "pos + 1 AS neighbour_rank",
            "col.neighbour_id",
            "col.distance",
        )
    )


def _assign_blocks(
    points: DataFrame, feature_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Replicate each point per `curve` and assign a `block` of one to two times `block_size` rows."""
    # Coordinates are scaled to half of each axis, leaving the other half for the shifts.
    bits = _CURVE_BITS // len(feature_cols)
    axes = {
        f"axis{axis}": expr(
            f"bigint((({name} + 1) / 2 + curve / {_NUM_CURVES}) * {2 ** (bits - 1)})"
        )
        for axis, name in enumerate(feature_cols)
    }
    with_z_order = (
        points.withColumn("curve", explode(lit(list(range(_NUM_CURVES)))))
        .withColumns(axes)
        .withColumn("position", _interleave_bits(list(axes), bits))
    )
    # Spread points with the same Z-order value across their tied rank range by hash.
    rank = col("below") + pmod(xxhash64("stock_id", "curve"), col("ties"))
    num_blocks = greatest(int_divide(col("peers"), block_size), lit(1))
    return with_ranks(with_z_order, ["yearmon", "curve"], "position").select(
        *points.columns,
        "curve",
        int_divide(rank * num_blocks, col("peers")).alias("block"),
    )


def _interleave_bits(axes: list[str], bits: int) -> Column:
    terms = [
        f"shiftleft(shiftright({name}, {bit}) & 1, {bit * len(axes) + axis})"
        for bit in range(bits)
        for axis, name in enumerate(axes)
    ]
    return expr(" | ".join(terms))


def _find_k_nearest(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of each point's `k` nearest other points."""
    k = min(k, len(points) - 1)
    partial_sq_distances = (points**2).sum(axis=1) - 2 * points @ points.T
    np.fill_diagonal(partial_sq_distances, np.inf)
    indices = np.argpartition(partial_sq_distances, k, axis=1)[:, :k]
    return indices, np.linalg.norm(points[indices] - points[:, None], axis=2)
