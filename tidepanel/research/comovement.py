"""Find groups of stocks in the same industry with correlated daily returns.

The result is exact. Each pair is compared on its overlapping dates, which can be a small part of
either series, so a whole-series signature cannot safely prune pairs. Instead, each industry is
partitioned into blocks, and each task compares one block pair (a tile) by matrix multiplication.
Computation is quadratic in industry size, but task size is fixed and pairs are never shuffled:
a tile emits one row per linked stock, with its link count and one stock it is connected to.
For very large industries, see `comovement_hashing`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tidepanel.functions.months import yearmon
from tidepanel.functions.stats import zero_if_null
from tidepanel.operators.industries import with_industry
from tidepanel.operators.panel import last_month
from tidepanel.scaling.components import connected_components
from tidepanel.scaling.joins import attach, with_group_stats
from tidepanel.scaling.tasks import pickle_by_value
from tidepanel.scaling.workspace import pin

TILE_LINKS_SCHEMA = "stock_id string, links long, anchor string"

# One stock's time series as (day numbers, daily returns).
Series = tuple[np.ndarray, np.ndarray]

_SERIES_PER_PRODUCT, _DAYS_PER_PRODUCT = 384, 2048
# Returns per block slot. Long histories count as multiple slots, which keeps tile size bounded.
_RETURNS_PER_SLOT = 1024
# Relative variance tolerance below which a series is treated as constant on the overlapping dates.
_EPSILON = 1e-12


@dataclass(frozen=True)
class LinkRule:
    """Minimum return correlation and number of overlapping dates required to link two stocks."""

    min_correlation: float = 0.7
    min_dates: int = 120


def comoving_groups(
    bars: DataFrame,
    changes: DataFrame,
    periods: DataFrame,
    rule: LinkRule = LinkRule(),
    block_size: int = 1024,
) -> DataFrame:
    """Return the `link_count`, `group_id` and `group_size` of every stock.

    Industries are assigned as of the latest month across all bars and changes. Each group is a
    connected component of the link graph, identified by its smallest `stock_id`.
    """

    def find_links(series: DataFrame) -> DataFrame:
        return find_exact_links(series, "industry_code", rule, block_size)

    return group_linked_stocks(bars, changes, periods, rule, find_links)


def find_exact_links(
    series: DataFrame, key: str, rule: LinkRule, block_size: int
) -> DataFrame:
    """Find all links between stocks with the same `key`, summarised as `TILE_LINKS_SCHEMA` rows."""

    def process_tile(tile: pa.Table) -> pa.Table:
        return summarise_links(
            tile, *find_tile_links(tile, unpack_series(tile["returns"]), rule)
        )

    slots = F.size("returns") / _RETURNS_PER_SLOT
    tiles = in_tiles(
        series.select("stock_id", key, "returns"), [key], block_size, slots
    )
    return tiles.applyInArrow(pickle_by_value(process_tile), TILE_LINKS_SCHEMA)


def group_linked_stocks(
    bars: DataFrame,
    changes: DataFrame,
    periods: DataFrame,
    rule: LinkRule,
    find_links: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Group stocks into the connected components of their link graph.

    `find_links` maps (stock_id, industry_code, returns) rows to `TILE_LINKS_SCHEMA` rows.
    """
    series = pin(_return_series(bars))
    eligible = series.filter(F.size("returns") >= rule.min_dates).drop("yearmon")
    stocks = eligible.select("stock_id", last_month(series, changes).alias("yearmon"))
    industries = pin(
        with_industry(stocks, periods).select("stock_id", "industry_code").dropna()
    )
    tile_links = pin(
        find_links(attach(eligible, industries, ["stock_id"], spread_by=["stock_id"]))
    )

    link_counts = tile_links.groupBy("stock_id").agg(F.sum("links").alias("links"))
    groups = connected_components(tile_links.select("stock_id", "anchor")).toDF(
        "stock_id", "root"
    )
    labelled = (
        series.select("stock_id")
        .join(link_counts, "stock_id", "left")
        .join(groups, "stock_id", "left")
        .select(
            "stock_id",
            zero_if_null("links").alias("link_count"),
            coalesce("root", "stock_id").alias("group_id"),
        )
    )
    with_sizes = with_group_stats(pin(labelled), ["group_id"], spread_by=["stock_id"])
    return with_sizes.select(*labelled.columns, col("group_rows").alias("group_size"))


def _return_series(bars: DataFrame) -> DataFrame:
    observation = struct(unix_date("trade_date").alias("day"), "daily_return")
    return bars.groupBy("stock_id").agg(
        yearmon(F.max("trade_date")).alias("yearmon"),
        collect_list(when(col("daily_return").isNotNull(), observation)).alias(
            "returns"
        ),
    )


def in_tiles(
    series: DataFrame, keys: Sequence[str], block_size: int, places: Column | int = 1
) -> GroupedData:
    """Hash stocks with the same `keys` into blocks and group by block pair, including self-pairs.

    `places` is the number of block slots each stock occupies. A block holds about `block_size`
    stocks, or fewer if they average more than one slot each.
    """
    total_slots = F.sum(lit(places)).alias("group_places")
    num_blocks = ceil(greatest("group_rows", "group_places") / block_size)
    return (
        with_group_stats(series, keys, total_slots, spread_by=["stock_id"])
        .withColumn("block", pmod(xxhash64("stock_id"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy(*keys, "low", "high")
    )


def unpack_series(returns: pa.ChunkedArray) -> list[Series]:
    """Unpack an Arrow `returns` column into zero-copy NumPy views, one `Series` per row."""
    series = []
    for chunk in returns.chunks:
        days, values = (field.to_numpy() for field in chunk.flatten().flatten())
        bounds = pairwise([0, *np.cumsum(chunk.value_lengths().to_numpy())])
        series += [(days[start:end], values[start:end]) for start, end in bounds]
    return series


def find_tile_links(
    tile: pa.Table, series: Sequence[Series], rule: LinkRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of both endpoints of each link. `series` is aligned with `tile`."""
    block_ids = tile["block"].to_numpy()
    left = np.flatnonzero(block_ids == tile["low"][0].as_py())
    right = np.flatnonzero(block_ids == tile["high"][0].as_py())
    rows, columns = np.nonzero(compute_link_matrix(series, left, right, rule))
    a, b = left[rows], right[columns]
    return (a[a < b], b[a < b]) if tile["low"][0] == tile["high"][0] else (a, b)


def summarise_links(tile: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Return each linked stock's link count and the smallest stock ID in its tile-local component."""
    by_id = pa.table({"code": tile["stock_id"], "row": np.arange(len(tile))}).sort_by(
        "code"
    )
    stock_ids = by_id["code"]
    ranks = np.argsort(by_id["row"].to_numpy()).astype(np.int32)
    a, b = ranks[a], ranks[b]
    degrees = np.bincount(a, minlength=len(tile)) + np.bincount(b, minlength=len(tile))
    anchors = stock_ids.take(_component_roots(a, b, len(tile)))
    return pa.table(
        {"stock_id": stock_ids, "links": degrees, "anchor": anchors}
    ).filter(degrees > 0)


def compute_link_matrix(
    series: Sequence[Series], left: np.ndarray, right: np.ndarray, rule: LinkRule
) -> np.ndarray:
    """Return the boolean adjacency matrix between the series at the `left` and `right` indices."""
    is_linked = np.zeros((len(left), len(right)), bool)
    # Correlation is shift-invariant, and centring reduces precision loss in the sums of squares.
    medians = [np.median(values) for _, values in series]

    def centre_series(rows: np.ndarray) -> list[Series]:
        return [(series[row][0], series[row][1] - medians[row]) for row in rows]

    for rows in _batch_slices(len(left), _SERIES_PER_PRODUCT):
        left_batch = centre_series(left[rows])
        for columns in _batch_slices(len(right), _SERIES_PER_PRODUCT):
            is_linked[rows, columns] = _is_correlated(
                left_batch, centre_series(right[columns]), rule
            )
    return is_linked


def _batch_slices(count: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, count, size)]


def _align_to_days(
    series: Sequence[Series], days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a validity mask and a returns matrix, both series by day. `days` must be sorted."""
    all_days, values = map(np.concatenate, zip(*series))
    # Dates not in `days` map to an overflow column, which is dropped from the result.
    column_lookup = np.full(days[-1] - days[0] + 2, len(days))
    column_lookup[days - days[0]] = np.arange(len(days))
    flat_indices = np.repeat(
        np.arange(len(series)) * (len(days) + 1), [len(d) for d, _ in series]
    )
    flat_indices += column_lookup[
        np.clip(all_days - days[0], -1, len(column_lookup) - 1)
    ]
    dtype = np.promote_types(values.dtype, np.float32)
    mask, returns = np.zeros((2, len(series), len(days) + 1), dtype)
    mask.ravel()[flat_indices], returns.ravel()[flat_indices] = 1, values
    return mask[:, :-1], returns[:, :-1]


def _distinct_days(series: Sequence[Series]) -> np.ndarray:
    """Return the distinct days across all series, using bin counts to avoid a sort."""
    all_days = np.concatenate([days for days, _ in series])
    offset = all_days.min(initial=0)
    return offset + np.flatnonzero(np.bincount(all_days - offset))


def _is_correlated(
    left: Sequence[Series], right: Sequence[Series], rule: LinkRule
) -> np.ndarray:
    days = np.intersect1d(
        _distinct_days(left), _distinct_days(right), assume_unique=True
    )
    n, sx, sy, xx, yy, xy = np.zeros((6, len(left), len(right)))
    for day_slice in _batch_slices(len(days), _DAYS_PER_PRODUCT):
        mask_x, x = _align_to_days(left, days[day_slice])
        mask_y, y = (matrix.T for matrix in _align_to_days(right, days[day_slice]))
        n += mask_x @ mask_y
        sx += x @ mask_y
        sy += mask_x @ y
        xx += x**2 @ mask_y
        yy += mask_x @ y**2
        xy += x @ y

    scaled_var_x = n * xx - sx**2
    scaled_var_y = n * yy - sy**2
    has_variance = (scaled_var_x > _EPSILON * n * xx) & (
        scaled_var_y > _EPSILON * n * yy
    )
    threshold = rule.min_correlation * np.sqrt(np.abs(scaled_var_x * scaled_var_y))
    return (n >= rule.min_dates) & has_variance & (n * xy - sx * sy >= threshold)


def _component_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Label each of `size` nodes with the smallest node in its component, given edges (a, b)."""
    labels = np.arange(size)
    while (labels[a] != labels[b]).any():
        min_labels = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, a, min_labels)
        np.minimum.at(labels, b, min_labels)
        labels = labels[labels]
    return labels
