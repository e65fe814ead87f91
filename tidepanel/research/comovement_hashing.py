"""Approximate comoving groups, with high recall, for industries too large to compare all pairs.

Return series are bucketed by random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002) in
multiple independent tables, and only stocks that share a bucket are compared. To reduce shuffle
size, buckets receive sketches of two bytes per return. Stocks whose sketches meet a relaxed
threshold are clustered, and the full series are compared exactly within each cluster, so there are
no false positives.

The theoretical collision probability gives the number of tables needed for complete series, but
partially overlapping series collide less often. A bounded sample of probe stocks is therefore
compared with its whole industry, and enough tables are used to recover nearly all probe links too.
Each industry uses the cheapest qualifying parameters, which is a single bucket for small ones.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from tidepanel.research.comovement import (
    TILE_LINKS_SCHEMA,
    LinkRule,
    Series,
    find_exact_links,
    group_linked_stocks,
    in_tiles,
    compute_link_matrix,
    summarise_links,
    find_tile_links,
    unpack_series,
)
from tidepanel.scaling.components import connected_components
from tidepanel.scaling.joins import attach, with_group_stats
from tidepanel.scaling.tasks import pickle_by_value
from tidepanel.scaling.workspace import pin

_TABLES, _BITS = 256, 15
_MIN_BITS = 2
_SERIES_PER_PRODUCT, _DAYS_PER_PRODUCT = 1024, 256
# Number of sketches that fit within the memory of one full series.
_SKETCHES_PER_SERIES = 4
# Correlation tolerance, well above the error introduced by rounding to float16.
_SKETCH_MARGIN = 0.01
# Largest finite float16. Returns are clipped to this after scaling by their typical magnitude.
_FLOAT16_MAX = 65_504


def approximate_groups(
    bars: DataFrame,
    changes: DataFrame,
    periods: DataFrame,
    rule: LinkRule = LinkRule(),
    recall: float = 0.98,
    probes: int = 256,
    block_size: int = 1024,
) -> DataFrame:
    """Approximate `comoving_groups` with a link recall of about `recall` or higher.

    Recall is estimated from a sample of about `probes` stocks per industry.
    """
    sketches_per_block = _SKETCHES_PER_SERIES * block_size
    relaxed_rule = replace(rule, min_correlation=rule.min_correlation - _SKETCH_MARGIN)

    def find_links(series: DataFrame) -> DataFrame:
        with_sizes = with_group_stats(series, ["industry_code"], spread_by=["stock_id"])
        digests = {
            "hashes": arrow_udf(pickle_by_value(_compute_lsh_hashes), "array<short>")(
                "returns"
            ),
            "sketch": arrow_udf(pickle_by_value(_encode_sketches), "binary")("returns"),
        }
        hashed = pin(with_sizes.withColumns(digests).drop("returns"))
        sample_stats = _compute_sample_stats(hashed, rule, probes, block_size)
        lsh_params = pin(_select_lsh_params(sample_stats, rule, recall, block_size))
        bucket = expr("hashes[table] & (shiftleft(1, bits) - 1)").alias("bucket")
        bucketed = (
            attach(hashed, lsh_params, ["industry_code"], spread_by=["stock_id"])
            .withColumn("table", explode(sequence(lit(0), col("tables") - 1)))
            .select("stock_id", "industry_code", "table", bucket, "sketch")
        )
        tiles = in_tiles(
            bucketed, ["industry_code", "table", "bucket"], sketches_per_block
        )
        clusters = _assign_clusters(
            tiles.applyInArrow(pickle_by_value(find_candidates), TILE_LINKS_SCHEMA)
        )
        candidates = attach(series, clusters, ["stock_id"], spread_by=["stock_id"])
        return find_exact_links(candidates, "cluster", rule, block_size)

    def find_candidates(tile: pa.Table) -> pa.Table:
        return summarise_links(
            tile, *find_tile_links(tile, _decode_sketches(tile["sketch"]), relaxed_rule)
        )

    return group_linked_stocks(bars, changes, periods, rule, find_links)


def _assign_clusters(candidate_links: DataFrame) -> DataFrame:
    """Return pinned (stock_id, cluster) connected components of `TILE_LINKS_SCHEMA` rows."""
    members = connected_components(candidate_links.select("stock_id", "anchor"))
    roots = members.select(col("root").alias("node"), "root").distinct()
    return pin(members.union(roots).toDF("stock_id", "cluster"))


def _encode_sketches(returns: pa.Array) -> pa.Array:
    """Encode each series as its first day, day span, validity bitmap and float16 values.

    Values are centred and scaled to suit float16, which does not affect correlations.
    """

    def encode(days: np.ndarray, values: np.ndarray) -> bytes:
        first_day = days.min()
        mask = np.bincount(days - first_day) > 0
        values = values[np.argsort(days)] - np.median(values)
        scale = np.median(np.abs(values[values != 0])) if values.any() else 1
        scaled = np.clip(values / scale, -_FLOAT16_MAX, _FLOAT16_MAX)
        parts = (
            np.array([first_day, len(mask)], "<i4"),
            np.packbits(mask),
            scaled.astype("<f2"),
        )
        return b"".join(part.tobytes() for part in parts)

    return pa.array(
        [encode(*series) for series in unpack_series(pa.chunked_array([returns]))],
        pa.binary(),
    )


def _decode_sketches(sketches: pa.ChunkedArray) -> list[Series]:
    """Decode the output of `_encode_sketches` into centred, scaled series."""

    def decode(sketch: bytes) -> Series:
        first_day, span = np.frombuffer(sketch, "<i4", 2)
        bitmap = np.frombuffer(sketch, np.uint8, math.ceil(span / 8), offset=8)
        days = first_day + np.flatnonzero(np.unpackbits(bitmap)).astype(np.int32)
        return days, np.frombuffer(sketch, "<f2", offset=8 + len(bitmap)).astype(
            np.float32
        )

    return [decode(sketch.as_py()) for sketch in sketches]


def _compute_lsh_hashes(series: pa.Array) -> pa.Array:
    """Hash each series for every LSH table. Hyperplane weights are deterministic per date."""
    hash_batches = [np.empty((0, _TABLES), np.int16)]
    for start in range(0, len(series), _SERIES_PER_PRODUCT):
        batch = series[start : start + _SERIES_PER_PRODUCT]
        lengths = batch.value_lengths().to_numpy()
        series_indices = np.repeat(np.arange(len(batch)), lengths)
        days, values = (field.to_numpy() for field in batch.flatten().flatten())
        values = (
            values - (np.bincount(series_indices, values) / lengths)[series_indices]
        )
        period_ids, day_offsets = np.divmod(
            days.astype(np.int64) + 2**31, _DAYS_PER_PRODUCT
        )
        projections = np.zeros((len(batch), _TABLES * _BITS))
        for period_id in np.unique(period_ids):
            in_period = period_ids == period_id
            returns = np.zeros((len(batch), _DAYS_PER_PRODUCT))
            returns[series_indices[in_period], day_offsets[in_period]] = values[
                in_period
            ]
            planes = np.random.default_rng(period_id).normal(
                size=(returns.shape[1], projections.shape[1])
            )
            projections += returns @ planes
        hash_batches.append(
            (projections > 0).reshape(-1, _TABLES, _BITS) @ 2 ** np.arange(_BITS)
        )
    return pa.array(
        list(np.concatenate(hash_batches).astype(np.int16)), pa.list_(pa.int16())
    )


def _get_bucket_ids(tile: pa.Table, bits: int) -> np.ndarray:
    """Return a table-by-stock matrix of bucket IDs, using the lowest `bits` bits of each hash."""
    hashes = tile["hashes"].combine_chunks().flatten().to_numpy()
    return hashes.reshape(-1, _TABLES).T & (2**bits - 1)


def _compute_sample_stats(
    hashed: DataFrame, rule: LinkRule, probes: int, block_size: int
) -> DataFrame:
    """Count the probes' `links`, and those `missed`, for each combination of `bits` and `tables`.

    `met` counts bucket collisions in those tables across all probe `pairs`, linked or not.
    """

    def compute_tile_stats(tile: pa.Table) -> pa.Table:
        is_probe = tile["is_probe"].to_numpy()
        left = np.flatnonzero(is_probe)
        right = np.flatnonzero(~is_probe)
        rows, columns = np.nonzero(
            compute_link_matrix(_decode_sketches(tile["sketch"]), left, right, rule)
        )
        encoded_ids = (
            tile["stock_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        links = np.array([left[rows], right[columns]])
        links = links[:, encoded_ids[links[0]] != encoded_ids[links[1]]]
        num_blocks = math.ceil(tile["group_rows"][0].as_py() / block_size)
        max_bits = min(_MIN_BITS + (num_blocks - 1).bit_length(), _BITS)

        missed, collisions = np.zeros((2, max_bits + 1, _TABLES), np.int64)
        for bits in range(max_bits + 1):
            unmatched = links
            for table, buckets in enumerate(_get_bucket_ids(tile, bits)):
                unmatched = unmatched[:, buckets[unmatched[0]] != buckets[unmatched[1]]]
                missed[bits, table] = unmatched.shape[1]
                bucket_sizes = np.bincount(buckets[right], minlength=2**bits)
                collisions[bits, table] = bucket_sizes[buckets[left]].sum()
        bits, table = np.indices(missed.shape, np.int32).reshape(2, -1)
        return pa.table(
            {
                "industry_code": pa.repeat(tile["industry_code"][0], missed.size),
                "group_rows": pa.repeat(tile["group_rows"][0], missed.size),
                "bits": bits,
                "tables": table + 1,
                "links": np.full(missed.size, links.shape[1]),
                "missed": missed.ravel(),
                "pairs": np.full(missed.size, len(left) * len(right)),
                "met": collisions.cumsum(axis=1).ravel(),
            }
        )

    industry_size = col("group_rows")
    num_blocks = ceil(industry_size / block_size)
    members = hashed.withColumn("block", pmod(xxhash64("stock_id"), num_blocks))
    sampled = hashed.filter(pmod(F.hash("stock_id"), industry_size) < probes)
    replicated_probes = sampled.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    schema = (
        "industry_code string, group_rows long, bits int, tables int,"
        " links long, missed long, pairs long, met long"
    )
    return (
        members.withColumn("is_probe", lit(False))
        .unionByName(replicated_probes.withColumn("is_probe", lit(True)))
        .groupBy("industry_code", "block")
        .applyInArrow(pickle_by_value(compute_tile_stats), schema)
        .groupBy("industry_code", "group_rows", "bits", "tables")
        .agg(*[F.sum(name).alias(name) for name in ("links", "missed", "pairs", "met")])
    )


def _select_lsh_params(
    sample_stats: DataFrame, rule: LinkRule, recall: float, block_size: int
) -> DataFrame:
    """Select each industry's cheapest `bits` and `tables` meeting theoretical and sampled recall.

    A solution always exists, since one table with zero bits finds every link. The cost per stock
    is its comparison count, plus `block_size` comparisons each time it is shuffled to a tile.
    """
    bit_collision_prob = 1 - math.acos(rule.min_correlation) / math.pi
    theoretical_miss_rate = F.pow(1 - F.pow(lit(bit_collision_prob), "bits"), "tables")
    avg_collisions = coalesce(
        try_divide("met", "pairs"), col("tables") / F.pow(2.0, "bits")
    )
    comparisons = col("group_rows") * avg_collisions
    replication_factor = greatest(
        "tables", comparisons / (_SKETCHES_PER_SERIES * block_size)
    )
    cost = comparisons + block_size * replication_factor
    best_params = min_by(struct("bits", "tables"), struct(cost, "bits", "tables"))
    return (
        sample_stats.filter(theoretical_miss_rate <= 1 - recall)
        .filter(col("missed") <= (1 - recall) * col("links"))
        .groupBy("industry_code")
        .agg(best_params.alias("plan"))
        .select("industry_code", "plan.*")
    )
