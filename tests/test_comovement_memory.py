"""Tests for per-task memory usage when comparing two full blocks of synthetic returns."""

import tracemalloc
from unittest import mock

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tidepanel.research import comovement
from tidepanel.research.comovement import LinkRule, compute_link_matrix


def test_link_matrix_for_full_blocks_is_exact_with_bounded_memory():
    rng = np.random.default_rng(4)
    returns = np.tile(rng.normal(size=(1024, 600)), (2, 1))
    returns += rng.normal(0, 0.65, returns.shape)
    series = [
        (np.arange(-300, 900, 2, dtype=np.int32), stock_returns)
        for stock_returns in returns
    ]
    tracemalloc.start()
    try:
        link_matrix = compute_link_matrix(
            series, np.arange(1024), np.arange(1024, 2048), LinkRule()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        link_matrix.any()
        and (link_matrix == (np.corrcoef(returns)[:1024, 1024:] >= 0.7)).all()
    )
    assert peak_bytes < 40 * 2**20


def test_longer_histories_use_more_tiles_and_preserve_links(spark):
    def measure_max_tile_size(num_days):
        observation_sql = (
            "named_struct('day', day, 'daily_return', sin(day * (1 + id div 2) / 20))"
        )
        series_df = spark.range(64).selectExpr(
            "string(id) AS stock_id",
            "'A01' AS industry_code",
            f"transform(sequence(1, {num_days}), day -> {observation_sql}) AS returns",
        )
        with mock.patch.object(
            comovement, "in_tiles", wraps=comovement.in_tiles
        ) as in_tiles_spy:
            links_df = comovement.find_exact_links(
                series_df, "industry_code", LinkRule(), block_size=64
            )
        links = sorted(
            (int(row.stock_id), row.links, int(row.anchor))
            for row in links_df.collect()
        )
        assert links == [(stock, 1, stock - stock % 2) for stock in range(64)]
        tiles = comovement.in_tiles(*in_tiles_spy.call_args.args)
        return max(row[-1] for row in tiles.agg(F.sum(size("returns"))).collect())

    assert measure_max_tile_size(16_000) < 2 * measure_max_tile_size(2_000)
