"""Tests for shuffle volume when hashing an industry's return series. All returns are synthetic."""

from datetime import date, timedelta
from unittest import mock

import numpy as np
import pandas as pd

from tests.support import rows
from tests.support.panels import to_materialized_df
from tests.support.rows import collect_sorted_rows
from tests.support.tasks import stages_run
from tidepanel.operators.industries import industry_periods
from tidepanel.research import comovement_hashing


def test_full_series_are_not_shuffled_to_every_hash_table(spark):
    rng = np.random.default_rng(3)
    common_returns = rng.normal(0, 0.02, (200, 120)).repeat(2, axis=1)
    days = [date(2020, 1, 1) + timedelta(day) for day in range(200)]
    returns_pdf = pd.DataFrame(
        common_returns + rng.normal(0, 0.005, common_returns.shape), days
    ).add_prefix("s")
    returns_pdf["s0"], returns_pdf["s2"] = (
        returns_pdf["s0"] * 1e-9,
        returns_pdf["s2"] * 1e9 + 1e12,
    )
    by_date_pdf = returns_pdf.reset_index(names="trade_date")
    bars_df = to_materialized_df(
        spark, by_date_pdf.melt("trade_date", None, "stock_id", "daily_return")
    )
    rulings = [
        (ruling_id, stock, date(2019, 1, 1), "A01")
        for ruling_id, stock in enumerate(returns_pdf)
    ]
    periods_df = industry_periods(
        spark.createDataFrame(rows.table("industry_rulings", rulings)),
        spark.createDataFrame(rows.table("industries", [("A01", "A")])),
    )
    inputs = bars_df, rows.changes(spark, []), periods_df
    tiling_patch = mock.patch.object(
        comovement_hashing, "in_tiles", wraps=comovement_hashing.in_tiles
    )
    with tiling_patch as in_tiles_spy, stages_run(spark) as stages:
        groups_df = comovement_hashing.approximate_groups(
            *inputs, probes=8, block_size=4
        )

    assert collect_sorted_rows(groups_df, "link_count", "group_size") == [(1, 2)] * 240
    assert in_tiles_spy.call_args.args[0].select("table").distinct().count() > 1
    assert (
        max(stage.bytes_shuffled for stage in stages)
        < 10 * returns_pdf.to_numpy().nbytes
    )
