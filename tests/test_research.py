"""Check similarity search, clustering and fixed effects against brute force on synthetic data."""

import itertools
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import rows
from tests.support.panels import to_materialized_df
from tests.support.rows import collect_sorted_rows
from tidepanel.operators.industries import industry_periods
from tidepanel.plans import studies
from tidepanel.research.comovement import comoving_groups
from tidepanel.research.comovement_hashing import approximate_groups
from tidepanel.research.fixed_effects import compute_abnormal_turnover


def make_returns_table():
    """Build daily returns with chained correlations, duplicates, constants, short overlaps and an outlier."""
    rng = np.random.default_rng(6)
    factors = rng.normal(0, 0.02, (3, 300))
    series = {
        f"chain{step:02d}": np.cos(0.6 * step) * factors[0]
        + np.sin(0.6 * step) * factors[1]
        for step in rng.permutation(9)
    }
    series |= {f"copy{i}": factors[2].copy() for i in range(8)}
    series |= {f"noisy{i}": factors[2] + rng.normal(0, 0.02, 300) for i in range(8)}
    series |= {
        "flat1": np.zeros(300),
        "flat2": np.full(300, 0.01),
        "flat3": np.full(300, 0.01),
    }
    series |= {name: factors[2].copy() for name in ("rival", "unruled", "短", "😀")}
    returns_pdf = pd.DataFrame(
        series, index=[date(2020, 1, 1) + timedelta(day) for day in range(300)]
    )
    returns_pdf.iloc[119:, returns_pdf.columns.get_loc("短")] = np.nan
    returns_pdf.iloc[120:, returns_pdf.columns.get_loc("😀")] = np.nan
    returns_pdf.iloc[299, returns_pdf.columns.get_loc("copy0")] = 1e6
    returns_pdf.iloc[200:, returns_pdf.columns.get_loc("flat3")] = factors[2, 200:]
    return returns_pdf


@pytest.mark.parametrize("block_size", [1024, 5])
def test_comoving_groups_match_pairwise_brute_force(spark, block_size):
    returns_pdf = make_returns_table()
    industry_by_stock = {stock: "A01" for stock in returns_pdf} | {
        "rival": "J66",
        "unruled": None,
    }
    correlations = returns_pdf.corr(min_periods=120)
    link_counts, groups = dict.fromkeys(returns_pdf, 0), {
        stock: {stock} for stock in returns_pdf
    }
    for a, b in itertools.combinations(returns_pdf, 2):
        if industry_by_stock[a] == industry_by_stock[b] and correlations[a][b] >= 0.7:
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            merged_group = groups[a] | groups[b]
            groups |= dict.fromkeys(merged_group, merged_group)

    rulings = [
        (i, stock, date(2019, 1, 1), industry_by_stock[stock])
        for i, stock in enumerate(returns_pdf)
    ]
    rulings.append((99, "rival", date(2020, 11, 1), "A01"))
    periods_df = industry_periods(
        spark.createDataFrame(rows.table("industry_rulings", rulings)),
        spark.createDataFrame(rows.table("industries", [("A01", "A"), ("J66", "J")])),
    )
    wide_pdf = returns_pdf.reset_index(names="trade_date")
    bars_df = to_materialized_df(
        spark, wide_pdf.melt("trade_date", None, "stock_id", "daily_return")
    )
    actual_df = comoving_groups(
        bars_df, rows.changes(spark, []), periods_df, block_size=block_size
    )
    assert len(groups["chain00"]) == 9
    assert collect_sorted_rows(actual_df) == [
        (s, link_counts[s], min(groups[s]), len(groups[s])) for s in sorted(returns_pdf)
    ]


def assert_high_link_recall(exact, approx):
    """Assert that the approximate groups are consistent with the exact ones and return link recall."""
    exact, approx = (
        df.toPandas().set_index("stock_id").sort_index() for df in (exact, approx)
    )
    assert (
        list(approx.index) == list(exact.index)
        and (approx.link_count <= exact.link_count).all()
    )
    assert (exact.group_id.groupby(approx.group_id).nunique() == 1).all()
    missed_links = (exact.link_count.sum() - approx.link_count.sum()) / 2
    assert approx.group_id.nunique() <= exact.group_id.nunique() + missed_links
    return approx.link_count.sum() / exact.link_count.sum()


@pytest.mark.parametrize("shared_dates", [400, 130])
def test_hashing_has_high_recall_near_correlation_threshold(spark, shared_dates):
    rng = np.random.default_rng(shared_dates)
    factors = rng.normal(0, 0.02, (400, 150)).repeat(4, axis=1)
    days = [date(2020, 1, 1) + timedelta(day) for day in range(400)]
    returns_pdf = pd.DataFrame(
        factors + rng.normal(0, 0.0125, factors.shape), days
    ).add_prefix("s")
    returns_pdf.iloc[shared_dates:, ::2] = np.nan
    wide_pdf = returns_pdf.reset_index(names="trade_date")
    bars_df = to_materialized_df(
        spark, wide_pdf.melt("trade_date", None, "stock_id", "daily_return")
    )
    rulings = [
        (i, stock, date(2019, 1, 1), "A01") for i, stock in enumerate(returns_pdf)
    ]
    periods_df = industry_periods(
        spark.createDataFrame(rows.table("industry_rulings", rulings)),
        spark.createDataFrame(rows.table("industries", [("A01", "A")])),
    )
    inputs = bars_df, rows.changes(spark, []), periods_df
    approx_df = approximate_groups(*inputs, probes=120, block_size=150)
    assert assert_high_link_recall(comoving_groups(*inputs), approx_df) > 0.93


def test_hashing_has_high_recall_on_sample_data(spark, sample_dir):
    exact_df = studies.comoving_stock_groups(spark, sample_dir)
    approx_df = studies.approx_comoving_stock_groups(spark, sample_dir)
    assert assert_high_link_recall(exact_df, approx_df) >= 0.9


def test_two_way_fixed_effects_match_dummy_variable_regression(spark):
    rng = np.random.default_rng(7)
    stock_months = [
        (f"a{s}", 202001 + m) for s in range(12) for m in range(8) if rng.random() < 0.6
    ]
    stock_months += [(f"b{s}", 202101 + s + m) for s in range(5) for m in range(3)]
    stock_months += [("alone", 202201), ("a1", 202012)]
    panel_pdf = pd.DataFrame(stock_months, columns=["stock_id", "yearmon"]).astype(
        {"yearmon": "int32"}
    )
    panel_pdf["turn"] = np.exp(rng.normal(0, 3, len(panel_pdf)))
    panel_pdf.loc[:2, "turn"] = [0.0, -1.0, np.nan]

    actual_pdf = compute_abnormal_turnover(
        to_materialized_df(spark, panel_pdf)
    ).toPandas()
    dummies = pd.get_dummies(actual_pdf[["stock_id", "yearmon"]].astype(str)).to_numpy(
        float
    )
    fitted = dummies @ np.linalg.lstsq(dummies, np.log(actual_pdf.turn), rcond=None)[0]
    assert len(actual_pdf) == len(panel_pdf) - 3
    np.testing.assert_allclose(actual_pdf.expected_turn, np.exp(fitted), rtol=1e-10)
    np.testing.assert_allclose(
        actual_pdf.abnormal_ratio, actual_pdf.turn / np.exp(fitted), rtol=1e-10
    )
