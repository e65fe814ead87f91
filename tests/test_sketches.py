"""Check approximate quantiles and distinct counts against exact results."""

import random
from decimal import Decimal

import numpy as np
import pytest

from tests.support import rows
from tidepanel.operators import activity


def test_quantiles_are_within_rank_error_tolerance(spark):
    trades_df = spark.range(300_000, numPartitions=4).selectExpr(
        "make_date(2020 + id % 2, 1 + id % 3, 1) AS trade_date",
        "CAST(IF(id % 7 < 2, 5000, pow(id % 9973, 2) / 7 - 9) AS decimal(24,4)) AS amount",
    )
    amounts_pdf = (
        trades_df.where("amount > 0")
        .selectExpr("*", "double(amount) AS value")
        .toPandas()
    )
    yearmon = amounts_pdf.trade_date.map(lambda day: day.year * 100 + day.month)

    actual_pdf = activity.amount_quantiles(trades_df).toPandas().sort_values("pct")
    assert set(actual_pdf.period_key) == {0, 2020, 2021, *yearmon}
    for key, estimates in actual_pdf.groupby("period_key"):
        values = amounts_pdf.value[
            (yearmon == key) | (yearmon // 100 == key) | (key == 0)
        ].to_numpy()
        assert list(estimates.pct) == list(activity.PERCENTILES)
        assert set(estimates.value_count) == {len(values)}
        assert estimates.amount_quantile.is_monotonic_increasing
        for pct, estimate in zip(
            estimates.pct, estimates.amount_quantile.astype(float)
        ):
            assert np.mean(values < estimate) - 0.002 <= pct / 100
            assert np.mean(values <= estimate) + 0.002 >= pct / 100


def test_quantiles_preserve_decimal_precision(spark):
    amounts = ["0.0001", "999999999999999.9998", "999999999999999.99995"]
    trades_df = rows.trades(
        spark, [("1", "2020-01-02", 1, 1, amount) for amount in amounts]
    )
    actual_df = (
        activity.amount_quantiles(trades_df, [1, 50, 99])
        .where("period_key = 0")
        .orderBy("pct")
    )
    assert [row.amount_quantile for row in actual_df.collect()] == [
        *map(Decimal, amounts[:2]),
        10**15,
    ]


def test_active_stocks_counts_distinct_stocks_per_window(spark):
    rng = random.Random(8)
    stock_counts = {
        (2020, 1): 30_000,
        (2020, 2): 3,
        (2020, 12): 20_000,
        (2021, 1): 1,
        (2022, 6): 40,
    }
    stocks_by_month = {
        month: rng.sample(range(60_000), count) for month, count in stock_counts.items()
    }
    active_trades = [
        (s, f"{y}-{m}-5", 1, 1, 1)
        for (y, m), stocks in stocks_by_month.items()
        for s in stocks * 2
    ]
    inactive_trades = [("x", "2021-5-5", 1, 0, 1), ("y", "2021-1-5", 1, -1, 1)]

    actual = (
        activity.active_stocks(rows.trades(spark, active_trades + inactive_trades))
        .orderBy("yearmon")
        .collect()
    )
    assert [divmod(row.yearmon, 100) for row in actual] == list(stocks_by_month)
    for row, (year, month) in zip(actual, stocks_by_month):
        window = [
            stocks_by_month[period]
            for period in stocks_by_month
            if (year - 1, month) < period <= (year, month)
        ]
        assert row.month_stocks == pytest.approx(stock_counts[year, month], rel=0.02)
        assert row.year_stocks == pytest.approx(len(set().union(*window)), rel=0.02)
