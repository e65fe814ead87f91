"""Test adjusted prices, excess returns and benchmark factors against hand-computed values."""

import math
from datetime import date

import numpy as np
import pytest

from tests.support import rows
from tests.support.rows import collect_sorted_rows
from tidepanel.operators.daily import daily_bars
from tidepanel.operators.total_returns import adjusted_prices, monthly_excess_returns
from tidepanel.research.benchmarks import OUTCOME, size_value_returns

PRICES = {
    "2020-01-02": 10,
    "2020-01-20": 0,
    "2020-02-03": 2,
    "2020-03-02": 3,
    "2020-05-04": 3,
}
ACTIONS = [
    (1, "1", date(2020, 1, 2), 5.0, 5.0),
    *[(2, "1", date(2020, 1, 20), 0.25, 2.0)] * 2,
    (3, "1", date(2020, 1, 20), 0.25, 2.0),
    (4, "1", date(2020, 2, 3), 0.5, None),
    (5, "1", date(2020, 2, 3), None, 1.5),
    (6, "1", date(2020, 2, 4), -1.0, 2.0),
    (7, "1", date(2020, 2, 4), 1.0, 0.0),
    (8, "1", date(2020, 2, 4), math.nan, 2.0),
    (9, "1", date(2020, 2, 4), 1.0, math.inf),
    (10, "1", None, 1.0, 2.0),
    (11, "1 ", date(2020, 2, 4), 1.0, 2.0),
    (12, "1", date(2020, 5, 5), 1.0, 2.0),
]


def approx_rows(expected):
    return [pytest.approx(row) for row in expected]


@pytest.fixture
def adjusted(spark):
    trades = rows.trades(
        spark, [("1", day, price, 1, 1) for day, price in PRICES.items()]
    )
    actions = spark.createDataFrame(rows.table("corporate_actions", ACTIONS))
    return adjusted_prices(daily_bars(trades), actions)


def test_cash_dividends_are_applied_before_splits(adjusted):
    # By February, one share has paid 0.5, split into four, paid 2 more, and split into six.
    holding_value = 6 * 2 + 2.5
    actual = [row[2:] for row in collect_sorted_rows(adjusted)]
    assert actual == approx_rows(
        [
            (10, None, 10),
            (2, holding_value / 10 - 1, holding_value),
            (3, 0.5, 1.5 * holding_value),
            (3, 0, 1.5 * holding_value),
        ]
    )


def test_excess_returns_do_not_span_gaps_or_forward_fill_rates(spark, adjusted):
    rates = rows.table(
        "risk_free_rates", [(202002, 0.05), (202003, math.nan), (202005, 0.01)]
    )
    result_df = monthly_excess_returns(adjusted, spark.createDataFrame(rates))
    assert collect_sorted_rows(result_df.drop("stock_id")) == approx_rows(
        [
            (202001, None, None, 0.4),
            (202002, 0.45, 0.4, None),
            (202003, 0.5, None, None),
            (202005, None, None, None),
        ]
    )


def test_size_value_returns_match_hand_computed_values(spark):
    small_caps = [
        (1, 0.1, 0.01),
        (1, 0.4, 0.02),
        (1, 0.8, 0.06),
        (3, 0.8, 0.02),
        (3, 0.4, None),
    ]
    large_caps = [
        (10, 0.1, 0.0),
        (10, 0.1, 0.0),
        (10, 0.4, 0.01),
        (10, 0.4, 0.01),
        (10, 0.8, 0.02),
    ]
    unassigned = [(44, -1.0, 0.1), (None, None, 0.5)]
    records = [(202012, *stock) for stock in small_caps + large_caps + unassigned] + [
        (202101, 5, 0.3, 0.07)
    ]
    schema = f"yearmon int, market_value long, bm double, {OUTCOME} double"
    result_df = size_value_returns(spark.createDataFrame(records, schema))
    assert collect_sorted_rows(result_df) == approx_rows(
        [
            (202101, 10, (0.15 + 0.4 + 4.4) / 100, 0.01, 0.02),
            (202102, 1, 0.07, None, None),
        ]
    )
