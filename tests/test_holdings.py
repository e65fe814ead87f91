import pytest

from tests.support.rows import collect_sorted_rows
from tidepanel.research.holdings import (
    build_decile_holdings,
    compute_holding_returns,
    compute_trading_costs,
)
from tidepanel.scaling.tasks import create_local_dataframe

HOLDINGS_SCHEMA = (
    "factor string, yearmon int, decile int, stock_id string, earned double"
)


def test_portfolio_returns_include_delisted_and_unpriced_stocks(spark):
    outcomes = {
        "up": ("priced", 0.25),
        "halted": ("unpriced", 0.0),
        "bust": ("delisted", -1.0),
    }
    universe = [(stock, 202012, "priced", None) for stock in outcomes]
    universe += [(stock, 202101, *outcome) for stock, outcome in outcomes.items()]
    universe += [("idle", 202012, "unpriced", 0.0), ("idle", 202101, "priced", 9.0)]
    market_values = {
        "up": 6.0,
        "halted": None,
        "bust": 2.0,
        "idle": 1.0,
        "unlisted": 1.0,
    }
    factor_rows = [
        (stock, 202012, 0.5, value) for stock, value in market_values.items()
    ]
    factor_rows += [
        ("up", 202101, 0.5, 1.0),
        ("bust", 202101, 0.1, 1.0),
        ("idle", 202101, None, 1.0),
    ]
    holdings_df = build_decile_holdings(
        create_local_dataframe(
            spark,
            factor_rows,
            "stock_id string, yearmon int, turn double, market_value double",
        ),
        create_local_dataframe(
            spark,
            universe,
            "stock_id string, yearmon int, status string, holding_return double",
        ),
        ["turn"],
    )
    assert collect_sorted_rows(compute_holding_returns(holdings_df)) == [
        ("turn", 202012, 1, 3, 1, 1, -0.25, -0.0625, 0.25, 0.5),
        ("turn", 202101, 1, 1, 0, 0, None, None, None, None),
    ]


def test_turnover_handles_weight_drift_decile_changes_gaps_and_total_losses(spark):
    returns_by_portfolio = {
        (202011, 1): {"a": 0.5, "b": -0.5},
        (202012, 1): {"a": 0.0, "b": 0.0},
        (202101, 1): {"a": -1.0},
        (202101, 2): {"b": 1.0},
        (202102, 1): {"a": 0.0},
        (202103, 2): {"b": None},
    }
    holdings = [
        ("turn", *key, *holding)
        for key, returns in returns_by_portfolio.items()
        for holding in returns.items()
    ]
    assert collect_sorted_rows(
        compute_trading_costs(
            create_local_dataframe(spark, holdings, HOLDINGS_SCHEMA), round_trip=0.5
        )
    ) == [
        ("turn", 202011, 1, 2, 2, 1.0, 0.0, -0.5),
        ("turn", 202012, 1, 2, 0, 0.25, 0.0, -0.125),
        ("turn", 202101, 1, 1, 0, 0.5, -1.0, -1.0),
        ("turn", 202101, 2, 1, 1, 1.0, 1.0, 0.0),
        ("turn", 202102, 1, 1, 0, 1.0, 0.0, -0.5),
        ("turn", 202103, 2, 1, 1, 1.0, None, None),
    ]


def test_rejects_out_of_range_round_trip_cost(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        compute_trading_costs(
            create_local_dataframe(spark, [], HOLDINGS_SCHEMA), round_trip=30
        )
