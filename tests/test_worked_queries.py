"""Test queries against hand-computed results on three small synthetic markets."""

import functools
from datetime import date, datetime, timedelta, timezone
from math import inf, log
from statistics import correlation, linear_regression, mean, stdev

import pytest

from tests.support import rows
from tests.support.runs import run_queries

JAN2 = date(2020, 1, 2)
JAN3 = date(2020, 1, 3)
JAN6 = date(2020, 1, 6)
FEB1 = date(2020, 2, 1)
FEB3 = date(2020, 2, 3)
APR1 = date(2020, 4, 1)
INDUSTRIES = rows.table("industries", [("C13", "C"), ("A01", "A")])


def edge_market():
    """Build a market with duplicates, null prices, date gaps and conflicting changes and rulings."""
    trades = [
        ("a", "2020-01-02", "10", "100", "1000"),
        ("a", "2020-1-2", "12", "50", "600"),
        ("a", "2020-01-02", "0", "0", "0"),
        ("a", "2020-01-03", None, "n/a", "0"),
        *[("a", "2020-02-03", "15", "200", "3000")] * 2,
        ("a", "2020-04-01", "30", "100", "3000"),
        ("b", "2020-01-06", "5", "10", "50"),
        ("b", "2020-02-03", "5", "0", "-20"),
    ]
    published_at = datetime(2020, 2, 10, tzinfo=timezone.utc)
    before_publication = published_at - timedelta(seconds=1)
    trade_rows = [
        (*row, "LT", n, published_at if n == 1 else before_publication)
        for n, row in enumerate(trades)
    ]
    changes = [
        ("a", JAN3, 1000),
        ("a", FEB1, 500),
        ("a", FEB1, 2000),
        ("a", APR1, 2000),
    ]
    rulings = [
        (1, "a", date(2020, 1, 31), "C13"),
        (3, "a", date(2020, 3, 1), "A01"),
        (2, "a", date(2020, 3, 1), "C13"),
        (4, "b", FEB1, "C13"),
        (5, "b", date(2020, 3, 1), "a01"),
        (6, "c", None, "A01"),
    ]
    return {
        "trade_rows": rows.table("trade_rows", trade_rows),
        "capital_rows": rows.capital_sheet([*changes, ("c", "2020-04-09", None)]),
        "industry_rulings": rows.table("industry_rulings", rulings),
        "industries": INDUSTRIES,
    }


def long_market():
    """Build a market where `m` is priced k in month k; `x` and `y` list later, co-moving 1% and 3%."""
    trades = [
        ("m", date(2015 + k // 12, k % 12 + 1, 1), k + 1, 1, 1) for k in range(38)
    ]
    days = [date(2019, 1, 1) + timedelta(offset) for offset in range(61)]
    for stock, abs_return in {"x": 0.01, "y": 0.03}.items():
        price = 10.0
        for i, day in enumerate([*days, date(2019, 4, 1), date(2020, 3, 2)]):
            price *= 1 + abs_return * (-1) ** i
            trades.append((stock, day, price, 1, 1))
    return {"trade_rows": rows.trade_sheet(trades)}


def wide_market():
    """Build stocks 1-5 with February `TURNOVERS`, increasing sizes and known returns; 6 has none."""
    quotes_by_date = {
        JAN2: zip([10] * 6, [10, 20, 20, 40, 50, 0]),
        FEB3: zip([1, 2, 3, 4, 5], [50, 40, 30, 20, 10]),
        date(2020, 3, 2): zip([1.1, 2.4, 4.2, 5.2], [0] * 4),
    }
    trades = [
        (stock, day, price, volume, 1)
        for day, quotes in quotes_by_date.items()
        for stock, (price, volume) in enumerate(quotes, 1)
    ]
    changes = [(stock, JAN2, 100) for stock in range(1, 6)] + [(1, "2020-05-01", 100)]
    rulings = [
        (stock, str(stock), JAN2, "A01" if stock < 4 else "C13")
        for stock in range(1, 5)
    ]
    return {
        "trade_rows": rows.trade_sheet(trades),
        "capital_rows": rows.capital_sheet(changes),
        "industry_rulings": rows.table("industry_rulings", rulings),
        "industries": INDUSTRIES,
    }


TURNOVERS = [0.1, 0.2, 0.2, 0.4, 0.5]
WINSORIZED_TURNOVERS = [0.104, 0.2, 0.2, 0.4, 0.496]
LOG_SIZES = [log(100), log(200), log(300)]
SIZE_FIT = linear_regression(LOG_SIZES, TURNOVERS[:3])
DOLVOL_TURN_CORRELATIONS = [
    correlation([log(value) for value in values], [0.6, 0.6, 0.5, 0.6, 0.6])
    for values in ([100, 200, 200, 400, 500], [50, 80, 90, 80, 50])
]
FEBRUARY_TURN_FILTER = {"yearmon": 202002, "factor": "turn"}

# Query name -> (equality filters, expected rows without the filter columns).
EDGE_CASES = {
    "daily_bars": (
        {},
        [
            ("a", JAN2, 3, 150, 1600, 12, None),
            ("a", JAN3, 1, 0, 0, None, None),
            ("a", FEB3, 2, 400, 6000, 15, 0.25),
            ("a", APR1, 1, 100, 3000, 30, 1),
            ("b", JAN6, 1, 10, 50, 5, None),
            ("b", FEB3, 1, 0, -20, 5, 0),
        ],
    ),
    "share_count_history": (
        {},
        [("a", JAN3, FEB1, 1000, None), ("a", FEB1, None, 2000, 1000)],
    ),
    "daily_turnover": (
        {"stock_id": "a"},
        [
            (JAN2, 150, None, None, None),
            (JAN3, 0, 1000, 0, None),
            (FEB3, 400, 2000, 0.2, 30_000),
            (APR1, 100, 2000, 0.05, 60_000),
        ],
    ),
    "rolling_daily_liquidity": (
        {"stock_id": "a"},
        [
            (JAN2, 1, 0, 1600, None, None, None),
            (JAN3, 2, 1, 800, stdev([1600, 0]), 0, None),
            (FEB3, 3, 1, 7600 / 3, stdev([1600, 0, 6000]), 0.2, stdev([0, 0.2])),
            (APR1, 3, 1, 3000, 3000, 0.25, stdev([0, 0.2, 0.05])),
        ],
    ),
    "no_trade_spells": (
        {},
        [("a", JAN3, JAN6, 2, 1, True), ("b", FEB3, FEB3, 1, 0, False)],
    ),
    "capital_change_volume_study": (
        {},
        [("up", -2, 1, 0), ("up", 0, 1, 0.2), ("up", 1, 1, 0.05)],
    ),
    "most_traded_stocks": (
        {},
        [
            (202001, 1, "a", 1600, 1600 / 1650),
            (202001, 2, "b", 50, 50 / 1650),
            (202002, 1, "a", 6000, 1),
            (202004, 1, "a", 3000, 1),
        ],
    ),
    "monthly_returns": (
        {},
        [
            ("a", 202001, 12, None, 0.25, 12_000, log(12_000)),
            ("a", 202002, 15, 0.25, None, 30_000, log(30_000)),
            ("a", 202004, 30, None, None, 60_000, log(60_000)),
            ("b", 202001, 5, None, 0, None, None),
            ("b", 202002, 5, 0, None, None, None),
        ],
    ),
    "market_returns": ({}, [(202002, 2, 0.125, 0.25, 125)]),
    "factor_illiquidity": (
        {},
        [
            ("a", 202001, 2, None, (1 + 1 / 72_000) * 21 / 2),
            ("a", 202002, 1, 0.25 / 6000, 21 / 96_000),
            ("a", 202004, 1, 1 / 3000, 21 / 24_000),
            ("b", 202001, 1, None, None),
            ("b", 202002, 1, None, None),
        ],
    ),
    "factor_return_volatility": (
        {},
        [
            ("a", 202002, 1, None, 0.25),
            ("a", 202004, 1, None, 1),
            ("b", 202002, 1, None, 0),
        ],
    ),
    "industry_dummies": (
        {},
        [
            *[("a", month, "C13", "C", [0, 1]) for month in (202001, 202002)],
            *[("a", month, "A01", "A", [1, 0]) for month in (202003, 202004)],
            ("b", 202001, None, None, [0, 0]),
            *[("b", month, "C13", "C", [0, 1]) for month in (202002, 202003, 202004)],
            ("c", 202004, None, None, [0, 0]),
        ],
    ),
    "factor_industry_adjusted": (
        {},
        [
            ("a", 202001, "C13", 1, None, 0, None),
            ("a", 202002, "C13", 2, None, 0, 0),
            ("a", 202004, "A01", 1, None, 0, 0),
            ("b", 202002, "C13", 2, None, None, None),
        ],
    ),
    "characteristic_table": (
        {"stock_id": "a", "yearmon": 202002, "industry_code": "C13"},
        [
            (
                None,
                0.075,
                2,
                0,
                0,
                log(30_000),
                None,
                None,
                1 / 24_000,
                None,
                0.25,
                None,
                None,
            )
        ],
    ),
    "month_calendar": (
        {},
        [(202001, 0, 1, 5, 1), (202002, 1, 2, 3, 1), (202004, 2, 2, 1, 0)],
    ),
    "repeated_stock_days": ({}, [("a", JAN2, 3, 1, 3, 0), ("a", FEB3, 2, 1, 1, 200)]),
    "stock_coverage": (
        {},
        [
            ("a", "both", 7, 4, JAN2, APR1, 3, 0),
            ("b", "trades_only", 2, 0, JAN6, FEB3, 2, 2),
            ("c", "capital_only", 0, 1, None, None, 0, 0),
        ],
    ),
    "late_trade_revisions": ({}, [("a", 202001, 3, 1, 100, 150, 39)]),
    "factor_mode_differences": (
        {},
        [
            (202001, 0, 0, 1, 0, 0, 1),
            (202002, 0, 0, 1, 0, 1, 0),
            (202003, 0, 2, 0, 0, 0, 0),
            (202004, 0, 0, 1, 0, 1, 0),
        ],
    ),
    "validate_input_cells": (
        {"source_table": "trade_rows", "src_file": "LT", "src_row": 3},
        [
            ("prccls", None, "missing"),
            ("stkcd", "a", "invalid"),
            ("tolstknum", "n/a", "invalid"),
        ],
    ),
    "month_keyed_trades": (
        {"trade_date": APR1},
        [("a", 30, 100, 3000, "LT", 6, 2020, 4, "20200401", 202004, 2)],
    ),
    "lagged_daily_dolvol": (
        {"stock_id": "a"},
        [
            (202001, 0, None, None),
            (202002, 1, None, None),
            *[(202004, 2, JAN2, dolvol) for dolvol in (-inf, log(600), log(1000))],
            (202004, 2, JAN3, -inf),
        ],
    ),
    "factor_std_turn_as_coded": (
        {"stock_id": "a"},
        [
            (202001, 0, 0, 0, 0, 1000, 0, 0, stdev([1000, 600, 0, 0])),
            (202002, 1, 150, 0, 0, 2000, 0.075, 4, 0),
            (202004, 2, 400, 150, 0, 2000, 0.275, 2, 0),
        ],
    ),
}
LONG_CASES = {
    "factor_momentum": (
        {"stock_id": "m", "yearmon": 201802},
        [(1 / 36, 5 / 31, 11 / 25, 24, 37 / 31 - 31 / 25)],
    ),
    "factor_market_beta": (
        {"stock_id": "y"},
        [
            (201901, 0, None, None, None),
            (201902, 30, None, None, None),
            (201903, 58, None, None, None),
            (201904, 60, 1.5, 2.25, 0),
            (202003, 3, None, None, None),
        ],
    ),
}
WIDE_CASES = {
    "scaled_factors": (
        {"yearmon": 202002},
        [
            ("1", 0, -2 / 3, -1 / 7, 0, 0, 0.1),
            ("2", 0, -1 / 6, -1 / 7, 0, 0, 0.2),
            ("3", 0, -1 / 6, -1 / 7, 0, 0, 0.4),
            ("4", 0, 1 / 3, -1 / 7, 0, 0, 0.3),
            ("5", 0, 2 / 3, -1 / 7, 0, 0, None),
            ("6", 0, 0, 5 / 7, 0, 0, None),
        ],
    ),
    "factor_monthly_profile": (
        FEBRUARY_TURN_FILTER,
        [(6, 5, 0.28, stdev(TURNOVERS), 0.1, 0.2, 0.5)],
    ),
    "factor_winsorized_scores": (
        FEBRUARY_TURN_FILTER,
        [
            (str(n), x, (x - mean(WINSORIZED_TURNOVERS)) / stdev(WINSORIZED_TURNOVERS))
            for n, x in enumerate(WINSORIZED_TURNOVERS, 1)
        ],
    ),
    "factor_neutralized": (
        FEBRUARY_TURN_FILTER,
        [
            *[
                (str(n), turnover - SIZE_FIT.intercept - SIZE_FIT.slope * size)
                for n, (turnover, size) in enumerate(zip(TURNOVERS, LOG_SIZES), 1)
            ],
            ("4", 0),
        ],
    ),
    "factor_decile_portfolios": (
        FEBRUARY_TURN_FILTER,
        [(1, 1, 0.1, 0.1), (3, 2, 0.3, 0.32), (7, 1, 0.3, 0.3), (9, 1, None, None)],
    ),
    "factor_spread_performance": (
        {"factor": "turn"},
        [(weighting, 1, 0.2, None, None, None, 1) for weighting in ("equal", "value")],
    ),
    "factor_rank_ic": (
        FEBRUARY_TURN_FILTER,
        [(1, 4, correlation([1, 2.5, 2.5, 4], [1, 2, 4, 3]))],
    ),
    "size_turnover_double_sort": (
        {},
        [
            (size, 1, 1, mean_return, None)
            for size, mean_return in enumerate([0.1, 0.2, 0.4, 0.3], 1)
        ],
    ),
    "turnover_quintile_transitions": (
        {},
        [(1, 5, 1, 1), (2, 3, 1, 0.5), (2, 4, 1, 0.5), (4, 2, 1, 1), (5, 1, 1, 1)],
    ),
    "factor_correlations": (
        {"factor_a": "dolvol", "factor_b": "turn"},
        [
            (
                2,
                mean(DOLVOL_TURN_CORRELATIONS),
                min(DOLVOL_TURN_CORRELATIONS),
                max(DOLVOL_TURN_CORRELATIONS),
            )
        ],
    ),
}
CASES_BY_MARKET = {
    edge_market: EDGE_CASES,
    long_market: LONG_CASES,
    wide_market: WIDE_CASES,
}
CASES = [(market, name) for market, cases in CASES_BY_MARKET.items() for name in cases]


@pytest.fixture(scope="module")
def data_dir_of(tmp_path_factory):
    return functools.cache(
        lambda build_market: rows.write_data_dir(
            tmp_path_factory.mktemp("m"), **build_market()
        )
    )


@pytest.fixture(scope="module")
def runs_on(spark, data_dir_of):
    return functools.cache(
        lambda market: run_queries(spark, CASES_BY_MARKET[market], data_dir_of(market))
    )


def filter_result_rows(run, **filters):
    result_rows = run.result().to_pylist()
    return [
        row
        for row in result_rows
        if all(row.pop(name) == value for name, value in filters.items())
    ]


def approx_row(row):
    return tuple(pytest.approx(x, abs=1e-9) if isinstance(x, float) else x for x in row)


@pytest.mark.parametrize(("market", "name"), CASES)
def test_query_matches_hand_computed_rows(runs_on, market, name):
    filters, expected = CASES_BY_MARKET[market][name]
    actual = sorted(
        tuple(row.values())
        for row in filter_result_rows(runs_on(market)[name], **filters)
    )
    assert [approx_row(row) for row in actual] == expected


def test_age_is_defined_only_for_stocks_listed_after_sample_start(spark, data_dir_of):
    (run,) = run_queries(
        spark, ["market_characteristics"], data_dir_of(long_market)
    ).values()

    def get_characteristics(stock, month, *columns):
        (row,) = filter_result_rows(run, stock_id=stock, yearmon=month)
        return approx_row(row[name] for name in columns)

    assert get_characteristics("m", 201506, "age", "ipo") == (None, None)
    assert get_characteristics("m", 201802, "season", "high12m", "log_price") == (
        1 / 26,
        1,
        log(38),
    )
    assert get_characteristics("x", 201904, "age", "ipo", "beta") == (0.25, 1, 0.5)
    assert get_characteristics("x", 202003, "age", "ipo") == (14 / 12, 0)
