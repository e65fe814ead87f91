"""Tests for shuffle volume when building daily bars. All trades are synthetic."""

from datetime import date, timedelta

from tests.support import rows
from tests.support.tasks import partitions_of, stages_run, write_daily_market
from tidepanel.plans import catalog
from tidepanel.plans.inputs import MarketData


def test_illiquidity_shuffles_unskewed_trades_once(spark, tmp_path):
    data_dir = write_daily_market(tmp_path, stocks=30, days=90)
    with stages_run(spark) as stages:
        actual = catalog.queries()["factor_illiquidity"](spark, data_dir).collect()
    assert sum(row.bar_count for row in actual) == 30 * 90
    assert sum(stage.rows_shuffled for stage in stages) < 1.5 * 30 * 90


def test_skewed_stock_is_preaggregated_before_final_shuffle(spark, tmp_path):
    days = [date(2020, 1, 1) + timedelta(day) for day in range(3)]
    prices = list(zip(days, (1, 0, 2)))
    skewed_trades = [
        ("000001", day, price * (i % 200), 1, 2)
        for day, price in prices
        for i in range(401)
    ]
    unskewed_trades = [
        ("000002", day, price * multiplier, 1, 2)
        for day, price in prices
        for multiplier in (9, 5, 0)
    ]
    data_dir = rows.write_data_dir(
        tmp_path, trade_rows=rows.trade_sheet(skewed_trades + unskewed_trades)
    )
    with partitions_of(spark, 300), stages_run(spark) as stages:
        actual = MarketData(spark, data_dir).bars.collect()
    assert sorted(actual) == [
        (
            stock,
            day,
            count,
            count,
            2 * count,
            price * close_multiplier or None,
            daily_return,
        )
        for stock, count, close_multiplier in (("000001", 401, 199), ("000002", 3, 5))
        for (day, price), daily_return in zip(prices, (None, None, 1.0))
    ]
    assert [stage.rows_fetched for stage in stages if stage.rows_fetched][
        -1
    ] == 3 + len(unskewed_trades)
