"""The stock-month grid and five liquidity factors in as-coded mode; see `operators.as_coded`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepanel.functions.stats import try_cast_bigint
from tidepanel.jobs.export import FactorMode, export_rows, export_workbooks
from tidepanel.operators import as_coded
from tidepanel.operators.panel import unpriced_totals
from tidepanel.plans.inputs import MarketData, output_folder


def workbooks_to_factor_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered workbooks, compute the as-coded factors and export them as CSV."""
    data = MarketData(spark, data_dir)
    files = data.table("workbooks")
    return export_workbooks(
        files, output_folder(spark, output), mode=FactorMode.AS_CODED
    )


def liquidity_factors_as_coded(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the as-coded factors from the archived rows and export them as CSV."""
    data = MarketData(spark, data_dir)
    raw_tables = data.table("trade_rows"), data.table("capital_rows")
    return export_rows(*raw_tables, output_folder(spark, output), FactorMode.AS_CODED)


def month_keyed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades with date parts, compact keys and a month index."""
    data = MarketData(spark, data_dir)
    return as_coded.month_keyed_trades(data.trades, data.changes)


def monthly_panel_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return share count and volume for the grid of stocks and months with capital changes."""
    data = MarketData(spark, data_dir)
    volume = try_cast_bigint("volume").alias("volume")
    return data.grid.select(*as_coded.CELL_KEY, "shares", "trade_count", volume)


def factor_dolvol_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log amount of each trade, with the join key for a two-month lag."""
    data = MarketData(spark, data_dir)
    return as_coded.daily_dolvol(data.trades, data.changes)


def lagged_daily_dolvol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each grid row to the log amount of every trade from two months earlier."""
    data = MarketData(spark, data_dir)
    return as_coded.lagged_daily_dolvol(data.trades, data.changes)


def factor_turn_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover from three monthly volume lags and the share count reported that month."""
    data = MarketData(spark, data_dir)
    factor_grid = as_coded.with_cell_factors(data.grid)
    return factor_grid.select(
        *as_coded.CELL_KEY, *as_coded.VOLUME_LAGS, "shares", "turn"
    )


def factor_zero_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per stock-month and add the join key for a one-month lag."""
    data = MarketData(spark, data_dir)
    return as_coded.totals_with_month_number(
        unpriced_totals(data.trades), data.changes
    ).selectExpr(
        "stock_id", "month_id", "trade_count AS zero", "month_id + 1 AS month_id_1"
    )


def factor_std_dolvol_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of share volume per stock-month."""
    data = MarketData(spark, data_dir)
    totals = as_coded.totals_with_month_number(
        unpriced_totals(data.trades), data.changes
    )
    return totals.selectExpr("stock_id", "month_id", "std_volume AS std_dolvol")


def factor_std_turn_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid with finite turnover, lagged trade count and traded value volatility."""
    data = MarketData(spark, data_dir)
    return as_coded.finite_turnover_panel(data.grid)


def factor_table_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five as-coded factors and their activity flag, before any rows are filtered."""
    data = MarketData(spark, data_dir)
    return as_coded.factor_table(data.trades, data.changes)
