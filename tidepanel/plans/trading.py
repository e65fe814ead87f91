"""Daily measures and market-wide trading activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepanel.columns import STOCK_DAY_KEYS
from tidepanel.operators import activity, daily
from tidepanel.operators.rolling import rolling_liquidity
from tidepanel.plans.inputs import MarketData


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stock-day, with closing price and daily return."""
    return MarketData(spark, data_dir).bars


def share_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each share count."""
    return MarketData(spark, data_dir).share_history


def daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective share count, turnover and market value for each stock-day."""
    data = MarketData(spark, data_dir)
    return data.turnover.select(
        *STOCK_DAY_KEYS, "volume", "shares", "turnover", "market_value"
    )


def rolling_daily_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute liquidity measures over a trailing 90-day window for each stock-day."""
    return rolling_liquidity(MarketData(spark, data_dir).turnover)


def no_trade_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all runs of consecutive market days on which a stock did not trade."""
    data = MarketData(spark, data_dir)
    return daily.no_trade_spells(data.bars, daily.market_days(data.trades))


def capital_change_volume_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean turnover on the market days around share count increases and decreases."""
    data = MarketData(spark, data_dir)
    calendar = daily.market_days(data.trades)
    return daily.turnover_around_changes(data.turnover, data.share_history, calendar)


def most_traded_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most traded stocks per month and their market share."""
    return activity.most_traded_stocks(MarketData(spark, data_dir).trades)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of trade amount by month, by year and overall."""
    return activity.amount_quantiles(MarketData(spark, data_dir).trades)


def approx_active_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stocks traded in each month and its trailing year."""
    return activity.active_stocks(MarketData(spark, data_dir).trades)
