"""The monthly panel and the five liquidity factors in corrected mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepanel.columns import STOCK_MONTH_KEYS
from tidepanel.functions.stats import try_cast_bigint
from tidepanel.jobs.export import FactorMode, export_rows
from tidepanel.operators import liquidity
from tidepanel.plans.inputs import MarketData, output_folder


def liquidity_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the five factors for each active stock-month and export them as CSV."""
    data = MarketData(spark, data_dir)
    raw_tables = data.table("trade_rows"), data.table("capital_rows")
    return export_rows(*raw_tables, output_folder(spark, output), FactorMode.CORRECTED)


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stock-month panel with totals, closing price and forward-filled share count."""
    data = MarketData(spark, data_dir)
    panel = data.panel(["trade_count", "zero_count", "volume", "amount", "close_price"])
    return panel.withColumn("volume", try_cast_bigint("volume"))


def factor_dolvol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log traded value, lagged by two months."""
    panel = MarketData(spark, data_dir).panel(["volume", "close_price"])
    return panel.select(*STOCK_MONTH_KEYS, liquidity.dolvol().alias("dolvol"))


def factor_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover from the previous three months' volume relative to the share count."""
    panel = MarketData(spark, data_dir).panel(["volume"])
    trailing_volume = try_cast_bigint(liquidity.trailing_volume()).alias(
        "trailing_volume"
    )
    return panel.select(
        *STOCK_MONTH_KEYS, trailing_volume, "shares", liquidity.turn().alias("turn")
    )


def factor_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero-volume trades in the previous month."""
    panel = MarketData(spark, data_dir).panel(["trade_count", "zero_count"])
    return panel.select(*STOCK_MONTH_KEYS, liquidity.zero().alias("zero"))


def factor_std_dolvol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility of traded value within each stock-month."""
    panel = MarketData(spark, data_dir).panel(["std_amount"])
    return panel.select(*STOCK_MONTH_KEYS, liquidity.std_dolvol().alias("std_dolvol"))


def factor_std_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility of share turnover within each stock-month."""
    panel = MarketData(spark, data_dir).panel(["std_volume"])
    return panel.select(*STOCK_MONTH_KEYS, liquidity.std_turn().alias("std_turn"))
