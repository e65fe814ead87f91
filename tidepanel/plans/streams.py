"""Run the streaming jobs over all available data. Reuse the same `output` to resume a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepanel.plans.inputs import MarketData, output_folder
from tidepanel.streaming.ingest import TradeDeduplicator, WorkbookIngest
from tidepanel.streaming.latest import LatestMarketValue
from tidepanel.streaming.monthly import LiquidityFactors, MonthlyTradeStats


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each incoming trade workbook once and return the per-file load ledger."""
    data = MarketData(spark, data_dir)
    return WorkbookIngest(
        data.stream("workbooks"), output_folder(spark, output)
    ).catch_up()


def stream_distinct_trades(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the trade stream by dropping re-exported copies."""
    data = MarketData(spark, data_dir)
    job = TradeDeduplicator(data.stream("trade_rows"), output_folder(spark, output))
    return job.catch_up().drop("yearmon")


def stream_monthly_trade_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update counts, sums and dispersion statistics per stock-month."""
    data = MarketData(spark, data_dir)
    return MonthlyTradeStats(
        data.stream("trade_rows"), output_folder(spark, output)
    ).catch_up()


def stream_liquidity_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the corrected factor table from the trade and capital change streams."""
    data = MarketData(spark, data_dir)
    streams = data.stream("trade_rows"), data.stream("capital_rows")
    return LiquidityFactors(*streams, output_folder(spark, output)).catch_up()


def stream_latest_market_value(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each stock's latest price, share count and market value."""
    data = MarketData(spark, data_dir)
    streams = data.stream("trade_rows"), data.stream("capital_rows")
    return LatestMarketValue(*streams, output_folder(spark, output)).catch_up()
