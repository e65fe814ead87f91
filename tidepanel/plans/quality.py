"""Data quality reports on the inputs and their impact on the factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepanel.operators import activity, audits
from tidepanel.operators.cleaning import clean_trades, filter_identified_trades
from tidepanel.plans.inputs import MarketData


def month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's as-coded index and the trades dropped by the as-coded grid."""
    data = MarketData(spark, data_dir)
    return audits.month_calendar(data.trades, data.changes)


def zero_volume_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily rows with zero and non-zero volume over the full history."""
    data = MarketData(spark, data_dir)
    return activity.zero_volume_histogram(clean_trades(data.table("trade_rows")))


def repeated_stock_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate stock-days, distinguishing exact duplicates from conflicting rows."""
    data = MarketData(spark, data_dir)
    return audits.repeated_stock_days(data.trades)


def stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stocks have trades, capital changes or both, and where turnover is undefined."""
    data = MarketData(spark, data_dir)
    return audits.stock_coverage(data.trades, data.changes)


def factor_mode_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the as-coded and corrected factors by month."""
    data = MarketData(spark, data_dir)
    return audits.mode_differences(data.trades, data.changes)


def late_trade_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stock-months revised by late-arriving rows after their first publication."""
    data = MarketData(spark, data_dir)
    cleaned = clean_trades(data.table("trade_rows"), keep=["loaded_at"])
    return audits.late_revisions(filter_identified_trades(cleaned))
