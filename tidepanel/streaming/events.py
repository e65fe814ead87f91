"""Combine trades and capital changes into a single stream for jobs that aggregate both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline_outer, struct

from tidepanel.operators.cleaning import (
    clean_capital,
    clean_trades,
    filter_identified_trades,
)
from tidepanel.operators.panel import with_trade_month


def build_market_events(trade_rows: DataFrame, capital_rows: DataFrame) -> DataFrame:
    """Union cleaned trades and capital changes, each with `yearmon`; missing columns are null."""
    trades = with_trade_month(filter_identified_trades(clean_trades(trade_rows)))
    events = trades.unionByName(clean_capital(capital_rows), allowMissingColumns=True)
    # The generator is an optimizer barrier. Without it, Spark prunes a source that is empty in a
    # micro-batch and simplifies downstream aggregates, which then no longer match the stored state.
    return events.select(inline_outer(array(struct(*events.columns))))
