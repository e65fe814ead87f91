"""Incrementally update stored trades and factors as deliveries arrive.

All tables are partitioned by month, and a delivery rewrites only the affected partitions. Every
step writes absolute values and is idempotent, so an interrupted job can be rerun from the start.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tidepanel.columns import FACTORS, STOCK_MONTH_KEYS, TRADE_COLUMNS
from tidepanel.operators.liquidity import is_active, liquidity_factors
from tidepanel.operators.panel import (
    monthly_totals,
    panel_from_totals,
    with_trade_month,
)
from tidepanel.operators.revisions import compare_factors, merge_trades
from tidepanel.scaling.tasks import run_concurrently
from tidepanel.scaling.workspace import pin
from tidepanel.sinks.table import Table


class TradeStore:
    """Manages the daily `trades` table under `output`."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.table = Table(spark, posixpath.join(output, "trades"), "yearmon")

    def initialise(self, trades: DataFrame) -> None:
        """Bootstrap the table from `trades`. No-op if it already exists."""
        if not self.table.exists():
            archived = trades.select(*TRADE_COLUMNS, lit("kept").alias("origin"))
            self.table.overwrite(with_trade_month(archived))

    def merge(self, delivery: DataFrame) -> DataFrame:
        """Upsert delivered trades and return the full table, with `origin` relative to this merge."""
        delivery = pin(with_trade_month(delivery))
        months = self.table.partitions_of(delivery)
        merged = merge_trades(self.table.read(months), delivery)
        self.table.replace(with_trade_month(merged), months)
        origin = when(col("yearmon").isin(months), col("origin")).otherwise("kept")
        return self.table.read().select(*TRADE_COLUMNS, origin.alias("origin"))


class FactorStore:
    """Manages the corrected `factors` table and its source, `monthly_totals`, under `output`."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.totals = Table(spark, posixpath.join(output, "monthly_totals"), "yearmon")
        self.factors = Table(spark, posixpath.join(output, "factors"), "yearmon")

    def initialise(self, trades: DataFrame, changes: DataFrame) -> None:
        """Bootstrap both tables from the full history. No-op if both already exist."""
        if self.totals.exists() and self.factors.exists():
            return
        totals = pin(monthly_totals(trades))
        run_concurrently(
            trades.sparkSession,
            lambda: self.totals.overwrite(totals),
            lambda: self.factors.overwrite(pin(_factors(totals, changes))),
        )

    def refresh(
        self, trades: DataFrame, delivery: DataFrame, changes: DataFrame
    ) -> DataFrame:
        """Update the factors and return every stock-month with its `status`.

        `trades` are the stored trades, with or without `delivery` merged in; only the months in
        the delivery are used. `changes` must contain all capital changes, both existing and new.
        """
        delivery = pin(with_trade_month(delivery))
        months = self.totals.partitions_of(delivery)
        trades_with_month = (
            trades if "yearmon" in trades.columns else with_trade_month(trades)
        )
        merged = merge_trades(
            pin(trades_with_month.filter(col("yearmon").isin(months))), delivery
        )
        self.totals.replace(pin(monthly_totals(merged)), months)

        comparison = pin(
            compare_factors(self.factors.read(), _factors(self.totals.read(), changes))
        )
        changed_factors = comparison.filter("differs").select(
            *STOCK_MONTH_KEYS, *FACTORS
        )
        self.factors.upsert(changed_factors, STOCK_MONTH_KEYS, delete=~is_active())
        return comparison.drop("differs")


def _factors(totals: DataFrame, changes: DataFrame) -> DataFrame:
    return liquidity_factors(panel_from_totals(totals, changes))
