"""Incrementally update the version history of each stock-day as deliveries arrive."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidepanel.columns import SOURCE_POSITION_COLUMNS
from tidepanel.operators.panel import with_trade_month
from tidepanel.operators.versions import REPORT_KEY, daily_reports, version_history
from tidepanel.scaling.joins import attach
from tidepanel.scaling.workspace import pin
from tidepanel.sinks.table import Table


class HistoryStore:
    """Manages the `trade_history` table and its source table, `trade_reports`, under `output`.

    Reports are stored even if they changed nothing, so deliveries can be applied in any order and
    retried after an interruption. Each delivery rebuilds the history of only the affected months.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.reports = Table(spark, posixpath.join(output, "trade_reports"), "yearmon")
        self.history = Table(spark, posixpath.join(output, "trade_history"), "yearmon")

    def initialise(self, trades: DataFrame) -> None:
        """Bootstrap from archived trades with a `loaded_at` column. No-op if both tables exist."""
        if self.reports.exists() and self.history.exists():
            return
        reports = _build_reports(
            trades.withColumnRenamed("loaded_at", "arrived_at"), archived=True
        )
        self.reports.overwrite(reports, arranged=True)
        self.history.overwrite(_build_history(self.reports.read()), arranged=True)

    def apply(self, trades: DataFrame, files: DataFrame) -> DataFrame:
        """Upsert delivered trades as of each source file's `modified_at`, and return the history."""
        arrival_times = files.selectExpr(
            "file_path AS src_file", "modified_at AS arrived_at"
        )
        timestamped_trades = attach(
            trades, pin(arrival_times), ["src_file"], spread_by=SOURCE_POSITION_COLUMNS
        )
        reports = pin(_build_reports(timestamped_trades, archived=False))
        self.reports.upsert(reports, [*REPORT_KEY, "archived"])
        months = self.reports.partitions_of(reports)
        self.history.replace(
            _build_history(self.reports.read(months)), months, arranged=True
        )
        return self.history.read().drop("yearmon")


def _build_reports(trades: DataFrame, archived: bool) -> DataFrame:
    return with_trade_month(daily_reports(trades)).withColumn("archived", lit(archived))


def _build_history(reports: DataFrame) -> DataFrame:
    return with_trade_month(version_history(reports))
