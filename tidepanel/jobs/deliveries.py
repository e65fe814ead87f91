"""Incremental job that merges workbook deliveries into stored trades, changes and factors."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tidepanel.jobs import ingest
from tidepanel.jobs.refresh import FactorStore, TradeStore
from tidepanel.operators.cleaning import filter_identified_trades
from tidepanel.operators.revisions import tag_with_delivery
from tidepanel.sinks.table import Table
from tidepanel.sources.workbooks import TRADE_PREFIX

ARCHIVE_DELIVERY_ID = 0


class DeliveryOrderError(ValueError):
    """Raised when an out-of-order delivery would overwrite a newer delivery's restatements."""


class MarketStore:
    """Manages a `TradeStore`, a `FactorStore` and the `capital_changes` table under `output`."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.trades = TradeStore(spark, output)
        self.factors = FactorStore(spark, output)
        self.changes = Table(
            spark, posixpath.join(output, "capital_changes"), "delivery"
        )
        self._output = output

    def initialise(self, trades_df: DataFrame, changes_df: DataFrame) -> None:
        """Bootstrap the store from archived trades and changes, unless already initialised."""
        self.trades.initialise(trades_df)
        if not self.changes.exists():
            self.changes.overwrite(tag_with_delivery(changes_df, ARCHIVE_DELIVERY_ID))
        self.factors.initialise(self.trades.table.read(), self.changes.read())

    def receive(
        self,
        files_df: DataFrame,
        delivery_id: int,
        prefix: str = TRADE_PREFIX,
        strict: bool = False,
    ) -> DataFrame:
        """Apply a delivery, and return every stock-month of the factor table with its `status`.

        Deliveries must arrive in `delivery_id` order (e.g. 20240501). The latest can be replayed.
        """
        if delivery_id < self.changes.notes().get(
            "latest_delivery", ARCHIVE_DELIVERY_ID + 1
        ):
            raise DeliveryOrderError(
                f"Delivery {delivery_id} does not follow those already received"
            )
        sheets = ingest.read_delivery(files_df, self._output, prefix)
        cleaned_df, changes_df = sheets.screened(self._output, strict)
        incoming_trades_df = filter_identified_trades(cleaned_df)

        self.initialise(incoming_trades_df.limit(0), changes_df.limit(0))
        self.changes.replace(
            tag_with_delivery(changes_df, delivery_id),
            [delivery_id],
            latest_delivery=delivery_id,
        )
        self.trades.merge(incoming_trades_df)
        return self.factors.refresh(
            self.trades.table.read(), incoming_trades_df, self.changes.read()
        )
