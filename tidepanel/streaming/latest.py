"""Streaming job that maintains each stock's latest price, share count and market value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tidepanel.columns import SOURCE_POSITION_COLUMNS
from tidepanel.functions.stats import positive_or_null
from tidepanel.scaling.workspace import pin
from tidepanel.streaming.events import build_market_events
from tidepanel.streaming.job import StreamJob


class LatestMarketValue(StreamJob):
    """Maintains one row per stock in `market_values`.

    Records are ordered by date, then source position, so late data never overwrites newer values.
    """

    output_mode = "update"

    def __init__(
        self, trade_rows: DataFrame, capital_rows: DataFrame, output: str
    ) -> None:
        price_struct = when(
            col("price") > 0, struct("trade_date", *SOURCE_POSITION_COLUMNS, "price")
        )
        shares_struct = when(
            col("shares").isNotNull(),
            struct("change_date", *SOURCE_POSITION_COLUMNS, "shares"),
        )
        latest_values = (
            build_market_events(trade_rows, capital_rows)
            .groupBy("stock_id")
            .agg(
                F.max(price_struct).alias("trade"), F.max(shares_struct).alias("change")
            )
            .select(
                "stock_id",
                "trade.price",
                col("trade.trade_date").alias("price_date"),
                "change.shares",
                col("change.change_date").alias("shares_date"),
                (col("trade.price") * positive_or_null("change.shares")).alias(
                    "market_value"
                ),
            )
        )
        super().__init__(latest_values, output)
        self.result = self.keyed_table("market_values", ["stock_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.result.upsert(pin(batch_df))
