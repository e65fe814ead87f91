"""Streaming jobs that incrementally update monthly statistics and the factor table.

Both aggregate by stock and month in Spark's state store, reusing the batch panel's expressions.
There is no watermark, because rows can arrive months late and must still be included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidepanel.columns import FACTORS, STOCK_MONTH_KEYS
from tidepanel.functions.months import month_index
from tidepanel.functions.stats import try_cast_bigint
from tidepanel.operators import panel
from tidepanel.operators.cleaning import clean_trades, filter_identified_trades
from tidepanel.operators.liquidity import LONGEST_LAG, is_active, liquidity_factors
from tidepanel.operators.revisions import compare_factors
from tidepanel.scaling.joins import build_pushdown_filter
from tidepanel.scaling.workspace import pin
from tidepanel.streaming.events import build_market_events
from tidepanel.streaming.job import StreamJob


class MonthlyTradeStats(StreamJob):
    """Maintains counts, sums and dispersion statistics per stock-month in `monthly_stats`."""

    output_mode = "update"

    def __init__(self, trade_rows: DataFrame, output: str) -> None:
        trades = panel.with_trade_month(
            filter_identified_trades(clean_trades(trade_rows))
        )
        statistics = panel.trade_statistics(trades).withColumn(
            "volume", try_cast_bigint("volume")
        )
        super().__init__(statistics, output)
        self.result = self.keyed_table("monthly_stats", STOCK_MONTH_KEYS, "yearmon")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.result.upsert(pin(batch_df))


class LiquidityFactors(StreamJob):
    """Keeps the corrected `factors` table consistent with a batch run over all data received.

    Each micro-batch upserts `monthly_facts` and recomputes the affected stocks from its earliest
    month onward. A new latest month applies to every stock, so all stocks are then recomputed.
    """

    output_mode = "update"

    def __init__(
        self, trade_rows: DataFrame, capital_rows: DataFrame, output: str
    ) -> None:
        facts = panel.trade_statistics(
            build_market_events(trade_rows, capital_rows),
            panel.last_price().alias("close_price"),
            panel.last_shares().alias("shares"),
        )
        super().__init__(facts, output)
        self.facts = self.keyed_table("monthly_facts", STOCK_MONTH_KEYS, "yearmon")
        self.result = self.keyed_table("factors", STOCK_MONTH_KEYS, "yearmon")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = pin(batch_df)
        self.facts.upsert(updates)
        prev_last_month = self.result.notes().get("last_month", 0)
        months = [row.yearmon for row in updates.select("yearmon").distinct().collect()]
        first_month = min([prev_last_month, *months])
        last_month = max([prev_last_month, *months])

        def compute_factors(facts: DataFrame) -> DataFrame:
            return liquidity_factors(panel.fill_months(facts, lit(last_month)))

        if not self.result.exists():
            self.result.upsert(pin(compute_factors(updates)), last_month=last_month)
            return
        month_filter = col("yearmon") >= first_month
        facts, existing = self._facts_behind(first_month), self.result.read().filter(
            month_filter
        )
        if prev_last_month == last_month:
            affected_stocks = updates.select("stock_id")
            stock_filter = build_pushdown_filter(updates, "stock_id")
            facts = facts.filter(stock_filter).join(
                affected_stocks, "stock_id", "left_semi"
            )
            existing = existing.filter(stock_filter).join(
                affected_stocks, "stock_id", "left_semi"
            )
        changed_rows = compare_factors(
            existing, compute_factors(facts).filter(month_filter)
        ).filter("differs")
        revised_factors = pin(changed_rows.select(*STOCK_MONTH_KEYS, *FACTORS))
        self.result.upsert(revised_factors, delete=~is_active(), last_month=last_month)

    def _facts_behind(self, first_month: int) -> DataFrame:
        """Read the inputs for factors from `first_month` onward: recent totals and all share counts."""
        facts = self.facts.read()
        is_recent = (
            month_index(col("yearmon")) >= month_index(lit(first_month)) - LONGEST_LAG
        )
        share_history = (
            facts.filter(~is_recent)
            .select(*STOCK_MONTH_KEYS, "shares")
            .dropna(subset=["shares"])
        )
        return facts.filter(is_recent).unionByName(
            share_history, allowMissingColumns=True
        )
