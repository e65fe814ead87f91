"""Input tables in a data directory and the derived DataFrames shared across queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidepanel.columns import FACTORS, STOCK_MONTH_KEYS
from tidepanel.operators import as_coded, daily, total_returns
from tidepanel.operators.cleaning import (
    clean_capital,
    clean_trades,
    filter_identified_trades,
)
from tidepanel.operators.industries import industry_periods
from tidepanel.operators.liquidity import is_active, with_liquidity
from tidepanel.operators.panel import monthly_panel, traded_panel, unpriced_totals
from tidepanel.operators.returns import with_returns
from tidepanel.research.cross_section import rank_scale_factors
from tidepanel.scaling.workspace import make_scratch_path, pin
from tidepanel.sources.tables import read_table, stream_table


class MarketData:
    """Access to the input tables listed in the README. Tables are read on demand."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self._spark, self._data_dir, name)

    @cached_property
    def trades(self) -> DataFrame:
        return filter_identified_trades(clean_trades(self.table("trade_rows")))

    @cached_property
    def changes(self) -> DataFrame:
        return clean_capital(self.table("capital_rows"))

    @cached_property
    def bars(self) -> DataFrame:
        return daily.daily_bars(self.trades)

    @cached_property
    def excess_returns(self) -> DataFrame:
        adjusted = total_returns.adjusted_prices(
            self.bars, self.table("corporate_actions")
        )
        return total_returns.monthly_excess_returns(
            adjusted, self.table("risk_free_rates")
        )

    @cached_property
    def share_history(self) -> DataFrame:
        return daily.share_count_history(self.changes)

    @cached_property
    def turnover(self) -> DataFrame:
        return daily.with_turnover(self.bars, self.share_history)

    @cached_property
    def periods(self) -> DataFrame:
        return industry_periods(
            self.table("industry_rulings"), self.table("industries")
        )

    @cached_property
    def traded_panel(self) -> DataFrame:
        return traded_panel(self.trades, self.changes)

    @cached_property
    def grid(self) -> DataFrame:
        return as_coded.grid(unpriced_totals(self.trades), self.changes)

    def panel(self, measures: Sequence[str] | None = None) -> DataFrame:
        return monthly_panel(self.trades, self.changes, measures)

    def factor_table(self, *extra_cols: str) -> DataFrame:
        """Materialise the corrected factor table, including `extra_cols` from `with_returns`."""
        active = with_returns(with_liquidity(self.panel())).filter(is_active())
        return pin(active.select(*STOCK_MONTH_KEYS, *FACTORS, *extra_cols))

    def scaled_factors(self) -> DataFrame:
        return rank_scale_factors(self.factor_table("next_return"))


def output_folder(spark: SparkSession, output: str | None) -> str:
    return output or make_scratch_path(spark, "output")
