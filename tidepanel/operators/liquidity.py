"""The five monthly liquidity factors in corrected mode: one row per stock-month, no NaN or inf.

Each factor is a Column over the monthly panel, and is null where it is undefined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log, try_divide, when

from tidepanel.columns import FACTORS, STOCK_MONTH_KEYS
from tidepanel.operators.panel import lag_months, stock_month_window

TURNOVER_MONTHS = 3
DOLVOL_LAG = 2
ZERO_LAG = 1
LONGEST_LAG = max(TURNOVER_MONTHS, DOLVOL_LAG, ZERO_LAG)


def dolvol() -> Column:
    """Return log dollar volume (volume times closing price), lagged two months."""
    return log(lag_months("volume", DOLVOL_LAG) * lag_months("close_price", DOLVOL_LAG))


def trailing_volume() -> Column:
    """Return total volume over the previous three months."""
    return F.sum("volume").over(stock_month_window().rowsBetween(-TURNOVER_MONTHS, -1))


def turn() -> Column:
    """Return share turnover: trailing volume divided by the current month's share count."""
    return try_divide(trailing_volume().cast("double"), "shares")


def zero() -> Column:
    """Return the previous month's count of zero-volume trades, or null if it had no trades."""
    return when(
        lag_months("trade_count", ZERO_LAG) > 0, lag_months("zero_count", ZERO_LAG)
    )


def std_dolvol() -> Column:
    """Return the standard deviation of the month's trade amounts."""
    return col("std_amount")


def std_turn() -> Column:
    """Return the standard deviation of the month's trade volumes, divided by the share count."""
    return try_divide("std_volume", "shares")


def with_liquidity(panel: DataFrame) -> DataFrame:
    """Add the five factors to the panel."""
    factor_columns = [dolvol(), turn(), zero(), std_dolvol(), std_turn()]
    return panel.withColumns(dict(zip(FACTORS, factor_columns, strict=True)))


def is_active() -> Column:
    """Return a predicate for rows with at least one non-null, non-zero factor."""
    return expr(" OR ".join(f"coalesce({factor}, 0) != 0" for factor in FACTORS))


def liquidity_factors(panel: DataFrame) -> DataFrame:
    """Build the factor table, with the five factors for every active stock-month."""
    return with_liquidity(panel).filter(is_active()).select(*STOCK_MONTH_KEYS, *FACTORS)
