"""The five liquidity factors in as-coded mode, for studies that depend on its simpler arithmetic.

Differences from the corrected mode in `liquidity`:

- Only stocks and months present in the capital changes are included; lags skip other months.
- Share counts are not forward-filled past the month of the change, so `turn` is usually infinite.
- `dolvol` is the log of each trade's amount, so a stock-month has one row per trade.
- `zero` counts all trades; `std_dolvol` uses volume and `std_turn` uses traded amount.
- Missing values are treated as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    log,
    map_from_entries,
    month,
    nanvl,
    nullif,
    posexplode,
    signum,
    struct,
    try_element_at,
    when,
    year,
)

from tidepanel.columns import FACTORS, SOURCE_POSITION_COLUMNS, STOCK_MONTH_KEYS
from tidepanel.functions.months import date_key, yearmon
from tidepanel.functions.stats import try_cast_bigint, is_infinite, zero_if_null
from tidepanel.operators.liquidity import DOLVOL_LAG, TURNOVER_MONTHS, ZERO_LAG
from tidepanel.operators.panel import lag_months, unpriced_totals, with_trade_month
from tidepanel.scaling.joins import attach
from tidepanel.scaling.workspace import pin

CELL_KEY = [*STOCK_MONTH_KEYS, "month_id"]
VOLUME_LAGS = [f"volume_lag{lag}" for lag in range(1, TURNOVER_MONTHS + 1)]

_INFINITY = float("inf")


def month_list(changes: DataFrame) -> Column:
    """Return the distinct months with a capital change (at most 2,400) as a sorted array literal."""
    months = sorted(
        row.yearmon for row in changes.select("yearmon").distinct().collect()
    )
    return expr(f"array({', '.join(map(str, months))})").cast("array<int>")


def month_number(months: Column) -> Column:
    """Return the zero-based index of the row's `yearmon` in `months`, or null if it is absent."""
    return (nullif(array_position(months, col("yearmon")), lit(0)) - 1).cast("int")


def log_amount() -> Column:
    """Return the log of the trade amount with IEEE semantics: -Infinity for 0, NaN if negative."""
    amount = col("amount").cast("double")
    return when(amount == 0, -_INFINITY).otherwise(
        coalesce(log(amount), lit(float("nan")))
    )


def trade_dolvol() -> Column:
    """Return a trade's `dolvol` for the factor table, replacing NaN with 0."""
    return nanvl(log_amount(), lit(0.0))


def activity_flag(dolvol: Column) -> Column:
    """Sum the five factors. A row is inactive if the sum is exactly 0."""
    return sum(map(col, FACTORS[1:]), dolvol)


def month_keyed_trades(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Add date parts, compact date and month keys, and `month_id` to every trade."""
    trade_date = col("trade_date")
    date_columns = {
        "trade_year": year(trade_date),
        "trade_month": month(trade_date),
        "date_key": date_key(trade_date),
        "yearmon": yearmon(trade_date),
    }
    return trades.withColumns(date_columns).withColumn(
        "month_id", month_number(month_list(changes))
    )


def daily_dolvol(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each trade's log amount and the ID of the month that uses it as a lagged value."""
    return month_keyed_trades(trades, changes).select(
        "stock_id",
        "month_id",
        "amount",
        log_amount().alias("dolvol"),
        (col("month_id") + DOLVOL_LAG).alias("month_id_2"),
        *SOURCE_POSITION_COLUMNS,
    )


def totals_with_month_number(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Add `month_id` to the monthly totals and drop months that are not in the month list.

    Stocks without capital changes are retained.
    """
    indexed_totals = totals.withColumn("month_id", month_number(month_list(changes)))
    return indexed_totals.filter(col("month_id").isNotNull())


def last_change_per_month(changes: DataFrame) -> DataFrame:
    """Return each stock-month's last change in file order, regardless of date or share count."""
    last_change = F.max(
        struct(*SOURCE_POSITION_COLUMNS, "change_date", "shares")
    ).alias("last")
    return (
        changes.groupBy(*STOCK_MONTH_KEYS)
        .agg(last_change)
        .select(
            *STOCK_MONTH_KEYS,
            "last.change_date",
            "last.shares",
            "last.src_file",
            "last.src_row",
        )
    )


def grid(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Build a dense grid of all stocks and months in `changes`, with totals and share counts."""
    share_counts = last_change_per_month(changes).select(*STOCK_MONTH_KEYS, "shares")
    shares_by_month = map_from_entries(collect_list(struct("yearmon", "shares")))
    stock_months = (
        share_counts.groupBy("stock_id")
        .agg(shares_by_month.alias("counts"))
        .select("*", posexplode(month_list(changes)).alias("month_id", "yearmon"))
        .select(*CELL_KEY, try_element_at("counts", "yearmon").alias("shares"))
    )
    return stock_months.join(totals, STOCK_MONTH_KEYS, "left").fillna(
        0, ["trade_count", "volume"]
    )


def with_cell_factors(stock_months: DataFrame) -> DataFrame:
    """Add the volume lags and the four stock-month-level factors to the grid."""
    lags = {
        name: zero_if_null(lag_months("volume", lag))
        for lag, name in enumerate(VOLUME_LAGS, 1)
    }
    trailing_volume = sum(map(col, VOLUME_LAGS[1:]), col(VOLUME_LAGS[0])).cast("double")
    turnover = (
        when(trailing_volume == 0, 0.0)
        .when(col("shares") == 0, signum(trailing_volume) * _INFINITY)
        .otherwise(trailing_volume / col("shares"))
    )
    return stock_months.withColumns(
        {**lags, "shares": zero_if_null("shares")}
    ).withColumns(
        {
            **{name: try_cast_bigint(name) for name in VOLUME_LAGS},
            "turn": turnover,
            "zero": col("trade_count"),
            "std_dolvol": zero_if_null("std_volume"),
            "std_turn": zero_if_null("std_amount"),
        }
    )


def finite_turnover_panel(stock_months: DataFrame) -> DataFrame:
    """Return turnover with infinities set to 0, the previous month's trade count and `std_turn`."""
    turnover = col("turn")
    return with_cell_factors(stock_months).select(
        *CELL_KEY,
        *VOLUME_LAGS,
        "shares",
        when(is_infinite(turnover), 0.0).otherwise(turnover).alias("turn"),
        zero_if_null(lag_months("zero", ZERO_LAG)).alias("zero"),
        "std_turn",
    )


def factor_table(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the five factors and their activity `flag`.

    The result has one row per trade on the grid, plus one per stock-month without trades.
    """
    stock_months = with_cell_factors(grid(unpriced_totals(trades), changes))
    daily = with_trade_month(trades).select(
        *STOCK_MONTH_KEYS, *SOURCE_POSITION_COLUMNS, trade_dolvol().alias("dolvol")
    )
    joined = _join_cells_to_trades(
        stock_months.select(*CELL_KEY, "trade_count", *FACTORS[1:]),
        daily,
        STOCK_MONTH_KEYS,
    )
    filled = joined.withColumn("dolvol", zero_if_null("dolvol"))
    return filled.select(
        *CELL_KEY, *FACTORS, activity_flag(col("dolvol")).alias("flag")
    )


def liquidity_factors(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the factor table with inactive rows filtered out."""
    return (
        factor_table(trades, changes)
        .filter(col("flag") != 0)
        .select(*STOCK_MONTH_KEYS, *FACTORS)
    )


def lagged_daily_dolvol(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Left join each stock-month to the log amounts of its trades from two grid months earlier."""
    stock_months = grid(unpriced_totals(trades), changes).select(
        *CELL_KEY,
        lag_months("yearmon", DOLVOL_LAG).alias("traded_in"),
        zero_if_null(lag_months("trade_count", DOLVOL_LAG)).alias("trade_count"),
    )
    daily = trades.withColumns(
        {"traded_in": yearmon("trade_date"), "dolvol": log_amount()}
    )
    joined = _join_cells_to_trades(stock_months, daily, ["stock_id", "traded_in"])
    return joined.select(*CELL_KEY, "trade_date", "dolvol")


def _join_cells_to_trades(
    stock_months: DataFrame, daily: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join stock-months to their `trade_count` trades, allowing skewed keys to be split."""
    stock_months = pin(stock_months)
    has_trades = col("trade_count") > 0
    matched = attach(
        daily,
        stock_months.filter(has_trades),
        join_keys,
        spread_by=SOURCE_POSITION_COLUMNS,
    )
    return matched.unionByName(
        stock_months.filter(~has_trades), allowMissingColumns=True
    )
