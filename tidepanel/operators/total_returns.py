"""Total returns adjusted for dividends and splits, and excess returns over the risk-free rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    max_by,
    product,
    sequence,
    try_divide,
    when,
)

from tidepanel.columns import STOCK_DAY_KEYS, STOCK_MONTH_KEYS, require_columns
from tidepanel.functions.months import month_index, yearmon, index_to_yearmon
from tidepanel.functions.stats import simple_return, is_finite, zero_if_null
from tidepanel.operators.panel import stock_month_window, with_trade_month
from tidepanel.scaling.joins import attach
from tidepanel.scaling.partitions import estimate_partition_count

_ACTION_COLUMNS = ["action_id", "stkcd", "ex_date", "cash_per_share", "share_factor"]


def aggregate_payouts(actions: DataFrame) -> DataFrame:
    """Aggregate `cash` per share and the split `factor` by stock and ex-date (as `trade_date`).

    Rows are deduplicated, and a null cash amount or factor means no dividend or no split. Actions
    with a null stock or date, negative cash, a non-positive factor or a non-finite value are
    ignored.
    """
    require_columns(actions, _ACTION_COLUMNS, "Corporate actions")
    cash = zero_if_null("cash_per_share")
    factor = coalesce("share_factor", lit(1.0))
    return (
        actions.select(*_ACTION_COLUMNS)
        .dropna(subset=["stkcd", "ex_date"])
        .filter(is_finite(cash) & is_finite(factor) & (cash >= 0) & (factor > 0))
        .distinct()
        .groupBy(col("stkcd").alias("stock_id"), col("ex_date").alias("trade_date"))
        .agg(F.sum(cash).alias("cash"), product(factor).alias("factor"))
    )


def adjusted_prices(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute `total_return` between consecutive priced bars, and the compounded `adjusted_price`.

    Each holding period starts with one share. On each ex-date in the period, the holding earns the
    dividend and is then multiplied by the split factor. Payouts are unioned into each stock's
    timeline, so all windows share one shuffle and hold at most two rows per calendar day.
    """
    close = col("close_price")
    num_partitions = estimate_partition_count(bars)
    # Match the partitioning of `daily_bars` on both sides so the union does not reshuffle the bars.
    timeline = (
        bars.filter(close.isNotNull())
        .select(*STOCK_DAY_KEYS, close)
        .repartition(num_partitions, "stock_id")
        .unionByName(
            aggregate_payouts(actions).repartition(num_partitions, "stock_id"),
            allowMissingColumns=True,
        )
    )
    # Payouts have a null price, so they sort before the bar on the same date.
    stock_window = Window.partitionBy("stock_id").orderBy("trade_date", close)
    preceding_frame = Window.unboundedPreceding, -1
    period_window = Window.partitionBy("stock_id", "period").orderBy(
        "trade_date", close
    )
    # Same row order as `stock_window`, but reuses the sort from `period_window`.
    presorted_window = Window.partitionBy("stock_id").orderBy(
        "period", "trade_date", close
    )
    shares_held = coalesce(
        product("factor").over(period_window.rowsBetween(*preceding_frame)), lit(1.0)
    )
    dividends = zero_if_null(F.sum(col("holding") * col("cash")).over(period_window))
    position_value = col("worth")
    previous_close = col("previous")
    adjustment_factor = when(
        previous_close.isNotNull(), position_value / close
    ).otherwise(1.0)
    return (
        timeline.withColumn(
            "period", count(close).over(stock_window.rowsBetween(*preceding_frame))
        )
        .withColumn("holding", shares_held)
        .withColumn("worth", col("holding") * close + dividends)
        .filter(close.isNotNull())
        .withColumn("previous", lag(close).over(presorted_window))
        .select(
            *STOCK_DAY_KEYS,
            close,
            simple_return(position_value, previous_close).alias("total_return"),
            (close * product(adjustment_factor).over(presorted_window)).alias(
                "adjusted_price"
            ),
        )
    )


def monthly_excess_returns(adjusted_bars: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute `total_return`, `excess_return` and `next_excess_return` per priced stock-month.

    Returns never span missing months, and rates are never forward-filled.
    """
    require_columns(rates, ["yearmon", "monthly_rate"], "Risk-free rates")
    valid_rates = rates.filter(is_finite(col("monthly_rate"))).select(
        col("yearmon").try_cast("int").alias("yearmon"), "monthly_rate"
    )
    month_end_price = max_by("adjusted_price", "trade_date").alias("level")
    monthly_prices = (
        with_trade_month(adjusted_bars).groupBy(*STOCK_MONTH_KEYS).agg(month_end_price)
    )
    prices_with_rates = attach(
        monthly_prices, valid_rates, ["yearmon"], spread_by=["stock_id"], how="left"
    )

    def value_at_offset(column: str, offset: int) -> Column:
        return F.max(column).over(stock_month_window().rangeBetween(offset, offset))

    return (
        prices_with_rates.withColumn("month_id", month_index(col("yearmon")))
        .withColumn(
            "total_return", simple_return(col("level"), value_at_offset("level", -1))
        )
        .withColumn("excess_return", col("total_return") - col("monthly_rate"))
        .withColumn("next_excess_return", value_at_offset("excess_return", 1))
        .select(
            *STOCK_MONTH_KEYS, "total_return", "excess_return", "next_excess_return"
        )
    )


def trailing_dividends(actions: DataFrame) -> DataFrame:
    """Compute trailing 12-month `dividends` per share, split-adjusted to each stock-month's end.

    Stock-months with no corporate action in those 12 months are omitted.
    """
    ex_month = month_index(yearmon("trade_date"))
    reverse_window = Window.partitionBy(*STOCK_MONTH_KEYS).orderBy(desc("trade_date"))
    return (
        aggregate_payouts(actions)
        .withColumn("month_id", explode(sequence(ex_month, ex_month + 11)))
        .withColumn("yearmon", index_to_yearmon(col("month_id")))
        .withColumn("cash", try_divide("cash", product("factor").over(reverse_window)))
        .groupBy(*STOCK_MONTH_KEYS)
        .agg(F.sum("cash").alias("dividends"))
    )
