"""Liquidity metrics over a rolling window of calendar days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stddev_samp, unix_date

from tidepanel.columns import STOCK_DAY_KEYS
from tidepanel.functions.stats import zero_if_null
from tidepanel.operators.daily import stock_day_window


def rolling_liquidity(turnover: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute counts, amounts and turnover over the `window_days` calendar days ending at each bar.

    Spark recomputes a sliding frame for every row, but evaluates an expanding frame incrementally.
    Counts and amounts sum exactly, so they are computed as differences of running totals; only the
    double columns use a sliding frame.
    """
    stock_window = stock_day_window("day")
    sliding_window = stock_window.rangeBetween(1 - window_days, 0)

    def exact_rolling_sum(value: Column) -> Column:
        def running_total(offset: int) -> Column:
            return F.sum(value).over(
                stock_window.rangeBetween(Window.unboundedPreceding, offset)
            )

        return running_total(0) - zero_if_null(running_total(-window_days))

    bars = turnover.withColumns(
        {"day": unix_date("trade_date"), "money": col("amount").cast("double")}
    )
    bar_count = exact_rolling_sum(lit(1))
    return bars.select(
        *STOCK_DAY_KEYS,
        bar_count.alias("bar_count"),
        exact_rolling_sum((col("volume") == 0).cast("int")).alias("zero_days"),
        (exact_rolling_sum(col("amount")).cast("double") / bar_count).alias(
            "mean_amount"
        ),
        stddev_samp("money").over(sliding_window).alias("std_amount"),
        F.sum("turnover").over(sliding_window).alias("sum_turnover"),
        stddev_samp("turnover").over(sliding_window).alias("std_turnover"),
    )
