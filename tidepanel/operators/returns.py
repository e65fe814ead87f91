"""Monthly returns, size and momentum. Prices are unadjusted and never forward-filled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, log, product

from tidepanel.functions.stats import (
    simple_return,
    zero_if_null,
    positive_or_null,
    weighted_mean,
)
from tidepanel.operators.panel import lag_months


def is_priced() -> Column:
    """Return a predicate for rows with a closing price. Apply it only after computing lags."""
    return col("close_price").isNotNull()


def price(months: int) -> Column:
    """Return the stock's closing price lagged by `months`."""
    return lag_months("close_price", months) if months else col("close_price")


def forward_return(months: int) -> Column:
    return simple_return(price(-months), price(0))


def market_value() -> Column:
    return col("close_price") * positive_or_null("shares")


def cumulative_growth(return_col: str) -> Column:
    """Compound returns into a growth factor, given one row per month. Null returns count as 0."""
    return product(1 + zero_if_null(return_col)).over(Window.orderBy("yearmon"))


def with_returns(panel: DataFrame) -> DataFrame:
    """Add current and next-month returns, market value and log market value to the panel."""
    return panel.withColumns(
        {
            "month_return": simple_return(price(0), price(1)),
            "next_return": forward_return(1),
            "market_value": market_value(),
            "log_size": log(market_value()),
        }
    )


def with_momentum(panel: DataFrame) -> DataFrame:
    """Add short- and long-term reversal, 6- and 12-month momentum, and change in momentum."""
    p1, p2, p7, p13, p37 = map(price, (1, 2, 7, 13, 37))
    return panel.withColumns(
        {
            "mom1m": simple_return(p1, p2),
            "mom6m": simple_return(p2, p7),
            "mom12m": simple_return(p2, p13),
            "mom36m": simple_return(p13, p37),
            "chmom": p1 / p7 - p7 / p13,
        }
    )


def market_returns(panel: DataFrame) -> DataFrame:
    """Compute equal- and value-weighted monthly market returns, and an index with base 100."""
    month_return = col("month_return")
    return (
        with_returns(panel)
        .withColumn("opening_value", lag_months(market_value(), 1))
        .filter(month_return.isNotNull())
        .groupBy("yearmon")
        .agg(
            count("*").alias("stock_count"),
            avg(month_return).alias("equal_return"),
            weighted_mean(month_return, col("opening_value")).alias("weighted_return"),
        )
        .withColumn("index_level", 100 * cumulative_growth("weighted_return"))
    )
