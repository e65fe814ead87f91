"""Decile portfolio holdings, returns and transaction costs, without look-ahead bias."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    try_divide,
    when,
)

from tidepanel.columns import FACTORS, STOCK_MONTH_KEYS
from tidepanel.functions.months import month_index
from tidepanel.functions.stats import zero_if_null, weighted_mean
from tidepanel.research.cross_section import (
    CROSS_SECTION_KEYS,
    unpivot_non_null_factors,
)
from tidepanel.scaling.ranks import bucket, with_ranks
from tidepanel.scaling.workspace import pin

PORTFOLIO_KEYS = ["factor", "yearmon", "decile"]

_HOLDING_COLUMNS = ["market_value", "earned", "fate"]


def build_decile_holdings(
    table: DataFrame, universe: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Assign stocks to monthly decile portfolios, with one row per stock, month and factor.

    `table` holds stock-months with the factors and `market_value`. Stocks are eligible if they are
    `priced` in the `listed_universe` that month, regardless of later status. `earned` is the next
    month's holding return and `fate` its status; both are null in the universe's last month.
    """
    window = Window.partitionBy("stock_id").orderBy("yearmon")
    outcomes = {
        "earned": lead("holding_return").over(window),
        "fate": lead("status").over(window),
    }
    investable = universe.withColumns(outcomes).filter(col("status") == "priced")
    eligible = pin(
        table.select(*STOCK_MONTH_KEYS, *factors, "market_value").join(
            investable.select(*STOCK_MONTH_KEYS, *outcomes), STOCK_MONTH_KEYS
        )
    )
    ranked = with_ranks(
        unpivot_non_null_factors(eligible, factors, *_HOLDING_COLUMNS),
        CROSS_SECTION_KEYS,
        "value",
    )
    return ranked.withColumn("decile", bucket(10)).select(
        *PORTFOLIO_KEYS, "stock_id", *_HOLDING_COLUMNS
    )


def compute_holding_returns(holdings: DataFrame) -> DataFrame:
    """Compute portfolio returns from `build_decile_holdings`, including suspensions and delistings.

    `priced_return` includes only stocks still priced a month later, as a price-only study would.
    `bias` is the resulting survivorship bias: `priced_return` minus `equal_return`.
    """
    next_return = col("earned")
    next_status = col("fate")
    return (
        holdings.groupBy(*PORTFOLIO_KEYS)
        .agg(
            count("*").alias("stock_count"),
            count_if(next_status == "unpriced").alias("suspended_count"),
            count_if(next_status == "delisted").alias("delisted_count"),
            avg(next_return).alias("equal_return"),
            weighted_mean(next_return, col("market_value")).alias("weighted_return"),
            avg(when(next_status == "priced", next_return)).alias("priced_return"),
        )
        .withColumn("bias", col("priced_return") - col("equal_return"))
    )


def compute_trading_costs(holdings: DataFrame, round_trip: float = 0.003) -> DataFrame:
    """Compute turnover and net returns from rebalancing each portfolio to equal weights.

    `holdings` is the pinned output of `build_decile_holdings`. Weights drift with returns between
    rebalances. `turnover` is the fraction of the portfolio that must then be bought: 1 for a new
    portfolio or after a total loss. `entrant_count` counts stocks not held in the previous month.
    `round_trip` is the combined buy and sell cost as a fraction of the amount traded, deducted
    from `net_return` at purchase. Suspended stocks are sold at their last price.
    """
    if not 0 <= round_trip <= 1:
        raise ValueError("The round-trip cost must be a share between 0 and 1")
    growth_factor = 1 + col("earned")
    # Safe to broadcast: ten rows per factor and month, regardless of the number of stocks.
    totals = holdings.groupBy(*PORTFOLIO_KEYS).agg(
        count("*").alias("members"), F.sum(growth_factor).alias("wealth")
    )
    window = Window.partitionBy("stock_id", "factor").orderBy("yearmon")
    month = month_index(col("yearmon"))
    decile = col("decile")
    is_retained = (lag(month).over(window) == month - 1) & (
        lag(decile).over(window) == decile
    )
    drifted_weight = lag(try_divide(growth_factor, "wealth")).over(window)
    buy_weight = greatest(
        1 / col("members") - zero_if_null(when(is_retained, drifted_weight)), lit(0.0)
    )
    invested_fraction = 1 - round_trip * col("turnover")
    return (
        holdings.join(broadcast(totals), PORTFOLIO_KEYS)
        .withColumns({"stays": is_retained, "bought": buy_weight})
        .groupBy(*PORTFOLIO_KEYS)
        .agg(
            count("*").alias("stock_count"),
            (count("*") - count_if("stays")).alias("entrant_count"),
            F.sum("bought").alias("turnover"),
            avg("earned").alias("gross_return"),
        )
        .withColumn("net_return", invested_fraction * (1 + col("gross_return")) - 1)
    )
