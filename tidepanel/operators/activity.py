"""Market-wide trading summaries: zero-volume rows, most traded stocks, trade sizes and breadth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from tidepanel.columns import STOCK_MONTH_KEYS
from tidepanel.functions.cells import MONEY_TYPE, TICKS_PER_UNIT
from tidepanel.functions.months import month_index, year_of, index_to_yearmon
from tidepanel.functions.stats import int_divide
from tidepanel.operators.panel import unpriced_totals, with_trade_month
from tidepanel.scaling.workspace import pin

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# These sizes give about 0.07% rank error for quantiles and 0.4% error for distinct stock counts.
_QUANTILE_SKETCH_SIZE = 4096
_DISTINCT_SKETCH_BITS = 16
_SKETCHES_PER_MERGE = 1024

# Subtracting this offset lets positive amounts fit in a bigint as ticks without losing precision.
_AMOUNT_OFFSET = 5 * 10**14


def zero_volume_histogram(cleaned: DataFrame) -> DataFrame:
    """Count rows with zero volume (`is_zero` = 1) and with nonzero volume."""
    is_zero = (col("volume") == 0).cast("int").alias("is_zero")
    return cleaned.groupBy(is_zero).agg(count("*").alias("row_count"))


def most_traded_stocks(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` stocks by traded amount and their share of all positive totals.

    Spark applies the rank limit before the shuffle, so each month's task receives only the top
    rows from each partition.
    """
    totals = pin(
        unpriced_totals(trades)
        .filter(col("amount") > 0)
        .select(*STOCK_MONTH_KEYS, "amount")
    )
    market_totals = totals.groupBy("yearmon").agg(
        F.sum("amount").cast("double").alias("market_amount")
    )
    rank_window = Window.partitionBy("yearmon").orderBy(desc("amount"), "stock_id")
    market_share = col("amount").cast("double") / col("market_amount")
    return (
        totals.withColumn("amount_rank", row_number().over(rank_window))
        .filter(col("amount_rank") <= top_n)
        .join(broadcast(market_totals), "yearmon")
        .select(
            "yearmon",
            "amount_rank",
            "stock_id",
            "amount",
            market_share.alias("market_share"),
        )
    )


def amount_quantiles(
    trades: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of positive amounts by month, by year and overall (`period_key` = 0).

    Each amount is added to one monthly KLL sketch; the sketches are merged for longer periods.
    """
    ticks = expr(
        f"IF(amount > 0, bigint((amount - {_AMOUNT_OFFSET}) * {TICKS_PER_UNIT}), NULL)"
    )
    sketch_agg = kll_sketch_agg_bigint(ticks, _QUANTILE_SKETCH_SIZE)
    period_keys = array("yearmon", year_of(col("yearmon")), lit(0))
    merged_sketches = (
        _monthly_sketches(trades, sketch_agg)
        .withColumn("period_key", explode(period_keys))
        .groupBy("period_key")
        .agg(kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("value_count", kll_sketch_get_n_bigint("sketch"))
        .filter(col("value_count") > 0)
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    return merged_sketches.select(
        "period_key",
        "value_count",
        explode(map_from_arrays(lit(list(percentiles)), quantiles)).alias(
            "pct", "ticks"
        ),
    ).selectExpr(
        "period_key",
        "pct",
        "value_count",
        f"CAST(ticks / {TICKS_PER_UNIT}BD + {_AMOUNT_OFFSET} AS {MONEY_TYPE}) AS amount_quantile",
    )


def active_stocks(trades: DataFrame) -> DataFrame:
    """Estimate distinct stocks with positive volume per month and trailing 12-month window."""
    active_stock_id = when(col("volume") > 0, col("stock_id"))
    current_month_sketch = when(col("age") == 0, col("sketch"))
    return (
        _monthly_sketches(
            trades, hll_sketch_agg(active_stock_id, _DISTINCT_SKETCH_BITS)
        )
        .withColumn("age", explode(sequence(lit(0), lit(11))))
        .groupBy(
            index_to_yearmon(month_index(col("yearmon")) + col("age")).alias("yearmon")
        )
        .agg(
            hll_sketch_estimate(hll_union_agg(current_month_sketch)).alias(
                "month_stocks"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("year_stocks"),
        )
        .filter(col("month_stocks") > 0)
    )


def _monthly_sketches(trades: DataFrame, sketch_agg: Column) -> DataFrame:
    """Build monthly sketches, salted on large inputs so no single task merges a whole month."""
    salt = int_divide(spark_partition_id(), _SKETCHES_PER_MERGE)
    salted_trades = with_trade_month(trades).withColumn("share", salt)
    return salted_trades.groupBy("yearmon", "share").agg(sketch_agg.alias("sketch"))
