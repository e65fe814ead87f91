"""Daily metrics per stock.

Trades are aggregated to one bar per stock-day before any window function runs, so a window
partition is bounded by one stock's 73,049 possible dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from tidepanel.columns import SOURCE_POSITION_COLUMNS, STOCK_DAY_KEYS
from tidepanel.functions.cells import MONEY_TOTAL_TYPE
from tidepanel.functions.stats import simple_return, zero_if_null, positive_or_null
from tidepanel.operators.panel import last_price
from tidepanel.scaling.joins import build_pushdown_filter
from tidepanel.scaling.limits import get_rows_per_partition
from tidepanel.scaling.partitions import estimate_partition_count
from tidepanel.scaling.workspace import pin

# A stock is a hot key if its trades alone would fill more than this fraction of a partition.
_HOT_STOCK_SHARE = 0.2
_SAMPLES_PER_HOT_STOCK = 100


def stock_day_window(order_col: str = "trade_date") -> WindowSpec:
    """Return a window over daily rows, partitioned by stock and ordered by `order_col`."""
    return Window.partitionBy("stock_id").orderBy(order_col)


def daily_bars(trades: DataFrame) -> DataFrame:
    """Aggregate trades to one bar per stock-day, with the return since the previous close.

    Most stock-days have a single trade, so pre-aggregation saves little. Trades are shuffled
    directly by stock into bounded partitions, where one sort serves both bars and returns.
    Only hot stocks are pre-aggregated by day, across all tasks, to avoid skew.
    """
    num_partitions = estimate_partition_count(trades)
    is_hot = _is_hot_stock(trades)
    counted_trades = trades.select(
        *STOCK_DAY_KEYS,
        lit(1).alias("trade_count"),
        "volume",
        "amount",
        "price",
        *SOURCE_POSITION_COLUMNS,
    )
    hot_bars = _aggregate_by_day(
        counted_trades.filter(is_hot).repartition(num_partitions, *STOCK_DAY_KEYS)
    )
    partial_bars = counted_trades.filter(~is_hot).unionByName(
        hot_bars.withColumnRenamed("close_price", "price"), allowMissingColumns=True
    )
    bars = _aggregate_by_day(partial_bars.repartition(num_partitions, "stock_id"))
    preceding_window = stock_day_window().rowsBetween(Window.unboundedPreceding, -1)
    previous_close = last("close_price", ignorenulls=True).over(preceding_window)
    return bars.withColumn(
        "daily_return", simple_return(col("close_price"), previous_close)
    )


def _aggregate_by_day(partial_bars: DataFrame) -> DataFrame:
    return partial_bars.groupBy(*STOCK_DAY_KEYS).agg(
        zero_if_null(F.sum("trade_count")).alias("trade_count"),
        F.sum("volume").alias("volume"),
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
        last_price().alias("close_price"),
    )


def _is_hot_stock(trades: DataFrame) -> Column:
    """Return a predicate for hot stocks. It is sample-based and affects only partition balance."""
    row_threshold = _HOT_STOCK_SHARE * get_rows_per_partition(trades.sparkSession)
    sample_interval = max(1, int(row_threshold / _SAMPLES_PER_HOT_STOCK))
    sample = trades.filter(
        pmod(F.hash("stock_id", *SOURCE_POSITION_COLUMNS), lit(sample_interval)) == 0
    )
    hot_stocks = (
        sample.groupBy("stock_id")
        .count()
        .filter(col("count") * sample_interval > row_threshold)
    )
    return coalesce(build_pushdown_filter(hot_stocks, "stock_id"), lit(True))


def share_count_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each stock's share count; `valid_to` is exclusive."""
    stock_window = stock_day_window("valid_from")
    return (
        changes.filter(col("shares").isNotNull())
        .groupBy("stock_id", col("change_date").alias("valid_from"))
        .agg(max_by("shares", struct(*SOURCE_POSITION_COLUMNS)).alias("shares"))
        .withColumn("previous_shares", lag("shares").over(stock_window))
        .filter(~col("shares").eqNullSafe(col("previous_shares")))
        .withColumn("valid_to", lead("valid_from").over(stock_window))
        .select("stock_id", "valid_from", "valid_to", "shares", "previous_shares")
    )


def with_turnover(bars: DataFrame, share_history: DataFrame) -> DataFrame:
    """Add the share count as of each bar's date, and the resulting turnover and market value.

    The as-of join is implemented as a union and forward fill, which avoids join fan-out.
    """
    share_counts = share_history.select(
        "stock_id", col("valid_from").alias("trade_date"), "shares"
    )
    timeline = bars.withColumn("is_bar", lit(True)).unionByName(
        share_counts.withColumn("is_bar", lit(False)), allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy("stock_id")
        .orderBy("trade_date", "is_bar")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "shares", last("shares", ignorenulls=True).over(fill_window)
        )
        .filter("is_bar")
        .drop("is_bar")
        .withColumns(
            {
                "turnover": col("volume") / positive_or_null("shares"),
                "market_value": col("close_price") * positive_or_null("shares"),
            }
        )
    )


def market_days(trades: DataFrame) -> DataFrame:
    """Return the distinct trade dates, indexed by `day`. At most 73,049 rows, so broadcast."""
    dates = (
        trades.select("trade_date")
        .distinct()
        .agg(collect_list("trade_date").alias("dates"))
    )
    return broadcast(
        pin(dates.select(posexplode(sort_array("dates")).alias("day", "date")))
    )


def no_trade_spells(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find each run of consecutive market days on which a listed stock had no bar or no volume.

    A spell is either the gap before an active bar or the stock's trailing zero-volume bars, so
    rows for the missing days are never generated.
    """
    stock_window = stock_day_window()
    preceding_window = stock_window.rowsBetween(Window.unboundedPreceding, -1)
    is_active = col("volume") != 0

    def last_active_value(column: str) -> Column:
        return F.max(when(is_active, col(column))).over(preceding_window)

    indexed_bars = bars.join(
        calendar.toDF("day", "trade_date"), "trade_date"
    ).withColumns(
        {
            "bar": row_number().over(stock_window),
            "is_last": lead("day").over(stock_window).isNull(),
        }
    )
    active_offset = is_active.cast("int")
    spells = indexed_bars.select(
        "stock_id",
        "is_last",
        is_active.alias("resumed"),
        coalesce(last_active_value("day") + 1, F.min("day").over(stock_window)).alias(
            "start_day"
        ),
        (col("day") - active_offset).alias("end_day"),
        (col("bar") - active_offset - zero_if_null(last_active_value("bar"))).alias(
            "idle_bars"
        ),
    )
    idle_days = (col("end_day") - col("start_day") + 1).cast("long")
    return (
        spells.filter((col("resumed") | col("is_last")) & (idle_days > 0))
        .join(calendar.toDF("start_day", "start_date"), "start_day")
        .join(calendar.toDF("end_day", "end_date"), "end_day")
        .select(
            "stock_id",
            "start_date",
            "end_date",
            idle_days.alias("idle_days"),
            (idle_days - col("idle_bars")).alias("absent_days"),
            "resumed",
        )
    )


def turnover_around_changes(
    turnover: DataFrame,
    share_history: DataFrame,
    calendar: DataFrame,
    max_offset: int = 20,
) -> DataFrame:
    """Compute mean turnover by market-day offset around share count increases and decreases.

    The event window extends `max_offset` market days either side of day 0, which is the first
    market day on or after the change.
    """
    previous_market_day = calendar.select(
        (col("day") + 1).alias("day"), col("date").alias("before")
    )
    range_start = coalesce(date_add("before", 1), "date")
    next_market_day = calendar.join(previous_market_day, "day", "left").select(
        col("day").alias("day_zero"),
        explode(sequence(range_start, "date")).alias("valid_from"),
    )
    direction = when(col("shares") > col("previous_shares"), "up").otherwise("down")
    event_days = (
        share_history.filter(col("previous_shares").isNotNull())
        .join(broadcast(next_market_day), "valid_from")
        .withColumn("day_offset", explode(sequence(lit(-max_offset), lit(max_offset))))
        .withColumn("day", col("day_zero") + col("day_offset"))
        .join(calendar.toDF("day", "trade_date"), "day")
        .select(*STOCK_DAY_KEYS, direction.alias("direction"), "day_offset")
    )
    return (
        turnover.filter(col("turnover").isNotNull())
        .join(event_days.hint("merge"), STOCK_DAY_KEYS)
        .groupBy("direction", "day_offset")
        .agg(count("*").alias("event_count"), avg("turnover").alias("mean_turnover"))
    )
