"""The stock-month panel from which all monthly measures are computed.

Daily rows are aggregated to stock-months map-side, before any shuffle, so even a stock with a
third of all trades causes no skew. Windows are then partitioned by stock, with at most 2,400
months per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from tidepanel.columns import SOURCE_POSITION_COLUMNS, STOCK_MONTH_KEYS
from tidepanel.functions.cells import MONEY_TOTAL_TYPE
from tidepanel.functions.moments import count_std, count_sums, money_std, money_sums
from tidepanel.functions.months import month_index, yearmon, index_to_yearmon
from tidepanel.functions.stats import zero_if_null
from tidepanel.scaling.workspace import pin

# Larger than any `src_row`, but small enough that multiplying by 31 does not overflow a bigint.
_ROWS_PER_FILE = 2**57


def stock_month_window() -> WindowSpec:
    """Return a window over panel rows, partitioned by stock and ordered by month."""
    return Window.partitionBy("stock_id").orderBy("month_id")


def lag_months(column: Column | str, months: int) -> Column:
    """Lag a panel column by `months` within each stock. A negative value gives a lead."""
    return lag(column, months).over(stock_month_window())


def with_trade_month(trades: DataFrame) -> DataFrame:
    return trades.withColumn("yearmon", yearmon("trade_date"))


def trade_statistics(trades: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute trade counts, sums, standard deviations and `extra_aggs` per stock-month.

    Rows with null volume and amount do not count as trades. `volume` is a decimal so that it stays
    exact at any size. Spark prunes aggregates that the caller does not use.
    """
    return _finalize_aggregates(
        trades.groupBy(*STOCK_MONTH_KEYS).agg(*_partial_aggregates(), *extra_aggs)
    )


def _partial_aggregates() -> list[Column]:
    """Return trade aggregates that can be merged across groups by summing each field."""
    return [
        count("volume").alias("trade_count"),
        count_if(col("volume") == 0).alias("zero_count"),
        count_sums("volume")["total"].alias("volume"),
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
        count_sums("volume").alias("volume_sums"),
        money_sums("amount").alias("amount_sums"),
    ]


def _finalize_aggregates(sums: DataFrame) -> DataFrame:
    std_columns = {
        "std_volume": count_std("volume_sums"),
        "std_amount": money_std("amount_sums"),
    }
    return sums.withColumns(std_columns).drop("volume_sums", "amount_sums")


def last_price() -> Column:
    """Aggregate trades to the last positive price, ordered by date and then source position."""
    return max_by(
        "price", when(col("price") > 0, struct("trade_date", *SOURCE_POSITION_COLUMNS))
    )


def last_shares() -> Column:
    """Aggregate changes to the last non-null share count, by date and then source position."""
    has_shares = col("shares").isNotNull()
    return max_by(
        "shares", when(has_shares, struct("change_date", *SOURCE_POSITION_COLUMNS))
    )


def unpriced_totals(trades: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row of `trade_statistics` for each stock-month with trades."""
    return trade_statistics(with_trade_month(trades), *extra_aggs)


def monthly_totals(trades: DataFrame, range_of: Column | None = None) -> DataFrame:
    """Compute `unpriced_totals` plus the `last_price` as `close_price`.

    If the per-trade expression `range_of` is given, add its min and max as `lowest` and `highest`.

    A file name in the aggregation buffer would force Spark to sort all daily rows. Instead they are
    hash-aggregated per file first, with day and row number packed into one bigint, so only the few
    partial results are sorted.
    """
    priced_day = when(col("price") > 0, dayofmonth("trade_date").cast("long"))
    range_funcs = {} if range_of is None else {"lowest": F.min, "highest": F.max}
    file_totals = (
        with_trade_month(trades)
        .groupBy(*STOCK_MONTH_KEYS, "src_file")
        .agg(
            F.max(priced_day).alias("day"),
            max_by("price", priced_day * _ROWS_PER_FILE + col("src_row")).alias(
                "price"
            ),
            *_partial_aggregates(),
            *[agg_func(range_of).alias(name) for name, agg_func in range_funcs.items()],
        )
    )

    def sum_field(field: StructField) -> Column:
        if not isinstance(field.dataType, StructType):
            return F.sum(field.name).alias(field.name)
        nested_sums = [
            F.sum(col(field.name)[subfield]).alias(subfield)
            for subfield in field.dataType.names
        ]
        return struct(*nested_sums).alias(field.name)

    additive_fields = file_totals.drop(
        *STOCK_MONTH_KEYS, "src_file", "day", "price", *range_funcs
    ).schema
    close = max_by("price", struct("day", "src_file")).alias("close_price")
    range_aggs = [agg_func(name).alias(name) for name, agg_func in range_funcs.items()]
    return _finalize_aggregates(
        file_totals.groupBy(*STOCK_MONTH_KEYS).agg(
            *map(sum_field, additive_fields), close, *range_aggs
        )
    )


def monthly_facts(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the totals and last share count for each stock-month with a trade or a change."""
    share_counts = changes.groupBy(*STOCK_MONTH_KEYS).agg(last_shares().alias("shares"))
    return totals.join(share_counts, STOCK_MONTH_KEYS, "full")


def last_month(*tables: DataFrame) -> Column:
    """Return the latest `yearmon` across the tables, as a scalar subquery."""
    months = tables[0].select("yearmon")
    for table in tables[1:]:
        months = months.union(table.select("yearmon"))
    return months.agg(F.max("yearmon")).scalar()


def fill_months(facts: DataFrame, end_month: Column | None = None) -> DataFrame:
    """Gap-fill monthly facts into a dense panel, forward-filling share counts.

    Each stock runs from its first month through `end_month`, which defaults to its own last month.
    Months without trades have counts of 0 and null in the other trade measures.
    """
    observed_month = col("observed")
    stock_window = Window.partitionBy("stock_id").orderBy(observed_month)
    end_index = observed_month if end_month is None else month_index(col("through"))
    expanded = (
        facts.withColumns(
            {"observed": month_index(col("yearmon")), "through": lit(end_month)}
        )
        .withColumns(
            {
                "shares": last("shares", ignorenulls=True).over(stock_window),
                "until": coalesce(
                    lead(observed_month).over(stock_window) - 1, end_index
                ),
            }
        )
        .withColumn("month_id", explode(sequence(observed_month, "until")))
    )

    def fill_measure(name: str) -> Column:
        value = when(col("month_id") == observed_month, col(name))
        return (
            zero_if_null(value) if name in ("trade_count", "zero_count") else value
        ).alias(name)

    measures = [
        fill_measure(name)
        for name in facts.columns
        if name not in (*STOCK_MONTH_KEYS, "shares")
    ]
    month = index_to_yearmon(col("month_id")).alias("yearmon")
    return expanded.select("stock_id", month, "month_id", *measures, "shares")


def monthly_panel(
    trades: DataFrame, changes: DataFrame, measures: Sequence[str] | None = None
) -> DataFrame:
    """Build the panel for every stock in either input, through the market-wide last month.

    Pass `measures` to compute only those columns of `monthly_totals`.
    """
    needs_price = measures is None or "close_price" in measures
    totals = monthly_totals(trades) if needs_price else unpriced_totals(trades)
    if measures is not None:
        totals = totals.select(*STOCK_MONTH_KEYS, *measures)
    return panel_from_totals(totals, changes)


def panel_from_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the `monthly_panel` from precomputed totals.

    The facts are materialized so that finding the last month does not rescan the input.
    """
    facts = pin(monthly_facts(totals, changes))
    return fill_months(facts, last_month(facts))


def traded_panel(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the panel through each stock's own last trade or change, as a single lazy plan."""
    return fill_months(monthly_facts(monthly_totals(trades), changes))
