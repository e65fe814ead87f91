"""Data quality reports on issues that distort the factors: duplicates, late data, coverage gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    grouping,
    last_day,
    lit,
    min_by,
    pmod,
    unix_micros,
    when,
)

from tidepanel.columns import (
    SOURCE_POSITION_COLUMNS,
    STOCK_DAY_KEYS,
    STOCK_MONTH_KEYS,
    TRADE_VALUE_COLUMNS,
)
from tidepanel.functions.stats import is_close, is_infinite, zero_if_null, int_divide
from tidepanel.operators import as_coded, liquidity
from tidepanel.operators.panel import (
    fill_months,
    monthly_facts,
    monthly_totals,
    panel_from_totals,
    unpriced_totals,
    with_trade_month,
)
from tidepanel.scaling.joins import attach
from tidepanel.scaling.workspace import pin

# A month's figures are published at midnight UTC on this day of the next month.
PUBLICATION_DAY = 10

_MICROS_PER_DAY = 86_400 * 10**6


def build_load_ledger(snapshot: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count loaded, unidentified and quarantined rows per source file.

    Each file's first invalid date is included so the data provider can fix it.
    """
    is_unidentified = col("stock_id").isNull() | col("trade_date").isNull()
    load_stats = snapshot.groupBy("src_file").agg(
        count("*").alias("loaded_rows"),
        count_if(is_unidentified).alias("unidentified_rows"),
    )
    quarantine_stats = quarantine.groupBy("src_file").agg(
        count("*").alias("quarantined_rows"),
        F.min("src_row").alias("first_quarantined_row"),
        min_by("trddt", "src_row").alias("first_invalid_date"),
    )
    count_columns = ["loaded_rows", "unidentified_rows", "quarantined_rows"]
    return load_stats.join(quarantine_stats, "src_file", "full").fillna(
        0, count_columns
    )


def repeated_stock_days(trades: DataFrame) -> DataFrame:
    """Report stock-days with multiple trades, with file and version counts and duplicate volume."""
    duplicate_keys = (
        trades.groupBy(*STOCK_DAY_KEYS).count().filter("count > 1").drop("count")
    )
    duplicates = attach(
        trades, pin(duplicate_keys), STOCK_DAY_KEYS, spread_by=SOURCE_POSITION_COLUMNS
    )
    file_keys = [*STOCK_DAY_KEYS, "src_file"]
    version_keys = [*STOCK_DAY_KEYS, *TRADE_VALUE_COLUMNS]
    # Pre-aggregate by file and by version so a skewed stock-day is not handled by a single task.
    counts = duplicates.groupingSets(
        [file_keys, version_keys], *version_keys, "src_file"
    ).agg(count("*").alias("copies"), (grouping("src_file") == 1).alias("is_version"))
    is_version = col("is_version")
    return counts.groupBy(*STOCK_DAY_KEYS).agg(
        F.sum(when(is_version, col("copies"))).alias("trade_count"),
        count_if(~is_version).alias("file_count"),
        count_if(is_version).alias("version_count"),
        F.sum(col("volume") * (col("copies") - 1)).alias("surplus_volume"),
    )


def late_revisions(trades: DataFrame) -> DataFrame:
    """Report stock-months with late-arriving trades, whose `loaded_at` is after publication."""
    load_date = _utc_date(trades, "loaded_at")
    is_late = col("is_late")
    return (
        with_trade_month(trades)
        .withColumns(
            {
                "is_late": load_date
                >= date_add(last_day("trade_date"), PUBLICATION_DAY),
                "delay": datediff(load_date, "trade_date"),
            }
        )
        .groupBy(*STOCK_MONTH_KEYS)
        .agg(
            count_if(~is_late).alias("on_time_count"),
            count_if(is_late).alias("late_count"),
            F.sum(when(~is_late, col("volume"))).alias("published_volume"),
            F.sum("volume").alias("final_volume"),
            F.max(when(is_late, col("delay"))).alias("max_delay_days"),
        )
        .filter(col("late_count") > 0)
    )


def stock_coverage(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Report which inputs contain each stock and how many traded months lack a share count."""
    date_aggs = [
        F.min("trade_date").alias("first_trade"),
        F.max("trade_date").alias("last_trade"),
    ]
    totals = unpriced_totals(trades, *date_aggs).join(
        _change_counts(changes), STOCK_MONTH_KEYS, "full"
    )
    has_trades = col("trade_count") > 0
    trade_count = F.sum("trade_count")
    change_count = zero_if_null(F.sum("change_count"))
    status = (
        when(change_count == 0, "trades_only")
        .when(trade_count == 0, "capital_only")
        .otherwise("both")
    )
    return (
        fill_months(monthly_facts(totals, changes))
        .groupBy("stock_id")
        .agg(
            status.alias("status"),
            trade_count.alias("trade_count"),
            change_count.alias("change_count"),
            F.min("first_trade").alias("first_trade"),
            F.max("last_trade").alias("last_trade"),
            count_if(has_trades).alias("traded_months"),
            count_if(has_trades & (zero_if_null("shares") == 0)).alias(
                "months_without_shares"
            ),
        )
    )


def month_calendar(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """List each month with its as-coded `month_id` and the number of trades that grid excludes."""
    counts = unpriced_totals(trades).join(
        _change_counts(changes), STOCK_MONTH_KEYS, "full"
    )
    stock_has_change = count("change_count").over(Window.partitionBy("stock_id")) > 0
    month_id = as_coded.month_number(as_coded.month_list(changes))
    on_grid = stock_has_change & month_id.isNotNull()
    off_grid_count = when(~col("on_grid"), col("trade_count"))
    return (
        counts.withColumns({"month_id": month_id, "on_grid": on_grid})
        .groupBy("yearmon", "month_id")
        .agg(
            zero_if_null(F.sum("change_count")).alias("change_count"),
            zero_if_null(F.sum("trade_count")).alias("trade_count"),
            zero_if_null(F.sum(off_grid_count)).alias("off_grid_trades"),
        )
    )


def mode_differences(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Count stocks reported by only one mode and compare `turn` for the rest, per month."""
    totals = pin(monthly_totals(trades, range_of=as_coded.trade_dolvol()))
    # The flag is monotonic in dolvol, so a stock-month's min and max show if any row is active.
    flags = [
        as_coded.activity_flag(zero_if_null(bound)) for bound in ("lowest", "highest")
    ]
    coded = (
        as_coded.with_cell_factors(as_coded.grid(totals, changes))
        .filter((flags[0] != 0) | (flags[1] != 0))
        .select(*STOCK_MONTH_KEYS, col("turn").alias("coded_turn"))
    )
    panel = panel_from_totals(totals, changes)
    corrected = liquidity.liquidity_factors(panel).withColumn("corrected", lit(True))

    coded_turn = col("coded_turn")
    in_both = coded_turn.isNotNull() & col("corrected").isNotNull()
    infinite_count = count_if(in_both & is_infinite(coded_turn))
    match_count = count_if(
        ~is_infinite(coded_turn) & is_close(coded_turn, col("turn"), 1e-12)
    )
    return (
        coded.join(corrected, STOCK_MONTH_KEYS, "full")
        .groupBy("yearmon")
        .agg(
            count_if(col("corrected").isNull()).alias("as_coded_only"),
            count_if(coded_turn.isNull()).alias("corrected_only"),
            count_if(in_both).alias("in_both"),
            infinite_count.alias("turn_infinite"),
            match_count.alias("turn_same"),
            (count_if(in_both) - infinite_count - match_count).alias("turn_other"),
        )
    )


def _change_counts(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*STOCK_MONTH_KEYS).agg(count("*").alias("change_count"))


def _utc_date(df: DataFrame, name: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    if dict(df.dtypes)[name] == "timestamp_ntz":
        return col(name).cast("date")
    micros = unix_micros(name)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date(int_divide(midnight_micros, _MICROS_PER_DAY).cast("int"))
