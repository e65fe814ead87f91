"""Version history of each stock-day, for point-in-time queries.

Rows with the same arrival time form a delivery, which fully replaces the stock-days it contains.
Reports and versions are range-partitioned by date, ready to be written by month.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from tidepanel.columns import (
    SOURCE_POSITION_COLUMNS,
    STOCK_DAY_KEYS,
    TRADE_VALUE_COLUMNS,
)
from tidepanel.functions.cells import MONEY_TOTAL_TYPE
from tidepanel.scaling.partitions import estimate_partition_count

REPORT_KEY = [*STOCK_DAY_KEYS, "arrived_at", "src_file"]

_MEASURES = ["trade_count", "volume", "amount", "close_price"]


def daily_reports(trades: DataFrame) -> DataFrame:
    """Aggregate trades by stock-day, delivery and source file. Requires an `arrived_at` column.

    `src_row` is the row of the file's last positive price.
    """
    priced_row = when(col("price") > 0, col("src_row"))
    grouped_trades = _partition_by_date_range(
        trades, *REPORT_KEY, *TRADE_VALUE_COLUMNS, "src_row"
    ).groupBy(*REPORT_KEY)
    return grouped_trades.agg(
        count("*").alias("trade_count"),
        F.sum("volume").alias("volume"),
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
        max_by("price", priced_row).alias("close_price"),
        F.max(priced_row).alias("src_row"),
    )


def version_history(reports: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions of each stock-day, dropping consecutive duplicates.

    `known_from` is inclusive. `known_to` is exclusive, and null for the current version.
    """
    price_position = when(
        col("close_price").isNotNull(), struct(*SOURCE_POSITION_COLUMNS)
    )
    arrival_window = Window.partitionBy(*STOCK_DAY_KEYS).orderBy("arrived_at")
    measures = struct(*_MEASURES)
    return (
        _partition_by_date_range(reports, *REPORT_KEY, *_MEASURES, "src_row")
        .groupBy(*STOCK_DAY_KEYS, "arrived_at")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.sum("volume").alias("volume"),
            F.sum("amount").alias("amount"),
            max_by("close_price", price_position).alias("close_price"),
        )
        .withColumn("confirms", lag(measures).over(arrival_window).eqNullSafe(measures))
        .filter("NOT confirms")
        .select(
            *STOCK_DAY_KEYS,
            row_number().over(arrival_window).alias("version_no"),
            col("arrived_at").alias("known_from"),
            lead("arrived_at").over(arrival_window).alias("known_to"),
            *_MEASURES,
        )
    )


def snapshot_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the version of each stock-day that was current at `timestamp`."""
    not_superseded = col("known_to").isNull() | (col("known_to") > timestamp)
    return history.filter((col("known_from") <= timestamp) & not_superseded)


def _partition_by_date_range(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` into bounded-size date range partitions, keeping each stock-day together."""
    return df.select(*columns).repartitionByRange(
        estimate_partition_count(df), "trade_date", "stock_id"
    )
