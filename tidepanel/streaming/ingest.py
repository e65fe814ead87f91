"""Streaming jobs that ingest incoming workbooks and rows into trade tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidepanel.columns import STOCK_DAY_KEYS, TRADE_VALUE_COLUMNS
from tidepanel.functions.cells import MONEY_TOTAL_TYPE
from tidepanel.functions.stats import zero_if_null
from tidepanel.operators import cleaning
from tidepanel.operators.panel import with_trade_month
from tidepanel.scaling.joins import build_pushdown_filter
from tidepanel.scaling.limits import get_shuffle_partitions
from tidepanel.scaling.tasks import run_concurrently
from tidepanel.scaling.workspace import pin, session_setting
from tidepanel.sources import workbooks
from tidepanel.streaming.job import StreamJob, append_idempotently


class WorkbookIngest(StreamJob):
    """Loads each incoming trade workbook exactly once into `trades` and `quarantined_trades`.

    The result table is `ledger`, with one row per file. It is written last, so every file it lists
    already has its rows committed.
    """

    def __init__(
        self, files: DataFrame, output: str, prefix: str = workbooks.TRADE_PREFIX
    ) -> None:
        super().__init__(
            files.filter(workbooks.is_trade_file("file_path", prefix)), output
        )
        self.trades = self.table("trades")
        self.quarantine = self.table("quarantined_trades")
        self.result = self.table("ledger")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sheets = pin(workbooks.read_sheets(batch_df))
        trade_rows = workbooks.sheet_rows(sheets, workbooks.TRADE_LAYOUT)
        cleaned_trades = cleaning.clean_trades(trade_rows)
        run_concurrently(
            self.spark,
            lambda: append_idempotently(self.trades, cleaned_trades, batch_id),
            lambda: append_idempotently(
                self.quarantine, cleaning.rejected_trades(trade_rows), batch_id
            ),
        )
        append_idempotently(
            self.result, _build_ledger(sheets, cleaned_trades), batch_id
        )


class TradeDeduplicator(StreamJob):
    """Appends deduplicated trades to `distinct_trades`, regardless of how late duplicates arrive.

    Without a watermark, the state store would have to retain every trade indefinitely. Instead,
    each micro-batch is anti-joined against the table's existing rows for the same dates and stocks.
    The files are sorted, so predicate pushdown avoids scanning entire monthly partitions.
    """

    def __init__(self, trade_rows: DataFrame, output: str) -> None:
        trades = cleaning.filter_identified_trades(cleaning.clean_trades(trade_rows))
        super().__init__(
            with_trade_month(trades.select(*STOCK_DAY_KEYS, *TRADE_VALUE_COLUMNS)),
            output,
        )
        self.result = self.table(
            "distinct_trades", "yearmon", sort_by=["trade_date", "stock_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_trades = _deduplicate_batch(batch_df)
        if self.result.exists():
            existing = self.result.read(self.result.partitions_of(new_trades))
            existing = existing.filter(
                build_pushdown_filter(new_trades, "trade_date")
                & build_pushdown_filter(new_trades, "stock_id")
            )
            new_trades = pin(new_trades.join(existing, new_trades.columns, "left_anti"))
        append_idempotently(self.result, new_trades, batch_id)


def _deduplicate_batch(batch_df: DataFrame) -> DataFrame:
    """Deduplicate and materialize a batch, with at least one shuffle partition per input partition."""
    num_partitions = max(
        batch_df.rdd.getNumPartitions(), get_shuffle_partitions(batch_df.sparkSession)
    )
    with session_setting(
        batch_df.sparkSession, "spark.sql.shuffle.partitions", str(num_partitions)
    ):
        return pin(batch_df.distinct())


def _build_ledger(sheets: DataFrame, cleaned_trades: DataFrame) -> DataFrame:
    file_statuses = workbooks.build_sheet_report(sheets).select(
        col("file_path").alias("src_file"),
        (col("status") != "unreadable").alias("readable"),
    )
    return (
        cleaned_trades.unionByName(file_statuses, allowMissingColumns=True)
        .groupBy(col("src_file").alias("file_path"))
        .agg(
            F.max("readable").alias("readable"),
            count("src_row").alias("row_count"),
            zero_if_null(F.sum("volume")).alias("volume"),
            zero_if_null(F.sum("amount")).cast(MONEY_TOTAL_TYPE).alias("amount"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
