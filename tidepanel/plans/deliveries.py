"""Apply `workbooks`, which holds all files delivered since the archive, to the stored tables.

To process a sequence of separate deliveries, see `jobs.deliveries`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepanel.jobs import export, ingest
from tidepanel.jobs.history import HistoryStore
from tidepanel.jobs.refresh import FactorStore, TradeStore
from tidepanel.operators.cleaning import clean_trades, filter_identified_trades
from tidepanel.operators.revisions import merge_changes
from tidepanel.plans.inputs import MarketData, output_folder
from tidepanel.scaling.tasks import run_concurrently


def merge_trade_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivery into the trade store by stock-day and return the merged trades."""
    data = MarketData(spark, data_dir)
    output = output_folder(spark, output)
    store = TradeStore(spark, output)
    _, cleaned = run_concurrently(
        spark,
        lambda: store.initialise(data.trades),
        lambda: ingest.read_trade_workbooks(data.table("workbooks"), output),
    )
    return store.merge(filter_identified_trades(cleaned))


def refresh_factors_after_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh stored factors from the delivery, flagging rows added, removed, revised or same."""
    data = MarketData(spark, data_dir)
    output = output_folder(spark, output)
    store = FactorStore(spark, output)
    _, (cleaned, changes) = run_concurrently(
        spark,
        lambda: store.initialise(data.trades, data.changes),
        lambda: ingest.read_delivery(data.table("workbooks"), output).screened(output),
    )
    return store.refresh(
        data.trades,
        filter_identified_trades(cleaned),
        merge_changes(data.changes, changes),
    )


def trade_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all archived and delivered versions of each stock-day, with their validity periods."""
    data = MarketData(spark, data_dir)
    output = output_folder(spark, output)
    store = HistoryStore(spark, output)
    files = data.table("workbooks")
    archived = filter_identified_trades(
        clean_trades(data.table("trade_rows"), keep=["loaded_at"])
    )
    _, cleaned = run_concurrently(
        spark,
        lambda: store.initialise(archived),
        lambda: ingest.read_trade_workbooks(files, output),
    )
    return store.apply(filter_identified_trades(cleaned), files)


def publish_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    capital_file: str | None = None,
    extra_columns: bool = True,
) -> DataFrame:
    """Publish the as-coded factor CSV and trade snapshot to fixed paths and return the snapshot."""
    output = output_folder(spark, output)
    export.export_workbooks(
        MarketData(spark, data_dir).table("workbooks"),
        output,
        mode=export.FactorMode.AS_CODED,
        capital_file=capital_file,
        extra_columns=extra_columns,
    )
    return export.read_trade_snapshot(spark, output)
