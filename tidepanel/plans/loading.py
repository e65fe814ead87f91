"""Discovery, validation and ingestion of workbooks and raw sheet rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepanel.jobs import ingest
from tidepanel.operators.as_coded import last_change_per_month
from tidepanel.operators.audits import build_load_ledger
from tidepanel.plans.inputs import output_folder
from tidepanel.sources import workbooks
from tidepanel.sources.tables import read_table


def discover_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the trade load reads each delivered file, with the reason if it is skipped."""
    return workbooks.classify_files(read_table(spark, data_dir, "workbooks"))


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each trade and capital workbook is readable and has the required columns."""
    is_input_file = workbooks.is_trade_file("file_path") | workbooks.is_capital_file(
        "file_path"
    )
    files = read_table(spark, data_dir, "workbooks").filter(is_input_file)
    return workbooks.build_sheet_report(workbooks.read_sheets(files))


def union_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-empty trade workbook cells, including extra columns and caption rows."""
    files = read_table(spark, data_dir, "workbooks").filter(
        workbooks.is_trade_file("file_path")
    )
    return workbooks.read_cells(files)


def load_trade_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the rows from all trade workbooks and write them as a snapshot."""
    files = read_table(spark, data_dir, "workbooks")
    return ingest.load_trade_workbooks(files, output_folder(spark, output))


def load_capital_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the capital workbooks and keep the last share count per stock-month, by file order."""
    files = read_table(spark, data_dir, "workbooks")
    return last_change_per_month(
        ingest.load_capital_workbooks(files, output_folder(spark, output))
    )


def clean_trades(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast and zero-fill the archived trade rows and write them as a snapshot."""
    raw_trades = read_table(spark, data_dir, "trade_rows")
    return ingest.load_trades(raw_trades, output_folder(spark, output))


def trade_load_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived trades and count the loaded and quarantined rows per file."""
    output = output_folder(spark, output)
    snapshot = clean_trades(spark, data_dir, output)
    return build_load_ledger(snapshot, ingest.quarantined_trades(spark, output))


def clean_capital(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the archived capital changes with typed columns and a month key."""
    raw_capital = read_table(spark, data_dir, "capital_rows")
    return ingest.validate_capital(raw_capital, output_folder(spark, output))


def validate_input_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table of all missing, invalid or negative cells in the archive."""
    raw_tables = [
        read_table(spark, data_dir, name) for name in ("trade_rows", "capital_rows")
    ]
    return ingest.report_invalid_cells(*raw_tables, output_folder(spark, output))
