"""Main export job: compute the factor table from sheet rows or workbooks and write it as CSV."""

from __future__ import annotations

import enum
import posixpath
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tidepanel.columns import FACTORS, STOCK_MONTH_KEYS
from tidepanel.jobs import ingest
from tidepanel.operators import as_coded, liquidity
from tidepanel.operators.characteristics import CORE, stock_characteristics
from tidepanel.operators.cleaning import filter_identified_trades
from tidepanel.operators.panel import monthly_panel
from tidepanel.scaling.workspace import pin
from tidepanel.sinks.factor_csv import read_factor_csv, write_factor_csv
from tidepanel.sinks.snapshot import load, save
from tidepanel.sources.folders import read_folder
from tidepanel.sources.workbooks import TRADE_PREFIX

# Table locations, relative to the output directory.
FACTOR_CSV_DIR = "factors_csv"
CHARACTERISTICS_TABLE = "characteristics"


class FactorMode(enum.Enum):
    """The factor definition to use; see `operators.liquidity` and `operators.as_coded`."""

    CORRECTED = "corrected"
    AS_CODED = "as_coded"


def factors(
    trades: DataFrame, changes: DataFrame, mode: FactorMode | str = FactorMode.CORRECTED
) -> DataFrame:
    """Compute the factor table from cleaned trades and capital changes."""
    if FactorMode(mode) is FactorMode.AS_CODED:
        return as_coded.liquidity_factors(trades, changes)
    return liquidity.liquidity_factors(monthly_panel(trades, changes))


def export_rows(
    trade_rows: DataFrame,
    capital_rows: DataFrame,
    output: str,
    mode: FactorMode | str = FactorMode.CORRECTED,
    strict: bool = False,
    missing_as_zero: bool = False,
) -> DataFrame:
    """Compute factors from raw sheet rows, write them as CSV, and return the CSV contents.

    Rows with an invalid date are quarantined, or fail the job if `strict` is set. Both modes scan
    the raw trade rows once. As-coded mode makes several passes over the daily rows, so it loads
    them into the trade snapshot first; corrected mode aggregates them directly into the panel.
    """
    if FactorMode(mode) is FactorMode.AS_CODED:
        cleaned_trades, changes = ingest.load_rows(
            trade_rows, capital_rows, output, strict
        )
        factors_df = factors(filter_identified_trades(cleaned_trades), changes, mode)
    else:
        panel = ingest.load_panel(trade_rows, capital_rows, output, strict)
        factors_df = liquidity.liquidity_factors(panel)
    return _export_factor_csv(factors_df, output, missing_as_zero)


def export_workbooks(
    files: DataFrame,
    output: str,
    prefix: str = TRADE_PREFIX,
    mode: FactorMode | str = FactorMode.CORRECTED,
    strict: bool = False,
    missing_as_zero: bool = False,
    capital_file: str | None = None,
    extra_columns: bool = False,
) -> DataFrame:
    """Like `export_rows`, for workbook files. Also writes the workbook report and trade snapshot.

    `capital_file` is the path of a single capital workbook to read; by default all are read. With
    `extra_columns`, the snapshot includes any additional columns in the trade workbooks.

    The snapshot and the CSV are both staged before either is replaced, so a failure during
    computation leaves the previous run's outputs intact and consistent with each other.
    """
    delivery = ingest.read_delivery(files, output, prefix, capital_file, extra_columns)
    with ExitStack() as exit_stack:
        cleaned_trades, changes = delivery.loaded(
            output, strict, extra_columns, exit_stack
        )
        return _export_factor_csv(
            factors(filter_identified_trades(cleaned_trades), pin(changes), mode),
            output,
            missing_as_zero,
        )


def export_folder(
    spark: SparkSession, folder: str, output: str, prefix: str = TRADE_PREFIX, **options
) -> DataFrame:
    """Find workbooks recursively under `folder` and run `export_workbooks` with `options`."""
    return export_workbooks(read_folder(spark, folder), output, prefix, **options)


def get_export_path(output: str) -> str:
    """Return the directory containing the CSV part files."""
    return posixpath.join(output, FACTOR_CSV_DIR)


def read_trade_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """Read the cleaned trades published by the latest workbook export."""
    return load(spark, posixpath.join(output, ingest.TRADE_SNAPSHOT))


def publish_characteristics(
    trades: DataFrame, changes: DataFrame, periods: DataFrame, output: str
) -> DataFrame:
    """Overwrite the core characteristics table, partitioned by month, and return it."""
    characteristics_df = stock_characteristics(trades, changes, periods)
    core_df = characteristics_df.select(*STOCK_MONTH_KEYS, *CORE, "industry_code")
    return save(pin(core_df), output, CHARACTERISTICS_TABLE, partition_by="yearmon")


def _export_factor_csv(
    table: DataFrame, output: str, missing_as_zero: bool
) -> DataFrame:
    path = get_export_path(output)
    write_factor_csv(table.fillna(0, FACTORS) if missing_as_zero else table, path)
    return read_factor_csv(table.sparkSession, path)
