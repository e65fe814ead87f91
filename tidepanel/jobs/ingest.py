"""Ingest raw sheet rows and workbooks into clean tables, recording every rejected row."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, transform

from tidepanel.operators import cleaning
from tidepanel.operators.screened_panel import build_screened_panel
from tidepanel.operators.validation import validate_cells
from tidepanel.scaling.tasks import run_concurrently
from tidepanel.scaling.workspace import pin
from tidepanel.sinks.screened import write_valid_rows, staged_screened
from tidepanel.sinks.snapshot import load, save
from tidepanel.sources import workbooks

# Table locations, relative to the output directory.
TRADE_SNAPSHOT = "clean_trades"
TRADE_QUARANTINE = "quarantined_trades"
CAPITAL_QUARANTINE = "quarantined_capital"
WORKBOOK_REPORT = "workbook_report"
CELL_FINDINGS = "cell_findings"


class InvalidDateError(ValueError):
    """Raised in strict mode when a non-empty date cell cannot be parsed."""


def load_trades(
    rows: DataFrame,
    output: str,
    strict: bool = False,
    keep: Sequence[str] = (),
    release: ExitStack | None = None,
) -> DataFrame:
    """Clean trade sheet rows in a single scan, overwrite the snapshot, and return it.

    Rows with an invalid date are quarantined. With `strict` they fail the load instead, before
    the snapshot changes. `keep` lists extra columns to pass through. If `release` is given, the
    snapshot is committed only when that stack exits cleanly, and the result is valid until then.
    """

    def quarantine(rejected: DataFrame) -> None:
        _quarantine(rejected, "trddt", output, TRADE_QUARANTINE, strict)

    screened = cleaning.screened_trades(rows, keep)
    path = posixpath.join(output, TRADE_SNAPSHOT)
    if release is None:
        return write_valid_rows(screened, path, quarantine)
    return release.enter_context(staged_screened(screened, path, quarantine))


def quarantined_trades(spark: SparkSession, output: str) -> DataFrame:
    """Read the raw trade rows rejected by the latest load into `output`."""
    return load(spark, posixpath.join(output, TRADE_QUARANTINE))


def load_rows(
    trade_rows: DataFrame,
    capital_rows: DataFrame,
    output: str,
    strict: bool = False,
    keep: Sequence[str] = (),
    release: ExitStack | None = None,
) -> list[DataFrame]:
    """Run `load_trades` and `validate_capital`. A `strict` failure leaves the snapshot unchanged."""
    if strict:
        changes = validate_capital(capital_rows, output, strict)
        return [load_trades(trade_rows, output, strict, keep, release), changes]
    return run_concurrently(
        trade_rows.sparkSession,
        lambda: load_trades(trade_rows, output, keep=keep, release=release),
        lambda: validate_capital(capital_rows, output),
    )


def validate_trades(rows: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Quarantine trade rows with an invalid date, or fail if `strict`; return the cleaned trades."""
    _quarantine(
        cleaning.rejected_trades(rows), "trddt", output, TRADE_QUARANTINE, strict
    )
    return cleaning.clean_trades(rows)


def validate_capital(rows: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Quarantine capital rows with an invalid date, or fail if `strict`; return capital changes."""
    _quarantine(
        cleaning.rejected_capital(rows), "shrchgdt", output, CAPITAL_QUARANTINE, strict
    )
    return cleaning.clean_capital(rows)


def validate_rows(
    trade_rows: DataFrame, capital_rows: DataFrame, output: str, strict: bool = False
) -> list[DataFrame]:
    """Run `validate_trades` and `validate_capital` concurrently."""
    return run_concurrently(
        trade_rows.sparkSession,
        lambda: validate_trades(trade_rows, output, strict),
        lambda: validate_capital(capital_rows, output, strict),
    )


def load_panel(
    trade_rows: DataFrame, capital_rows: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Validate as in `validate_rows` and build the monthly panel, scanning the trade rows once."""

    def build_panel() -> DataFrame:
        panel, rejected = build_screened_panel(
            trade_rows, cleaning.clean_capital(capital_rows)
        )
        _quarantine(rejected, "trddt", output, TRADE_QUARANTINE, strict)
        return panel

    panel, _ = run_concurrently(
        trade_rows.sparkSession,
        build_panel,
        lambda: validate_capital(capital_rows, output, strict),
    )
    return panel


def open_workbooks(
    files: DataFrame,
    file_filter: Column,
    output: str,
    capital_file: str | None = None,
    extras: bool = False,
) -> DataFrame:
    """Parse the files matching `file_filter` once; report unreadable files and missing columns."""
    sheets = pin(workbooks.read_sheets(files.filter(file_filter), extras))
    save(workbooks.build_sheet_report(sheets, capital_file), output, WORKBOOK_REPORT)
    return sheets


@dataclass(frozen=True)
class Delivery:
    """The parsed sheets of a delivery's trade and capital workbooks."""

    trade_sheets: DataFrame
    capital_sheets: DataFrame

    def screened(self, output: str, strict: bool = False) -> list[DataFrame]:
        """Return the cleaned trades and capital changes; see `validate_rows`."""
        trade_rows = workbooks.sheet_rows(self.trade_sheets, workbooks.TRADE_LAYOUT)
        capital_rows = workbooks.sheet_rows(
            self.capital_sheets, workbooks.CAPITAL_LAYOUT
        )
        return validate_rows(trade_rows, capital_rows, output, strict)

    def loaded(
        self,
        output: str,
        strict: bool = False,
        extras: bool = False,
        release: ExitStack | None = None,
    ) -> list[DataFrame]:
        """Load the delivery and return the trade snapshot and capital changes; see `load_rows`.

        If the delivery was read with `extras`, the snapshot can include them: `extra_columns`
        lists all additional headers, and `extra_values` holds the row's value for each. Empty or
        absent cells default to '0', like all other missing numbers.
        """
        trade_rows = workbooks.sheet_rows(
            self.trade_sheets, workbooks.TRADE_LAYOUT, "extras"
        )
        capital_rows = workbooks.sheet_rows(
            self.capital_sheets, workbooks.CAPITAL_LAYOUT
        )
        passthrough_columns = {}
        if extras:
            headers = lit(workbooks.find_extra_headers(self.trade_sheets)).cast(
                "array<string>"
            )
            values = transform(
                headers, lambda name: coalesce(col("extras")[name], lit("0"))
            )
            passthrough_columns = {"extra_columns": headers, "extra_values": values}
        trade_rows = trade_rows.withColumns(passthrough_columns)
        return load_rows(
            trade_rows, capital_rows, output, strict, list(passthrough_columns), release
        )


def read_delivery(
    files: DataFrame,
    output: str,
    prefix: str = workbooks.TRADE_PREFIX,
    capital_file: str | None = None,
    extras: bool = False,
) -> Delivery:
    """Parse a delivery's workbooks and write the workbook report.

    `capital_file` selects a single capital workbook by `file_path`, regardless of its file name.
    """

    def is_capital(path_column: str) -> Column:
        return workbooks.is_capital_file(path_column, capital_file)

    if capital_file is not None and files.filter(is_capital("file_path")).isEmpty():
        raise FileNotFoundError(f"The delivery has no workbook {capital_file}")
    file_filter = workbooks.is_trade_file("file_path", prefix) | is_capital("file_path")
    sheets = open_workbooks(files, file_filter, output, capital_file, extras)
    trade_sheets = sheets.filter(workbooks.is_trade_file("src_file", prefix))
    return Delivery(trade_sheets, sheets.filter(is_capital("src_file")))


def read_trade_workbooks(
    files: DataFrame,
    output: str,
    prefix: str = workbooks.TRADE_PREFIX,
    strict: bool = False,
) -> DataFrame:
    """Return cleaned rows from the trade workbooks in `files` whose names start with `prefix`."""
    return validate_trades(_read_trade_rows(files, output, prefix), output, strict)


def load_trade_workbooks(
    files: DataFrame,
    output: str,
    prefix: str = workbooks.TRADE_PREFIX,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the snapshot with the rows `read_trade_workbooks` would produce, and return it."""
    return load_trades(_read_trade_rows(files, output, prefix), output, strict)


def load_capital_workbooks(
    files: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Load capital changes from the capital workbooks in `files`."""
    sheets = open_workbooks(files, workbooks.is_capital_file("file_path"), output)
    return validate_capital(
        workbooks.sheet_rows(sheets, workbooks.CAPITAL_LAYOUT), output, strict
    )


def report_invalid_cells(
    trade_rows: DataFrame, capital_rows: DataFrame, output: str
) -> DataFrame:
    """Overwrite the table of invalid cells and return it."""
    return save(
        _compact_partitions(validate_cells(trade_rows, capital_rows)),
        output,
        CELL_FINDINGS,
    )


def _read_trade_rows(files: DataFrame, output: str, prefix: str) -> DataFrame:
    sheets = open_workbooks(files, workbooks.is_trade_file("file_path", prefix), output)
    return workbooks.sheet_rows(sheets, workbooks.TRADE_LAYOUT)


def _quarantine(
    rejected: DataFrame, date_column: str, output: str, table_name: str, strict: bool
) -> None:
    if strict:
        if (row := rejected.first()) is not None:
            location = (
                f"{row.src_file}, sheet row {row.src_row + workbooks.FIRST_DATA_ROW}"
            )
            raise InvalidDateError(f"{location}: {row[date_column]!r} is not a date")
        rejected = rejected.limit(0)
    save(_compact_partitions(rejected), output, table_name)


def _compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance sparse partitions to avoid writing one small file per task."""
    return df.hint("rebalance")
