"""Cell-level report of values that cleaning rejects or zero-fills, and suspect values it keeps."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from tidepanel.columns import SOURCE_POSITION_COLUMNS
from tidepanel.functions import cells
from tidepanel.operators.cleaning import capital_data_rows, trade_data_rows


def validate_cells(trade_rows: DataFrame, capital_rows: DataFrame) -> DataFrame:
    """Return one row per `missing`, `invalid` or `negative` cell, with its text and position."""
    trade_checks = {
        "stkcd": _check_stock_code,
        "trddt": _check_date,
        "prccls": _check_number,
        "tolstknum": _check_number,
        "tolstknva": _check_number,
    }
    capital_checks = {
        "stkcd": _check_stock_code,
        "shrchgdt": _check_date,
        "nshra": _check_number,
    }
    trade_problems = _run_checks(
        trade_data_rows(trade_rows), "trade_rows", trade_checks
    )
    capital_problems = _run_checks(
        capital_data_rows(capital_rows), "capital_rows", capital_checks
    )
    return trade_problems.unionByName(capital_problems)


def _run_checks(
    df: DataFrame, table_name: str, checks: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    problems = {name: check(name).alias("problem") for name, check in checks.items()}
    check_results = [
        struct(lit(name).alias("column_name"), col(name).alias("cell_text"), problem)
        for name, problem in problems.items()
    ]
    # Few rows fail a check, so filter before exploding to one row per cell.
    return (
        df.filter(coalesce(*problems.values()).isNotNull())
        .select(
            lit(table_name).alias("source_table"),
            *SOURCE_POSITION_COLUMNS,
            inline(array(check_results)),
        )
        .filter(col("problem").isNotNull())
    )


def _check_stock_code(cell: str) -> Column:
    return when(cells.is_missing(cell), "missing").when(
        ~cells.is_stock_code(cell), "invalid"
    )


def _check_date(cell: str) -> Column:
    return when(cells.is_missing(cell), "missing").when(
        cells.to_date(cell).isNull(), "invalid"
    )


def _check_number(cell: str) -> Column:
    return (
        when(cells.is_missing(cell), "missing")
        .when(~cells.is_number(cell), "invalid")
        .when(cells.is_negative(cell), "negative")
    )
