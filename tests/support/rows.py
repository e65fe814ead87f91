"""Helpers for building small input tables from tuples."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidepanel.operators.cleaning import (
    CAPITAL_CELLS,
    TRADE_CELLS,
    clean_capital,
    clean_trades,
    filter_identified_trades,
)

LOADED_AT = datetime(2024, 1, 1, tzinfo=timezone.utc)
STATEMENT_ITEMS = [
    *(
        "total_assets",
        "current_assets",
        "cash",
        "receivables",
        "inventory",
        "fixed_assets",
    ),
    *("total_liabilities", "current_liabilities", "total_debt", "book_equity"),
    *("revenue", "cost_of_sales", "sga_expense", "rd_expense", "depreciation"),
    *("operating_income", "interest_expense", "income_tax", "net_income"),
    *("operating_cash_flow", "capex", "employees"),
]

_TEXT = pa.string()
_MOMENT = pa.timestamp("us", "UTC")
_SOURCE_POSITION_FIELDS = {"src_file": _TEXT, "src_row": pa.int64()}
SCHEMAS = {
    "trade_rows": {
        **dict.fromkeys(TRADE_CELLS, _TEXT),
        **_SOURCE_POSITION_FIELDS,
        "loaded_at": _MOMENT,
    },
    "capital_rows": {**dict.fromkeys(CAPITAL_CELLS, _TEXT), **_SOURCE_POSITION_FIELDS},
    "workbooks": {
        "file_path": _TEXT,
        "modified_at": _MOMENT,
        "file_bytes": pa.binary(),
    },
    "industry_rulings": {
        "ruling_id": pa.int64(),
        "stkcd": _TEXT,
        "effective_date": pa.date32(),
        "industry_code": _TEXT,
    },
    "industries": {"industry_code": _TEXT, "sector_code": _TEXT},
    "financial_statements": {
        "filing_id": pa.int64(),
        "stkcd": _TEXT,
        "fiscal_year": pa.int32(),
        "published_on": pa.date32(),
        **dict.fromkeys(STATEMENT_ITEMS, pa.int64()),
    },
    "corporate_actions": {
        "action_id": pa.int64(),
        "stkcd": _TEXT,
        "ex_date": pa.date32(),
        "cash_per_share": pa.float64(),
        "share_factor": pa.float64(),
    },
    "risk_free_rates": {"yearmon": pa.int64(), "monthly_rate": pa.float64()},
    "listings": {
        "record_id": pa.int64(),
        "stkcd": _TEXT,
        "listed_on": pa.date32(),
        "delisted_on": pa.date32(),
        "final_return": pa.float64(),
    },
}


def table(name: str, records: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )


def trade_sheet(records: Iterable[tuple], src_file: str = "LT_1.xlsx") -> pa.Table:
    """Build raw trade rows from (code, date, price, volume, amount) tuples, preserving order."""
    return table(
        "trade_rows",
        [
            (*_stringify_cells(row), src_file, i, LOADED_AT)
            for i, row in enumerate(records)
        ],
    )


def capital_sheet(
    records: Iterable[tuple], src_file: str = "TRD_Capchg.xlsx"
) -> pa.Table:
    """Build raw capital rows from (code, date, shares), numbered after the two caption rows."""
    return table(
        "capital_rows",
        [(*_stringify_cells(row), src_file, i) for i, row in enumerate(records, 2)],
    )


def delivery(files: Mapping[str, bytes]) -> pa.Table:
    return table(
        "workbooks", [(path, LOADED_AT, content) for path, content in files.items()]
    )


def trades(
    spark: SparkSession, records: Iterable[tuple], src_file: str = "LT_1.xlsx"
) -> DataFrame:
    return filter_identified_trades(
        clean_trades(spark.createDataFrame(trade_sheet(records, src_file)))
    )


def changes(
    spark: SparkSession, records: Iterable[tuple], src_file: str = "c.xlsx"
) -> DataFrame:
    return clean_capital(spark.createDataFrame(capital_sheet(records, src_file)))


def write_data_dir(folder: Path, **tables: pa.Table) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(tables.get(name, table(name, [])), folder / f"{name}.parquet")
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns (all by default) as tuples, sorted by those columns."""
    selected_columns = list(columns) or df.columns
    return [
        tuple(row)
        for row in df.select(*selected_columns).orderBy(*selected_columns).collect()
    ]


def _stringify_cells(row: tuple) -> list[str | None]:
    return [None if cell is None else str(cell) for cell in row]
