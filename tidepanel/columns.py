"""Shared column names and required-column validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Row lineage. Sorting by these columns gives "file order", the tiebreaker used throughout.
SOURCE_POSITION_COLUMNS = ["src_file", "src_row"]

STOCK_DAY_KEYS = ["stock_id", "trade_date"]
STOCK_MONTH_KEYS = ["stock_id", "yearmon"]

TRADE_VALUE_COLUMNS = ["price", "volume", "amount"]
TRADE_COLUMNS = [*STOCK_DAY_KEYS, *TRADE_VALUE_COLUMNS, *SOURCE_POSITION_COLUMNS]

FACTORS = ["dolvol", "turn", "zero", "std_dolvol", "std_turn"]


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise an error listing any missing columns. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lack the columns: {', '.join(missing)}"
        )
