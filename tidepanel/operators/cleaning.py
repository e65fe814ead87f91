"""Parse raw sheet rows into typed trades and capital changes.

All transformations are row-wise, need no shuffle, and support batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct, when

from tidepanel.columns import SOURCE_POSITION_COLUMNS, STOCK_DAY_KEYS, require_columns
from tidepanel.functions import cells
from tidepanel.functions.months import yearmon
from tidepanel.functions.stats import zero_if_null

TRADE_CELLS = ["stkcd", "trddt", "prccls", "tolstknum", "tolstknva"]
CAPITAL_CELLS = ["stkcd", "shrchgdt", "nshra"]

# Stock code column values that mark the vendor's header rows: "security code" and "no unit".
CAPTION_LABELS = ["证券代码", "没有单位"]
# Number of leading header rows in capital sheets, which are skipped by position.
CAPITAL_CAPTION_ROWS = 2


def trade_data_rows(raw_df: DataFrame) -> DataFrame:
    """Filter out header rows, which can recur anywhere in a trade sheet."""
    require_columns(raw_df, [*TRADE_CELLS, *SOURCE_POSITION_COLUMNS], "Trade rows")
    return raw_df.filter(col("stkcd").isNull() | ~col("stkcd").isin(CAPTION_LABELS))


def capital_data_rows(raw_df: DataFrame) -> DataFrame:
    """Filter out the leading header rows of capital sheets."""
    require_columns(raw_df, [*CAPITAL_CELLS, *SOURCE_POSITION_COLUMNS], "Capital rows")
    return raw_df.filter(col("src_row") >= CAPITAL_CAPTION_ROWS)


def clean_trades(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse trade rows, using 0 for unusable numbers and null for a missing stock code or date.

    Duplicates are retained. Rows with an invalid date are excluded; see `rejected_trades`. `keep`
    lists additional columns to pass through.
    """
    parsed_df = _with_parsed_date(trade_data_rows(raw_df), "trddt", "trade_date")
    return parsed_df.filter(_is_accepted()).select(*_typed_trade_columns(), *keep)


def screened_trades(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the rows of `clean_trades` and `rejected_trades` in one DataFrame.

    The `rejected` struct holds the raw values of rejected rows and is null otherwise.
    """
    rejected = when(
        ~_is_accepted(), struct(*TRADE_CELLS, *SOURCE_POSITION_COLUMNS)
    ).alias("rejected")
    parsed_df = _with_parsed_date(trade_data_rows(raw_df), "trddt", "trade_date")
    return parsed_df.select(*_typed_trade_columns(), *keep, rejected)


def filter_identified_trades(cleaned: DataFrame) -> DataFrame:
    """Keep cleaned rows that have both a stock ID and a trade date."""
    stock_id, trade_date = map(col, STOCK_DAY_KEYS)
    return cleaned.filter(stock_id.isNotNull() & trade_date.isNotNull())


def clean_capital(raw_df: DataFrame) -> DataFrame:
    """Parse capital changes with a stock code and date. Unusable share counts are null, not 0."""
    return (
        _with_parsed_date(capital_data_rows(raw_df), "shrchgdt", "change_date")
        .filter((col("stkcd") != "") & col("change_date").isNotNull())
        .select(
            col("stkcd").alias("stock_id"),
            "change_date",
            yearmon("change_date").alias("yearmon"),
            cells.to_count("nshra").alias("shares"),
            *SOURCE_POSITION_COLUMNS,
        )
    )


def rejected_trades(raw_df: DataFrame) -> DataFrame:
    """Return the raw trade rows whose date is non-empty but cannot be parsed."""
    return (
        trade_data_rows(raw_df)
        .filter(_is_invalid_date("trddt"))
        .select(*TRADE_CELLS, *SOURCE_POSITION_COLUMNS)
    )


def rejected_capital(raw_df: DataFrame) -> DataFrame:
    """Return the raw capital rows whose date is non-empty but cannot be parsed."""
    rejected_df = capital_data_rows(raw_df).filter(_is_invalid_date("shrchgdt"))
    return rejected_df.select(*CAPITAL_CELLS, *SOURCE_POSITION_COLUMNS)


def _is_accepted() -> Column:
    return col("trade_date").isNotNull() | cells.is_missing("trddt")


def _typed_trade_columns() -> list[Column | str]:
    stock_code = col("stkcd")
    return [
        when(stock_code != "", stock_code).alias("stock_id"),
        "trade_date",
        zero_if_null(cells.to_price("prccls")).alias("price"),
        zero_if_null(cells.to_count("tolstknum")).alias("volume"),
        zero_if_null(cells.to_money("tolstknva")).alias("amount"),
        *SOURCE_POSITION_COLUMNS,
    ]


def _is_invalid_date(col_name: str) -> Column:
    return (col(col_name) != "") & cells.to_date(col_name).isNull()


def _with_parsed_date(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Add a parsed date column that is evaluated only once per row.

    Predicate pushdown copies a projected expression into every filter pushed below the projection.
    Wrapping it in `explode` prevents this, as filters on a generator's output are not pushed down.
    """
    return df.withColumn(target_col, explode(array(cells.to_date(source_col))))
