"""Parse workbook files into sheet rows.

The input is a DataFrame of files with `file_path` (relative, separated by `/`) and `file_bytes`.
Files are filtered by path and parsed in parallel, and their rows are unioned by column name.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count_if,
    date_add,
    explode,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidepanel.columns import SOURCE_POSITION_COLUMNS, require_columns
from tidepanel.scaling.tasks import pickle_by_value
from tidepanel.sources.xlsx import CORRUPT_WORKBOOK_ERRORS, read_first_sheet


@dataclass(frozen=True)
class Layout:
    """The required headers and the date column for one type of export."""

    kind: str
    headers: tuple[str, ...]
    date_header: str


# File names and headers of the vendor's exports. Directories with the marker in their name are skipped.
EXTENSION = ".xlsx"
TRADE_PREFIX = "LT"
EXCLUDED_FOLDER_MARKER = "N"
CAPITAL_FILE_NAME = "TRD_Capchg.xlsx"
TRADE_LAYOUT = Layout(
    "trades", ("Stkcd", "Trddt", "Prccls", "Tolstknum", "Tolstknva"), "Trddt"
)
CAPITAL_LAYOUT = Layout("capital", ("Stkcd", "Shrchgdt", "Nshra"), "Shrchgdt")

# The first sheet row below the header, which maps to `src_row` 0.
FIRST_DATA_ROW = 2

# Excel stores dates as days since this epoch; the maximum serial corresponds to 9999-12-31.
_EXCEL_EPOCH = "1899-12-30"
_MAX_DATE_SERIAL = 2_958_465

_HEADERS = list(dict.fromkeys([*TRADE_LAYOUT.headers, *CAPITAL_LAYOUT.headers]))
_DATE_HEADERS = [TRADE_LAYOUT.date_header, CAPITAL_LAYOUT.date_header]
_HEADER_ROW = -1
_EMPTY_CELL = (None, False)
_RECORDS_PER_BATCH = 10_000

# The parser's row-level and cell-level output schemas, excluding the leading `src_file` column.
_ROW_FIELDS = {
    "src_row": pa.int64(),
    **{header.lower(): pa.string() for header in _HEADERS},
    **{f"{header.lower()}_is_number": pa.bool_() for header in _DATE_HEADERS},
    "extras": pa.map_(pa.string(), pa.string()),
    "headers": pa.list_(pa.string()),
}
_CELL_FIELDS = {
    "src_row": pa.int64(),
    "column_name": pa.string(),
    "cell_text": pa.string(),
    "is_number": pa.bool_(),
}


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def verdict(path: Column, prefix: str = TRADE_PREFIX) -> Column:
    """Return `selected` for a trade file to load, otherwise the name of the first failed check."""
    parent_path = path.substr(lit(1), length(path) - length(file_name(path)))
    return (
        when(~path.endswith(EXTENSION), "extension")
        .when(parent_path.contains(EXCLUDED_FOLDER_MARKER), "directory")
        .when(~file_name(path).startswith(prefix), "prefix")
        .otherwise("selected")
    )


def is_trade_file(path_col: str, prefix: str = TRADE_PREFIX) -> Column:
    return verdict(col(path_col), prefix) == "selected"


def is_capital_file(path_col: str, capital_file: str | None = None) -> Column:
    """Match the `capital_file` path if given, otherwise the default capital workbook file name."""
    return (
        file_name(col(path_col)) == CAPITAL_FILE_NAME
        if capital_file is None
        else col(path_col) == capital_file
    )


def classify_files(files: DataFrame, prefix: str = TRADE_PREFIX) -> DataFrame:
    """Return each input file with its size and trade file selection status."""
    path = col("file_path")
    return files.select(
        path,
        file_name(path).alias("file_name"),
        verdict(path, prefix).alias("verdict"),
        octet_length("file_bytes").cast("long").alias("size_bytes"),
    )


def read_sheets(files: DataFrame, extras: bool = False) -> DataFrame:
    """Read each file's first sheet, with one string column per header in either layout.

    Empty rows are skipped. Each file also emits one record at `src_row` -1 that lists its
    `headers`; an unreadable file emits only that record, with a null list. If `extras` is true,
    the `extras` column maps each header outside the trade layout to its non-empty cell value.
    """
    parse_records = functools.partial(_iter_row_records, extras=extras)
    sheets = _parse_workbooks(
        files, parse_records, _ROW_FIELDS, if_unreadable=[_build_header_record(None)]
    )
    for date_col in map(str.lower, _DATE_HEADERS):
        flag_col = f"{date_col}_is_number"
        sheets = sheets.withColumn(
            date_col, _format_excel_date(col(date_col), col(flag_col))
        ).drop(flag_col)
    return sheets


def read_cells(files: DataFrame) -> DataFrame:
    """Return one row per non-empty data cell, with its raw text, for every column with a header."""
    return _parse_workbooks(files, _iter_cell_records, _CELL_FIELDS, if_unreadable=[])


def sheet_rows(sheets: DataFrame, layout: Layout, *extra_columns: str) -> DataFrame:
    """Select the data rows in the schema that `cleaning` expects."""
    columns = [header.lower() for header in layout.headers]
    return sheets.where(col("src_row") > _HEADER_ROW).select(
        *columns, *SOURCE_POSITION_COLUMNS, *extra_columns
    )


def build_sheet_report(sheets: DataFrame, capital_file: str | None = None) -> DataFrame:
    """Return one row per file with its read status, missing and extra headers, and row count."""
    is_capital = is_capital_file("file_path", capital_file)
    kind = when(is_capital, CAPITAL_LAYOUT.kind).otherwise(TRADE_LAYOUT.kind)
    required_headers = when(is_capital, lit(list(CAPITAL_LAYOUT.headers))).otherwise(
        lit(list(TRADE_LAYOUT.headers))
    )
    file_stats = sheets.groupBy(col("src_file").alias("file_path")).agg(
        F.max("headers").alias("headers"),
        count_if(col("src_row") > _HEADER_ROW).alias("rows"),
    )
    headers = col("headers")
    missing_headers = sort_array(array_except(required_headers, headers))
    status = (
        when(headers.isNull(), "unreadable")
        .when(size(missing_headers) > 0, "incomplete")
        .when(col("rows") == 0, "empty")
        .otherwise("ok")
    )
    return file_stats.select(
        "file_path",
        kind.alias("kind"),
        status.alias("status"),
        missing_headers.alias("absent_columns"),
        sort_array(array_except(headers, required_headers)).alias("extra_columns"),
        when(headers.isNotNull(), col("rows")).alias("sheet_rows"),
    )


def find_extra_headers(trade_sheets: DataFrame) -> list[str]:
    """Return the distinct headers outside the trade layout, sorted by code point."""
    extra_headers = array_except("headers", lit(list(TRADE_LAYOUT.headers)))
    return sorted(
        row[0]
        for row in trade_sheets.select(explode(extra_headers)).distinct().collect()
    )


def _format_excel_date(text: Column, is_number: Column) -> Column:
    """Format an Excel date serial as yyyy-MM-dd; leave other values for `cleaning` to validate."""
    days = when(is_number, text.try_cast("double"))
    date = date_add(lit(_EXCEL_EPOCH).cast("date"), days.try_cast("int"))
    return when(days.between(0, _MAX_DATE_SERIAL), date.cast("string")).otherwise(text)


def _parse_workbooks(
    files: DataFrame,
    parse_records: Callable[[bytes], Iterator[tuple]],
    fields: Mapping[str, pa.DataType],
    if_unreadable: list[tuple],
) -> DataFrame:
    """Parse files into records. Each is parsed within one task; a sheet has at most 1,048,576 rows."""
    schema = pa.schema({"src_file": pa.string(), **fields})

    def iter_record_batches(
        path: pa.Scalar, records: Iterator[tuple]
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(records, _RECORDS_PER_BATCH)):
            yield pa.record_batch(
                [pa.repeat(path, len(chunk)), *zip(*chunk)], schema=schema
            )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            # Buffer each file's rows, since corruption may only be detected at the end of the file.
            try:
                parsed_batches = list(
                    iter_record_batches(path, parse_records(content.as_py()))
                )
            except CORRUPT_WORKBOOK_ERRORS:
                parsed_batches = list(iter_record_batches(path, iter(if_unreadable)))
            yield from parsed_batches

    require_columns(files, ["file_path", "file_bytes"], "Delivered files")
    files = files.select("file_path", "file_bytes")
    # Parsing costs far more per byte than reading, so spread even small inputs across all cores.
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() <= parallelism:
        files = files.repartition(parallelism, "file_path")
    return files.mapInArrow(pickle_by_value(parse_partition), from_arrow_schema(schema))


def _iter_row_records(content: bytes, extras: bool) -> Iterator[tuple]:
    headers, rows = read_first_sheet(content)
    yield _build_header_record(list(headers))
    column_indices = [headers.get(header) for header in _HEADERS]
    date_indices = [headers.get(header) for header in _DATE_HEADERS]
    extra_columns = [
        item for item in headers.items() if item[0] not in TRADE_LAYOUT.headers
    ]
    for row_number, cells in rows:
        values = [cells.get(index, _EMPTY_CELL)[0] for index in column_indices]
        numeric_flags = [cells.get(index, _EMPTY_CELL)[1] for index in date_indices]
        extra_values = (
            [(name, cells[index][0]) for name, index in extra_columns if index in cells]
            if extras
            else None
        )
        yield row_number - FIRST_DATA_ROW, *values, *numeric_flags, extra_values, None


def _build_header_record(headers: list[str] | None) -> tuple:
    return _HEADER_ROW, *[None] * (len(_ROW_FIELDS) - 2), headers


def _iter_cell_records(content: bytes) -> Iterator[tuple]:
    headers, rows = read_first_sheet(content)
    headers_by_index = {index: header for header, index in headers.items()}
    for row_number, cells in rows:
        for index in cells.keys() & headers_by_index.keys():
            yield row_number - FIRST_DATA_ROW, headers_by_index[index], *cells[index]
