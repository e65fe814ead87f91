"""Check workbook queries on the sample delivery against an independent parser and reference SQL."""

import html
import io
import re
import zipfile
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import rows
from tests.support.compare import assert_same_rows, run_duckdb_query
from tidepanel.plans import coded, loading
from tidepanel.sources.workbooks import CAPITAL_LAYOUT, TRADE_LAYOUT

TRADE_FILE_PATTERN = r"([^N]*/)?LT[^/]*\.xlsx"
CAPITAL_FILE_PATTERN = r"(.*/)?TRD_Capchg\.xlsx"


def parse_cells_with_regex(content):
    """Yield (row, header, text, is_number) per cell. Regex parsing is sufficient for the sample."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"<[tv]\b[^>]*>([^<]*)", xml)))

    shared_strings = [
        extract_text(item)
        for item in parts.get("xl/sharedStrings.xml", "").split("<si>")[1:]
    ]
    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        f'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    headers = {}
    cells = re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', parts[f"xl/{sheet_path}"]
    )
    for column, row_number, attributes, body in cells:
        text = (
            shared_strings[int(extract_text(body))]
            if 't="s"' in attributes
            else extract_text(body)
        )
        if row_number == "1":
            headers[column] = text
        elif text:
            yield int(row_number) - 2, headers[column], text, "t=" not in attributes


def read_sample_cells(sample_dir, path_pattern):
    files = pq.read_table(f"{sample_dir}/workbooks.parquet").to_pylist()
    return [
        (file["file_path"], *cell)
        for file in files
        if re.fullmatch(path_pattern, file["file_path"])
        for cell in parse_cells_with_regex(file["file_bytes"])
    ]


def sheet_rows(cells, layout):
    cells_by_row = {}
    for path, row_index, header, text, is_number in cells:
        if is_number and header == layout.date_header:
            text = str(date(1899, 12, 30) + timedelta(int(float(text))))
        cells_by_row.setdefault((path, row_index), {})[header] = text
    return [
        (*map(row.get, layout.headers), *row_key)
        for row_key, row in cells_by_row.items()
    ]


@pytest.fixture(scope="module")
def decoded_dir(sample_dir, tmp_path_factory):
    trade_rows = sheet_rows(
        read_sample_cells(sample_dir, TRADE_FILE_PATTERN), TRADE_LAYOUT
    )
    capital_rows = sheet_rows(
        read_sample_cells(sample_dir, CAPITAL_FILE_PATTERN), CAPITAL_LAYOUT
    )
    return rows.write_data_dir(
        tmp_path_factory.mktemp("decoded"),
        trade_rows=rows.table("trade_rows", trade_rows),
        capital_rows=rows.table("capital_rows", capital_rows),
    )


def test_workbook_cells_match_reference_parser(spark, sample_dir):
    actual_df = loading.union_workbook_cells(spark, sample_dir)
    assert rows.collect_sorted_rows(actual_df) == sorted(
        read_sample_cells(sample_dir, TRADE_FILE_PATTERN)
    )


def test_loaded_trades_match_reference_sql(spark, sample_dir, decoded_dir):
    loaded_df = loading.load_trade_workbooks(spark, sample_dir)
    assert_same_rows(loaded_df, run_duckdb_query("clean_trades", decoded_dir))


def test_share_counts_keep_last_record_per_stock_month(spark, sample_dir, decoded_dir):
    sort_keys = [("src_file", "ascending"), ("src_row", "ascending")]
    changes = (
        run_duckdb_query("clean_capital", decoded_dir).sort_by(sort_keys).to_pylist()
    )
    expected = {(change["stock_id"], change["yearmon"]): change for change in changes}
    actual = loading.load_capital_workbooks(spark, sample_dir).collect()
    assert {row[:2]: row.asDict() for row in actual} == expected and len(actual) == len(
        expected
    )


def test_exported_factors_match_reference_sql(spark, sample_dir, decoded_dir):
    exported_df = coded.workbooks_to_factor_csv(spark, sample_dir)
    assert_same_rows(
        exported_df, run_duckdb_query("liquidity_factors_as_coded", decoded_dir)
    )
