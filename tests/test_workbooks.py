"""Test workbook discovery, parsing and ingestion. The corrupt files are synthetic."""

import random
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import rows
from tests.support.rows import collect_sorted_rows
from tests.support.workbook import (
    build_capital_workbook,
    package,
    build_trade_workbook,
    build_workbook,
)
from tidepanel.jobs import ingest
from tidepanel.operators.as_coded import last_change_per_month
from tidepanel.sources import workbooks, xlsx
from tidepanel.sources.folders import read_folder

ONE_TRADE = build_trade_workbook([("000001", "2020-01-02", 10, 100, 1000)])
EXPECTED_VERDICTS = {
    "LT_a.xlsx": "selected",
    "旧 版/90%20+ [x]/LT_b.xlsx": "selected",
    "renew/Ｎ/LT_N.xlsx": "selected",
    "_late/.held/LT_g.xlsx": "selected",
    "New/LT_c.xlsx": "directory",
    "old/aNb/deep/d.xlsx": "directory",
    "lt_e.xlsx": "prefix",
    "LT/e.xlsx": "prefix",
    "New/LT_f.csv": "extension",
    "LT_f.XLSX": "extension",
}


def delivered(spark, files):
    return spark.createDataFrame(rows.delivery(files))


def test_files_are_classified_by_path(spark):
    files_df = spark.createDataFrame(
        rows.delivery(dict.fromkeys(EXPECTED_VERDICTS, b"abc"))
    )
    assert (
        dict(
            collect_sorted_rows(
                workbooks.classify_files(files_df), "file_path", "verdict"
            )
        )
        == EXPECTED_VERDICTS
    )
    custom_prefix_df = workbooks.classify_files(files_df, "lt").filter(
        "verdict = 'selected'"
    )
    assert collect_sorted_rows(custom_prefix_df, "file_name", "size_bytes") == [
        ("lt_e.xlsx", 3)
    ]


def test_folder_is_read_recursively_regardless_of_root_name(spark, tmp_path):
    root_dir = tmp_path / "N root {1}%"
    for path, content in {
        **dict.fromkeys(EXPECTED_VERDICTS, ONE_TRADE),
        "旧 版/LT_0.xlsx": b"",
    }.items():
        (root_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / path).write_bytes(content)
    (root_dir / "LT_folder.xlsx").mkdir()

    trades_df = ingest.load_trade_workbooks(
        read_folder(spark, str(root_dir)), str(tmp_path / "out")
    )

    selected_paths = sorted(
        path for path, verdict in EXPECTED_VERDICTS.items() if verdict == "selected"
    )
    assert [
        path for (path,) in collect_sorted_rows(trades_df, "src_file")
    ] == selected_paths
    report_df = spark.read.parquet(str(tmp_path / "out" / ingest.WORKBOOK_REPORT))
    assert collect_sorted_rows(report_df.filter("status != 'ok'"), "file_path") == [
        ("旧 版/LT_0.xlsx",)
    ]


text_strategy = st.text(
    st.characters(exclude_categories=["Cc", "Cs", "Cn"], exclude_characters="_")
)


@given(
    st.lists(st.lists(st.none() | st.integers() | text_strategy, max_size=6)),
    st.booleans(),
)
def test_cells_round_trip_through_xlsx(sheet, use_shared_strings):
    non_empty_cells = [
        {
            col_index: (str(v), isinstance(v, int))
            for col_index, v in enumerate(row, 1)
            if v not in (None, "")
        }
        for row in sheet
    ]
    expected = [
        (row_number, cells)
        for row_number, cells in enumerate(non_empty_cells, 1)
        if cells
    ]
    assert (
        list(xlsx.iter_first_sheet_rows(build_workbook(sheet, use_shared_strings)))
        == expected
    )


def test_parses_rich_text_escapes_formulas_and_cells_without_references():
    shared_strings_xml = "<si><r><t>a&amp;</t></r><r><t>b_x000D__x005F_x0041_</t></r><rPh><t>x</t></rPh></si>"
    sheet_xml = (
        '<row><c t="s"><v>0</v></c><c/><c t="str"><f>A1</f><v>sum</v></c></row>'
        '<row r="7"><c r="AB7"><v>1.5E3</v></c><c t="e"><v>#N/A</v></c></row>'
        '<row><c t="inlineStr"><is><r><t> x</t></r><r><t>y </t></r></is></c></row>'
    )
    assert list(xlsx.iter_first_sheet_rows(package(sheet_xml, shared_strings_xml))) == [
        (1, {1: ("a&b\r_x0041_", False), 3: ("sum", False)}),
        (7, {28: ("1.5E3", True), 29: ("#N/A", False)}),
        (8, {1: (" xy ", False)}),
    ]


def test_corrupt_byte_raises_known_error_or_leaves_rows_unchanged():
    rng = random.Random(3)
    expected = list(xlsx.iter_first_sheet_rows(ONE_TRADE))
    for _ in range(3000):
        content = bytearray(ONE_TRADE)
        content[rng.randrange(len(content))] = rng.randrange(256)
        try:
            assert list(xlsx.iter_first_sheet_rows(bytes(content))) == expected
        except xlsx.CORRUPT_WORKBOOK_ERRORS:
            continue


def test_sheets_are_unioned_by_header_name(spark, tmp_path):
    reordered_sheet = [
        ("Tolstknva", "Note", "Trddt", "Stkcd", None, "Stkcd"),
        (50, None, 43832.75, "000002", None, "ignored"),
        (),
        (None, None, None, None, "under no header"),
        (60, None, "43832", "000002"),
        (70, None, 1, "000002"),
        (80, None, 2, 17),
    ]
    files = rows.delivery(
        {
            "LT_1.xlsx": ONE_TRADE,
            "LT_2.xlsx": build_workbook(reordered_sheet, shared=False),
        }
    )
    trades_df = ingest.load_trade_workbooks(spark.createDataFrame(files), str(tmp_path))
    assert collect_sorted_rows(
        trades_df, "src_file", "src_row", "stock_id", "trade_date", "volume", "amount"
    ) == [
        ("LT_1.xlsx", 2, "000001", date(2020, 1, 2), 100, 1000),
        ("LT_2.xlsx", 0, "000002", date(2020, 1, 2), 0, 50),
        ("LT_2.xlsx", 2, None, None, 0, 0),
        ("LT_2.xlsx", 5, "17", date(1900, 1, 1), 0, 80),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / ingest.TRADE_QUARANTINE))
    assert collect_sorted_rows(quarantine_df, "src_row", "trddt") == [
        (3, "43832"),
        (4, "1899-12-31"),
    ]


def test_read_cells_preserves_raw_values_below_headers(spark):
    sheet = [
        ("Trddt", None, "Note", "Note"),
        (43832, "lost", " a ", "second"),
        ("证券代码",),
    ]
    cells_df = workbooks.read_cells(
        delivered(spark, {"LT.xlsx": build_workbook(sheet)})
    )
    assert collect_sorted_rows(cells_df.drop("src_file")) == [
        (0, "Note", " a ", False),
        (0, "Trddt", "43832", True),
        (1, "Trddt", "证券代码", False),
    ]


def test_sheet_report_flags_empty_incomplete_and_unreadable_workbooks(spark):
    truncated_xml_workbook = package(
        '<row r="1"><c><v>1</v></c></row><row r="2"><c><v>1</v></c></row><row>'
    )
    files = {
        "LT_1.xlsx": ONE_TRADE,
        "LT_2.xlsx": build_workbook([("b", *workbooks.TRADE_LAYOUT.headers, "B", "b")]),
        "LT_3.xlsx": build_workbook([("Trddt", "stkcd", "Tolstknum"), (1,)]),
        "LT_4.xlsx": ONE_TRADE[:-30],
        "LT_5.xlsx": truncated_xml_workbook,
        "LT_6.xlsx": package(f'<row r="{"9" * 20}"><c><v>1</v></c></row>'),
        "LT_7.xlsx": package('<row r="0"><c><v>1</v></c></row>'),
        "x/TRD_Capchg.xlsx": build_workbook([(), workbooks.CAPITAL_LAYOUT.headers]),
    }
    sheets = workbooks.read_sheets(delivered(spark, files))
    assert collect_sorted_rows(workbooks.build_sheet_report(sheets)) == [
        ("LT_1.xlsx", "trades", "ok", [], [], 3),
        ("LT_2.xlsx", "trades", "empty", [], ["B", "b"], 0),
        (
            "LT_3.xlsx",
            "trades",
            "incomplete",
            ["Prccls", "Stkcd", "Tolstknva"],
            ["stkcd"],
            1,
        ),
        ("LT_4.xlsx", "trades", "unreadable", None, None, None),
        *[
            (f"LT_{number}.xlsx", "trades", "unreadable", None, None, None)
            for number in (5, 6, 7)
        ],
        (
            "x/TRD_Capchg.xlsx",
            "capital",
            "incomplete",
            ["Nshra", "Shrchgdt", "Stkcd"],
            [],
            1,
        ),
    ]
    assert (
        workbooks.read_cells(delivered(spark, files))
        .filter("src_file = 'LT_5.xlsx'")
        .isEmpty()
    )


def test_keeps_last_capital_change_per_month_in_file_order(spark, tmp_path):
    files = {
        "New/TRD_Capchg.xlsx": build_capital_workbook(
            [("1", "2020-04-20", 40), ("2", 43832, 7)]
        ),
        "old/TRD_Capchg.xlsx": build_capital_workbook(
            [("1", "2020-04-25", 50), ("1", "2020-4-5", None)]
        ),
        "old/TRD_Capchg2.xlsx": build_capital_workbook([("3", "2020-04-25", 60)]),
    }
    changes_df = ingest.load_capital_workbooks(delivered(spark, files), str(tmp_path))
    assert collect_sorted_rows(last_change_per_month(changes_df)) == [
        ("1", 202004, date(2020, 4, 5), None, "old/TRD_Capchg.xlsx", 3),
        ("2", 202001, date(2020, 1, 2), 7, "New/TRD_Capchg.xlsx", 3),
    ]


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_folder(spark, str(tmp_path / "absent"))
