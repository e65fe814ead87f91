import codecs
import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import rows
from tests.support.rows import collect_sorted_rows
from tests.support.workbook import (
    build_capital_workbook,
    build_trade_workbook,
    build_workbook,
)
from tests.support.worked_example import CAPITAL_CHANGES, FACTORS_BY_MODE, TRADES
from tidepanel import cli
from tidepanel.jobs import export, ingest
from tidepanel.operators import cleaning
from tidepanel.sinks.factor_csv import read_factor_csv, write_factor_csv
from tidepanel.sources.workbooks import TRADE_LAYOUT

HEADER = ["Stkcd", "Yearmon", "dolvol", "turn", "zero", "std_dolvol", "std_turn"]
FACTOR_SCHEMA = (
    "stock_id string, yearmon int, dolvol double, turn double, zero long,"
    " std_dolvol double, std_turn double"
)
DELIVERY_FILES = {
    "LT_1.xlsx": build_trade_workbook(TRADES[:4]),
    "more/LT_2.xlsx": build_workbook(
        [row[::-1] for row in [TRADE_LAYOUT.headers, *TRADES[4:]]]
    ),
    "New/LT_3.xlsx": build_trade_workbook(TRADES),
    "股本/TRD_Capchg.xlsx": build_capital_workbook(CAPITAL_CHANGES),
}
# These malformed rows are synthetic.
REJECTED_ROWS = [
    (None, "soon", None, "", "1e3"),
    ('附注 "a"\\\n', "soon {}", "null", 0, -1),
]


def read_csv_parts(folder):
    """Read each part file's rows independently of Spark, validating its BOM and header."""
    parts = []
    for part_path in sorted(Path(folder).glob("*.csv")):
        assert part_path.read_bytes().startswith(codecs.BOM_UTF8)
        with part_path.open(encoding="utf-8-sig", newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == HEADER
        parts.append(records)
    return parts


def read_csv_rows(folder):
    return [row for part in read_csv_parts(folder) for row in part]


def export_example(spark, output_dir, trades=TRADES, **options):
    raw_tables = rows.trade_sheet(trades), rows.capital_sheet(CAPITAL_CHANGES)
    return export.export_rows(
        *map(spark.createDataFrame, raw_tables), str(output_dir), **options
    )


@pytest.mark.parametrize("mode", FACTORS_BY_MODE)
def test_export_rows_matches_worked_example(spark, tmp_path, mode):
    assert (
        collect_sorted_rows(export_example(spark, tmp_path, mode=mode))
        == FACTORS_BY_MODE[mode]
    )


@pytest.mark.parametrize("mode", FACTORS_BY_MODE)
def test_export_workbooks_matches_worked_example(spark, tmp_path, mode):
    workbooks_df = spark.createDataFrame(rows.delivery(DELIVERY_FILES))
    exported_df = export.export_workbooks(workbooks_df, str(tmp_path), mode=mode)
    assert collect_sorted_rows(exported_df) == FACTORS_BY_MODE[mode]
    assert spark.read.parquet(str(tmp_path / ingest.TRADE_SNAPSHOT)).count() == len(
        TRADES
    )


@pytest.mark.parametrize("only", ["LT_1.xlsx", "股本/TRD_Capchg.xlsx"])
def test_as_coded_export_is_empty_when_either_workbook_type_is_missing(
    spark, tmp_path, only
):
    workbooks_df = spark.createDataFrame(rows.delivery({only: DELIVERY_FILES[only]}))
    assert (
        export.export_workbooks(workbooks_df, str(tmp_path), mode="as_coded").collect()
        == []
    )
    assert read_csv_parts(export.get_export_path(str(tmp_path))) == [[]]


@pytest.mark.parametrize(
    "cells", [TRADES, REJECTED_ROWS, TRADES + REJECTED_ROWS, []], ids=len
)
def test_load_writes_snapshot_and_quarantine_in_single_scan(spark, tmp_path, cells):
    raw_df = spark.createDataFrame(rows.trade_sheet(cells))
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    snapshot_df = ingest.load_trades(
        raw_df.mapInArrow(count_rows, raw_df.schema), str(tmp_path)
    )
    assert collect_sorted_rows(snapshot_df) == collect_sorted_rows(
        cleaning.clean_trades(raw_df)
    )
    quarantine_df = spark.read.parquet(str(tmp_path / ingest.TRADE_QUARANTINE))
    assert collect_sorted_rows(quarantine_df) == collect_sorted_rows(
        cleaning.rejected_trades(raw_df)
    )
    assert (
        pq.read_table(tmp_path / ingest.TRADE_SNAPSHOT).column_names
        == snapshot_df.columns
    )
    assert rows_scanned.value == len(cells)


@pytest.mark.parametrize(
    ("trades", "changes"), [(REJECTED_ROWS, []), ([], [("1", "soon", 1)])]
)
def test_strict_failure_preserves_snapshot(spark, tmp_path, trades, changes):
    export_example(spark, tmp_path, mode="as_coded")
    raw_dfs = map(
        spark.createDataFrame, (rows.trade_sheet(trades), rows.capital_sheet(changes))
    )
    with pytest.raises(ingest.InvalidDateError, match="soon"):
        export.export_rows(*raw_dfs, str(tmp_path), "as_coded", strict=True)
    assert export.read_trade_snapshot(spark, str(tmp_path)).count() == len(TRADES)
    assert not list(tmp_path.glob("_draft*"))


def test_corrected_factors_have_no_lookahead_bias(spark):
    future_records = [("000001", "2020-07-01", 3, 9, 27)], [("000001", "2020-07-01", 1)]
    factors_df = export.factors(
        rows.trades(spark, TRADES + future_records[0]),
        rows.changes(spark, CAPITAL_CHANGES + future_records[1]),
    )
    assert (
        collect_sorted_rows(factors_df.filter("yearmon < 202007"))
        == FACTORS_BY_MODE["corrected"]
    )


def test_rerun_overwrites_export_and_can_zero_fill_nulls(spark, tmp_path):
    export_example(spark, tmp_path, TRADES * 2)
    export_example(spark, tmp_path, missing_as_zero=True)
    csv_rows = read_csv_rows(export.get_export_path(str(tmp_path)))
    assert len(csv_rows) == len(FACTORS_BY_MODE["corrected"])
    assert csv_rows[1] == ["000001", "202002", "0.0", "0.4", "1", "0.0", "0.0"]


def test_csv_is_sorted_and_round_trips_arbitrary_codes_and_infinities(spark, tmp_path):
    # These malformed stock codes are synthetic.
    codes = [
        *(
            "000001",
            " 1",
            "1 ",
            "\t",
            " ",
            "a,b",
            'say "x"',
            '"',
            '""',
            "a\\",
            '\\"',
            "#1",
            "null",
        ),
        *(
            "two\nlines",
            "two\r\nlines",
            "cr\r",
            "附注：１２",
            "\N{ZERO WIDTH NO-BREAK SPACE}1",
        ),
        *("Stkcd", "😀", "x" * 20_000),
    ]
    records = [
        (code, month, float("-inf"), float("inf"), None, 0.1 + 0.2, 1e-300)
        for code in codes
        for month in (202002, 202001)
    ]
    output_dir = str(tmp_path / "an [export]")
    write_factor_csv(spark.createDataFrame(records, FACTOR_SCHEMA), output_dir)
    assert collect_sorted_rows(read_factor_csv(spark, output_dir)) == sorted(records)
    assert [(row[0], int(row[1])) for row in read_csv_rows(output_dir)] == sorted(
        row[:2] for row in records
    )


def test_cli_exports_workbook_directory(spark, tmp_path, capsys):
    for path, content in DELIVERY_FILES.items():
        target = tmp_path / "in" / path.replace("LT_", "DAILY_")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    path_args = ["--workbooks", str(tmp_path / "in"), "--output", str(tmp_path / "out")]
    cli.main(
        ["export", *path_args, "--prefix", "DAILY", "--mode", "as_coded", "--strict"]
    )
    assert len(read_csv_rows(capsys.readouterr().out.strip())) == len(
        FACTORS_BY_MODE["as_coded"]
    )

    (tmp_path / "in" / "DAILY_4.xlsx").write_bytes(
        build_trade_workbook([("1", "soon", 1, 1, 1)])
    )
    with pytest.raises(SystemExit, match="1"):
        cli.main(["export", *path_args, "--prefix", "DAILY", "--strict"])
    assert "DAILY_4.xlsx, sheet row 4: 'soon' is not a date" in capsys.readouterr().err


def test_cli_writes_query_result(spark, tmp_path):
    data_dir = rows.write_data_dir(tmp_path, trade_rows=rows.trade_sheet(TRADES))
    cli.main(
        ["query", "zero_volume_histogram", "--data", data_dir, "--output", data_dir]
    )
    result_df = spark.read.parquet(str(tmp_path / "zero_volume_histogram_result"))
    assert collect_sorted_rows(result_df) == [(0, 9), (1, 2)]
