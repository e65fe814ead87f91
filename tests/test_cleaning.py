"""Tests for cleaning trade and capital rows. The invalid rows are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import rows
from tests.support.rows import collect_sorted_rows
from tidepanel.columns import MissingColumnsError
from tidepanel.jobs import ingest
from tidepanel.operators import cleaning

DAY = date(2020, 1, 5)
SHEET = [
    ("证券代码", "日期", "元", "股", "元"),
    ("000001", "2020-1-5", "9.5", "12.9", "1.00005"),
    ("没有单位", "没有单位", None, None, None),
    ("000001", "2020-1-5", "9.5", "12.9", "1.00005"),
    (" 000001", "2020-01-05", "--", "-12.9", None),
    ("", "2020-01-05", "1", "1", "1"),
    ("000002", None, "1", "1", "1"),
    ("000003", "2020-02-30", "1", "1", "1"),
]


def test_trades_are_typed_and_zero_filled(spark):
    cleaned_df = cleaning.clean_trades(spark.createDataFrame(rows.trade_sheet(SHEET)))
    assert collect_sorted_rows(
        cleaned_df, "src_row", "stock_id", "trade_date", "price", "volume", "amount"
    ) == [
        (1, "000001", DAY, 9.5, 12, Decimal("1.0001")),
        (3, "000001", DAY, 9.5, 12, Decimal("1.0001")),
        (4, " 000001", DAY, 0.0, -12, 0),
        (5, None, DAY, 1.0, 1, 1),
        (6, "000002", None, 1.0, 1, 1),
    ]
    assert collect_sorted_rows(
        cleaning.filter_identified_trades(cleaned_df), "src_row"
    ) == [(1,), (3,), (4,)]


def test_clean_capital_drops_captions_by_position_and_keeps_invalid_shares_null(spark):
    records = [
        ("000001", "2020-01-05", "1"),
        ("000001", "2020-01-05", "2"),
        ("000001", "2020-01-05", "3.9"),
        ("000001", "2020-01-05", "n/a"),
        ("", "2020-01-05", "5"),
        ("000001", None, "6"),
        ("000001", "soon", "7"),
    ]
    raw_df = spark.createDataFrame(
        rows.table(
            "capital_rows", [(*row, "c.xlsx", i) for i, row in enumerate(records)]
        )
    )
    changes_df = cleaning.clean_capital(raw_df)
    assert collect_sorted_rows(changes_df, "src_row", "yearmon", "shares") == [
        (2, 202001, 3),
        (3, 202001, None),
    ]
    assert collect_sorted_rows(cleaning.rejected_capital(raw_df), "shrchgdt") == [
        ("soon",)
    ]


def test_error_lists_missing_columns(spark):
    raw_df = spark.createDataFrame(rows.trade_sheet(SHEET))
    with pytest.raises(MissingColumnsError, match="prccls, src_row"):
        cleaning.clean_trades(raw_df.drop("prccls", "src_row"))
    with pytest.raises(MissingColumnsError, match="shrchgdt, nshra"):
        cleaning.clean_capital(raw_df)


def test_load_quarantines_invalid_rows_and_strict_failure_preserves_snapshot(
    spark, tmp_path
):
    def read_src_rows(table_name):
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / table_name)), "src_row"
        )

    def load(records, **options):
        ingest.load_trades(
            spark.createDataFrame(rows.trade_sheet(records)), str(tmp_path), **options
        )

    load(SHEET)
    assert read_src_rows(ingest.TRADE_QUARANTINE) == [(7,)]
    with pytest.raises(ingest.InvalidDateError, match="sheet row 3: '2020-02-30'"):
        load(SHEET[-2:], strict=True)
    assert len(read_src_rows(ingest.TRADE_SNAPSHOT)) == 5

    load(SHEET[:2], strict=True)
    assert (
        read_src_rows(ingest.TRADE_SNAPSHOT),
        read_src_rows(ingest.TRADE_QUARANTINE),
    ) == ([(1,)], [])
