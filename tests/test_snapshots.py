"""Test published outputs as a downstream consumer reads them: with plain Spark, from a fixed path."""

import itertools
import json
import shutil

import pyarrow.parquet as pq
import pytest

from tests.support import rows
from tests.support.rows import collect_sorted_rows
from tests.support.stops import stopped_at
from tests.support.workbook import (
    build_capital_workbook,
    build_trade_workbook,
    build_workbook,
)
from tests.support.worked_example import CAPITAL_CHANGES, FACTORS_BY_MODE, TRADES
from tidepanel.plans import catalog
from tidepanel.plans.deliveries import publish_delivery
from tidepanel.sinks.factor_csv import read_factor_csv
from tidepanel.sources.workbooks import TRADE_LAYOUT

OUTPUT_TABLE_BY_QUERY = {
    "clean_trades": "clean_trades",
    "load_trade_workbooks": "clean_trades",
    "liquidity_factors": "factors_csv",
    "liquidity_factors_as_coded": "factors_csv",
    "workbooks_to_factor_csv": "factors_csv",
    "characteristic_table": "characteristics",
}
CSV_SCHEMA = "code string, month int, a double, b double, c long, d double, e double"


def add_user_files(output_dir, *extra_names):
    """Write user files to an output directory and return a callable that checks they are intact."""
    files = [
        output_dir / name
        for name in ("README.txt", "part-list.txt", "run=2 notes.txt", *extra_names)
    ]
    for file in files:
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("keep")
    return lambda: all(file.read_text() == "keep" for file in files)


def read_exported_csv(spark, output_dir):
    return spark.read.csv(f"{output_dir}/factors_csv", CSV_SCHEMA, header=True)


@pytest.mark.parametrize(("query", "name"), OUTPUT_TABLE_BY_QUERY.items())
def test_rerun_overwrites_output(spark, tmp_path, query, name):
    files = {
        "LT.xlsx": build_trade_workbook(TRADES),
        "TRD_Capchg.xlsx": build_capital_workbook(CAPITAL_CHANGES),
    }
    data_dir = rows.write_data_dir(
        tmp_path,
        trade_rows=rows.trade_sheet(TRADES),
        capital_rows=rows.capital_sheet(CAPITAL_CHANGES),
        workbooks=rows.delivery(files),
    )
    first_run_rows = collect_sorted_rows(
        catalog.queries()[query](spark, data_dir, f"{tmp_path}/out")
    )
    rerun_df = catalog.queries()[query](spark, data_dir, f"{tmp_path}/out")
    if name == "factors_csv":
        stored_df = read_exported_csv(spark, tmp_path / "out")
    else:
        stored_df = spark.read.parquet(f"{tmp_path}/out/{name}").select(
            *rerun_df.columns
        )
    assert (
        first_run_rows
        and collect_sorted_rows(stored_df)
        == collect_sorted_rows(rerun_df)
        == first_run_rows
    )


def test_publish_delivery_supports_extra_columns_and_custom_capital_file(
    spark, tmp_path
):
    wide_rows = [
        (*TRADE_LAYOUT.headers, "b", "Shrchgdt", " B"),
        (*TRADES[0], "main", 43832, ""),
    ]
    files = {
        "LT_1.xlsx": build_workbook(wide_rows),
        "LT_2.xlsx": build_trade_workbook(TRADES[1:]),
        "LT_3.xlsx": build_workbook([("备注",)]),
        "New/LT_4.xlsx": build_workbook([("skipped",)]),
        "TRD_Capchg.xlsx": build_capital_workbook([("000003", "2020-04-01", 5)]),
        "checked/counts.xlsx": build_capital_workbook(CAPITAL_CHANGES),
    }
    data_dir = rows.write_data_dir(tmp_path, workbooks=rows.delivery(files))
    output_dir = str(tmp_path)

    snapshot_df = publish_delivery(spark, data_dir, output_dir)
    extra_columns = [" B", "Shrchgdt", "b", "备注"]
    assert collect_sorted_rows(
        snapshot_df, "src_file", "extra_columns", "extra_values"
    ) == [
        ("LT_1.xlsx", extra_columns, ["0", "43832", "main", "0"]),
        *[("LT_2.xlsx", extra_columns, ["0"] * 4)] * (len(TRADES) - 1),
    ]
    assert collect_sorted_rows(
        read_exported_csv(spark, output_dir), "code", "month"
    ) == [("000003", 202004)]
    expected_trades = collect_sorted_rows(
        snapshot_df.drop("extra_columns", "extra_values")
    )

    options = {"capital_file": "checked/counts.xlsx", "extra_columns": False}
    assert (
        collect_sorted_rows(publish_delivery(spark, data_dir, output_dir, **options))
        == expected_trades
    )
    with pytest.raises(FileNotFoundError, match="absent.xlsx"):
        publish_delivery(spark, data_dir, output_dir, capital_file="absent.xlsx")
    assert (
        collect_sorted_rows(read_exported_csv(spark, output_dir))
        == FACTORS_BY_MODE["as_coded"]
    )


def test_republish_recovers_from_interruption_and_preserves_user_files(spark, tmp_path):
    def publish(trades):
        files = {
            "LT.xlsx": build_trade_workbook(trades),
            "TRD_Capchg.xlsx": build_capital_workbook(CAPITAL_CHANGES),
        }
        data_dir = rows.write_data_dir(tmp_path, workbooks=rows.delivery(files))
        return publish_delivery(spark, data_dir, str(tmp_path))

    publish(TRADES[:1])
    user_file_checks = [
        add_user_files(tmp_path / name) for name in ("clean_trades", "factors_csv")
    ]
    assert publish(TRADES[:3]).count() == 3
    with stopped_at(
        "move", lambda folder, name, new_name: new_name == "factors_csv/_SUCCESS"
    ):
        publish(TRADES[:5])
    assert publish(TRADES).count() == len(TRADES)
    assert (
        collect_sorted_rows(read_factor_csv(spark, f"{tmp_path}/factors_csv"))
        == FACTORS_BY_MODE["as_coded"]
    )
    assert all(check() for check in user_file_checks)
