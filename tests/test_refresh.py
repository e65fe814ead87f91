import pytest

from tests.support import rows
from tests.support.compare import assert_same_rows
from tests.support.rows import collect_sorted_rows
from tests.support.stops import stopped_before_publishing
from tests.support.workbook import build_capital_workbook, build_trade_workbook
from tests.support.worked_example import CAPITAL_CHANGES, FACTORS_BY_MODE, TRADES
from tidepanel import cli
from tidepanel.columns import STOCK_DAY_KEYS
from tidepanel.jobs import export, ingest
from tidepanel.jobs.refresh import FactorStore, TradeStore
from tidepanel.operators.cleaning import filter_identified_trades
from tidepanel.operators.revisions import merge_changes
from tidepanel.plans import deliveries, loading
from tidepanel.plans.inputs import MarketData

STORED_TRADES = [
    ("1", "2020-01-02", 1, 10, 1),
    ("1", "2020-02-03", 1, 20, 1),
    ("1", "2020-02-03", 1, 21, 1),
    ("1", "2020-02-04", 1, 30, 1),
    ("1", "2020-02-04", 1, 30, 1),
]
INCOMING_TRADES = [
    ("1", "2020-2-3", 1, 40, 1),
    ("1", "2020-2-3", 1, 40, 1),
    ("1 ", "2020-02-04", 1, 50, 1),
    ("1", "2020-03-02", 1, 60, 1),
]
EXPECTED_MERGED = [
    *((10, "kept"), (30, "kept"), (30, "kept")),
    *((40, "replacement"), (40, "replacement"), (50, "new"), (60, "new")),
]


@pytest.fixture
def trade_store(spark, tmp_path):
    store = TradeStore(spark, str(tmp_path))
    store.initialise(rows.trades(spark, STORED_TRADES))
    return store


def test_merge_replaces_whole_stock_days_and_is_idempotent(spark, trade_store):
    january_folders = trade_store.table.folders([202001])
    incoming_df = rows.trades(spark, INCOMING_TRADES)
    with stopped_before_publishing("trades"):
        trade_store.merge(incoming_df)
    assert trade_store.table.read().count() == len(STORED_TRADES)

    assert (
        collect_sorted_rows(trade_store.merge(incoming_df), "volume", "origin")
        == EXPECTED_MERGED
    )
    assert collect_sorted_rows(trade_store.merge(incoming_df), "volume") == [
        row[:1] for row in EXPECTED_MERGED
    ]
    unchanged_df = trade_store.merge(rows.trades(spark, []))
    assert collect_sorted_rows(unchanged_df, "volume", "origin") == [
        (volume, "kept") for volume, _ in EXPECTED_MERGED
    ]
    assert trade_store.table.folders([202001]) == january_folders


def test_merge_handles_skewed_stock_day(spark, trade_store, tiny_tasks):
    merged_df = trade_store.merge(
        rows.trades(spark, INCOMING_TRADES + INCOMING_TRADES[:1] * 50)
    )
    assert collect_sorted_rows(merged_df, "volume", "origin") == sorted(
        EXPECTED_MERGED + [(40, "replacement")] * 50
    )


def test_refresh_inserts_updates_and_deletes_only_in_affected_partitions(
    spark, tmp_path
):
    archive_df = rows.trades(spark, TRADES)
    old_changes_df = rows.changes(spark, CAPITAL_CHANGES, "z.xlsx")
    store = FactorStore(spark, str(tmp_path))
    store.initialise(archive_df, old_changes_df)
    q1_folders = store.factors.folders([202001, 202002, 202003])

    restated_trades = [
        ("000003", "2020-04-01", 0, 10, 20),
        ("000001", "2020-07-01", 1, 5, 5),
    ]
    changes_df = merge_changes(
        old_changes_df, rows.changes(spark, [("000001", "2020-04-20", 8000)])
    )
    with stopped_before_publishing("factors"):
        store.refresh(archive_df, rows.trades(spark, restated_trades), changes_df)
    report_df = store.refresh(
        archive_df, rows.trades(spark, restated_trades), changes_df
    )

    assert collect_sorted_rows(
        report_df.filter("status != 'same'"), "stock_id", "yearmon", "status", "turn"
    ) == [
        ("000001", 202004, "revised", 1000 / 8000),
        ("000001", 202005, "revised", 1100 / 8000),
        ("000001", 202006, "revised", 1600 / 8000),
        ("000001", 202007, "added", 1200 / 8000),
        ("000003", 202006, "removed", None),
    ]
    recomputed_df = export.factors(
        rows.trades(spark, TRADES[:-1] + restated_trades), changes_df
    )
    assert collect_sorted_rows(store.factors.read()) == collect_sorted_rows(
        recomputed_df
    )
    assert store.factors.folders([202001, 202002, 202003]) == q1_folders

    folders_before_rerun = store.factors.folders()
    rerun_df = store.refresh(
        archive_df, rows.trades(spark, restated_trades), changes_df
    )
    assert (
        rerun_df.filter("status != 'same'").isEmpty()
        and store.factors.folders() == folders_before_rerun
    )


def test_incremental_deliveries_match_worked_example(spark, tmp_path, capsys):
    def receive_delivery(number, trades, changes):
        folder = tmp_path / f"delivery {number}"
        folder.mkdir()
        (folder / "LT_1.xlsx").write_bytes(build_trade_workbook(trades))
        (folder / "TRD_Capchg.xlsx").write_bytes(build_capital_workbook(changes))
        options = ["--workbooks", str(folder), "--output", str(tmp_path / "store")]
        cli.main(["receive", "--number", str(number), *options])
        return capsys.readouterr().out.split()[::2]

    wrong_trade = ("000001", "2020-03-03", 1, 1, 1)
    wrong_change = ("000001", "2020-04-20", 1)
    assert receive_delivery(
        9, [*TRADES[:5], wrong_trade], [CAPITAL_CHANGES[0], wrong_change]
    ) == ["added"]
    assert receive_delivery(10, TRADES[5:], CAPITAL_CHANGES[1:]) == [
        "added",
        "revised",
        "same",
    ]
    with pytest.raises(SystemExit):
        receive_delivery(8, [wrong_trade], [])
    stored_df = FactorStore(spark, str(tmp_path / "store")).factors.read()
    assert collect_sorted_rows(stored_df) == FACTORS_BY_MODE["corrected"]


def test_sample_delivery_matches_full_recomputation(spark, sample_dir, tmp_path):
    data = MarketData(spark, sample_dir)
    incoming_df = filter_identified_trades(
        loading.load_trade_workbooks(spark, sample_dir)
    )
    expected_df = data.trades.join(
        incoming_df, STOCK_DAY_KEYS, "left_anti"
    ).unionByName(incoming_df)
    merged_df = deliveries.merge_trade_delivery(spark, sample_dir)
    assert_same_rows(merged_df.drop("origin"), expected_df)

    new_changes_df = ingest.load_capital_workbooks(
        data.table("workbooks"), str(tmp_path)
    )
    refreshed_df = deliveries.refresh_factors_after_delivery(spark, sample_dir)
    assert_same_rows(
        refreshed_df.filter("status != 'removed'").drop("status"),
        export.factors(merged_df, merge_changes(data.changes, new_changes_df)),
    )
