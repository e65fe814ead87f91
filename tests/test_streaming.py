"""Test streaming correctness with incremental, out-of-order input and mid-run interruptions."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import rows
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.rows import collect_sorted_rows
from tests.support.stops import stopped_before_publishing
from tests.support.workbook import build_trade_workbook
from tidepanel import cli
from tidepanel.jobs import ingest
from tidepanel.plans import loading, streams
from tidepanel.sinks.table import Table
from tidepanel.sources.folders import list_folder, read_folder
from tidepanel.streaming.watch import FolderWatcher


class IncrementalSource:
    """A source directory that simulates incremental input by appending Parquet files to its tables."""

    def __init__(self, folder: Path) -> None:
        self.path = str(folder / "data")
        self.output = str(folder / "output")
        self._files = 0

    def add(self, **tables) -> None:
        for name, table in tables.items():
            self._files += 1
            folder = Path(self.path, f"{name}.parquet")
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(table, folder / f"part-{self._files}.parquet")


@pytest.fixture
def arrivals(tmp_path):
    return IncrementalSource(tmp_path)


def split_into_thirds(table):
    chunk_size = len(table) // 3 + 1
    return [
        table.slice(start, chunk_size) for start in range(0, 3 * chunk_size, chunk_size)
    ]


@pytest.mark.parametrize(
    ("name", "result_table"),
    [
        ("stream_monthly_trade_stats", "monthly_stats"),
        ("stream_liquidity_factors", "factors"),
        ("stream_distinct_trades", "distinct_trades"),
        ("stream_latest_market_value", "market_values"),
    ],
)
def test_stream_handles_out_of_order_batches_and_restarts(
    spark, awkward_dir, arrivals, name, result_table
):
    trade_batches = split_into_thirds(
        pq.read_table(f"{awkward_dir}/trade_rows.parquet")
    )
    capital_batches = split_into_thirds(
        pq.read_table(f"{awkward_dir}/capital_rows.parquet")
    )

    def run_stream():
        return getattr(streams, name)(spark, arrivals.path, arrivals.output)

    arrivals.add(trade_rows=trade_batches[2], capital_rows=capital_batches[1])
    run_stream()
    arrivals.add(trade_rows=trade_batches[1], capital_rows=capital_batches[2])
    with stopped_before_publishing(result_table):
        run_stream()
    arrivals.add(trade_rows=trade_batches[0], capital_rows=capital_batches[0])
    assert_same_rows(run_stream(), run_duckdb_query(name, awkward_dir))


def test_late_data_updates_inserts_and_deletes_factor_rows(spark, arrivals):
    def compute_turnover():
        factors_df = streams.stream_liquidity_factors(
            spark, arrivals.path, arrivals.output
        )
        return collect_sorted_rows(factors_df, "stock_id", "yearmon", "turn")

    initial_trades = [("1", "2020-01-02", 0, 50, 1), ("2", "2020-01-02", 0, 20, 1)]
    share_counts = [("1", "2020-02-01", 100), ("2", "2020-02-01", 100)]
    arrivals.add(
        trade_rows=rows.trade_sheet(initial_trades),
        capital_rows=rows.capital_sheet(share_counts, "a"),
    )
    assert compute_turnover() == [("1", 202002, 0.5), ("2", 202002, 0.2)]

    arrivals.add(capital_rows=rows.capital_sheet([("2", "2020-02-01", 0)], "b"))
    assert compute_turnover() == [("1", 202002, 0.5)]

    arrivals.add(
        trade_rows=rows.trade_sheet([("3", "2020-03-02", 1, 1, 1)], "LT_2.xlsx")
    )
    with stopped_before_publishing("factors"):
        compute_turnover()
    assert compute_turnover() == [("1", 202002, 0.5), ("1", 202003, 0.5)]

    for file_number, day in enumerate(["2021-01-04", "2021-02-01"], 3):
        arrivals.add(
            trade_rows=rows.trade_sheet(
                [("1", day, 0, 70, 1)], f"LT_{file_number}.xlsx"
            )
        )
        latest_row = [row for row in compute_turnover() if row[0] == "1"][-1]
    assert latest_row == ("1", 202102, 0.7)


def test_late_arriving_older_record_does_not_overwrite_latest(spark, arrivals):
    def process_batch(**tables):
        arrivals.add(**tables)
        market_values_df = streams.stream_latest_market_value(
            spark, arrivals.path, arrivals.output
        )
        return collect_sorted_rows(
            market_values_df, "stock_id", "price", "shares", "market_value"
        )

    def make_trade(day, price):
        return rows.trade_sheet([("1", day, price, 1, 1)], f"LT_{price}.xlsx")

    def make_change(day, shares):
        return rows.capital_sheet([("1", day, shares)], f"{shares}.xlsx")

    initial_rows = process_batch(
        trade_rows=make_trade("2020-03-02", 5),
        capital_rows=make_change("2020-03-01", 100),
    )
    assert initial_rows == [("1", 5.0, 100, 500.0)]
    assert process_batch(trade_rows=make_trade("2020-03-02", 4)) == initial_rows
    assert process_batch(capital_rows=make_change("2020-02-01", 200)) == initial_rows
    assert process_batch(capital_rows=make_change("2020-04-01", -1)) == [
        ("1", 5.0, -1, None)
    ]


def test_workbooks_are_ingested_exactly_once_across_restart(
    spark, sample_dir, arrivals
):
    def run_stream():
        return streams.stream_workbook_ingest(spark, arrivals.path, arrivals.output)

    batches = split_into_thirds(pq.read_table(f"{sample_dir}/workbooks.parquet"))
    arrivals.add(workbooks=batches[2])
    run_stream()
    arrivals.add(workbooks=batches[0])
    with stopped_before_publishing("ledger"):
        run_stream()
    arrivals.add(workbooks=batches[1])
    ledger = run_stream().collect()

    expected_trades = loading.load_trade_workbooks(spark, sample_dir).toArrow()
    assert_same_rows(Table(spark, f"{arrivals.output}/trades").read(), expected_trades)
    report_df = loading.validate_workbooks(spark, sample_dir).filter("kind = 'trades'")
    expected_statuses = sorted(
        (row.file_path, row.status != "unreadable") for row in report_df.collect()
    )
    assert sorted(row[:2] for row in ledger) == expected_statuses
    for row in ledger:
        file_trades = expected_trades.filter(
            pc.field("src_file") == row.file_path
        ).to_pydict()
        dates = [day for day in file_trades["trade_date"] if day]
        totals = (
            len(file_trades["volume"]),
            sum(file_trades["volume"]),
            sum(file_trades["amount"]),
        )
        assert row[2:] == (*totals, min(dates, default=None), max(dates, default=None))


def test_cli_watch_ingests_new_files(spark, tmp_path):
    inbox = tmp_path / "in box" / "2020"
    inbox.mkdir(parents=True)
    content = build_trade_workbook(
        [("1", "2020-01-02", 1, 7, 7), ("1", "soon", 1, 1, 1)]
    )
    for file_name in ("LT_1.xlsx", "LT_2.xlsx"):
        (inbox / file_name).write_bytes(content)
        cli.main(
            [
                "watch",
                "--workbooks",
                str(inbox.parent),
                "--output",
                str(tmp_path / "out"),
            ]
        )
    for table_name in ("trades", "quarantined_trades"):
        stored_df = Table(spark, str(tmp_path / "out" / table_name)).read()
        assert collect_sorted_rows(stored_df, "src_file") == [
            ("2020/LT_1.xlsx",),
            ("2020/LT_2.xlsx",),
        ]


def write_inbox(folder, files):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def test_watcher_and_batch_load_discover_same_files(spark, tmp_path):
    content = build_trade_workbook([("1", "2020-01-02", 1, 7, 7)])
    paths = [
        "LT.xlsx",
        "_held/LT 50%.xlsx",
        ".old/a/b/c/LT[1].xlsx",
        "旧+新/LT.xlsx",
        "New/LT.xlsx",
    ]
    inbox = write_inbox(
        tmp_path / "收件 箱+%", dict.fromkeys(paths, content) | {"LT_0.xlsx": b""}
    )
    listing = collect_sorted_rows(list_folder(spark, inbox))
    assert [path for path, *_ in listing] == sorted([*paths, "LT_0.xlsx"])
    assert collect_sorted_rows(list_folder(spark, inbox, folders_per_task=1)) == listing

    loaded_df = ingest.load_trade_workbooks(
        read_folder(spark, inbox), f"{tmp_path}/batch"
    )
    report_df = spark.read.parquet(f"{tmp_path}/batch/{ingest.WORKBOOK_REPORT}")
    watcher = FolderWatcher(spark, inbox, f"{tmp_path}/watch", files_per_batch=3)
    assert collect_sorted_rows(
        watcher.catch_up(), "file_path", "readable"
    ) == collect_sorted_rows(
        report_df.selectExpr("file_path", "status != 'unreadable' AS readable")
    )
    assert (
        collect_sorted_rows(watcher.tables.trades.read())
        == collect_sorted_rows(loaded_df)
        and loaded_df.count() == 4
    )


def test_watcher_replays_interrupted_batch_and_retries_partial_upload(spark, tmp_path):
    content = build_trade_workbook([("1", "2020-01-02", 1, 7, 7)])
    inbox = write_inbox(
        tmp_path / "in", {"LT_1.xlsx": content, "LT_2.xlsx": content[:99]}
    )
    with stopped_before_publishing("ledger"):
        FolderWatcher(spark, inbox, str(tmp_path)).catch_up()
    write_inbox(tmp_path / "in", {"LT_0.xlsx": content})
    watcher = FolderWatcher(spark, inbox, str(tmp_path))
    assert watcher.catch_up().count() == watcher.catch_up().count() == 3

    write_inbox(tmp_path / "in", {"LT_1.xlsx": content * 2, "LT_2.xlsx": content})
    query = watcher.start("1 second")
    while query.isActive and not query.lastProgress:
        query.awaitTermination(1)
    query.stop()
    assert collect_sorted_rows(watcher.tables.trades.read(), "src_file") == [
        (f"LT_{n}.xlsx",) for n in range(3)
    ]
