"""Test that micro-batch cost scales with batch size rather than table size."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, struct, udf

from tests.support import rows
from tests.support.rows import collect_sorted_rows
from tests.support.stops import stopped_at
from tidepanel.scaling.workspace import pin
from tidepanel.sinks.keyed_table import KeyedTable
from tidepanel.sinks.table import Table
from tidepanel.streaming.ingest import TradeDeduplicator
from tidepanel.streaming.job import append_idempotently
from tidepanel.streaming.monthly import LiquidityFactors

KEYS = ["key", "month"]


def make_range_df(spark, ids, value):
    columns = ["id DIV 10 AS key", "int(id % 10) AS month", f"bigint({value}) AS value"]
    return spark.range(ids.start, ids.stop, ids.step, 1).selectExpr(*columns)


def count_rows_by_file(table_dir):
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(table_dir).rglob("*.parquet")
    }


def test_late_upserts_have_bounded_write_amplification(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEYS, "month")
    written_files = {}
    table.upsert(make_range_df(spark, range(20_000), 0))
    initial_files, expected_by_id = count_rows_by_file(tmp_path), dict.fromkeys(
        range(20_000), 0
    )
    for batch_id in range(1, 21):
        ids = range(batch_id % 3, 20_100, 401)
        table.upsert(
            make_range_df(spark, ids, batch_id), delete=col("key") % 7 == batch_id % 7
        )
        expected_by_id |= {
            n: None if n // 10 % 7 == batch_id % 7 else batch_id for n in ids
        }
        written_files |= count_rows_by_file(tmp_path)

    assert initial_files.items() <= written_files.items()
    assert sum(written_files.values()) <= 20_000 + 20 * len(ids) + 20
    expected_rows = [
        (*divmod(n, 10), value)
        for n, value in expected_by_id.items()
        if value is not None
    ]
    assert collect_sorted_rows(table.read()) == sorted(expected_rows)
    assert collect_sorted_rows(table.read([3])) == sorted(
        row for row in expected_rows if row[1] == 3
    )


@pytest.mark.parametrize("partition_by", ["month", None])
def test_compaction_deletes_only_files_from_current_run(spark, tmp_path, partition_by):
    KeyedTable(spark, str(tmp_path), KEYS, partition_by).upsert(
        make_range_df(spark, range(100), 0)
    )
    previous_run_files = count_rows_by_file(tmp_path)
    table = KeyedTable(spark, str(tmp_path), KEYS, partition_by)
    for batch_id in range(1, 9):
        table.upsert(make_range_df(spark, range(50), batch_id), batch=batch_id)
    retained_files = count_rows_by_file(tmp_path)
    assert previous_run_files.items() <= retained_files.items()
    assert sum(retained_files.values()) <= 100 + 2 * 100 + 3 * 50
    assert len(list(tmp_path.rglob("*.json"))) <= 10

    with stopped_at("add_text", lambda folder, name, text: '"pending_rows": 0' in text):
        table.upsert(
            make_range_df(spark, range(50), 9), delete=col("key") == 0, batch=9
        )
    reopened_table = KeyedTable(spark, str(tmp_path), KEYS, partition_by)
    expected_rows = [(*divmod(n, 10), 9 if n < 50 else 0) for n in range(10, 100)]
    assert (
        collect_sorted_rows(reopened_table.read()),
        reopened_table.notes()["batch"],
    ) == (expected_rows, 9)
    reopened_table.compact()
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == expected_rows


@pytest.mark.parametrize("partition_by", ["month", None])
def test_small_appends_are_compacted_without_rewriting_initial_load(
    spark, tmp_path, partition_by
):
    table = Table(spark, str(tmp_path), partition_by, keep_versions=1)
    append_idempotently(
        table, make_range_df(spark, range(0, 200_000, 5), "xxhash64(id)"), 0
    )
    initial_files = count_rows_by_file(tmp_path)
    initial_folders = table.folders()

    def append_batch(batch_id):
        append_idempotently(
            table, make_range_df(spark, range(0, 20, 10), batch_id), batch_id
        )

    for batch_id in range(1, 16):
        append_batch(batch_id)
    with stopped_at(
        "add_text", lambda folder, name, text: table.notes()["batch_id"] == 16
    ):
        append_batch(16)
    for batch_id in range(16, 20):
        append_batch(batch_id)

    assert initial_files.items() <= count_rows_by_file(tmp_path).items()
    assert len(table.folders()) == len(initial_folders) + 3
    assert len(table.superseded()) == 1
    appended_rows = [(key, 0, batch_id) for key in (0, 1) for batch_id in range(1, 20)]
    assert (
        collect_sorted_rows(table.read().filter("value BETWEEN 1 AND 19"))
        == appended_rows
    )
    assert table.read().count() == 40_000 + len(appended_rows)


@pytest.mark.parametrize(
    ("kind", "pushed"),
    [(TradeDeduplicator, "trade_date"), (LiquidityFactors, "stock_id")],
)
def test_late_batch_pushes_down_filters_and_reads_few_rows(
    spark, tmp_path, capsys, kind, pushed
):
    def apply_batch(batch_id, trades):
        sheets = [
            rows.trade_sheet(trades),
            *[rows.capital_sheet([])] * (kind is LiquidityFactors),
        ]
        job = kind(*map(spark.createDataFrame, sheets), str(tmp_path))
        job.apply(job._updates, batch_id)

    days = [f"2020-{month}-{day}" for month in range(1, 7) for day in (1, 2, 3)]
    apply_batch(
        0,
        [
            (stock, day, 1, stock, i)
            for stock in range(300)
            for i, day in enumerate(days)
        ],
    )
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Table.read
    count_row_udf = udf(lambda value: rows_read.add(1) is None, "boolean")

    def read_and_count(table, partitions=None):
        return original_read(table, partitions).filter(count_row_udf(struct("*")))

    def explain_and_pin(df):
        df.explain("formatted")
        return pin(df)

    with mock.patch.object(Table, "read", read_and_count):
        with mock.patch(f"{kind.__module__}.pin", explain_and_pin):
            apply_batch(1, [(7, day, 2, 5, 10) for day in days[::3]])
    assert 0 < rows_read.value < 100
    pushed_filters = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert pushed_filters and all(f"({pushed}," in line for line in pushed_filters)
