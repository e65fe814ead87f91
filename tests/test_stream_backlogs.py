"""Test that a streaming backlog is split into small tasks, even when few cores are available."""

import pyarrow.parquet as pq
import pytest

from tests.support import rows
from tests.support.tasks import stages_run
from tidepanel.plans import catalog
from tidepanel.scaling.workspace import pin, session_setting
from tidepanel.streaming.ingest import TradeDeduplicator

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
STREAMING_QUERIES = [
    "stream_liquidity_factors",
    "stream_distinct_trades",
]


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_backlog_scan_is_split_into_small_tasks(spark, tmp_path, name):
    trades_dir = tmp_path / "trade_rows.parquet"
    original_max_bytes = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    trades_dir.mkdir()
    for stock in range(40):
        trades = [(stock, f"2020-01-{day}", 5, day, 5 * day) for day in range(1, 11)]
        pq.write_table(
            rows.trade_sheet(trades, f"LT_{stock}.xlsx"),
            trades_dir / f"{stock}.parquet",
        )
    pq.write_table(rows.capital_sheet([]), tmp_path / "capital_rows.parquet")
    # Make Spark treat each tiny file as 4 MB when planning input partitions.
    open_cost_override = session_setting(spark, "spark.sql.files.openCostInBytes", "4m")
    with open_cost_override, stages_run(spark) as stages:
        result_df = catalog.queries()[name](spark, str(tmp_path))
    assert next(stage for stage in stages if stage.rows_scanned >= 400).tasks >= 10
    assert result_df.select("stock_id").distinct().count() == 40
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_max_bytes


def test_deduplication_preserves_input_parallelism(spark, tmp_path):
    sheet = rows.trade_sheet(
        [(stock % 50, "2020-01-02", 5, 1, 5) for stock in range(100)]
    )
    job = TradeDeduplicator(spark.createDataFrame(sheet), str(tmp_path))
    batch_df = pin(job._updates.repartition(11))
    coalescing_disabled = session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    with coalescing_disabled, stages_run(spark) as stages:
        job.apply(batch_df, 0)
    assert next(stage for stage in stages if stage.rows_fetched).tasks == 11
    assert job.result.read().count() == 50
