"""Helpers for measuring scans, shuffles and memory usage from Spark stage metrics."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

from tests.support import rows


class StageMetrics(NamedTuple):
    tasks: int
    rows_scanned: int
    rows_fetched: int
    rows_shuffled: int
    bytes_shuffled: int
    memory: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        # In a long-running session, Spark immediately evicts skipped stages from the status store.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id) is None:
            continue
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        stages.append(
            StageMetrics(
                stage.numTasks(),
                stage.inputRecords(),
                stage.shuffleReadRecords(),
                stage.shuffleWriteRecords(),
                stage.shuffleWriteBytes(),
                stage.peakExecutionMemory(),
            )
        )


@contextmanager
def partitions_of(spark: SparkSession, size: int) -> Iterator[None]:
    spark.conf.set("spark.tidepanel.rowsPerPartition", str(size))
    try:
        yield
    finally:
        spark.conf.unset("spark.tidepanel.rowsPerPartition")


def write_daily_market(folder: Path, stocks: int, days: int) -> str:
    """Write a synthetic dataset with one trade per stock per day and one dividend per stock."""
    start_date = date(2020, 1, 1)
    codes = [f"{stock:06d}" for stock in range(stocks)]
    trades = [
        (
            code,
            start_date + timedelta(day),
            10 + day * (int(code) + 1) % 7,
            100 + day,
            1000 + day,
        )
        for code in codes
        for day in range(days)
    ]
    codes_with_ids = list(enumerate(codes))
    ex_date = start_date + timedelta(9)
    return rows.write_data_dir(
        folder,
        trade_rows=rows.trade_sheet(trades),
        capital_rows=rows.capital_sheet([(code, start_date, 5000) for code in codes]),
        corporate_actions=rows.table(
            "corporate_actions", [(*key, ex_date, 0.5) for key in codes_with_ids]
        ),
        listings=rows.table("listings", [(*key, start_date) for key in codes_with_ids]),
    )
