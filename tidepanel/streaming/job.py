"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

import abc
import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidepanel.scaling.workspace import session_setting
from tidepanel.sinks.keyed_table import KeyedTable
from tidepanel.sinks.table import Table

_RETAINED_VERSIONS = 5
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_MAX_SPLIT_BYTES = 16 * 2**20


class StreamJob(abc.ABC):
    """A streaming job that maintains tables under `output`, with `result` as the main table.

    The checkpoint is stored in the same directory, so a job restarted with the same `output`
    resumes where it stopped. Spark may replay the last micro-batch, so `apply` must be idempotent.
    """

    output_mode = "append"
    result: Table | KeyedTable

    def __init__(self, updates: DataFrame, output: str) -> None:
        self.spark = updates.sparkSession
        self._updates = updates
        self._output = output

    @abc.abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every `interval`, or by default process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._updates.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", posixpath.join(self._output, "stream_progress")
            )
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result table.

        The input split size is capped because a backlog arrives as one large micro-batch, whose
        scan tasks sort or hash all the rows they read.
        """
        with session_setting(
            self.spark, _MAX_PARTITION_BYTES_KEY, _get_capped_split_size(self.spark)
        ):
            self.start().awaitTermination()
        return self.result.read()

    def table(
        self, name: str, partition_by: str | None = None, sort_by: Sequence[str] = ()
    ) -> Table:
        """Return an output table for appends."""
        path = posixpath.join(self._output, name)
        return Table(
            self.spark,
            path,
            partition_by,
            sort_by=sort_by,
            keep_versions=_RETAINED_VERSIONS,
        )

    def keyed_table(
        self, name: str, keys: Sequence[str], partition_by: str | None = None
    ) -> KeyedTable:
        """Return an output table for upserts on `keys`."""
        return KeyedTable(
            self.spark, posixpath.join(self._output, name), keys, partition_by
        )


def get_last_batch_id(table: Table) -> int:
    """Return the last batch ID committed by `append_idempotently`, or -1 if there is none."""
    return table.notes().get("batch_id", -1)


def append_idempotently(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless it has already been committed to the table."""
    if get_last_batch_id(table) < batch_id:
        table.append(batch_df, batch_id=batch_id)
        table.merge_small_folders()


def _get_capped_split_size(spark: SparkSession) -> str:
    """Return the session's configured split size, capped at `_MAX_SPLIT_BYTES`."""
    configured_size = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", configured_size.lower()).groups()
    size_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return configured_size if size_bytes <= _MAX_SPLIT_BYTES else str(_MAX_SPLIT_BYTES)
