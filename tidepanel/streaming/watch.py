"""Poll a directory and incrementally ingest new trade workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tidepanel.scaling.tasks import create_local_dataframe
from tidepanel.scaling.workspace import make_scratch_path, pin
from tidepanel.sources import workbooks
from tidepanel.sources.folders import list_folder, with_contents
from tidepanel.streaming.ingest import WorkbookIngest
from tidepanel.streaming.job import append_idempotently, get_last_batch_id


class FolderWatcher:
    """Runs `WorkbookIngest` (exposed as `tables`) on the same listing of `folder` as a batch load.

    Each batch's files are recorded in `claimed_files` before loading, so an interrupted batch is
    replayed with the same files. Readable files are loaded once. Unreadable files, such as partial
    uploads, are retried when they change, and each retry adds another ledger row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output: str,
        prefix: str = workbooks.TRADE_PREFIX,
        files_per_batch: int = 10_000,
    ) -> None:
        self.tables = WorkbookIngest(
            create_local_dataframe(spark, [], "file_path string"), output, prefix
        )
        self._claimed = self.tables.table("claimed_files")
        self._spark = spark
        self._folder = folder
        self._is_wanted = workbooks.is_trade_file("file_path", prefix)
        self._files_per_batch = files_per_batch

    def catch_up(self) -> DataFrame:
        """Ingest all pending files, oldest first, and return the ledger."""
        listing = list_folder(self._spark, self._folder).filter(self._is_wanted)
        ledger = self.tables.result
        while True:
            batch_id = get_last_batch_id(ledger) + 1
            if get_last_batch_id(self._claimed) < batch_id:
                pending_files = self._oldest_unseen(listing)
                if pending_files.isEmpty() and ledger.exists():
                    return ledger.read()
                append_idempotently(
                    self._claimed,
                    pending_files.withColumn("batch_id", lit(batch_id)),
                    batch_id,
                )
            claimed_files = self._claimed.read().filter(col("batch_id") == batch_id)
            self.tables.apply(with_contents(claimed_files, self._folder), batch_id)

    def start(self, interval: str) -> StreamingQuery:
        """Ingest pending files every `interval`, such as '5 minutes', until the query is stopped."""
        rate_stream = self._spark.readStream.format("rate").load()
        return (
            rate_stream.writeStream.option(
                "checkpointLocation", make_scratch_path(self._spark, "watch")
            )
            .foreachBatch(lambda batch_df, batch_id: self.catch_up())
            .trigger(processingTime=interval)
            .start()
        )

    def _oldest_unseen(self, listing: DataFrame) -> DataFrame:
        if self._claimed.exists():
            listing = listing.join(self._claimed.read(), listing.columns, "left_anti")
        if self.tables.result.exists():
            loaded_files = self.tables.result.read().filter("readable")
            listing = listing.join(loaded_files, "file_path", "left_anti")
        return pin(
            listing.orderBy("modified_at", "file_path").limit(self._files_per_batch)
        )
