"""A merge-on-read keyed table for streaming, where upsert cost is proportional to batch size.

Changed rows and tombstones are appended to a changelog and merged with the base table at read time.
They are compacted once they exceed a quarter of the table, so amortized write amplification is
constant. Compaction is idempotent, so a job can be safely interrupted at any point.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from tidepanel.scaling.workspace import pin
from tidepanel.sinks.table import Table

_MAX_PENDING_RATIO = 0.25
_MAX_PENDING_BATCHES = 200
# Retain changelog files for this many batches after compaction so in-flight readers can finish.
_GRACE_BATCHES = 5


class KeyedTable:
    """A table at `path` with unique `keys`. A `partition_by` column must be one of the keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: str | None = None,
    ) -> None:
        self._keys = list(keys)
        self._compacted = Table(
            spark, path, partition_by, sort_by=keys, keep_versions=1
        )
        self._changes = Table(
            spark,
            posixpath.join(path, "changes"),
            sort_by=keys,
            keep_versions=_GRACE_BATCHES,
        )

    def exists(self) -> bool:
        return self._compacted.exists()

    def notes(self) -> dict[str, Any]:
        return self._compacted.notes() | self._changes.notes()

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table with pending changes applied, optionally limited to `partitions`."""
        if not self._changes.notes().get("pending_rows"):
            return self._compacted.read(partitions)
        changes_df = self._changes.read()
        if partitions is not None:
            changes_df = changes_df.filter(
                col(self._compacted.partition_by).isin(*partitions)
            )
        recency_window = Window.partitionBy(*self._keys).orderBy(desc("_batch"))
        ranked_df = changes_df.withColumn("_age", row_number().over(recency_window))
        base_df = self._compacted.read(partitions)
        unchanged_df = base_df.join(changes_df, self._keys, "left_anti")
        upserts_df = ranked_df.filter("_age = 1 AND NOT _deleted").select(
            *base_df.columns
        )
        return upserts_df.unionByName(unchanged_df)

    def upsert(
        self, df: DataFrame, delete: Column | None = None, **metadata: Any
    ) -> None:
        """Upsert the checkpointed `df`, deleting the keys of rows that match `delete`."""
        is_deleted = lit(False) if delete is None else delete
        if not self.exists():
            self._compacted.overwrite(
                df.filter(~is_deleted), table_rows=df.count(), **metadata
            )
            return
        previous_metadata = self.notes()
        pending_rows = previous_metadata.get("pending_rows", 0) + df.count()
        batch_number = previous_metadata.get("pending_batches", 0) + 1
        self._changes.append(
            df.withColumns({"_batch": lit(batch_number), "_deleted": is_deleted}).hint(
                "rebalance"
            ),
            pending_rows=pending_rows,
            pending_batches=batch_number,
            **metadata,
        )
        exceeds_pending_ratio = (
            pending_rows > _MAX_PENDING_RATIO * previous_metadata["table_rows"]
        )
        if exceeds_pending_ratio or batch_number >= _MAX_PENDING_BATCHES:
            self.compact()

    def compact(self) -> None:
        """Merge the changelog into the base table, so a plain `Table` at its path sees all rows."""
        if not self._changes.exists():
            return
        changes_df = self._changes.read()
        if self._compacted.partition_by:
            affected_partitions = self._compacted.partitions_of(changes_df)
            self._compacted.replace(
                pin(self.read(affected_partitions)), affected_partitions
            )
        else:
            self._compacted.overwrite(self.read().hint("rebalance"))
        empty_df = changes_df.limit(0)
        row_count = self._compacted.read().count()
        self._changes.overwrite(
            empty_df, table_rows=row_count, pending_rows=0, pending_batches=0
        )
