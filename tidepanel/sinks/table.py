"""A versioned table with atomic in-place updates. For full-refresh outputs, see `snapshot`.

Spark's overwrite mode deletes before it writes, so an interrupted job loses data, and a job cannot
read the table it is overwriting. Here every write goes to a new subfolder and is committed by
adding a small manifest that lists the table's current folders:

    <table>/write=000002-5f1c09ab/yearmon=202401/part-*.parquet
    <table>/_versions/000002.json

`superseded` lists the folders that a retention policy may expire. Concurrent writers are not
supported.
"""

from __future__ import annotations

import json
import math
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidepanel.sinks.layout import repartition_for_write, count_rows_by_partition
from tidepanel.sources.filesystem import Folder, literal_path

_UNPARTITIONED = ""
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}
_SMALL_FOLDER_BYTES = 256 * 2**20
_FOLDERS_PER_MERGE = 16


@dataclass
class _Version:
    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class Table:
    """A Parquet table at `path`, optionally partitioned by a low-cardinality integer column.

    Each write may include `metadata`, such as a stream's last batch, which is committed atomically
    with the data and returned by `notes()`. Partitioned writes count their input first, so
    checkpoint inputs that are expensive to recompute. If each task already holds only a few table
    partitions, pass `arranged=True` to skip both the count and the shuffle.

    Files are sorted by `sort_by`, so filters on those columns can skip most Parquet pages. With
    `keep_versions`, files written by this instance are deleted that many commits after being
    superseded. No other files are ever deleted, including those from earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        *,
        sort_by: Sequence[str] = (),
        keep_versions: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._sort_by = list(sort_by)
        self._keep_versions = keep_versions
        self._folder = Folder(spark, path)
        # The last version that referenced each folder and manifest written by this instance.
        self._last_used: dict[str, int] = {}
        self._folder_bytes: dict[str, int] = {}

    def exists(self) -> bool:
        return self._current().number > 0

    def notes(self) -> dict[str, Any]:
        return self._current().notes

    def partitions(self) -> list[int]:
        return sorted(int(value) for value in self._current().folders)

    def folders(self, partitions: Collection[int] | None = None) -> list[str]:
        """Return the current version's data folders, for external readers."""
        return self._paths(self._existing(), partitions)

    def superseded(self) -> list[str]:
        """Return unreferenced folders left by superseded versions and interrupted writes."""
        version = self._existing()
        pattern = "write=*" if _UNPARTITIONED in version.folders else "write=*/*=*"
        pending_prefix = f"write={version.number + 1:06d}-"
        folders = [
            name
            for name in self._folder.find(pattern)
            if not name.startswith(pending_prefix)
        ]
        paths = {posixpath.join(self.path, name) for name in folders}
        return sorted(paths - set(self._paths(version, None)))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given `partitions`, isolated from later writes."""
        version = self._existing()
        return self._load(version, self._paths(version, partitions))

    def overwrite(
        self, df: DataFrame, *, arranged: bool = False, **metadata: Any
    ) -> None:
        """Overwrite the entire table with `df`."""
        self._publish(df, self._current(), {}, metadata, arranged)

    def append(self, df: DataFrame, **metadata: Any) -> None:
        version = self._current()
        self._publish(df, version, version.folders, metadata)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[int],
        *,
        arranged: bool = False,
        **metadata: Any,
    ) -> None:
        """Overwrite `partitions` with `df`, leaving the files of other partitions untouched."""
        version = self._current()
        retained_folders = {
            key: names
            for key, names in version.folders.items()
            if int(key) not in partitions
        }
        self._publish(df, version, retained_folders, metadata, arranged)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        delete: Column | None = None,
        **metadata: Any,
    ) -> None:
        """Upsert the checkpointed `df` by its unique `keys`, deleting rows that match `delete`.

        Only the partitions present in `df` are rewritten.
        """
        partitions = self.partitions_of(df)
        output_df = df if delete is None else df.filter(~delete)
        if self.exists():
            unchanged_df = self.read(partitions).join(df, list(keys), "left_anti")
            output_df = output_df.unionByName(unchanged_df)
        self.replace(output_df, partitions, **metadata)

    def merge_small_folders(self) -> None:
        """Compact small folders wherever a partition has at least sixteen in the same size tier.

        Calling this after each append keeps the file count and manifest small, with low write
        amplification. Table contents and commit metadata are unchanged.
        """
        version = self._current()
        if folders_to_merge := self._due_for_merging(version):
            df = self._load(
                version,
                [posixpath.join(self.path, name) for name in sorted(folders_to_merge)],
            )
            retained_folders = {
                key: [name for name in names if name not in folders_to_merge]
                for key, names in version.folders.items()
            }
            self._publish(
                df if self.partition_by else df.hint("rebalance"),
                version,
                retained_folders,
                {},
            )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the sorted distinct partition values in `df`."""
        return sorted(
            row[0] for row in df.select(self.partition_by).distinct().collect()
        )

    def _current(self) -> _Version:
        manifests = self._folder.find("_versions/*.json")
        if not manifests:
            return _Version()
        latest_manifest = max(manifests, key=lambda name: (len(name), name))
        return _Version(**json.loads(self._folder.read_text(latest_manifest)))

    def _existing(self) -> _Version:
        version = self._current()
        if version.number == 0:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return version

    def _paths(
        self, version: _Version, partitions: Collection[int] | None
    ) -> list[str]:
        return [
            posixpath.join(self.path, name)
            for key, names in sorted(version.folders.items())
            if partitions is None or int(key) in partitions
            for name in names
        ]

    def _load(self, version: _Version, paths: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        reader = (
            self.spark.read.format("parquet")
            .schema(schema)
            .option("basePath", self.path)
        )
        return reader.load(list(map(literal_path, paths))).select(*schema.names)

    def _due_for_merging(self, version: _Version) -> set[str]:
        folder_to_partition = {
            name: key
            for key, names in version.folders.items()
            if len(names) >= _FOLDERS_PER_MERGE
            for name in names
        }
        self._folder_bytes = {
            name: self._folder_bytes.get(name) or self._folder.size(name)
            for name in folder_to_partition
        }
        size_tiers = defaultdict(list)
        for name, size in self._folder_bytes.items():
            if size < _SMALL_FOLDER_BYTES:
                size_tiers[
                    folder_to_partition[name],
                    int(math.log(size + 1, _FOLDERS_PER_MERGE)),
                ].append(name)
        return set().union(
            *(
                names
                for names in size_tiers.values()
                if len(names) >= _FOLDERS_PER_MERGE
            )
        )

    def _publish(
        self,
        df: DataFrame,
        previous: _Version,
        retained_folders: dict[str, list[str]],
        metadata: dict[str, Any],
        arranged: bool = False,
    ) -> None:
        version_number = previous.number + 1
        folders = dict(retained_folders)
        new_folders = self._write(
            df, f"write={version_number:06d}-{uuid.uuid4().hex[:8]}", arranged
        )
        for key, name in new_folders.items():
            folders[key] = [*folders.get(key, []), name]
        version = _Version(
            version_number,
            df.schema.jsonValue(),
            folders,
            {**previous.notes, **metadata},
        )
        manifest_path = f"_versions/{version_number:06d}.json"
        self._folder.add_text(manifest_path, json.dumps(asdict(version)))
        if self._keep_versions is not None:
            self._expire(
                version,
                [
                    manifest_path,
                    *new_folders.values(),
                    *_get_write_folders(new_folders.values()),
                ],
            )

    def _expire(self, version: _Version, new_paths: Sequence[str]) -> None:
        live_folders = {name for names in version.folders.values() for name in names}
        owned_live_folders = (
            live_folders | _get_write_folders(live_folders)
        ) & self._last_used.keys()
        self._last_used |= dict.fromkeys(
            [*owned_live_folders, *new_paths], version.number
        )
        for name, last_used_version in sorted(self._last_used.items(), reverse=True):
            if last_used_version < version.number - self._keep_versions:
                self._folder.remove(name)
                del self._last_used[name]

    def _write(self, df: DataFrame, name: str, arranged: bool) -> dict[str, str]:
        """Write `df` to the new subfolder `name` and return a partition-to-folder mapping."""
        partition_cols = [self.partition_by] if self.partition_by else []
        if partition_cols and not arranged:
            row_counts = count_rows_by_partition(df, self.partition_by)
            if not row_counts:
                return {}
            df = repartition_for_write(df, self.partition_by, row_counts)
        writer = df.write
        if self._sort_by:
            sorted_df = df.sortWithinPartitions(*partition_cols, *self._sort_by)
            writer = sorted_df.write.options(**_SMALL_PAGE_OPTIONS)
        writer.partitionBy(partition_cols).parquet(posixpath.join(self.path, name))
        if not partition_cols:
            return {_UNPARTITIONED: name}
        folders = self._folder.find(f"{name}/{self.partition_by}=*")
        return {folder.rpartition("=")[2]: folder for folder in folders}


def _get_write_folders(folders: Iterable[str]) -> set[str]:
    """Return the top-level `write=...` folders that contain the given partition folders."""
    return {name.partition("/")[0] for name in folders}
