"""Read a directory of workbooks into a DataFrame of `file_path`, `modified_at` and `file_bytes`.

Spark's file index holds every path on the driver, and skips empty files and directories that
start with `_` or `.`. The executors therefore list and read the files directly through PyArrow's
file systems: a shared mount, HDFS, S3, Google Cloud Storage or Azure.
"""

from __future__ import annotations

import math
import re
from collections import deque
from typing import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from tidepanel.functions.stats import zero_if_null
from tidepanel.scaling.limits import get_shuffle_partitions
from tidepanel.scaling.tasks import pickle_by_value, create_local_dataframe
from tidepanel.scaling.workspace import pin
from tidepanel.sources.filesystem import Folder
from tidepanel.sources.workbooks import EXTENSION

# A null `size_bytes` marks a directory that has not been listed yet.
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)
_BYTES_PER_TASK = 32 * 2**20


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the workbooks under `folder`, with paths relative to it."""
    return with_contents(list_folder(spark, folder), folder)


def list_folder(
    spark: SparkSession, folder: str, folders_per_task: int = 256
) -> DataFrame:
    """Recursively list workbooks, materializing their `file_path`, `modified_at` and `size_bytes`.

    Each directory is listed once. A task also lists up to `folders_per_task` of the subdirectories
    it discovers, and returns the rest to be repartitioned for the next pass.
    """
    uri = _resolve_uri(spark, folder)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open_filesystem(uri)
        pending_dirs = deque(
            path for batch in batches for path in batch["file_path"].to_pylist()
        )
        for _ in range(len(pending_dirs) + folders_per_task):
            if not pending_dirs:
                return
            files = []
            for entry in fs.get_file_info(FileSelector(root + pending_dirs.popleft())):
                path = entry.path.removeprefix(root)
                if entry.type == FileType.Directory:
                    pending_dirs.append(path)
                elif entry.is_file and path.endswith(EXTENSION):
                    files.append(
                        dict(
                            zip(_LISTING_SCHEMA.names, (path, entry.mtime, entry.size))
                        )
                    )
            yield pa.RecordBatch.from_pylist(files, _LISTING_SCHEMA)
        yield pa.RecordBatch.from_pylist(
            [{"file_path": path} for path in pending_dirs], _LISTING_SCHEMA
        )

    def list_recursively(dirs: DataFrame) -> DataFrame:
        entries = pin(
            dirs.mapInArrow(
                pickle_by_value(list_partition), from_arrow_schema(_LISTING_SCHEMA)
            )
        )
        files = entries.where("size_bytes IS NOT NULL")
        subdirs = entries.where("size_bytes IS NULL")
        if subdirs.isEmpty():
            return files
        return files.union(
            list_recursively(
                subdirs.repartition(get_shuffle_partitions(spark), "file_path")
            )
        )

    return list_recursively(create_local_dataframe(spark, [("",)], "file_path string"))


def with_contents(listing: DataFrame, folder: str) -> DataFrame:
    """Load `file_bytes` for a `list_folder` result. Files deleted since listing are read as empty.

    Reads are lazy: only files that pass downstream path filters are opened.
    """
    uri = _resolve_uri(listing.sparkSession, folder)

    def read_file_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, root = _open_filesystem(uri)
        for path in (path for batch in batches for path in batch.to_pylist()):
            try:
                with fs.open_input_file(root + path) as file:
                    yield pa.array([file.read()], pa.binary())
            except FileNotFoundError:
                yield pa.array([b""], pa.binary())

    (total_bytes,) = listing.agg(zero_if_null(F.sum("size_bytes"))).first()
    repartitioned = pin(
        listing.repartition(
            max(1, math.ceil(total_bytes / _BYTES_PER_TASK)), "file_path"
        )
    )
    file_bytes = arrow_udf(pickle_by_value(read_file_bytes), "binary")("file_path")
    return repartitioned.select(
        "file_path", "modified_at", file_bytes.alias("file_bytes")
    )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    root = Folder(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"There is no folder {folder}")
    return re.sub(r"^s3[an]:", "s3:", root.resolved_uri())


def _open_filesystem(uri: str) -> tuple[FileSystem, str]:
    fs, root = FileSystem.from_uri(uri)
    return fs, root.rstrip("/") + "/"
