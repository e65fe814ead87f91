"""Split valid and rejected rows in a single write, so the source is scanned only once."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, from_json, to_json
from pyspark.sql.types import StringType

from tidepanel.scaling.workspace import session_setting
from tidepanel.sinks.snapshot import Draft, load
from tidepanel.sources.filesystem import Folder, literal_path

_ACCEPTED = "is_rejected=false"
_REJECTED = "is_rejected=true"
# With more concurrent writers than partition values, Spark skips sorting by `is_rejected`.
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters", "3"


def write_valid_rows(
    rows: DataFrame, path: str, on_rejected: Callable[[DataFrame], object]
) -> DataFrame:
    """Publish the rows whose `rejected` struct is null, without that column, and read them back.

    The non-null structs are first passed to `on_rejected`, which must consume them before it
    returns. If it raises, nothing is published.
    """
    spark = rows.sparkSession
    with staged_screened(rows, path, on_rejected) as staged_df:
        reader = spark.read.format("parquet").schema(staged_df.schema)
    return load(spark, path, reader)


@contextmanager
def staged_screened(
    rows: DataFrame, path: str, on_rejected: Callable[[DataFrame], object]
) -> Iterator[DataFrame]:
    """Stage rows as in `write_valid_rows`, and publish them if the block exits without an error.

    Yields the staged valid rows, which must be consumed within the block.

    Valid and rejected rows share one write schema. To avoid an extra column in the published files,
    each rejected struct is serialized as JSON into the first string column, so `rows` must have
    at least one.
    """
    spark = rows.sparkSession
    data_df = rows.drop("rejected")
    payload_col = next(
        field.name for field in data_df.schema if field.dataType == StringType()
    )
    flagged_df = rows.withColumns(
        {
            payload_col: coalesce(to_json("rejected"), payload_col),
            "is_rejected": col("rejected").isNotNull(),
        }
    ).drop("rejected")
    with Draft(spark, path) as draft:
        with session_setting(spark, *_CONCURRENT_WRITERS_SETTING):
            flagged_df.write.partitionBy("is_rejected").parquet(draft.path)
        written_partitions = Folder(spark, draft.path).find("*=*")
        rejected_df = data_df.limit(0)
        if _ACCEPTED not in written_partitions:
            rejected_df.write.parquet(posixpath.join(draft.path, _ACCEPTED))
        if _REJECTED in written_partitions:
            partition_path = literal_path(posixpath.join(draft.path, _REJECTED))
            rejected_df = spark.read.schema(data_df.schema).parquet(partition_path)
        rejected_struct = from_json(payload_col, rows.schema["rejected"].dataType)
        on_rejected(
            rejected_df.select(rejected_struct.alias("rejected")).select("rejected.*")
        )
        partition_path = literal_path(posixpath.join(draft.path, _ACCEPTED))
        yield spark.read.schema(data_df.schema).parquet(partition_path)
        draft.publish(_ACCEPTED)
