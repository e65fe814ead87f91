"""Partition sizing for stages that hold daily rows in memory.

Spark sizes tasks by compressed bytes and core count. Daily rows take ten times as much space in a
sort or a hash table as they do on disk, so these stages are sized by row count instead.
"""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tidepanel.scaling.limits import get_rows_per_partition, get_shuffle_partitions
from tidepanel.sources.filesystem import literal_path


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the shuffle partition count, assuming `df` has no more rows than its input files.

    Only Parquet footers are read. Without Parquet inputs, falls back to the session's setting.
    """
    spark = df.sparkSession
    files = [
        literal_path(unquote(uri))
        for uri in df.inputFiles()
        if uri.endswith(".parquet")
    ]
    if not files:
        return get_shuffle_partitions(spark)
    row_count = spark.read.schema("unread int").parquet(*files).count()
    min_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, math.ceil(row_count / get_rows_per_partition(spark)))
