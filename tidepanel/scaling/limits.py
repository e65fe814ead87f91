"""Size thresholds for splitting work, each configurable through the Spark session."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS_PER_TASK_KEY = "spark.tidepanel.rowsPerTask"
ROWS_PER_PARTITION_KEY = "spark.tidepanel.rowsPerPartition"
BROADCAST_BYTES_KEY = "spark.tidepanel.broadcastBytes"


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key or group assigned to a single task."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "500000"))


def get_rows_per_partition(spark: SparkSession) -> int:
    """Return the target row count per sort task or export file, across all keys."""
    return int(spark.conf.get(ROWS_PER_PARTITION_KEY, "500000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 2**20)))
