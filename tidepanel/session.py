"""Spark session builder with defaults tuned for these jobs. The settings do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streams checkpoint every micro-batch; clean up each checkpoint once it is unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds one row per stock-month and must not be limited by the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Most queries share the same scan, so keep its generated code cached between them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every Column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_local_settings(cores: int) -> dict[str, str]:
    """Return settings for local mode, where files are cheap to open and there are few tasks."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the cluster, or in local mode if `local_cores` is given."""
    local_settings = get_local_settings(local_cores) if local_cores else {}
    merged_settings = {**DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    return (
        SparkSession.builder.appName("tidepanel")
        .config(map=merged_settings)
        .getOrCreate()
    )
