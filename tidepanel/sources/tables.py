"""Readers for input tables, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tidepanel.sources.filesystem import literal_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(literal_path(data_dir), f"{name}.parquet"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream, including files that are added to it later."""
    # The file source accepts a directory or a glob but not a single file; the braces make it a glob.
    pattern = posixpath.join(literal_path(data_dir), f"{{{name}.parquet}}")
    return (
        spark.readStream.schema(read_table(spark, data_dir, name).schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
