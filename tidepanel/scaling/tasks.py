"""Helpers for running Python code in Spark tasks and submitting Spark jobs concurrently."""

from __future__ import annotations

import importlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Function = TypeVar("Function", bound=Callable)

_MAX_CONCURRENT_JOBS = 12


def pickle_by_value(func: Function) -> Function:
    """Register `tidepanel` for pickling by value, so executors can run `func` with no install."""
    cloudpickle.register_pickle_by_value(importlib.import_module("tidepanel"))
    return func


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
        return [future.result() for future in futures]


def sum_arrays(
    df: DataFrame,
    partial_sums: Callable[
        [Iterator[pa.RecordBatch]], Iterable[tuple[int, np.ndarray]]
    ],
) -> dict[int, np.ndarray]:
    """Sum, by key, the fixed-size arrays that `partial_sums` produces for each partition.

    The aggregation runs in Spark, so the driver collects only one flattened array per key.
    """

    def flatten_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, array in partial_sums(batches):
            yield pa.record_batch(
                {
                    "key": np.full(array.size, key, dtype=np.int64),
                    "position": np.arange(array.size, dtype=np.int64),
                    "value": array.astype(np.float64).ravel(),
                }
            )

    totals = (
        df.mapInArrow(
            pickle_by_value(flatten_partial_sums),
            "key long, position long, value double",
        )
        .groupBy("key", "position")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("position")
    )
    keys = totals["key"].to_numpy()
    values = totals["value"].to_numpy()
    return {int(key): values[keys == key] for key in np.unique(keys)}


def to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert numeric Arrow columns to a matrix with one row per record."""
    columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    return np.column_stack(columns).astype(np.float64, copy=False)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients, without Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
