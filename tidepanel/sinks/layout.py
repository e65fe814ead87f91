"""Output file layout for partitioned tables."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from tidepanel.scaling.limits import get_rows_per_task


def count_rows_by_partition(df: DataFrame, partition_col: str) -> dict[int, int]:
    """Count rows for each value of a low-cardinality integer column, such as a month."""
    return dict(df.groupBy(partition_col).count().collect())


def repartition_for_write(
    df: DataFrame, partition_col: str, row_counts: Mapping[int, int]
) -> DataFrame:
    """Repartition so each small table partition becomes one file and large ones span tasks."""
    spark = df.sparkSession
    rows_per_task = get_rows_per_task(spark)
    file_counts = [
        math.ceil(row_count / rows_per_task) for row_count in row_counts.values()
    ]

    def lookup_by_partition(values: Iterable[int]) -> Column:
        entries = ", ".join(
            f"{partition}, {value}" for partition, value in zip(row_counts, values)
        )
        return expr(f"map({entries})[{partition_col}]")

    file_offset = lookup_by_partition(itertools.accumulate(file_counts, initial=0))
    file_id = file_offset + pmod(F.hash(*df.columns), lookup_by_partition(file_counts))
    min_tasks = min(sum(file_counts), spark.sparkContext.defaultParallelism)
    return df.repartitionById(
        max(min_tasks, math.ceil(sum(row_counts.values()) / rows_per_task)), file_id
    )
