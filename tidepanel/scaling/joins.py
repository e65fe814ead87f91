"""Skew-aware joins of per-group aggregates back to their detail rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tidepanel.functions.stats import zero_if_null
from tidepanel.scaling.limits import get_broadcast_bytes, get_rows_per_task
from tidepanel.scaling.workspace import pin

# Any key outside the 100,000 most frequent holds under 1/100,000 of the rows and needs no salting.
_MAX_SALTED_KEYS = 100_000
_SAMPLES_PER_TASK = 100
_MAX_FILTER_VALUES = 2000


def attach(
    detail: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join `detail` to a checkpointed `summary` that has one row per key.

    Broadcasts `summary` if it is small enough, and otherwise falls back to `salted_join`.
    """
    if can_broadcast(summary):
        return detail.join(broadcast(summary), list(keys), how)
    return salted_join(detail, summary, keys, spread_by=spread_by, how=how)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a checkpointed DataFrame's estimated size is within the broadcast limit."""
    (size_bytes,) = df.agg(zero_if_null(F.sum(_estimate_row_bytes(df)))).first()
    return size_bytes <= get_broadcast_bytes(df.sparkSession)


def salted_join(
    detail: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left sort-merge join, salting skewed `detail` keys to split them over tasks.

    The salt is a hash of the detail columns `spread_by`, which distinguish rows with the same key.
    """
    keys = list(keys)
    skewed_keys = _find_skewed_keys(detail, keys, spread_by)
    if skewed_keys.isEmpty():
        return detail.join(summary.hint("merge"), keys, how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_key_hash", xxhash64(*keys))
            .join(broadcast(skewed_keys), "_key_hash", "left")
            .withColumn("_salt", salt)
            .drop("_key_hash", "_ways")
        )

    num_salts = coalesce("_ways", lit(1))
    salted_detail = with_salt(detail, pmod(xxhash64(*spread_by), num_salts))
    replicated_summary = with_salt(summary, explode(sequence(lit(0), num_salts - 1)))
    return salted_detail.join(
        replicated_summary.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def with_group_stats(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Add each group's `aggregates` and its row count, `group_rows`, to the group's rows.

    Works like a window partitioned by `keys`, without shuffling a whole group to one task. `df` is
    scanned twice, so it should be checkpointed or cheap to recompute.
    """
    summary = pin(df.groupBy(*keys).agg(count("*").alias("group_rows"), *aggregates))
    return attach(df, summary, keys, spread_by=spread_by)


def build_pushdown_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate matching at least the rows whose `key` is in the checkpointed `keys_df`.

    Applied before a join with few key values, it is pushed down to the scan and skips most pages.
    """
    values = [
        row[0] for row in keys_df.select(key).distinct().take(_MAX_FILTER_VALUES + 1)
    ]
    return col(key).isin(values) if len(values) <= _MAX_FILTER_VALUES else lit(True)


def _find_skewed_keys(
    detail: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Return the hash and salt count of each key that has too many rows for one task.

    Row counts are estimated by sampling `detail`, since keys missing from the summary are still
    shuffled. The estimates affect only load balancing, not the join result.
    """
    rows_per_task = get_rows_per_task(detail.sparkSession)
    sample_modulus = max(1, rows_per_task // _SAMPLES_PER_TASK)
    return pin(
        detail.filter(pmod(F.hash(*spread_by), lit(sample_modulus)) == 0)
        .groupBy(xxhash64(*keys).alias("_key_hash"))
        .agg(ceil(count("*") * sample_modulus / rows_per_task).alias("_ways"))
        .filter(col("_ways") > 1)
        .orderBy(desc("_ways"), "_key_hash")
        .limit(_MAX_SALTED_KEYS)
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    field_sizes = [
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    ]
    return sum(field_sizes, lit(8))


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size in bytes in Spark's internal row format."""
    if isinstance(dtype, (StringType, BinaryType)):
        return zero_if_null(octet_length(value)).cast("long") + 8
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            lit(16),
        )
    if isinstance(dtype, ArrayType):
        element_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, element: acc
            + _estimate_value_bytes(element, dtype.elementType),
        )
        return zero_if_null(element_bytes) + 24
    return lit(8)
