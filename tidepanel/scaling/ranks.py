"""Exact ranks and quantiles within groups that may be too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    get,
    lit,
    percentile_approx,
    pmod,
    rank,
    when,
    xxhash64,
)

from tidepanel.functions.stats import zero_if_null, int_divide
from tidepanel.scaling.limits import get_rows_per_task
from tidepanel.scaling.workspace import pin

# Total cut points across all groups. This bounds both tables that bucketed ranking broadcasts.
_MAX_CUT_POINTS = 1_000_000
_SAMPLES_PER_BUCKET = 100


def with_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Rank stocks within each group by the non-null column `value_col`.

    Adds `below` (rows with a smaller value), `ties` (rows with the same value, including this one)
    and `peers` (rows in the group). Groups are counted first, and sorted in range buckets if any is
    too large for one task. `df` is scanned more than once, so it should be checkpointed or cheap
    to recompute.
    """
    group_count, max_group_size = (
        df.groupBy(*group_cols)
        .count()
        .agg(count("*"), zero_if_null(F.max("count")))
        .first()
    )
    rows_per_task = get_rows_per_task(df.sparkSession)
    if max_group_size > rows_per_task:
        num_buckets = min(
            math.ceil(max_group_size / rows_per_task), _MAX_CUT_POINTS // group_count
        )
        cuts_df = _estimate_cut_points(
            df, group_cols, value_col, num_buckets, max_group_size
        )
        return _compute_bucketed_ranks(
            _with_range_bucket(df, cuts_df, group_cols, value_col, num_buckets),
            group_cols,
            value_col,
            num_buckets,
        )

    rank_window = Window.partitionBy(*group_cols).orderBy(value_col)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    below = rank().over(rank_window).cast("long") - 1
    ties = count("*").over(rank_window) - below
    return df.withColumns(
        {"below": below, "ties": ties, "peers": count("*").over(group_window)}
    )


def average_rank() -> Column:
    """Return the 1-based rank, assigning ties the mean of their ranks."""
    return col("below") + (col("ties") + 1) / 2


def bucket(num_buckets: int) -> Column:
    """Return each row's quantile bucket, from 1 to `num_buckets`. Ties share a bucket."""
    return (1 + int_divide(num_buckets * col("below"), col("peers"))).cast("int")


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate one group's ranked rows into an exact, linearly interpolated percentile."""

    def value_at(position: Column) -> Column:
        in_rank_range = (col("below") <= position) & (
            position < col("below") + col("ties")
        )
        return F.max(when(in_rank_range, col(value_col)))

    scaled_position = percent * (col("peers") - 1)
    lower = value_at(int_divide(scaled_position, 100))
    upper = value_at(int_divide(scaled_position + 99, 100))
    return lower + (upper - lower) * (F.max(scaled_position % 100) / 100)


def _compute_bucketed_ranks(
    bucketed_df: DataFrame, group_cols: Sequence[str], value_col: str, num_buckets: int
) -> DataFrame:
    """Rank within each range bucket, then offset by the sizes of the group's preceding buckets.

    A value frequent enough to overflow a bucket becomes a cut point. Its rows are all tied and need
    no sorting, so they are salted across tasks.
    """
    group_window = Window.partitionBy(*group_cols)
    bucket_sizes = (
        bucketed_df.groupBy(*group_cols, "_slice")
        .agg(count("*").alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_slice")) - col("_size"),
        )
        .withColumn("_peers", F.sum("_size").over(group_window))
    )
    is_cut_point = col("_slice") % 2 == 1
    salt = when(is_cut_point, pmod(xxhash64("stock_id"), lit(num_buckets))).otherwise(0)
    rank_window = Window.partitionBy(*group_cols, "_slice", salt).orderBy(value_col)
    below = rank().over(rank_window) - 1
    ties = when(is_cut_point, col("_size")).otherwise(
        count("*").over(rank_window) - below
    )
    return (
        bucketed_df.join(broadcast(pin(bucket_sizes)), [*group_cols, "_slice"])
        .withColumns(
            {"below": col("_before") + below, "ties": ties, "peers": col("_peers")}
        )
        .drop("_slice", "_size", "_before", "_peers")
    )


def _estimate_cut_points(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    num_buckets: int,
    max_group_size: int,
) -> DataFrame:
    """Estimate each group's cut points for equal-sized buckets from a bounded sample of stocks.

    The cut points affect only bucket balance, not the resulting ranks.
    """
    sample_modulus = math.ceil(max_group_size / (num_buckets * _SAMPLES_PER_BUCKET))
    sample_df = df.filter(pmod(F.hash("stock_id"), lit(sample_modulus)) == 0)
    fractions = expr(
        f"array({', '.join(f'{i} / {num_buckets}' for i in range(1, num_buckets + 1))})"
    )
    cut_points = percentile_approx(
        value_col, fractions, num_buckets * _SAMPLES_PER_BUCKET
    )
    return pin(sample_df.groupBy(*group_cols).agg(cut_points.alias("_cuts")))


def _with_range_bucket(
    df: DataFrame,
    cuts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    num_buckets: int,
) -> DataFrame:
    """Assign bucket IDs in value order: even between cut points, odd exactly on a cut point."""
    bucketed_df = df.join(broadcast(cuts_df), list(group_cols), "left").withColumn(
        "_slice", lit(0)
    )
    cut_index = col("_slice")
    # Binary search for the number of cut points below the value.
    for power in reversed(range(num_buckets.bit_length())):
        exceeds_cut = get("_cuts", cut_index + 2**power - 1) < col(value_col)
        bucketed_df = bucketed_df.withColumn(
            "_slice", cut_index + when(exceeds_cut, 2**power).otherwise(0)
        )
    is_cut_point = get("_cuts", cut_index).eqNullSafe(col(value_col))
    return bucketed_df.withColumn(
        "_slice", 2 * cut_index + is_cut_point.cast("int")
    ).drop("_cuts")
