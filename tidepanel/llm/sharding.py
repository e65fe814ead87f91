"""Partition a corpus into contiguous shards, minimizing the size of the largest shard.

Documents are assigned cumulative byte offsets, with the members of an atomic group adjacent, so
that a shard can end only at a group boundary. A binary search finds the smallest capacity at which
a greedy pass fits within the requested number of shards, and the cuts are then balanced as evenly
as that capacity allows. A group larger than the capacity gets its own shard. No partitioning can
improve on that shard, and the others stay balanced instead of being filled up to its size.

The search never collects all groups. It works on byte ranges and assumes that an unrefined range
can be cut anywhere. Spark then refines the ranges that contain a cut, or that are wide enough to
hold a group as large as the capacity. Once no such ranges remain, the cuts are exactly optimal.
Only DataFrame functions run on the executors.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    shiftright,
    spark_partition_id,
    when,
)

from tidepanel.llm.expressions import wrap_row_in_struct
from tidepanel.scaling.workspace import pin


class _BoundaryRange(NamedTuple):
    """The first and last group end offsets within one aligned bucket of `2 ** bits` bytes."""

    first: int
    last: int
    bits: int


def assign_shards(
    items: DataFrame,
    num_shards: int,
    *,
    size: Column,
    group: Column,
    within_group: Column,
    stretches_per_pass: int = 4096,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the gapless position within the shard, to every row.

    Rows are ordered by `group`, then by `within_group`; using a hash as `group` randomizes the
    order. A group is never split across shards, though its rows are distributed across tasks
    regardless of its size. Whole rows are shuffled, so pass only the required columns.

    Null groups form one group, which sorts first. A null or negative size counts as 0. Duplicate
    rows each get a slot. Trailing shards are empty only if there are fewer groups of nonzero size
    than shards, and empty input returns no rows. Input columns named `shard` or `slot` are
    replaced. `stretches_per_pass` limits the byte ranges collected in each search pass and does
    not affect the result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    row_size = greatest(size.cast("long"), lit(0))
    rows = wrap_row_in_struct(
        items, group.alias("group"), within_group.alias("rank"), row_size.alias("size")
    )
    with_totals = _with_running_totals(pin(rows))
    group_ends = pin(
        with_totals.groupBy("group")
        .agg(F.max("bytes").alias("bytes"), F.max("rows").alias("rows"))
        .drop("group")
    )
    row_offsets = [
        0,
        *_row_counts_at_cuts(
            group_ends, _minimax_cuts(group_ends, num_shards, stretches_per_pass)[:-1]
        ),
    ]
    row_offsets_col = lit(row_offsets).cast("array<long>")

    sharded = with_totals.withColumn("shard", lit(0))
    for power in reversed(range((num_shards - 1).bit_length())):
        candidate_shard = col("shard") + 2**power
        should_advance = get(row_offsets_col, candidate_shard) < col("rows")
        sharded = sharded.withColumn(
            "shard", when(should_advance, candidate_shard).otherwise(col("shard"))
        )
    slot = col("rows") - 1 - get(row_offsets_col, col("shard"))
    row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return sharded.select(row.alias("row")).select("row.*")


def _with_running_totals(df: DataFrame) -> DataFrame:
    """Add `rows` and `bytes`, the running totals up to and including each row.

    Totals are computed within each range partition, then offset by those of preceding partitions.
    """
    repartitioned = df.repartitionByRange("group", "rank")
    with_partition_id = pin(repartitioned.withColumn("part", spark_partition_id()))
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    offsets = (
        with_partition_id.groupBy("part")
        .agg(count("*").alias("rows"), F.sum("size").alias("bytes"))
        .select(
            "part",
            coalesce(F.sum("rows").over(preceding_window), lit(0)).alias("rows_before"),
            coalesce(F.sum("bytes").over(preceding_window), lit(0)).alias(
                "bytes_before"
            ),
        )
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy("group", "rank", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_partition_id.join(broadcast(offsets), "part").select(
        "row",
        "group",
        (col("rows_before") + count("*").over(running_window)).alias("rows"),
        (col("bytes_before") + F.sum("size").over(running_window)).alias("bytes"),
    )


def _minimax_cuts(
    group_ends: DataFrame, num_shards: int, stretches_per_pass: int
) -> list[int]:
    """Return the byte offset at which each shard ends."""
    first_end, total = group_ends.agg(F.min("bytes"), F.max("bytes")).first()
    if not total:
        return [0] * num_shards
    ranges = [
        _BoundaryRange(0, 0, 0),
        _BoundaryRange(first_end, total, total.bit_length()),
    ]
    while True:
        capacity = bisect_left(
            range(total),
            True,
            1,
            key=lambda limit: _greedy_cuts(ranges, num_shards, limit)[-1] == total,
        )
        min_cuts, max_cuts = (
            _reverse_greedy_cuts(ranges, num_shards, limit) for limit in (capacity, 1)
        )
        cuts = _balanced_cuts(ranges, capacity, min_cuts, max_cuts)
        # Refine adjacent ranges too, since the next pass shifts each cut slightly.
        to_refine = {
            byte_range
            for cut in {
                *_greedy_cuts(ranges, num_shards, capacity),
                *min_cuts,
                *max_cuts,
                *cuts,
            }
            if cut not in ranges[index := _find_range_index(ranges, cut)][:2]
            for byte_range in ranges[max(index - 1, 0) : index + 2]
            if byte_range.first < byte_range.last
        }
        to_refine |= {
            byte_range
            for byte_range in ranges
            if byte_range.last - byte_range.first >= capacity
        }
        if not to_refine:
            return cuts
        split_bits = max(1, (stretches_per_pass // len(to_refine)).bit_length() - 1)
        ranges = sorted(
            {*ranges} - to_refine | _refine_ranges(group_ends, to_refine, split_bits)
        )


def _greedy_cuts(
    ranges: Sequence[_BoundaryRange], num_shards: int, capacity: int
) -> list[int]:
    """Return the cuts from filling each shard in turn up to `capacity`, with at least one group."""
    cuts = [0]
    for _ in range(num_shards):
        cuts.append(_farthest_cut(ranges, cuts[-1], capacity))
    return cuts[1:]


def _reverse_greedy_cuts(
    ranges: Sequence[_BoundaryRange], num_shards: int, capacity: int
) -> list[int]:
    """Return each shard's end offset when the later shards are filled greedily from the end."""
    total = ranges[-1].last
    mirrored = [
        _BoundaryRange(total - last, total - first, bits)
        for first, last, bits in ranges
    ]
    return [
        total - cut
        for cut in reversed(
            [0, *_greedy_cuts(mirrored[::-1], num_shards - 1, capacity)]
        )
    ]


def _balanced_cuts(
    ranges: Sequence[_BoundaryRange],
    capacity: int,
    min_cuts: Sequence[int],
    max_cuts: Sequence[int],
) -> list[int]:
    """Choose cuts close to an even split, without overfilling later shards or leaving them empty."""
    cuts, total = [0], ranges[-1].last
    for shard, (min_cut, max_cut) in enumerate(zip(min_cuts, max_cuts)):
        target = min(cuts[-1] + (total - cuts[-1]) / (len(min_cuts) - shard), max_cut)
        lower_cut = _farthest_cut(ranges, cuts[-1], max(int(target) - cuts[-1], 1))
        nearest_cut = min(
            lower_cut,
            _farthest_cut(ranges, lower_cut, 1),
            key=lambda cut: abs(cut - target),
        )
        cuts.append(
            min(max(nearest_cut, min_cut), _farthest_cut(ranges, cuts[-1], capacity))
        )
    return cuts[1:]


def _farthest_cut(ranges: Sequence[_BoundaryRange], start: int, capacity: int) -> int:
    index = _find_range_index(ranges, start + capacity)
    cut = min(start + capacity, ranges[index].last)
    is_oversized_group = cut == start and index + 1 < len(ranges)
    return ranges[index + 1].first if is_oversized_group else cut


def _find_range_index(ranges: Sequence[_BoundaryRange], offset: int) -> int:
    return bisect_right(ranges, offset, key=lambda byte_range: byte_range.first) - 1


def _refine_ranges(
    group_ends: DataFrame, ranges: Iterable[_BoundaryRange], split_bits: int
) -> set[_BoundaryRange]:
    """Split each range into at most `2 ** split_bits` subranges."""
    buckets_by_bits = defaultdict(list)
    for byte_range in ranges:
        buckets_by_bits[byte_range.bits].append(byte_range.first >> byte_range.bits)
    refined_bits = [
        when(shiftright("bytes", bits).isin(bucket_ids), max(bits - split_bits, 0))
        for bits, bucket_ids in buckets_by_bits.items()
    ]
    subranges = (
        group_ends.withColumn("bits", coalesce(*refined_bits))
        .filter(col("bits").isNotNull())
        .groupBy("bits", expr("shiftright(bytes, bits)"))
        .agg(F.min("bytes").alias("low"), F.max("bytes").alias("high"))
    )
    return {_BoundaryRange(row.low, row.high, row.bits) for row in subranges.collect()}


def _row_counts_at_cuts(group_ends: DataFrame, cuts: Sequence[int]) -> list[int]:
    counts_at_cuts = (
        group_ends.filter(col("bytes").isin(cuts)).groupBy("bytes").agg(F.max("rows"))
    )
    row_counts = dict(counts_at_cuts.collect())
    return [row_counts.get(cut, 0) for cut in cuts]
