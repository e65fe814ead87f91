"""Exact Jaccard comparison of groups of sets, in bounded tiles and without materializing pairs.

A comparison matches its left sets against its right sets or, if `within` is set, its left sets
against each other. A side that is too large for one task is split into blocks, and each pair of
blocks forms one tile.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tidepanel.llm.words import sizes_to_offsets
from tidepanel.scaling.joins import attach
from tidepanel.scaling.tasks import pickle_by_value
from tidepanel.scaling.workspace import pin

_COMPARISON_KEY = ["left_team", "right_team", "within"]
_TILE_KEY = [*_COMPARISON_KEY, "left_block", "right_block"]
_RESULT_SCHEMA = "doc_id long, on_right boolean, n_links long, root long"
# Added to each set's shingle count when sizing blocks, so that sets per block are bounded too.
_SET_OVERHEAD = 1024
_ROWS_PER_BATCH = 10_000


class _TileMember(NamedTuple):
    on_right: bool
    doc_id: int
    copies: int
    shingles: np.ndarray


def compare_sets(
    assignments: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    shingles_per_block: int,
    smaller_left: bool = False,
) -> DataFrame:
    """Run the comparisons in `assignments` (doc_id, left_team, right_team, within, on_right).

    `sets` has doc_id, copies, n_shingles and shingles. Returns one row per set and tile in which
    the set has matches: `n_links` sums the `copies` of those matches, and `root` is the smallest
    doc_id in the set's connected component within the tile. With `smaller_left`, a pair counts
    only if its left set sorts first by size and doc_id.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = _iter_tiles(batches)
        results = (
            row
            for sides in tiles
            for row in _find_tile_links(*sides, threshold, smaller_left)
        )
        while rows := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*rows)), ["doc_id", "on_right", "n_links", "root"]
            )

    num_partitions = int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        _assign_to_tiles(assignments, sets, shingles_per_block)
        .repartition(num_partitions, *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(pickle_by_value(compare_partition), _RESULT_SCHEMA)
    )


def count_comparison_blocks(
    assignments: DataFrame, sets: DataFrame, shingles_per_block: int
) -> DataFrame:
    """Return the block counts, `lefts` and `rights`, of each comparison with at least one pair."""
    on_right = col("on_right")
    within = col("within")
    block_fraction = least(
        (col("n_shingles") + _SET_OVERHEAD) / shingles_per_block, lit(1)
    )
    left_blocks = ceil(F.sum(when(~on_right, block_fraction)))
    right_blocks = ceil(F.sum(when(on_right | within, block_fraction)))
    return (
        assignments.join(sets.select("doc_id", "n_shingles"), "doc_id")
        .groupBy(*_COMPARISON_KEY)
        .agg(
            left_blocks.alias("lefts"),
            right_blocks.alias("rights"),
            count("*").alias("seats"),
        )
        .filter("lefts > 0 AND rights > 0 AND seats > 1")
    )


def _assign_to_tiles(
    assignments: DataFrame, sets: DataFrame, shingles_per_block: int
) -> DataFrame:
    on_right = col("on_right")
    within = col("within")
    block_counts = pin(count_comparison_blocks(assignments, sets, shingles_per_block))
    own_block = pmod(
        xxhash64("doc_id"), when(on_right, col("rights")).otherwise(col("lefts"))
    )
    num_other_blocks = when(on_right, col("lefts")).otherwise(col("rights"))
    other_block = col("other")
    is_right_side = when(within, own_block > other_block).otherwise(on_right)
    return (
        attach(assignments, block_counts, _COMPARISON_KEY, spread_by=["doc_id"])
        .join(sets.hint("merge"), "doc_id")
        .withColumn("other", explode(sequence(lit(0), num_other_blocks - 1)))
        .select(
            *_COMPARISON_KEY,
            when(is_right_side, other_block).otherwise(own_block).alias("left_block"),
            when(is_right_side, own_block).otherwise(other_block).alias("right_block"),
            is_right_side.alias("on_right"),
            "doc_id",
            "copies",
            "shingles",
        )
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[_TileMember], list[_TileMember]]]:
    """Yield each tile's left and right members. A block compared with itself has no right side."""

    def iter_members() -> Iterator[tuple[tuple, _TileMember]]:
        for batch in batches:
            tile_keys = zip(*(batch[name].to_pylist() for name in _TILE_KEY))
            scalar_columns = (
                batch[name].to_pylist() for name in _TileMember._fields[:-1]
            )
            shingles = (
                np.frombuffer(value.as_py(), np.uint64) for value in batch["shingles"]
            )
            yield from zip(tile_keys, map(_TileMember, *scalar_columns, shingles))

    for tile_key, rows in itertools.groupby(iter_members(), key=lambda row: row[0]):
        unique_members = {member[:2]: member for _, member in rows}.values()
        left = [member for member in unique_members if not member.on_right]
        right = [member for member in unique_members if member.on_right]
        *_, within, left_block, right_block = tile_key
        if left and (right or (within and left_block == right_block)):
            yield left, right


def _find_tile_links(
    left: Sequence[_TileMember],
    right: Sequence[_TileMember],
    threshold: Fraction,
    smaller_left: bool,
) -> Iterator[tuple[int, bool, int, int]]:
    members = [*left, *right]
    sizes = np.array([len(member.shingles) for member in members])
    copies = np.array([member.copies for member in members])
    roots = np.array([member.doc_id for member in members])
    link_counts = np.zeros(len(members), np.int64)
    ranks = np.arange(len(members))
    if smaller_left:
        ranks = np.unique(np.rec.fromarrays([sizes, roots]), return_inverse=True)[1]
    candidate_start = len(left) if right else 0
    distance_rows = _hamming_distances(
        [member.shingles for member in members], len(left), candidate_start
    )
    for index, distances in enumerate(distance_rows):
        size_sums = sizes[index] + sizes[candidate_start:]
        is_match = (size_sums - distances) * threshold.denominator >= (
            size_sums + distances
        ) * threshold.numerator
        matches = np.flatnonzero(is_match) + candidate_start
        matches = matches[ranks[matches] > ranks[index]]
        link_counts[index] += copies[matches].sum()
        link_counts[matches] += copies[index]
        if (roots[matches] != roots[index]).any():
            roots_to_merge = np.append(roots[matches], roots[index])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    for index in np.flatnonzero(link_counts):
        member = members[index]
        yield member.doc_id, member.on_right, int(link_counts[index]), int(roots[index])


def _hamming_distances(
    sets: Sequence[np.ndarray], num_left: int, candidate_start: int
) -> Iterator[np.ndarray]:
    """Yield the Hamming distances from each of `sets[:num_left]` to `sets[candidate_start:]`.

    Shingles present in most sets are encoded by their absence, which preserves distances. This
    leaves near-duplicates with few entries each, whose overlaps are counted with an inverted index.
    """
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_common = 2 * counts > len(sets)
    common_codes = np.flatnonzero(is_common)
    common_index = np.cumsum(is_common) - 1

    def diff_from_majority(set_codes: np.ndarray) -> np.ndarray:
        common_mask = is_common[set_codes]
        return np.concatenate(
            [
                set_codes[~common_mask],
                np.delete(common_codes, common_index[set_codes[common_mask]]),
            ]
        )

    offsets = sizes_to_offsets([len(shingles) for shingles in sets]).tolist()
    diffs = [
        diff_from_majority(codes[start:end])
        for start, end in itertools.pairwise(offsets)
    ]
    lengths = np.array([len(diff) for diff in diffs[candidate_start:]])
    candidate_codes = np.concatenate(diffs[candidate_start:])
    postings = np.repeat(np.arange(len(lengths)), lengths)[np.argsort(candidate_codes)]
    posting_counts = np.bincount(candidate_codes, minlength=len(counts))
    posting_ends = np.cumsum(posting_counts)
    for diff in diffs[:num_left]:
        hit_counts = posting_counts[diff]
        positions = np.repeat(
            posting_ends[diff] - np.cumsum(hit_counts), hit_counts
        ) + np.arange(hit_counts.sum())
        yield len(diff) + lengths - 2 * np.bincount(
            postings[positions], minlength=len(lengths)
        )
