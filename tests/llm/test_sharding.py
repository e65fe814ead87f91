import functools
import itertools
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_test_df,
    sample_rows,
    sorted_tuples,
)
from tidepanel.llm.queries import document_shards
from tidepanel.llm.sharding import assign_shards

ITEM_SCHEMA = "id long, family long, size long, shard string"


def run_assign_shards(spark, rows, num_shards, **options):
    columns = {"size": col("size"), "group": col("family"), "within_group": col("id")}
    return assign_shards(
        create_test_df(spark, rows, ITEM_SCHEMA), num_shards, **columns, **options
    )


def brute_force_min_capacity(sizes, num_shards):
    """Return the minimum feasible shard capacity by trying every combination of split points."""
    prefix_sums = [0, *itertools.accumulate(sizes)]

    @functools.cache
    def min_capacity(count, num_parts):
        if num_parts == 1:
            return prefix_sums[count]
        split_points = range(count + 1)
        return min(
            max(min_capacity(i, num_parts - 1), prefix_sums[count] - prefix_sums[i])
            for i in split_points
        )

    return min_capacity(len(sizes), num_shards)


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    expected = {
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    }
    assert {(row.shard, row.slot) for row in rows} == expected


@pytest.mark.parametrize(
    ("shards", "per_pass"), [(1, 4096), (2, 4096), (7, 64), (40, 4096)]
)
def test_minimizes_max_shard_size(spark, shards, per_pass):
    rng = random.Random(shards)
    rows = [
        (n, rng.randrange(150), int(100 * rng.paretovariate(2))) for n in range(400)
    ]
    rows += [(n, 75, 3) for n in range(400, 600)]
    rows += [
        (600, None, 50),
        (None, None, 7),
        (601, 3, None),
        (602, 999, 0),
        rows[0],
        rows[0],
    ]
    result = run_assign_shards(
        spark, rows, shards, stretches_per_pass=per_pass
    ).collect()

    assert sorted_tuples(row[:3] for row in result) == sorted_tuples(rows)
    assert all(row[name] == "extra" for row in result for name in CONFLICTING_COLUMNS)
    assert_contiguous_slots(result)
    sorted_rows = sorted(result, key=lambda row: (row.shard, row.slot))
    families = [-1 if row.family is None else row.family for row in sorted_rows]
    assert families == sorted(families)
    assert len({(row.family, row.shard) for row in result}) == len(set(families))

    size_by_family = Counter()
    size_by_shard = Counter()
    for row in sorted_rows:
        size_by_family[row.family] += row.size or 0
        size_by_shard[row.shard] += row.size or 0
    assert set(size_by_shard) <= set(range(shards))
    assert max(size_by_shard.values()) == brute_force_min_capacity(
        list(size_by_family.values()), shards
    )


def test_equal_sized_items_are_split_evenly(spark):
    result = run_assign_shards(spark, [(n, n, 5) for n in range(12)], 4).collect()
    assert {row.id: (row.shard, row.slot) for row in result} == {
        n: divmod(n, 3) for n in range(12)
    }


@pytest.mark.parametrize(
    ("groups", "per_pass"), [(9, 4096), (17, 4096), (17, 2), (60, 8)]
)
def test_few_equal_sized_groups_leave_no_empty_shards(spark, groups, per_pass):
    rows = [(n, n, 70) for n in range(groups)]
    result = run_assign_shards(spark, rows, 8, stretches_per_pass=per_pass).collect()
    counts = Counter(row.shard for row in result)
    assert {counts[shard] for shard in range(8)} == {groups // 8, groups // 8 + 1}


@pytest.mark.parametrize(
    ("giant", "per_pass"), [(0, 4096), (300, 4096), (300, 16), (700, 4096)]
)
def test_skewed_group_is_isolated_and_other_shards_stay_balanced(
    spark, giant, per_pass
):
    rows = [(n, n, 10) for n in range(701) if n != giant]
    rows += [(n, giant, 10) for n in range(1000, 1350)]
    result = run_assign_shards(spark, rows, 8, stretches_per_pass=per_pass).collect()
    assert_contiguous_slots(result)
    assert Counter(row.shard for row in result) == {
        shard: 350 if shard == giant // 100 else 100 for shard in range(8)
    }


def test_assigns_one_shard_per_group_when_fewer_groups_than_shards(spark):
    result = run_assign_shards(
        spark, [(1, 1, 1), (2, 2, 90), (3, 3, 2), (4, 4, 1)], 6
    ).collect()
    assert {row.id: row.shard for row in result} == {1: 0, 2: 1, 3: 2, 4: 3}


def test_empty_input_zero_sizes_and_invalid_shard_count(spark):
    assert run_assign_shards(spark, [], 8).collect() == []
    assert_contiguous_slots(
        run_assign_shards(spark, [(1, 1, 0), (2, 2, None)], 3).collect()
    )
    with pytest.raises(ValueError, match="at least one shard"):
        run_assign_shards(spark, [], 0)


def test_shards_sample_data_without_python_udfs(spark, sample_dir, plans_run):
    result_df = document_shards(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Cartesian", plans_run(result_df))
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in sample_rows(sample_dir, "documents")
    }
    rows = result_df.collect()
    assert sorted(row[:3] for row in rows) == [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert_contiguous_slots(rows)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert max(shard_sizes) < 1.05 * sum(shard_sizes) / 8
