import random
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, lit, spark_partition_id, struct

from tests.support.rows import collect_sorted_rows
from tidepanel.scaling import ranks, workspace
from tidepanel.scaling.components import connected_components
from tidepanel.scaling.joins import attach, build_pushdown_filter, with_group_stats
from tidepanel.scaling.limits import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY


@pytest.fixture
def many_partitions(spark):
    """Use 32 shuffle partitions without AQE coalescing so that partition sizes can be measured."""
    overrides = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Build skewed data: nearly all rows share one key, and about half of those share one value."""
    rng = random.Random(4)

    def sample_value():
        return rng.choice([0.0, -0.0, rng.gauss(0, 1), round(rng.random(), 1)])

    groups = {
        1: [sample_value() for _ in range(600)],
        2: [3.0],
        3: [1.0, 1.0, -2.0, 1e300],
    }
    rows = [
        (str(i), key, value) for key in groups for i, value in enumerate(groups[key])
    ]
    df = spark.createDataFrame(rows, "stock_id string, key int, value double")
    return workspace.pin(df), {key: np.array(group) for key, group in groups.items()}


def assert_correct_ranks(df, groups):
    ranked_df = workspace.pin(ranks.with_ranks(df, ["key"], "value"))
    assert ranked_df.count() == df.count()
    for row in ranked_df.collect():
        group = groups[row.key]
        expected = (group < row.value).sum(), (group == row.value).sum(), len(group)
        assert (row.below, row.ties, row.peers) == expected
    percentiles = (0, 1, 50, 99, 100)
    percentiles_df = ranked_df.groupBy("key").agg(
        *[ranks.percentile("value", p) for p in percentiles]
    )
    for key, *values in percentiles_df.collect():
        assert values == pytest.approx(
            np.percentile(groups[key], percentiles), rel=1e-12
        )
    return ranked_df


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_ranks_and_percentiles_are_exact(lopsided):
    assert_correct_ranks(*lopsided)


def test_ranking_distributes_skewed_key_and_ties_across_partitions(
    lopsided, tiny_tasks, many_partitions
):
    assert max_partition_rows(assert_correct_ranks(*lopsided)) < 100


def test_ranks_are_exact_with_sampled_range_boundaries(
    spark, tiny_tasks, many_partitions
):
    spark.conf.set(ROWS_PER_TASK_KEY, "2000")
    df = spark.range(20_003).selectExpr(
        "string(id) AS stock_id",
        "greatest(id, 19999) AS key",
        "sqrt(id) AS value",
        "id",
    )
    ranked_df = workspace.pin(ranks.with_ranks(df, ["key"], "value"))
    has_expected_rank = "ties = 1 AND IF(id < 20000, below = id AND peers = 20000, below = 0 AND peers = 1)"
    assert ranked_df.filter(has_expected_rank).count() == 20_003
    assert max_partition_rows(ranked_df) < 20_000 / 3


def test_join_distributes_skewed_key_across_partitions(
    lopsided, tiny_tasks, many_partitions
):
    df, groups = lopsided
    max_value = F.max("value").alias("top")
    joined_df = workspace.pin(
        with_group_stats(df, ["key"], max_value, spread_by=["stock_id"])
    )
    assert collect_sorted_rows(joined_df, *df.columns) == collect_sorted_rows(df)
    assert set(collect_sorted_rows(joined_df, "key", "group_rows", "top")) == {
        (key, len(group), group.max()) for key, group in groups.items()
    }
    assert max_partition_rows(joined_df) < 100


def test_left_join_distributes_unmatched_skewed_key(
    spark, lopsided, tiny_tasks, many_partitions
):
    df, _ = lopsided
    summary_df = spark.createDataFrame([(3, "found")], "key int, note string")
    joined_df = workspace.pin(
        attach(df, summary_df, ["key"], spread_by=["stock_id"], how="left")
    )
    counts = collect_sorted_rows(joined_df.groupBy("key", "note").count())
    assert counts == [(1, None, 600), (2, None, 1), (3, "found", 4)]
    assert max_partition_rows(joined_df) < 100


@pytest.mark.parametrize(("elements", "is_broadcast"), [(1, True), (1000, False)])
def test_nested_values_count_towards_broadcast_threshold(
    spark, capsys, elements, is_broadcast
):
    summary_df = spark.range(2).withColumn(
        "nested", array_repeat(struct(lit(b"x")), elements)
    )
    spark.conf.set(BROADCAST_BYTES_KEY, "10000")
    try:
        attach(spark.range(5), summary_df, ["id"], spread_by=["id"]).explain()
    finally:
        spark.conf.unset(BROADCAST_BYTES_KEY)
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize(("wanted", "kept"), [(0, 0), (3, 3), (2500, 3000)])
def test_pushdown_filter_keeps_superset_of_requested_keys(spark, wanted, kept):
    assert (
        spark.range(3000)
        .filter(build_pushdown_filter(spark.range(wanted), "id"))
        .count()
        == kept
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(5).sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:]), (2, 1), (1, 2), (3, 2), (1, 3), (7, 7), (9, 8)]
    actual_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_sorted_rows(actual_df) == [
        (2, 1),
        (3, 1),
        (9, 8),
        *((node, 100) for node in range(101, 140)),
    ]


def test_checkpoints_are_written_to_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get(workspace.CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = workspace.pin(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert str(checkpoint_dir) in workspace.make_scratch_path(spark, "output")


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_mock_session(master):
        context = mock.Mock(master=master, **{"getCheckpointDir.return_value": None})
        return mock.Mock(sparkContext=context, conf={})

    local_session = make_mock_session("local[2]")
    workspace.get_checkpoint_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_checkpoint_dir(make_mock_session("yarn"))
