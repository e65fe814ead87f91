"""A trie of conversation prefixes, for finding shared prefixes and the tokens saved by reusing them.

Each turn is hashed to an id map-side, so no text is shuffled. Conversations are range-partitioned
into shards by their turn ids, and each shard builds a local trie. A common prefix can therefore
span as many shards as needed, and the nodes on shard boundaries are merged afterwards.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    lit,
    octet_length,
    size,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidepanel.functions.stats import zero_if_null
from tidepanel.llm.expressions import text_digest
from tidepanel.llm.trie_shard import SHARD_NODES_SCHEMA, build_shard_nodes
from tidepanel.scaling.joins import attach
from tidepanel.scaling.limits import get_shuffle_partitions
from tidepanel.scaling.tasks import pickle_by_value
from tidepanel.scaling.workspace import pin, eager_shuffle_cleanup

NODE_KEY = ["conv_id", "depth"]

_MEASURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_ROWS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct turn prefix, whose members are the conversations sharing it.

    `nodes` has one row per node, keyed by `conv_id` (the minimum among its members) and `depth`:

    - `parent_conv_id`, which is null for the root at depth 0;
    - `n_convs`, the member count; `n_children`; and `n_leaves`, the leaf count of its subtree;
    - `tokens`, the size of its last turn, and `saved_tokens`, which is (`n_convs` - 1) * `tokens`
      summed over its subtree.

    `ends` lists the conversations that end at each node, as ascending `conv_ids`. A long list is
    split across several rows with non-overlapping ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_turns: int = 250_000,
) -> PrefixTrie:
    """Build the trie of `turns` (conv_id, turn, role, text), comparing turns by role and text.

    `conversations` (conv_id) can add conversations that have no turns. `tokens` is a turn's size,
    by default the UTF-8 byte length of its text; equal turns must have equal sizes, and null is 0.
    `shard_turns` is the mean shard size and does not affect the result.

    A null role or text is treated as empty. Texts of any length are compared in full, using 128
    bits of their SHA-256. A null `turn` sorts first. Rows with the same `turn`, including
    duplicates, are separate turns, ordered by digest. Rows with a null conv_id are dropped and
    other columns are ignored. An input with no conversations produces no nodes, not even a root.
    """
    spark = turns.sparkSession

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if len(batch)]:
            yield from build_shard_nodes(pa.Table.from_batches(non_empty)).to_batches(
                _ROWS_PER_BATCH
            )

    with eager_shuffle_cleanup(spark):
        paths = pin(_paths(turns, conversations, tokens))
        (total_size,) = paths.agg(zero_if_null(F.sum(size("turn_ids") + 1))).first()
        n_shards = max(
            get_shuffle_partitions(spark), math.ceil(total_size / shard_turns)
        )
        shard_nodes = pin(
            paths.repartitionByRange(n_shards, "turn_ids", "conv_id")
            .mapInArrow(
                pickle_by_value(build_shard), from_arrow_schema(SHARD_NODES_SCHEMA)
            )
            .withColumn("shard", spark_partition_id())
        )
        boundary_nodes = pin(
            _merge_boundary_nodes(
                shard_nodes.where(col("boundary").isNotNull()).drop("ends")
            )
        )

    def remap_boundary_ids(df: DataFrame, id_col: str, depth: Column) -> DataFrame:
        """Replace each boundary node's shard-local minimum conv_id with its global minimum."""
        id_mapping = boundary_nodes.select(
            col("conv_id").alias(id_col), depth.alias("depth"), "smallest"
        )
        joined = attach(
            df, id_mapping, [id_col, "depth"], spread_by=NODE_KEY, how="left"
        )
        return joined.withColumn(id_col, coalesce("smallest", id_col))

    local_nodes = shard_nodes.where(col("boundary").isNull()).drop("ends")
    nodes = local_nodes.unionByName(
        boundary_nodes.where("conv_id = smallest").drop("smallest")
    )
    ends = shard_nodes.where(size("ends") > 0).select(
        *NODE_KEY, col("ends").alias("conv_ids")
    )
    return PrefixTrie(
        remap_boundary_ids(nodes, "parent_conv_id", col("depth") + 1).select(
            *NODE_KEY, "parent_conv_id", *_MEASURES, "tokens"
        ),
        remap_boundary_ids(ends, "conv_id", col("depth")).select(*NODE_KEY, "conv_ids"),
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, the SHA-256 of their `ends` as comma-separated decimals.

    SHA-256 cannot be combined from partial hashes, so a long list is streamed one row at a time.
    """

    def iter_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_key, node_rows in itertools.groupby(rows, key=lambda row: row[:2]):
            hasher = hashlib.sha256()
            for index, (*_, joined_ids) in enumerate(node_rows):
                hasher.update((f",{joined_ids}" if index else joined_ids).encode())
            yield *node_key, hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while rows := list(itertools.islice(digests, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), [*NODE_KEY, "ends_sha256"])

    end_digests = (
        trie.ends.repartition(*NODE_KEY)
        .sortWithinPartitions(*NODE_KEY, col("conv_ids")[0])
        .select(*NODE_KEY, array_join(col("conv_ids").cast("array<string>"), ","))
        .mapInArrow(
            pickle_by_value(hash_partition),
            "conv_id long, depth long, ends_sha256 string",
        )
    )
    defaults = {"ends_sha256": hashlib.sha256().hexdigest()}
    return trie.nodes.join(end_digests.hint("merge"), NODE_KEY, "left").fillna(defaults)


def _paths(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column | None
) -> DataFrame:
    """Return one row per conversation, with its `turn_ids` and `tokens` in turn order."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    step = struct(
        "turn",
        text_digest(concat_ws(":", octet_length(role), role, text)).alias("turn_id"),
        zero_if_null(octet_length(text) if tokens is None else tokens)
        .cast("long")
        .alias("tokens"),
    )
    conv_id = col("conv_id").cast("long")
    steps = turns.select(conv_id, step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    return (
        steps.where(conv_id.isNotNull())
        .groupBy("conv_id")
        .agg(sort_array(collect_list("step")).alias("steps"))
        .select("conv_id", col("steps.turn_id").alias("turn_ids"), "steps.tokens")
    )


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Give each partial boundary node its global measures and minimum conv_id (`smallest`).

    Within a shard, the partial nodes that continue a node from an earlier shard form one chain from
    the root. The shard treated that chain as new, so it double-counted its edges as children, left
    its turns out of `saved_tokens`, and counted an extra leaf if the chain ends at a former leaf.
    """
    node_window = Window.partitionBy("boundary")
    prior_shards = node_window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    children_before = col("children_before")
    continues = col("continues")
    chain_window = Window.partitionBy("shard", "continues")
    corrections = {
        "n_convs": lit(0),
        "n_children": -(col("depth") < F.max("depth").over(chain_window)).cast("long"),
        "n_leaves": -count_if(children_before == 0).over(chain_window),
        "saved_tokens": F.sum("tokens").over(chain_window.orderBy(desc("depth"))),
    }
    return (
        partial_nodes.withColumn(
            "children_before", F.sum("n_children").over(prior_shards)
        )
        .withColumn("continues", children_before.isNotNull().cast("int"))
        .withColumns(
            {name: col(name) + continues * delta for name, delta in corrections.items()}
        )
        .withColumns({name: F.sum(name).over(node_window) for name in _MEASURES})
        .select(
            *partial_nodes.columns, F.min("conv_id").over(node_window).alias("smallest")
        )
    )
