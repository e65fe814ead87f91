"""All chat turns in this file are synthetic test data."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size, split

from tests.llm.corpus import create_test_df, sorted_tuples
from tidepanel.llm.prefix_trie import build_trie, with_end_digests
from tidepanel.llm.trie_shard import build_shard_nodes

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
PATH_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn_ids": pa.list_(pa.binary()),
        "tokens": pa.list_(pa.int64()),
    }
)


def brute_force_trie_nodes(paths):
    """Return the trie nodes for {conv_id: [(role, text), ...]}.

    The last field of each node lists the IDs of the conversations that end there.
    """
    ids_by_prefix = defaultdict(list)
    children_by_prefix = defaultdict(list)
    nodes = {}
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            ids_by_prefix[tuple(path[:depth])].append(conv_id)
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, children = ids_by_prefix[prefix], children_by_prefix[prefix]
        tokens = len(prefix[-1][1].encode()) if prefix else 0
        n_leaves = sum(child[5] for child in children) or 1
        saved_tokens = sum(child[6] for child in children) + (len(ids) - 1) * tokens
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        end_ids = [conv_id for conv_id in ids if len(paths[conv_id]) == len(prefix)]
        row = (
            ids[0],
            len(prefix),
            parent,
            len(ids),
            len(children),
            n_leaves,
            saved_tokens,
            tokens,
            end_ids,
        )
        nodes[prefix] = row
        children_by_prefix[prefix[:-1]].append(row)
    return list(nodes.values())


def digested(nodes):
    def digest(end_ids):
        return hashlib.sha256(",".join(map(str, end_ids)).encode()).hexdigest()

    return sorted_tuples((*node[:-1], digest(node[-1])) for node in nodes)


def make_turn_rows(paths):
    return [
        (n, turn, *message)
        for n, path in paths.items()
        for turn, message in enumerate(path)
    ]


@pytest.fixture(scope="module")
def paths():
    rng = random.Random(11)
    messages = [
        (role, text) for role in ("user", "bot") for text in ("", "hé", "a longer turn")
    ]
    conversations = [rng.choices(messages, k=rng.randint(1, 5)) for _ in range(150)]
    long_path = rng.choices(messages, k=1200)
    conversations += [conversations[0]] * 90 + [
        long_path[:depth] for depth in (8, 9, 16, 1100, 1200)
    ]
    conversations += [
        [*long_path[:depth], ("user", "x" * 300_000)] for depth in (7, 8, 1100)
    ]
    return dict(zip(rng.sample(range(-50, 5000), len(conversations)), conversations))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.text("ab", max_size=3)),
        min_size=1,
        max_size=12,
    )
)
def test_single_shard_matches_brute_force(path_specs):
    paths = {
        -index: [
            ("user", letter * ord(letter)) for letter in "a" * prefix_length + suffix
        ]
        for index, (prefix_length, suffix) in enumerate(path_specs)
    }
    columns = [
        list(paths),
        [[text.encode() for _, text in path] for path in paths.values()],
        [[len(text) for _, text in path] for path in paths.values()],
    ]
    actual = (
        build_shard_nodes(pa.table(columns, schema=PATH_SCHEMA))
        .drop_columns("boundary")
        .to_pylist()
    )
    assert sorted_tuples(row.values() for row in actual) == sorted_tuples(
        brute_force_trie_nodes(paths)
    )


@pytest.mark.parametrize("shard_turns", [60, 250_000])
def test_shards_merge_into_full_trie(spark, paths, shard_turns):
    empty_convs_df = create_test_df(
        spark, [(-70,), (7000,), (7000,), (None,)], "conv_id long"
    )
    trie = build_trie(
        create_test_df(spark, make_turn_rows(paths), TURN_SCHEMA),
        empty_convs_df,
        shard_turns=shard_turns,
    )
    expected = brute_force_trie_nodes(paths | {-70: [], 7000: []})
    assert sorted_tuples(with_end_digests(trie).collect()) == digested(expected)


def test_heavily_duplicated_conversation_is_split_and_text_is_not_persisted(
    spark, tiny_tasks, pinned
):
    paths = {
        n: [("user", "hello"), ("bot", "hi" if n % 3 else str(n))] for n in range(300)
    }
    trie = build_trie(
        create_test_df(spark, make_turn_rows(paths), TURN_SCHEMA), shard_turns=90
    )
    assert trie.ends.agg(F.max(size("conv_ids"))).first()[0] < 60
    assert sorted_tuples(with_end_digests(trie).collect()) == digested(
        brute_force_trie_nodes(paths)
    )
    assert not [df for df in pinned if "string" in df.schema.simpleString()]


def test_handles_nulls_duplicates_and_ties(spark):
    rows = [(1, 5, "a", "b"), (1, None, None, None), (2, -1, "", ""), (2, 3, "a", "b")]
    rows += [(3, 0, "a", "b")] * 2 + [
        (4, 0, "ab", ""),
        (5, 0, "a:", "b"),
        (6, 0, "a", ":b"),
    ]
    paths = {1: [("", ""), ("a", "b")], 2: [("", ""), ("a", "b")], 3: [("a", "b")] * 2}
    paths |= {4: [("ab", "")], 5: [("a:", "b")], 6: [("a", ":b")]}
    trie = build_trie(create_test_df(spark, [*rows, (None, 0, "a", "b")], TURN_SCHEMA))
    assert sorted_tuples(with_end_digests(trie).collect()) == digested(
        brute_force_trie_nodes(paths)
    )

    tied_rows = [(1, 0, "a", "x"), (1, 0, "a", "y"), (2, 7, "a", "y"), (2, 7, "a", "x")]
    nodes_df = build_trie(create_test_df(spark, tied_rows, TURN_SCHEMA)).nodes
    assert sorted_tuples(nodes_df.select("depth", "n_convs").collect()) == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]


def test_supports_custom_token_count_expression(spark):
    turns_df = create_test_df(
        spark, [(n, 0, "user", "three short words") for n in range(5)], TURN_SCHEMA
    )
    nodes_df = build_trie(turns_df, tokens=size(split("text", " "))).nodes
    assert sorted_tuples(nodes_df.select("tokens", "saved_tokens").collect()) == [
        (0, 12),
        (3, 12),
    ]


def test_empty_input_produces_no_nodes(spark):
    assert (
        with_end_digests(build_trie(create_test_df(spark, [], TURN_SCHEMA))).collect()
        == []
    )
