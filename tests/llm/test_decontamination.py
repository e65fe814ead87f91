import math
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import ascii_lower, create_test_df, random_text, sorted_tuples
from tidepanel.llm.decontamination import ContaminationLimits, find_leaks, remove_leaks
from tidepanel.llm.suffix_automaton import build_automaton, match_texts
from tidepanel.scaling.workspace import get_checkpoint_dir

BENCHMARK_SCHEMA = "item_id long, text string"
SENTENCES = st.lists(
    st.lists(st.sampled_from("abc"), max_size=14).map(" ".join), max_size=6
)


def tokenize_text(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_matches(text, items, max_width=10, coverage=1.0):
    """Return the word count, the matched word positions and the matching benchmark item IDs."""
    words = tokenize_text(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_text(item_text)
        width = min(max_width, math.ceil(coverage * len(item_words)))
        windows = {
            tuple(item_words[pos : pos + width])
            for pos in range(len(item_words) - width + 1)
            if width
        }
        for pos in range(len(words) - width + 1):
            if tuple(words[pos : pos + width]) in windows:
                matched_positions.update(range(pos, pos + width))
                matched_ids.add(item_id)
    return (
        len(words),
        matched_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@settings(deadline=None, max_examples=400)
@given(SENTENCES, SENTENCES, st.integers(1, 6), st.sampled_from([1.0, 0.5]))
def test_automaton_matches_brute_force(item_texts, texts, max_width, coverage):
    items = [(str(item_id), text) for item_id, text in enumerate(item_texts)]
    schema = pa.schema({"item_id": pa.string(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, item)) for item in items], schema
    )
    automaton = build_automaton(
        table, ContaminationLimits(max_width, coverage).window_size
    )
    matches = match_texts(automaton, pa.array(texts, pa.string()), max_width)
    for text, actual in zip(texts, matches.to_pylist(), strict=True):
        positions = [
            pos
            for span in actual["spans"]
            for pos in range(span["word_start"], span["word_end"])
        ]
        n_words, expected_positions, item_ids = brute_force_matches(
            text, items, max_width, coverage
        )
        assert (actual["n_words"], positions) == (n_words, sorted(expected_positions))
        assert sorted(actual["item_ids"]) == item_ids


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(10)
    prompt = random_text(rng, 12, "bb")
    items = [(n, f"{prompt} {random_text(rng, 25, 'cc')}") for n in range(12)]
    items += [
        (12, "Short, odd item"),
        (13, None),
        (14, "?!"),
        (None, random_text(rng, 11, "dd")),
    ]
    items += [items[0], (1, random_text(rng, 10, "ee"))]
    texts = [
        None,
        "",
        "SHORT odd-item",
        prompt,
        random_text(rng, 400_000) + " short odd item",
    ]
    for _, item_text in items:
        words = (item_text or "").split()
        for excerpt in (words, words[-10:], words[-9:], words[5:30]):
            texts.append(
                f"{random_text(rng, 50)} {' / '.join(excerpt).title()}. {random_text(rng, 9)}"
            )
    docs = list(enumerate(texts))
    return [*docs, docs[2], (None, prompt)], items


@pytest.mark.parametrize("shard_bytes", [2**20, 1500])
def test_leaks_match_brute_force_for_any_shard_count(spark, corpus, shard_bytes):
    docs, items = corpus
    limits = ContaminationLimits(shard_bytes=shard_bytes)
    leaks_df = find_leaks(
        create_test_df(spark, docs),
        create_test_df(spark, items, BENCHMARK_SCHEMA),
        limits,
    )
    expected = [
        (doc_id, n_words, len(matched_positions), item_ids)
        for doc_id, text in docs
        for n_words, matched_positions, item_ids in [brute_force_matches(text, items)]
    ]
    actual = leaks_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert sorted_tuples(actual) == sorted_tuples(expected)


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
def test_multi_pass_matches_single_pass_without_checkpointing_text(
    spark, corpus, request, pinned, joins
):
    def list_checkpoint_files():
        checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
        return set(checkpoint_dir.glob("rdd-*/part-*"))

    if joins == "shuffled":
        request.getfixturevalue("tiny_tasks")
    docs = create_test_df(spark, corpus[0])
    items = create_test_df(spark, corpus[1], BENCHMARK_SCHEMA)
    benchmark_bytes = sum(
        len(f"{item_id} {text}".encode()) for item_id, text in set(corpus[1])
    )
    multi_pass_limits = ContaminationLimits(
        shard_bytes=benchmark_bytes // 8 + 1, pass_bytes=1
    )
    operator = find_leaks if joins == "broadcast" else remove_leaks
    files_before = list_checkpoint_files()
    actual = operator(docs, items, multi_pass_limits).collect()

    assert sum(df.columns == ["digest", "found"] for df in pinned) == 7
    assert not [df for df in pinned if "text:" in df.schema.simpleString()]
    bytes_written = sum(
        path.stat().st_size for path in list_checkpoint_files() - files_before
    )
    assert bytes_written < 0.05 * sum(len(text or "") for _, text in corpus[0])
    assert sorted_tuples(actual) == sorted_tuples(operator(docs, items).collect())


def test_merges_spans_across_shards(spark):
    items = create_test_df(
        spark,
        enumerate(["a b c", "c d e", "f g h", "b", "x y z", "k a b x"]),
        BENCHMARK_SCHEMA,
    )
    docs = create_test_df(spark, [(1, "k a b c d e f g h - m x y z")])
    limits = ContaminationLimits(words=4, shard_bytes=3, pass_bytes=200)
    expected_spans = [(1, 9, 2, 17), (10, 13, 22, 27)]
    assert find_leaks(docs, items, limits).collect() == [
        (1, 13, 11, 3, expected_spans, list("01234"))
    ]
    assert (
        find_leaks(docs, items, ContaminationLimits(words=4)).first().longest_match == 3
    )


def test_removes_leaks_without_creating_new_matches(spark):
    items = create_test_df(spark, [(1, "a b c d e"), (2, "v w x")], BENCHMARK_SCHEMA)
    padding = "é " * 9
    texts = [
        f"{padding}B, c; D (e) end",
        f"{padding}a b v w x c",
        "a b c and more",
        None,
        "a b",
    ]
    docs = create_test_df(spark, enumerate(texts))
    limits = ContaminationLimits(words=3)
    longest_match_df = (
        find_leaks(docs, items, limits).orderBy("doc_id").select("longest_match")
    )
    assert [row[0] for row in longest_match_df.collect()] == [4, 3, 3, 0, 0]

    cleaned_df = remove_leaks(docs, items, limits)
    assert cleaned_df.columns == docs.columns
    actual = dict(cleaned_df.select("doc_id", "text").collect())
    assert actual == {0: f"{padding}…) end", 1: f"{padding}a b … c", 3: None, 4: "a b"}
    assert find_leaks(cleaned_df, items, limits).filter("n_hit > 0").isEmpty()


def test_empty_inputs(spark):
    docs = create_test_df(spark, [(1, "some words")])
    items = create_test_df(spark, [(1, "some words")], BENCHMARK_SCHEMA)
    assert find_leaks(docs.limit(0), items).collect() == []
    assert find_leaks(docs, items.limit(0)).collect() == [(1, 2, 0, 0, [], [])]
