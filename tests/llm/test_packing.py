import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, split

from tests.llm.corpus import create_test_df, random_text, sample_rows, sorted_tuples
from tidepanel.llm.packing import assemble_sequences, best_fit_pack, pack_documents
from tidepanel.llm.queries import packed_sequences

BITS = st.sampled_from([0, 1, 2, 4, 8])


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(1, 12), BITS, BITS)), st.integers(1, 3))
def test_best_fit_selects_fullest_compatible_bin(items, max_per_source):
    bins = []
    for item, placement in zip(
        items, best_fit_pack(items, 12, max_per_source), strict=True
    ):
        size, source, cluster = item
        candidates = [
            (-used, bin_index)
            for bin_index, bin_items in enumerate(bins)
            if (used := sum(other[0] for other in bin_items)) + size <= 12
            and not (
                source
                and sum(other[1] == source for other in bin_items) >= max_per_source
            )
            and not (cluster and any(other[2] == cluster for other in bin_items))
        ]
        neg_used, bin_index = min(candidates, default=(0, len(bins)))
        assert placement == (bin_index, -neg_used)
        bins[bin_index : bin_index + 1] = [
            [*(bins[bin_index] if candidates else []), item]
        ]


def assert_valid_packing(pieces, docs, capacity):
    """Assert that each token is packed once, with no gaps or conflicts, and return the fill ratio."""
    texts = {doc_id: text for doc_id, text, *_ in docs}
    expected = [
        (doc_id, piece, start, min(capacity, length - start))
        for doc_id, text, *_ in docs
        for length in [len((text or "").encode().split()) + 1]
        for piece, start in enumerate(range(0, length, capacity))
    ]
    actual = [(row.doc_id, row.piece, row.token_start, row.n_tokens) for row in pieces]
    assert sorted_tuples(actual) == sorted_tuples(expected)

    sequences = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.position):
        assert row.position == sum(
            other.n_tokens for other in sequences[row.sequence_id]
        )
        assert row.position + row.n_tokens <= capacity
        sequences[row.sequence_id].append(row)
    for sequence in sequences.values():
        for values in (
            [row.source for row in sequence],
            [texts[row.doc_id] for row in sequence],
        ):
            assert all(
                count == 1
                for value, count in Counter(values).items()
                if value is not None
            )
    return sum(row.n_tokens for row in pieces) / (capacity * len(sequences))


def make_edge_case_documents():
    rng = random.Random(3)
    docs = [
        (
            n,
            random_text(rng, rng.randrange(50)),
            None,
            "hot" if n % 3 == 0 else f"s{n % 17}",
        )
        for n in range(200)
    ]
    docs += [(n, "one and the same", None, f"own{n}") for n in range(200, 230)]
    docs += [(230, None, None, None), (231, None, None, None), (232, "", None, "s1")]
    docs += [
        (233, random_text(rng, 63), None, None),
        (234, random_text(rng, 20_000), None, "hot"),
    ]
    return [*docs, docs[1], (None, "no id", None, "s2")]


def test_edge_case_packing_is_independent_of_partitioning(spark):
    docs = make_edge_case_documents()
    pieces = pack_documents(create_test_df(spark, docs), 64, pool_size=80).collect()
    assert assert_valid_packing(pieces, docs, 64) > 0.9
    repacked_df = pack_documents(
        create_test_df(spark, docs[::-1]).coalesce(1), 64, pool_size=80
    )
    assert sorted_tuples(repacked_df.collect()) == sorted_tuples(pieces)


def test_heavily_duplicated_row_does_not_skew_pools(spark):
    docs = [
        *make_edge_case_documents(),
        *[(None, "the same again", None, "hot")] * 1003,
    ]
    pieces = pack_documents(create_test_df(spark, docs), 64, pool_size=100).collect()
    assert_valid_packing(pieces, docs, 64)
    pool_sizes = Counter(row.sequence_id >> 32 for row in pieces if row.piece == 0)
    assert max(pool_sizes.values()) < 120


def test_custom_token_counts_clusters_and_source_quota(spark):
    docs = create_test_df(
        spark, [(n, None, "ab"[n % 2] if n < 4 else None, "only") for n in range(6)]
    )
    options = {"tokens": lit(1), "cluster": col("lang"), "per_source": 3}
    pieces = pack_documents(docs, 100, **options).orderBy("doc_id").collect()
    assert [row.sequence_id for row in pieces] == [0, 0, 1, 1, 0, 1]


def test_assembled_sequences_match_piece_offsets(spark):
    rng = random.Random(4)
    texts = {n: random_text(rng, 1 + 3 * n) for n in range(12)} | {12: None}
    docs = create_test_df(spark, texts.items())
    pieces_df = pack_documents(docs, 16)
    tokenized_df = docs.select("doc_id", split("text", " ").alias("tokens"))
    sequences = dict(
        assemble_sequences(pieces_df, tokenized_df, lit("<end>")).collect()
    )
    for row in pieces_df.collect():
        expected_tokens = [*(texts[row.doc_id] or "").split(), "<end>"][
            row.token_start :
        ][: row.n_tokens]
        assert (
            sequences[row.sequence_id][row.position :][: row.n_tokens]
            == expected_tokens
        )


def test_empty_input(spark):
    assert pack_documents(create_test_df(spark, [])).collect() == []


def test_fill_ratio_on_sample_data(spark, sample_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in sample_rows(sample_dir, "documents")
    ]
    assert (
        assert_valid_packing(packed_sequences(spark, sample_dir).collect(), docs, 1024)
        > 0.98
    )


def test_multi_pool_fill_ratio_is_close_to_single_pool(spark):
    rng = random.Random(4)
    lengths = [int(rng.lognormvariate(5, 1)) for _ in range(12_000)]
    docs = [
        (n, f"{n} " * length, None, f"s{n % 40}") for n, length in enumerate(lengths)
    ]
    multi_pool_fill, single_pool_fill = (
        assert_valid_packing(
            pack_documents(create_test_df(spark, docs), **options).collect(), docs, 1024
        )
        for options in ({}, {"pool_size": len(docs)})
    )
    assert single_pool_fill - multi_pool_fill < 0.005
