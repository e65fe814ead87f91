import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    ascii_lower,
    apply_random_edits,
    create_test_df,
    random_text,
    sorted_tuples,
)
from tidepanel.llm import jaccard
from tidepanel.llm.jaccard import drop_near_duplicates, jaccard_components
from tidepanel.llm.partenum import PartEnum


def shingles(text, width):
    words = ascii_lower(text).encode().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    roots, degrees = [doc_id for doc_id, _ in rows], [0] * len(rows)
    eligible_indices = [
        n
        for n, shingle_set in enumerate(shingle_sets)
        if shingle_set and roots[n] is not None
    ]
    for a, b in itertools.combinations(eligible_indices, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a] += 1
            degrees[b] += 1
            min_root, max_root = sorted([roots[a], roots[b]])
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (row[0], len(shingle_set), *rest)
        for row, shingle_set, *rest in zip(rows, shingle_sets, roots, degrees)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    base_text = random_text(rng, 120)
    boilerplate = random_text(rng, 70)
    long_text = random_text(rng, 30_000)
    texts = [apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(110)]
    texts += [f"{random_text(rng, rng.randrange(30))} {boilerplate}" for _ in range(60)]
    edit_chain = [random_text(rng, 90)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    for n_words in [*range(1, 16), 40, 300]:
        text = random_text(rng, n_words)
        texts += [text, f"{text} more", text.upper().replace(" ", "\t\n")]
    texts += [
        *edit_chain,
        long_text,
        apply_random_edits(rng, long_text, 90),
        "la " * 500,
        "la " * 9,
    ]
    texts += [None, None, "", "", " \n", "É é", "é é"]
    rng.shuffle(texts)
    docs = list(enumerate(texts, -5))
    return [
        *docs,
        (None, base_text),
        (900, "alone but repeated"),
        (900, "alone but repeated"),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from(["0.5", "0.8", "0.9", "1"]),
    st.sampled_from([(1, 0), (3, 1), (4, 1), (4, 2)]),
    st.integers(1, 200),
    st.randoms(use_true_random=True),
)
def test_sets_at_threshold_share_a_signature_after_pruning(
    threshold, scheme_params, overlap, rng
):
    min_similarity = Fraction(threshold)
    n_differences = int(overlap / min_similarity) - overlap
    # Sampling from a narrow range skews the elements into a few partitions, leaving the rest empty.
    bits = rng.choice([40, 61, 64])
    elements = [rng.getrandbits(bits) | 1 for _ in range(overlap + n_differences)]
    n_left_only = rng.randint(0, n_differences)
    scheme = PartEnum(min_similarity, *scheme_params)

    def get_retained_signatures(subset):
        signatures = scheme.sign(np.sort(np.array(subset, np.uint64)))
        return {
            value
            for _, n_prunable, values in signatures
            for value in sorted(values)[n_prunable:]
        }

    assert get_retained_signatures(
        elements[: overlap + n_left_only]
    ) & get_retained_signatures(elements[n_left_only:])


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (1, 0.5)])
def test_components_and_link_counts_match_brute_force(spark, rows, width, threshold):
    result_df = jaccard_components(create_test_df(spark, rows), width, threshold)
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        brute_force_components(rows, width, threshold)
    )


def test_small_blocks_and_shuffle_joins_match_brute_force(spark, rows, tiny_tasks):
    result_df = jaccard_components(create_test_df(spark, rows), block_shingles=15_000)
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        brute_force_components(rows, 5, 0.8)
    )


def test_keeps_one_document_per_component(spark, rows):
    docs = create_test_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    roots = {root for _, _, root, _ in brute_force_components(rows, 5, 0.8)}
    expected = {row for row in rows if row[0] in roots}
    assert sorted_tuples(row[:2] for row in deduplicated_df.collect()) == sorted_tuples(
        expected
    )


def test_sparse_near_duplicate_cluster_is_connected_with_few_comparisons(
    spark, monkeypatch
):
    rng = random.Random(3)
    base_text = random_text(rng, 110)
    rows = [
        (n, apply_random_edits(rng, base_text, 2 if n % 3 == 0 else 1))
        for n in range(700)
    ]
    original_fn = jaccard._seats_within_teams
    non_core_counts = []

    def record_non_core_count(members_df):
        non_core_counts.append(members_df.filter("NOT in_core").count())
        return original_fn(members_df)

    monkeypatch.setattr(jaccard, "_seats_within_teams", record_non_core_count)
    result_df = jaccard_components(create_test_df(spark, rows), count_links=False)
    assert sorted(result_df.collect()) == [
        row[:3] for row in brute_force_components(rows, 5, 0.8)
    ]
    assert non_core_counts[0] < 0.05 * len(rows)


def test_shuffle_joins_add_no_extra_text_scans(spark, tmp_path, tiny_tasks, plans_run):
    text = random_text(random.Random(4), 60)
    rows = [(1, text), (2, text), (3, f"{text} more"), (4, None), (5, " "), (6, " ")]
    create_test_df(spark, rows).select("doc_id", "text").write.parquet(
        str(tmp_path / "docs")
    )
    deduplicated_df = drop_near_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    # Three scans find the duplicates, and the fourth drops them.
    assert len(re.findall(r"ReadSchema: \S*text:", plans_run(deduplicated_df))) == 4
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 4, 5, 6]


def test_signature_generation_skips_join_when_exact_duplicates_are_rare(
    spark, tiny_tasks, plans_run
):
    rng = random.Random(7)
    texts = [random_text(rng, 80) for _ in range(60)]
    rows = list(enumerate([*texts, texts[0], texts[0], texts[1], f"{texts[1]} more"]))
    result_df = jaccard_components(create_test_df(spark, rows))
    (signature_plan,) = [
        plan for plan in plans_run(result_df).split("== Physical") if " sign(" in plan
    ]
    assert "Join" not in signature_plan
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        brute_force_components(rows, 5, 0.8)
    )


def test_empty_input(spark):
    assert jaccard_components(create_test_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "options", [{"width": 0}, {"threshold": 0}, {"threshold": 1.5}]
)
def test_rejects_invalid_parameters(spark, options):
    with pytest.raises(ValueError):
        jaccard_components(create_test_df(spark, []), **options)


def make_templated_documents(rng, suffix_lengths):
    """Generate texts with a shared 85-word prefix and random suffixes of the given word counts."""
    template = random_text(rng, 85)
    return [
        f"{template} {random_text(rng, n_words, 'bb')}" for n_words in suffix_lengths
    ]


@pytest.fixture
def filtered_seats(monkeypatch):
    original_fn, results = jaccard.prefix_seats, []

    def record_result(*args):
        results.append(original_fn(*args))
        return results[-1]

    monkeypatch.setattr(jaccard, "prefix_seats", record_result)
    return results


@pytest.mark.parametrize("count_links", [True, False])
def test_prefix_filter_has_no_false_negatives(spark, filtered_seats, count_links):
    rng = random.Random(5)
    texts = make_templated_documents(rng, [0, 1, *rng.choices(range(8, 24), k=250)])
    texts += [
        apply_random_edits(rng, text, rng.randint(0, 3))
        for text in rng.choices(texts, k=120)
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (7, texts[7])]
    result_df = jaccard_components(
        create_test_df(spark, rows), block_shingles=20_000, count_links=count_links
    )
    expected = [
        row[: len(result_df.columns)] for row in brute_force_components(rows, 5, 0.8)
    ]
    assert filtered_seats and sorted_tuples(result_df.collect()) == sorted_tuples(
        expected
    )


def test_prefix_filter_limits_candidate_pairs_for_templated_documents(
    spark, filtered_seats
):
    texts = make_templated_documents(random.Random(6), [12] * 600)
    rows = list(enumerate(texts + [f"{text} more" for text in texts[::3]]))
    deduplicated_df = drop_near_duplicates(
        create_test_df(spark, rows), block_shingles=50_000
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {root for _, _, root, _ in brute_force_components(rows, 5, 0.8)}
    )
    side_counts_df = (
        filtered_seats[0].groupBy("left_team", "right_team").pivot("on_right").count()
    )
    assert sum(
        (row["false"] or 0) * (row["true"] or 0) for row in side_counts_df.collect()
    ) < 3 * len(rows)
