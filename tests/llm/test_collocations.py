import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tests.llm.corpus import ascii_lower, create_test_df, random_text, sorted_tuples
from tidepanel.llm.collocations import mine_collocations, score_phrases
from tidepanel.llm.prefix_free_parsing import build_chunk_dictionary, count_ngrams
from tidepanel.scaling.tasks import create_local_dataframe


def reference_ngram_counts(docs, longest):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in docs:
        for segment in re.split(r"[.,;:!?\n-\r]", ascii_lower(text)):
            words = re.findall(r"[^ \t]+", segment)
            for size in range(1, longest + 1):
                ngrams = zip(*(words[offset:] for offset in range(size)))
                counts["und" if lang is None else lang].update(ngrams)
    return counts


def brute_force_collocations(
    docs, longest=3, min_count=10, absorbing_percent=50, top=2000
):
    for lang, freq in reference_ngram_counts(docs, longest).items():
        candidates = {
            ngram
            for ngram, count in freq.items()
            if len(ngram) > 1 and count >= min_count
        }
        subsumed = {
            subgram
            for ngram in candidates
            for size in range(2, len(ngram))
            for subgram in zip(*(ngram[offset:] for offset in range(size)))
            if 100 * freq[ngram] >= absorbing_percent * freq[subgram]
        }
        n_words, rows = (
            sum(count for ngram, count in freq.items() if len(ngram) == 1),
            [],
        )
        for ngram in candidates - subsumed:
            splits = [
                (k, freq[ngram[:k]], freq[ngram[k:]]) for k in range(1, len(ngram))
            ]
            score, _, *split_counts = min(
                (10**6 * freq[ngram] ** 2 // (x * y), k, x, y) for k, x, y in splits
            )
            rows.append((" ".join(ngram), freq[ngram], *split_counts, n_words, score))
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(rows[:top], 1))


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(12)
    words = [
        "New",
        "york",
        "city",
        "É",
        "é",
        "ｚ",
        "😀",
        "a\x00b",
        "x\xa0y",
        "-",
        "\x01",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        "\n",
        "\r\n",
        "?!",
        "\v",
        " ; ",
        ":",
        "\f",
    ]

    def make_text(n_words):
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(n_words)
        )

    texts = [make_text(rng.randrange(80)) for _ in range(90)]
    texts += [
        f"{make_text(3)} {texts[0]} kalo mi nu pe {make_text(2)}" for _ in range(40)
    ]
    texts += [
        None,
        "",
        " \t",
        "...",
        "one",
        "two words",
        "ha " * 5000,
        make_text(60_000),
    ]
    rows = [
        (n, text, rng.choice(["aa", "bb", "und", None])) for n, text in enumerate(texts)
    ]
    return [*rows, *[rows[5]] * 12, (None, "no id " * 12, ""), (1, None, "wordless")]


@pytest.mark.parametrize(
    ("longest", "period"), [(2, 1), (3, 2), (3, 32), (5, 5), (3, 10**6)]
)
def test_ngram_counts_match_reference_for_any_period(spark, docs, longest, period):
    texts_df = (
        create_test_df(spark, docs).select("lang", "text").fillna({"lang": "und"})
    )
    actual = (
        count_ngrams(texts_df, longest, 1, period)
        .filter("size > 0")
        .toArrow()
        .to_pylist()
    )
    assert sorted_tuples(row.values() for row in actual) == sorted_tuples(
        (lang, len(ngram), " ".join(ngram), count)
        for lang, counts in reference_ngram_counts(docs, longest).items()
        for ngram, count in counts.items()
    )


def test_collocations_match_brute_force(spark, docs):
    actual = mine_collocations(create_test_df(spark, docs)).collect()
    assert len(actual) > 500 and sorted_tuples(actual) == sorted_tuples(
        brute_force_collocations(docs)
    )


def test_custom_limits_match_brute_force_on_large_table_code_paths(
    spark, docs, tiny_tasks
):
    limits = {"longest": 4, "min_count": 3, "absorbing_percent": 20, "top": 40}
    actual = mine_collocations(create_test_df(spark, docs[:135]), **limits).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        brute_force_collocations(docs[:135], **limits)
    )


def test_chunk_dictionary_deduplicates_repeated_passages(spark):
    rng = random.Random(13)
    passage = random_text(rng, 2000)
    docs = [
        (n, f"{random_text(rng, n)} {passage} {random_text(rng, 3)}", "aa")
        for n in range(40)
    ]
    dictionary_df = build_chunk_dictionary(
        create_test_df(spark, docs).select("lang", "text"), 3, 16
    )
    stored_chars, max_frequency = dictionary_df.agg(
        F.sum(length("chunk")), F.max("frequency")
    ).first()
    assert max_frequency >= 40 and stored_chars < 0.1 * sum(
        len(text) for _, text, _ in docs
    )


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 3 * 10**15
    rows = [
        (1, "x", large_count),
        (1, "y", large_count + 1),
        (2, "x y", large_count),
        (2, "x x", large_count),
    ]
    counts_df = create_local_dataframe(
        spark, rows, "size long, phrase string, count long"
    )
    scored_df = score_phrases(counts_df.withColumn("lang", lit("aa")), 50)
    assert dict(scored_df.select("phrase", "score").collect()) == {
        "x y": 999_999,
        "x x": 1_000_000,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "rare words", "aa")]])
def test_no_candidates(spark, rows):
    assert mine_collocations(create_test_df(spark, rows)).collect() == []
