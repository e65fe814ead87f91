import math
import random
import re
import statistics
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from corpus_pipeline import keep_known_languages
from tests.llm.corpus import create_test_df, random_text, sample_rows
from tidepanel.llm.kneser_ney import cross_entropies, train_models
from tidepanel.llm.language import drop_rejected, fit_identifier
from tidepanel.llm.queries import document_languages

TRAINED_LANGUAGES = ["aa", "bb", "cc"]


def char_ngrams(text, order):
    normalized = "".join(f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower()))
    padded = "^" * (order - 1) + normalized
    return [padded[start : start + order] for start in range(len(normalized))]


def reference_cross_entropy(train_texts, text, order):
    counts = {
        order: Counter(
            ngram
            for train_text in train_texts
            for ngram in char_ngrams(train_text, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def estimate_probability(ngram):
        if not ngram:
            return 2**-17
        ngram_counts = counts[len(ngram)]
        n1, n2 = (
            list(ngram_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return estimate_probability(ngram[1:])
        discounted = max(ngram_counts[ngram] - discount, 0)
        return (
            discounted
            + discount * len(context_counts) * estimate_probability(ngram[1:])
        ) / sum(context_counts)

    ngrams = char_ngrams(text, order)
    return -sum(math.log2(estimate_probability(ngram)) for ngram in ngrams) / max(
        len(ngrams), 1
    )


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(6)
    docs = [
        (random_text(rng, rng.randrange(5, 200), lang), lang)
        for lang in TRAINED_LANGUAGES * 40
    ]
    docs += [docs[0]] * 60 + [
        (None, "aa"),
        ("123", "zz"),
        (random_text(rng, 99, "dd"), None),
    ]
    return [(n, *doc) for n, doc in enumerate(docs)]


@pytest.fixture(scope="module")
def identifier(spark, labelled):
    return fit_identifier(create_test_df(spark, labelled))


def collect_predictions(spark, identifier, texts):
    predictions_df = create_test_df(spark, enumerate(texts)).select(
        "doc_id", identifier.predict("text")
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


@pytest.mark.parametrize("order", [2, 4])
def test_cross_entropies_match_reference(spark, order):
    rng = random.Random(order)
    train_texts = [random_text(rng, 30, "cc").title() + ", 12!" for _ in range(6)]
    train_df = create_test_df(
        spark, [(0, text, "cc") for text in train_texts] + [(1, "other", "aa")]
    )
    model = train_models(train_df, order)["cc"]
    texts = [random_text(rng, 20, "cc"), "", "...Ment", random_text(rng, 5, "dd"), "42"]
    actual, _ = cross_entropies(pa.array(texts), [model], order)
    assert actual[:, 0] == pytest.approx(
        [reference_cross_entropy(train_texts, text, order) for text in texts]
    )


def test_identifies_and_accepts_unseen_texts_in_trained_languages(spark, identifier):
    rng = random.Random(7)
    cases = [
        (lang, n_words) for lang in TRAINED_LANGUAGES for n_words in (4, 10, 50, 300)
    ] + [("bb", 400_000)]
    texts = [random_text(rng, n_words, lang) for lang, n_words in cases]
    predictions = collect_predictions(spark, identifier, texts)
    assert identifier.languages == TRAINED_LANGUAGES
    assert [pred.lang_pred for pred in predictions] == [lang for lang, _ in cases]
    assert all(0.9 < pred.score <= 1 and not pred.rejected for pred in predictions)


def test_prediction_uses_full_text(spark, identifier):
    rng = random.Random(8)
    text = f"{random_text(rng, 3000, 'aa')} {random_text(rng, 90_000, 'cc')}"
    assert collect_predictions(spark, identifier, [text])[0].lang_pred == "cc"


def test_rejects_unknown_languages_and_texts_without_letters(spark, identifier):
    rng = random.Random(9)
    texts = [
        random_text(rng, 40, "dd"),
        random_text(rng, 40, "ee"),
        None,
        "",
        "12 + 3 😀",
    ]
    predictions = collect_predictions(spark, identifier, texts)
    assert all(pred.rejected for pred in predictions)
    assert all(pred.lang_pred in TRAINED_LANGUAGES for pred in predictions[:2])
    assert [pred[:3] for pred in predictions[2:]] == [("und", 0.0, None)] * 3

    known_lang_doc = (9, random_text(rng, 40, "aa"), "wrong label")
    docs = create_test_df(spark, [*enumerate(texts), known_lang_doc, known_lang_doc])
    assert (
        drop_rejected(docs, identifier).collect() == docs.filter("doc_id = 9").collect()
    )


@pytest.mark.parametrize("rare_texts", [1, 2, 4, 5, 50])
def test_rejects_unknown_languages_when_a_label_is_rare(
    spark, labelled, tmp_path, rare_texts
):
    rng = random.Random(rare_texts)
    train_ids = [n for n in range(1000, 1100) if zlib.crc32(b"%d" % n) % 5][:rare_texts]
    known_lang_docs = labelled[:120] + [
        (n, random_text(rng, 80, "ee"), "ee") for n in train_ids
    ]
    unknown_lang_docs = [
        (n, random_text(rng, n - 1990, "dd"), None) for n in range(2000, 2020)
    ]
    docs = create_test_df(spark, known_lang_docs + unknown_lang_docs)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    predictions_df = document_languages(spark, str(tmp_path))
    assert {row.doc_id for row in predictions_df.filter("rejected").collect()} == {
        n for n, *_ in unknown_lang_docs
    }
    filtered_df = keep_known_languages(spark, docs, str(tmp_path))
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n, *_ in known_lang_docs
    }


def test_rejects_unknown_languages_with_missing_or_noisy_calibration(spark):
    rng = random.Random(10)
    scripts = ["αβγδε", "אבגדה", "กขคงจ", "あいうえお", "աբգդե"]
    noisy_docs = [
        (n, "".join(rng.choices(f"{alphabet} ", k=400)), "zz")
        for n, alphabet in enumerate(scripts)
    ]
    for extra_docs in ([], noisy_docs):
        identifier = fit_identifier(
            create_test_df(spark, [(9, random_text(rng, 300), "aa"), *extra_docs])
        )
        predictions = collect_predictions(
            spark, identifier, [random_text(rng, 50), random_text(rng, 50, "dd")]
        )
        assert [pred.rejected for pred in predictions] == [False, True]


def test_predictions_and_calibration_match_reference(spark, pinned):
    rng = random.Random(11)
    docs = [
        (n, random_text(rng, 12, lang), lang)
        for n, lang in enumerate(["aa"] * 15 + ["bb"] * 5)
    ]
    identifier = fit_identifier(
        create_test_df(spark, [*docs, (99, random_text(rng, 30, "cc"), "cc")]), 2
    )
    sample = pinned[-1].collect()

    def compute_entropy(text, lang):
        train_texts = [
            row.text for row in sample if row.lang == lang and row.number % 5
        ]
        return reference_cross_entropy(train_texts, text, 2)

    def compute_baseline_entropy(lang):
        held_out = [row for row in sample if row.number % 5 == 0]
        pooled_median = statistics.median(
            compute_entropy(row.text, row.lang) for row in held_out
        )
        lang_texts = [row.text for row in held_out if row.lang == lang]
        n_ngrams = sum(len(char_ngrams(text, 2)) for text in lang_texts)
        lang_median = statistics.median(
            [compute_entropy(text, lang) for text in lang_texts] or [0]
        )
        return (n_ngrams * lang_median + 200 * pooled_median) / (n_ngrams + 200)

    assert identifier.usual_entropy == pytest.approx(
        [compute_baseline_entropy(lang) for lang in TRAINED_LANGUAGES]
    )
    texts = [
        random_text(rng, n_words, lang)
        for lang in (*TRAINED_LANGUAGES, "ee")
        for n_words in (1, 25)
    ]
    for text, pred in zip(texts, collect_predictions(spark, identifier, texts)):
        min_entropy, best_lang = min(
            (compute_entropy(text, lang), lang) for lang in TRAINED_LANGUAGES
        )
        threshold = compute_baseline_entropy(best_lang) + math.sqrt(
            1 + 100 / len(char_ngrams(text, 2))
        )
        assert (pred.lang_pred, pred.rejected) == (best_lang, min_entropy > threshold)


def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, labelled, identifier
):
    sampled_identifier = fit_identifier(
        create_test_df(spark, labelled), sample_bytes=3000
    )
    reordered_identifier = fit_identifier(
        create_test_df(spark, labelled[::-1]).coalesce(1), sample_bytes=3000
    )
    assert sampled_identifier.languages == TRAINED_LANGUAGES
    assert len(sampled_identifier.models.value[0][0]) < len(
        identifier.models.value[0][0]
    )
    texts = [text for _, text, _ in labelled[:9]]
    assert collect_predictions(spark, sampled_identifier, texts) == collect_predictions(
        spark, reordered_identifier, texts
    )


def test_breaks_ties_alphabetically_by_language(spark):
    tied_identifier = fit_identifier(
        create_test_df(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    )
    (pred,) = collect_predictions(spark, tied_identifier, ["words"])
    assert (pred.lang_pred, pred.score, pred.rejected) == ("yy", 0.5, False)


def test_empty_training_set(spark):
    empty_identifier = fit_identifier(create_test_df(spark, []))
    assert collect_predictions(spark, empty_identifier, []) == []
    predictions = collect_predictions(spark, empty_identifier, ["words", None])
    assert predictions == [("und", 0.0, None, False), ("und", 0.0, None, True)]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in sample_rows(sample_dir, "documents")
    }
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)
