"""Check each corpus query against a Python reference on a shared synthetic edge-case dataset."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest

from tests.llm import (
    test_collocations,
    test_decontamination,
    test_jaccard,
    test_packing,
    test_secret_scan,
    test_sharding,
    test_url_filter,
    test_vector_dedup,
    test_vector_search,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    create_test_df,
    random_text,
    sorted_tuples,
)
from tidepanel.llm import queries
from tidepanel.llm.vector_search import INNER_PRODUCT

RNG = random.Random(14)
BENCHMARK_ITEMS = [(n, random_text(RNG, 14)) for n in (9, 10, 100)] + [
    (2, "Odd, short item"),
    (3, None),
]
SECRET = hashlib.sha1(b"made up").hexdigest()


def make_edge_case_documents():
    docs = [
        (random_text(RNG, RNG.randrange(20, 150), lang), lang)
        for lang in ["aa", "bb"] * 40
    ]
    docs += [docs[0]] * 30 + [
        (apply_random_edits(RNG, docs[2][0], 1), "aa") for _ in range(8)
    ]
    docs += [
        (f"{random_text(RNG, 40)} token: '{SECRET}' é AKIA{'Z' * 16}", "aa")
        for _ in range(7)
    ]
    docs += [
        (
            f"{BENCHMARK_ITEMS[0][1]}! {BENCHMARK_ITEMS[2][1].upper()} odd short item {BENCHMARK_ITEMS[1][1]}",
            "aa",
        )
    ]
    docs += [
        (text, lang) for text in (None, "", " \n", "12 34") for lang in ("aa", None)
    ]
    docs += [(random_text(RNG, 40_000, "bb"), None)]
    return [
        (n, *doc, f"s{n % 6}" if n % 11 else None) for n, doc in enumerate(docs, -3)
    ]


def make_edge_case_pages():
    hosts = ["Example.ORG", "a.example.org", "org", "b.com", "xcom", ""]
    paths = ["", "/", "/es/a", "/en/12?x", "/de/#y", "/fr/" + "p" * 9000]
    urls = [
        None,
        "",
        "no scheme",
        *(f"http://{host}{path}" for host in hosts for path in paths),
    ]
    bodies = [None, "", "é" * 500, "x" * 999, random_text(RNG, 30_000)]
    return [(n, url, RNG.choice(bodies)) for n, url in enumerate(urls * 2)]


def make_edge_case_vectors():
    # Multiples of 1/1024 are exact in float32, and most fall between the 1/256 quantization steps.
    vectors = [[RNG.randint(-900, 900) / 1024 for _ in range(4)] for _ in range(190)]
    vectors += [vectors[0]] * 60 + [None, [0.0] * 4, [-1 / 1024] * 4]
    vectors += [[0.5, 0.5, 0.5, invalid] for invalid in (None, math.nan, math.inf)]
    return [(n, vector, n % 2 if n % 9 else None) for n, vector in enumerate(vectors)]


DOCS = make_edge_case_documents()
PAGES = make_edge_case_pages()
VECTORS = make_edge_case_vectors()


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward corpus")
    tables = {
        "documents": (DOCS, DOCUMENT_SCHEMA),
        "benchmark": (BENCHMARK_ITEMS * 2, "item_id long, text string"),
        "pages": (PAGES, "page_id long, url string, html string"),
        "embeddings": (VECTORS, "vec_id long, embedding array<float>, label int"),
    }
    for name, (rows, schema) in tables.items():
        create_test_df(spark, rows, schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return lambda query: query(spark, str(data_dir)).collect()


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def test_document_shards(run):
    actual = run(queries.document_shards)
    texts = {n: (text or "").encode() for n, text, *_ in DOCS}
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "bytes") for n, text in texts.items()
    ]
    assert sorted_tuples(row[:4] for row in actual) == sorted_tuples(expected)
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )
    assert {row.shard for row in actual} == set(range(8))
    test_sharding.assert_contiguous_slots(actual)


def test_similar_documents(run):
    expected = test_jaccard.brute_force_components([doc[:2] for doc in DOCS], 3, 0.9)
    assert sorted_tuples(run(queries.similar_documents)) == sorted_tuples(
        row[:3] for row in expected
    )


def test_packed_sequences(run):
    test_packing.assert_valid_packing(run(queries.packed_sequences), DOCS, 1024)


def test_url_verdicts(run):
    assert sorted_tuples(run(queries.url_verdicts)) == sorted_tuples(
        (n, *test_url_filter.brute_force_verdict(url, queries.URL_RULES, "allow"))
        for n, url, _ in PAGES
    )


def test_document_secrets(run):
    def expected_row(doc_id, text):
        spans = test_secret_scan.reference_spans(text, whole_matches=True)
        counts = Counter(kind for kind, _, _ in spans)
        digest = sha256(":".join(map(str, span)) for span in spans)
        return doc_id, counts["assign"], counts["access"], counts["hex"], digest

    actual = run(queries.document_secrets)
    assert sorted_tuples(row[:5] for row in actual) == sorted_tuples(
        expected_row(*doc[:2]) for doc in DOCS
    )


def test_document_languages(run):
    def expected_row(doc_id, text, lang, _):
        has_letter = any(map(str.isalpha, text or ""))
        return (
            doc_id,
            zlib.crc32(b"%d" % doc_id) % 5 == 0,
            (lang or "bb") if has_letter else "und",
        )

    actual = run(queries.document_languages)
    assert sorted_tuples(row[:3] for row in actual) == sorted_tuples(
        expected_row(*doc) for doc in DOCS
    )
    assert all(0 <= row.score <= 1 for row in actual)


def test_nearest_embeddings(run):
    quantized_rows = [
        (n, [math.floor(256 * x) for x in vector])
        for n, vector, _ in VECTORS
        if vector and all(x is not None and math.isfinite(x) for x in vector)
    ]
    query_rows = [row for row in quantized_rows if row[0] % 50 == 0]
    expected = test_vector_search.brute_force_top_k(
        query_rows, quantized_rows, 5, INNER_PRODUCT
    )
    assert sorted(run(queries.nearest_embeddings)) == list(expected)


def test_archived_pages(run):
    def expected_row(page_id, _, html):
        payload = (html or "").encode()
        canonical_id = max(n for n, _, other in PAGES if other == html)
        record_fields = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and canonical_id != page_id
            else ("response", None)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *record_fields,
            None,
        )

    assert sorted_tuples(run(queries.archived_pages)) == sorted_tuples(
        expected_row(*page) for page in PAGES
    )


def test_benchmark_leaks(run):
    def expected_row(doc_id, text):
        count, matches, item_ids = test_decontamination.brute_force_matches(
            text, BENCHMARK_ITEMS
        )
        return (
            doc_id,
            count,
            len(matches),
            len(item_ids),
            sha256(item_ids),
            bool(matches),
        )

    assert sorted_tuples(run(queries.benchmark_leaks)) == sorted_tuples(
        expected_row(*doc[:2]) for doc in DOCS
    )


def test_language_collocations(run):
    expected = test_collocations.brute_force_collocations(DOCS)
    assert sorted_tuples(run(queries.language_collocations)) == sorted_tuples(expected)


def test_similar_embeddings(run):
    actual = {
        row.vec_id: (row.n_links, row.component_id)
        for row in run(queries.similar_embeddings)
    }
    assert actual == test_vector_dedup.brute_force(VECTORS)
