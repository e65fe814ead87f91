import itertools
import math
import random

import numpy as np
import pytest

from tests.llm.corpus import create_test_df
from tidepanel.llm import approximations, vector_search
from tidepanel.llm.vector_search import (
    EUCLIDEAN,
    INNER_PRODUCT,
    VectorIndex,
    build_index,
    search,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(queries, rows, k, metric):
    def get_distinct_valid_rows(input_rows):
        return {
            (vec_id, tuple(vector))
            for vec_id, vector in input_rows
            if vec_id is not None and vector is not None
            if all(value is not None and math.isfinite(value) for value in vector)
        }

    def score(query, vector):
        pairs = itertools.zip_longest(query, vector, fillvalue=0)
        return sum(
            a * b if metric == INNER_PRODUCT else -((a - b) ** 2) for a, b in pairs
        )

    for query_id, query in sorted(get_distinct_valid_rows(queries)):
        ranked = sorted(
            (-score(query, candidate), n)
            for n, candidate in get_distinct_valid_rows(rows)
            if n != query_id
        )
        yield from (
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:k], 1)
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    vectors = [[rng.randint(-9, 9) for _ in range(6)] for _ in range(200)]
    vectors += [vectors[0]] * 100 + [[0] * 6, [], [50], [1] * 9, None]
    vectors += [[1, 2, invalid] for invalid in (None, math.nan, math.inf, -math.inf)]
    vector_rows = list(enumerate(vectors))
    return [*vector_rows, vector_rows[3], (None, [99] * 6)]


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
@pytest.mark.parametrize(
    ("bits", "block_rows", "batch_rows"), [(1, 40, 10), (6, 8192, 1024)]
)
def test_results_match_brute_force(spark, rows, metric, bits, block_rows, batch_rows):
    queries = rows[::7] + rows[-11:]
    index = build_index(create_test_df(spark, rows, VECTOR_SCHEMA), bits, block_rows)
    actual_df = search(
        index,
        create_test_df(spark, queries, VECTOR_SCHEMA),
        5,
        metric,
        batch_rows=batch_rows,
    )
    assert sorted(actual_df.collect()) == list(
        brute_force_top_k(queries, rows, 5, metric)
    )


def test_scans_only_quantized_cells_and_fetches_few_exact_vectors(
    spark, monkeypatch, tiny_tasks
):
    matrix = np.random.default_rng(1).normal(size=(6000, 32))
    vectors_df = create_test_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    original_fetch = vector_search._fetched
    fetched_dfs = []

    def fetch_spy(*args):
        fetched_dfs.append(original_fetch(*args))
        return fetched_dfs[-1]

    monkeypatch.setattr(vector_search, "_fetched", fetch_spy)
    index = build_index(vectors_df, block_rows=300)
    queries_df = vectors_df.filter("vec_id < 40")
    actual_df = search(index, queries_df, 5, exclude_own_id=False, batch_rows=10)
    expected = np.argsort(-matrix[:40] @ matrix.T)[:, :5]
    assert [
        row.vec_id for row in sorted(actual_df.collect())
    ] == expected.ravel().tolist()
    assert index.cells.columns == ["block", "ids", "marks", "cells"]
    assert sum(df.count() for df in fetched_dfs) < 40 * 20


@pytest.mark.parametrize(
    ("kind", "component"), [("long", 3_840_000_000), ("double", 1e200)]
)
def test_score_overflow_raises(spark, kind, component):
    rows = [(1, [component]), (2, [component]), (3, [1])]
    vectors_df = create_test_df(spark, rows, f"vec_id long, embedding array<{kind}>")
    with pytest.raises(Exception, match="OverflowError: A score does not fit"):
        search(build_index(vectors_df), vectors_df, 2)


def test_saved_index_keeps_integer_scores_exact_beyond_double_precision(
    spark, tmp_path
):
    rows = [(n, [2**30, 1 + n % 4]) for n in range(9)]
    vectors_df = create_test_df(spark, rows, "vec_id long, embedding array<int>")
    for name, df in build_index(vectors_df)._asdict().items():
        df.write.parquet(str(tmp_path / name))
    loaded_dfs = (
        spark.read.parquet(str(tmp_path / name)) for name in VectorIndex._fields
    )
    actual_df = search(VectorIndex(*loaded_dfs), vectors_df, 3)
    assert sorted(actual_df.collect()) == list(
        brute_force_top_k(rows, rows, 3, INNER_PRODUCT)
    )


@pytest.mark.parametrize(
    ("kind", "largest", "stored_bytes"),
    [("long", 127, 1), ("long", 32_767, 2), ("double", 2048, 2), ("double", 2**20, 4)],
)
def test_downcast_queries_score_without_overflow(spark, kind, largest, stored_bytes):
    matrix = np.random.default_rng(2).integers(-largest, largest + 1, size=(50, 8))
    rows = list(enumerate(matrix.tolist()))
    vectors_df = create_test_df(spark, rows, f"vec_id long, embedding array<{kind}>")
    index = build_index(vectors_df)
    (packed,) = approximations.pack(index.vectors.toArrow()).to_pylist()
    assert len(packed["queries"]) // matrix.size == stored_bytes
    actual_df = search(index, vectors_df, 3, EUCLIDEAN)
    assert sorted(actual_df.collect()) == list(
        brute_force_top_k(rows, rows, 3, EUCLIDEAN)
    )


def test_handles_fewer_than_k_vectors_and_empty_inputs(spark):
    vectors_df = create_test_df(spark, [(1, [1.5]), (2, [2.0])], VECTOR_SCHEMA)
    empty_df = create_test_df(spark, [], VECTOR_SCHEMA)
    assert sorted(search(build_index(vectors_df), vectors_df, 5).collect()) == [
        (1, 1, 2, 3.0),
        (2, 1, 1, 3.0),
    ]
    assert (
        search(build_index(vectors_df), vectors_df, 5, exclude_own_id=False).count()
        == 4
    )
    assert (
        search(
            build_index(vectors_df.filter("vec_id = 1")),
            vectors_df.filter("vec_id = 1"),
            5,
        ).count()
        == 0
    )
    assert search(build_index(empty_df), vectors_df, 5).count() == 0
    assert search(build_index(vectors_df), empty_df, 5).count() == 0
