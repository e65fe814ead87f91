import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import create_test_df
from tidepanel.llm.cluster_shards import find_medoids, assign_overlapping_shards
from tidepanel.llm.pruned_graph import NO_NODE, build_graph, greedy_search, robust_prune
from tidepanel.llm.vector_dedup import (
    GraphSettings,
    RecallError,
    drop_near_duplicate_vectors,
    link_vectors,
)
from tidepanel.llm.vectors import normalize_rows
from tidepanel.scaling.tasks import create_local_dataframe

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"
SMALL_GRAPH_SETTINGS = GraphSettings(shard_rows=128, sample_rows=512)


def brute_force(rows, threshold=0.98):
    """Return {vec_id: (n_links, component_id)} by comparing all pairs. IDs must be unique."""

    def can_link(vector, label):
        is_finite = all(x is not None and math.isfinite(x) for x in vector or [])
        return label is not None and is_finite and any(vector or [])

    valid_rows = sorted(row[:3] for row in rows if can_link(*row[1:3]))
    max_dim = max(len(vector) for _, vector, _ in valid_rows)
    matrix = np.array(
        [[*vector, *[0.0] * (max_dim - len(vector))] for _, vector, _ in valid_rows]
    )
    norms = np.linalg.norm(matrix, axis=1)
    labels = np.array([row[2] for row in valid_rows])
    adjacency = (matrix @ matrix.T / np.outer(norms, norms) >= threshold) & (
        labels[:, None] == labels
    )
    ids = roots = np.array([row[0] for row in valid_rows])
    while (
        (min_roots := np.where(adjacency, roots, roots.max()).min(axis=1)) != roots
    ).any():
        roots = min_roots
    links_by_id = dict(
        zip(ids.tolist(), zip((adjacency.sum(axis=1) - 1).tolist(), roots.tolist()))
    )
    return {row[0]: (0, row[0]) for row in rows} | links_by_id


def collect_links(result):
    rows = result.rows.collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    assert len({row.vec_id for row in rows}) == len(rows)
    return {row.vec_id: (row.n_links, row.component_id) for row in rows}


def rotate_vectors(rng, vectors, cosine):
    """Normalize each vector and rotate it by arccos(`cosine`) in a random direction."""
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_vector_rows(rng, *matrices):
    vectors = rng.permutation(np.concatenate(matrices)).tolist()
    return [(n, vector, 0) for n, vector in enumerate(vectors)]


def make_near_threshold_pairs(num_pairs):
    rng = np.random.default_rng(13)
    anchors = rng.normal(size=(2 * num_pairs, 32))
    neighbors = rotate_vectors(rng, anchors[:num_pairs], 0.980001), rotate_vectors(
        rng, anchors[num_pairs:], 0.979999
    )
    return make_vector_rows(rng, anchors, *neighbors)


def test_pruning_drops_candidate_occluded_by_selected_neighbor():
    angles = np.array([0, 0.1, 0.11, -0.3, 0.1])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbors = robust_prune(
        points, np.array([0]), np.array([[0, 2, 3, NO_NODE, 1, 1]]), 3
    )
    assert neighbors.tolist() == [[1, 3, NO_NODE]]


@pytest.mark.parametrize("width", [1, 5, 40])
def test_batched_pruning_matches_per_node_reference(width):
    rng = np.random.default_rng(width)
    points = normalize_rows(rng.normal(size=(60, 4))).astype(np.float64)
    candidates = rng.integers(NO_NODE, 60, size=(60, width))
    candidates[0] = NO_NODE

    def reference_prune(node):
        neighbors = []
        distances = np.linalg.norm(points - points[node], axis=1)
        for candidate in sorted(
            set(candidates[node]) - {node, NO_NODE}, key=distances.__getitem__
        ):
            if all(
                1.2 * np.linalg.norm(points[k] - points[candidate])
                > distances[candidate]
                for k in neighbors
            ):
                neighbors.append(candidate)
        return [*neighbors, *[NO_NODE] * 6][:6]

    assert robust_prune(points, np.arange(60), candidates, 6).tolist() == [
        *map(reference_prune, range(60))
    ]


@pytest.mark.parametrize("beam", [1, 4, 200])
def test_batched_greedy_search_matches_per_query_reference(beam):
    points = normalize_rows(np.random.default_rng(beam).normal(size=(120, 8))).astype(
        np.float64
    )
    entry_points = find_medoids(points, 3)
    edges = build_graph(points, entry_points, 5, 4)

    def reference_search(target):
        seen = set(entry_points)
        path = []
        similarities = points @ points[target]
        while True:
            top_candidates = sorted(seen, key=similarities.__getitem__, reverse=True)[
                :beam
            ]
            if not (
                unvisited := [point for point in top_candidates if point not in path]
            ):
                return path
            path.append(unvisited[0])
            seen |= set(edges[unvisited[0]]) - {NO_NODE}

    visited = greedy_search(points, edges, entry_points, np.arange(120), beam)
    assert [row[row != NO_NODE].tolist() for row in visited] == [
        *map(reference_search, range(120))
    ]


def test_greedy_search_from_medoids_reaches_most_points_in_few_steps():
    points = normalize_rows(np.random.default_rng(1).normal(size=(1000, 32)))
    entry_points = find_medoids(points, 8)
    targets = np.arange(1000)
    visited = greedy_search(
        points, build_graph(points, entry_points, 16, 8), entry_points, targets, 16
    )
    assert (visited == targets[:, None]).any(axis=1).mean() > 0.95
    assert (visited != NO_NODE).sum(axis=1).mean() < 30


@pytest.mark.parametrize("shape", ["one direction", "orthogonal", "narrow cone"])
def test_shards_respect_size_limit_and_cover_all_vectors(spark, shape):
    rng = np.random.default_rng(2)
    matrix = {
        "one direction": np.outer(np.arange(1, 901), np.ones(4)),
        "orthogonal": np.eye(300),
        "narrow cone": 1 + rng.normal(size=(900, 256)) * rng.uniform(0.2, 1, (900, 1)),
    }[shape]
    rows = [("a", n, vector) for n, vector in enumerate(matrix.tolist())]
    nodes_df = create_local_dataframe(
        spark, rows, "label string, node long, embedding array<double>"
    )
    shards_pdf = (
        assign_overlapping_shards(nodes_df, 0.98, 64, 2, 256, seed=0)
        .select("shard", "node")
        .toPandas()
    )
    assert shards_pdf.groupby("shard").size().max() <= 64
    assert set(shards_pdf["node"]) == set(range(len(rows))) and len(
        shards_pdf
    ) < 8 * len(rows)


def test_near_threshold_pairs_have_high_recall_and_no_false_positives(spark):
    rows = make_near_threshold_pairs(400)
    result = link_vectors(
        create_test_df(spark, rows, VECTOR_SCHEMA),
        settings=replace(SMALL_GRAPH_SETTINGS, audit_probes=5000),
    )
    actual = collect_links(result)
    expected = brute_force(rows)
    assert all(actual[n] in (expected[n], (0, n)) for n in expected)
    assert result.recall == pytest.approx(
        sum(n_links for n_links, _ in actual.values()) / 800
    )
    assert result.recall >= 0.95


def test_failed_recall_audit_adds_passes_or_raises(spark):
    vectors_df = create_test_df(spark, make_near_threshold_pairs(150), VECTOR_SCHEMA)
    disjoint_settings = replace(
        SMALL_GRAPH_SETTINGS, overlap=1, shard_rows=64, min_recall=0.93
    )
    with pytest.raises(RecallError):
        link_vectors(vectors_df, settings=replace(disjoint_settings, passes=1))
    assert (
        link_vectors(vectors_df, settings=disjoint_settings)
        .rows.where("n_links = 1")
        .count()
        >= 0.93 * 300
    )


def test_clusters_exceeding_shard_size_get_exact_counts_without_materializing_pairs(
    spark, tiny_tasks, pinned
):
    rng = np.random.default_rng(3)
    tight_center, loose_center, bimodal_center = rng.normal(size=(3, 1, 32))
    clusters = [
        rotate_vectors(rng, tight_center.repeat(500, axis=0), 0.998),
        rotate_vectors(
            rng, loose_center.repeat(600, axis=0), rng.uniform(0.987, 0.999, (600, 1))
        ),
        rotate_vectors(
            rng,
            np.vstack(
                [bimodal_center, rotate_vectors(rng, bimodal_center, 0.99)]
            ).repeat(200, axis=0),
            0.99999,
        ),
    ]
    duplicates = clusters[1][:3].repeat(20, axis=0)
    rows = make_vector_rows(rng, *clusters, duplicates, rng.normal(size=(300, 32)))
    assert collect_links(
        link_vectors(
            create_test_df(spark, rows, VECTOR_SCHEMA), settings=SMALL_GRAPH_SETTINGS
        )
    ) == brute_force(rows)
    assert max(df.count() for df in pinned) < 5 * len(rows)


def test_links_in_diffuse_cluster_are_found_after_recall_audit(spark):
    rng = np.random.default_rng(4)
    rows = make_vector_rows(
        rng, rotate_vectors(rng, rng.normal(size=(1, 64)).repeat(1200, axis=0), 0.983)
    )
    expected = brute_force(rows)
    assert 20 < len({root for _, root in expected.values()}) < 1000
    assert (
        collect_links(
            link_vectors(
                create_test_df(spark, rows, VECTOR_SCHEMA),
                settings=SMALL_GRAPH_SETTINGS,
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    chain = [
        [math.cos(0.15 * step), math.sin(0.15 * step), 0.0] for step in range(6, 16)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        *([1.0, invalid] for invalid in (None, math.nan, math.inf)),
    ]
    vectors = [
        [1.0],
        [49.0, 9.0, 3.0, 3.0],
        [1.0, 0.0],
        *chain,
        *invalid_vectors,
        *invalid_vectors,
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(vectors)]
    rows += [(-1, [1.0], 2), (-2, [1.0], None), (-3, [1.0], None), (100, [1.0], 1)]
    extreme_rows = [(200, [1e300, 1e300], 3), (201, [1e-300, 1e-300], 3)]
    duplicate_or_null_id_rows = [rows[0], rows[3], (0, None, 1), (None, [1.0], 1)]
    vectors_df = create_test_df(
        spark, [*rows, *extreme_rows, *duplicate_or_null_id_rows], VECTOR_SCHEMA
    )
    expected = brute_force(rows) | {200: (1, 200), 201: (1, 200)}
    assert expected[1] == (3, 0) and expected[12] == (1, 3)
    assert collect_links(link_vectors(vectors_df)) == expected

    deduplicated_df = drop_near_duplicate_vectors(
        vectors_df.where("vec_id < 0"), within=lit("any label")
    )
    assert deduplicated_df.collect() == vectors_df.where("vec_id = -3").collect()


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [2.0], 1)]])
def test_empty_or_single_row_input_has_no_links(spark, rows):
    result = link_vectors(create_test_df(spark, rows, VECTOR_SCHEMA))
    assert (collect_links(result), result.recall) == (
        {row[0]: (0, row[0]) for row in rows},
        1,
    )
