"""A proximity graph with robust pruning over one shard of unit vectors (Subramanya et al., 2019).

The graph is stored as a matrix with one adjacency list per point, padded with -1. Searches are
batched and advance in lockstep, so each hop is one vectorized operation.
"""

from __future__ import annotations

import functools
import math

import numpy as np

NO_NODE = -1

# Prune a candidate if it is this many times closer to a selected neighbour than to the source point.
_ALPHA = 1.2
# Total vector components per search or pruning batch, which bounds memory usage.
_COMPONENTS_PER_BATCH = 2**15


def build_graph(
    points: np.ndarray, medoids: np.ndarray, degree: int, beam_width: int
) -> np.ndarray:
    """Build the graph by inserting the points, which must be in random order, in doubling batches.

    Points in the same batch are not candidates for each other, so one of two near-duplicates may
    end up with a low in-degree. Such points are reinserted once.
    """

    def insert_batch(edges: np.ndarray, batch: np.ndarray) -> np.ndarray:
        new_edges = edges.copy()
        for nodes in _split_into_batches(batch, points):
            visited = greedy_search(points, edges, medoids, nodes, beam_width)
            new_edges[nodes] = robust_prune(
                points, nodes, np.hstack([visited, edges[nodes]]), degree
            )
        return _add_reverse_edges(points, new_edges, batch)

    n_points = len(points)
    batches = np.split(
        np.arange(n_points), degree << np.arange((n_points // degree).bit_length())
    )
    edges = functools.reduce(
        insert_batch, batches, np.full((n_points, degree), NO_NODE)
    )
    in_degree = np.bincount(edges[edges != NO_NODE], minlength=n_points)
    return insert_batch(edges, np.flatnonzero(2 * in_degree < degree))


def range_search(
    points: np.ndarray,
    edges: np.ndarray,
    medoids: np.ndarray,
    threshold: float,
    beam_width: int,
    max_beam_width: int,
) -> np.ndarray:
    """Return a square boolean matrix of the matches found with cosine similarity >= `threshold`.

    A search is retried with double the beam width while its matches fill over half the beam, or it
    has not reached its own query point. Beyond `max_beam_width`, unresolved searches fall back to
    a brute-force scan of the shard.
    """
    matches = np.zeros((len(points), len(points) + 1), np.bool_)
    pending = np.arange(len(points))
    while beam_width <= max_beam_width:
        for batch in _split_into_batches(pending, points):
            visited = greedy_search(points, edges, medoids, batch, beam_width)
            matches[batch[:, None], visited] |= (
                _similarities(points, batch, visited) >= threshold
            )
        pending = pending[
            (2 * matches[pending].sum(axis=1) > beam_width) | ~matches[pending, pending]
        ]
        beam_width *= 2
    matches[pending, :-1] = points[pending] @ points.T >= threshold
    return matches[:, :-1]


def greedy_search(
    points: np.ndarray,
    edges: np.ndarray,
    medoids: np.ndarray,
    targets: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run a best-first search from the medoids to each target and return the expanded points.

    A search ends once the `beam_width` closest points it has seen are all expanded.
    """
    # Flattened mask with one row per search. The first slot of each row is reserved for padding.
    stride = len(points) + 1
    seen = np.zeros(len(targets) * stride, np.bool_)
    search_ids = np.arange(len(targets))
    # Beam state: `scores` holds the similarities and `frontier` the points not yet expanded.
    frontier, scores = np.empty((len(search_ids), 0), int), np.empty(
        (len(search_ids), 0), np.float32
    )
    candidates = np.tile(medoids, (len(search_ids), 1))
    hops = []
    while search_ids.size:
        seen_idx = candidates + (search_ids * stride + 1)[:, None]
        np.putmask(candidates, seen.take(seen_idx), NO_NODE)
        seen[seen_idx] = True
        new_scores = _similarities(points, targets.take(search_ids), candidates)
        scores = np.concatenate([scores, new_scores], axis=1)
        top_idx = (-scores).argsort(axis=1)[:, :beam_width] + _row_offsets(scores)[
            :, None
        ]
        frontier = np.concatenate([frontier, candidates], axis=1).take(top_idx)
        nearest_idx = (frontier != NO_NODE).argmax(axis=1) + _row_offsets(frontier)
        expanded = frontier.take(nearest_idx)
        frontier.put(nearest_idx, NO_NODE)
        hops.append(np.full(len(targets), NO_NODE))
        hops[-1][search_ids] = expanded

        active = np.flatnonzero(expanded != NO_NODE)
        search_ids, frontier, top_idx = (
            state.take(active, axis=0) for state in (search_ids, frontier, top_idx)
        )
        scores = scores.take(top_idx)
        candidates = edges.take(expanded.take(active), axis=0)
    return np.column_stack(hops)


def robust_prune(
    points: np.ndarray, sources: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select up to `degree` neighbours per source, nearest first, pruning occluded candidates."""
    candidates = np.where(candidates == sources[:, None], NO_NODE, candidates)
    distances = 1 - _similarities(points, sources, candidates)
    order = distances.argsort(axis=1, kind="stable") + _row_offsets(distances)[:, None]
    order = order[:, : np.isfinite(distances).sum(axis=1).max(initial=1)]
    candidates = candidates.take(order)
    distances = distances.take(order)

    # For each candidate, mark which others survive pruning if it is selected. The copy stops NumPy
    # from using its symmetric product, which is much slower on matrices this small.
    vectors = points.take(candidates, axis=0)
    survives = (
        vectors @ vectors.transpose(0, 2, 1).copy()
        < 1 - distances[:, None, :] / _ALPHA**2
    )
    survives = survives.reshape(candidates.size, -1)
    offsets = _row_offsets(candidates)
    is_eligible = candidates != NO_NODE
    selected = np.full((len(sources), degree), NO_NODE)
    for slot in range(min(degree, candidates.shape[1])):
        nearest_idx = is_eligible.argmax(axis=1) + offsets
        selected[:, slot] = np.where(
            is_eligible.take(nearest_idx), candidates.take(nearest_idx), NO_NODE
        )
        is_eligible &= survives.take(nearest_idx, axis=0) & (
            candidates != selected[:, slot, None]
        )
    return selected


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, inserted: np.ndarray
) -> np.ndarray:
    """Add reverse edges to the inserted points, pruning lists that exceed the maximum degree."""
    degree = edges.shape[1]
    adjacency = np.zeros((len(points) + 1, len(points) + 1), np.bool_)
    adjacency[edges[inserted], inserted[:, None]] = True
    adjacency[np.arange(len(points))[:, None], edges] = True
    adjacency[NO_NODE], adjacency[:, NO_NODE] = False, False
    sources, targets = np.divmod(np.flatnonzero(adjacency), len(adjacency))
    out_degree = np.bincount(sources, minlength=len(points))
    neighbours = np.full((len(points), max(degree, out_degree.max())), NO_NODE)
    neighbours[np.arange(neighbours.shape[1]) < out_degree[:, None]] = targets

    overflowing = np.flatnonzero(out_degree > degree)
    # Prune lists of similar length together to limit the work wasted on padding.
    widths = degree + 4 ** np.ceil(
        np.log2(out_degree[overflowing] - degree + 1) / 2
    ).astype(int)
    for width in np.unique(widths):
        for batch in _split_into_batches(overflowing[widths == width], points):
            neighbours[batch, :degree] = robust_prune(
                points, batch, neighbours[batch, :width], degree
            )
    return neighbours[:, :degree]


def _similarities(
    points: np.ndarray, sources: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return each source's cosine similarities to its row of `candidates`, with -inf for padding."""
    scores = (
        points.take(candidates, axis=0) @ points.take(sources, axis=0)[:, :, None]
    )[:, :, 0]
    np.putmask(scores, candidates == NO_NODE, -np.inf)
    return scores


def _row_offsets(matrix: np.ndarray) -> np.ndarray:
    """Return each row's offset in the flattened matrix. Flat indexing is much faster than 2-D."""
    return np.arange(len(matrix)) * matrix.shape[1]


def _split_into_batches(nodes: np.ndarray, points: np.ndarray) -> list[np.ndarray]:
    batch_size = math.ceil(_COMPONENTS_PER_BATCH / points.shape[1])
    return [
        nodes[start : start + batch_size] for start in range(0, len(nodes), batch_size)
    ]
