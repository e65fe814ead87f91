"""Quantization, score bounds and exact scoring for vector-approximation file (VA-file) search."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tidepanel.llm.vectors import to_matrix

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

# A candidate is a slot range in one block. Rows with zero slots hold a query's top-k lower bounds.
CANDIDATE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["query", "block", "slot", "slots"], pa.int64()),
        "bound": pa.float64(),
    }
)

_QUERIES_PER_SCAN = 64
# Relative tolerance used to widen the bounds; well above any floating-point rounding error.
_BOUND_TOLERANCE = 1e-12
# If a block's candidates exceed 4 * k by more than this, emit the whole block as one candidate.
_LISTED = 64


def quantize_block(block: pa.Table, bits: int) -> pa.Table:
    """Quantize a block into a single row of ids, bin edges and cell indices, ordered by slot."""
    block = block.sort_by("slot")
    vectors = to_matrix(block["embedding"])
    bin_edges = np.quantile(
        vectors, np.linspace(0, 1, 2**bits + 1), axis=0, method="nearest"
    )
    cells = np.empty(vectors.shape, np.uint8)
    for dimension, column in enumerate(vectors.T):
        cells[:, dimension] = bin_edges[1:-1, dimension].searchsorted(column)
    return _serialize_block(block, marks=bin_edges.astype(np.float64), cells=cells)


def pack(batch: pa.Table) -> pa.Table:
    """Serialize a query batch into a single row of ids and vectors, ordered by slot."""
    batch = batch.sort_by("slot")
    return _serialize_block(
        batch, queries=_downcast_lossless(to_matrix(batch["embedding"]))
    )


def scan_candidates(
    blocks: pa.Table, batch: pa.Table, k: int, metric: str, exclude_own_id: bool
) -> pa.Table:
    """Scan quantized blocks for a packed query batch and return `CANDIDATE_SCHEMA` rows.

    A query's pruning threshold is the k-th highest lower bound seen so far across blocks. Only
    vectors whose upper bound (the `bound` column) meets the threshold remain candidates.
    """
    if not len(batch):
        return CANDIDATE_SCHEMA.empty_table()
    query_ids, queries = (_load(batch[name][0]) for name in ("ids", "queries"))
    top_lower = np.full((len(queries), k), -np.inf)
    candidates = CANDIDATE_SCHEMA.empty_table()
    for block, *arrays in zip(
        *blocks.select(["block", "ids", "marks", "cells"]).columns
    ):
        ids, bin_edges, cells = map(_load, arrays)
        dimensions = np.arange(cells.shape[1])
        centres = ((bin_edges[1:] + bin_edges[:-1]) / 2)[cells, dimensions]
        radii = ((bin_edges[1:] - bin_edges[:-1]) / 2)[cells, dimensions]
        tables = [candidates]
        for query_indices, lower, upper in _score_bounds(
            queries, centres, radii, metric
        ):
            if exclude_own_id:
                _mask_pairs(query_ids[query_indices, None] == ids, lower, upper)
            top_lower[query_indices] = _top_k_scores(
                np.hstack([top_lower[query_indices], lower]), k
            )
            is_candidate = upper >= top_lower[query_indices, :1]
            use_full_block = is_candidate.sum(axis=1) > 4 * k + _LISTED
            rows, slots = np.nonzero(is_candidate & ~use_full_block[:, None])
            tables.append(
                _build_candidate_table(
                    query_indices[rows], block.as_py(), slots, 1, upper[rows, slots]
                )
            )
            max_upper = np.nanmax(upper[use_full_block], axis=1)
            tables.append(
                _build_candidate_table(
                    query_indices[use_full_block], block.as_py(), 0, len(ids), max_upper
                )
            )
        candidates = pa.concat_tables(tables).combine_chunks()
        candidates = candidates.filter(
            candidates["bound"].to_numpy()
            >= top_lower[candidates["query"].to_numpy(), 0]
        )
    all_query_indices = np.repeat(np.arange(len(queries)), k)
    return pa.concat_tables(
        [
            candidates,
            _build_candidate_table(all_query_indices, 0, 0, 0, top_lower.ravel()),
        ]
    )


def score(
    requests: pa.Table, fetched: pa.Table, k: int, metric: str, exclude_own_id: bool
) -> pa.Table:
    """Return the `vec_id` and exact `score` of the top `k` fetched vectors for each request.

    Empty `slots` selects all fetched vectors. Raises `OverflowError` if a score overflows.
    """
    fetched = fetched.sort_by("slot")
    queries, vectors = _pad_to_same_width(
        to_matrix(requests["vector"]), to_matrix(fetched["embedding"])
    )
    slots = fetched["slot"].to_numpy()
    ids = fetched["vec_id"].to_numpy()
    query_ids = requests["query_id"].to_numpy()
    candidate_rows = [
        slots.searchsorted(requested) for requested in requests["slots"].to_pylist()
    ]
    full_scan_indices = np.flatnonzero([not len(rows) for rows in candidate_rows])
    for query_indices, lower, upper in _score_bounds(
        queries[full_scan_indices], vectors, np.zeros(vectors.shape), metric
    ):
        if exclude_own_id:
            _mask_pairs(
                query_ids[full_scan_indices[query_indices], None] == ids, lower, upper
            )
        for request_index, is_candidate in zip(
            full_scan_indices[query_indices], upper >= _top_k_scores(lower, k)[:, :1]
        ):
            candidate_rows[request_index] = np.flatnonzero(is_candidate)

    matches = []
    for request_index, rows in enumerate(candidate_rows):
        scores = _exact_scores(queries[request_index], vectors[rows], metric)
        top_k = np.lexsort([-rows, scores])[-k:]
        matches.append(
            (np.full(len(top_k), request_index), ids[rows[top_k]], scores[top_k])
        )
    request_indices, vec_ids, scores = map(np.concatenate, zip(*matches))
    result = requests.select(["batch", "query", "query_id"]).take(request_indices)
    return result.append_column("vec_id", [vec_ids]).append_column("score", [scores])


def _exact_scores(query: np.ndarray, vectors: np.ndarray, metric: str) -> np.ndarray:
    def compute_scores(query: np.ndarray) -> np.ndarray:
        terms = (
            vectors * query if metric == INNER_PRODUCT else -((vectors - query) ** 2)
        )
        # Sum left to right so that equal vectors get identical scores regardless of padding.
        return terms.cumsum(axis=1)[:, -1]

    # Integer overflow wraps by multiples of 2 ** 64, so a floating-point estimate can detect it.
    scores = compute_scores(query)
    if (np.abs(compute_scores(query.astype(np.float64)) - scores) > 2.0**62).any():
        raise OverflowError(
            "A score does not fit 64 bits; search these vectors as doubles"
        )
    return scores


def _score_bounds(
    queries: np.ndarray, centres: np.ndarray, radii: np.ndarray, metric: str
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices and their lower and upper score bounds per bounding box, in chunks."""
    queries, centres, radii = _pad_to_same_width(
        queries, centres.astype(np.float64), radii
    )
    radii = radii + _BOUND_TOLERANCE * (np.abs(centres) + radii)
    if metric == EUCLIDEAN:
        centre_sq_norms = (centres**2).sum(axis=1)
        radius_norms = np.linalg.norm(radii, axis=1)
    for start in range(0, len(queries), _QUERIES_PER_SCAN):
        chunk = queries[start : start + _QUERIES_PER_SCAN].astype(np.float64)
        products = chunk @ centres.T
        if metric == INNER_PRODUCT:
            margin = np.abs(chunk) @ radii.T
            lower = products - margin
            upper = products + margin
        else:
            sq_norm_sums = (chunk**2).sum(axis=1)[:, None] + centre_sq_norms
            min_distance = (
                np.sqrt(
                    np.maximum(sq_norm_sums * (1 - _BOUND_TOLERANCE) - 2 * products, 0)
                )
                - radius_norms
            )
            max_distance = (
                np.sqrt(sq_norm_sums * (1 + _BOUND_TOLERANCE) - 2 * products)
                + radius_norms
            )
            lower = -(max_distance**2)
            upper = -(np.maximum(min_distance, 0) ** 2)
        if not np.isfinite([lower.min(), upper.max()]).all():
            raise OverflowError("A score does not fit a double")
        yield np.arange(start, start + len(chunk)), lower, upper


def _mask_pairs(mask: np.ndarray, lower: np.ndarray, upper: np.ndarray) -> None:
    """Set bounds in place so that masked pairs neither raise nor meet a pruning threshold."""
    lower[mask], upper[mask] = -np.inf, np.nan


def _top_k_scores(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the `k` highest scores in each row, with the k-th highest first."""
    return np.partition(scores, -k, axis=1)[:, -k:]


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])]) for matrix in matrices
    ]


def _build_candidate_table(*columns: np.ndarray | int) -> pa.Table:
    return pa.table(
        list(map(np.array, np.broadcast_arrays(*columns))), schema=CANDIDATE_SCHEMA
    )


def _downcast_lossless(matrix: np.ndarray) -> np.ndarray:
    """Cast the matrix to the smallest dtype that represents all its values exactly."""
    dtypes = (
        (np.int8, np.int16, np.int32)
        if matrix.dtype.kind == "i"
        else (np.float16, np.float32)
    )
    with np.errstate(over="ignore"):
        return next(
            (
                downcast
                for downcast in map(matrix.astype, dtypes)
                if (downcast == matrix).all()
            ),
            matrix,
        )


def _serialize_block(rows: pa.Table, **arrays: np.ndarray) -> pa.Table:
    """Build one row with `block`, plus `ids` and `arrays` as .npy bytes to keep dtype and shape."""
    row = {"block": rows["block"][:1]}
    for name, array in {"ids": rows["vec_id"].to_numpy(), **arrays}.items():
        np.save(buffer := io.BytesIO(), array)
        row[name] = [buffer.getvalue()]
    return pa.table(row)


def _load(cell: pa.Scalar) -> np.ndarray:
    return np.load(io.BytesIO(cell.as_py()))
