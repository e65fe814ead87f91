"""Helpers for embeddings as Spark columns and NumPy matrices, shared by the vector operators."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_searchable(vector: Column) -> Column:
    """Check that a vector is non-null and all its components are finite."""
    all_finite = forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return coalesce(all_finite, lit(False))


def to_matrix(lists: pa.Array | pa.ChunkedArray, padding: int = 0) -> np.ndarray:
    """Convert Arrow lists to matrix rows, right-padding shorter ones with `padding`."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.full((len(lists), lengths.max(initial=1)), padding, values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities in double precision. All rows must be non-zero."""
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    shared_dims = min(left.shape[1], right.shape[1])
    products = left[:, :shared_dims] @ right[:, :shared_dims].T
    products /= np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return products


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Return the L2-normalized rows in single precision. Zero rows stay zero."""
    matrix = _rescale_rows(matrix)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two (an exact operation) so that squaring cannot overflow."""
    matrix = matrix.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
