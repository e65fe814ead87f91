"""Tokenize Arrow batches of text inside Spark tasks, in slices that bound memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tidepanel.scaling.tasks import pickle_by_value

# Token separators: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SLICE_BYTES = 2 * 2**20
_LOWER_CASE = bytes(range(256)).lower()


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded tokens for a batch of texts, with ASCII letters lowercased.

    Text `i` spans tokens `bounds[i]:bounds[i + 1]`. `codes` are indices into `vocabulary`;
    `starts` and `ends` are byte offsets within each token's source text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def coded_by(self, target_vocabulary: pa.Array) -> np.ndarray:
        """Return each token's index in `target_vocabulary`, or -1 if it is absent."""
        indices = pc.index_in(
            self.vocabulary, value_set=target_vocabulary.cast(pa.large_binary())
        )
        return indices.fill_null(-1).to_numpy().astype(np.int64)[self.codes]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is deterministic across tasks."""
        unique_tokens = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_tokens), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Tokenize texts on any byte in `separators`. Null texts produce no tokens."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    data = b" ".join([b"", *texts.to_pylist(), b""])
    text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    mask_table = bytes(code not in separators for code in range(256))
    token_mask = np.frombuffer(data.translate(mask_table), np.bool_)
    edges = np.flatnonzero(token_mask[1:] != token_mask[:-1])
    starts, ends = edges[::2], edges[1::2]

    buffers = [sizes_to_offsets(ends - starts), data.translate(_LOWER_CASE, separators)]
    tokens = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_starts)
    base = np.repeat(text_starts[:-1], np.diff(bounds))
    return TokenizedTexts(
        tokens.dictionary, tokens.indices.to_numpy(), bounds, starts - base, ends - base
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + sizes[i])`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted `keys`, or -1 if it is absent."""
    if not len(keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[indices] == values, indices, -1)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over slices of whole texts, about 2 MB each, to bound intermediate array sizes."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    slice_starts = np.unique(offsets // _SLICE_BYTES, return_index=True)[1].tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    text_col: Column | str,
) -> Column:
    """Apply `func` to slices of a text column using an Arrow UDF."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        return pa.concat_arrays([pa.array([], return_type), *results])

    return arrow_udf(pickle_by_value(apply_in_slices), from_arrow_type(return_type))(
        text_col
    )
