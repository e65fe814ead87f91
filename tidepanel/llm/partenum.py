"""Word shingles and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Two sets of similar size with a high Jaccard similarity have a small Hamming distance. The shingle
hash space is partitioned into groups, and each group into parts; a signature hashes a set's
elements in one subset of a group's parts. A few differences cannot affect every subset of every
group, so similar sets share signatures.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tidepanel.llm.words import WHITE_SPACE, split_words

# Extra groups, beyond the minimum for full recall, let a set skip its most frequent signatures.
_EXTRA_GROUP_RATIO = Fraction(1, 4)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of `width` words, as sorted 64-bit hashes.

    A text shorter than `width` words has one shingle, and a text without words has none.
    """
    words = split_words(texts, WHITE_SPACE)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    # Zero-pad each text so that a short text still produces one complete shingle.
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.bounds[1:], width - 1), 0
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    for text_idx, (word_start, word_end) in enumerate(
        itertools.pairwise(words.bounds.tolist())
    ):
        start = word_start + text_idx * (width - 1)
        num_words = word_end - word_start
        shingles = np.sort(
            hashes[start : start + max(num_words - width + 1, min(num_words, 1))]
        )
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


class Signatures(NamedTuple):
    """A set's signatures in the size band that starts at `band`.

    Similar sets share at least one of `values`, even if each drops its last `spare` signatures
    under any global ordering.
    """

    band: int
    spare: int
    values: np.ndarray


class _SignatureLayout(NamedTuple):
    edges: np.ndarray
    tags: np.ndarray
    always_shared: int


class PartEnum:
    """Signature scheme with no false negatives for Jaccard similarity of at least `threshold`.

    Each group has `parts` parts, and every subset that omits `errors` of them gets a signature.
    """

    def __init__(self, threshold: Fraction, parts: int = 3, errors: int = 1) -> None:
        if not (0 < threshold <= 1 and 0 <= errors < parts):
            raise ValueError("Need 0 < threshold <= 1 and 0 <= errors < parts")
        self._threshold = threshold
        self._parts = parts
        self._errors = errors
        subsets = itertools.combinations(range(parts), parts - errors)
        self._subsets = np.array(
            [[part in subset for part in range(parts)] for subset in subsets], np.uint64
        ).T
        self._bands: dict[int, set[int]] = {}
        self._layouts: dict[int, _SignatureLayout] = {}

    def sign(self, shingles: np.ndarray) -> Iterator[Signatures]:
        """Yield a sorted set's signatures for up to two size bands.

        A similar pair shares a signature in the band of its smaller set.
        """
        if not len(shingles):
            return
        prefix_sums = np.zeros(len(shingles) + 1, np.uint64)
        np.cumsum(shingles, out=prefix_sums[1:])
        for band in self._bands_of(len(shingles)):
            edges, tags, min_shared = self._layout(band)
            edge_sums = prefix_sums[shingles.searchsorted(edges, "right")]
            subset_sums = (edge_sums[1:] - edge_sums[:-1]).reshape(
                -1, self._parts
            ) @ self._subsets
            keep_mask = subset_sums.ravel() != 0
            # Empty subsets give the most frequent signatures, so drop them first.
            spare = min_shared - 1 - (len(keep_mask) - int(np.count_nonzero(keep_mask)))
            if spare < 0:
                keep_mask[np.flatnonzero(~keep_mask)[:-spare]] = True
            yield Signatures(
                band, max(spare, 0), (subset_sums.ravel() + tags)[keep_mask]
            )

    def _bands_of(self, size: int) -> set[int]:
        if size not in self._bands:
            self._bands[size] = {
                self._band(size),
                self._band(math.ceil(size * self._threshold)),
            }
        return self._bands[size]

    def _band(self, size: int) -> int:
        start = 1
        while (end := self._band_end(start)) < size:
            start = end + 1
        return start

    def _band_end(self, start: int) -> int:
        return start * self._threshold.denominator // self._threshold.numerator

    def _layout(self, band: int) -> _SignatureLayout:
        if band not in self._layouts:
            max_differences = math.floor(
                self._band_end(band) * (1 / self._threshold - 1)
            )
            mismatch_threshold = self._errors + 1
            num_groups = (
                math.ceil(
                    (max_differences + 1)
                    * (1 + _EXTRA_GROUP_RATIO)
                    / mismatch_threshold
                )
                + 1
            )
            num_signatures = num_groups * self._subsets.shape[1]
            # Two lower bounds: a group with d differences shares at least `mismatch_threshold` - d
            # signatures, and each difference affects only the subsets that contain its part.
            min_shared = max(
                num_groups * mismatch_threshold - max_differences,
                num_signatures
                - max_differences * math.comb(self._parts - 1, self._errors),
            )
            total_parts = num_groups * self._parts
            edges = np.arange(total_parts + 1, dtype=np.uint64) * np.uint64(
                (2**64 - 1) // total_parts
            )
            edges[-1] = 2**64 - 1
            tags = _splitmix64_finalize(
                np.arange(num_signatures, dtype=np.uint64) + np.uint64(band << 32)
            )
            self._layouts[band] = _SignatureLayout(edges, tags, min_shared)
        return self._layouts[band]


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to each value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
