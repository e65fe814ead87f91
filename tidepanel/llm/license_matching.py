"""Detect licence passages by sparse TF-IDF cosine similarity between templates and sliding windows.

Terms are word unigrams and bigrams. Template terms are weighted by their IDF over the whole corpus;
any other term is treated as unique and gets the mean of those weights. Windows have the template's
length and may start at any word, so matching is independent of position, line wrapping and comment
markers. Related licences have nearly identical vectors, so a window must also cover most of the
template's distinct terms and contain its required phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tidepanel.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TAG,
    TITLE,
    UNRECOGNISED,
    WHOLE,
    LicenseTemplate,
)
from tidepanel.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    find_sorted,
    map_texts,
    sizes_to_offsets,
    iter_text_slices,
    split_words,
)
from tidepanel.scaling.tasks import sum_arrays

_PASSAGES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "kind": pa.string(),
            "cosine": pa.float64(),
            "coverage": pa.float64(),
            "byte_start": pa.int32(),
            "byte_end": pa.int32(),
            "other_words": pa.int32(),
        }
    )
)
# Matches after an SPDX identifier that is a prefix of another one or part of an AND expression.
_TAG_CONTINUATION_PATTERN = re.compile(
    rb"[-.](?!only|or-later)\w|(-only|-or-later|\+)?\)* +AND\b"
)


class _Passage(NamedTuple):
    """A template match spanning word indices `first` (inclusive) to `last` (exclusive)."""

    license: str
    kind: str
    cosine: float
    coverage: float
    first: int
    last: int


class _Vocabulary:
    """Assigns term IDs to unigrams, then bigrams. Out-of-vocabulary terms map to -1."""

    def __init__(self, words: TokenizedTexts) -> None:
        self._words = words.vocabulary
        bigrams = _pairs(words.codes.astype(np.int64), words.bounds)
        self._pairs = np.unique(bigrams[bigrams >= 0])
        self.count = len(self._words) + len(self._pairs)

    def of(self, words: TokenizedTexts) -> np.ndarray:
        """Return two rows of term IDs: the unigram and the bigram starting at each word."""
        unigrams = words.coded_by(self._words)
        bigrams = _pairs(unigrams, words.bounds)
        both_known = np.flatnonzero(bigrams >= 0)
        bigram_indices = find_sorted(self._pairs, bigrams[both_known])
        bigrams[both_known] = np.where(
            bigram_indices >= 0, bigram_indices + len(self._words), -1
        )
        return np.stack([unigrams, bigrams])

    def present(
        self, term_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, term ID) pairs as two arrays, sorted by text and term."""
        text_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        return np.divmod(
            np.unique((text_indices * self.count + term_ids)[term_ids >= 0]),
            max(self.count, 1),
        )


class _TemplateVector:
    """A template's L2-normalised sparse TF-IDF vector.

    The last entry of the weight and value arrays is for terms outside the template.
    """

    def __init__(
        self, template: LicenseTemplate, vocabulary: _Vocabulary, idf: np.ndarray
    ) -> None:
        term_ids = vocabulary.of(_words([template.text]))
        required_ids = vocabulary.of(_words(template.required))
        self.terms, counts = np.unique(term_ids[term_ids >= 0], return_counts=True)
        weights = idf[self.terms]
        self._license = template.license
        self._kind = template.kind
        self._length = term_ids.shape[1]
        self._required = required_ids[required_ids >= 0]
        self._weights = np.append(weights, weights.mean())
        self._values = np.append(counts * weights, 0) / np.linalg.norm(counts * weights)

    def passages(
        self, term_ids: np.ndarray, threshold: float, coverage: float
    ) -> Iterator[_Passage]:
        """Yield non-overlapping matches in one text's terms, highest similarity first."""
        local_ids = np.stack(
            [find_sorted(self.terms, ngram_ids) for ngram_ids in term_ids]
        )
        window_size = min(self._length, local_ids.shape[1])
        cosines = _window_cosines(local_ids, window_size, self._weights, self._values)
        candidates = np.flatnonzero(cosines >= threshold)
        suppressed = np.zeros(len(cosines), np.bool_)
        for start in candidates[
            np.argsort(-cosines[candidates], kind="stable")
        ].tolist():
            if suppressed[start]:
                continue
            suppressed[max(start - window_size + 1, 0) : start + window_size] = True
            bigrams = local_ids[1, start : start + window_size - 1]
            window_terms = np.unique(
                np.append(local_ids[0, start : start + window_size], bigrams)
            )
            window_coverage = np.count_nonzero(window_terms >= 0) / len(self.terms)
            # Insertions can push a long text's title slightly outside the window.
            padded_window = term_ids[
                :,
                max(start - window_size // 10, 0) : start
                + window_size
                + window_size // 10,
            ]
            if (
                window_coverage >= coverage
                and np.isin(self._required, padded_window).all()
            ):
                first, last = _find_densest_span(bigrams >= 0)
                span = start + first, start + last + 1
                yield _Passage(
                    self._license, self._kind, cosines[start], window_coverage, *span
                )


def match_license_passages(
    corpus: DataFrame,
    templates: Sequence[LicenseTemplate | tuple],
    threshold: float,
    coverage: float,
) -> Column:
    """Return a column of the passages in `corpus.text` that match a licence template.

    A match needs a cosine similarity of at least `threshold` and term coverage of at least
    `coverage`. Overlaps are resolved in favour of a full licence over a notice, then the more
    similar match, then the longer one. Passages are in text order, with "all rights reserved" last.

    `other_words` counts the unmatched words that could state different licence terms: those before
    a full licence or its title, and for a notice all up to the next full licence or title.
    """
    templates = [
        LicenseTemplate(*template)
        for template in templates
        if _words([template[1]]).codes.size
    ]
    vocabulary = _Vocabulary(
        _words(
            [
                text
                for template in templates
                for text in (template.text, *template.required)
            ]
        )
    )
    idf = _compute_idf(corpus, vocabulary)
    vectors = [_TemplateVector(template, vocabulary, idf) for template in templates]
    coverage_weights = np.zeros((vocabulary.count, len(vectors)), np.float32)
    for template_idx, vector in enumerate(vectors):
        coverage_weights[vector.terms, template_idx] = 1 / len(vector.terms)

    def match_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts, NOT_ALPHANUMERIC)
        term_ids = vocabulary.of(words)
        text_indices, present_terms = vocabulary.present(term_ids, words.bounds)
        unique_text_indices, offsets = np.unique(text_indices, return_index=True)
        results = [[] for _ in range(len(texts))]
        for text_idx, text_terms in zip(
            unique_text_indices.tolist(), np.split(present_terms, offsets[1:])
        ):
            # The whole text's coverage of a template is an upper bound for any window's.
            candidates = np.flatnonzero(
                coverage_weights[text_terms].sum(axis=0) >= 0.999 * coverage
            )
            if candidates.size:
                span = slice(*words.bounds[text_idx : text_idx + 2])
                passages = [
                    passage
                    for candidate in candidates
                    for passage in vectors[candidate].passages(
                        term_ids[:, span], threshold, coverage
                    )
                ]
                text_bytes = texts[text_idx].as_buffer().to_pybytes()
                results[text_idx] = _rank_passages(
                    passages, text_bytes, words.starts[span], words.ends[span]
                )
        return pa.array(results, _PASSAGES_TYPE)

    return map_texts(match_batch, _PASSAGES_TYPE, "text")


def _words(texts: Sequence[str]) -> TokenizedTexts:
    return split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)


def _pairs(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Encode the bigram starting at each word; -1 at the end of a text or if a word is unknown."""
    next_codes = np.roll(codes, -1)
    next_codes[bounds[bounds > 0] - 1] = -1
    return np.where((codes >= 0) & (next_codes >= 0), codes << 32 | next_codes, -1)


def _compute_idf(corpus: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        counts = np.zeros(vocabulary.count + 1)
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_text_slices(batch["text"])
        ):
            words = split_words(texts, NOT_ALPHANUMERIC)
            _, present_terms = vocabulary.present(vocabulary.of(words), words.bounds)
            counts += np.append(
                np.bincount(present_terms, minlength=vocabulary.count), len(texts)
            )
        yield 0, counts

    counts = sum_arrays(corpus.select("text"), count_doc_frequencies).get(
        0, np.zeros(vocabulary.count + 1)
    )
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


def _window_cosines(
    term_ids: np.ndarray,
    window_size: int,
    weights: np.ndarray,
    template_vector: np.ndarray,
) -> np.ndarray:
    """Compute the cosine similarity between a template and each sliding window of one text."""
    dot_products = squared_norms = 0
    for ngram_ids, width in (
        (term_ids[0], window_size),
        (term_ids[1, :-1], window_size - 1),
    ):
        if width:
            prefix_sums = np.append(
                0, np.cumsum(weights[ngram_ids] * template_vector[ngram_ids])
            )
            dot_products = dot_products + prefix_sums[width:] - prefix_sums[:-width]
            squared_norms = squared_norms + _window_squared_norms(
                ngram_ids, width, weights
            )
    return np.round(dot_products / np.sqrt(squared_norms), 6)


def _window_squared_norms(
    ngram_ids: np.ndarray, width: int, weights: np.ndarray
) -> np.ndarray:
    """Compute the squared L2 norm of each sliding window's vector.

    Adding or removing a term with `n` other occurrences in the window changes the squared norm by
    (2n + 1) times the term's squared weight.
    """
    positions = np.arange(len(ngram_ids))
    keys = (
        np.where(ngram_ids >= 0, ngram_ids, -1 - positions) * 2 * len(ngram_ids)
        + positions
    )
    sorted_keys = np.sort(keys)
    rank = sorted_keys.searchsorted(keys)
    count_before = rank - sorted_keys.searchsorted(keys - width + 1)
    count_after = sorted_keys.searchsorted(keys + width) - rank - 1
    added = np.cumsum((2 * count_before + 1) * weights[ngram_ids] ** 2)
    removed = np.append(0, np.cumsum((2 * count_after + 1) * weights[ngram_ids] ** 2))
    return added[width - 1 :] - removed[: len(ngram_ids) - width + 1]


def _find_densest_span(matches: np.ndarray) -> tuple[int, int]:
    """Return the span that maximises matches minus mismatches (maximum subarray)."""
    prefix_sums = sizes_to_offsets(np.where(matches, 1, -1))
    end = int((prefix_sums - np.minimum.accumulate(prefix_sums)).argmax())
    return end - int(prefix_sums[end::-1].argmin()), end


def _rank_passages(
    passages: Sequence[_Passage], text: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[tuple]:
    def precedence_key(passage: _Passage) -> tuple:
        is_fallback = passage.license in (UNRECOGNISED, ALL_RIGHTS_RESERVED)
        return (
            is_fallback,
            passage.kind != WHOLE,
            -passage.cosine,
            passage.first - passage.last,
            passage.license,
        )

    selected = []
    is_unmatched = np.ones(len(starts), np.bool_)
    for passage in sorted(passages, key=precedence_key):
        is_partial_tag = passage.kind == TAG and _TAG_CONTINUATION_PATTERN.match(
            text, ends[passage.last - 1]
        )
        if (
            is_unmatched[passage.first : passage.last].mean() > 0.9
            and not is_partial_tag
        ):
            is_unmatched[passage.first : passage.last] = False
            selected.append(passage)

    rows = []
    unmatched_before = sizes_to_offsets(is_unmatched)
    scope_end = len(starts)
    for passage in sorted(selected, key=lambda passage: -passage.first):
        scope_end = passage.first if passage.kind in (WHOLE, TITLE) else scope_end
        rows.append(
            (
                *passage[:4],
                starts[passage.first],
                ends[passage.last - 1],
                unmatched_before[scope_end],
            )
        )
    return sorted(reversed(rows), key=lambda row: row[0] == ALL_RIGHTS_RESERVED)
