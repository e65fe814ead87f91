"""Interpolated Kneser-Ney character models (Chen and Goodman, 1999) stored as sorted hash arrays.

Texts are normalised to lower-case letters, with each run of other characters replaced by a space.
Spark counts the n-grams, and NumPy looks up their weights inside the scoring tasks.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, countDistinct, inline, lit, struct, when

from tidepanel.llm.words import find_sorted, sizes_to_offsets, iter_text_slices
from tidepanel.scaling.tasks import pickle_by_value

# In order: sorted n-gram hashes, their discounted probabilities, sorted context hashes, their
# backoff weights, and the alphabet size (the number of distinct characters seen in training).
# The last element of each value array is the default for an unseen key.
NgramModel = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]

_START, _BLANK = 1, ord(" ")
_UNSEEN_CHAR_PROBABILITY = 2.0**-17


class _NgramBatch(NamedTuple):
    """The highest-order n-grams of a batch of texts.

    `hashes` has one row per distinct n-gram, where column k hashes its last k + 1 characters.
    `codes` indexes those rows; text i begins at `starts[i]` and has `lengths[i]` characters.
    `real` is false for the padding n-grams between texts.
    """

    hashes: np.ndarray
    real: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def train_models(sample: DataFrame, order: int) -> dict[str, NgramModel]:
    """Train one model per `lang` in `sample` (lang, text).

    The sample must be bounded, because its n-gram counts are collected to the driver. The highest
    order uses occurrence counts; lower orders use continuation counts (the number of distinct
    characters that precede an n-gram).
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in iter_text_slices(full_batch["text"])
        ):
            for lang in batch["lang"].unique():
                ngrams = _extract_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                )
                hashes = ngrams.hashes[ngrams.real]
                columns = [
                    pa.repeat(lang, len(hashes)),
                    np.bincount(ngrams.codes)[ngrams.real],
                ]
                yield pa.record_batch(
                    [*columns, *hashes.T], ["lang", "seen", *hash_cols]
                )

    hash_cols = [f"last_{length}" for length in range(1, order + 1)]
    schema = ", ".join(
        ["lang string, seen long", *(f"{name} long" for name in hash_cols)]
    )
    entries = [
        struct(
            lit(level).alias("level"),
            col(ngram_col).alias("gram"),
            col(ngram_col).bitwiseXOR(col(hash_cols[0])).alias("context"),
            col(next_order_col).alias("longer"),
        )
        for level, (ngram_col, next_order_col) in enumerate(
            zip(hash_cols, [*hash_cols[1:], hash_cols[-1]])
        )
    ]
    weight = when(col("level") == order - 1, F.sum("seen")).otherwise(
        countDistinct("longer")
    )
    counts = (
        sample.select("lang", "text")
        .mapInArrow(pickle_by_value(count_ngrams), schema)
        .select("lang", "seen", inline(array(*entries)))
        .groupBy("lang", "level", "context", "gram")
        .agg(weight.alias("weight"))
        .toArrow()
        .to_pandas(strings_to_categorical=True)
    )
    return {
        lang: _build_smoothed_model(group)
        for lang, group in counts.groupby("lang", observed=True)
    }


def cross_entropies(
    texts: pa.Array, models: Sequence[NgramModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per character for each text (row) and model (column), and the text lengths."""
    ngrams = _extract_ngrams(texts, order)
    levels = []
    for level in range(order):
        hashes, first_index, inverse = np.unique(
            ngrams.hashes[:, level], return_index=True, return_inverse=True
        )
        suffix_index = (
            levels[-1][3][first_index]
            if levels
            else np.zeros(len(first_index), np.int64)
        )
        levels.append(
            (hashes, hashes ^ ngrams.hashes[first_index, 0], suffix_index, inverse)
        )

    bits = np.empty((len(texts), len(models)))
    for model_index, (
        model_hashes,
        discounted_probs,
        model_contexts,
        backoff,
        _,
    ) in enumerate(models):
        probs = np.array([_UNSEEN_CHAR_PROBABILITY])
        for hashes, contexts, suffix_index, _ in levels:
            backoff_probs = (
                backoff[find_sorted(model_contexts, contexts)] * probs[suffix_index]
            )
            probs = discounted_probs[find_sorted(model_hashes, hashes)] + backoff_probs
        surprisal = -np.log2(probs[levels[-1][3]]) * ngrams.real
        bits[:, model_index] = np.add.reduceat(surprisal[ngrams.codes], ngrams.starts)
    return bits / np.maximum(ngrams.lengths, 1)[:, None], ngrams.lengths


def _build_smoothed_model(counts: pd.DataFrame) -> NgramModel:
    counts = counts.sort_values("gram")
    weight = counts["weight"].to_numpy()
    level = counts["level"].to_numpy()
    # Add one to both counts to keep the discount strictly between 0 and 1 on very small samples.
    n1, n2 = (np.bincount(level, weight == frequency) + 1 for frequency in (1, 2))
    discount = (n1 / (n1 + 2 * n2))[level]
    contexts, context_index = np.unique(
        counts["context"].to_numpy(), return_inverse=True
    )
    context_totals = np.bincount(context_index, weight)
    discounted_probs = (weight - discount) / context_totals[context_index]
    backoff = np.bincount(context_index, discount) / context_totals
    alphabet_size = np.count_nonzero(level == 0)
    return (
        counts["gram"].to_numpy(),
        np.append(discounted_probs, 0),
        contexts,
        np.append(backoff, 1),
        alphabet_size,
    )


def _extract_ngrams(texts: pa.Array, order: int) -> _NgramBatch:
    symbols, lengths = _extract_code_points(texts)
    offsets = sizes_to_offsets(lengths)
    padded = np.insert(symbols, np.repeat(offsets, order - 1), _START).astype(np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(padded, order)[:, ::-1]
    factors = np.cumprod(np.full(order, 0x5851F42D4C957F2D, np.int64))

    window_hashes = windows[:, 0] * factors[0]
    for lag in range(1, order):
        window_hashes ^= windows[:, lag] * factors[lag]
    codes, unique_hashes = pd.factorize(window_hashes, size_hint=2**16)
    window_index = np.empty(len(unique_hashes), np.int64)
    window_index[codes] = np.arange(len(codes))
    unique_windows = windows[window_index]
    hashes = np.bitwise_xor.accumulate(unique_windows * factors, axis=1)
    starts = offsets[:-1] + np.arange(len(lengths)) * (order - 1)
    return _NgramBatch(hashes, unique_windows[:, 0] != _START, codes, starts, lengths)


def _extract_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all words, with a space after each word, and the count per text."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    strings = [text.decode(errors="replace") + " " for text in encoded]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.int32)
    translation_table = np.bincount(code_points).astype(np.int32)
    for code_point in np.flatnonzero(translation_table):
        is_letter = unicodedata.category(chr(code_point))[0] in "LM"
        translation_table[code_point] = (
            ord(chr(code_point).lower()[0]) if is_letter else _BLANK
        )
    symbols = translation_table[code_points]
    keep_mask = symbols != _BLANK
    keep_mask |= np.roll(keep_mask, 1)
    starts = sizes_to_offsets([len(text) for text in strings])[:-1]
    return symbols[keep_mask], np.add.reduceat(keep_mask, starts, dtype=np.int64)
