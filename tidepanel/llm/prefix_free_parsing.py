"""Exact n-gram counting using prefix-free parsing (Boucher et al., 2019).

A window of words is a *trigger* if its hash is divisible by the period. Texts are split into chunks
that run from one trigger through the next, so a repeated passage yields the same chunks regardless
of its position. The distinct chunks and their frequencies form the dictionary. N-grams are counted
over the dictionary, so the cost of counting a passage does not grow with its number of duplicates.

The window is one word shorter than the longest n-gram. An n-gram is assigned to a chunk if it
starts before the closing trigger, and so ends inside that chunk. The rest belong to the next chunk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, rtrim

from tidepanel.functions.stats import zero_if_null
from tidepanel.llm.words import (
    TokenizedTexts,
    concat_ranges,
    sizes_to_offsets,
    iter_text_slices,
    split_words,
)
from tidepanel.scaling.limits import get_shuffle_partitions
from tidepanel.scaling.tasks import pickle_by_value

# N-grams never cross a segment delimiter; a word separator only ends a word.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_SEPARATORS = b" \t"

# Sentinel token that marks the end of a segment within a chunk.
_BREAK = b"\n"
_TO_BREAKS = bytes.maketrans(SEGMENT_DELIMITERS, _BREAK * len(SEGMENT_DELIMITERS))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Target bytes of chunks per counting batch, and of input text per n-gram bucket.
_LOAD_BYTES, _BUCKET_BYTES = 6 * 2**20, 16 * 2**20
_NGRAMS_PER_PACKET = 256
_PACKET_SCHEMA = "lang string, size long, bucket long, frequency long, grams binary"


def build_chunk_dictionary(texts: DataFrame, max_n: int, period: int) -> DataFrame:
    """Return the distinct chunks of `texts` (lang, text) as lang, `chunk` and `frequency`.

    Excluding overlap, a chunk has about `period` lowercase words, each followed by one space.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            source[rows]
            for source in batches
            for rows in iter_text_slices(source["text"])
        ):
            text_indices, chunks = _parse_chunks(batch["text"], max_n - 1, period)
            yield pa.record_batch(
                {"lang": batch["lang"].take(text_indices), "chunk": chunks}
            )

    return (
        texts.mapInArrow(pickle_by_value(parse_partition), "lang string, chunk binary")
        .groupBy("lang", "chunk")
        .agg(count("*").alias("frequency"))
    )


def count_ngrams(
    texts: DataFrame, max_n: int, min_count: int, period: int = 32
) -> DataFrame:
    """Count the n-grams of up to `max_n` words that occur at least `min_count` times in a language.

    The columns are lang, which must not be null, `size`, `phrase` and `count`. Rows of size 0 sum
    to the total word count of their language. `period` does not affect the result.
    """
    if max_n < 2 or period < 1:
        raise ValueError("Need n-grams of at least 2 words, and a period of at least 1")
    (total_bytes,) = texts.agg(zero_if_null(F.sum(octet_length("text")))).first()
    n_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(total_bytes / _BUCKET_BYTES),
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _coalesce_batches(batches):
            yield from _build_ngram_packets(chunks, max_n, n_buckets)

    def aggregate_packets(packets: pa.Table) -> pa.Table:
        return _aggregate_frequent_ngrams(packets, min_count)

    return (
        build_chunk_dictionary(texts, max_n, period)
        .mapInArrow(pickle_by_value(count_partition), _PACKET_SCHEMA)
        .groupBy("bucket", "lang", "size")
        .applyInArrow(
            pickle_by_value(aggregate_packets),
            "lang string, size long, phrase binary, count long",
        )
        .withColumn("phrase", rtrim(col("phrase").cast("string")))
    )


def _parse_chunks(
    texts: pa.Array, window: int, period: int
) -> tuple[np.ndarray, pa.Array]:
    """Return (text indices, chunks), after padding each text with `window` trailing break tokens."""
    padding = _BREAK * window
    normalized = [
        (text.translate(_TO_BREAKS) + padding).replace(_BREAK, b" %b " % _BREAK)
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    words = split_words(pa.array(normalized, pa.large_binary()), WORD_SEPARATORS)
    hashes = words.hashes()
    is_trigger = (
        _hash_windows(hashes, np.arange(len(hashes) - window + 1), window, period) == 0
    )
    is_trigger[words.bounds[:-1]] = is_trigger[words.bounds[1:] - window] = True
    triggers = np.flatnonzero(is_trigger)
    text_indices = words.bounds.searchsorted(triggers, "right") - 1
    start_idx = np.flatnonzero(triggers < words.bounds[text_indices + 1] - window)
    starts = triggers[start_idx]
    sizes = triggers[start_idx + 1] + window - triggers[start_idx]
    return text_indices[start_idx], _concat_words(
        words, concat_ranges(starts, sizes), sizes_to_offsets(sizes)
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in (
        source[rows] for source in batches for rows in iter_text_slices(source["chunk"])
    ):
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= _LOAD_BYTES:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def _build_ngram_packets(
    chunks: pa.RecordBatch, max_n: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the n-grams assigned to `chunks`, weighted by chunk frequency.

    Each distinct n-gram is emitted once. N-grams with the same bucket and `frequency` are packed
    into one row, which reduces the number of shuffled rows by a factor of about 100.
    """
    words = split_words(chunks["chunk"], b" ")
    langs = chunks["lang"].dictionary_encode()
    hashes = words.hashes()
    sizes = np.diff(words.bounds)
    is_break = words.coded_by(pa.array([_BREAK])) == 0
    lang_codes = np.repeat(langs.indices.to_numpy(), sizes)
    weights = np.repeat(chunks["frequency"].to_numpy(), sizes)
    starts = concat_ranges(words.bounds[:-1], sizes - (max_n - 1))
    ngram_ids = lang_codes[starts].astype(np.int64)
    for size in range(1, max_n + 1):
        can_extend = ~is_break[starts + size - 1]
        if not (starts := starts[can_extend]).size:
            return
        extended = (
            ngram_ids[can_extend] * len(words.vocabulary)
            + words.codes[starts + size - 1]
        )
        ngram_ids, distinct = pd.factorize(extended)
        ngram_starts = np.empty_like(distinct)
        counts = np.zeros_like(distinct)
        ngram_starts[ngram_ids] = starts
        np.add.at(counts, ngram_ids, weights[starts])

        keys = np.stack(
            [
                counts,
                lang_codes[ngram_starts],
                _hash_windows(hashes, ngram_starts, size, n_buckets),
            ]
        )
        order = np.lexsort([key.astype(np.min_scalar_type(key.max())) for key in keys])
        keys = keys[:, order]
        is_packet_start = (keys != np.roll(keys, 1, axis=1)).any(axis=0)
        is_packet_start[::_NGRAMS_PER_PACKET] = True
        frequency, lang, bucket = keys[:, is_packet_start]
        positions = (ngram_starts[order, None] + np.arange(size)).ravel()
        packets = {
            "lang": langs.dictionary.take(lang),
            "size": np.full_like(lang, size),
            "bucket": bucket,
            "frequency": frequency,
            "grams": _concat_words(
                words,
                positions,
                np.flatnonzero(np.append(is_packet_start, True)) * size,
            ),
        }
        yield pa.record_batch(packets)


def _aggregate_frequent_ngrams(packets: pa.Table, min_count: int) -> pa.Table:
    """Sum the partial counts of one (bucket, lang, size) group and filter by `min_count`."""
    size = packets["size"][0].as_py()
    packed = packets["grams"]
    data = b"".join(packed.to_pylist())
    ends = (
        np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))[size - 1 :: size] + 1
    )
    ngrams = _to_binary_array(
        pa.py_buffer(data), np.append(0, ends)
    ).dictionary_encode()
    packet_sizes = np.diff(
        ends.searchsorted(
            sizes_to_offsets(pc.binary_length(packed).to_numpy()), "right"
        )
    )
    counts = np.zeros(len(ngrams.dictionary), np.int64)
    np.add.at(
        counts,
        ngrams.indices.to_numpy(),
        np.repeat(packets["frequency"].to_numpy(), packet_sizes),
    )

    def build_table(size: int, phrases: pa.Array, counts: np.ndarray) -> pa.Table:
        lang = pa.repeat(packets["lang"][0], len(counts))
        sizes = np.full_like(counts, size)
        return pa.table(
            {"lang": lang, "size": sizes, "phrase": phrases, "count": counts}
        )

    frequent = np.flatnonzero(counts >= min_count)
    tables = [build_table(size, ngrams.dictionary.take(frequent), counts[frequent])]
    if size == 1:
        tables.append(build_table(0, pa.array([b""]), counts.sum(keepdims=True)))
    return pa.concat_tables(tables)


def _hash_windows(
    hashes: np.ndarray, starts: np.ndarray, size: int, modulus: int
) -> np.ndarray:
    """Combine the `size` word hashes at each start position into one hash in [0, `modulus`)."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(size):
        combined += hashes[starts + offset]
        combined *= _HASH_MULTIPLIER
    return (combined >> np.uint64(32)).astype(np.uint32) % np.uint32(modulus)


def _concat_words(
    words: TokenizedTexts, positions: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Join the words at `positions`, each space-terminated, into one value per range in `bounds`."""
    space, empty = pa.array([b" ", b""], pa.large_binary())
    padded_vocabulary = pc.binary_join_element_wise(words.vocabulary, empty, space)
    _, offsets, data = padded_vocabulary.take(words.codes[positions]).buffers()
    return _to_binary_array(data, np.frombuffer(offsets, np.int64)[bounds])


def _to_binary_array(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), data]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
