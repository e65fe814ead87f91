"""Best-fit bin packing of documents into training sequences, with conflict constraints.

A document is split only if it is longer than a sequence (Ding et al., 2024). No sequence contains
two documents from the same duplicate cluster, or more than a given number from one source.
Documents are hash-partitioned into pools of bounded size, which distributes every source and
cluster evenly, and each pool is packed independently.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidepanel.functions.stats import zero_if_null
from tidepanel.llm.expressions import WORD_PATTERN, text_digest
from tidepanel.llm.words import sizes_to_offsets
from tidepanel.scaling.tasks import pickle_by_value
from tidepanel.scaling.workspace import pin

# A sequence ID has the pool ID in its high bits and the index within the pool in its low bits.
_POOL_SHIFT = 32
_PACKED_SCHEMA = "doc_id long, source string, length long, first_full long, last_bin long, position long"


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace; 0 for a null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0))


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    *,
    tokens: Column | None = None,
    cluster: Column | None = None,
    per_source: int = 1,
    pool_size: int = 4096,
) -> DataFrame:
    """Pack all tokens of `docs` (doc_id, source, text) into sequences of at most `capacity` tokens.

    `tokens` is a document's length, by default its word count; one end-of-document token is added,
    so null and empty texts are packed too. `cluster` identifies duplicate documents, by default
    those with identical text. A null source or cluster never conflicts. Duplicate rows are each
    packed. Ties are broken by the smaller doc_id and the earlier sequence. Extra columns are
    ignored, and empty input gives empty output.

    `pool_size` affects the result. Rows are hash-partitioned into pools of about that size, and the
    best-fit search is local to a pool, so smaller pools pack slightly less efficiently. Efficiency
    also drops if most documents come from one source; increase `per_source` in that case.

    Returns one row per piece: doc_id, source, `piece` (zero-based), `token_start` in the document,
    `n_tokens`, `sequence_id` (unique, not consecutive) and `position` in the sequence.
    """
    if min(capacity, per_source, pool_size) < 1:
        raise ValueError("capacity, per_source and pool_size must be positive")
    tokens = word_count(col("text")) if tokens is None else tokens
    cluster = F.hex(text_digest(col("text"))) if cluster is None else cluster
    items = docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        cluster.cast("string").alias("cluster"),
        (greatest(tokens.cast("long"), lit(0)) + 1).alias("length"),
    )

    def pack(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, key[0].as_py() << _POOL_SHIFT, capacity, per_source)

    packed = (
        _assign_pools(items, pool_size)
        .groupBy("pool")
        .applyInArrow(pickle_by_value(pack), _PACKED_SCHEMA)
    )
    piece = col("piece")
    last_piece = expr(f"(length - 1) DIV {capacity}")
    is_last = piece == last_piece
    return packed.withColumn("piece", explode(sequence(lit(0), last_piece))).select(
        "doc_id",
        "source",
        "piece",
        (piece * capacity).alias("token_start"),
        least(col("length") - piece * capacity, lit(capacity)).alias("n_tokens"),
        when(is_last, col("last_bin"))
        .otherwise(col("first_full") + piece)
        .alias("sequence_id"),
        when(is_last, col("position")).otherwise(0).alias("position"),
    )


def assemble_sequences(
    pieces: DataFrame, tokenized: DataFrame, end_token: Column
) -> DataFrame:
    """Build the `tokens` array of each `sequence_id` from `pieces` and `tokenized` (doc_id, tokens).

    Null token arrays are treated as empty, and `tokenized` is deduplicated by doc_id, keeping an
    arbitrary row. Pieces with a null doc_id or no match in `tokenized` are dropped.
    """
    terminated_tokens = concat(coalesce("tokens", array()), array(end_token))
    documents = tokenized.select(
        "doc_id", terminated_tokens.alias("tokens")
    ).dropDuplicates(["doc_id"])
    piece_tokens = F.slice(
        "tokens", col("token_start").cast("int") + 1, col("n_tokens").cast("int")
    )
    sorted_pieces = sort_array(
        collect_list(struct("position", piece_tokens.alias("tokens")))
    )
    return (
        pieces.join(documents, "doc_id")
        .groupBy("sequence_id")
        .agg(flatten(sorted_pieces["tokens"]).alias("tokens"))
    )


def _assign_pools(items: DataFrame, pool_size: int) -> DataFrame:
    """Return one row per distinct item and assigned `pool`, with its number of `copies` there.

    Identical rows have the same hash, so they are distributed round-robin over consecutive pools.
    """
    item_counts = pin(items.groupBy(*items.columns).agg(F.count("*").alias("copies")))
    (num_rows,) = item_counts.agg(zero_if_null(F.sum("copies"))).first()
    num_pools = max(1, math.ceil(num_rows / pool_size))
    pool_offsets = sequence(lit(0), least("copies", lit(num_pools)) - 1)
    first_pool = pmod(xxhash64(*items.columns), lit(num_pools))
    shuffle_partitions = int(
        items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        item_counts.withColumn("turn", explode(pool_offsets))
        .select(
            *items.columns,
            ((first_pool + col("turn")) % num_pools).alias("pool"),
            expr(f"(copies - turn - 1) DIV {num_pools} + 1").alias("copies"),
        )
        .repartition(min(shuffle_partitions, num_pools), "pool")
    )


def _pack_pool(
    pool: pa.Table, first_sequence_id: int, capacity: int, per_source: int
) -> pa.Table:
    """Pack each document's last piece by best-fit decreasing. Other pieces each fill a sequence."""
    pool = pool.take(np.repeat(np.arange(len(pool)), pool["copies"].to_numpy()))
    pool = pool.append_column(
        "rest", pa.array((pool["length"].to_numpy() - 1) % capacity + 1)
    )
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "source", "cluster", "length")
    ]
    pool = pool.sort_by([("rest", "descending"), *tie_breakers])
    items = zip(
        pool["rest"].to_pylist(),
        _conflict_bitmasks(pool["source"]),
        _conflict_bitmasks(pool["cluster"]),
    )
    bins, positions = np.array(
        list(best_fit_pack(items, capacity, per_source)), np.int64
    ).T
    full_piece_offsets = sizes_to_offsets((pool["length"].to_numpy() - 1) // capacity)[
        :-1
    ]
    return (
        pool.select(["doc_id", "source", "length"])
        .append_column(
            "first_full",
            pa.array(first_sequence_id + bins.max() + 1 + full_piece_offsets),
        )
        .append_column("last_bin", pa.array(first_sequence_id + bins))
        .append_column("position", pa.array(positions))
    )


def _conflict_bitmasks(column: pa.ChunkedArray) -> list[int]:
    """Map each repeated value to its own bit. Null and unique values cannot conflict and get 0."""
    values = column.to_pylist()
    counts = Counter(value for value in values if value is not None)
    repeated = [value for value, count in counts.items() if count > 1]
    mask_by_value = {value: 1 << bit_idx for bit_idx, value in enumerate(repeated)}
    return [mask_by_value.get(value, 0) for value in values]


def best_fit_pack(
    items: Iterable[tuple[int, int, int]], capacity: int, per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin ID and offset within the bin for each (size, source bit, cluster bit) item.

    Open bins are sorted by remaining capacity. The search starts at the tightest bin that fits the
    item and scans forward until the bitmasks show no conflict.
    """
    open_bins: list[tuple[int, int]] = []
    full_source_masks: list[int] = []
    cluster_masks: list[int] = []
    source_counts: Counter[tuple[int, int]] = Counter()
    for size, source_bit, cluster_bit in items:
        for idx in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            remaining, bin_id = open_bins[idx]
            if not (
                full_source_masks[bin_id] & source_bit
                or cluster_masks[bin_id] & cluster_bit
            ):
                del open_bins[idx]
                break
        else:
            remaining, bin_id = capacity, len(cluster_masks)
            full_source_masks.append(0)
            cluster_masks.append(0)
        cluster_masks[bin_id] |= cluster_bit
        source_counts[bin_id, source_bit] += 1
        if source_counts[bin_id, source_bit] == per_source:
            full_source_masks[bin_id] |= source_bit
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id))
        yield bin_id, capacity - remaining
