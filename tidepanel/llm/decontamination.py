"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a generalised suffix automaton, and documents are matched against
it without a shuffle. A large benchmark is compiled in shards, and each pass over the corpus uses as
many shard automata as the memory budget allows. Any additional passes keep only their matches,
keyed by text digest. These are merged once and joined to the final pass, so document text is never
persisted, and is shuffled only when it must be edited and the matches are too large to broadcast.

Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lower-cased.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidepanel.llm.expressions import wrap_row_in_struct, replace_spans, text_digest
from tidepanel.llm.suffix_automaton import (
    AUTOMATON_SCHEMA,
    MATCHES_TYPE,
    SPAN_TYPE,
    build_automaton,
    match_texts,
)
from tidepanel.llm.words import map_texts
from tidepanel.scaling.joins import attach
from tidepanel.scaling.tasks import pickle_by_value
from tidepanel.scaling.workspace import pin

# Approximate ratio of an automaton's size to the size of its input items.
_AUTOMATON_SIZE_FACTOR = 12


@dataclass(frozen=True)
class ContaminationLimits:
    """Match thresholds and memory limits for contamination detection.

    A match is a leak if it has at least `words` words or covers at least the fraction
    `item_coverage` of an item.

    Each automaton is built from `shard_bytes` of items and is about twelve times that size. Each
    pass broadcasts about `pass_bytes` of automata. Neither setting affects the result.
    """

    words: int = 10
    item_coverage: float = 1.0
    shard_bytes: int = 2 * 2**20
    pass_bytes: int = 128 * 2**20

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError("Need words >= 1 and 0 < item_coverage <= 1")

    def window_size(self, item_words: int) -> int:
        return min(self.words, math.ceil(round(self.item_coverage * item_words, 9)))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
) -> DataFrame:
    """Find passages of the benchmark `items` (item_id, text) in `docs` (doc_id, text).

    Returns one row per input row, with doc_id, `n_words`, `n_hit` (words inside a leak),
    `longest_match` (the longest match between a leak and a single item, in words), `spans` (word
    and byte ranges with exclusive ends; overlapping or adjacent leaks are merged) and `item_ids`
    (distinct, as sorted strings).

    A null text has no words. Items without words and empty benchmarks match nothing. An item with a
    null id is matched but not listed. Duplicate items count once. Texts are never truncated, other
    columns are ignored, and an empty `docs` produces an empty result.
    """
    matches_df = _with_matches(docs.select("doc_id", "text"), items, limits)
    return matches_df.select(
        "doc_id",
        "n_words",
        _count_matched_words().alias("n_hit"),
        "longest_match",
        "spans",
        sort_array(array_distinct("item_ids")).alias("item_ids"),
    )


def remove_leaks(
    docs: DataFrame,
    items: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
    max_coverage: float = 0.5,
    marker: str = "…",
) -> DataFrame:
    """Replace each leak that `find_leaks` reports in `docs` with `marker`.

    A document is dropped if its fraction of leaked words exceeds `max_coverage`. All other rows and
    columns are unchanged. The default marker is itself a word, so the text on either side of a
    removed span cannot combine into a new leak.
    """
    matches_df = _with_matches(
        wrap_row_in_struct(docs, "doc_id", "text"), items, limits
    )
    spans = col("spans")
    cleaned_text = replace_spans(
        col("row.text"), spans["byte_start"], spans["byte_end"], marker
    )
    return (
        matches_df.where(_count_matched_words() <= max_coverage * col("n_words"))
        .select(col("row").withField("text", cleaned_text).alias("row"))
        .select("row.*")
    )


def _with_matches(
    df: DataFrame, items: DataFrame, limits: ContaminationLimits
) -> DataFrame:
    """Replace the `text` column with the fields of `MATCHES_TYPE`, merged across all shards."""
    num_shards, automata = _build_automata(items, limits)
    shards_per_pass = max(
        1, limits.pass_bytes // (_AUTOMATON_SIZE_FACTOR * limits.shard_bytes)
    )
    digest = text_digest(col("text")).alias("digest")

    def broadcast_automata(first_shard: int) -> Broadcast[pa.Table]:
        pass_automata = automata.where(
            col("shard").between(first_shard, first_shard + shards_per_pass - 1)
        )
        return df.sparkSession.sparkContext.broadcast(pass_automata.toArrow())

    def run_pass(first_shard: int) -> DataFrame:
        automata_broadcast = broadcast_automata(first_shard)
        scanned_df = df.select("text", _matches(automata_broadcast, limits))
        matched_df = pin(
            scanned_df.where(size("found.spans") > 0).select(digest, "found")
        )
        automata_broadcast.destroy()
        return matched_df

    scanned_df, matches = df.select(
        "*", digest, _matches(broadcast_automata(0), limits)
    ), array("found")
    if extra_passes := [
        run_pass(shard) for shard in range(shards_per_pass, num_shards, shards_per_pass)
    ]:
        extra_matches_df = functools.reduce(DataFrame.union, extra_passes).distinct()
        merged_df = pin(
            extra_matches_df.groupBy("digest").agg(collect_list("found").alias("more"))
        )
        scanned_df = attach(
            scanned_df, merged_df, ["digest"], spread_by=["doc_id"], how="left"
        )
        matches = concat(matches, coalesce("more", array()))
    return scanned_df.select(
        *df.drop("text").columns,
        "found.n_words",
        array_max(matches["longest_match"]).alias("longest_match"),
        _merge_spans(flatten(matches["spans"])).alias("spans"),
        flatten(matches["item_ids"]).alias("item_ids"),
    )


def _build_automata(
    items: DataFrame, limits: ContaminationLimits
) -> tuple[int, DataFrame]:
    """Return the number of shards and a DataFrame with one automaton per non-empty `shard`."""
    items = items.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    (total_bytes,) = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()
    num_shards = max(1, math.ceil((total_bytes or 0) / limits.shard_bytes))

    def build_shard(shard_items: pa.Table) -> pa.Table:
        return build_automaton(shard_items, limits.window_size).append_column(
            "shard", shard_items["shard"][:1]
        )

    return num_shards, pin(
        items.withColumn("shard", pmod(xxhash64("item_id", "text"), lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            pickle_by_value(build_shard),
            from_arrow_schema(AUTOMATON_SCHEMA).add("shard", "long"),
        )
    )


def _matches(automata: Broadcast[pa.Table], limits: ContaminationLimits) -> Column:
    def match_batch(texts: pa.Array) -> pa.Array:
        return match_texts(automata.value, texts, limits.words)

    # The generator blocks predicate pushdown, which would re-run the UDF for each filter on it.
    return explode_outer(array(map_texts(match_batch, MATCHES_TYPE, "text"))).alias(
        "found"
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, a gap occurs exactly where a start exceeds the
    previous end.
    """
    fields = {name: sort_array(spans[name]) for name in SPAN_TYPE.names}
    for end_field in ("word_end", "byte_end"):
        fields[end_field] = array_prepend(fields[end_field], lit(None))
    gaps = F.filter(
        arrays_zip(*(values.alias(name) for name, values in fields.items())),
        lambda gap: coalesce(gap["word_end"] < gap["word_start"], lit(True)),
    )

    def build_span(prev_gap: Column, next_gap: Column) -> Column:
        bounds = [
            (prev_gap if "start" in name else next_gap)[name].alias(name)
            for name in SPAN_TYPE.names
        ]
        return when(next_gap.isNotNull(), struct(*bounds))

    merged_spans = array_compact(
        zip_with(gaps, F.slice(gaps, 2, size(spans)), build_span)
    )
    return when(size(spans) > 1, merged_spans).otherwise(spans)


def _count_matched_words() -> Column:
    return aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["word_end"] - span["word_start"],
    )
