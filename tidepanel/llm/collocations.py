"""Mine collocations: phrases whose words co-occur far more often than their frequencies predict."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tidepanel.functions.stats import int_divide
from tidepanel.llm.language import UNDETERMINED
from tidepanel.llm.prefix_free_parsing import count_ngrams
from tidepanel.scaling.joins import attach, salted_join
from tidepanel.scaling.limits import get_shuffle_partitions
from tidepanel.scaling.workspace import pin, eager_shuffle_cleanup

SCORE_SCALE = 1_000_000

_PHRASE_KEYS = ["lang", "phrase"]
_MERGE_FAN_IN = 16


def mine_collocations(
    docs: DataFrame,
    longest: int = 3,
    min_count: int = 10,
    absorbing_percent: int = 50,
    top: int = 2000,
    period: int = 32,
) -> DataFrame:
    """Return the `top` phrases of 2 to `longest` words for each language in `docs` (lang, text).

    A to Z are lower-cased. Words are split on spaces and tabs, and no phrase spans a line break or
    any of `.,;:!?`. A candidate occurs `a` >= `min_count` times, including overlaps. Splitting it
    into two parts that occur `l` and `r` times scores floor(1,000,000 * a * a / (l * r)), in exact
    arithmetic. The lowest-scoring split is used, with ties going to the first. A candidate is
    dropped if it is subsumed by a longer one with at least `absorbing_percent` of its occurrences.

    Output columns are lang, `rank` (1-based), `phrase`, a, l, r, `n` (the language's word count)
    and `score`. Score ties are broken by higher frequency, then by UTF-8 byte order. A null lang is
    treated as `und` and a null text as empty. Texts are never truncated, duplicate rows are all
    counted, other columns are ignored, and empty input returns no rows. `period` is the mean chunk
    length for prefix-free parsing and does not affect the result.
    """
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED))
    texts = docs.select(lang.alias("lang"), col("text").cast("string"))
    with eager_shuffle_cleanup(docs.sparkSession):
        counts = pin(count_ngrams(texts, longest, min_count, period))
    totals = pin(
        counts.filter("size = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    )
    top_phrases = _top_phrases_per_language(
        score_phrases(counts, absorbing_percent), top
    )
    return attach(top_phrases, totals, ["lang"], spread_by=["phrase"]).select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(counts: DataFrame, absorbing_percent: int) -> DataFrame:
    """Score the candidates not subsumed by a longer one, given the pinned `count_ngrams` output.

    Output columns are lang, phrase, a, l, r and score. Every subphrase is at least as frequent as
    its candidate, so it is guaranteed to be in `counts`.
    """
    size = col("size")
    start = col("start")
    length = col("length")
    subphrases = (
        counts.filter(size > 1)
        .withColumnRenamed("count", "a")
        .withColumn("length", explode(sequence(lit(1), size.cast("int") - 1)))
        .withColumn("start", explode(sequence(lit(0), size.cast("int") - length)))
        .filter((start == 0) | (start + length == size) | (length > 1))
        .withColumn(
            "part", array_join(F.slice(split("phrase", " "), start + 1, length), " ")
        )
    )
    count_lookup = counts.filter(size > 0).select(
        "lang", col("phrase").alias("part"), "count"
    )
    subphrase_counts = salted_join(
        subphrases, count_lookup, ["lang", "part"], spread_by=["phrase"]
    )

    # Each subphrase emits its count if it is one side of a split, and a marker if it is subsumed.
    phrase_count = _to_decimal("a")
    subphrase_count = col("count")
    split_position = when(start == 0, length).when(start + length == size, start)
    side = struct(
        split_position.alias("cut"), (start > 0).alias("is_rest"), subphrase_count
    )
    is_subsumed = (length > 1) & (
        100 * phrase_count >= absorbing_percent * _to_decimal("count")
    )
    records = array(
        when(split_position.isNotNull(), struct("phrase", "a", side.alias("side"))),
        when(
            is_subsumed,
            struct(col("part").alias("phrase"), *_null_columns("a", "side")),
        ),
    )
    return (
        subphrase_counts.select("lang", inline(array_compact(records)))
        .groupBy(*_PHRASE_KEYS)
        .agg(
            F.max("a").alias("a"),
            sort_array(collect_list("side"))["count"].alias("sides"),
            bool_or(col("side").isNull()).alias("absorbed"),
        )
        .filter("NOT absorbed")
        .withColumn("weakest", _min_split_score(phrase_count, col("sides")))
        .select(*_PHRASE_KEYS, "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _min_split_score(phrase_count: Column, side_counts: Column) -> Column:
    """Return the lowest-scoring split, given alternating left and right counts in split order."""

    def score_split(index: Column) -> Column:
        left = side_counts[index]
        right = side_counts[index + 1]
        score = int_divide(
            phrase_count * phrase_count * SCORE_SCALE,
            _to_decimal(left) * _to_decimal(right),
        )
        return struct(
            score.alias("score"), index.alias("cut"), left.alias("l"), right.alias("r")
        )

    return array_min(
        transform(sequence(lit(0), F.size(side_counts) - 2, lit(2)), score_split)
    )


def _top_phrases_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Select each language's top phrases by tree reduction, so no task ranks an entire language."""

    def reduce_top_k(df: DataFrame, num_buckets: int) -> DataFrame:
        window = Window.partitionBy("lang", pmod(xxhash64("phrase"), lit(num_buckets)))
        rank = row_number().over(window.orderBy(desc("score"), desc("a"), "phrase"))
        df = df.withColumn("rank", rank).filter(col("rank") <= top)
        return (
            df
            if num_buckets == 1
            else reduce_top_k(df, math.ceil(num_buckets / _MERGE_FAN_IN))
        )

    return reduce_top_k(scored, get_shuffle_partitions(scored.sparkSession))


def _to_decimal(count: Column | str) -> Column:
    """Cast a count to a decimal wide enough for any corpus but narrow enough to square exactly."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(16, 0)")


def _null_columns(*names: str) -> list[Column]:
    return [lit(None).alias(name) for name in names]
