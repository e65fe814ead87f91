"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated, keeping the smallest doc_id.
2. PartEnum signatures are computed for each text. Signatures unique to one text are dropped, as are
   each text's most frequent ones, as far as the scheme allows, so boilerplate adds few candidates.
3. Texts that still share a signature are candidates. They are assigned to *groups* (the `team`
   column), each with a leader, so a large cluster of near-duplicates is one unit of work and is
   never expanded into pairs.
4. Every member is compared with its leader. Those similar enough form the group's *core* and need
   no pairwise comparison. All other candidates are compared exactly, in blocks of bounded size.
5. When both sides of a comparison are large, as with documents generated from one template, an
   exact prefix filter first narrows them to those that share a sufficiently rare shingle.

No step drops a candidate that could be a link. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    shiftright,
    size,
    when,
)

from tidepanel.functions.stats import zero_if_null
from tidepanel.llm.expressions import WORD_PATTERN, wrap_row_in_struct, text_digest
from tidepanel.llm.partenum import PartEnum, shingle_sets
from tidepanel.llm.prefix_filter import prefix_seats
from tidepanel.llm.set_comparison import compare_sets, count_comparison_blocks
from tidepanel.llm.words import map_texts, iter_text_slices
from tidepanel.scaling.components import connected_components
from tidepanel.scaling.joins import attach, can_broadcast, salted_join, with_group_stats
from tidepanel.scaling.tasks import pickle_by_value
from tidepanel.scaling.workspace import pin, eager_shuffle_cleanup

BLOCK_SHINGLES = 2**20

_CORE_SAMPLE_SIZE = 256
# With at most this many blocks on one side, direct comparison is cheaper than prefix filtering.
_SMALL_GROUP_MAX_BLOCKS = 2
_DUPLICATE_RATIO_THRESHOLD = 0.1


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Cluster `docs` (doc_id, text) into connected components of near-duplicates.

    Returns one row per input row, with doc_id, n_shingles, component_id and n_links.

    Words are split on ASCII whitespace, with A to Z lower-cased. Two rows are linked if their sets
    of `width`-word shingles have a similarity of at least `threshold`; a shorter text is a single
    shingle. `n_links` counts the other rows linked to a row, including duplicates, and
    `component_id` is the smallest doc_id in its component.

    A row with no words or a null doc_id has no links and forms its own component. Rows that share a
    doc_id are treated as one document. Texts are never truncated, other columns are ignored, and an
    empty input produces an empty result. `block_shingles` limits the memory used per comparison and
    does not affect the result.

    Counting links is quadratic in the size of a loosely connected cluster. If `count_links` is
    false, `n_links` is omitted and texts already known to be connected are not compared.
    """

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(map(len, shingle_sets(texts, width)), pa.int64())

    texts = _select_texts(docs)
    linked_docs = _find_linked_documents(
        texts, width, threshold, block_shingles, count_links
    )
    shingle_counts = texts.select(
        "doc_id", map_texts(count_shingles, pa.int64(), "text").alias("n_shingles")
    )
    result = _join_on_doc_id(
        shingle_counts, linked_docs.drop("repeated"), "left"
    ).withColumns(
        {
            "component_id": coalesce("component_id", "doc_id"),
            "n_links": zero_if_null("n_links"),
        }
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep one row per component of `jaccard_components`, choosing the smallest doc_id.

    Rows without links are always kept, and all columns are unchanged.
    """
    linked_docs = _find_linked_documents(
        _select_texts(docs), width, threshold, block_shingles, count_links=False
    )
    is_canonical = col("doc_id") == col("component_id")
    wrapped_df = wrap_row_in_struct(docs, col("doc_id").cast("long"))
    duplicate_ids = linked_docs.filter(~is_canonical | col("repeated")).select(
        "doc_id", "repeated"
    )
    deduped_df = (
        _join_on_doc_id(wrapped_df, duplicate_ids, "left")
        .filter(col("repeated").isNull())
        .select("row.*")
    )
    repeated_ids = linked_docs.filter(is_canonical & col("repeated")).select("doc_id")
    if repeated_ids.isEmpty():
        return deduped_df
    return deduped_df.union(
        _join_on_doc_id(wrapped_df, repeated_ids)
        .dropDuplicates(["doc_id"])
        .select("row.*")
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def _join_on_doc_id(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    return attach(df, lookup_df, ["doc_id"], spread_by=["doc_id"], how=how)


def _find_linked_documents(
    texts: DataFrame,
    width: int,
    threshold: float,
    block_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return `component_id`, `n_links` and the `repeated` flag for each doc_id that has a link.

    The texts are scanned three times: for digests, for signatures and for the candidates' shingle
    sets. All other steps work on ids and hashes.
    """
    if width < 1:
        raise ValueError("A shingle needs at least one word")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    scheme = PartEnum(min_similarity)
    # Filtering on text here would force each join's skew detection to read the text column too.
    texts = texts.filter(col("doc_id").isNotNull())
    with eager_shuffle_cleanup(texts.sparkSession):
        duplicates = _find_exact_duplicates(
            texts.filter(col("text").rlike(WORD_PATTERN))
        )
        redundant_ids = duplicates.filter("doc_id != node").select("doc_id", "node")
        candidates = _find_distinct_candidates(texts, redundant_ids, width, scheme)
        candidate_ids = (
            candidates.select("doc_id").distinct().join(duplicates, "doc_id", "left")
        )
        sets = _build_shingle_sets(
            _join_on_doc_id(
                texts, pin(candidate_ids.select("doc_id", "copies").fillna(1))
            ),
            width,
        )
        components = _build_components(
            _assign_groups(candidates),
            sets,
            min_similarity,
            block_shingles,
            count_links,
        )

        unique_docs = components.join(duplicates, "node", "left_anti").selectExpr(
            "node AS doc_id", "node", "1L AS copies", "false AS repeated"
        )
        members = duplicates.unionByName(unique_docs)
        return pin(
            attach(
                members, components, ["node"], spread_by=["doc_id"], how="left"
            ).select(
                "doc_id",
                coalesce("root", "node").alias("component_id"),
                (zero_if_null("n_links") + col("copies") - 1).alias("n_links"),
                "repeated",
            )
        )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return each doc_id with a duplicated text, its row count (`copies`) and min id (`node`)."""
    digests = pin(texts.select("doc_id", text_digest(col("text")).alias("digest")))
    duplicate_digests = pin(
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return pin(
        attach(digests, duplicate_digests, ["digest"], spread_by=["doc_id"])
        .groupBy("doc_id")
        .agg(
            F.min("node").alias("node"),
            F.max("copies").alias("copies"),
            (count("*") > 1).alias("repeated"),
        )
    )


def _find_distinct_candidates(
    texts: DataFrame, redundant_ids: DataFrame, width: int, scheme: PartEnum
) -> DataFrame:
    """Find candidates, excluding the exact duplicates in `redundant_ids`.

    If excluding them first would shuffle all texts to remove only a few, signatures are computed
    for every text and the duplicates are removed afterwards.
    """
    if (
        can_broadcast(redundant_ids)
        or redundant_ids.count() > _DUPLICATE_RATIO_THRESHOLD * texts.count()
    ):
        distinct_texts = _join_on_doc_id(texts, redundant_ids, "left").filter(
            col("node").isNull()
        )
        return _find_candidates(_compute_signatures(distinct_texts, width, scheme))
    all_candidates = _find_candidates(_compute_signatures(texts, width, scheme))
    return pin(all_candidates.join(redundant_ids, "doc_id", "left_anti"))


def _build_components(
    postings: DataFrame,
    sets: DataFrame,
    min_similarity: Fraction,
    block_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return `root` and `n_links` for each `node` that is linked to a different text.

    Members linked to their leader are connected through it. `n_links` is accurate only with
    `count_links`, which halves the core's radius so that, by the triangle inequality, all core
    members are linked to each other.
    """
    members = _with_core_flag(
        postings,
        sets,
        (1 + min_similarity) / 2 if count_links else min_similarity,
        block_shingles,
    )
    if not count_links:
        members = _expand_core(members, sets, min_similarity, block_shingles)

    assignments = pin(
        _seats_within_teams(members).unionByName(_cross_group_assignments(postings))
    )
    matches = _compare_candidates(
        assignments, members, sets, min_similarity, block_shingles
    ).drop("on_right")
    core_links = with_group_stats(
        members.filter("in_core"),
        ["team"],
        F.sum("copies").alias("rows"),
        spread_by=["doc_id"],
    ).selectExpr("doc_id", "rows - copies AS n_links", "team AS root")
    links = pin(matches.unionByName(core_links).withColumnRenamed("doc_id", "node"))

    roots = connected_components(links.select("node", "root"))
    return pin(
        links.drop("root")
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("root").alias("root"), F.sum("n_links").alias("n_links"))
    )


def _compare_candidates(
    assignments: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    min_similarity: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Run the comparisons, prefix-filtering those among groups involved in a large comparison."""
    large_groups = pin(
        count_comparison_blocks(assignments, sets, block_shingles)
        .filter(least("lefts", "rights") > _SMALL_GROUP_MAX_BLOCKS)
        .select(explode(array("left_team", "right_team")), lit(True))
        .distinct()
    )
    if large_groups.isEmpty():
        return compare_sets(assignments, sets, min_similarity, block_shingles)

    for side in ("left", "right"):
        flags = large_groups.toDF(f"{side}_team", f"{side}_crowded")
        assignments = attach(
            assignments, flags, [f"{side}_team"], spread_by=["doc_id"], how="left"
        )
    assignments = pin(assignments)
    both_large = expr("(left_crowded AND right_crowded) IS TRUE")
    cores = members.select("doc_id", when(col("in_core"), col("team")).alias("core"))
    docs_to_filter = cores.join(assignments.filter(both_large), "doc_id", "left_semi")
    filtered = prefix_seats(
        pin(sets.join(docs_to_filter, "doc_id").dropDuplicates(["doc_id"])),
        min_similarity,
    )
    return compare_sets(
        assignments.filter(~both_large), sets, min_similarity, block_shingles
    ).union(
        compare_sets(filtered, sets, min_similarity, block_shingles, smaller_left=True)
    )


def _compute_signatures(texts: DataFrame, width: int, scheme: PartEnum) -> DataFrame:
    """Return one narrow row (doc_id, `key`, `tag`) per signature of each text.

    From its third occurrence in a slice of texts, a signature is known to be shared and gets a
    positive salt. The key is the signature XOR the salt, so no key has more than two rows per slice,
    however frequent the signature is. The tag packs the salt into its low 32 bits, followed by one
    bit for the text's band and then the number of signatures that the band can safely drop.
    """

    def sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in iter_text_slices(full_batch["text"])
        ):
            sets = zip(batch["doc_id"].to_pylist(), shingle_sets(batch["text"], width))
            band_rows = [
                (doc_id, band.spare << 33 | band_index << 32, band.values)
                for doc_id, shingles in sets
                for band_index, band in enumerate(scheme.sign(shingles))
            ]
            if band_rows:
                *metadata, band_signatures = zip(*band_rows)
                doc_ids, tags = np.repeat(
                    metadata, [len(values) for values in band_signatures], axis=1
                )
                signatures = np.concatenate(band_signatures).view(np.int64)
                salts = _compute_salts(signatures)
                columns = {
                    "doc_id": doc_ids,
                    "tag": tags | salts,
                    "key": signatures ^ salts,
                }
                yield pa.record_batch(columns)

    # Sort so that a retried task gets the same slices, and therefore the same salts.
    return (
        texts.select("doc_id", "text")
        .sortWithinPartitions("doc_id")
        .mapInArrow(pickle_by_value(sign_batches), "doc_id long, tag long, key long")
    )


def _compute_salts(signatures: np.ndarray) -> np.ndarray:
    order = np.argsort(signatures, kind="stable")
    ordered = signatures[order]
    positions = np.arange(len(order))
    run_starts = np.maximum.accumulate(
        np.where(ordered != np.roll(ordered, 1), positions, 0)
    )
    salts = np.empty_like(positions)
    salts[order] = (positions - run_starts) // 2
    return salts


def _find_candidates(signatures: DataFrame) -> DataFrame:
    """Return the shared signatures of each text and band that has more than it can safely drop."""
    salt = col("tag") % 2**32
    key_count = count("*").over(Window.partitionBy("key"))
    band = shiftright("tag", 32) % 2
    num_droppable = shiftright("tag", 33)
    return pin(
        signatures.withColumn("holders", key_count)
        .filter((col("holders") > 1) | (salt > 0))
        .groupBy("doc_id", band.alias("band"), num_droppable.alias("spare"))
        .agg(collect_set(col("key").bitwiseXOR(salt)).alias("signatures"))
        .filter(size("signatures") > col("spare"))
    )


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Serialise each text's shingle set as its sorted hashes, dropping texts without words."""

    def pack_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(
            (shingles.tobytes() for shingles in shingle_sets(batch, width)), pa.binary()
        )

    sets = texts.withColumn(
        "shingles", map_texts(pack_shingles, pa.binary(), "text")
    ).drop("text")
    sets_with_counts = pin(
        sets.withColumn("n_shingles", expr("length(shingles) DIV 8"))
    )
    return sets_with_counts.filter("n_shingles > 0")


def _assign_groups(candidates: DataFrame) -> DataFrame:
    """Return the signatures that each text must keep, along with its group id (`team`).

    The group's leader is the smallest doc_id in the text's largest buckets. Texts in a bucket can
    therefore only be assigned to leaders of buckets at least half as large, of which there are few.
    """
    postings = candidates.withColumn("signature", explode("signatures")).drop(
        "signatures"
    )
    buckets = pin(
        postings.groupBy("signature")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("leader"))
        .filter("holders > 1")
    )
    doc_window = Window.partitionBy("doc_id")
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("holders"), "signature"
    )
    is_large = 2 * col("holders") >= col("largest")
    return pin(
        salted_join(postings, buckets, ["signature"], spread_by=["doc_id"])
        .repartition("doc_id")
        .withColumn("place", row_number().over(frequency_window))
        .filter("place > spare")
        .withColumn("largest", F.max("holders").over(doc_window))
        .withColumn("team", F.min(when(is_large, col("leader"))).over(doc_window))
        .select("doc_id", "team", "signature")
    )


def _with_core_flag(
    postings: DataFrame, sets: DataFrame, core_threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return each candidate's `team`, `copies` and `in_core` (similar enough to its leader)."""
    copy_counts = sets.select("doc_id", "copies").distinct()
    members = pin(
        postings.select("doc_id", "team").distinct().join(copy_counts, "doc_id")
    )
    leaders = members.select(col("team").alias("doc_id"), "team").distinct()
    assignments = _assign_comparisons(leaders, lit(False)).unionByName(
        _assign_comparisons(members, lit(True))
    )
    matches = compare_sets(assignments, sets, core_threshold, block_shingles)
    return _promote_to_core(members.withColumn("in_core", lit(False)), matches)


def _expand_core(
    members: DataFrame, sets: DataFrame, min_similarity: Fraction, block_shingles: int
) -> DataFrame:
    """Promote members linked to any of a few hundred sampled core members, at linear cost.

    In a loosely connected cluster this leaves few non-core members to compare with the whole group.
    """
    core = with_group_stats(members.filter("in_core"), ["team"], spread_by=["doc_id"])
    core_sample = core.filter(
        pmod(F.hash("doc_id"), col("group_rows")) < _CORE_SAMPLE_SIZE
    )
    non_core = members.filter("NOT in_core")
    assignments = _assign_comparisons(core_sample, lit(False)).unionByName(
        _assign_comparisons(non_core, lit(True))
    )
    return _promote_to_core(
        members, compare_sets(assignments, sets, min_similarity, block_shingles)
    )


def _promote_to_core(members: DataFrame, matches: DataFrame) -> DataFrame:
    """Set `in_core` for members that matched on the right side of a comparison."""
    matched_ids = matches.filter("on_right").select("doc_id", "on_right").distinct()
    in_core = col("in_core") | col("on_right").isNotNull()
    joined_df = members.join(matched_ids, "doc_id", "left")
    return pin(joined_df.withColumn("in_core", in_core).drop("on_right"))


def _seats_within_teams(members: DataFrame) -> DataFrame:
    """Assign each group's non-core members to be compared with each other and with the core."""
    non_core_assignments = _assign_comparisons(
        members.filter("NOT in_core"), lit(False), within=True
    )
    return non_core_assignments.unionByName(
        _assign_comparisons(members, col("in_core"))
    )


def _cross_group_assignments(postings: DataFrame) -> DataFrame:
    """Assign members that share a signature with another group to a comparison with that group."""
    cross_group_signatures = pin(
        postings.groupBy("signature")
        .agg(collect_set("team").alias("teams"))
        .filter(size("teams") > 1)
    )
    cross_group_members = (
        attach(postings, cross_group_signatures, ["signature"], spread_by=["doc_id"])
        .select("doc_id", "team", explode("teams").alias("rival"))
        .filter("team != rival")
        .distinct()
    )
    return _assign_comparisons(
        cross_group_members, col("team") > col("rival"), rival="rival"
    )


def _assign_comparisons(
    members: DataFrame, on_right: Column, rival: str = "team", within: bool = False
) -> DataFrame:
    return members.select(
        "doc_id",
        least("team", rival).alias("left_team"),
        greatest("team", rival).alias("right_team"),
        lit(within).alias("within"),
        on_right.alias("on_right"),
    )
