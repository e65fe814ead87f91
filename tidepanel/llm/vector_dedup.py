"""Near-duplicate embedding detection using range search on a robustly pruned flat graph.

1. Deduplicate identical vectors into a single node.
2. Partition the nodes into overlapping cluster shards and build a graph per shard.
3. Merge each node's adjacency lists across its shards.
4. In each shard, run a beam search for every node over the merged lists, starting from the medoids.
   The beam widens while it keeps finding matches. Every match is verified in double precision.
5. Treat a group containing a high-degree node as a dense cluster (`crowd`). Its pairs are never
   materialized: the search only collects its members, then links are verified and counted exactly.
6. Estimate recall against brute force. While it is too low, add links from new shards and collect
   dense clusters at a wider angle, since links tend to be missed in dense neighbourhoods.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from tidepanel.functions.stats import zero_if_null
from tidepanel.llm.cluster_shards import (
    SHARD_KEYS,
    find_medoids,
    assign_overlapping_shards,
    shuffled,
)
from tidepanel.llm.crowd_counts import count_dense_cluster_links, find_component_roots
from tidepanel.llm.expressions import wrap_row_in_struct
from tidepanel.llm.pruned_graph import NO_NODE, build_graph, range_search
from tidepanel.llm.vectors import cosine_similarities, normalize_rows, to_matrix
from tidepanel.llm.words import sizes_to_offsets
from tidepanel.scaling.components import connected_components
from tidepanel.scaling.joins import salted_join
from tidepanel.scaling.limits import get_shuffle_partitions
from tidepanel.scaling.tasks import pickle_by_value, sum_arrays
from tidepanel.scaling.workspace import pin, eager_shuffle_cleanup

_NUM_MEDOIDS = 8
# Searches run in single precision, so they accept matches this far below the threshold.
_COSINE_TOLERANCE = 1e-4
_AUDIT_BATCH_SIZE = 2048


class RecallError(RuntimeError):
    """Raised when the estimated recall is still below `min_recall` after the final pass."""


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction and search settings. They only affect which links are missed.

    A shard holds at most `shard_rows` nodes. Larger shards are split using centroids fitted on
    about `sample_rows` nodes, with each node assigned to its `overlap` nearest centroids. A node
    keeps `degree` neighbours per shard. The beam width starts at `beam` and can grow to twice
    `crowd`, the neighbour count above which links are counted rather than materialized. Up to
    `passes` graphs are searched, until recall on `audit_probes` sampled nodes reaches `min_recall`.
    """

    shard_rows: int = 1024
    sample_rows: int = 8192
    overlap: int = 2
    degree: int = 16
    beam: int = 8
    crowd: int = 16
    audit_probes: int = 1024
    min_recall: float = 0.95
    passes: int = 4

    def __post_init__(self) -> None:
        if min(self.overlap, self.degree, self.beam, self.crowd, self.passes) < 1:
            raise ValueError(
                "Overlap, degree, beam, crowd and passes must be at least 1"
            )
        if min(self.shard_rows, self.sample_rows) < 64:
            raise ValueError("A shard and a sample need room for at least 64 rows")


class VectorLinks(NamedTuple):
    """Result `rows` (vec_id, n_links, component_id, kept) and the estimated `recall`."""

    rows: DataFrame
    recall: float


def link_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: Column | str = "label",
    settings: GraphSettings = GraphSettings(),
) -> VectorLinks:
    """Link near-duplicate `vectors` (vec_id, embedding) that share the same `within` value.

    Returns one row per vec_id. `n_links` is its number of direct links, `component_id` is the
    smallest vec_id in its connected component, and only that vec_id is `kept`. A link requires
    cosine similarity >= `threshold`. Raises `RecallError` if too many links are missed.

    A vector has no links if `within` is null, or if it is null, empty or zero or has a null or
    non-finite element. Shorter vectors are zero-padded. Rows with a null vec_id are dropped, and
    the rest are deduplicated by vec_id, preferring a linkable row. Other columns are ignored, and
    empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    with eager_shuffle_cleanup(vectors.sparkSession):
        items, nodes = _build_nodes(vectors, within)
        matches = None
        for attempt in range(settings.passes):
            new_matches = _search_shards(nodes, threshold, settings, attempt)
            matches = new_matches if matches is None else matches.union(new_matches)
            linked = _linked_nodes(
                nodes, matches, threshold, settings, widened=attempt > 0
            )
            recall = _estimate_recall(nodes, linked, threshold, settings.audit_probes)
            if recall >= settings.min_recall:
                return VectorLinks(_join_links_to_items(items, nodes, linked), recall)
    raise RecallError(f"The recall is {recall:.3f} after {settings.passes} passes")


def drop_near_duplicate_vectors(vectors: DataFrame, **options) -> DataFrame:
    """Drop near-duplicate rows from `vectors`. `options` are passed to `link_vectors`."""
    duplicate_ids = (
        link_vectors(vectors, **options).rows.filter("NOT kept").select("vec_id")
    )
    rows = wrap_row_in_struct(vectors, col("vec_id").cast("long"))
    return rows.join(duplicate_ids, "vec_id", "left_anti").select("row.*")


def _build_nodes(
    vectors: DataFrame, within: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Return the vec_id-to-digest mapping and the distinct linkable vectors."""
    label = (col(within) if isinstance(within, str) else within).cast("string")
    embedding = col("embedding")
    can_link = label.isNotNull() & _is_finite_nonzero(embedding)
    hashes = [xxhash64(lit(seed), label, embedding) for seed in range(2)]
    rows = vectors.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long").alias("node"),
        when(can_link, struct(*hashes)).alias("digest"),
        label.alias("label"),
        embedding,
    )
    items = pin(rows.groupBy("node").agg(F.min("digest").alias("digest")))
    nodes = (
        items.dropna()
        .groupBy("digest")
        .agg(F.min("node").alias("node"), count("*").alias("copies"))
        .join(rows.dropDuplicates(["node", "digest"]), ["node", "digest"])
    )
    return items.withColumnRenamed("node", "vec_id"), pin(nodes)


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is finite and non-zero. Avoids lambdas, which lack codegen support."""
    max_abs = greatest(
        array_max(vector).cast("double"), -array_min(vector).cast("double")
    )
    # array_contains returns null for an absent value if any element is null. NaN sorts highest.
    return (
        (max_abs > 0)
        & (max_abs < math.inf)
        & array_contains(vector, math.inf).isNotNull()
    )


def _search_shards(
    nodes: DataFrame, threshold: float, settings: GraphSettings, attempt: int
) -> DataFrame:
    """Return one graph's links in both directions, as node, partner and the partner's `copies`.

    Dense clusters emit only the rows needed to keep them connected, with null `copies`.
    """
    search_threshold = math.cos(min(math.acos(threshold) * (1 + attempt / 2), math.pi))

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shuffled(shard)
        points = normalize_rows(to_matrix(shard["embedding"]))
        edges = build_graph(
            points, find_medoids(points, _NUM_MEDOIDS), settings.degree, settings.beam
        )
        is_edge = edges != NO_NODE
        neighbours = shard["node"].to_numpy()[edges[is_edge]]
        adjacency = pa.ListArray.from_arrays(
            sizes_to_offsets(is_edge.sum(axis=1)), neighbours
        )
        return shard.select([*SHARD_KEYS, "node"]).append_column("edges", adjacency)

    def search_shard(shard: pa.Table, adjacency: pa.Table) -> pa.Table:
        shard = shuffled(shard)
        adjacency = shuffled(adjacency)["edges"].combine_chunks()
        embeddings = to_matrix(shard["embedding"])
        ids = shard["node"].combine_chunks()
        points = normalize_rows(embeddings)
        local_ids = pc.index_in(adjacency.values, ids).fill_null(NO_NODE)
        edges = -np.sort(
            -to_matrix(pa.ListArray.from_arrays(adjacency.offsets, local_ids), NO_NODE)
        )
        edges = edges[:, (edges != NO_NODE).any(axis=0)]
        beam_widths = settings.beam, max(settings.beam, 2 * settings.crowd)
        hits = range_search(
            points,
            edges,
            find_medoids(points, _NUM_MEDOIDS),
            search_threshold - _COSINE_TOLERANCE,
            *beam_widths,
        )
        np.fill_diagonal(hits, False)
        hits = hits | hits.T
        hit_rows = np.flatnonzero(hits.any(axis=1))
        candidates = hits[np.ix_(hit_rows, hit_rows)]
        linked = candidates & (
            cosine_similarities(embeddings[hit_rows], embeddings[hit_rows]) >= threshold
        )
        linked = linked | linked.T
        return _build_match_table(
            shard.take(hit_rows),
            candidates if attempt else linked,
            linked,
            settings.crowd,
        )

    shards = assign_overlapping_shards(
        nodes.drop("digest"),
        threshold,
        settings.shard_rows,
        settings.overlap,
        settings.sample_rows,
        seed=attempt,
    )

    def group_by_shard(df: DataFrame) -> GroupedData:
        return df.repartition(
            get_shuffle_partitions(nodes.sparkSession), *SHARD_KEYS
        ).groupBy(*SHARD_KEYS)

    adjacency_lists = collect_list("edges").over(Window.partitionBy("node"))
    graph = pin(
        group_by_shard(shards)
        .applyInArrow(
            pickle_by_value(build_shard_graph),
            "label string, shard long, node long, edges array<long>",
        )
        .withColumn("edges", array_distinct(flatten(adjacency_lists)))
    )
    cogrouped = group_by_shard(shards).cogroup(group_by_shard(graph))
    return pin(
        cogrouped.applyInArrow(
            pickle_by_value(search_shard), "node long, partner long, copies long"
        )
    )


def _build_match_table(
    members: pa.Table, candidates: np.ndarray, linked: np.ndarray, max_degree: int
) -> pa.Table:
    ids = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    roots = find_component_roots(candidates)
    is_dense = np.isin(roots, roots[candidates.sum(axis=1) > max_degree])
    src, dst = np.nonzero(linked & ~is_dense)
    columns = {
        "node": np.append(ids[src], ids[is_dense]),
        "partner": np.append(ids[dst], ids[roots[is_dense]]),
        "copies": pa.concat_arrays(
            [pa.array(copies[dst]), pa.nulls(is_dense.sum(), pa.int64())]
        ),
    }
    return pa.table(columns)


def _linked_nodes(
    nodes: DataFrame,
    matches: DataFrame,
    threshold: float,
    settings: GraphSettings,
    widened: bool,
) -> DataFrame:
    """Return the component `root` and `n_links` of each linked node.

    A dense cluster is a single component, unless it was collected at a `widened` search angle.
    """
    roots = connected_components(matches.select("node", "partner"))
    link_counts = pin(
        matches.distinct()
        .groupBy("node")
        .agg(
            F.sum("copies").alias("n_links"),
            bool_or(col("copies").isNull()).alias("crowded"),
        )
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    dense_roots = pin(
        link_counts.filter("crowded").select("root", "crowded").distinct()
    )
    if dense_roots.isEmpty():
        return link_counts.drop("crowded")
    flagged = salted_join(
        link_counts.drop("crowded"),
        dense_roots,
        ["root"],
        spread_by=["node"],
        how="left",
    )
    members = flagged.filter("crowded").select("node", "root")
    vectors = members.toDF("node", "crowd").join(nodes.drop("label", "digest"), "node")
    verified = count_dense_cluster_links(
        pin(vectors), threshold, 2 * settings.shard_rows
    )
    if widened:
        verified = pin(verified)
        members = connected_components(verified.select("node", "root"))
    dense_counts = (
        verified.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(members, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    return pin(
        flagged.filter(col("crowded").isNull())
        .drop("crowded")
        .unionByName(dense_counts)
    )


def _estimate_recall(
    nodes: DataFrame, linked: DataFrame, threshold: float, num_probes: int
) -> float:
    """Estimate link recall against a brute-force search on a hash-based sample of nodes.

    Returns the lower of micro-averaged (per link) and macro-averaged (per node) recall, so dense
    clusters and isolated pairs cannot mask each other's misses. Returns 1 if there are no links.
    """
    sample = nodes.orderBy(xxhash64("node")).limit(num_probes)
    probes = sample.join(linked, "node", "left").fillna(0, ["n_links"]).toArrow()
    broadcast_probes = nodes.sparkSession.sparkContext.broadcast(probes)

    def count_exact_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        probe_table = broadcast_probes.value
        labels = probe_table["label"].combine_chunks().dictionary_encode()
        ids = probe_table["node"].to_numpy()
        matrix = to_matrix(probe_table["embedding"])
        totals = np.zeros(len(probe_table))
        for input_batch in batches:
            for batch in pa.table(input_batch).to_batches(_AUDIT_BATCH_SIZE):
                probe_idx, row_idx = np.nonzero(
                    cosine_similarities(matrix, to_matrix(batch["embedding"]))
                    >= threshold
                )
                label_codes = (
                    pc.index_in(batch["label"], labels.dictionary)
                    .fill_null(-1)
                    .to_numpy()
                )
                is_link = label_codes[row_idx] == labels.indices.to_numpy()[probe_idx]
                is_link &= batch["node"].to_numpy()[row_idx] != ids[probe_idx]
                np.add.at(
                    totals,
                    probe_idx[is_link],
                    batch["copies"].to_numpy()[row_idx[is_link]],
                )
        yield 0, totals

    expected = sum_arrays(nodes.drop("digest"), count_exact_links).get(
        0, np.zeros(len(probes))
    )
    found = probes["n_links"].to_numpy()[expected > 0]
    expected = expected[expected > 0]
    return (
        min(1.0, found.sum() / expected.sum(), (found / expected).mean())
        if expected.size
        else 1.0
    )


def _join_links_to_items(
    items: DataFrame, nodes: DataFrame, linked: DataFrame
) -> DataFrame:
    links_by_digest = nodes.join(linked, "node", "left").select(
        "digest",
        coalesce("root", "node").alias("root"),
        (zero_if_null("n_links") + col("copies") - 1).alias("n_links"),
    )
    component = coalesce("root", "vec_id")
    return salted_join(
        items,
        links_by_digest.filter("n_links > 0"),
        ["digest"],
        spread_by=["vec_id"],
        how="left",
    ).select(
        "vec_id",
        zero_if_null("n_links").alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )
