"""An exact rarest-first prefix filter (Xiao et al., 2008) for sets that signatures cannot separate.

Documents generated from one template share most signatures without being similar enough to match.
To prune these pairs, order all shingles by frequency. If the rarest shingle two sets share is the
n-th most frequent in either, their overlap is at most n, which gives an upper bound on the size of
a matching set: the shingle's `reach`. A set is indexed (as a *host*) under shingles whose reach is
at least its own size, and *probes* with those whose reach is at least the minimum size of a match.
Every matching pair is a host and a probe of the same shingle, with the smaller set as the host. A
templated document is indexed only under its own rare shingles, so no probe hits it.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tidepanel.functions.stats import int_divide
from tidepanel.llm.words import iter_text_slices
from tidepanel.scaling.joins import salted_join
from tidepanel.scaling.tasks import pickle_by_value
from tidepanel.scaling.workspace import pin

# Composite key of a comparison group. The second column flags whether the host group is a core.
_GROUP_PAIR_KEY = ["left_team", "right_team"]


def prefix_seats(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign sets to comparison groups for `compare_sets`.

    Each matching pair appears exactly once with its smaller set on the left. `sets` has doc_id,
    n_shingles, shingles and `core`. Sets with the same core are already known to be linked and are
    not compared.
    """
    prefixes = _prefix_shingles(sets, threshold)
    hosts = _with_host_groups(prefixes.filter("reach >= size"))
    sort_key = struct("size", "doc_id")
    inverted_index = pin(
        hosts.groupBy("shingle", *_GROUP_PAIR_KEY, "core")
        .agg(F.min(sort_key).alias("smallest"), F.max("reach").alias("reach"))
        .groupBy("shingle")
        .agg(
            collect_list(struct(*_GROUP_PAIR_KEY, "core", "smallest", "reach")).alias(
                "parties"
            )
        )
    )
    candidate_groups = F.filter(
        "parties",
        lambda group: (group["smallest"] < sort_key)
        & (group["reach"] >= col("size"))
        & (group["smallest"]["size"] <= col("reach"))
        & coalesce(group["core"] != col("core"), lit(True)),
    )
    probes = salted_join(
        prefixes, inverted_index, ["shingle"], spread_by=["doc_id"]
    ).select("doc_id", inline(candidate_groups))

    def build_assignments(members: DataFrame, on_right: bool) -> DataFrame:
        side_columns = {"within": lit(False), "on_right": lit(on_right)}
        return (
            members.select("doc_id", *_GROUP_PAIR_KEY)
            .distinct()
            .withColumns(side_columns)
        )

    return pin(
        build_assignments(hosts, on_right=False).union(
            build_assignments(probes, on_right=True)
        )
    )


def _prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's probing prefix shingles with their `reach`, excluding unshared shingles."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in iter_text_slices(full_batch["shingles"])
        ):
            shingles = np.frombuffer(b"".join(batch["shingles"].to_pylist()), np.int64)
            row_indices = np.repeat(np.arange(len(batch)), batch["size"].to_numpy())
            yield batch.drop_columns("shingles").take(row_indices).append_column(
                "shingle", shingles
            )

    doc_shingles = sets.selectExpr(
        "doc_id", "core", "n_shingles AS size", "shingles"
    ).mapInArrow(
        pickle_by_value(explode_shingles),
        "doc_id long, core long, size long, shingle long",
    )
    shared_shingles = pin(doc_shingles.groupBy("shingle").count().filter("count > 1"))
    frequency_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    )
    numerator, denominator = threshold.as_integer_ratio()
    return pin(
        salted_join(doc_shingles, shared_shingles, ["shingle"], spread_by=["doc_id"])
        .withColumn(
            "reach",
            int_divide(
                frequency_rank.cast("long") * (numerator + denominator), numerator
            )
            - col("size"),
        )
        .filter(col("reach") * denominator >= col("size") * numerator)
        .drop("count")
    )


def _with_host_groups(hosts: DataFrame) -> DataFrame:
    """Assign hosts to a few groups, so a probing set is shuffled once per group, not per host.

    Each core forms one group. Any other host is grouped by the smallest doc_id indexed under its
    most frequent shingles.
    """
    buckets = pin(
        hosts.groupBy("shingle").agg(
            count("*").alias("hosts"), F.min("doc_id").alias("leader")
        )
    )
    doc_window = Window.partitionBy("doc_id")
    representative_id = F.min(
        when(2 * col("hosts") >= col("most"), col("leader"))
    ).over(doc_window)
    return pin(
        salted_join(hosts, buckets, ["shingle"], spread_by=["doc_id"])
        .withColumn("most", F.max("hosts").over(doc_window))
        .select(
            *hosts.columns,
            coalesce("core", representative_id).alias("left_team"),
            col("core").isNotNull().cast("long").alias("right_team"),
        )
    )
