"""Exact top-k search with vector-approximation files (Weber, Schek and Blott, 1998).

The index partitions the vectors into blocks and separately stores a quantized copy, with one grid
cell number per component. The cells give lower and upper bounds on a query's score.

1. Scan batches of queries against stripes of quantized blocks, in tasks of bounded size. No exact
   vectors are read.
2. Compute a pruning threshold per query: its k-th highest lower bound overall. Only vectors whose
   upper bound reaches the threshold remain candidates.
3. Fetch the candidates' exact vectors by descending upper bound, in rounds of increasing size,
   until a query's next bound is below its k-th best score.

Neither side is collected or broadcast.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from tidepanel.llm import approximations
from tidepanel.llm.approximations import CANDIDATE_SCHEMA, EUCLIDEAN, INNER_PRODUCT
from tidepanel.llm.vectors import is_searchable
from tidepanel.scaling.joins import attach
from tidepanel.scaling.limits import get_shuffle_partitions
from tidepanel.scaling.tasks import pickle_by_value, create_local_dataframe
from tidepanel.scaling.workspace import pin

_QUERY = ["batch", "query"]
_ADDRESS = ["block", "slot"]
_BLOCKS_PER_STRIPE = 16


class VectorIndex(NamedTuple):
    """Index tables: `cells` has one row per block, and `vectors` one per (block, slot)."""

    cells: DataFrame
    vectors: DataFrame


def build_index(
    vectors: DataFrame, bits: int = 8, block_rows: int = 8192
) -> VectorIndex:
    """Build and materialize the vector-approximation index of `vectors` (vec_id, embedding).

    Each block has its own grid, with `2 ** bits` equal-frequency cells per dimension. Rows with a
    null id, a null vector, or a null or non-finite component are dropped. Duplicate rows are
    removed, shorter vectors are zero-padded, and other columns are ignored.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell number has 1 to 8 bits")

    def quantize(block: pa.Table) -> pa.Table:
        return approximations.quantize_block(block, bits)

    exact_vectors = _assign_blocks(vectors, block_rows)
    schema = "block long, ids binary, marks binary, cells binary"
    cells = exact_vectors.groupBy("block").applyInArrow(
        pickle_by_value(quantize), schema
    )
    return VectorIndex(pin(cells), exact_vectors)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    metric: str = INNER_PRODUCT,
    *,
    exclude_own_id: bool = True,
    batch_rows: int = 8192,
) -> DataFrame:
    """Return up to `k` top-scoring indexed vectors for each of `queries` (vec_id, embedding).

    The output has query_id, a 1-based `rank`, vec_id and `score`: the inner product or the negative
    squared distance, so higher is better. Scores are exact bigints if both sides hold integers and
    doubles otherwise; the search fails with an `OverflowError` rather than rank an overflowed
    score. Ties go to the smaller vec_id. Queries are filtered and deduplicated as in `build_index`,
    and no rows are returned if either side is empty. The cells are shuffled once per `batch_rows`
    queries; the batch size does not affect the result.
    """
    if k < 1 or metric not in (INNER_PRODUCT, EUCLIDEAN):
        raise ValueError(
            f"Need k >= 1, and {INNER_PRODUCT} or {EUCLIDEAN} as the metric"
        )

    def scan_tile(
        tile_key: tuple[pa.Scalar, ...], blocks: pa.Table, batch: pa.Table
    ) -> pa.Table:
        candidates = approximations.scan_candidates(
            blocks, batch, k, metric, exclude_own_id
        )
        return candidates.append_column(
            "batch", pa.repeat(tile_key[0], len(candidates))
        )

    def score_tile(requests: pa.Table, exact_vectors: pa.Table) -> pa.Table:
        return approximations.score(requests, exact_vectors, k, metric, exclude_own_id)

    batched_queries = _assign_blocks(queries, batch_rows)
    schema = from_arrow_schema(CANDIDATE_SCHEMA).add("batch", "long")
    pending = _prune_candidates(
        _cogroup_tiles(index.cells, batched_queries).applyInArrow(
            pickle_by_value(scan_tile), schema
        ),
        k,
    )
    batched_queries = batched_queries.toDF(*_QUERY, "query_id", "vector")

    component_types = {_component_type(index.vectors), _component_type(queries)}
    score_type = "long" if component_types == {"long"} else "double"
    schema = f"batch long, query long, query_id long, vec_id long, score {score_type}"
    rank = row_number().over(
        Window.partitionBy(*_QUERY).orderBy(desc("score"), "vec_id")
    )
    top_k = create_local_dataframe(queries.sparkSession, [], f"{schema}, rank int")
    fetch_limit = 2 * k
    while not pending.isEmpty():
        to_fetch = pending.where(col("place") <= fetch_limit)
        cogrouped = _group_block_requests(to_fetch, batched_queries).cogroup(
            _group_by_tile(_fetched(index.vectors, to_fetch))
        )
        scored = top_k.drop("rank").union(
            cogrouped.applyInArrow(pickle_by_value(score_tile), schema)
        )
        top_k = pin(scored.withColumn("rank", rank).where(col("rank") <= k))
        pending = pin(
            pending.where(col("place") > fetch_limit)
            .join(
                top_k.where(col("rank") == k).select(*_QUERY, "score"), _QUERY, "left"
            )
            .where(col("score").isNull() | (col("bound") >= col("score")))
            .drop("score")
        )
        fetch_limit *= 4
    return top_k.select("query_id", "rank", "vec_id", "score")


def _component_type(vectors: DataFrame) -> str:
    (field,) = vectors.select("embedding").schema
    return "long" if isinstance(field.dataType.elementType, IntegralType) else "double"


def _assign_blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Return distinct valid rows as (block, slot, vec_id, embedding), with slots ordered by id."""
    valid_vectors = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast(f"array<{_component_type(vectors)}>"),
    ).where(col("vec_id").isNotNull() & is_searchable(col("embedding")))
    num_blocks = max(1, math.ceil(vectors.count() / block_rows))
    slot = (
        row_number().over(Window.partitionBy("block").orderBy("vec_id", "embedding"))
        - 1
    )
    return pin(
        valid_vectors.distinct()
        .withColumn("block", pmod(xxhash64("vec_id"), lit(num_blocks)))
        .select("block", slot.cast("long").alias("slot"), "vec_id", "embedding")
    )


def _cogroup_tiles(cells: DataFrame, batched_queries: DataFrame) -> PandasCogroupedOps:
    """Cogroup each block stripe with each query batch. Uses more stripes if batches are few."""
    packed_queries = batched_queries.groupBy("block").applyInArrow(
        pickle_by_value(approximations.pack), "block long, ids binary, queries binary"
    )
    num_batches = 1 + (batched_queries.agg(F.max("block")).first()[0] or 0)
    num_blocks = cells.count()
    num_partitions = get_shuffle_partitions(cells.sparkSession)
    num_stripes = max(
        1,
        math.ceil(num_blocks / _BLOCKS_PER_STRIPE),
        min(num_blocks, num_partitions // num_batches),
    )

    def replicate_and_group(
        df: DataFrame, column_name: str, num_replicas: int
    ) -> GroupedData:
        replica_ids = explode(sequence(lit(0).cast("long"), lit(num_replicas - 1)))
        return _group_by_tile(df.withColumn(column_name, replica_ids), "stripe")

    grouped_cells = replicate_and_group(
        cells.withColumn("stripe", col("block") % num_stripes), "batch", num_batches
    )
    return grouped_cells.cogroup(
        replicate_and_group(
            packed_queries.withColumnRenamed("block", "batch"), "stripe", num_stripes
        )
    )


def _prune_candidates(bounds: DataFrame, k: int) -> DataFrame:
    """Keep candidates that reach their query's threshold, ranked in `place` by descending bound."""
    bound = col("bound")
    is_candidate = col("slots") > 0
    rank_window = Window.partitionBy(*_QUERY).orderBy(bound.desc(), *_ADDRESS)
    lower_bounds_above = count_if(~is_candidate).over(
        Window.partitionBy(*_QUERY).orderBy(bound.desc(), is_candidate.desc())
    )
    return pin(
        bounds.withColumn("floors_above", lower_bounds_above)
        .where(is_candidate & (col("floors_above") < k))
        .select(*bounds.columns, row_number().over(rank_window).alias("place"))
    )


def _group_block_requests(due: DataFrame, batched_queries: DataFrame) -> GroupedData:
    single_slots = collect_list(when(col("slots") == 1, col("slot"))).alias("slots")
    return _group_by_tile(
        due.groupBy(*_QUERY, "block").agg(single_slots).join(batched_queries, _QUERY)
    )


def _fetched(vectors: DataFrame, due: DataFrame) -> DataFrame:
    """Fetch the exact vectors of the candidates in `due`, once per requesting batch."""
    slot_ranges = due.select("batch", *_ADDRESS, "slots").distinct()
    requested_slots = pin(
        slot_ranges.withColumn(
            "slot", explode(expr("sequence(slot, slot + slots - 1)"))
        )
        .groupBy(*_ADDRESS)
        .agg(collect_set("batch").alias("batches"))
    )
    joined = attach(vectors, requested_slots, _ADDRESS, spread_by=["vec_id"])
    columns = [*_ADDRESS, "vec_id", "embedding"]
    return joined.select(explode("batches"), *columns).toDF("batch", *columns)


def _group_by_tile(df: DataFrame, partition_col: str = "block") -> GroupedData:
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartition(num_partitions, "batch", partition_col).groupBy(
        "batch", partition_col
    )
