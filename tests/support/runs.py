"""Run queries concurrently, since a single query leaves most cores idle on small tables."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import SparkSession

from tidepanel.plans import catalog


def run_queries(
    spark: SparkSession, query_names: Iterable[str], data_dir: str
) -> dict[str, Future]:
    """Return a completed future per query; `result()` returns an Arrow table or raises its error."""

    def run_query(name: str):
        return catalog.queries()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}
