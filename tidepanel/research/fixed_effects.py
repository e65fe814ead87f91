"""Abnormal turnover: the residual of log turnover after stock and month fixed effects.

The fit is exact and non-iterative. Demeaning by stock absorbs the stock effects, leaving normal
equations in the month effects only. The calendar limits these to 2,400 unknowns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    exp,
    log,
    size,
    sort_array,
)

from tidepanel.columns import STOCK_MONTH_KEYS
from tidepanel.scaling.tasks import create_local_dataframe, sum_arrays
from tidepanel.scaling.workspace import pin

_SINGULARITY_TOLERANCE = 1e-12


def compute_abnormal_turnover(panel: DataFrame) -> DataFrame:
    """Compute `expected_turn` and `abnormal_ratio` for each stock-month with a positive `turn`."""
    observed = panel.filter(col("turn") > 0).select(*STOCK_MONTH_KEYS, "turn")
    demeaned = pin(observed.withColumn("centred", _demean_by_stock(log("turn"))))
    residual = col("centred") - _demean_by_stock(col("month_effect"))
    return (
        demeaned.join(broadcast(_estimate_month_effects(demeaned)), "yearmon")
        .withColumn("abnormal_ratio", exp(residual))
        .withColumn("expected_turn", col("turn") / col("abnormal_ratio"))
        .select(*STOCK_MONTH_KEYS, "turn", "expected_turn", "abnormal_ratio")
    )


def _demean_by_stock(value: Column) -> Column:
    return value - avg(value).over(Window.partitionBy("stock_id"))


def _estimate_month_effects(panel: DataFrame) -> DataFrame:
    schema = "yearmon int, month_effect double"
    monthly_stats = sorted(
        panel.groupBy("yearmon").agg(count("*"), F.sum("centred")).collect()
    )
    if not monthly_stats:
        return create_local_dataframe(panel.sparkSession, [], schema)
    months, counts, sums = map(np.array, zip(*monthly_stats))
    # Effects are identified only up to a constant per connected component of the panel. Scaling
    # bounds the eigenvalues to [0, 1], which separates the null space from thinly traded months.
    scale = 1 / np.sqrt(counts)
    normal_matrix = np.eye(len(months)) - _compute_month_overlap_matrix(
        panel, months
    ) * np.outer(scale, scale)
    eigvals, eigvecs = np.linalg.eigh(normal_matrix)
    eigvals, eigvecs = (
        eigvals[eigvals > _SINGULARITY_TOLERANCE],
        eigvecs[:, eigvals > _SINGULARITY_TOLERANCE],
    )
    effects = scale * (eigvecs @ ((scale * sums) @ eigvecs / eigvals))
    return create_local_dataframe(
        panel.sparkSession, zip(months.tolist(), effects.tolist()), schema
    )


def _compute_month_overlap_matrix(panel: DataFrame, months: np.ndarray) -> np.ndarray:
    """Count the stocks common to each pair of months, weighting each by 1 / its row count."""
    patterns = (
        panel.groupBy("stock_id")
        .agg(sort_array(collect_list("yearmon")).alias("months"))
        .groupBy("months")
        .agg((count("*") / size("months")).alias("weight"))
    )

    def sum_overlaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        total = np.zeros((len(months), len(months)))
        for batch in batches:
            mask = np.zeros((len(batch), len(months)))
            row_indices = batch["months"].value_parent_indices().to_numpy()
            mask[
                row_indices,
                np.searchsorted(months, batch["months"].flatten().to_numpy()),
            ] = 1
            total += (mask.T * batch["weight"].to_numpy()) @ mask
        yield 0, total

    return sum_arrays(patterns, sum_overlaps)[0].reshape(len(months), len(months))
