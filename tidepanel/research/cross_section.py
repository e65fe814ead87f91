"""Monthly cross-sectional factor statistics and normalisation.

Inputs have one row per stock-month and are scanned more than once, so they should be pinned. The
number of stocks is unbounded, so a month is only processed in a single task after a size check.
Tables with one row per month and factor are broadcast, since the calendar bounds their size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    least,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from tidepanel.columns import FACTORS, STOCK_MONTH_KEYS
from tidepanel.functions.stats import (
    zero_if_null,
    positive_or_null,
    sample_std,
    has_multiple_values,
)
from tidepanel.scaling.joins import attach
from tidepanel.scaling.limits import get_rows_per_task
from tidepanel.scaling.ranks import average_rank, percentile, with_ranks
from tidepanel.scaling.tasks import pickle_by_value
from tidepanel.scaling.workspace import pin

CROSS_SECTION_KEYS = ["yearmon", "factor"]

# Larger factor sets are ranked in batches of this size, as one row per value would cost far more.
_FACTORS_PER_BATCH = 12


def unpivot_non_null_factors(
    table: DataFrame, factors: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Unpivot to long format, with one (`factor`, `value`) row per stock-month and non-null factor."""
    return _unpivot(table, factors, *extra_cols).filter(col("value").isNotNull())


def get_scaled_column_names(factors: Sequence[str]) -> list[str]:
    return [f"x_{factor}" for factor in factors]


def rank_scale_factors(table: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Replace each factor with `x_<factor>`, its rank within the month scaled to (-1, 1).

    Ties get their average rank, and nulls are filled with the midpoint, 0.
    """
    scaled_cols = get_scaled_column_names(factors)
    use_batches = len(factors) > _FACTORS_PER_BATCH and _each_month_fits_in_task(table)
    scored, score_exprs = (
        _compute_scores_by_batch if use_batches else _compute_scores_by_factor
    )(table, factors)
    if len(factors) > _FACTORS_PER_BATCH:
        # A stock-month's scores span many partitions, so pivoting first would shuffle mostly nulls.
        scored = scored.repartition(*STOCK_MONTH_KEYS)
    pivoted = scored.groupBy(*STOCK_MONTH_KEYS).agg(
        *[
            F.expr(f"max({expr}) AS {name}")
            for expr, name in zip(score_exprs, scaled_cols)
        ]
    )
    other_cols = [
        name for name in table.columns if name not in (*STOCK_MONTH_KEYS, *factors)
    ]
    scaled = table.join(pivoted, STOCK_MONTH_KEYS, "left").fillna(0, scaled_cols)
    return scaled.select(*STOCK_MONTH_KEYS, *scaled_cols, *other_cols)


def _each_month_fits_in_task(table: DataFrame) -> bool:
    (max_rows,) = (
        table.groupBy("yearmon").count().agg(zero_if_null(F.max("count"))).first()
    )
    return max_rows <= get_rows_per_task(table.sparkSession)


def _compute_scores_by_factor(
    table: DataFrame, factors: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return one scored row per stock-month and factor, and SQL to extract each factor's score."""
    ranked = with_ranks(
        unpivot_non_null_factors(table, factors), CROSS_SECTION_KEYS, "value"
    )
    scored = ranked.withColumn("score", 2 * average_rank() / (col("peers") + 1) - 1)
    return scored, [f"IF(factor = '{factor}', score, NULL)" for factor in factors]


def _compute_scores_by_batch(
    table: DataFrame, factors: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Score like `_compute_scores_by_factor`, with one row per stock-month and factor batch.

    Each (month, batch) group is ranked in a single task.
    """
    casts = [f"double({factor})" for factor in factors]
    size = _FACTORS_PER_BATCH
    batches = [
        f"array({', '.join(casts[start : start + size])})"
        for start in range(0, len(casts), size)
    ]
    batched = table.selectExpr(
        *STOCK_MONTH_KEYS, f"posexplode(array({', '.join(batches)})) AS (band, cells)"
    )
    scored = batched.groupBy("yearmon", "band").applyInArrow(
        pickle_by_value(_score_factor_batch), batched.schema
    )
    positions = [divmod(index, size) for index in range(len(factors))]
    return scored, [
        f"IF(band = {batch}, cells[{offset}], NULL)" for batch, offset in positions
    ]


def _score_factor_batch(month: pa.Table) -> pa.Table:
    """Replace the values in `cells` with their scaled ranks. As in Spark, NaN sorts highest."""
    cells = month["cells"].combine_chunks().flatten()
    values, is_valid = (
        flat.to_numpy(zero_copy_only=False).reshape(len(month), -1)
        for flat in (cells, cells.is_valid())
    )
    scores = np.zeros(values.shape)
    for factor_values, mask, factor_scores in zip(values.T, is_valid.T, scores.T):
        _, inverse, ties = np.unique(
            factor_values[mask], return_inverse=True, return_counts=True
        )
        ranks = np.cumsum(ties) - ties + (ties + 1) / 2
        factor_scores[mask] = (2 * ranks / (len(inverse) + 1) - 1)[inverse]
    offsets = np.arange(0, scores.size + 1, scores.shape[1], dtype=np.int32)
    scored = pa.ListArray.from_arrays(
        offsets, pa.array(scores.ravel(), mask=~is_valid.ravel())
    )
    field = month.schema.field("cells")
    return month.drop_columns("cells").append_column(field, scored.cast(field.type))


def compute_monthly_factor_stats(
    table: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Compute each factor's monthly coverage, mean, standard deviation, min, max and exact median."""
    medians = (
        with_ranks(
            unpivot_non_null_factors(table, factors), CROSS_SECTION_KEYS, "value"
        )
        .groupBy(*CROSS_SECTION_KEYS)
        .agg(percentile("value", 50).alias("median_value"))
    )
    return (
        _unpivot(table, factors)
        .groupBy(*CROSS_SECTION_KEYS)
        .agg(
            count("*").alias("stock_count"),
            count("value").alias("value_count"),
            avg("value").alias("mean_value"),
            sample_std("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .join(broadcast(medians), CROSS_SECTION_KEYS, "left")
        .select(
            *CROSS_SECTION_KEYS,
            *("stock_count", "value_count", "mean_value", "std_value"),
            *("min_value", "median_value", "max_value"),
        )
    )


def compute_winsorized_zscores(
    table: DataFrame, factors: Sequence[str] = FACTORS, tail_percent: int = 1
) -> DataFrame:
    """Winsorize each factor at its exact monthly tail percentiles, then compute z-scores."""
    values = unpivot_non_null_factors(table, factors)
    bounds = (
        with_ranks(values, CROSS_SECTION_KEYS, "value")
        .groupBy(*CROSS_SECTION_KEYS)
        .agg(
            percentile("value", tail_percent).alias("floor"),
            percentile("value", 100 - tail_percent).alias("ceiling"),
        )
    )
    clipped = values.join(broadcast(pin(bounds)), CROSS_SECTION_KEYS).withColumn(
        "clipped", least(greatest("value", "floor"), "ceiling")
    )
    moments = clipped.groupBy(*CROSS_SECTION_KEYS).agg(
        avg("clipped").alias("mean"), sample_std("clipped").alias("std")
    )
    z_score = (col("clipped") - col("mean")) / positive_or_null("std")
    return clipped.join(broadcast(moments), CROSS_SECTION_KEYS).select(
        *STOCK_MONTH_KEYS, "factor", "clipped", z_score.alias("z_score")
    )


def neutralize_factors(table: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Return each factor's monthly OLS residuals on `log_size` and `industry_code` fixed effects.

    Demeaning by industry absorbs the fixed effects, leaving one slope per factor and month.
    """
    valid_rows = table.dropna(subset=["log_size", "industry_code"])
    values = unpivot_non_null_factors(valid_rows, factors, "log_size", "industry_code")
    keys = [*CROSS_SECTION_KEYS, "industry_code"]
    window = Window.partitionBy(*CROSS_SECTION_KEYS)
    slope = try_divide(F.sum("xy").over(window), F.sum("xx").over(window))
    industry_stats = (
        values.groupBy(*keys)
        .agg(
            avg("log_size").alias("mean_size"),
            avg("value").alias("mean_value"),
            when(has_multiple_values("log_size"), regr_sxx("value", "log_size")).alias(
                "xx"
            ),
            when(has_multiple_values("log_size"), regr_sxy("value", "log_size")).alias(
                "xy"
            ),
        )
        .withColumn("slope", zero_if_null(slope))
    )
    residual = F.expr("value - mean_value - slope * (log_size - mean_size) AS residual")
    fitted = attach(values, pin(industry_stats), keys, spread_by=["stock_id"])
    return fitted.select(*STOCK_MONTH_KEYS, "factor", residual)


def _unpivot(table: DataFrame, factors: Sequence[str], *extra_cols: str) -> DataFrame:
    as_doubles = table.selectExpr(
        *STOCK_MONTH_KEYS, *extra_cols, *[f"double({f}) AS {f}" for f in factors]
    )
    return as_doubles.unpivot(
        [*STOCK_MONTH_KEYS, *extra_cols], list(factors), "factor", "value"
    )
