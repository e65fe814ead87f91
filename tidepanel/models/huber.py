"""Linear return model with Huber loss, which is quadratic for small errors and linear otherwise.

MLlib's Huber regression estimates a scale along with the coefficients. Here the threshold is a
fixed return, so the model is fitted with damped Newton steps, using one aggregation per step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit

from tidepanel.functions.vectors import linear
from tidepanel.models.dataset import LABEL, LIQUIDITY_INPUTS
from tidepanel.scaling.tasks import create_local_dataframe

_CONVERGENCE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class _LossState:
    """The loss, negative gradient and curvature matrices at a given coefficient vector."""

    coefficients: np.ndarray
    rows: int
    loss: float
    descent: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Compute the coefficient update.

        Damping near 0 gives a Newton step. Damping of 1 gives an iteratively reweighted least
        squares (IRLS) step, which does not increase the loss.
        """
        curvature = self.inlier_curvature + damping * self.outlier_curvature
        return np.linalg.lstsq(curvature, self.descent, rcond=1e-13)[0]


def fit_huber_model(
    train_df: DataFrame,
    features: Sequence[str] = LIQUIDITY_INPUTS,
    threshold: float = 0.1,
) -> DataFrame:
    """Fit coefficients that minimise total Huber loss on labelled rows of a pinned DataFrame."""
    best = _minimise(train_df, features, threshold)
    terms = zip(["intercept", *features], best.coefficients) if best.rows else ()
    rows = [(*term, best.rows) for term in terms]
    schema = "term string, coefficient double, training_rows long"
    return create_local_dataframe(train_df.sparkSession, rows, schema)


def _minimise(
    train_df: DataFrame, features: Sequence[str], threshold: float
) -> _LossState:
    """Iterate until the step is within tolerance or even an IRLS step fails to reduce the loss."""
    best = _evaluate_loss(train_df, features, np.zeros(len(features) + 1), threshold)
    damping = 0.01
    while True:
        step = best.step(damping)
        if np.abs(step).max() <= _CONVERGENCE_TOLERANCE:
            return best
        candidate = _evaluate_loss(
            train_df, features, best.coefficients + step, threshold
        )
        if candidate.loss < best.loss:
            best, damping = candidate, max(damping / 10, 1e-9)
        elif damping == 1:
            return best
        else:
            damping = min(damping * 10, 1)


def _evaluate_loss(
    train_df: DataFrame,
    features: Sequence[str],
    coefficients: np.ndarray,
    threshold: float,
) -> _LossState:
    terms = ["1", *features]
    abs_error = F.abs("error")
    grouped = (
        train_df.withColumn("error", col(LABEL) - linear(features, coefficients))
        .withColumn("weight", threshold / greatest(abs_error, lit(threshold)))
        .groupBy((abs_error > threshold).alias("is_outlier"))
    )
    product_exprs = [
        f"sum(weight * {min(a, b)} * {max(a, b)})" for a in terms for b in terms
    ]
    group_stats = grouped.agg(
        count("*").alias("rows"),
        expr("sum(error * error * weight * (1 - weight / 2))").alias("loss"),
        expr(f"array({', '.join(f'sum(weight * error * {a})' for a in terms)})").alias(
            "descent"
        ),
        expr(f"array({', '.join(product_exprs)})").alias("curvature"),
    ).collect()

    descent = np.zeros(len(terms))
    curvatures = np.zeros((2, len(terms), len(terms)))
    for stats in group_stats:
        descent += stats.descent
        curvatures[int(stats.is_outlier)].flat = stats.curvature
    row_count = sum(stats.rows for stats in group_stats)
    loss = sum(stats.loss for stats in group_stats)
    return _LossState(coefficients, row_count, loss, descent, *curvatures)
