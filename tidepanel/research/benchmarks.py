"""The market, size and value factors (Fama and French, 1993), and alphas against them."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, avg, coalesce, col, count, lit, when

from tidepanel.columns import FACTORS
from tidepanel.functions.months import month_index, index_to_yearmon
from tidepanel.functions.stats import weighted_mean
from tidepanel.models.cross_products import cross_products
from tidepanel.research.cross_section import (
    CROSS_SECTION_KEYS,
    unpivot_non_null_factors,
)
from tidepanel.scaling.ranks import bucket, with_ranks
from tidepanel.scaling.tasks import create_local_dataframe
from tidepanel.scaling.workspace import pin

BENCHMARKS = ["market_excess", "smb", "hml"]
OUTCOME = "next_excess_return"
MIN_MONTHS = 24

_SMALL, _BIG = 1, 2
# Inclusive book-to-market decile range for each of the three styles.
_GROWTH = (1, 3)
_NEUTRAL = (4, 7)
_VALUE = (8, 10)
_ALPHAS_SCHEMA = (
    "factor string, decile int, month_count long, alpha double, alpha_std_error double,"
    " beta_market double, beta_smb double, beta_hml double"
)


def size_value_returns(panel: DataFrame) -> DataFrame:
    """Compute benchmark returns from a materialised panel with `market_value`, `bm` and `OUTCOME`.

    Each month, stocks with a positive `bm` are sorted independently by size and `bm`, including
    those with no next-month return. Portfolio returns are value-weighted next-month returns. The
    market portfolio includes all stocks. A factor is null if any of its portfolios has no return.
    """
    has_positive_bm = coalesce(col("bm") > 0, lit(False))
    by_size = with_ranks(panel.filter(has_positive_bm), ["yearmon"], "market_value")
    by_size = pin(by_size.select(*panel.columns, bucket(2).alias("size")))
    by_size_and_bm = with_ranks(by_size, ["yearmon"], "bm").withColumn(
        "bm_decile", bucket(10)
    )
    excess_return = col(OUTCOME)
    weight = col("market_value")

    def portfolio_return(size: int, style: tuple[int, int]) -> Column:
        in_portfolio = (col("size") == size) & col("bm_decile").between(*style)
        return weighted_mean(when(in_portfolio, excess_return), weight)

    styles = (_GROWTH, _NEUTRAL, _VALUE)
    smb = (
        sum(
            portfolio_return(_SMALL, style) - portfolio_return(_BIG, style)
            for style in styles
        )
        / 3
    )
    hml = (
        sum(
            portfolio_return(size, _VALUE) - portfolio_return(size, _GROWTH)
            for size in (_SMALL, _BIG)
        )
        / 2
    )
    return (
        by_size_and_bm.unionByName(
            panel.filter(~has_positive_bm), allowMissingColumns=True
        )
        .filter(excess_return.isNotNull() & weight.isNotNull())
        .groupBy(_next_month())
        .agg(
            count("*").alias("stock_count"),
            weighted_mean(excess_return, weight).alias("market_excess"),
            smb.alias("smb"),
            hml.alias("hml"),
        )
    )


def decile_alphas(
    panel: DataFrame, benchmarks: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Regress each factor's equal-weighted decile returns on the `size_value_returns` benchmarks.

    `panel` must be materialised and contain the factors and `OUTCOME`. Deciles with fewer than
    `MIN_MONTHS` complete months or no unique solution are skipped. `alpha` is monthly and is
    reported with the classical OLS standard error.
    """
    factor_index = array_position(lit(list(factors)), col("factor")) - 1
    observations = (
        with_ranks(
            unpivot_non_null_factors(panel, factors, OUTCOME),
            CROSS_SECTION_KEYS,
            "value",
        )
        .groupBy((10 * factor_index + bucket(10) - 1).alias("portfolio"), _next_month())
        .agg(avg(OUTCOME).alias("outcome"))
        .join(benchmarks, "yearmon")
        .dropna()
    )
    rows = []
    portfolio_stats = cross_products(
        observations, [*BENCHMARKS, "outcome"], col("portfolio")
    )
    for portfolio_id, stats in portfolio_stats.items():
        coefficients = stats.least_squares() if stats.count >= MIN_MONTHS else None
        if coefficients is not None:
            variance = stats.squared_error(coefficients) / (
                stats.count - len(coefficients)
            )
            std_error = math.sqrt(
                variance * np.linalg.inv(stats.matrix[:-1, :-1])[0, 0]
            )
            alpha, *betas = coefficients
            factor_name = factors[portfolio_id // 10]
            rows.append(
                (
                    factor_name,
                    portfolio_id % 10 + 1,
                    stats.count,
                    alpha,
                    std_error,
                    *betas,
                )
            )
    return create_local_dataframe(panel.sparkSession, rows, _ALPHAS_SCHEMA)


def _next_month() -> Column:
    return index_to_yearmon(month_index(col("yearmon")) + 1).alias("yearmon")
