"""Least-squares return models: monthly premia, yearly refitted forecasts and factor importance."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, expr, sqrt, try_divide

from tidepanel.columns import STOCK_MONTH_KEYS
from tidepanel.functions.stats import sample_std
from tidepanel.models.cross_products import CrossProducts, cross_products, pooled
from tidepanel.models.dataset import LABEL, LIQUIDITY_INPUTS, is_labelled, year
from tidepanel.scaling.tasks import create_local_dataframe

MIN_MONTH_ROWS = 10
MIN_TRAINING_ROWS = 100


def factor_premia(
    df: DataFrame, features: Sequence[str] = LIQUIDITY_INPUTS
) -> DataFrame:
    """Estimate Fama-MacBeth premia by averaging monthly cross-sectional regression coefficients.

    Months with too few rows or no unique solution are skipped.
    """
    by_month = cross_products(
        df.filter(is_labelled()), [*features, LABEL], col("yearmon")
    )
    fits = [
        stats.least_squares()
        for stats in by_month.values()
        if stats.count >= MIN_MONTH_ROWS
    ]
    rows = [
        pair
        for fit in fits
        if fit is not None
        for pair in zip(["intercept", *features], fit)
    ]
    premium = avg("coefficient")
    std_error = sample_std("coefficient") / sqrt(count("*"))
    return (
        create_local_dataframe(df.sparkSession, rows, "term string, coefficient double")
        .groupBy("term")
        .agg(
            count("*").alias("month_count"),
            premium.alias("premium"),
            std_error.alias("std_error"),
            try_divide(premium, std_error).alias("t_stat"),
        )
    )


def yearly_forecasts(
    df: DataFrame, features: Sequence[str] = LIQUIDITY_INPUTS
) -> DataFrame:
    """Forecast each year of a pinned DataFrame with a model fitted on all earlier years.

    Years with too few training rows or no unique solution are omitted.
    """
    years = [row[0] for row in df.select(year()).distinct().collect()]
    rows = [
        (test_year, train_stats.count, train_stats.least_squares().tolist())
        for test_year, train_stats in _expanding_cross_products(
            _cross_products_by_year(df, features), years
        ).items()
    ]
    models = create_local_dataframe(
        df.sparkSession, rows, "year int, training_rows long, b array<double>"
    )
    terms = [f"b[{index}] * {name}" for index, name in enumerate(features, 1)]
    forecast = expr(" + ".join(["b[0]", *terms])).alias("forecast")
    return (
        df.withColumn("year", year())
        .join(broadcast(models), "year")
        .select(*STOCK_MONTH_KEYS, "training_rows", forecast, LABEL)
    )


def factor_importance(
    df: DataFrame, features: Sequence[str] = LIQUIDITY_INPUTS
) -> DataFrame:
    """Compute the out-of-sample R2 of `yearly_forecasts` and its drop without each feature."""
    by_year = _cross_products_by_year(df, features)
    train_stats_by_year = _expanding_cross_products(by_year, by_year)
    baseline_sse = sum(
        by_year[test_year].label_squares for test_year in train_stats_by_year
    )

    def r2(excluded_index: int | None) -> float:
        squared_errors = [
            by_year[test_year].squared_error(train_stats.least_squares(excluded_index))
            for test_year, train_stats in train_stats_by_year.items()
        ]
        return 1 - sum(squared_errors) / baseline_sse

    rows = [
        (name, r2(None), r2(index))
        for index, name in enumerate(features)
        if baseline_sse > 0
    ]
    scores = create_local_dataframe(
        df.sparkSession, rows, "term string, r2_full double, r2_without double"
    )
    return scores.withColumn("importance", col("r2_full") - col("r2_without"))


def _cross_products_by_year(
    df: DataFrame, features: Sequence[str]
) -> dict[int, CrossProducts]:
    return cross_products(df.filter(is_labelled()), [*features, LABEL], year())


def _expanding_cross_products(
    by_year: dict[int, CrossProducts], years: Iterable[int]
) -> dict[int, CrossProducts]:
    """Pool the cross products of all years before each of `years`.

    Years with too few training rows or no unique solution are omitted.
    """
    train_stats_by_year = {
        test_year: pooled(
            stats for train_year, stats in by_year.items() if train_year < test_year
        )
        for test_year in years
    }
    return {
        test_year: stats
        for test_year, stats in train_stats_by_year.items()
        if stats
        and stats.count >= MIN_TRAINING_ROWS
        and stats.least_squares() is not None
    }
