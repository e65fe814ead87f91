"""Portfolio sorts. As in `cross_section`, the input is a checkpointed stock-month DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, min_by, sqrt, when

from tidepanel.columns import FACTORS
from tidepanel.functions.months import month_index
from tidepanel.functions.stats import (
    zero_if_null,
    positive_or_null,
    sample_std,
    has_multiple_values,
    weighted_mean,
)
from tidepanel.operators.panel import stock_month_window
from tidepanel.research.cross_section import (
    CROSS_SECTION_KEYS,
    unpivot_non_null_factors,
)
from tidepanel.scaling.ranks import bucket, with_ranks
from tidepanel.scaling.workspace import pin


def compute_decile_returns(
    df: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Compute the equal- and value-weighted `next_return` by factor, month and decile."""
    factor_values = unpivot_non_null_factors(df, factors, "next_return", "market_value")
    return (
        with_ranks(factor_values, CROSS_SECTION_KEYS, "value")
        .groupBy("factor", "yearmon", bucket(10).alias("decile"))
        .agg(
            count("*").alias("stock_count"),
            avg("next_return").alias("equal_return"),
            weighted_mean(col("next_return"), col("market_value")).alias(
                "weighted_return"
            ),
        )
    )


def compute_long_short_performance(
    decile_returns: DataFrame, lags: int = 3
) -> DataFrame:
    """Compute top-minus-bottom decile performance for each factor and weighting scheme.

    Only months with returns for at least two deciles are included. `t_stat` is adjusted for serial
    correlation over `lags` months (Newey and West, 1987), and `sharpe` is annualised.
    """
    spread = max_by("value", "decile") - min_by("value", "decile")
    monthly_spreads = (
        decile_returns.unpivot(
            [*CROSS_SECTION_KEYS, "decile"],
            [col("equal_return").alias("equal"), col("weighted_return").alias("value")],
            "weighting",
            "value",
        )
        .dropna(subset=["value"])
        .groupBy("factor", "weighting", month_index(col("yearmon")).alias("month_id"))
        .agg(when(count("*") > 1, spread).alias("spread"))
        .dropna(subset=["spread"])
    )
    series_window = Window.partitionBy("factor", "weighting")
    residual = col("error")

    def weighted_lag(lag: int) -> Column:
        lagged = F.sum(residual).over(
            series_window.orderBy("month_id").rangeBetween(-lag, -lag)
        )
        return 2 * (1 - lag / (lags + 1)) * zero_if_null(lagged)

    long_run_variance_term = residual * sum(
        map(weighted_lag, range(1, lags + 1)), residual
    )
    mean, std = avg("spread"), sample_std("spread")
    t_stat = when(
        has_multiple_values("spread"),
        F.sum("spread") / sqrt(positive_or_null(F.sum("long_run"))),
    )
    return (
        monthly_spreads.withColumn(
            "error", col("spread") - avg("spread").over(series_window)
        )
        .withColumn("long_run", long_run_variance_term)
        .groupBy("factor", "weighting")
        .agg(
            count("*").alias("month_count"),
            mean.alias("mean_return"),
            std.alias("std_return"),
            t_stat.alias("t_stat"),
            (12**0.5 * mean / positive_or_null(std)).alias("sharpe"),
            avg((col("spread") > 0).cast("int")).alias("win_rate"),
        )
    )


def double_sort_by_size_and_turnover(df: DataFrame) -> DataFrame:
    """Compute mean `next_return` for a monthly dependent quintile sort: `log_size`, then `turn`."""
    valid_df = df.dropna(subset=["log_size", "turn"])
    by_size = with_ranks(valid_df, ["yearmon"], "log_size").withColumn(
        "size_quintile", bucket(5)
    )
    return (
        with_ranks(pin(by_size), ["yearmon", "size_quintile"], "turn")
        .filter(col("next_return").isNotNull())
        .groupBy("yearmon", "size_quintile", bucket(5).alias("turn_quintile"))
        .agg(avg("next_return").alias("month_return"))
        .groupBy("size_quintile", "turn_quintile")
        .agg(
            count("*").alias("month_count"),
            avg("month_return").alias("mean_return"),
            sample_std("month_return").alias("std_return"),
        )
    )


def compute_turnover_transitions(panel: DataFrame, months: int = 3) -> DataFrame:
    """Compute `turn` quintile transition probabilities over `months`; quintile 0 is "unknown"."""
    last_start_month = panel.agg(F.max("month_id") - months).scalar()
    to_quintile = F.max("from_quintile").over(
        stock_month_window().rangeBetween(months, months)
    )
    move_count = col("move_count")
    return (
        with_ranks(panel.dropna(subset=["turn"]), ["month_id"], "turn")
        .withColumn("from_quintile", bucket(5))
        .withColumn("to_quintile", zero_if_null(to_quintile))
        .filter(col("month_id") <= last_start_month)
        .groupBy("from_quintile", "to_quintile")
        .agg(count("*").alias("move_count"))
        .withColumn(
            "probability",
            move_count / F.sum(move_count).over(Window.partitionBy("from_quintile")),
        )
    )
