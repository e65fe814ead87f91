"""Factor diagnostics: rank information coefficients (IC) and pairwise factor correlations."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    when,
)

from tidepanel.columns import FACTORS
from tidepanel.functions.stats import correlation
from tidepanel.operators.returns import forward_return
from tidepanel.research.cross_section import unpivot_non_null_factors
from tidepanel.scaling.ranks import average_rank, with_ranks

HORIZONS = (1, 3, 6, 12)
MIN_PAIRS = 3


def with_forward_returns(
    panel: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Add a `forward_returns` map keyed by horizon in months, rounded so equal price ratios tie."""
    returns = array(*[F.round(forward_return(horizon), 9) for horizon in horizons])
    return panel.withColumn(
        "forward_returns", map_from_arrays(lit(list(horizons)), returns)
    )


def rank_ic(table: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Compute each factor's monthly Spearman correlation with `forward_returns` in a pinned table."""
    group_keys = ["factor", "yearmon", "horizon"]
    pairs = (
        unpivot_non_null_factors(table, factors, "forward_returns")
        .select("*", explode("forward_returns").alias("horizon", "outcome"))
        .filter(col("outcome").isNotNull())
    )
    centred_rank = average_rank() - (col("peers") + 1) / 2
    factor_ranked = with_ranks(pairs, group_keys, "value").withColumn("x", centred_rank)
    ranked_pairs = with_ranks(factor_ranked, group_keys, "outcome").withColumn(
        "y", centred_rank
    )
    spearman = expr("try_divide(sum(x * y), sqrt(sum(x * x) * sum(y * y)))")
    return (
        ranked_pairs.groupBy(*group_keys)
        .agg(count("*").alias("pair_count"), spearman.alias("rank_ic"))
        .filter(col("pair_count") >= MIN_PAIRS)
    )


def factor_correlations(
    table: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Compute the mean, min and max monthly cross-sectional correlation of each factor pair."""
    pairs = list(itertools.combinations(factors, 2))

    def explode_pairs(fields_template: str) -> Column:
        structs = [f"struct({fields_template.format(a=a, b=b)})" for a, b in pairs]
        return expr(f"inline(array({', '.join(structs)}))")

    name_fields = "'{a}' AS factor_a, '{b}' AS factor_b"
    monthly_corr = when(count("*") >= MIN_PAIRS, correlation(col("x"), col("y")))
    monthly = (
        table.select(
            "yearmon",
            explode_pairs(name_fields + ", double({a}) AS x, double({b}) AS y"),
        )
        .dropna(subset=["x", "y"])
        .groupBy("factor_a", "factor_b", "yearmon")
        .agg(monthly_corr.alias("corr"))
    )
    # Include factor pairs that have no overlapping observations in any month.
    all_pairs = table.sparkSession.range(1, numPartitions=1).select(
        explode_pairs(name_fields)
    )
    return (
        monthly.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy("factor_a", "factor_b")
        .agg(
            count("corr").alias("month_count"),
            avg("corr").alias("mean_corr"),
            F.min("corr").alias("min_corr"),
            F.max("corr").alias("max_corr"),
        )
    )
