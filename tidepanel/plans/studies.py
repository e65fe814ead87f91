"""Cross-sectional analyses of the liquidity factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepanel.columns import FACTORS, STOCK_MONTH_KEYS
from tidepanel.models.dataset import LIQUIDITY_INPUTS
from tidepanel.models.shrinkage import principal_components
from tidepanel.operators.industries import with_industry
from tidepanel.operators.liquidity import (
    is_active,
    liquidity_factors,
    turn,
    with_liquidity,
)
from tidepanel.operators.returns import with_returns
from tidepanel.plans.inputs import MarketData
from tidepanel.research import cross_section, diagnostics, portfolios
from tidepanel.research.clusters import cluster_profiles
from tidepanel.research.comovement import comoving_groups
from tidepanel.research.comovement_hashing import approximate_groups
from tidepanel.research.fixed_effects import compute_abnormal_turnover
from tidepanel.research.neighbours import find_nearest_neighbours
from tidepanel.scaling.workspace import pin


def scaled_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-scale the factors to (-1, 1) within each month and include the next-month return."""
    return MarketData(spark, data_dir).scaled_factors()


def factor_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and distribution statistics per factor and month."""
    return cross_section.compute_monthly_factor_stats(
        MarketData(spark, data_dir).factor_table()
    )


def factor_winsorized_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize each factor by month and convert it to z-scores."""
    return cross_section.compute_winsorized_zscores(
        MarketData(spark, data_dir).factor_table()
    )


def factor_neutralized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neutralize each factor against size and industry within each month."""
    data = MarketData(spark, data_dir)
    active = with_returns(with_liquidity(data.traded_panel)).filter(is_active())
    classified = with_industry(
        active.select(*STOCK_MONTH_KEYS, *FACTORS, "log_size"), data.periods
    )
    return cross_section.neutralize_factors(pin(classified))


def factor_decile_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-month returns for each factor's monthly decile portfolios."""
    data = MarketData(spark, data_dir)
    return portfolios.compute_decile_returns(
        data.factor_table("next_return", "market_value")
    )


def factor_spread_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's top-minus-bottom decile mean return, t-statistic and Sharpe ratio."""
    return portfolios.compute_long_short_performance(
        factor_decile_portfolios(spark, data_dir)
    )


def size_turnover_double_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns for turnover quintiles within size quintiles."""
    data = MarketData(spark, data_dir)
    panel = with_returns(with_liquidity(data.traded_panel))
    stock_months = panel.select(*STOCK_MONTH_KEYS, "log_size", "turn", "next_return")
    return portfolios.double_sort_by_size_and_turnover(pin(stock_months))


def turnover_quintile_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-month transitions between turnover quintiles."""
    data = MarketData(spark, data_dir)
    turnover = data.panel(["volume"]).select(
        "stock_id", "month_id", turn().alias("turn")
    )
    return portfolios.compute_turnover_transitions(pin(turnover))


def factor_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's monthly rank correlation with forward returns of up to one year."""
    data = MarketData(spark, data_dir)
    active = diagnostics.with_forward_returns(with_liquidity(data.traded_panel)).filter(
        is_active()
    )
    return diagnostics.rank_ic(
        pin(active.select(*STOCK_MONTH_KEYS, *FACTORS, "forward_returns"))
    )


def factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the monthly pairwise correlations between factors."""
    return diagnostics.factor_correlations(
        liquidity_factors(MarketData(spark, data_dir).panel())
    )


def turnover_two_way_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abnormal turnover relative to stock and month fixed effects."""
    panel = MarketData(spark, data_dir).panel(["volume"])
    return compute_abnormal_turnover(panel.withColumn("turn", turn()))


def approx_liquidity_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by liquidity for each stock-month."""
    return find_nearest_neighbours(
        pin(scaled_factors(spark, data_dir)), LIQUIDITY_INPUTS
    )


def comoving_stock_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of same-industry stocks connected by strongly correlated returns."""
    data = MarketData(spark, data_dir)
    return comoving_groups(data.bars, data.changes, data.periods)


def approx_comoving_stock_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate comoving groups without an all-pairs comparison; a few edges may be missed."""
    data = MarketData(spark, data_dir)
    return approximate_groups(data.bars, data.changes, data.periods)


def liquidity_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PCA loadings and explained variance for the five factors."""
    return principal_components(scaled_factors(spark, data_dir))


def liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stock-month to one of five k-means liquidity clusters."""
    return cluster_profiles(
        pin(scaled_factors(spark, data_dir)), LIQUIDITY_INPUTS, "x_turn"
    )
