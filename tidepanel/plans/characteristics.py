"""Return, momentum, risk and industry characteristics that complement the liquidity factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepanel.columns import STOCK_MONTH_KEYS
from tidepanel.jobs.export import publish_characteristics
from tidepanel.operators import characteristics, industries, returns, risk
from tidepanel.operators.liquidity import with_liquidity
from tidepanel.operators.panel import fill_months, monthly_facts, with_trade_month
from tidepanel.plans.inputs import MarketData, output_folder
from tidepanel.scaling.workspace import pin


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return, next-month return and market value of each stock-month with a price."""
    data = MarketData(spark, data_dir)
    measures = [
        "close_price",
        "month_return",
        "next_return",
        "market_value",
        "log_size",
    ]
    priced = returns.with_returns(data.traded_panel).filter(returns.is_priced())
    return priced.select(*STOCK_MONTH_KEYS, *measures)


def market_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal- and value-weighted market returns and a cumulative return index."""
    return returns.market_returns(MarketData(spark, data_dir).traded_panel)


def factor_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price momentum and reversal factors over horizons of 1 to 36 months."""
    data = MarketData(spark, data_dir)
    momentum = returns.with_momentum(data.panel(["close_price"]))
    return momentum.select(
        *STOCK_MONTH_KEYS, "mom1m", "mom6m", "mom12m", "mom36m", "chmom"
    )


def factor_illiquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Amihud illiquidity and the zero-volume day count, with turnover as tie-breaker."""
    data = MarketData(spark, data_dir)
    monthly = fill_months(
        monthly_facts(risk.monthly_bar_measures(data.bars), data.changes)
    )
    zerotrade = risk.zerotrade().alias("zerotrade")
    return monthly.filter("bar_count > 0").select(
        *STOCK_MONTH_KEYS, "bar_count", "ill", zerotrade
    )


def factor_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility and maximum of daily returns per stock-month."""
    data = MarketData(spark, data_dir)
    monthly = risk.monthly_bar_measures(data.bars).filter("return_count > 0")
    return monthly.select(*STOCK_MONTH_KEYS, "return_count", "retvol", "maxret")


def factor_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market beta and residual volatility from the previous year's daily returns."""
    data = MarketData(spark, data_dir)
    daily_returns = with_trade_month(risk.with_market_return(data.bars))
    betas = risk.with_beta(
        daily_returns.groupBy(*STOCK_MONTH_KEYS).agg(risk.market_moments())
    )
    return betas.withColumnRenamed("beta_returns", "return_count")


def industry_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industry in effect for each stock-month, with its dummy variables."""
    data = MarketData(spark, data_dir)
    classified = industries.with_industry(
        data.panel([]).select(*STOCK_MONTH_KEYS), data.periods
    )
    return industries.with_dummies(
        classified, industries.industry_codes(data.table("industries"))
    )


def factor_industry_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute industry momentum and industry-adjusted size and turnover."""
    data = MarketData(spark, data_dir)
    panel = returns.with_momentum(
        returns.with_returns(with_liquidity(data.traded_panel))
    )
    priced = panel.filter(returns.is_priced()).select(
        *STOCK_MONTH_KEYS, "mom12m", "log_size", "turn", "market_value"
    )
    classified = industries.with_industry(priced, data.periods).dropna(
        subset=["industry_code"]
    )
    return industries.with_industry_adjusted(pin(classified)).select(
        *STOCK_MONTH_KEYS, "industry_code", "peer_count", "indmom", "size_ia", "turn_ia"
    )


def characteristic_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the core liquidity, size, momentum, risk and industry factors, partitioned by month."""
    data = MarketData(spark, data_dir)
    output = output_folder(spark, output)
    return publish_characteristics(data.trades, data.changes, data.periods, output)


def market_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 30 characteristics derived from prices, volumes, share counts and industries."""
    data = MarketData(spark, data_dir)
    return characteristics.market_characteristics(
        data.trades, data.changes, data.periods
    )
