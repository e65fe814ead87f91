"""Stock liquidity factors and asset-pricing research on Apache Spark."""

__version__ = "0.1.0"
