"""Point-in-time industry classification, industry dummies and industry-adjusted factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    concat_ws,
    expr,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from tidepanel.columns import require_columns
from tidepanel.functions.months import yearmon
from tidepanel.functions.stats import zero_if_null
from tidepanel.scaling.joins import attach, with_group_stats


def industry_periods(rulings: DataFrame, industries: DataFrame) -> DataFrame:
    """Return each stock's industry periods, from month `since` (inclusive) to `until` (exclusive).

    Each month uses the latest ruling in effect at month end; ties go to the one filed last.
    Rulings without a stock, a date or a known industry are ignored.
    """
    require_columns(
        rulings, ["ruling_id", "stkcd", "effective_date", "industry_code"], "Rulings"
    )
    require_columns(industries, ["industry_code", "sector_code"], "Industries")
    stock_window = Window.partitionBy("stock_id").orderBy("since")
    latest_ruling = F.max(
        struct("effective_date", "ruling_id", "industry_code", "sector_code")
    )
    valid_rulings = rulings.dropna(subset=["stkcd", "effective_date"])
    sectors = industries.select("industry_code", "sector_code")
    return (
        attach(valid_rulings, sectors, ["industry_code"], spread_by=["ruling_id"])
        .groupBy(
            col("stkcd").alias("stock_id"), yearmon("effective_date").alias("since")
        )
        .agg(latest_ruling.alias("ruling"))
        .select("stock_id", "since", "ruling.industry_code", "ruling.sector_code")
        .withColumn(
            "confirms", lag("industry_code").over(stock_window) == col("industry_code")
        )
        .filter(~col("confirms").eqNullSafe(True))
        .withColumn("until", lead("since").over(stock_window))
        .drop("confirms")
    )


def with_industry(stock_months: DataFrame, periods: DataFrame) -> DataFrame:
    """Add `industry_code` and `sector_code` to stock-months; null before the first ruling."""
    join_condition = expr(
        "stock_id = ruled_stock AND since <= yearmon AND (until IS NULL OR yearmon < until)"
    )
    renamed_periods = periods.withColumnRenamed("stock_id", "ruled_stock")
    return stock_months.join(renamed_periods, join_condition, "left").drop(
        "ruled_stock", "since", "until"
    )


def industry_codes(industries: DataFrame) -> list[str]:
    """Collect all industry codes in dummy order. The list is only as long as one dummy vector."""
    return sorted(
        row.industry_code for row in industries.select("industry_code").collect()
    )


def with_dummies(stock_months: DataFrame, codes: list[str]) -> DataFrame:
    """Add `dummies`, a one-hot encoding of the row's industry in the order of `codes`."""
    position = array_position(lit(codes).cast("array<string>"), col("industry_code"))
    one_hot = (
        f"IF(place = 0, array_repeat(0, {len(codes)}),"
        f" array_repeat(0, place - 1) || array(1) || array_repeat(0, {len(codes)} - place))"
    )
    indexed = stock_months.withColumn("place", zero_if_null(position).cast("int"))
    return indexed.withColumn("dummies", expr(one_hot)).drop("place")


def with_industry_adjusted(stock_months: DataFrame) -> DataFrame:
    """Compare each stock-month with the `peer_count` stocks in the same industry and month.

    Adds `indmom` (peer mean of `mom12m`), `size_ia` and `turn_ia` (value minus the peer mean) and
    `herf` (Herfindahl index of peer market value). All are null for rows without an industry.
    The input should already be materialized with `pin`.
    """
    market_value = col("market_value")
    with_peer_stats = with_group_stats(
        stock_months.withColumn(
            "peer_group", concat_ws(":", "yearmon", "industry_code")
        ),
        ["peer_group"],
        avg("mom12m").alias("mean_momentum"),
        avg("log_size").alias("mean_size"),
        avg("turn").alias("mean_turn"),
        try_divide(
            F.sum(market_value * market_value), F.pow(F.sum(market_value), 2)
        ).alias("concentration"),
        spread_by=["stock_id"],
    )
    measures = {
        "peer_count": col("group_rows"),
        "indmom": col("mean_momentum"),
        "size_ia": col("log_size") - col("mean_size"),
        "turn_ia": col("turn") - col("mean_turn"),
        "herf": col("concentration"),
    }
    has_industry = col("industry_code").isNotNull()
    return with_peer_stats.select(
        *stock_months.columns,
        *[
            when(has_industry, measure).alias(name)
            for name, measure in measures.items()
        ],
    )
