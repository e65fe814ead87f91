"""Merge new deliveries into stored trades and capital changes, and detect factor revisions."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from tidepanel.columns import (
    FACTORS,
    SOURCE_POSITION_COLUMNS,
    STOCK_DAY_KEYS,
    STOCK_MONTH_KEYS,
    TRADE_COLUMNS,
)
from tidepanel.functions.stats import is_close, has_multiple_values
from tidepanel.scaling.joins import attach
from tidepanel.scaling.workspace import pin

# Relative tolerance below which a change in a factor is not reported as a revision.
REVISION_TOLERANCE = 1e-9


def merge_trades(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery of trades, replacing all stored rows for the stock-days it contains.

    `origin` is `kept` for a stored row, and `replacement` or `new` for a delivered one.
    """
    is_delivered = col("delivered")
    all_trades = stored.select(
        *TRADE_COLUMNS, lit(False).alias("delivered")
    ).unionByName(delivery.select(*TRADE_COLUMNS, lit(True).alias("delivered")))
    matched_keys = (
        all_trades.groupBy(*STOCK_DAY_KEYS)
        .agg(has_multiple_values(is_delivered).alias("in_both"))
        .filter("in_both")
    )
    is_restated = col("in_both").isNotNull()
    origin = (
        when(~is_delivered, "kept").when(is_restated, "replacement").otherwise("new")
    )
    flagged_trades = attach(
        all_trades,
        pin(matched_keys),
        STOCK_DAY_KEYS,
        spread_by=SOURCE_POSITION_COLUMNS,
        how="left",
    )
    return flagged_trades.filter(is_delivered | ~is_restated).select(
        *TRADE_COLUMNS, origin.alias("origin")
    )


def tag_with_delivery(changes: DataFrame, delivery_number: int) -> DataFrame:
    """Tag capital changes with a `delivery` number, so later ones take precedence on the same date.

    Ties are broken by file order, so `src_file` is also prefixed with the number.
    """
    src_file = concat(lit(f"{delivery_number:019d}/"), "src_file")
    return changes.withColumns(
        {"src_file": src_file, "delivery": lit(delivery_number).cast("long")}
    )


def merge_changes(*deliveries: DataFrame) -> DataFrame:
    """Tag and union the capital changes of several deliveries, given oldest first."""
    tagged_deliveries = [
        tag_with_delivery(changes, number) for number, changes in enumerate(deliveries)
    ]
    return functools.reduce(DataFrame.unionByName, tagged_deliveries)


def compare_factors(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two factor tables, returning every stock-month in either one with its new factors.

    `status` is `added`, `removed`, `revised` or `same`. `differs` is also true for differences
    within the revision tolerance.
    """
    old_factors = old.select(*STOCK_MONTH_KEYS, struct(*FACTORS).alias("old"))
    new_factors = new.select(*STOCK_MONTH_KEYS, struct(*FACTORS).alias("new"))
    pairs = [(col(f"old.{factor}"), col(f"new.{factor}")) for factor in FACTORS]
    within_tolerance = [
        coalesce(is_close(a, b, REVISION_TOLERANCE), a.eqNullSafe(b)) for a, b in pairs
    ]
    status = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(functools.reduce(operator.and_, within_tolerance), "same")
        .otherwise("revised")
    )
    differs = ~col("old").eqNullSafe(col("new"))
    return old_factors.join(new_factors, STOCK_MONTH_KEYS, "full").select(
        *STOCK_MONTH_KEYS, "new.*", status.alias("status"), differs.alias("differs")
    )
