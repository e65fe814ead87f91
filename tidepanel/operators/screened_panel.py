"""Build the monthly panel and the rejected trade rows in a single scan of the raw sheet rows.

A rejected row has a null date, and therefore a null month. Its cells are serialized to JSON in
place of the stock code, so it forms its own group in the monthly aggregation. It is then
deserialized from the materialized result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    least,
    lit,
    sequence,
    to_json,
    when,
)

from tidepanel.operators.cleaning import screened_trades
from tidepanel.operators.panel import (
    fill_months,
    last_month,
    monthly_facts,
    monthly_totals,
)
from tidepanel.scaling.limits import get_rows_per_task
from tidepanel.scaling.workspace import pin


class ScreenedPanel(NamedTuple):
    """The results of `panel.monthly_panel` and `cleaning.rejected_trades` for the same input."""

    panel: DataFrame
    rejected: DataFrame


def build_screened_panel(trade_rows: DataFrame, changes: DataFrame) -> ScreenedPanel:
    """Scan the trade sheet rows once. Neither result rescans them, and duplicates are preserved."""
    screened = screened_trades(trade_rows)
    valid_stock_id = when(col("trade_date").isNotNull(), col("stock_id"))
    keyed = screened.filter(
        col("rejected").isNotNull() | valid_stock_id.isNotNull()
    ).withColumn("stock_id", coalesce(valid_stock_id, to_json("rejected")))
    aggregated = pin(monthly_facts(monthly_totals(keyed), changes))

    facts = aggregated.filter(col("yearmon").isNotNull())
    rejected_counts = aggregated.filter(col("yearmon").isNull()).select(
        from_json("stock_id", screened.schema["rejected"].dataType).alias("row"),
        col("trade_count").alias("copies"),
    )
    return ScreenedPanel(
        fill_months(facts, last_month(facts)), _replicate_rows(rejected_counts)
    )


def _replicate_rows(row_counts: DataFrame) -> DataFrame:
    """Emit the fields of each `row` struct `copies` times, in batches to bound array size."""
    batch_size = get_rows_per_task(row_counts.sparkSession)
    copies = col("copies")
    copies_in_batch = least(copies - col("done"), lit(batch_size)).cast("int")
    return (
        row_counts.withColumn(
            "done", explode(sequence(lit(0), copies - 1, lit(batch_size)))
        )
        .withColumn("copy", explode(sequence(lit(1), copies_in_batch)))
        .select("row.*")
    )
