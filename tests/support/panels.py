"""Helpers for synthetic model panels with a known signal."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tidepanel.scaling.workspace import pin


def to_materialized_df(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert pandas data to a materialized, multi-partition Spark DataFrame, with NaN as null."""
    arrow_table = pa.Table.from_pandas(pdf, preserve_index=False)
    return pin(spark.createDataFrame(arrow_table).repartition(3, "stock_id"))
