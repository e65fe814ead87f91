"""Spreadsheet-compatible CSV export of the factor table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tidepanel.columns import FACTORS, STOCK_MONTH_KEYS
from tidepanel.scaling.limits import get_rows_per_partition
from tidepanel.sinks.snapshot import load, publish

# Export header. Spark cannot write a byte-order mark, so it is prepended to the first column name.
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER = ["Stkcd", "Yearmon", *FACTORS]
_HEADER_WITH_BOM = [BYTE_ORDER_MARK + HEADER[0], *HEADER[1:]]
_COLUMN_TYPES = ["string", "int", "double", "double", "long", "double", "double"]

# Use standard quoting and no trimming, so any stock code round-trips unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_factor_csv(factors: DataFrame, path: str) -> None:
    """Overwrite the CSV export at `path`.

    Every part file starts with the byte-order mark and the header. Read in filename order, rows are
    sorted by stock and then month. Stock codes may contain line breaks, which makes the files
    non-splittable, so the row count per file is capped instead.
    """
    # The last sort key lets a heavily skewed stock-month span several part files.
    sorted_df = (
        factors.withColumn("_spread", spark_partition_id())
        .orderBy(*STOCK_MONTH_KEYS, "_spread")
        .select(*STOCK_MONTH_KEYS, *FACTORS)
    )
    spark = factors.sparkSession
    writer = sorted_df.toDF(*_HEADER_WITH_BOM).write.format("csv")
    publish(
        spark,
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=get_rows_per_partition(spark)),
        path,
    )


def read_factor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the current CSV export using the library's column names."""
    schema = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in zip(_HEADER_WITH_BOM, _COLUMN_TYPES, strict=True)
    )
    csv_df = load(
        spark, path, spark.read.format("csv").schema(schema).options(**_CSV_OPTIONS)
    )
    return csv_df.toDF(*STOCK_MONTH_KEYS, *FACTORS)
