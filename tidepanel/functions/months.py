"""Month keys: `yearmon` (202103) for display and joins, and a month index for arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, month, year

from tidepanel.functions.stats import int_divide


def yearmon(date: Column | str) -> Column:
    return year(date) * 100 + month(date)


def date_key(date: Column | str) -> Column:
    """Format the date as a `yyyyMMdd` string."""
    return (yearmon(date) * 100 + dayofmonth(date)).cast("string")


def year_of(month_key: Column) -> Column:
    return int_divide(month_key, 100).cast("int")


def month_index(month_key: Column) -> Column:
    """Convert a `yearmon` key to months since year 0, so consecutive months differ by one."""
    return year_of(month_key) * 12 + month_key % 100 - 1


def index_to_yearmon(index: Column) -> Column:
    """Convert a `month_index` value back to a `yearmon` key."""
    return (int_divide(index, 12) * 100 + index % 12 + 1).cast("int")
