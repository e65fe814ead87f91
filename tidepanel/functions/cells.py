"""Strict parsers for spreadsheet cell text. Each takes the name of a string column.

Spark's built-in casts trim whitespace and accept literals such as `NaN`, so each cast here is
guarded by a regex that must match the entire cell. Invalid cells parse as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Accepted cell formats. Dates lie in 1900-2099, which bounds every per-stock series in this
# library at 2,400 months or 73,049 days. Numbers must also be below 1e15 in magnitude.
STOCK_CODE_PATTERN = r"\A[0-9]{6}\z"
DATE_PATTERN = r"\A(?:19|20)[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}\z"
NUMBER_PATTERN = r"\A-?[0-9]+(?:[.][0-9]+)?(?:[eE][+-]?[0-9]{1,2})?\z"

# Fast path: nearly all numbers match this pattern, which guarantees they are in range.
_PLAIN_NUMBER_PATTERN = r"\A-?+[0-9]{1,15}+(?:[.][0-9]++)?+\z"
_NEGATIVE_NUMBER_PATTERN = r"\A-[0.]*[1-9]"

# Monetary amounts are exact to four decimal places. A tick is one unit in the last place.
MONEY_TYPE = "decimal(24,4)"
MONEY_TOTAL_TYPE = "decimal(38,4)"
TICKS_PER_UNIT = 10_000


def is_missing(cell: str) -> Column:
    return expr(f"{cell} IS NULL OR {cell} = ''")


def is_stock_code(cell: str) -> Column:
    return col(cell).rlike(STOCK_CODE_PATTERN)


def is_number(cell: str) -> Column:
    """Check for a number in decimal or scientific notation below 1e15 in magnitude."""
    return expr(_is_number(cell))


def is_negative(cell: str) -> Column:
    """Check whether the text represents a negative number, however small its magnitude."""
    return col(cell).rlike(_NEGATIVE_NUMBER_PATTERN)


def to_date(cell: str) -> Column:
    """Parse a valid year-month-day date, with or without zero padding."""
    return expr(f"IF({cell} RLIKE r'{DATE_PATTERN}', try_cast({cell} AS date), NULL)")


def to_count(cell: str) -> Column:
    """Parse a number as a bigint, truncating toward zero."""
    fast_path_sql = f"try_cast(substring_index({cell}, '.', 1) AS bigint)"
    return expr(
        f"IF({cell} RLIKE r'{_PLAIN_NUMBER_PATTERN}', {fast_path_sql}, {_integer_part_sql(cell)})"
    )


def to_price(cell: str) -> Column:
    """Parse a number as a double. Adding zero normalizes `-0` to 0."""
    return expr(f"IF({_is_number(cell)}, try_cast({cell} AS double) + 0D, NULL)")


def to_money(cell: str) -> Column:
    """Parse a number as a decimal, rounding half away from zero to four places."""
    # The only valid number that fails the cast is a zero with a large exponent.
    return expr(
        f"IF({_is_number(cell)}, coalesce(try_cast({cell} AS {MONEY_TYPE}), 0), NULL)"
    )


def _is_number(cell: str) -> str:
    return f"({cell} RLIKE r'{_PLAIN_NUMBER_PATTERN}' OR {_integer_part_sql(cell)} IS NOT NULL)"


def _integer_part_sql(cell: str) -> str:
    """Build SQL that extracts the integer part by shifting the decimal point in the string.

    No numeric type holds every accepted number, and rounding first could reach the next integer.
    """
    mantissa = f"regexp_extract({cell}, '[^eE]*', 0)"
    exponent = f"coalesce(try_cast(get(split({cell}, '[eE]'), 1) AS int), 0)"
    point_position = f"length(substring_index({mantissa}, '.', 1)) + {exponent}"
    # The appended digit keeps the string numeric when only the sign precedes the decimal point.
    times_ten = f"rpad(replace({mantissa}, '.'), {point_position}, '0') || '0'"
    in_range_digits = rf"regexp_extract({times_ten}, r'\A-?0*[0-9]{{1,16}}\z', 0)"
    return f"IF({cell} RLIKE r'{NUMBER_PATTERN}', try_cast({in_range_digits} AS bigint) DIV 10, NULL)"
