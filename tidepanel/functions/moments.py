"""Sample standard deviations of share counts and monetary amounts, from exact integer sums.

Floating-point accumulation loses precision on large amounts, and its last digits depend on row
order. Integer sums avoid both problems and still support map-side aggregation, so batch,
incremental and streaming runs give bit-identical results, and equal values give exactly 0.

When values are close together, the sums are shifted to an integer `centre` near the mean before
being cast to double, to avoid catastrophic cancellation:

    sum((x - centre)^2) = sum(x^2) - centre * (sum(x) + remainder),  remainder = sum(x) - n * centre
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tidepanel.functions.cells import TICKS_PER_UNIT

# The square of an amount in ticks can fill all 38 digits of a decimal by itself. An amount is
# therefore split as high * _SPLIT + low; its square is high * (amount + low) * _SPLIT + low^2.
_SPLIT_UNITS = 10**9
_SPLIT_TICKS = _SPLIT_UNITS * TICKS_PER_UNIT
_LOW_BITS = 25


def count_sums(count_col: str) -> Column:
    """Aggregate a bigint column into the sums used by `count_std`. `total` is a decimal."""
    # Two bigint sums of half the bits each cannot overflow, and are far cheaper than a decimal sum.
    high_sum = f"sum(shiftright({count_col}, {_LOW_BITS}))"
    low_sum = f"sum({count_col} & {2**_LOW_BITS - 1})"
    total = f"CAST(CAST({high_sum} AS decimal(19,0)) * {2**_LOW_BITS} + {low_sum} AS decimal(28,0))"
    return expr(
        f"struct(count({count_col}) AS n, {total} AS total, sum({_square_sql(count_col)}) AS squares)"
    )


def count_std(sums_col: str) -> Column:
    """Return the sample standard deviation from a `count_sums` column, or null if n < 2."""
    n = f"{sums_col}.n"
    total = f"{sums_col}.total"
    sum_squares = f"{sums_col}.squares"
    centre = f"CAST({total} DIV {n} AS decimal(19,0))"
    return _std_from_sums(
        n,
        total,
        f"double({sum_squares})",
        f"{sum_squares} - {centre} * ({total} + {total} % {n})",
    )


def money_sums(amount_col: str) -> Column:
    """Aggregate a decimal column of scale 4 into the sums used by `money_std`, in ticks."""
    high = f"bigint(double({amount_col}) / {_SPLIT_UNITS})"
    low = f"({amount_col} - {high} * {_SPLIT_UNITS})"
    # A double resolves the ticks of the low part exactly, and is far cheaper than a decimal.
    low_ticks = f"bigint(rint(IF({high} = 0, double({amount_col}), double({low})) * {TICKS_PER_UNIT}))"
    high_terms = (
        f"coalesce(sum(IF({high} = 0, NULL, {high} * ({amount_col} + {low}))), 0)"
    )
    return expr(
        f"struct(count({amount_col}) AS n, {_to_ticks_sql(f'sum({amount_col})')} AS total,"
        f" {_to_ticks_sql(high_terms)} AS high_terms, sum({_square_sql(low_ticks)}) AS low_squares)"
    )


def money_std(sums_col: str) -> Column:
    """Return the sample standard deviation from a `money_sums` column, or null if n < 2."""
    n, total = f"{sums_col}.n", f"{sums_col}.total"
    high_terms = f"{sums_col}.high_terms"
    low_squares = f"{sums_col}.low_squares"
    centre = f"CAST(({total} - {total} % {n}) / {n} AS decimal(20,0))"
    total_plus_remainder = f"({total} + {total} % {n})"
    centred_sum_squares = (
        f"try_add(try_multiply({high_terms} - ({centre} DIV {_SPLIT_TICKS}) * {total_plus_remainder}, {_SPLIT_TICKS}),"
        f" try_subtract({low_squares}, try_multiply({centre} % {_SPLIT_TICKS}, {total_plus_remainder})))"
    )
    sum_squares = f"(double({high_terms}) * {_SPLIT_TICKS} + double({low_squares}))"
    return _std_from_sums(n, total, sum_squares, centred_sum_squares) / TICKS_PER_UNIT


def _std_from_sums(
    n: str, total: str, sum_squares: str, centred_sum_squares: str
) -> Column:
    """Compute the sample standard deviation from the sum of squared deviations (M2).

    Subtracts in doubles if that loses fewer than three digits or the exact calculation overflows.
    """
    approx_m2 = f"({sum_squares} - pow({total}, 2) / {n})"
    exact_m2 = f"double({centred_sum_squares}) - pow({total} % {n}, 2) / {n}"
    m2 = f"IF({approx_m2} * 1000 >= {sum_squares}, {approx_m2}, coalesce({exact_m2}, {approx_m2}))"
    return expr(f"sqrt(greatest({m2}, 0D) / IF({n} > 1, {n} - 1, NULL))")


def _square_sql(integer_expr: str) -> str:
    return (
        f"CAST({integer_expr} AS decimal(18,0)) * CAST({integer_expr} AS decimal(18,0))"
    )


def _to_ticks_sql(amount_expr: str) -> str:
    return f"CAST({amount_expr} * {TICKS_PER_UNIT} AS decimal(38,0))"
