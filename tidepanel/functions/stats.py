"""Arithmetic and aggregates that return null, never an error or NaN, when undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is positive, otherwise null."""
    value = col(value) if isinstance(value, str) else value
    return when(value > 0, value)


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def try_cast_bigint(total: Column | str) -> Column:
    """Cast an exact total to bigint, returning null on overflow."""
    return (col(total) if isinstance(total, str) else total).try_cast("long")


def is_infinite(value: Column) -> Column:
    return F.abs(value) == float("inf")


def is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def is_close(left: Column, right: Column, rel_tol: float) -> Column:
    """Check whether two values differ by at most `rel_tol` times the larger magnitude."""
    return F.abs(left - right) <= rel_tol * greatest(F.abs(left), F.abs(right))


def simple_return(end_price: Column, start_price: Column) -> Column:
    """Compute the simple return from `start_price` to `end_price`."""
    return try_divide(end_price, start_price) - 1


def has_multiple_values(value: Column | str) -> Column:
    """Check whether the group contains at least two distinct non-null values."""
    return F.min(value) < F.max(value)


def sample_std(value: Column | str) -> Column:
    """Compute the group's `stddev_samp`; equal values give exactly 0 under any partitioning."""
    return when(has_multiple_values(value), stddev_samp(value)).when(
        count(value) > 1, 0.0
    )


def correlation(left: Column, right: Column) -> Column:
    """Compute the group's Pearson correlation of non-null columns; null if either is constant."""
    std_product = stddev_pop(left) * stddev_pop(right)
    return when(
        has_multiple_values(left) & has_multiple_values(right),
        try_divide(covar_pop(left, right), std_product),
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the group's weighted mean, ignoring rows with a null value or weight."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
