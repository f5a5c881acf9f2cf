"""Null handling, clipping, rounding and formatting for double columns."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def clip(value: Column, lower: float | Column, upper: float | Column) -> Column:
    """Clip to the bounds, treating null as ``lower``. ``upper`` takes precedence if they cross."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def total(values: Iterable[Column]) -> Column:
    """Return the row-wise sum, or null if any column is null."""
    return reduce(add, values)


def row_mean(values: Iterable[Column]) -> Column:
    """Return the unweighted row-wise mean, or null if any column is null."""
    values = list(values)
    return total(values) / len(values)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def rounded_sort_key(value: Column, decimals: int) -> Column:
    """Return a sort key that compares values rounded to ``decimals`` places.

    Rankings use this key because distributed floating-point sums vary slightly between runs.
    """
    return F.rint(value * 10.0**decimals) + 0.0


def fast_round(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places without the slow decimal arithmetic of Spark's ``round``."""
    is_roundable = F.abs(value) < 2.0**53 / 10**decimals
    return F.when(
        is_roundable, rounded_sort_key(value, decimals) / 10.0**decimals
    ).otherwise(value)


def format_significant_digits(value: Column, digits: int) -> Column:
    """Format a value with ``digits`` significant digits and no trailing zeros."""
    padded = F.format_string(f"%.{digits}g", value + 0.0)
    return F.regexp_replace(padded, r"(?:\.0*|(\.\d*[1-9])0*)(?=e|$)", "$1")
