"""Exact arithmetic for ranking and formatting metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, rounded down even for negative dividends."""
    return trunc_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def sum_or_zero(values: Column | str) -> Column:
    """Sum ``values``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def format_ratio(
    numerator: Column, denominator: Column, decimals: int, unit: int = 1
) -> Column:
    """Format ``numerator / denominator / unit``, rounded half up; null if the denominator is 0.

    Both columns must hold non-negative integers. Rounding uses integer arithmetic because
    floating-point error can round an exact tie the wrong way.
    """
    scale = 10**decimals
    dividend = numerator.cast("decimal(30,0)") * scale
    divisor = F.when(denominator != 0, denominator.cast("decimal(20,0)") * unit)
    rounded = trunc_div(dividend * 2 + divisor, divisor * 2)
    formatted = F.format_string(
        f"%d.%0{decimals}d", trunc_div(rounded, scale), rounded % scale
    )
    return F.when(denominator != 0, formatted)


def ratio_sort_keys_desc(numerator: Column, denominator: Column) -> list[Column]:
    """Return descending sort keys that distinguish integer ratios a single double would tie."""
    return [
        trunc_div(numerator, denominator).desc(),
        (numerator % denominator / denominator).desc(),
    ]
