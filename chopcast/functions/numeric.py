"""Arithmetic helpers that return null for undefined results, with or without ANSI mode."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept formats such as "1d" and "0x1p3", which are invalid in a price feed.
_DECIMAL = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_INTEGER = r"\A[+-]?\d+\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing existing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating the value once even if ``func`` uses it repeatedly."""
    return F.get(F.transform(F.array(value), func), 0)


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def percent_of(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``."""
    return finite_or_null(F.try_divide(numerator, denominator) * 100)


def log_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the natural logarithm of a ratio, or null unless the ratio is positive and finite."""
    return finite_or_null(F.log(F.try_divide(numerator, denominator)))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or an input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent. Invalid input returns null."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer. Invalid input returns null."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    dividend = as_column(dividend)
    return F.call_function(
        "div", F.try_subtract(dividend, F.pmod(dividend, divisor)), F.lit(divisor)
    )


def interpolate_down(
    lower: Column, upper: Column, steps: Column, total_steps: int
) -> Column:
    """Interpolate linearly at fraction ``steps / total_steps``, rounding down to a double.

    A double exceeds the result if and only if it exceeds the exact interpolated value. Ordinary
    floating-point arithmetic can be off by a bit or two, misclassifying values at the boundary.
    """

    def scaled_residual(estimate: Column) -> Column:
        # Scaled by total_steps. Each split half times a small integer is exact, so the sign holds.
        halves = zip(
            _veltkamp_split(estimate), _veltkamp_split(lower), _veltkamp_split(upper)
        )
        high, low = (
            steps * (end - start) - total_steps * (x - start)
            for x, start, end in halves
        )
        return high + low

    def round_down(nearest: Column) -> Column:
        next_below = nearest - (F.abs(nearest) * (2.0**-53 + 2.0**-105) + math.ulp(0.0))
        return F.when(scaled_residual(nearest) < 0, next_below).otherwise(nearest)

    initial_estimate = lower + (upper - lower) * steps / total_steps
    nearest = bind_once(
        initial_estimate, lambda x: x + scaled_residual(x) / total_steps
    )
    return F.when(lower == upper, lower).otherwise(bind_once(nearest, round_down))


def _veltkamp_split(value: Column) -> tuple[Column, Column]:
    """Split a double into high and low parts of 26 significant bits each (Veltkamp splitting)."""
    scaled = value * float(2**27 + 1)
    high = scaled - (scaled - value)
    return high, value - high
