"""Per-bar metrics computed from the ``open``, ``high``, ``low`` and ``close`` columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from chopcast.functions.numeric import log_ratio, percent_of

# Crypto markets trade 24/7, so volatility is annualized over calendar days.
DAYS_PER_YEAR = 365
HOURS_PER_YEAR = 24 * DAYS_PER_YEAR


def return_pct() -> Column:
    """Compute the open-to-close return as a percentage of the open."""
    return percent_of(F.col("close") - F.col("open"), "open")


def range_volatility() -> Column:
    """Compute the high-low range as a percentage of the open."""
    return percent_of(F.col("high") - F.col("low"), "open")


def parkinson_volatility(bars_per_year: int = DAYS_PER_YEAR) -> Column:
    """Compute Parkinson's (1980) high-low estimate of annualized volatility, as a fraction."""
    return F.abs(log_ratio("high", "low")) * math.sqrt(
        bars_per_year / (4 * math.log(2))
    )
