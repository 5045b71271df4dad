"""Rolling-window technical indicators.

Each function adds columns to a DataFrame of bars. Windows are row-based and end at the current
bar, so calendar gaps are neither filled nor counted. A value is null until its window is full.
All indicators on the same ``series`` share one shuffle and one sort.

``unit`` is the suffix of the output column names, as in ``ma_5d``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chopcast.functions.numeric import finite_or_null, log_ratio
from chopcast.functions.prices import DAYS_PER_YEAR, range_volatility, return_pct
from chopcast.functions.windows import DAILY_SERIES, SeriesSpec

RSI_PERIOD = 14
BOLLINGER_PERIOD = 20


def with_return_spread(
    bars: DataFrame, size: int = 3, series: SeriesSpec = DAILY_SERIES, unit: str = "d"
) -> DataFrame:
    """Add the intrabar return ``return_pct`` and its rolling sample standard deviation."""
    return bars.withColumn("return_pct", return_pct()).withColumn(
        f"ret_std_{size}{unit}", series.rolling(F.stddev_samp, "return_pct", size)
    )


def with_moving_averages(
    bars: DataFrame,
    sizes: Sequence[int] = (5, 10),
    series: SeriesSpec = DAILY_SERIES,
    unit: str = "d",
) -> DataFrame:
    """Add simple moving averages of the close."""
    return bars.withColumns(
        {f"ma_{size}{unit}": series.rolling(F.avg, "close", size) for size in sizes}
    )


def with_rsi(
    bars: DataFrame,
    size: int = RSI_PERIOD,
    series: SeriesSpec = DAILY_SERIES,
    unit: str = "d",
) -> DataFrame:
    """Add the relative strength index (RSI): gains as a percentage of total absolute change.

    Gains and losses are summed without smoothing. A null change is treated as 0, and the result
    is null if the price does not change within the window.
    """
    change = F.coalesce(F.col("close") - series.lag("close"), F.lit(0.0))
    total_gain = series.rolling(F.sum, F.greatest("_change", F.lit(0.0)), size)
    total_abs_change = series.rolling(F.sum, F.abs("_change"), size)
    return (
        bars.withColumn("_change", change)
        .withColumn(
            f"rsi_{size}{unit}", F.try_divide(total_gain, total_abs_change) * 100
        )
        .drop("_change")
    )


def with_range_volatility(
    bars: DataFrame,
    sizes: Sequence[int] = (3, 7),
    series: SeriesSpec = DAILY_SERIES,
    unit: str = "d",
) -> DataFrame:
    """Add each bar's high-low range as a percentage of its open, and its rolling means."""
    range_col = f"volatility_1{unit}"
    return bars.withColumn(range_col, range_volatility()).withColumns(
        {
            f"volatility_{size}{unit}": series.rolling(F.avg, range_col, size)
            for size in sizes
        }
    )


def with_bollinger_bands(
    bars: DataFrame,
    size: int = BOLLINGER_PERIOD,
    deviations: float = 2.0,
    series: SeriesSpec = DAILY_SERIES,
) -> DataFrame:
    """Add Bollinger Bands at ``deviations`` sample standard deviations around the mean close.

    ``bb_width`` is the band width relative to the mean. ``bb_pos`` (%B) is 0 at the lower band
    and 1 at the upper band; it can fall outside that range, and is null when the width is 0.
    """
    middle = F.col("bb_middle")
    half_width = F.col("_reach")
    rolling_stats = {
        "bb_middle": series.rolling(F.avg, "close", size),
        "_reach": series.rolling(F.stddev_samp, "close", size) * deviations,
    }
    bands = {
        "bb_upper": middle + half_width,
        "bb_lower": middle - half_width,
        "bb_width": F.try_divide(2 * half_width, middle),
        "bb_pos": F.try_divide(F.col("close") - middle + half_width, 2 * half_width),
    }
    return bars.withColumns(rolling_stats).withColumns(bands).drop("_reach")


def with_momentum(
    bars: DataFrame,
    sizes: Sequence[int] = (5, 10),
    series: SeriesSpec = DAILY_SERIES,
    unit: str = "d",
) -> DataFrame:
    """Add the percentage change in the close over each period. Null closes are forward-filled."""
    momentum_cols = {
        f"mom_{size}{unit}": finite_or_null(
            (F.try_divide("_held", series.lag("_held", size)) - 1) * 100
        )
        for size in sizes
    }
    return (
        bars.withColumn("_held", series.last_known("close"))
        .withColumns(momentum_cols)
        .drop("_held")
    )


def with_log_return(bars: DataFrame, series: SeriesSpec = DAILY_SERIES) -> DataFrame:
    """Add the close-to-close ``log_return``. Null closes are not filled."""
    return bars.withColumn("log_return", log_ratio("close", series.lag("close")))


def with_realized_volatility(
    bars: DataFrame,
    sizes: Sequence[int] = (5, 10, 30),
    bars_per_year: int = DAYS_PER_YEAR,
    series: SeriesSpec = DAILY_SERIES,
    unit: str = "d",
) -> DataFrame:
    """Add the annualized rolling sample standard deviation of ``log_return``."""
    annualization_factor = math.sqrt(bars_per_year)
    return bars.withColumns(
        {
            f"realized_vol_{size}{unit}": series.rolling(
                F.stddev_samp, "log_return", size
            )
            * annualization_factor
            for size in sizes
        }
    )


def with_volatility_of_volatility(
    bars: DataFrame,
    volatility: str = "realized_vol_5d",
    size: int = 10,
    series: SeriesSpec = DAILY_SERIES,
    unit: str = "d",
) -> DataFrame:
    """Add the rolling sample standard deviation of a volatility column, without re-annualizing."""
    return bars.withColumn(
        f"vol_of_vol_{size}{unit}", series.rolling(F.stddev_samp, volatility, size)
    )
