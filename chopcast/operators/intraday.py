"""Indicators on hourly bars and raw candles, using the same formulas as the daily indicators.

Candles can be heavily skewed toward one coin, so each series is split into slices. ``slice_rows``
overrides the slice size and never affects the results.
"""

from pyspark.sql import DataFrame

from chopcast.functions.prices import HOURS_PER_YEAR
from chopcast.functions.windows import CANDLE_SERIES, SeriesSpec
from chopcast.operators import exponential, indicators, labels
from chopcast.operators.bars import hourly_bars
from chopcast.operators.candles import deduplicate_candles
from chopcast.operators.slicing import slice_series
from chopcast.schemas import LABEL

_CANDLE_KEY = ("coin", "timestamp_ms")


def hourly_realized_volatility(candles: DataFrame, size: int = 30) -> DataFrame:
    """Return hourly bars with log returns and annualized realized volatility over ``size`` bars.

    No slicing is needed: a coin has at most 8,784 hourly bars a year at any candle frequency.
    """
    series = SeriesSpec(order="hour_ms")
    df = indicators.with_log_return(hourly_bars(candles), series)
    return indicators.with_realized_volatility(
        df, [size], HOURS_PER_YEAR, series, unit=""
    )


def candle_oscillators(
    candles: DataFrame, momentum: int = 10, slice_rows: int | None = None
) -> DataFrame:
    """Compute RSI, Bollinger Band width and position, and momentum for each candle."""
    df, series = slice_series(
        deduplicate_candles(candles, ["close"]),
        CANDLE_SERIES,
        lookback=max(indicators.RSI_PERIOD, indicators.BOLLINGER_PERIOD, momentum),
        remember="close",
        slice_rows=slice_rows,
    )
    df = indicators.with_rsi(df, series=series, unit="")
    df = indicators.with_bollinger_bands(df, series=series)
    df = indicators.with_momentum(df, [momentum], series, unit="")
    return series.own_rows(df).select(
        *_CANDLE_KEY,
        f"rsi_{indicators.RSI_PERIOD}",
        "bb_width",
        "bb_pos",
        f"mom_{momentum}",
    )


def candle_macd(candles: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """Compute MACD, its signal line and their difference for each candle."""
    df, series = slice_series(
        deduplicate_candles(candles, ["close"]),
        CANDLE_SERIES,
        remember="close",
        slice_rows=slice_rows,
    )
    df = exponential.with_macd(df, series=series)
    return df.select(*_CANDLE_KEY, "macd", "macd_signal", "macd_diff")


def candle_ewm_volatility(
    candles: DataFrame, span: int = 30, slice_rows: int | None = None
) -> DataFrame:
    """Compute EWM volatility for each candle. Not annualized, because candle intervals vary."""
    df, series = slice_series(
        deduplicate_candles(candles, ["close"]),
        CANDLE_SERIES,
        lookback=1,
        slice_rows=slice_rows,
    )
    df = exponential.with_ewm_volatility(
        df, [span], bars_per_year=1, series=series, unit=""
    )
    return df.select(*_CANDLE_KEY, f"ewm_vol_{span}")


def candle_labels(candles: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """Label each candle by whether the next one is in the coin's top two volatility deciles."""
    df, series = slice_series(
        deduplicate_candles(candles, ["open", "high", "low"]),
        CANDLE_SERIES,
        lookahead=1,
        slice_rows=slice_rows,
    )
    df = series.own_rows(labels.with_next_volatility(df, series))
    labeled_df = labels.label_long_series(
        df.select(*_CANDLE_KEY, "next_volatility"), "timestamp_ms"
    )
    return labeled_df.select(*_CANDLE_KEY, "next_volatility", "volatility_rank", LABEL)
