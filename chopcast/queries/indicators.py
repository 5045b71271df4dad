"""Queries for OHLC bars and their price and volatility indicators."""

from pyspark.sql import DataFrame, SparkSession

from chopcast.functions import prices
from chopcast.operators import exponential, horizons, indicators, intraday, market
from chopcast.operators.universe import tracked
from chopcast.queries import inputs

_DAILY_KEY = ("coin", "date")


def daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one OHLC bar per coin and UTC day."""
    return inputs.bars(spark, data_dir)


def return_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily open-to-close return and its 3-day rolling standard deviation."""
    daily_df = indicators.with_return_spread(inputs.bars(spark, data_dir))
    return daily_df.select(*_DAILY_KEY, "return_pct", "ret_std_3d")


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close with its 5-day and 10-day moving averages."""
    daily_df = indicators.with_moving_averages(inputs.bars(spark, data_dir))
    return daily_df.select(*_DAILY_KEY, "close", "ma_5d", "ma_10d")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index (RSI)."""
    return indicators.with_rsi(inputs.bars(spark, data_dir)).select(
        *_DAILY_KEY, "rsi_14d"
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-day Bollinger Bands, their width and the close's position within them (%B)."""
    daily_df = indicators.with_bollinger_bands(inputs.bars(spark, data_dir))
    return daily_df.select(
        *_DAILY_KEY, "bb_middle", "bb_upper", "bb_lower", "bb_width", "bb_pos"
    )


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage change in the close over 5 and 10 days."""
    return indicators.with_momentum(inputs.bars(spark, data_dir)).select(
        *_DAILY_KEY, "mom_5d", "mom_10d"
    )


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close with spans 9, 12 and 26."""
    daily_df = exponential.with_ema(
        inputs.bars(spark, data_dir).select(*_DAILY_KEY, "close")
    )
    return daily_df.drop("close")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, its signal line and their difference."""
    daily_df = exponential.with_macd(
        inputs.bars(spark, data_dir).select(*_DAILY_KEY, "close")
    )
    return daily_df.drop("close")


def range_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily high-low range as a percentage of the open, with 3- and 7-day means."""
    daily_df = indicators.with_range_volatility(inputs.bars(spark, data_dir))
    return daily_df.select(
        *_DAILY_KEY, "volatility_1d", "volatility_3d", "volatility_7d"
    )


def parkinson_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualized Parkinson volatility from each day's high and low."""
    volatility_col = prices.parkinson_volatility().alias("parkinson_vol")
    return inputs.bars(spark, data_dir).select(*_DAILY_KEY, volatility_col)


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's log return relative to the previous bar's close."""
    return indicators.with_log_return(inputs.bars(spark, data_dir)).select(
        *_DAILY_KEY, "log_return"
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily log returns and their annualized standard deviation over 5, 10 and 30 days."""
    return indicators.with_realized_volatility(log_returns(spark, data_dir))


def ewm_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualized, exponentially weighted volatility with spans 5, 10 and 30."""
    daily_df = exponential.with_ewm_volatility(
        inputs.bars(spark, data_dir).select(*_DAILY_KEY, "close")
    )
    return daily_df.drop("close")


def vol_of_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-day rolling standard deviation of 5-day realized volatility."""
    daily_df = indicators.with_realized_volatility(
        log_returns(spark, data_dir), sizes=[5]
    )
    return indicators.with_volatility_of_volatility(daily_df).drop("log_return")


def most_volatile_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all coins by their latest 7-day volatility."""
    return market.rank_by_recent_volatility(inputs.bars(spark, data_dir))


def horizon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each tracked coin's range, return and volatility over the last year, month and day."""
    candles_df = tracked(
        inputs.candles(spark, data_dir), inputs.universe(spark, data_dir)
    )
    return horizons.period_summary(candles_df, inputs.AS_OF)


def hourly_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bars with 30-bar realized volatility, annualized for the hourly interval."""
    return intraday.hourly_realized_volatility(inputs.candles(spark, data_dir))


def candle_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD per candle, without resampling."""
    return intraday.candle_macd(inputs.candles(spark, data_dir))


def candle_oscillators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI, Bollinger Band width and %B, and momentum per candle, without resampling."""
    return intraday.candle_oscillators(inputs.candles(spark, data_dir))


def candle_ewm_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted volatility per candle, without resampling."""
    return intraday.candle_ewm_volatility(inputs.candles(spark, data_dir))
