"""Current market indicators, rankings and alerts, computed from daily bars without a model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chopcast.functions.prices import range_volatility
from chopcast.functions.windows import DAILY_SERIES
from chopcast.operators import exponential, indicators
from chopcast.operators.labels import VOLATILE_RANK
from chopcast.operators.ordering import rank_rows
from chopcast.operators.quantiles import decile_edges
from chopcast.session import materialize

CURRENT_INDICATORS = (
    "ma_5d",
    "rsi_14d",
    "macd",
    "macd_signal",
    "volatility_7d",
    "ewm_vol_10d",
)

# Round volatilities before ranking so that floating-point summation order cannot affect ranks.
_RANK_DECIMALS = 9


def _flag_latest_bar(bars: DataFrame) -> DataFrame:
    return bars.withColumn("newest", DAILY_SERIES.lead("date").isNull())


def rank_by_recent_volatility(bars: DataFrame) -> DataFrame:
    """Rank all coins by mean range volatility over their last seven bars, with nulls last."""
    latest_bars = indicators.with_range_volatility(
        _flag_latest_bar(bars), sizes=[7]
    ).where("newest")
    latest_bars = materialize(
        latest_bars.select("coin", "date", "volatility_1d", "volatility_7d")
    )
    return rank_rows(
        latest_bars,
        [F.bround("volatility_7d", _RANK_DECIMALS).desc_nulls_last(), "coin"],
    )


def current_indicators(bars: DataFrame) -> DataFrame:
    """Return each coin's latest close with trend and volatility indicators, without imputation."""
    return (
        _flag_latest_bar(bars)
        .transform(indicators.with_moving_averages, sizes=[5])
        .transform(indicators.with_rsi)
        .transform(indicators.with_range_volatility, sizes=[7])
        .select("coin", "date", "close", "ma_5d", "rsi_14d", "volatility_7d", "newest")
        .transform(exponential.with_macd_and_ewm_volatility, spans=[10])
        .where("newest")
        .select("coin", "date", "close", *CURRENT_INDICATORS)
    )


def fit_alert_thresholds(bars: DataFrame) -> DataFrame:
    """Compute each coin's alert threshold: the 80th percentile of its daily range volatility."""
    volatility_df = bars.withColumn("value", range_volatility())
    threshold = F.get("edges", VOLATILE_RANK).alias("threshold")
    return decile_edges(volatility_df, ["coin"], "value").select("coin", threshold)


def apply_alert_thresholds(bars: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Flag bars above their coin's threshold as ``active``. Coins without one are dropped."""
    exceeds_threshold = F.coalesce(
        F.col("volatility_1d") > F.col("threshold"), F.lit(False)
    )
    volatility_df = bars.select(
        "coin", "date", range_volatility().alias("volatility_1d")
    )
    return volatility_df.join(thresholds, "coin").withColumn(
        "active", exceeds_threshold
    )
