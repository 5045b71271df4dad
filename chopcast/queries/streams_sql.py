"""DuckDB reference SQL for the streaming jobs' output tables after all input is processed."""

from chopcast.queries.features_sql import deciles
from chopcast.queries.indicators_sql import all_indicators
from chopcast.queries.shared_sql import (
    BARS,
    HOLDOUT_START,
    RANGE_PCT,
    SNAPSHOT_VERSIONS,
)

NEWEST_CANDLE_VERSIONS = f"SELECT * FROM {SNAPSHOT_VERSIONS}"

CURRENT_INDICATORS = f"""
    SELECT coin, date, close, ma_5d, rsi_14d, macd, macd_signal, volatility_7d, ewm_vol_10d
    FROM {all_indicators(BARS)} QUALIFY date = max(date) OVER (PARTITION BY coin)
"""

_PAST_DECILES = deciles(f"(SELECT * FROM ranges WHERE date < {HOLDOUT_START})")
VOLATILITY_ALERTS = f"""
    WITH ranges AS (SELECT coin, date, {RANGE_PCT} AS value FROM {BARS})
    SELECT coin, date, value AS volatility_1d, edge AS threshold
    FROM ranges JOIN {_PAST_DECILES} USING (coin)
    WHERE decile = 8 AND date >= {HOLDOUT_START}
      AND (value - below) * 10 > (above - below) * (tenths % 10)
"""
