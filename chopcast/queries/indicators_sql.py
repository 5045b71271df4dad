"""DuckDB reference SQL for the bar and indicator queries."""

from chopcast.queries.shared_sql import (
    BAR_PRICES,
    BARS,
    CANDLES,
    LATEST_CANDLES,
    RANGE_PCT,
    RETURN_PCT,
    explode_periods,
)

_WINDOW = "WINDOW w AS (PARTITION BY coin ORDER BY n)"


def _rolling(agg_func: str, expr: str, size: int) -> str:
    frame = f"OVER (w ROWS {size - 1} PRECEDING)"
    return (
        f"CASE WHEN count({expr}) {frame} = {size} THEN {agg_func}({expr}) {frame} END"
    )


def _rolling_stddev(expr: str, size: int) -> str:
    is_constant = f"{_rolling('min', expr, size)} = {_rolling('max', expr, size)}"
    return (
        f"CASE WHEN {is_constant} THEN 0 ELSE {_rolling('stddev_samp', expr, size)} END"
    )


def _log_ratio(numerator: str, denominator: str) -> str:
    ratio = f"{numerator} / nullif({denominator}, 0)"
    return f"CASE WHEN {ratio} > 0 THEN ln({ratio}) END"


def _with_row_number(bars: str, order_col: str) -> str:
    return f"(SELECT *, row_number() OVER (PARTITION BY coin ORDER BY {order_col}) AS n FROM {bars})"


def with_window_indicators(bars: str, order_col: str = "date") -> str:
    """Build SQL that adds all indicators with a fixed-size lookback window to the bars."""
    return f"""(
        WITH steps AS (
            SELECT *, {RETURN_PCT} AS return_pct, {RANGE_PCT} AS volatility_1d,
                   abs({_log_ratio("high", "low")}) * sqrt(365 / (4 * ln(2))) AS parkinson_vol,
                   {_log_ratio("close", "lag(close) OVER w")} AS log_return,
                   coalesce(close - lag(close) OVER w, 0) AS change,
                   last_value(close IGNORE NULLS) OVER w AS held
            FROM {_with_row_number(bars, order_col)} {_WINDOW}
        ), frames AS (
            SELECT *, {_rolling_stddev("return_pct", 3)} AS ret_std_3d,
                   {_rolling("avg", "close", 5)} AS ma_5d,
                   {_rolling("avg", "close", 10)} AS ma_10d,
                   {_rolling("sum", "greatest(change, 0)", 14)} AS gains,
                   {_rolling("sum", "greatest(-change, 0)", 14)} AS losses,
                   {_rolling("avg", "volatility_1d", 3)} AS volatility_3d,
                   {_rolling("avg", "volatility_1d", 7)} AS volatility_7d,
                   {_rolling("avg", "close", 20)} AS bb_middle,
                   {_rolling_stddev("close", 20)} AS spread,
                   (held / nullif(lag(held, 5) OVER w, 0) - 1) * 100 AS mom_5d,
                   (held / nullif(lag(held, 10) OVER w, 0) - 1) * 100 AS mom_10d,
                   {_rolling_stddev("log_return", 5)} * sqrt(365) AS realized_vol_5d,
                   {_rolling_stddev("log_return", 10)} * sqrt(365) AS realized_vol_10d,
                   {_rolling_stddev("log_return", 30)} * sqrt(365) AS realized_vol_30d
            FROM steps {_WINDOW}
        )
        SELECT *, 100 * gains / nullif(gains + losses, 0) AS rsi_14d,
               bb_middle + 2 * spread AS bb_upper, bb_middle - 2 * spread AS bb_lower,
               4 * spread / nullif(bb_middle, 0) AS bb_width,
               (close - bb_lower) / nullif(4 * spread, 0) AS bb_pos,
               {_rolling_stddev("realized_vol_5d", 10)} AS vol_of_vol_10d
        FROM frames {_WINDOW}
    )"""


def _ema_step(span: int) -> str:
    alpha = f"(2 / {span + 1})"
    prev_ema = f"ema_{span}"
    decay = f"pow(1 - {alpha}, nulls_before + 1)"
    updated_ema = f"({decay} * {prev_ema} + {alpha} * close) / ({decay} + {alpha})"
    return f"coalesce({updated_ema}, {prev_ema}, close)"


def with_ema_indicators(bars: str, order_col: str = "date") -> str:
    """Build SQL that computes the bars' EMAs and MACD with a recursive CTE."""
    macd_line = f"({_ema_step(12)} - {_ema_step(26)})"
    return f"""(
        WITH RECURSIVE series AS MATERIALIZED {_with_row_number(bars, order_col)},
        walk(coin, n, nulls_before, ema_9, ema_12, ema_26, macd_signal) AS (
            SELECT DISTINCT coin, 0::BIGINT, 0, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
                   NULL::DOUBLE
            FROM series
            UNION ALL
            SELECT series.coin, series.n, if(close IS NULL, nulls_before + 1, 0),
                   {_ema_step(9)}, {_ema_step(12)}, {_ema_step(26)},
                   coalesce(0.8 * macd_signal + 0.2 * {macd_line}, {macd_line})
            FROM walk JOIN series ON series.coin = walk.coin AND series.n = walk.n + 1
        )
        SELECT coin, {order_col}, ema_9, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal,
               macd - macd_signal AS macd_diff
        FROM series JOIN walk USING (coin, n)
    )"""


def ewm_stddev(
    bars: str, span: int, output_col: str, periods: int, order_col: str = "date"
) -> str:
    """Build SQL for exponentially weighted volatility, self-joining each row to all past returns."""
    return f"""(
        WITH returns AS MATERIALIZED (
            SELECT coin, {order_col}, n, {_log_ratio("close", "lag(close) OVER w")} AS x
            FROM {_with_row_number(bars, order_col)} {_WINDOW}
        ), terms AS NOT MATERIALIZED (
            SELECT now.coin, now.n, past.x, pow(1 - 2 / {span + 1}, now.n - past.n) AS u
            FROM returns now JOIN returns past ON past.coin = now.coin AND past.n <= now.n
            WHERE past.x IS NOT NULL AND now.x IS NOT NULL
        ), moments AS (
            SELECT coin, n, sum(u * x) / sum(u) AS mean, sum(u) FILTER (u < 1) AS older,
                   sum(u * u) FILTER (u < 1) AS older_squared
            FROM terms GROUP BY 1, 2
        ), variances AS (
            SELECT coin, n, (1 + older) * sum(u * (x - mean) * (x - mean))
                            / (2 * older + older * older - older_squared) AS variance
            FROM terms JOIN moments USING (coin, n) GROUP BY coin, n, older, older_squared
        )
        SELECT coin, {order_col}, sqrt({periods} * last_value(variance IGNORE NULLS) OVER w) AS {output_col}
        FROM returns LEFT JOIN variances USING (coin, n) {_WINDOW}
    )"""


def ewm_volatilities(bars: str) -> str:
    vol_5d, vol_10d, vol_30d = (
        ewm_stddev(bars, span, f"ewm_vol_{span}d", 365) for span in (5, 10, 30)
    )
    return f"""(
        SELECT * FROM {vol_5d} JOIN {vol_10d} USING (coin, date) JOIN {vol_30d} USING (coin, date)
    )"""


def all_indicators(bars: str) -> str:
    return f"""(
        WITH days AS MATERIALIZED {bars}
        SELECT * FROM {with_window_indicators("days")}
        JOIN {with_ema_indicators("days")} USING (coin, date)
        JOIN {ewm_volatilities("days")} USING (coin, date)
    )"""


_DAILY_INDICATORS = with_window_indicators(BARS)

DAILY_BARS = f"SELECT * FROM {BARS}"
RETURN_SPREAD = f"SELECT coin, date, return_pct, ret_std_3d FROM {_DAILY_INDICATORS}"
MOVING_AVERAGES = f"SELECT coin, date, close, ma_5d, ma_10d FROM {_DAILY_INDICATORS}"
RELATIVE_STRENGTH = f"SELECT coin, date, rsi_14d FROM {_DAILY_INDICATORS}"
BOLLINGER_BANDS = f"SELECT coin, date, bb_middle, bb_upper, bb_lower, bb_width, bb_pos FROM {_DAILY_INDICATORS}"
MOMENTUM = f"SELECT coin, date, mom_5d, mom_10d FROM {_DAILY_INDICATORS}"
RANGE_VOLATILITY = f"SELECT coin, date, volatility_1d, volatility_3d, volatility_7d FROM {_DAILY_INDICATORS}"
PARKINSON_VOLATILITY = f"SELECT coin, date, parkinson_vol FROM {_DAILY_INDICATORS}"
LOG_RETURNS = f"SELECT coin, date, log_return FROM {_DAILY_INDICATORS}"
REALIZED_VOLATILITY = (
    f"SELECT coin, date, log_return, COLUMNS('^realized_vol') FROM {_DAILY_INDICATORS}"
)
VOLATILITY_OF_VOLATILITY = (
    f"SELECT coin, date, realized_vol_5d, vol_of_vol_10d FROM {_DAILY_INDICATORS}"
)
EXPONENTIAL_AVERAGES = (
    f"SELECT coin, date, ema_9, ema_12, ema_26 FROM {with_ema_indicators(BARS)}"
)
MACD = (
    f"SELECT coin, date, macd, macd_signal, macd_diff FROM {with_ema_indicators(BARS)}"
)
EWM_VOLATILITY = f"SELECT * FROM {ewm_volatilities(BARS)}"

RECENT_VOLATILITY_RANKING = f"""
    SELECT *, row_number() OVER (ORDER BY round(volatility_7d, 9) DESC NULLS LAST, coin) AS rank
    FROM (
        SELECT coin, date, volatility_1d, volatility_7d FROM {_DAILY_INDICATORS}
        QUALIFY date = max(date) OVER (PARTITION BY coin)
    )
"""

PERIOD_SUMMARY = f"""
    SELECT *, {RETURN_PCT} AS return_pct, {RANGE_PCT} AS range_volatility
    FROM (
        SELECT coin, period, count(DISTINCT timestamp_ms) AS n_points, {BAR_PRICES}
        FROM {explode_periods(CANDLES)} GROUP BY 1, 2
    )
"""

_HOURLY_BARS = f"""(
    SELECT coin, epoch_ms(date_trunc('hour', epoch_ms(timestamp_ms))) AS hour_ms, {BAR_PRICES}
    FROM {CANDLES} WHERE timestamp_ms IS NOT NULL GROUP BY 1, 2
)"""
HOURLY_REALIZED_VOLATILITY = f"""
    SELECT coin, hour_ms, open, high, low, close, log_return,
           realized_vol_30d * sqrt(24) AS realized_vol_30
    FROM {with_window_indicators(_HOURLY_BARS, "hour_ms")}
"""

CANDLE_MACD = f"""
    SELECT coin, timestamp_ms, macd, macd_signal, macd_diff
    FROM {with_ema_indicators(LATEST_CANDLES, "timestamp_ms")}
"""

CANDLE_OSCILLATORS = f"""
    SELECT coin, timestamp_ms, rsi_14d AS rsi_14, bb_width, bb_pos, mom_10d AS mom_10
    FROM {with_window_indicators(LATEST_CANDLES, "timestamp_ms")}
"""

CANDLE_EWM_VOLATILITY = f"""
    SELECT * FROM {ewm_stddev(LATEST_CANDLES, 30, "ewm_vol_30", 1, "timestamp_ms")}
"""
