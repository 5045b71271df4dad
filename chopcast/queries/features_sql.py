"""DuckDB reference SQL for the label and feature table queries."""

from chopcast.queries.indicators_sql import all_indicators
from chopcast.queries.shared_sql import (
    AS_OF_MS,
    BARS,
    CANDLES,
    FEATURE_ROWS,
    HOLDOUT_START,
    IS_TRACKED,
    LATEST_CANDLES,
    NEWEST_SNAPSHOT_CANDLES,
    RANGE_PCT,
    daily_bars,
)
from chopcast.schemas import FEATURES


def deciles(relation: str) -> str:
    """Build SQL for the eleven decile edges of each coin's non-null ``value``.

    Each edge includes the two values it is interpolated between.
    """
    return f"""(
        SELECT coin, decile::INT AS decile, len(ordered) AS n_values,
               decile * (n_values - 1) AS tenths,
               ordered[tenths // 10 + 1] AS below, ordered[(tenths + 9) // 10 + 1] AS above,
               below + (above - below) * (tenths % 10) / 10 AS edge
        FROM (
            SELECT coin, list(value ORDER BY value) AS ordered, unnest(range(11)) AS decile
            FROM {relation} WHERE value IS NOT NULL GROUP BY coin
        )
    )"""


def _with_next_volatility(bars: str, order_col: str) -> str:
    return f"""(
        SELECT coin, {order_col}, lead({order_col}) OVER w AS next_time, lead({RANGE_PCT}) OVER w AS value
        FROM {bars} WINDOW w AS (PARTITION BY coin ORDER BY {order_col})
    )"""


def _with_volatility_rank(
    bars: str, order_col: str = "date", fitted: str = "true"
) -> str:
    """Build SQL that assigns each row the decile rank of its next-bar volatility.

    Each edge is kept as a base value and an offset, since adding them could cause rounding errors.
    """
    return f"""(
        WITH ahead AS MATERIALIZED (
            SELECT *, ({fitted}) IS TRUE AS fitted FROM {_with_next_volatility(bars, order_col)}
        ), edges AS (
            SELECT DISTINCT coin, below, (above - below) * (tenths % 10) AS offset_tenfold
            FROM {deciles("(SELECT * FROM ahead WHERE fitted)")}
        )
        SELECT coin, {order_col}, fitted, value AS next_volatility,
               CASE WHEN value IS NOT NULL AND count(below) > 1 THEN least(
                   greatest(count(*) FILTER ((value - below) * 10 > offset_tenfold) - 1, 0),
                   count(below) - 2
               ) END::INT AS volatility_rank
        FROM ahead LEFT JOIN edges USING (coin) GROUP BY coin, {order_col}, fitted, value
    )"""


def with_labels(bars: str, order_col: str = "date") -> str:
    return f"""(
        SELECT * EXCLUDE (fitted), ((volatility_rank >= 8) IS TRUE)::BIGINT AS target
        FROM {_with_volatility_rank(bars, order_col)}
    )"""


_FIXED_FILLS = {"ma_10d": "ma_5d", "rsi_14d": "50", "bb_pos": "0.5"} | {
    name: "0" for name in FEATURES if name.startswith(("mom_", "macd"))
}
_IMPUTED_FEATURES = ", ".join(
    f"coalesce({name}, {_FIXED_FILLS.get(name, f'(SELECT median({name}) FROM kept)')}) AS {name}"
    for name in FEATURES
)


def _impute_features(relation: str) -> str:
    return f"""(
        WITH kept AS MATERIALIZED (
            SELECT * FROM {relation} WHERE return_pct + volatility_1d + ma_5d IS NOT NULL
        )
        SELECT coin, date, {_IMPUTED_FEATURES}, target FROM kept
    )"""


def _feature_table(candles: str, condition: str = "true") -> str:
    bars = daily_bars(f"(SELECT * FROM {candles} WHERE {condition})")
    labeled_bars = f"(SELECT * FROM {all_indicators(bars)} JOIN {with_labels(bars)} USING (coin, date))"
    return _impute_features(labeled_bars)


VOLATILITY_EDGES = f"SELECT coin, decile, edge, n_values FROM {deciles(_with_next_volatility(BARS, 'date'))}"
DAILY_LABELS = f"SELECT * FROM {with_labels(BARS)}"
CANDLE_LABELS = f"SELECT * FROM {with_labels(LATEST_CANDLES, 'timestamp_ms')}"

HOLDOUT_LABELS = f"""
    SELECT *, (volatility_rank >= 8)::BIGINT AS target
    FROM {_with_volatility_rank(BARS, fitted=f"next_time < {HOLDOUT_START}")}
"""

HISTORY_FEATURES = f"SELECT * FROM {_feature_table(CANDLES)}"
SNAPSHOT_FEATURES = f"SELECT * FROM {_feature_table(NEWEST_SNAPSHOT_CANDLES)}"

_IN_DOWNLOAD_WINDOW = (
    f"{IS_TRACKED} AND {AS_OF_MS} - timestamp_ms BETWEEN 0 AND 180 * 864e5 - 1"
)
TRAILING_FEATURES = f"SELECT * FROM {_feature_table(CANDLES, _IN_DOWNLOAD_WINDOW)}"

_BEFORE_LAST_LOAD = "load_date < (SELECT max(load_date) FROM candles)"
LABEL_CHANGES = f"""
    SELECT coin, date,
           CASE WHEN a.target IS NULL THEN 'inserted'
                WHEN b.target IS NULL THEN 'deleted' ELSE 'relabeled' END AS change,
           a.target AS old_target, b.target AS new_target
    FROM {_feature_table(CANDLES, _BEFORE_LAST_LOAD)} a
    FULL JOIN {_feature_table(CANDLES)} b USING (coin, date)
    WHERE a.target IS DISTINCT FROM b.target
"""

FILLED_FEATURES = f"SELECT * FROM {_impute_features(FEATURE_ROWS)}"
FINITE_FEATURE_ROWS = f"SELECT * FROM {FEATURE_ROWS}"

NEWEST_FEATURE_ROWS = f"""
    SELECT coin, date, (max(date) OVER () - date)::INT AS days_behind, {", ".join(FEATURES)}
    FROM {FEATURE_ROWS} QUALIFY date = max(date) OVER (PARTITION BY coin)
"""
