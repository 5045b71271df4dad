"""DuckDB SQL fragments shared by the reference queries.

The reference queries favour clarity over speed, using direct formulations such as self-joins and
recursion. They share no logic with the Spark code.
"""

from chopcast.schemas import FEATURES, PRICES

AS_OF_MS = "epoch_ms(TIMESTAMP '2025-02-03 12:00:00')"
HOLDOUT_START = "DATE '2025-01-01'"
UTC_DATE = "epoch_ms(timestamp_ms)::DATE"
RETURN_PCT = "(close - open) / nullif(open, 0) * 100"
RANGE_PCT = "(high - low) / nullif(open, 0) * 100"
IS_TRACKED = "coin IN (SELECT coin FROM coin_universe)"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def round_half_even(expr: str, decimals: int) -> str:
    return f"round_even({expr} * 1e{decimals}, 0) / 1e{decimals}"


def date_from_file_name(pattern: str) -> str:
    """Build SQL that extracts the date at the ``DATE`` placeholder of a file name ``pattern``."""
    regex = pattern.replace("DATE", r"(\d{4}-\d{2}-\d{2})")
    return f"try_cast(regexp_extract(file_name, '(?s)^{regex}$', 1) AS DATE)"


FINITE_PRICES = ", ".join(f"{finite_or_null(price)} AS {price}" for price in PRICES)
CANDLES = f"(SELECT coin, seq, timestamp_ms, {FINITE_PRICES}, load_date FROM candles)"

LATEST_CANDLES = f"""(
    SELECT * FROM {CANDLES} WHERE timestamp_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coin, timestamp_ms ORDER BY seq DESC) = 1
)"""

BAR_PRICES = """
    first(open ORDER BY timestamp_ms, seq) FILTER (open IS NOT NULL) AS open,
    max(high) AS high,
    min(low) AS low,
    last(close ORDER BY timestamp_ms, seq) FILTER (close IS NOT NULL) AS close
"""


def daily_bars(candles_sql: str) -> str:
    return f"""(
        SELECT coin, {UTC_DATE} AS date, {BAR_PRICES}
        FROM {candles_sql} WHERE timestamp_ms IS NOT NULL GROUP BY 1, 2
    )"""


BARS = daily_bars(CANDLES)


def explode_periods(candles_sql: str) -> str:
    """Build SQL that returns each tracked coin's candles once per matching trailing period."""
    return f"""(
        SELECT * FROM {candles_sql}
        JOIN (VALUES ('1y', 365), ('30d', 30), ('1d', 1)) AS periods(period, days)
          ON timestamp_ms > {AS_OF_MS} - days::BIGINT * 86400000 AND timestamp_ms <= {AS_OF_MS}
        WHERE {IS_TRACKED}
    )"""


PAYLOAD_JSON = "CASE WHEN json_valid(payload) THEN payload::JSON END"
IS_NUMERIC_TYPE = "IN ('BIGINT', 'UBIGINT', 'DOUBLE')"

_SNAPSHOT_DATE = date_from_file_name(r".+_DATE\.json")
SNAPSHOT_FILES = f"""(
    SELECT file_name, file_name[:-17] AS coin, {_SNAPSHOT_DATE} AS snapshot_date, payload,
           {PAYLOAD_JSON} AS document
    FROM snapshot_files WHERE snapshot_date IS NOT NULL
)"""
NEWEST_SNAPSHOT_DATE = f"(SELECT max(snapshot_date) FROM {SNAPSHOT_FILES})"


def _parse_field(index: int, pattern: str, sql_type: str) -> str:
    field_expr = f"(item ->> {index})"
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN try_cast({field_expr} AS {sql_type}) END"


_TIMESTAMP_FIELD = _parse_field(0, r"[+-]?\d+", "BIGINT")
_PARSED_PRICE_FIELDS = ", ".join(
    finite_or_null(
        _parse_field(index, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", "DOUBLE")
    )
    + f" AS {price}"
    for index, price in enumerate(PRICES, 1)
)
_SNAPSHOT_ITEMS = f"""(
    SELECT file_name, coin, snapshot_date, seq, {_TIMESTAMP_FIELD} AS timestamp_ms, {_PARSED_PRICE_FIELDS},
           json_type(item) = 'ARRAY' AS is_array, json_array_length(item) AS width
    FROM (
        SELECT file_name, coin, snapshot_date, unnest(items) AS item,
               unnest(range(len(items))) AS seq
        FROM (SELECT *, json_extract(document, '$[*]') AS items FROM {SNAPSHOT_FILES})
    )
)"""

SCREENED_FILES = rf"""(
    SELECT file_name, coin, snapshot_date, n_items,
           CASE WHEN payload IS NULL OR regexp_full_match(payload, '\s*(\[\s*\]\s*)?') THEN 'empty'
                WHEN all_arrays IS NOT TRUE THEN 'malformed'
                WHEN width <> 5 THEN 'bad_width'
                WHEN n_priced = 0 THEN 'no_prices'
                ELSE 'ok' END AS status
    FROM {SNAPSHOT_FILES}
    LEFT JOIN (
        SELECT file_name, count(*) AS n_items, bool_and(is_array IS TRUE) AS all_arrays,
               max(width) AS width, count(coalesce(open, high, low, close)) AS n_priced
        FROM {_SNAPSHOT_ITEMS} GROUP BY 1
    ) USING (file_name)
)"""

SNAPSHOT_CANDLES = f"""(
    SELECT coin, snapshot_date, seq, timestamp_ms, open, high, low, close
    FROM {_SNAPSHOT_ITEMS}
    WHERE file_name IN (SELECT file_name FROM {SCREENED_FILES} WHERE status = 'ok')
)"""

NEWEST_SNAPSHOT_CANDLES = f"""(
    SELECT * FROM {SNAPSHOT_CANDLES} WHERE snapshot_date = {NEWEST_SNAPSHOT_DATE}
)"""

SNAPSHOT_VERSIONS = f"""(
    SELECT coin, timestamp_ms, snapshot_date, open, high, low, close
    FROM {SNAPSHOT_CANDLES} WHERE timestamp_ms IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coin, timestamp_ms ORDER BY snapshot_date DESC, seq DESC
    ) = 1
)"""

FINITE_FEATURES = ", ".join(f"{finite_or_null(name)} AS {name}" for name in FEATURES)
FEATURE_ROWS = f"(SELECT coin, date, {FINITE_FEATURES}, target FROM feature_rows)"

UNPIVOTED_FEATURES = f"""(
    SELECT coin, date, target, unnest({list(FEATURES)}) AS feature,
           unnest(range({len(FEATURES)})) AS place, unnest([{", ".join(FEATURES)}]) AS value
    FROM {FEATURE_ROWS}
)"""

CURRENT_SCORES = f"""(
    SELECT *, row_number() OVER (
        PARTITION BY prediction_date ORDER BY volatility_probability DESC, coin
    ) AS rank
    FROM (
        SELECT DISTINCT scored_at::DATE AS prediction_date, coin, date,
               prob_volatility_next_day AS probability,
               {round_half_even("prob_volatility_next_day", 6)} AS volatility_probability
        FROM coin_scores
        WHERE scored_at IN (SELECT max(scored_at) FROM coin_scores GROUP BY scored_at::DATE)
          AND isfinite(prob_volatility_next_day)
    )
)"""
