"""DuckDB reference SQL for the download, snapshot and candle history queries."""

from chopcast.queries.shared_sql import (
    BAR_PRICES,
    BARS,
    CANDLES,
    IS_TRACKED,
    LATEST_CANDLES,
    NEWEST_SNAPSHOT_CANDLES,
    NEWEST_SNAPSHOT_DATE,
    SCREENED_FILES,
    SNAPSHOT_CANDLES,
    SNAPSHOT_FILES,
    SNAPSHOT_VERSIONS,
    UTC_DATE,
)
from chopcast.schemas import PRICES

_IS_SUCCESSFUL_RESPONSE = "attempt <= 3 AND http_status < 400 AND json_valid(body)"
_PRICES_DIFFER = " OR ".join(
    f"a.{price} IS DISTINCT FROM b.{price}" for price in PRICES
)

LANDED_SNAPSHOTS = f"""
    SELECT coin, run_started_at::DATE AS snapshot_date,
           coin || '_' || snapshot_date || '.json' AS file_name,
           response_id, length(body) AS payload_chars
    FROM fetch_responses WHERE {_IS_SUCCESSFUL_RESPONSE} AND {IS_TRACKED}
    QUALIFY row_number() OVER (
        PARTITION BY coin, snapshot_date ORDER BY run_started_at DESC, attempt, response_id
    ) = 1
"""

FETCH_OUTCOMES = f"""
    SELECT run_started_at, count(DISTINCT coin) AS coins,
           count(DISTINCT coin) FILTER ({_IS_SUCCESSFUL_RESPONSE}) AS fetched,
           coins - fetched AS failed,
           fetched - count(DISTINCT coin) FILTER ({_IS_SUCCESSFUL_RESPONSE} AND attempt <= 1) AS retried,
           count(*) AS responses, count(*) FILTER (http_status = 429) AS rate_limited
    FROM fetch_responses GROUP BY 1
"""

FAILED_DOWNLOADS = f"""
    SELECT coin, run_started_at::DATE AS snapshot_date, max(run_started_at) AS run_started_at,
           last(http_status ORDER BY run_started_at, attempt, response_id) AS http_status
    FROM fetch_responses WHERE {IS_TRACKED}
    GROUP BY 1, 2 HAVING count(*) FILTER ({_IS_SUCCESSFUL_RESPONSE}) = 0
"""

SNAPSHOT_CATALOG = f"""
    SELECT file_name, coin, snapshot_date, snapshot_date = {NEWEST_SNAPSHOT_DATE} AS is_latest
    FROM {SNAPSHOT_FILES}
"""

PAYLOAD_STATUSES = f"""
    SELECT file_name, status,
           CASE status WHEN 'empty' THEN 0 WHEN 'malformed' THEN NULL ELSE n_items END AS n_rows
    FROM {SCREENED_FILES}
"""

SNAPSHOT_COVERAGE = f"""
    WITH files AS (SELECT *, snapshot_date = {NEWEST_SNAPSHOT_DATE} AS newest FROM {SCREENED_FILES})
    SELECT coin, {IS_TRACKED} AS listed,
           CASE WHEN coin IN (SELECT coin FROM files WHERE newest AND status = 'ok') THEN 'loaded'
                WHEN coin IN (SELECT coin FROM files WHERE newest) THEN 'skipped'
                WHEN coin IN (SELECT coin FROM files) THEN 'stale'
                ELSE 'absent' END AS status,
           (SELECT max(snapshot_date) FROM files
            WHERE files.coin = coins.coin AND files.status = 'ok') AS last_usable_date
    FROM (SELECT coin FROM files UNION SELECT coin FROM coin_universe) AS coins
"""

LATEST_SNAPSHOT_CANDLES = f"SELECT * FROM {NEWEST_SNAPSHOT_CANDLES}"

ARCHIVED_CANDLES = f"SELECT * FROM {SNAPSHOT_CANDLES}"

SNAPSHOT_REVISIONS = f"""
    WITH versions AS MATERIALIZED (
        SELECT * FROM {SNAPSHOT_CANDLES}
        QUALIFY row_number() OVER (
            PARTITION BY coin, snapshot_date, timestamp_ms ORDER BY seq DESC
        ) = 1
    ), pairs AS (
        SELECT coin, snapshot_date, count(timestamp_ms) AS size,
               lag(snapshot_date) OVER by_date AS previous_date,
               lag(count(timestamp_ms)) OVER by_date AS previous_size
        FROM versions GROUP BY 1, 2 WINDOW by_date AS (PARTITION BY coin ORDER BY snapshot_date)
    ), shared AS (
        SELECT a.coin, a.snapshot_date, b.snapshot_date AS previous_date, count(*) AS n,
               count(*) FILTER ({_PRICES_DIFFER}) AS changed
        FROM versions a JOIN versions b USING (coin, timestamp_ms) GROUP BY 1, 2, 3
    )
    SELECT coin, snapshot_date, previous_date,
           size - coalesce(n, 0) AS added, previous_size - coalesce(n, 0) AS dropped,
           coalesce(changed, 0) AS revised, coalesce(n - changed, 0) AS unchanged
    FROM pairs LEFT JOIN shared USING (coin, snapshot_date, previous_date)
    WHERE previous_date IS NOT NULL
"""

_MERGED_PRICES = ", ".join(
    f"if(snapshot_date IS NULL, a.{price}, b.{price}) AS {price}" for price in PRICES
)
MERGED_HISTORY = f"""
    SELECT coin, timestamp_ms, {_MERGED_PRICES}, snapshot_date,
           CASE WHEN a.seq IS NULL THEN 'inserted'
                WHEN snapshot_date IS NOT NULL AND ({_PRICES_DIFFER}) THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM {LATEST_CANDLES} a FULL JOIN {SNAPSHOT_VERSIONS} b USING (coin, timestamp_ms)
"""

STACKED_FEEDS = f"""
    SELECT 'history' AS feed, * EXCLUDE (load_date) FROM {CANDLES}
    UNION ALL BY NAME
    SELECT 'snapshot' AS feed, * EXCLUDE (snapshot_date) FROM {NEWEST_SNAPSHOT_CANDLES}
"""

CONFORMED_CANDLES = f"""
    SELECT coin, seq, timestamp_ms, epoch_ms(timestamp_ms) AS datetime, {UTC_DATE} AS date,
           strftime(date, '%Y-%m-%d') AS date_str, open, high, low, close
    FROM {CANDLES}
"""

LIVING_SERIES = f"""
    SELECT * EXCLUDE (load_date) FROM {CANDLES}
    QUALIFY count(coalesce(open, high, low, close)) OVER (PARTITION BY coin) > 0
"""

LISTED_COINS = (
    "SELECT coin, min(list_position) AS list_position FROM coin_universe GROUP BY 1"
)

UNIVERSE_AUDIT = f"""
    SELECT coin, list_position, count(seq) AS n_candles,
           CASE WHEN list_position IS NULL THEN 'unknown'
                WHEN n_candles = 0 THEN 'no_data' ELSE 'tracked' END AS status
    FROM ({LISTED_COINS}) FULL JOIN candles USING (coin) GROUP BY 1, 2
"""

LOAD_SUMMARY = f"""
    WITH judged AS (
        SELECT coin, open <> 0 AND high + low IS NOT NULL
               AND count(close) OVER (PARTITION BY coin ORDER BY date ROWS 4 PRECEDING) = 5 AS kept
        FROM {BARS}
    ), coins AS (
        SELECT false AS is_total, coin, 1::BIGINT AS n_coins, n_candles,
               count(judged.coin) AS n_bars, count(*) FILTER (kept) AS n_kept,
               n_bars - n_kept AS n_dropped
        FROM (SELECT coin, count(*) AS n_candles FROM candles GROUP BY 1)
        LEFT JOIN judged USING (coin) GROUP BY coin, n_candles
    )
    SELECT * FROM coins
    UNION ALL SELECT true, '', coalesce(sum(COLUMNS('^n_')), 0)::BIGINT FROM coins
"""

BARS_WITH_LAST_LOAD = f"""
    SELECT coin, {UTC_DATE} AS date, {BAR_PRICES}, max(load_date) AS last_load_date
    FROM {CANDLES} WHERE timestamp_ms IS NOT NULL GROUP BY 1, 2
"""
