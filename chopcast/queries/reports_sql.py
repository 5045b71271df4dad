"""DuckDB reference SQL for the ranking, report, chart data and backtest queries."""

from chopcast.queries.evaluation_sql import metrics_sql
from chopcast.queries.features_sql import with_labels
from chopcast.queries.shared_sql import (
    BARS,
    CURRENT_SCORES,
    PAYLOAD_JSON,
    IS_NUMERIC_TYPE,
    LATEST_CANDLES,
    RANGE_PCT,
    explode_periods,
    date_from_file_name,
)

COIN_RANKING = (
    f"SELECT prediction_date, coin, volatility_probability, rank FROM {CURRENT_SCORES}"
)

DAILY_WINNERS = f"""
    SELECT prediction_date, count(*) AS n_coins, arg_min(coin, rank) AS most_volatile_coin,
           arg_min(volatility_probability, rank) AS volatility_probability,
           avg(probability) AS prob_mean, min(probability) AS prob_min,
           max(probability) AS prob_max, stddev_pop(probability) AS prob_std
    FROM {CURRENT_SCORES} GROUP BY 1
"""

PREDICTION_REPORTS = f"""
    SELECT prediction_date, arg_min(coin, rank) AS most_volatile_coin,
           list(struct_pack(coin, volatility_probability) ORDER BY rank) AS predictions,
           struct_pack(
               mean := avg(probability), min := min(probability),
               max := max(probability), std := stddev_pop(probability)
           ) AS confidence_stats,
           'boosted_trees' AS model_type
    FROM {CURRENT_SCORES} GROUP BY 1
"""

_REPORT_DATE = date_from_file_name(r"predictions_DATE\.json")
_REPORTS = f"""(
    SELECT file_name, report_date, valid,
           if(valid, document ->> 'prediction_date', NULL) AS prediction_date,
           if(valid, document ->> 'most_volatile_coin', NULL) AS most_volatile_coin,
           if(valid, list_transform(items, lambda item: struct_pack(
               coin := item ->> 'coin',
               volatility_probability := try_cast(item ->> 'volatility_probability' AS DOUBLE)
           )), NULL) AS predictions,
           if(json_type(document, 'model_type') = 'VARCHAR', document ->> 'model_type', NULL)
           AS model_type
    FROM (
        SELECT file_name, {_REPORT_DATE} AS report_date, {PAYLOAD_JSON} AS document,
               json_extract(document, '$.predictions[*]') AS items,
               (json_type(document, 'prediction_date') = 'VARCHAR'
                AND json_type(document, 'most_volatile_coin') = 'VARCHAR'
                AND json_type(document, 'predictions') = 'ARRAY'
                AND len(items) = len(list_filter(items, lambda item:
                    json_type(item, 'coin') = 'VARCHAR'
                    AND json_type(item, 'volatility_probability') {IS_NUMERIC_TYPE}
                ))) IS TRUE AS valid
        FROM report_files WHERE report_date IS NOT NULL
    )
)"""

SERVED_REPORTS = f"""
    WITH reports AS {_REPORTS}, requests AS (
        SELECT today, if(
            today IN (SELECT report_date FROM reports),
            today, (SELECT max(report_date) FROM reports)
        ) AS report_date
        FROM (VALUES (DATE '2024-11-15'), (DATE '2024-11-16')) AS days(today)
    )
    SELECT today, file_name, valid, prediction_date, most_volatile_coin, predictions
    FROM requests JOIN reports USING (report_date)
"""

RANKING_HISTORY = f"""
    SELECT report_date, rank, item.coin, item.volatility_probability,
           item.coin = most_volatile_coin AS is_winner, model_type
    FROM (
        SELECT *, unnest(predictions) AS item, generate_subscripts(predictions, 1) AS rank
        FROM {_REPORTS}
    )
"""

CHART_SERIES = (
    f"SELECT coin, period, timestamp_ms, close FROM {explode_periods(LATEST_CANDLES)}"
)

_LABELED_SCORES = f"""(
    SELECT * FROM {CURRENT_SCORES} JOIN {with_labels(BARS)} USING (coin, date)
    WHERE next_volatility IS NOT NULL
)"""
FORECAST_ACCURACY = f"""
    SELECT prediction_date, positives + negatives AS n_scored, positives,
           accuracy, precision, recall, f1, roc_auc
    FROM {metrics_sql(_LABELED_SCORES, "prediction_date")}
"""

WINNER_OUTCOMES = f"""
    SELECT prediction_date, coin AS most_volatile_coin, outcome AS winner_outcome,
           if(outcome IS NULL, NULL, rank() OVER (one_day ORDER BY outcome DESC)) AS winner_place,
           if(count(outcome) OVER one_day = 0, NULL,
              first_value(coin) OVER (one_day ORDER BY outcome DESC, coin)) AS actual_coin,
           max(outcome) OVER one_day AS actual_outcome
    FROM (
        SELECT scores.*, {RANGE_PCT} AS outcome
        FROM {CURRENT_SCORES} scores
        LEFT JOIN {BARS} bars ON bars.coin = scores.coin AND bars.date = prediction_date + 1
    )
    WINDOW one_day AS (PARTITION BY prediction_date) QUALIFY rank = 1
"""
