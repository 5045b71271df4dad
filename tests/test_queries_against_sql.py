"""Tests that each query expressible in SQL returns the same columns and rows as its DuckDB reference."""

from functools import partial

import pytest

from chopcast.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    indicators,
    indicators_sql,
    ingest,
    ingest_sql,
    preparation,
    preparation_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.awkward_data import write_edge_case_tables
from tests.support import (
    SMALL_PARTITIONS_CONF,
    assert_rows_equal,
    run_ahead,
    run_sql,
    settings,
)

SQL_BY_QUERY = {
    ingest.land_snapshots: ingest_sql.LANDED_SNAPSHOTS,
    ingest.fetch_outcomes: ingest_sql.FETCH_OUTCOMES,
    ingest.failed_downloads: ingest_sql.FAILED_DOWNLOADS,
    ingest.snapshot_catalog: ingest_sql.SNAPSHOT_CATALOG,
    ingest.screen_payloads: ingest_sql.PAYLOAD_STATUSES,
    ingest.snapshot_coverage: ingest_sql.SNAPSHOT_COVERAGE,
    ingest.load_latest_snapshot: ingest_sql.LATEST_SNAPSHOT_CANDLES,
    ingest.read_candles: ingest_sql.ARCHIVED_CANDLES,
    ingest.snapshot_revisions: ingest_sql.SNAPSHOT_REVISIONS,
    ingest.merge_snapshots: ingest_sql.MERGED_HISTORY,
    ingest.union_series: ingest_sql.STACKED_FEEDS,
    ingest.conform_candles: ingest_sql.CONFORMED_CANDLES,
    ingest.drop_dead_series: ingest_sql.LIVING_SERIES,
    ingest.restrict_universe: ingest_sql.UNIVERSE_AUDIT,
    ingest.list_coins: ingest_sql.LISTED_COINS,
    ingest.load_summary: ingest_sql.LOAD_SUMMARY,
    ingest.upsert_daily_bars: ingest_sql.BARS_WITH_LAST_LOAD,
    indicators.daily_ohlc: indicators_sql.DAILY_BARS,
    indicators.return_std: indicators_sql.RETURN_SPREAD,
    indicators.moving_average: indicators_sql.MOVING_AVERAGES,
    indicators.rsi: indicators_sql.RELATIVE_STRENGTH,
    indicators.bollinger_bands: indicators_sql.BOLLINGER_BANDS,
    indicators.momentum: indicators_sql.MOMENTUM,
    indicators.ema: indicators_sql.EXPONENTIAL_AVERAGES,
    indicators.macd: indicators_sql.MACD,
    indicators.range_volatility: indicators_sql.RANGE_VOLATILITY,
    indicators.parkinson_volatility: indicators_sql.PARKINSON_VOLATILITY,
    indicators.log_returns: indicators_sql.LOG_RETURNS,
    indicators.realized_volatility: indicators_sql.REALIZED_VOLATILITY,
    indicators.ewm_volatility: indicators_sql.EWM_VOLATILITY,
    indicators.vol_of_vol: indicators_sql.VOLATILITY_OF_VOLATILITY,
    indicators.most_volatile_now: indicators_sql.RECENT_VOLATILITY_RANKING,
    indicators.horizon_summary: indicators_sql.PERIOD_SUMMARY,
    indicators.hourly_realized_volatility: indicators_sql.HOURLY_REALIZED_VOLATILITY,
    indicators.candle_macd: indicators_sql.CANDLE_MACD,
    indicators.candle_oscillators: indicators_sql.CANDLE_OSCILLATORS,
    indicators.candle_ewm_volatility: indicators_sql.CANDLE_EWM_VOLATILITY,
    features.volatility_edges: features_sql.VOLATILITY_EDGES,
    features.volatility_target: features_sql.DAILY_LABELS,
    features.holdout_labels: features_sql.HOLDOUT_LABELS,
    features.candle_volatility_target: features_sql.CANDLE_LABELS,
    features.build_features: features_sql.HISTORY_FEATURES,
    features.trailing_window_features: features_sql.TRAILING_FEATURES,
    features.preprocess_snapshots: features_sql.SNAPSHOT_FEATURES,
    features.refresh_features: features_sql.LABEL_CHANGES,
    features.fill_features: features_sql.FILLED_FEATURES,
    features.feature_csv_round_trip: features_sql.FINITE_FEATURE_ROWS,
    features.latest_per_series: features_sql.NEWEST_FEATURE_ROWS,
    preparation.screen_feature_columns: preparation_sql.FEATURE_VERDICTS,
    preparation.training_rows: preparation_sql.TRAINING_ROWS,
    preparation.class_distribution: preparation_sql.CLASS_DISTRIBUTION,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    preparation.fit_scaler: preparation_sql.SCALER,
    preparation.apply_scaler: preparation_sql.SCALED_ROWS,
    preparation.scoring_matrix: preparation_sql.SCORING_MATRIX,
    preparation.time_series_split: preparation_sql.DATE_FOLDS,
    preparation.position_split: preparation_sql.POSITION_FOLDS,
    preparation.audit_scoring_inputs: preparation_sql.FILLED_SCORING_INPUTS,
    preparation.feature_drift: preparation_sql.FEATURE_DRIFT,
    evaluation.classification_metrics: evaluation_sql.CONFUSION_METRICS,
    evaluation.roc_auc: evaluation_sql.FOLD_AREAS,
    evaluation.mean_cv_metrics: evaluation_sql.TRIAL_MEANS,
    evaluation.best_trial: evaluation_sql.BEST_TRIALS,
    evaluation.mean_importances: evaluation_sql.MEAN_IMPORTANCES,
    evaluation.select_features: evaluation_sql.SELECTED_FEATURES,
    evaluation.top_importances: evaluation_sql.IMPORTANCE_SHARES,
    evaluation.write_training_artifacts: evaluation_sql.TRAINING_ARTIFACTS,
    evaluation.compare_stored_models: evaluation_sql.MODEL_COMPARISON,
    reports.rank_predictions: reports_sql.COIN_RANKING,
    reports.daily_winners: reports_sql.DAILY_WINNERS,
    reports.write_prediction_reports: reports_sql.PREDICTION_REPORTS,
    reports.serve_current_report: reports_sql.SERVED_REPORTS,
    reports.report_history: reports_sql.RANKING_HISTORY,
    reports.publish_chart_data: reports_sql.CHART_SERIES,
    reports.forecast_accuracy: reports_sql.FORECAST_ACCURACY,
    reports.winner_backtest: reports_sql.WINNER_OUTCOMES,
    streams.stream_snapshot_ingest: streams_sql.NEWEST_CANDLE_VERSIONS,
    streams.stream_daily_bars: indicators_sql.DAILY_BARS,
    streams.stream_latest_indicators: streams_sql.CURRENT_INDICATORS,
    streams.stream_volatility_alerts: streams_sql.VOLATILITY_ALERTS,
    streams.stream_daily_winner: reports_sql.DAILY_WINNERS,
}


def compute_both(spark, data_dir, query):
    return query(spark, str(data_dir)).toArrow(), run_sql(SQL_BY_QUERY[query], data_dir)


@pytest.fixture(scope="module")
def on_samples(request, spark, data_root):
    with run_ahead(
        request, partial(compute_both, spark, data_root / "sf0.01")
    ) as results:
        yield results


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, tmp_path_factory):
    session = spark.newSession()
    data_dir = write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    with (
        settings(
            session,
            {
                **SMALL_PARTITIONS_CONF,
                "spark.sql.session.timeZone": "America/Los_Angeles",
            },
        ),
        run_ahead(request, partial(compute_both, session, data_dir)) as results,
    ):
        yield results


def assert_tables_equal(actual, expected):
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(on_samples, query):
    assert_tables_equal(*on_samples[query].result())


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_edge_cases(on_awkward_rows, query):
    assert_tables_equal(*on_awkward_rows[query].result())
