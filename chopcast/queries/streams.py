"""Streaming queries, each run until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from chopcast.operators.features import get_latest_rows
from chopcast.plans import training
from chopcast.queries import inputs
from chopcast.schemas import CANDLE_SCHEMA, FEATURE_SCHEMA, FILE_SCHEMA, SCORE_SCHEMA
from chopcast.session import new_scratch_dir
from chopcast.sources.bundles import load_bundle
from chopcast.streaming.candles import LiveBars, LiveIndicators, VolatilityAlerts
from chopcast.streaming.scores import DailyWinner, LiveScoring
from chopcast.streaming.snapshots import SnapshotIngest


def _read_candle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.stream(spark, data_dir, "candles", CANDLE_SCHEMA)


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest snapshot files as they arrive and return the latest version of each candle."""
    snapshot_stream = inputs.stream(spark, data_dir, "snapshot_files", FILE_SCHEMA)
    return SnapshotIngest(spark, new_scratch_dir(spark)).catch_up(snapshot_stream)


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream with late and duplicate candles into daily bars."""
    return LiveBars(spark, new_scratch_dir(spark)).catch_up(
        _read_candle_stream(spark, data_dir)
    )


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's latest trend and volatility indicators from the candle stream."""
    return LiveIndicators(spark, new_scratch_dir(spark)).catch_up(
        _read_candle_stream(spark, data_dir)
    )


def stream_volatility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout days on which a coin's range exceeds its historical 80th percentile."""
    alert_job = VolatilityAlerts(
        spark, new_scratch_dir(spark), since=inputs.HOLDOUT_START
    )
    alert_job.fit(inputs.candles(spark, data_dir))
    return alert_job.catch_up(_read_candle_stream(spark, data_dir))


def stream_daily_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each day's top-ranked coin and confidence statistics as scores and reruns arrive."""
    score_stream = inputs.stream(spark, data_dir, "coin_scores", SCORE_SCHEMA)
    return DailyWinner(spark, new_scratch_dir(spark)).catch_up(score_stream)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest streaming score joined with the batch score for the same row."""
    screening = inputs.screening(spark, data_dir)
    scratch_dir = new_scratch_dir(spark)
    model_dir = f"{scratch_dir}/model"
    training.refit(screening, model_dir)

    feature_stream = inputs.stream(spark, data_dir, "feature_rows", FEATURE_SCHEMA)
    streamed_df = LiveScoring(spark, scratch_dir, model_dir).catch_up(feature_stream)
    bundle = load_bundle(spark, model_dir)
    batch_df = bundle.score(get_latest_rows(screening.table), "batch_probability")
    return streamed_df.join(batch_df, ["coin", "date"]).select(
        *streamed_df.columns, "batch_probability"
    )
