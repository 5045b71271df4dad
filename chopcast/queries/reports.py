"""Queries for rankings, published reports, chart data and backtests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chopcast.operators import backtests, predictions
from chopcast.operators.predictions import PUBLISHED
from chopcast.plans import charts, forecasting
from chopcast.queries import inputs
from chopcast.session import new_scratch_dir
from chopcast.sources import reports

# Dates on which the current report is requested.
REQUEST_DAYS = (date(2024, 11, 15), date(2024, 11, 16))


def _load_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.current_scores(inputs.table(spark, data_dir, "coin_scores"))


def rank_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all coins by next-day volatility probability for each prediction date."""
    ranked_df = predictions.rank_coins(_load_current_scores(spark, data_dir))
    return ranked_df.select("prediction_date", "coin", PUBLISHED, "rank")


def daily_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked coin and summary statistics of all scores for each prediction date."""
    return predictions.daily_winners(_load_current_scores(spark, data_dir))


def write_prediction_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one nested report per prediction date, and read them back."""
    scoring_log_df = inputs.table(spark, data_dir, "coin_scores")
    return forecasting.publish_from_log(
        scoring_log_df, f"{new_scratch_dir(spark)}/reports"
    )


def serve_current_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report for each request date, falling back to the latest report."""
    return reports.current(inputs.table(spark, data_dir, "report_files"), REQUEST_DAYS)


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the rankings of all published reports into one history table."""
    report_files_df = inputs.table(spark, data_dir, "report_files")
    return forecasting.ranking_history(report_files_df, new_scratch_dir(spark))


def publish_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data for all charts, and return each tracked coin's closing prices per period."""
    return charts.publish_charts(
        inputs.candles(spark, data_dir),
        inputs.universe(spark, data_dir),
        inputs.table(spark, data_dir, "model_files"),
        inputs.AS_OF,
        new_scratch_dir(spark),
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each prediction date's scores against the actual market outcomes."""
    return backtests.forecast_accuracy(
        _load_current_scores(spark, data_dir), inputs.bars(spark, data_dir)
    )


def winner_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted and actual most volatile coin for each prediction date."""
    return backtests.backtest_winners(
        _load_current_scores(spark, data_dir), inputs.candles(spark, data_dir)
    )
