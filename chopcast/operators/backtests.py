"""Backtesting of past forecasts against realized market outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chopcast.functions.prices import range_volatility
from chopcast.functions.times import DAY_MS
from chopcast.operators import labels, metrics
from chopcast.operators.bars import daily_bars
from chopcast.operators.predictions import PUBLISHED, standing, with_published
from chopcast.schemas import LABEL, METRICS, SCORE
from chopcast.session import materialize


def forecast_accuracy(scores: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute evaluation metrics per prediction date, over the coins whose next bar is known."""
    labeled_df = labels.label_days(labels.with_next_volatility(bars))
    actuals_df = labeled_df.where(F.col("next_volatility").isNotNull()).select(
        "coin", "date", LABEL
    )
    joined_df = scores.join(actuals_df, ["coin", "date"]).withColumnRenamed(
        SCORE, "probability"
    )
    return metrics.evaluate(joined_df, ["prediction_date"]).select(
        "prediction_date",
        (F.col("positives") + F.col("negatives")).alias("n_scored"),
        "positives",
        *METRICS,
    )


def _next_day_outcomes(candles: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each coin's next-day range volatility for each date in the scores' date range."""
    next_midnight = (F.unix_date("prediction_date").cast("bigint") + 1) * DAY_MS
    start_ms, end_ms = scores.agg(
        F.min(next_midnight), F.max(next_midnight) + DAY_MS - 1
    ).first()
    return daily_bars(
        candles.where(F.col("timestamp_ms").between(start_ms, end_ms))
    ).select(
        "coin",
        F.date_sub("date", 1).alias("prediction_date"),
        range_volatility().alias("outcome"),
    )


def backtest_winners(scores: DataFrame, candles: DataFrame) -> DataFrame:
    """Compare the predicted and actual most volatile coin for each prediction date.

    A coin's outcome is its range volatility on the calendar day after the prediction, and
    ``winner_place`` is the predicted coin's actual rank among that date's coins.
    """
    join_keys = ["coin", "prediction_date"]
    scores = materialize(with_published(scores).select(*join_keys, PUBLISHED))
    outcomes_df = materialize(
        scores.join(_next_day_outcomes(candles, scores), join_keys, "left")
    )

    outcome = F.col("outcome")
    outcome_sort_key = F.when(outcome.isNotNull(), F.struct(-outcome, "coin"))
    # Small enough to broadcast: one row per calendar day, regardless of the number of coins.
    winners_df = outcomes_df.groupBy("prediction_date").agg(
        F.min_by("coin", standing()).alias("most_volatile_coin"),
        F.min_by(outcome, standing()).alias("winner_outcome"),
        F.min_by("coin", outcome_sort_key).alias("actual_coin"),
        F.max(outcome).alias("actual_outcome"),
    )
    n_more_volatile = F.count_if(outcome > F.col("winner_outcome"))
    return (
        outcomes_df.join(F.broadcast(winners_df), "prediction_date")
        .groupBy(*winners_df.columns)
        .agg(
            F.when(F.col("winner_outcome").isNotNull(), n_more_volatile + 1).alias(
                "winner_place"
            )
        )
        .select(
            "prediction_date",
            "most_volatile_coin",
            "winner_outcome",
            "winner_place",
            "actual_coin",
            "actual_outcome",
        )
    )
