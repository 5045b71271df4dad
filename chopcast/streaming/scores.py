"""Streaming jobs that score incoming feature rows and aggregate logged scores."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chopcast.functions.numeric import finite_or_null
from chopcast.functions.times import month_number
from chopcast.operators.features import normalize_features, get_latest_rows
from chopcast.operators.predictions import PUBLISHED, daily_winners, latest_runs
from chopcast.schemas import SCORE, SCORE_SCHEMA
from chopcast.session import materialize
from chopcast.sources.bundles import load_bundle
from chopcast.sources.upserts import UpsertTable
from chopcast.streaming.job import StreamJob


@dataclass
class LiveScoring(StreamJob):
    """Scores feature rows with the bundle in ``model_folder``, keeping each coin's latest score."""

    model_folder: str

    @property
    def scores(self) -> UpsertTable:
        schema = f"coin string, date date, {SCORE} double"
        return UpsertTable(
            self.spark, f"{self.folder}/scores", schema, bucket_by="coin"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        scored = load_bundle(self.spark, self.model_folder).score(
            normalize_features(stream)
        )
        return scored.select("coin", "date", SCORE)

    def apply(self, batch: DataFrame) -> None:
        self.scores.keep_first(get_latest_rows(batch), ["coin"], [F.desc("date")])

    def result(self) -> DataFrame:
        return self.scores.read()


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_number("prediction_date"))


class DailyWinner(StreamJob):
    """Maintains each date's top coin and confidence statistics from a stream of logged scores.

    The rows of each date's latest run are also stored, in order to deduplicate incoming rows and
    discard late-arriving rows from superseded runs.
    """

    @property
    def runs(self) -> UpsertTable:
        schema = f"prediction_date date, {SCORE_SCHEMA}, month int"
        return UpsertTable(self.spark, f"{self.folder}/runs", schema, "month")

    @property
    def winners(self) -> UpsertTable:
        schema = (
            f"prediction_date date, n_coins bigint, most_volatile_coin string, {PUBLISHED} double, "
            "prob_mean double, prob_min double, prob_max double, prob_std double, month int"
        )
        return UpsertTable(self.spark, f"{self.folder}/winners", schema, "month")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(SCORE, finite_or_null(SCORE))

    def apply(self, batch: DataFrame) -> None:
        updates = materialize(_with_month(latest_runs(batch)))
        self.runs.upsert(
            updates, lambda old, new: _with_month(latest_runs(old.unionByName(new)))
        )
        winners = daily_winners(self.runs.read_partitions_of(updates))
        self.winners.replace_keys(_with_month(winners), ["prediction_date"])

    def result(self) -> DataFrame:
        """Return the daily winners, excluding dates whose latest run has no valid score."""
        return self.winners.read().where(F.col("n_coins") > 0).drop("month")
