"""Streaming jobs that compute bars, indicators and alerts from a live candle feed."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chopcast.functions.times import midnight_ms, month_number
from chopcast.operators import market
from chopcast.operators.bars import daily_bars
from chopcast.operators.candles import normalize_candles
from chopcast.operators.joins import lookup_join
from chopcast.plans.history import bar_table, build_partial_bars, upsert_bars
from chopcast.schemas import PRICES
from chopcast.session import materialize
from chopcast.sources.files import is_complete
from chopcast.sources.tables import read_table, overwrite_table
from chopcast.sources.upserts import UpsertTable
from chopcast.streaming.job import StreamJob


class LiveBars(StreamJob):
    """Maintains daily bars, including partial bars for days still in progress."""

    @property
    def bars(self) -> UpsertTable:
        return bar_table(self.spark, self.folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return normalize_candles(stream)

    def apply(self, batch: DataFrame) -> None:
        changed_bars = materialize(build_partial_bars(batch))
        upsert_bars(self.bars, changed_bars)
        self.follow_up(changed_bars)

    def follow_up(self, changed_bars: DataFrame) -> None:
        """Hook for subclasses to update downstream tables after a batch's bars are upserted."""

    def result(self) -> DataFrame:
        return self.bars.read().select("coin", "date", *PRICES)


class LiveIndicators(LiveBars):
    """Maintains one row per coin with the indicators for its latest bar.

    Revising any historical bar changes the exponential moving averages, so the coins in a batch
    are recomputed from their stored bars. Only their buckets are scanned; candles are not reread.
    """

    @property
    def indicators(self) -> UpsertTable:
        value_fields = ", ".join(
            f"{name} double" for name in ("close", *market.CURRENT_INDICATORS)
        )
        schema = f"coin string, date date, {value_fields}"
        return UpsertTable(
            self.spark, f"{self.folder}/indicators", schema, bucket_by="coin"
        )

    def follow_up(self, changed_bars: DataFrame) -> None:
        coins = changed_bars.select("coin").distinct()
        bars = lookup_join(
            self.bars.read_partitions_of(coins), coins, ["coin"], "left_semi"
        )
        self.indicators.replace_keys(market.current_indicators(bars), ["coin"])

    def result(self) -> DataFrame:
        return self.indicators.read()


@dataclass
class VolatilityAlerts(LiveBars):
    """Flags days from ``since`` onward whose range exceeds the coin's top-quintile threshold.

    A late-arriving candle can change a day's open and retract its alert. The table stores the
    alert status of every day; ``result`` returns only the active alerts.
    """

    since: date

    @property
    def verdicts(self) -> UpsertTable:
        schema = (
            "coin string, date date, volatility_1d double, threshold double, active boolean, "
            "month int"
        )
        return UpsertTable(
            self.spark, f"{self.folder}/alerts", schema, "month", bucket_by="coin"
        )

    @property
    def _thresholds(self) -> str:
        return f"{self.folder}/thresholds"

    def is_fitted(self) -> bool:
        return is_complete(self.spark, self._thresholds)

    def fit(self, candles: DataFrame) -> None:
        """Fit and save thresholds on candles before ``since``. Call before starting the stream."""
        history = candles.where(F.col("timestamp_ms") < midnight_ms(self.since))
        overwrite_table(
            market.fit_alert_thresholds(daily_bars(history)), self._thresholds
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return normalize_candles(stream).where(
            F.col("timestamp_ms") >= midnight_ms(self.since)
        )

    def follow_up(self, changed_bars: DataFrame) -> None:
        bars = self.bars.read_partitions_of(changed_bars).join(
            changed_bars, ["coin", "date"], "left_semi"
        )
        statuses = market.apply_alert_thresholds(
            bars, read_table(self.spark, self._thresholds)
        )
        updates = statuses.withColumn("month", month_number("date"))
        self.verdicts.replace_keys(updates, ["coin", "date"])

    def result(self) -> DataFrame:
        return self.verdicts.read().where("active").drop("active", "month")
