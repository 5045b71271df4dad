"""Streaming ingestion of snapshot files."""

from pyspark.sql import DataFrame

from chopcast.operators.revisions import get_latest_versions
from chopcast.plans.history import history_table, upsert_versions
from chopcast.schemas import PRICES
from chopcast.session import materialize
from chopcast.sources import snapshots
from chopcast.sources.upserts import UpsertTable
from chopcast.streaming.job import StreamJob


class SnapshotIngest(StreamJob):
    """Maintains the latest version of each candle from a stream of snapshot files.

    A late-arriving older snapshot backfills missing candles without overwriting newer versions.
    """

    @property
    def rejected(self) -> UpsertTable:
        """Table of files that failed to load, with the rejection reason."""
        schema = "file_name string, status string, n_rows bigint, snapshot_date date"
        return UpsertTable(
            self.spark, f"{self.folder}/skipped_files", schema, "snapshot_date"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return snapshots.identify(stream)

    def apply(self, batch: DataFrame) -> None:
        validated = materialize(snapshots.screen(batch))
        self.rejected.replace_keys(
            validated.where(~snapshots.is_usable()), ["file_name"]
        )
        versions = get_latest_versions(snapshots.to_candles(validated))
        upsert_versions(history_table(self.spark, self.folder), versions)

    def result(self) -> DataFrame:
        history = history_table(self.spark, self.folder).read()
        return history.select("coin", "timestamp_ms", "snapshot_date", *PRICES)
