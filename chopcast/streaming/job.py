"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclass
class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint under ``folder``."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Merge a micro-batch into the output tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output tables."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations to the stream before ``foreachBatch``."""
        return stream

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from the last checkpoint.

        With a trigger interval such as ``"1 minute"``, the query runs indefinitely. Without one, it
        stops after processing all available data.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(lambda batch, _: self.apply(batch))
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()
