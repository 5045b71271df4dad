"""Training data, prepared once and cached for the repeated passes of model fitting."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from threading import Lock
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chopcast.errors import InvalidInputError
from chopcast.models.passes import BinnedRows
from chopcast.operators.scaling import Scaler
from chopcast.operators.screening import ClassBalance, ScreeningResult
from chopcast.schemas import LABEL
from chopcast.session import materialize

FEATURES_COLUMN = "features"
MAX_CONCURRENT_FITS = 16

# MLlib seeds row sampling per partition, so the partition count must depend only on the data.
_ROWS_PER_TASK = 250_000

# Raw values are doubles. A binned row stores one byte per feature, plus a label, hash and margin.
_VALUE_BYTES = 8
_BINNED_EXTRA_BYTES = 9

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class TrainingSet:
    """Labeled rows with no missing values, and the scaler fitted on exactly those rows."""

    rows: DataFrame
    scaler: Scaler
    _vectors: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _binned: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _lock: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> Self:
        scaler = Scaler.fit(df, features, keep_constant=True)
        if not (scaler.n_rows and features):
            raise InvalidInputError("There are no rows or no features to fit on")
        return cls(df, scaler)

    @classmethod
    def from_screening(cls, screening: ScreeningResult) -> Self:
        """Repartition evenly and sort the training rows so that seeded fits are reproducible."""
        num_partitions = math.ceil(screening.balance.size / _ROWS_PER_TASK)
        df = screening.rows.repartition(num_partitions, "coin", "date")
        return cls.of(
            materialize(df.sortWithinPartitions("date", "coin")), screening.features
        )

    @property
    def features(self) -> list[str]:
        return self.scaler.features

    @property
    def size(self) -> int:
        return self.scaler.n_rows

    def where(self, condition: Column) -> Self:
        """Filter the rows and refit the scaler on the subset to avoid data leakage."""
        return self.of(self.rows.where(condition), self.features)

    def vectors(self, features: Sequence[str] | None = None) -> DataFrame:
        """Return the standardized feature vectors and labels, cached for reuse across fits."""
        features = tuple(features or self.features)
        with self._lock:
            if features not in self._vectors:
                vectors = with_vector(self.rows, self.scaler, features)
                self._vectors[features] = materialize(
                    vectors.select(FEATURES_COLUMN, LABEL)
                )
            return self._vectors[features]

    def binned(self, features: Sequence[str]) -> BinnedRows:
        """Return the binned standardized features, cached for reuse across boosted tree fits."""
        features = tuple(features)
        with self._lock:
            if features not in self._binned:
                scaled_cols = list(map(self.scaler.scaled, features))
                # Binned and raw rows get the same byte budget per task. At that size, computing one
                # level's histograms takes about as long as launching a Spark job.
                bytes_per_task = _ROWS_PER_TASK * len(self.features) * _VALUE_BYTES
                rows_per_task = bytes_per_task // (len(features) + _BINNED_EXTRA_BYTES)
                self._binned[features] = BinnedRows.of(
                    self.rows, scaled_cols, self.size, rows_per_task
                )
            return self._binned[features]

    def balance(self) -> ClassBalance:
        class_counts = [F.count_if(F.col(LABEL) == label) for label in (0, 1)]
        return ClassBalance(*self.rows.agg(*class_counts).first())

    def checksum(self) -> int:
        """Return an order-independent checksum of all rows."""
        return int(
            self.rows.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
        )

    def idle_slots(self) -> int:
        """Return how many fits on these rows can run concurrently before contending for cores."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return min(
            math.ceil(2 * cores / math.ceil(self.size / _ROWS_PER_TASK)),
            MAX_CONCURRENT_FITS,
        )


def with_vector(df: DataFrame, scaler: Scaler, features: Sequence[str]) -> DataFrame:
    """Add the standardized features as a vector column for MLlib estimators."""
    return scaler.align(df).withColumn(
        FEATURES_COLUMN, array_to_vector(scaler.scaled_array(features))
    )


def with_probability(vectors: DataFrame, model, name: str) -> DataFrame:
    """Add an MLlib classifier's positive-class probability, omitting its other output columns."""
    output_cols = {
        model.probabilityCol: name,
        model.rawPredictionCol: "",
        model.predictionCol: "",
    }
    return model.transform(vectors, output_cols).withColumn(
        name, vector_to_array(name)[1]
    )


def run_concurrently(
    spark: SparkSession,
    fit: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int,
) -> list[Result]:
    """Map ``fit`` over the items in a thread pool, since a single small fit leaves cores idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap each call separately so that threads never share Spark's local job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
