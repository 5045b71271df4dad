"""Feature standardization using statistics that are fitted once and reused on new data."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chopcast.schemas import quoted
from chopcast.session import create_small_df

log = logging.getLogger(__name__)

SCALER_SCHEMA = (
    "feature string, feature_index int, mean double, scale double, n_rows bigint"
)


@dataclass(frozen=True)
class Scaler:
    """The mean and population standard deviation of each feature, in fitted order.

    MLlib's ``StandardScaler`` is not used because it divides by the sample standard deviation and
    operates on vectors, which hide the feature names that scoring needs to align its input.
    """

    statistics: dict[str, tuple[float, float]]
    n_rows: int

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], keep_constant: bool = False
    ) -> Self:
        """Fit in one pass. Constant features are dropped, or only centered if ``keep_constant``."""
        aggregates = [
            f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
            for name in map(quoted, features)
        ]
        n_rows, *feature_stats = df.selectExpr("count(*)", *aggregates).first()
        statistics = {
            name: (mean, stddev if has_variance else 1.0)
            for name, (mean, stddev, has_variance) in zip(features, feature_stats)
            if has_variance or keep_constant
        }
        return cls(statistics, n_rows)

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a scaler from the output of ``to_table``."""
        rows = sorted(table.collect(), key=lambda row: row.feature_index)
        statistics = {row.feature: (row.mean, row.scale) for row in rows}
        return cls(statistics, rows[0].n_rows if rows else 0)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the scaler to a DataFrame with one row per feature."""
        rows = [
            (name, index, mean, scale, self.n_rows)
            for index, (name, (mean, scale)) in enumerate(self.statistics.items())
        ]
        return create_small_df(spark, rows, SCALER_SCHEMA)

    @property
    def features(self) -> list[str]:
        return list(self.statistics)

    def align(self, df: DataFrame) -> DataFrame:
        """Add any fitted features missing from ``df`` as null columns, and log a warning."""
        missing_features = [name for name in self.features if name not in df.columns]
        if not missing_features:
            return df
        log.warning(
            "Fitted features are absent from the input and count as 0: %s",
            missing_features,
        )
        return df.withColumns(
            dict.fromkeys(missing_features, F.lit(None).cast("double"))
        )

    def scaled(self, name: str) -> Column:
        """Return the standardized feature. Nulls are filled with 0 before scaling."""
        mean, scale = self.statistics[name]
        return (_null_to_zero(name) - mean) / scale

    def scaled_array(self, features: Sequence[str]) -> Column:
        return F.array(*map(self.scaled, features)).cast("array<double>")

    def explain_rows(self, df: DataFrame) -> DataFrame:
        """Unpivot to one row per input row and fitted feature, with imputed and scaled values."""
        structs = [
            F.struct(F.lit(name), _null_to_zero(name), self.scaled(name))
            for name in self.features
        ]
        unpivoted = F.inline(F.array(*structs)).alias("feature", "value", "scaled")
        return self.align(df).select("coin", "date", unpivoted)


def warn_of_missing_values(df: DataFrame, features: Sequence[str]) -> None:
    """Log a warning with per-feature null counts if scoring will fill any values with 0."""
    count_exprs = [
        F.count_if(F.isnull(name)).alias(name)
        for name in features
        if name in df.columns
    ]
    null_counts = (
        df.agg(F.struct(*count_exprs)).first()[0].asDict() if count_exprs else {}
    )
    if imputed_counts := {name: count for name, count in null_counts.items() if count}:
        log.warning(
            "Missing feature values are filled with 0 for scoring: %s", imputed_counts
        )


def _null_to_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0.0))
