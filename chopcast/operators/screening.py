"""Selection of usable training rows and features from a conformed feature table."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chopcast.errors import InvalidInputError
from chopcast.operators.features import all_not_null, numeric_features
from chopcast.schemas import LABEL, require_columns
from chopcast.session import create_small_df

log = logging.getLogger(__name__)

MAX_MISSING_FRACTION = 0.5
MAX_CLASS_RATIO = 4.0
REDUCED_WEIGHT_FACTOR = 0.75
LOW_ROW_COUNT_THRESHOLD = 30


@dataclass(frozen=True)
class ClassBalance:
    """Counts of negative (label 0) and positive (label 1) training rows."""

    negatives: int
    positives: int

    @property
    def size(self) -> int:
        return self.negatives + self.positives

    @property
    def ratio(self) -> float:
        """The negative-to-positive ratio, capped so that a few positives cannot dominate a fit."""
        return (
            min(self.negatives / self.positives, MAX_CLASS_RATIO)
            if self.positives
            else 1.0
        )

    @property
    def candidate_weights(self) -> list[float]:
        """The positive class weights to try during tuning: unweighted, reduced and balanced."""
        weights = (1.0, REDUCED_WEIGHT_FACTOR * self.ratio, self.ratio)
        return sorted({round(weight, 2) for weight in weights})


@dataclass(frozen=True)
class ScreeningResult:
    """A feature table and the status of each feature: empty, sparse, constant or kept."""

    table: DataFrame
    n_rows: int
    n_unlabeled: int
    n_missing: dict[str, int]
    status: dict[str, str]
    balance: ClassBalance

    def having(self, *statuses: str) -> list[str]:
        return [name for name, status in self.status.items() if status in statuses]

    @property
    def features(self) -> list[str]:
        """The features to train on, in declared order."""
        return self.having("kept")

    @property
    def is_training_row(self) -> Column:
        return _is_complete(self.having("kept", "constant"))

    @property
    def rows(self) -> DataFrame:
        """The training rows, with only the selected features."""
        return self.table.where(self.is_training_row).select(
            "coin", "date", *self.features, LABEL
        )

    def report(self) -> DataFrame:
        """Return one row per feature with its null count, null fraction and status."""
        report_rows = [
            (
                name,
                null_count,
                null_count / self.n_rows if self.n_rows else None,
                self.status[name],
            )
            for name, null_count in self.n_missing.items()
        ]
        schema = "feature string, n_missing bigint, missing_share double, status string"
        return create_small_df(self.table.sparkSession, report_rows, schema)


def _is_complete(features: list[str]) -> Column:
    return all_not_null([*features, LABEL]) & F.col(LABEL).isin(0, 1)


def screen(
    table: DataFrame, max_missing: float = MAX_MISSING_FRACTION
) -> ScreeningResult:
    """Assign each feature a status, in two passes that each collect a single row of statistics.

    Features whose null fraction exceeds ``max_missing`` are dropped first. Training rows are those
    with no nulls in the remaining features and a label of 0 or 1. Features that are constant
    across the training rows are then dropped.
    """
    require_columns(table, ("coin", "date", LABEL), "the feature table")
    features = numeric_features(table)
    n_rows, n_labeled, *non_null_counts = table.agg(
        *map(F.count, ["*", LABEL, *features])
    ).first()
    n_missing = {name: n_rows - count for name, count in zip(features, non_null_counts)}

    status = {
        name: "empty" if n_missing[name] == n_rows else "sparse" for name in features
    }
    dense_cols = [
        name for name in features if n_rows and n_missing[name] <= max_missing * n_rows
    ]
    class_counts = [F.count_if(F.col(LABEL) == label) for label in (0, 1)]
    variance_checks = [F.min(name) < F.max(name) for name in dense_cols]
    negatives, positives, *variance_flags = (
        table.where(_is_complete(dense_cols))
        .agg(*class_counts, *variance_checks)
        .first()
    )
    status |= {
        name: "kept" if has_variance else "constant"
        for name, has_variance in zip(dense_cols, variance_flags)
    }

    balance = ClassBalance(negatives, positives)
    return ScreeningResult(
        table, n_rows, n_rows - n_labeled, n_missing, status, balance
    )


def screen_for_training(table: DataFrame) -> ScreeningResult:
    """Run ``screen`` and log the result, raising if the table is unusable for training."""
    screening = screen(table)
    balance = screening.balance
    if screening.n_unlabeled > MAX_MISSING_FRACTION * screening.n_rows:
        raise InvalidInputError(
            f"The label '{LABEL}' is null in over half of the feature rows"
        )
    if not balance.size:
        raise InvalidInputError("The feature table has no complete, labeled row")
    if not screening.features:
        raise InvalidInputError(
            "The feature table has no feature that is present and varies"
        )

    dropped_features = {
        name: status for name, status in screening.status.items() if status != "kept"
    }
    log.info(
        "Kept features: %s. Dropped features: %s", screening.features, dropped_features
    )
    log.info(
        "Training rows: %d negative, %d positive", balance.negatives, balance.positives
    )
    if balance.size < LOW_ROW_COUNT_THRESHOLD:
        log.warning(
            "With only %d training rows, validation results mean little", balance.size
        )
    return screening
