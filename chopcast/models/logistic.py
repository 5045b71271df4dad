"""Ridge logistic regression on standardized features, as a linear baseline for the tree models.

Several features are nearly collinear. MLlib's quasi-Newton solver needs hundreds of passes over
such data and still fails to converge on large tables. With two dozen features the full Hessian is
tiny, so Newton's method converges in about ten passes regardless of the row count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chopcast.errors import ChopcastError, InvalidInputError
from chopcast.models.matrix import TrainingSet
from chopcast.operators.scaling import Scaler
from chopcast.schemas import LABEL

_MAX_ITERATIONS = 100
_STEP_TOLERANCE = 1e-5

# Relative loss differences below this are within floating-point summation error.
_LOSS_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LogisticModel:
    scaler: Scaler
    intercept: float
    coefficients: dict[str, float]

    def probability(self) -> Column:
        terms = (
            weight * self.scaler.scaled(name)
            for name, weight in self.coefficients.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit_logistic(training: TrainingSet, penalty: float = 1.0) -> LogisticModel:
    """Minimize the summed log loss plus ``penalty / 2`` times the squared coefficients."""
    base_rate = training.rows.agg(F.avg(LABEL)).first()[0]
    if base_rate in (0, 1):
        raise InvalidInputError(
            "A logistic regression needs training rows of both classes"
        )

    inputs = F.array_prepend(training.scaler.scaled_array(training.features), 1.0)
    design_matrix = training.rows.select(inputs.alias("inputs"), LABEL)
    l2_penalties = np.array([0.0] + [penalty] * len(training.features))

    weights = np.zeros_like(l2_penalties)
    step = np.zeros_like(l2_penalties)
    best_loss = np.inf
    weights[0] = np.log(base_rate / (1 - base_rate))
    for _ in range(_MAX_ITERATIONS):
        candidate = weights - step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            design_matrix, candidate
        )
        loss += l2_penalties @ candidate**2 / 2
        if loss > best_loss * (1 + _LOSS_TOLERANCE):
            step /= 2
            continue
        weights, best_loss = candidate, loss
        step = np.linalg.solve(
            hessian + np.diag(l2_penalties), gradient + l2_penalties * weights
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            intercept, *coefficients = (weights - step).tolist()
            return LogisticModel(
                training.scaler, intercept, dict(zip(training.features, coefficients))
            )
    raise ChopcastError(
        f"The logistic regression did not converge in {_MAX_ITERATIONS} passes"
    )


def _compute_loss_and_derivatives(
    design_matrix: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log loss, gradient and Hessian per batch, and sum them with Spark."""
    n_weights = len(weights)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + n_weights + n_weights * n_weights)
        for batch in batches:
            inputs = batch["inputs"].flatten().to_numpy().reshape(-1, n_weights)
            labels = batch[LABEL].to_numpy()
            margins = inputs @ weights
            log_normalizers = np.logaddexp(0, margins)
            probs = np.exp(margins - log_normalizers)
            loss = np.sum(log_normalizers - labels * margins)
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs
            sums += np.concatenate(
                [[loss], inputs.T @ (probs - labels), hessian.ravel()]
            )
        yield pa.record_batch({"cell": np.arange(len(sums)), "amount": sums})

    partial_sums = design_matrix.mapInArrow(
        compute_partial_sums, "cell bigint, amount double"
    )
    rows = partial_sums.groupBy("cell").sum("amount").collect()
    totals = np.array([amount for _, amount in sorted(rows)])
    return (
        totals[0],
        totals[1 : 1 + n_weights],
        totals[1 + n_weights :].reshape(n_weights, n_weights),
    )
