"""Binary classification metrics, computed per group.

Inputs have the columns ``target`` and ``probability``. Only rows with a target of 0 or 1 and a
finite probability are evaluated. Duplicate rows count as separate examples.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chopcast.functions.numeric import is_finite, ratio_or_zero
from chopcast.operators.ordering import running_total
from chopcast.schemas import LABEL, MEAN_METRICS, METRICS, PARAMETERS

DEFAULT_THRESHOLD = 0.5
ROC_BINS = 2048

# Round mean F1 scores so that floating-point summation order cannot affect trial selection.
_F1_DECIMALS = 10


def _to_class_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter to valid rows and encode each label as 0/1 ``positives`` and ``negatives`` counts."""
    label = F.col(LABEL).cast("bigint")
    return scores.where(F.col(LABEL).isin(0, 1) & is_finite("probability")).select(
        *keys, "probability", label.alias("positives"), (1 - label).alias("negatives")
    )


def _class_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("positives", "negatives")]


def _threshold_metrics(threshold: float) -> list[Column]:
    """Build confusion matrix and positive-class metric aggregates over class counts."""
    predicted_positive = F.col("probability") > threshold

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    tp = sum_if("positives", predicted_positive)
    fp = sum_if("negatives", predicted_positive)
    fn = sum_if("positives", ~predicted_positive)
    tn = sum_if("negatives", ~predicted_positive)
    metrics = {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
    return [metric.alias(name) for name, metric in metrics.items()]


def _roc_auc() -> Column:
    """Build the ROC AUC aggregate: the fraction of concordant pairs, counting ties as half."""
    negatives_below = F.col("negatives_through") - F.col("negatives") / 2
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(F.sum(F.col("positives") * negatives_below), n_pairs).alias(
        "roc_auc"
    )


def confusion_metrics(
    scores: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per group in one aggregation.

    A row is predicted positive if its probability is strictly above the threshold. Metrics with
    a zero denominator are reported as 0.
    """
    return (
        _to_class_counts(scores, keys)
        .groupBy(*keys)
        .agg(*_threshold_metrics(threshold))
    )


def evaluate(
    scores: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute ``confusion_metrics``, class totals and exact ``roc_auc`` (null for a single class).

    To avoid a pairwise join, examples are counted by probability and a running total gives the
    number of negatives ranked below each probability. Large groups are split across tasks.
    """
    class_counts = (
        _to_class_counts(scores, keys)
        .groupBy(*keys, "probability")
        .agg(*_class_totals())
    )
    cumulative_df = running_total(
        class_counts, keys, ["probability"], "negatives", "negatives_through"
    )
    return cumulative_df.groupBy(*keys).agg(
        *_class_totals(), *_threshold_metrics(threshold), _roc_auc()
    )


def approximate_roc_auc(
    scores: DataFrame, keys: Sequence[str], bins: int = ROC_BINS
) -> DataFrame:
    """Approximate ROC AUC from a histogram of the probabilities, without sorting the input rows.

    Only pairs less than ``1 / bins`` apart can introduce error: within a bin they count as ties.
    """
    histogram = (
        _to_class_counts(scores, keys)
        .groupBy(*keys, F.rint(F.col("probability") * bins).alias("bin"))
        .agg(*_class_totals())
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = histogram.withColumn(
        "negatives_through", F.sum("negatives").over(cumulative_window)
    )
    return cumulative_df.groupBy(*keys).agg(*_class_totals(), _roc_auc())


def mean_over_folds(fold_metrics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Average each metric across folds, unweighted by fold size. Null AUC values are ignored."""
    means = [F.avg(metric).alias(name) for metric, name in zip(METRICS, MEAN_METRICS)]
    return fold_metrics.groupBy(*keys).agg(F.count("*").alias("n_folds"), *means)


def select_best_trials(trials: DataFrame, trial_metrics: DataFrame) -> DataFrame:
    """Select each run's trial with the highest ``mean_f1``, breaking ties by lowest ``trial_id``.

    Each row has the trial's metrics and parameters, and the run's number of evaluated trials.
    """
    sort_key = F.struct(-F.bround("mean_f1", _F1_DECIMALS), "trial_id")
    best_trial = F.min_by(F.struct(*trial_metrics.columns, *PARAMETERS), sort_key)
    return (
        trials.join(trial_metrics, "trial_id")
        .groupBy("run_id")
        .agg(F.count("*").alias("n_trials"), best_trial.alias("best"))
        .select("run_id", "n_trials", "best.*")
    )
