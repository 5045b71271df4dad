"""Queries that evaluate tuning runs and archived models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chopcast.operators import importances, metrics
from chopcast.plans import archive
from chopcast.queries import inputs
from chopcast.schemas import MEAN_METRICS, PARAMETERS
from chopcast.session import new_scratch_dir
from chopcast.sources import model_files

_FOLD_KEY = ("trial_id", "fold")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 per trial and fold."""
    return metrics.confusion_metrics(
        inputs.table(spark, data_dir, "fold_scores"), _FOLD_KEY
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per trial and fold."""
    fold_metrics_df = metrics.evaluate(
        inputs.table(spark, data_dir, "fold_scores"), _FOLD_KEY
    )
    return fold_metrics_df.select(*_FOLD_KEY, "positives", "negatives", "roc_auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate ROC AUC per trial, pooling all of its folds."""
    return metrics.approximate_roc_auc(
        inputs.table(spark, data_dir, "fold_scores"), ["trial_id"]
    )


def mean_cv_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each trial's five evaluation metrics across its cross-validation folds."""
    fold_metrics_df = metrics.evaluate(
        inputs.table(spark, data_dir, "fold_scores"), _FOLD_KEY
    )
    return metrics.mean_over_folds(fold_metrics_df, ["trial_id"])


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trial with the highest mean F1 in each tuning run, with its hyperparameters."""
    fold_metrics_df = classification_metrics(spark, data_dir)
    mean_f1_df = fold_metrics_df.groupBy("trial_id").agg(F.avg("f1").alias("mean_f1"))
    best_trials_df = metrics.select_best_trials(
        inputs.table(spark, data_dir, "tuning_trials"), mean_f1_df
    )
    return best_trials_df.select(
        "run_id", "trial_id", "n_trials", "mean_f1", *PARAMETERS
    )


def mean_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's features by mean importance across the fold models."""
    return importances.average_over_folds(
        inputs.table(spark, data_dir, "fold_importances")
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's final features: those with above-average importance, else the top five."""
    return importances.select_important(mean_importances(spark, data_dir))


def top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return importance shares for each archived model's top seven features and the remainder."""
    importances_df = model_files.importances(
        inputs.table(spark, data_dir, "model_files")
    )
    return importances.importance_shares(importances_df, ["model_id"])


def write_training_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's best parameters, metrics and importances as JSON, and read them back."""
    return archive.record_runs(
        inputs.table(spark, data_dir, "tuning_trials"),
        inputs.table(spark, data_dir, "fold_scores"),
        inputs.table(spark, data_dir, "fold_importances"),
        new_scratch_dir(spark),
    )


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics and hyperparameters of all archived models, ranked by F1."""
    files_df = inputs.table(spark, data_dir, "model_files")
    models_df = archive.compare_models(files_df, new_scratch_dir(spark))
    return models_df.select("model_id", *MEAN_METRICS, *PARAMETERS, "f1_rank")
