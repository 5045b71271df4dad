"""Experiment tracking: store tuning run artifacts and compare archived models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chopcast.functions.numeric import finite_or_null
from chopcast.operators import metrics
from chopcast.operators.importances import average_over_folds
from chopcast.operators.ordering import rank_with_ties
from chopcast.schemas import MEAN_METRICS, PARAMETERS
from chopcast.session import materialize
from chopcast.sources import model_files
from chopcast.sources.tables import quarantine_inputs
from chopcast.sources.upserts import UpsertTable


def artifact_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the JSON Lines artifact table, with one name-to-number map per run and artifact."""
    schema = "run_id bigint, artifact string, numbers map<string,double>"
    return UpsertTable(
        spark, f"{output_dir}/artifacts", schema, bucket_by="run_id", format="json"
    )


def _to_numeric_map(columns: Sequence[str]) -> Column:
    values = [finite_or_null(F.col(name).cast("double")) for name in columns]
    return F.map_from_arrays(F.lit(list(columns)), F.array(*values))


def record_runs(
    trials: DataFrame,
    fold_scores: DataFrame,
    fold_importances: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Store each run's best parameters, their mean metrics, and its ranked feature importances.

    Upserts by ``run_id``, leaving other runs unchanged. Returns one row per stored value.
    """
    fold_metrics = metrics.evaluate(fold_scores, ["trial_id", "fold"])
    best_trials = metrics.select_best_trials(
        trials, metrics.mean_over_folds(fold_metrics, ["trial_id"])
    )

    # Each run has one entry per model feature, so the collected lists stay small.
    entry = F.struct("feature", finite_or_null("importance")).alias("entry")
    ranked_entries = F.sort_array(F.collect_list(F.struct("rank", entry)))["entry"]
    importances = (
        average_over_folds(fold_importances)
        .groupBy("run_id")
        .agg(F.map_from_entries(ranked_entries).alias("importances"))
    )
    runs = best_trials.join(importances, "run_id", "left").select(
        "run_id",
        _to_numeric_map(PARAMETERS).alias("params"),
        _to_numeric_map(MEAN_METRICS).alias("metrics"),
        F.coalesce("importances", F.create_map()).alias("importances"),
    )
    artifacts = runs.unpivot("run_id", None, "artifact", "numbers")
    table = artifact_table(trials.sparkSession, output_dir)
    table.replace_keys(artifacts, ["run_id"])
    return table.read().select(
        "run_id", "artifact", F.explode("numbers").alias("name", "value")
    )


def compare_models(files: DataFrame, output_dir: str) -> DataFrame:
    """Return all archived models with metrics and parameters, ranked by F1; ties share a rank.

    Models with invalid files are still included. Those files are listed in ``unreadable_files``.
    """
    parsed_files = model_files.parse(
        files, model_files.METRICS_FILE, model_files.PARAMETERS_FILE
    )
    parsed_files = materialize(parsed_files)
    quarantine_inputs(
        model_files.unreadable(parsed_files),
        f"{output_dir}/unreadable_files",
        "Unreadable files",
    )

    model_metadata = model_files.describe_models(parsed_files)
    models = materialize(
        files.select("model_id").distinct().join(model_metadata, "model_id", "left")
    )
    return rank_with_ties(models, "mean_f1", "model_id", "f1_rank")
