"""Queries for model training, hyperparameter tuning and scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chopcast.models import validation
from chopcast.models.baseline import compare_with_untuned
from chopcast.models.boosting import COMPACT, TUNED, fit_trees
from chopcast.models.logistic import fit_logistic
from chopcast.models.matrix import TrainingSet
from chopcast.models.refits import compare_refits
from chopcast.operators.folds import FoldKind
from chopcast.operators.predictions import PUBLISHED, rank_coins
from chopcast.plans import daily, forecasting, landing, training, tuning
from chopcast.queries import inputs
from chopcast.schemas import LABEL, METRICS, PARAMETERS, SCORE
from chopcast.session import materialize, new_scratch_dir, create_small_df
from chopcast.sources.bundles import load_bundle
from chopcast.sources.feature_files import read_features

# The day after the feature export ends, and the date of the latest downloads.
FORECAST_DATE = date(2025, 2, 4)
DAILY_RUN_DATE = date(2025, 3, 6)

_COUNT_COLUMNS = ("n_train", "n_test", "positives", "tp", "fp")
_FOLD_COLUMNS = ("fold", *_COUNT_COLUMNS, *METRICS)


def _load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.from_screening(inputs.screening(spark, data_dir))


def _split_holdout(spark: SparkSession, data_dir: str) -> tuple[TrainingSet, DataFrame]:
    full_set = _load_training_set(spark, data_dir)
    is_train = F.col("date") < F.lit(inputs.HOLDOUT_START)
    return full_set.where(is_train), full_set.rows.where(~is_train)


def _run_cross_validation(
    spark: SparkSession, data_dir: str, by: FoldKind = "date"
) -> validation.Validation:
    return validation.cross_validate(
        validation.split(_load_training_set(spark, data_dir), by), COMPACT
    )


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with tuned hyperparameters on pre-holdout rows and score the holdout."""
    train_set, holdout_df = _split_holdout(spark, data_dir)
    scored_df = fit_trees(train_set, TUNED).score(holdout_df, "probability")
    return scored_df.select("coin", "date", LABEL, "probability")


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold metrics for one hyperparameter set, training each fold on earlier dates."""
    return _run_cross_validation(spark, data_dir).fold_metrics().select(*_FOLD_COLUMNS)


def cross_validate_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate on folds split by row position to show how such splits bias the metrics."""
    return (
        _run_cross_validation(spark, data_dir, "position")
        .fold_metrics()
        .select(*_FOLD_COLUMNS)
    )


def walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily ranking with walk-forward retraining."""
    scores_df = (
        _run_cross_validation(spark, data_dir)
        .scores()
        .withColumnRenamed("probability", SCORE)
    )
    ranked_df = rank_coins(materialize(scores_df), day="date")
    return ranked_df.select("coin", "date", "fold", LABEL, PUBLISHED, "rank")


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each random trial's mean F1 over time-ordered folds; flag and save the best trial."""
    tuning_run = tuning.tune(inputs.features(spark, data_dir), new_scratch_dir(spark))
    return tuning_run.by_trial().select("trial", *PARAMETERS, "mean_f1", "is_best")


def record_tuning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the grid, save each trial's parameters and scores, and return per-fold metrics."""
    tuning_run = tuning.tune(inputs.features(spark, data_dir), new_scratch_dir(spark))
    return tuning_run.by_fold().select(
        "trial", "fold", *PARAMETERS, *_COUNT_COLUMNS, "f1", "roc_auc", "is_best"
    )


def validate_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout metrics for all features and selected features at each class weight."""
    candidate_columns = ("candidate", "model", "scale_pos_weight", "features")
    metric_columns = ("precision", "recall", "f1", "roc_auc", "mean_probability")
    return compare_refits(*_split_holdout(spark, data_dir)).select(
        *candidate_columns, *_COUNT_COLUMNS, *metric_columns
    )


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, select features, refit and save a model; return its parameters and results."""
    features_df = read_features(spark, f"{data_dir}/feature_rows.parquet", "parquet")
    return training.train(features_df, new_scratch_dir(spark))


def refit_and_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on the selected features, save and reload the model bundle, and score every row."""
    screening = inputs.screening(spark, data_dir)
    model_dir = new_scratch_dir(spark)
    training.refit(screening, model_dir, select=True)
    scored_df = load_bundle(spark, model_dir).score(screening.table)
    trained_on = screening.is_training_row.alias("trained_on")
    return scored_df.select("coin", "date", LABEL, trained_on, SCORE)


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then use it to rank the coins and publish the daily report."""
    screening = inputs.screening(spark, data_dir)
    scratch_dir = new_scratch_dir(spark)
    training.refit(screening, f"{scratch_dir}/model")
    return forecasting.forecast(
        screening.table, f"{scratch_dir}/model", f"{scratch_dir}/reports", FORECAST_DATE
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline on top of the existing snapshots and return the day's ranking."""
    scratch_dir = new_scratch_dir(spark)
    landing.import_files(inputs.snapshots(spark, data_dir), scratch_dir)
    ranking_df = daily.run_day(
        inputs.table(spark, data_dir, "fetch_responses"),
        inputs.universe(spark, data_dir),
        inputs.candles(spark, data_dir),
        scratch_dir,
        DAILY_RUN_DATE,
        inputs.AS_OF,
    )
    return ranking_df.drop("most_volatile_coin")


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a ridge logistic regression on the standardized features."""
    model = fit_logistic(_load_training_set(spark, data_dir))
    terms = {"intercept": model.intercept, **model.coefficients}
    return create_small_df(spark, terms.items(), "term string, coefficient double")


def ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with three models and their ensemble, and save the metrics of each."""
    return training.try_ensemble(
        *_split_holdout(spark, data_dir), new_scratch_dir(spark)
    )


def untuned_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate untuned trees on basic features and measure the gain from each later step."""
    return compare_with_untuned(inputs.screening(spark, data_dir))
