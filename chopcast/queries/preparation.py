"""Queries that prepare the feature table for training and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chopcast.operators import drift, folds
from chopcast.operators.features import get_latest_rows
from chopcast.operators.scaling import Scaler, warn_of_missing_values
from chopcast.operators.screening import screen
from chopcast.queries import inputs
from chopcast.schemas import LABEL
from chopcast.session import materialize, new_scratch_dir, create_small_df
from chopcast.sources.bundles import load_scaler, save_scaler


def screen_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feature as usable for training, empty, sparse or constant."""
    return screen(inputs.features(spark, data_dir)).report()


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, labeled rows with an array of the features that passed screening."""
    screening = inputs.screening(spark, data_dir)
    feature_array = F.array(*screening.features).alias("features")
    return screening.rows.select("coin", "date", feature_array, LABEL)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows for each label."""
    training_df = screen(inputs.features(spark, data_dir)).rows
    return training_df.groupBy(LABEL).agg(F.count("*").alias("n_rows"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training class counts and candidate weights for the minority positive class."""
    balance = screen(inputs.features(spark, data_dir)).balance
    return create_small_df(
        spark,
        [
            (
                balance.negatives,
                balance.positives,
                balance.ratio,
                balance.candidate_weights,
            )
        ],
        "negatives bigint, positives bigint, ratio double, candidate_weights array<double>",
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the mean and scale of each feature over the training rows."""
    screening = screen(inputs.features(spark, data_dir))
    scaler = Scaler.fit(screening.rows, screening.features)
    return save_scaler(spark, scaler, f"{new_scratch_dir(spark)}/scaler")


def apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all training rows with a saved scaler fitted on the pre-holdout rows."""
    screening = screen(inputs.features(spark, data_dir))
    scaler_path = f"{new_scratch_dir(spark)}/scaler"
    training_df = screening.rows.withColumn(
        "fitted", F.col("date") < F.lit(inputs.HOLDOUT_START)
    )
    save_scaler(
        spark, Scaler.fit(training_df.where("fitted"), screening.features), scaler_path
    )

    loaded_scaler = load_scaler(spark, scaler_path)
    scaled_features = loaded_scaler.scaled_array(loaded_scaler.features).alias("scaled")
    return training_df.select("coin", "date", "fitted", scaled_features)


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's model inputs: its latest features, zero-imputed and scaled."""
    screening = inputs.screening(spark, data_dir)
    scaler = Scaler.fit(screening.rows, screening.features)
    unpivoted_df = scaler.explain_rows(get_latest_rows(screening.table))
    return unpivoted_df.select("coin", "feature", "date", "value", "scaled")


def time_series_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to the train and test sets of expanding-window folds split by date."""
    training_df = screen(inputs.features(spark, data_dir)).rows.select("coin", "date")
    return folds.assign_folds(training_df, folds.date_folds(training_df)).select(
        "fold", "coin", "date", "role"
    )


def position_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to expanding-window folds split by row position, ordered by coin and date."""
    training_df = screen(inputs.features(spark, data_dir)).rows.select("coin", "date")
    assigned_df = folds.assign_folds(*folds.position_folds(training_df))
    return assigned_df.select("fold", "coin", "date", "position", "role")


def audit_scoring_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each coin's zero-imputed features, and those whose training range excludes 0."""
    screening = inputs.screening(spark, data_dir)
    latest_df = materialize(get_latest_rows(screening.table))
    warn_of_missing_values(latest_df, screening.features)
    return drift.find_imputed_inputs(latest_df, screening.rows, screening.features)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the train and test periods of each fold."""
    screening = inputs.screening(spark, data_dir)
    return drift.feature_drift(
        screening.rows, screening.features, folds.date_folds(screening.rows)
    )
