"""Queries that build labels and the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chopcast.functions.prices import range_volatility
from chopcast.operators import (
    features,
    horizons,
    intraday,
    labels,
    point_in_time,
    profiling,
    quantiles,
)
from chopcast.operators.universe import tracked
from chopcast.plans import history, preprocessing
from chopcast.queries import inputs
from chopcast.schemas import FEATURES, LABEL
from chopcast.session import materialize, new_scratch_dir
from chopcast.sources import feature_files
from chopcast.sources.tables import overwrite_table

_LABEL_COLUMNS = ("next_volatility", "volatility_rank", LABEL)


def volatility_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's exact decile edges of next-day volatility, used as label thresholds."""
    daily_df = labels.with_next_volatility(inputs.bars(spark, data_dir))
    return quantiles.list_edges(labels.fit_edges(daily_df), ["coin"])


def approx_volatility_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's approximate deciles of candle volatility without sorting its candles."""
    volatility_df = inputs.candles(spark, data_dir).select(
        "coin", range_volatility().alias("volatility")
    )
    return quantiles.approximate_deciles(volatility_df, ["coin"], "volatility")


def volatility_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each day by whether the next day's volatility is in the coin's top two deciles."""
    labeled_df = labels.label_days(
        labels.with_next_volatility(inputs.bars(spark, data_dir))
    )
    return labeled_df.select("coin", "date", *_LABEL_COLUMNS)


def holdout_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each day using deciles fitted without the holdout period, to avoid leakage.

    Days with unknown next-day volatility are left unlabeled.
    """
    labeled_df = labels.label_with_holdout(
        inputs.bars(spark, data_dir), inputs.HOLDOUT_START
    )
    return labeled_df.select("coin", "date", "fitted", *_LABEL_COLUMNS)


def candle_volatility_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each candle by whether the next one's volatility is in the coin's top two deciles."""
    return intraday.candle_labels(inputs.candles(spark, data_dir))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table for the full candle history."""
    bars_df = materialize(inputs.bars(spark, data_dir))
    return preprocessing.store_features(bars_df, new_scratch_dir(spark))


def trailing_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for tracked coins over the trailing 180 days, matching a daily download."""
    candles_df = tracked(
        inputs.candles(spark, data_dir), inputs.universe(spark, data_dir)
    )
    return features.build_features(horizons.trailing(candles_df, inputs.AS_OF))


def preprocess_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the latest snapshots, write it as CSV and read it back."""
    path = preprocessing.preprocess(
        inputs.snapshots(spark, data_dir), new_scratch_dir(spark)
    )
    return feature_files.read_csv(spark, path)


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows inserted, deleted or relabeled by the latest load."""
    previous_loads_df, latest_load_df = history.split_loads(
        inputs.candles(spark, data_dir), recent=1
    )
    scratch_dir = new_scratch_dir(spark)
    history.upsert_candles(previous_loads_df, scratch_dir)
    preprocessing.store_features(history.read_bars(spark, scratch_dir), scratch_dir)
    return preprocessing.refresh_features(latest_load_df, scratch_dir)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each coin's latest features as of each of its loads."""
    features_df = point_in_time.point_in_time_features(inputs.candles(spark, data_dir))
    return overwrite_table(
        features_df, f"{new_scratch_dir(spark)}/point_in_time_features"
    )


def fill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the warm-up rows from a feature export and impute its missing values."""
    return features.impute_features(inputs.features(spark, data_dir))


def feature_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table to CSV and read it back."""
    path = preprocessing.feature_path(new_scratch_dir(spark))
    feature_files.write_features(inputs.table(spark, data_dir, "feature_rows"), path)
    return feature_files.read_features(spark, path)


def latest_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest feature row and its lag in days behind the table's latest date."""
    features_df = inputs.table(spark, data_dir, "feature_rows")
    days_behind = F.datediff(features_df.agg(F.max("date")).scalar(), "date").alias(
        "days_behind"
    )
    latest_df = features.normalize_features(features.get_latest_rows(features_df))
    return latest_df.select("coin", "date", days_behind, *FEATURES)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's approximate median, as a cheap imputation value."""
    return profiling.median_profile(inputs.features(spark, data_dir))


def approx_feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's approximate distinct count, to detect near-constant features."""
    return profiling.cardinality_profile(inputs.features(spark, data_dir))
