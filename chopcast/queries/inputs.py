"""Input table readers and reference dates for the named queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chopcast.operators.bars import daily_bars
from chopcast.operators.candles import normalize_candles
from chopcast.operators.features import normalize_features
from chopcast.operators.screening import ScreeningResult, screen_for_training
from chopcast.sources.snapshots import identify
from chopcast.sources.tables import read_table, stream_table

# The UTC end time of trailing periods, and the first day of the backtest holdout set.
AS_OF = datetime(2025, 2, 3, 12)
HOLDOUT_START = date(2025, 1, 1)


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/{table_name}.parquet")


def stream(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return stream_table(spark, f"{data_dir}/{table_name}.parquet", schema)


def candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_candles(table(spark, data_dir, "candles"))


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_bars(candles(spark, data_dir))


def universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "coin_universe")


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return identify(
        table(spark, data_dir, "snapshot_files").select("file_name", "payload")
    )


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_features(table(spark, data_dir, "feature_rows"))


def screening(spark: SparkSession, data_dir: str) -> ScreeningResult:
    return screen_for_training(features(spark, data_dir))
