"""Incremental upserts for the candle history and daily bar tables.

Both tables are partitioned by month and bucketed by coin, so a load rewrites only the affected
buckets of the affected months. Daily partitions would save little, because a large load contains
late-arriving candles for most days of recent weeks. Rows carry the metadata needed to resolve later
conflicts, so loads are idempotent and can be applied in any order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chopcast.functions.times import month_number, utc_date
from chopcast.operators.bars import ARRIVAL_TYPE, merge_bars, resample_by_day
from chopcast.operators.candles import deduplicate_candles
from chopcast.operators.revisions import get_latest_versions, with_merge_action
from chopcast.plans.loading import load_all
from chopcast.schemas import PRICE_FIELDS, PRICES
from chopcast.session import materialize
from chopcast.sources.upserts import UpsertTable


def history_table(spark: SparkSession, base_dir: str) -> UpsertTable:
    """Return the table that holds the latest version of each candle."""
    version_fields = "snapshot_date date, seq bigint"
    schema = (
        f"coin string, timestamp_ms bigint, {version_fields}, {PRICE_FIELDS}, month int"
    )
    return UpsertTable(spark, f"{base_dir}/history", schema, "month", bucket_by="coin")


def upsert_versions(table: UpsertTable, versions_df: DataFrame) -> None:
    """Upsert one version per coin and timestamp, replacing only older versions."""
    updates_df = versions_df.withColumn("month", month_number(utc_date("timestamp_ms")))
    table.upsert(
        updates_df,
        lambda existing, incoming: get_latest_versions(existing.unionByName(incoming)),
    )


def merge_snapshots(
    candles_df: DataFrame, files_df: DataFrame, base_dir: str
) -> DataFrame:
    """Write the candle history, then upsert the identified snapshot files into it.

    Returns the merged table, with each row's ``action`` relative to ``candles_df``. No rows are
    deleted.
    """
    table = history_table(candles_df.sparkSession, base_dir)
    history_df = materialize(deduplicate_candles(candles_df, ["seq", *PRICES]))
    upsert_versions(
        table, history_df.withColumn("snapshot_date", F.lit(None).cast("date"))
    )
    upsert_versions(table, get_latest_versions(load_all(files_df, base_dir)))
    return with_merge_action(table.read(), history_df).select(
        "coin", "timestamp_ms", *PRICES, "snapshot_date", "action"
    )


def bar_table(spark: SparkSession, base_dir: str) -> UpsertTable:
    """Return the daily bar table.

    Bars are mergeable, so a late-arriving candle can be applied without rereading the earlier
    candles of that day.
    """
    schema = (
        f"coin string, date date, {PRICE_FIELDS}, open_at {ARRIVAL_TYPE}, "
        f"close_at {ARRIVAL_TYPE}, last_load_date date, month int"
    )
    return UpsertTable(spark, f"{base_dir}/bars", schema, "month", bucket_by="coin")


def _max_load_date() -> Column:
    return F.max("last_load_date").alias("last_load_date")


def build_partial_bars(candles_df: DataFrame) -> DataFrame:
    """Aggregate a load of candles into partial daily bars with the ``bar_table`` schema."""
    renamed_df = candles_df.withColumnRenamed("load_date", "last_load_date")
    bars_df = resample_by_day(renamed_df, _max_load_date()).where(
        F.col("date").isNotNull()
    )
    return bars_df.withColumn("month", month_number("date"))


def upsert_bars(table: UpsertTable, bars_df: DataFrame) -> None:
    """Merge the output of ``build_partial_bars`` into the stored bars."""

    def merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        keys = ["coin", "date", "month"]
        return merge_bars(existing.unionByName(incoming), keys, _max_load_date())

    table.upsert(bars_df, merge)


def read_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        bar_table(spark, base_dir)
        .read()
        .select("coin", "date", *PRICES, "last_load_date")
    )


def upsert_candles(candles_df: DataFrame, base_dir: str) -> None:
    """Aggregate candles into daily bars and upsert them into the bar table."""
    upsert_bars(
        bar_table(candles_df.sparkSession, base_dir), build_partial_bars(candles_df)
    )


def split_loads(candles_df: DataFrame, recent: int) -> list[DataFrame]:
    """Split candles into batches by load date, oldest first.

    Each of the last ``recent`` loads gets its own batch, preceded by one batch of all older loads.
    If there are fewer than ``recent`` loads, the trailing batches are empty.
    """
    load_date = F.col("load_date")
    recent_dates_df = (
        candles_df.select(load_date).distinct().orderBy(load_date.desc()).limit(recent)
    )
    recent_dates = sorted(row.load_date for row in recent_dates_df.collect())
    recent_loads = [
        candles_df.where(load_date.isin(recent_dates[i : i + 1])) for i in range(recent)
    ]
    return [candles_df.where(~load_date.isin(recent_dates)), *recent_loads]
