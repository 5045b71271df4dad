"""Ingestion queries for downloads, raw snapshots and the candle history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chopcast.operators import candles, downloads, features, revisions, universe
from chopcast.operators.bars import daily_bars_with_counts
from chopcast.operators.candles import CANDLE_COLUMNS
from chopcast.plans import history, landing, loading
from chopcast.queries import inputs
from chopcast.schemas import PRICES
from chopcast.session import new_scratch_dir
from chopcast.sources import snapshots
from chopcast.sources.tables import overwrite_table, quarantine_inputs


def land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one snapshot per tracked coin and run date, and list the stored snapshots."""
    responses_df = inputs.table(spark, data_dir, "fetch_responses")
    landed_df = landing.land(
        responses_df, inputs.universe(spark, data_dir), new_scratch_dir(spark)
    )
    payload_chars = F.length("payload").cast("bigint").alias("payload_chars")
    return landed_df.select(
        "coin", "snapshot_date", "file_name", "response_id", payload_chars
    )


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fetched, retried and failed coins per download run."""
    return downloads.run_outcomes(inputs.table(spark, data_dir, "fetch_responses"))


def failed_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked coins and run dates where every attempt failed, with the failure reason."""
    responses_df = inputs.table(spark, data_dir, "fetch_responses")
    tracked_df = universe.tracked(responses_df, inputs.universe(spark, data_dir))
    return downloads.failures(downloads.deciding_responses(tracked_df))


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all snapshot files by coin and date, flagging those from the latest date."""
    files_df = snapshots.require_any(inputs.snapshots(spark, data_dir))
    return snapshots.with_is_latest(files_df).drop("payload")


def screen_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each snapshot file, reporting the reason for any that cannot be loaded."""
    return loading.check_files(
        inputs.snapshots(spark, data_dir), new_scratch_dir(spark)
    )


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which coins lack a valid, current snapshot and will be left out of the next forecast."""
    screened_df = snapshots.screen(
        snapshots.with_is_latest(inputs.snapshots(spark, data_dir))
    )
    return universe.snapshot_coverage(screened_df, inputs.universe(spark, data_dir))


def load_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed candles from the latest date's valid snapshots."""
    return loading.load_latest(
        inputs.snapshots(spark, data_dir), new_scratch_dir(spark)
    )


def read_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all valid snapshots into a typed archive and return its rows."""
    return loading.backfill(inputs.snapshots(spark, data_dir), new_scratch_dir(spark))


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candles each snapshot added, dropped and revised since the coin's previous one."""
    screened_df = snapshots.screen(inputs.snapshots(spark, data_dir))
    return revisions.count_revisions(snapshots.to_candles(screened_df))


def merge_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshots into the candle history and return each candle's merge action."""
    return history.merge_snapshots(
        inputs.candles(spark, data_dir),
        inputs.snapshots(spark, data_dir),
        new_scratch_dir(spark),
    )


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored history and the latest snapshots into one candle table."""
    latest_df = snapshots.screen(
        snapshots.only_latest(inputs.snapshots(spark, data_dir))
    )
    return candles.union_feeds(
        {
            "history": inputs.candles(spark, data_dir),
            "snapshot": snapshots.to_candles(latest_df),
        }
    )


def conform_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored candles with UTC time columns and non-numeric prices set to null."""
    return candles.with_utc_time(inputs.candles(spark, data_dir)).select(
        "coin", "seq", "timestamp_ms", "datetime", "date", "date_str", *PRICES
    )


def drop_dead_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine coins that have no prices and return the candles of the remaining coins."""
    candles_df = inputs.candles(spark, data_dir)
    quarantine_path = f"{new_scratch_dir(spark)}/dead_coins"
    quarantined_df = quarantine_inputs(
        candles.find_coins_without_prices(candles_df),
        quarantine_path,
        "Coins dropped for lack of any price",
    )
    return candles.exclude_coins(candles_df, quarantined_df).select(*CANDLE_COLUMNS)


def restrict_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the candles of tracked coins and return an audit of all coins listed or with data."""
    candles_df = inputs.candles(spark, data_dir)
    universe_df = inputs.universe(spark, data_dir)
    overwrite_table(
        universe.tracked(candles_df, universe_df),
        f"{new_scratch_dir(spark)}/tracked_candles",
    )
    return universe.audit_universe(candles_df, universe_df)


def list_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated tracked coins with their positions in the list."""
    return universe.listed_coins(inputs.universe(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candles read, bars built and bars kept or dropped for the model, per coin and overall."""
    return features.summarize_load(
        daily_bars_with_counts(inputs.candles(spark, data_dir))
    )


def upsert_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily bars for the older loads, then upsert each of the last three loads in order."""
    scratch_dir = new_scratch_dir(spark)
    for load_df in history.split_loads(inputs.candles(spark, data_dir), recent=3):
        history.upsert_candles(load_df, scratch_dir)
    return history.read_bars(spark, scratch_dir)
