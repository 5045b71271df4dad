"""Candle deduplication and change detection across overlapping snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chopcast.functions.windows import SeriesSpec
from chopcast.operators.ordering import first_per_key
from chopcast.schemas import PRICES

_CANDLE_KEY = ("coin", "timestamp_ms")


def get_latest_versions(candles: DataFrame) -> DataFrame:
    """Deduplicate by coin and timestamp, keeping the last row from the latest snapshot.

    Rows with a null timestamp are dropped. Rows without a ``snapshot_date`` come from the existing
    history and have the lowest precedence.
    """
    valid_candles = candles.where(F.col("timestamp_ms").isNotNull())
    return first_per_key(
        valid_candles, _CANDLE_KEY, [F.desc_nulls_last("snapshot_date"), F.desc("seq")]
    )


def with_merge_action(merged: DataFrame, history: DataFrame) -> DataFrame:
    """Mark each merged candle as ``inserted``, ``updated`` or ``unchanged`` relative to history.

    Only rows from a snapshot can differ, so the others skip the join.
    """
    previous_prices = history.select(*_CANDLE_KEY, F.struct(*PRICES).alias("_before"))
    action = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(F.col("_before") == F.struct(*PRICES), "unchanged")
        .otherwise("updated")
    )
    is_from_snapshot = F.col("snapshot_date").isNotNull()
    joined_df = merged.where(is_from_snapshot).join(
        previous_prices, list(_CANDLE_KEY), "left"
    )
    history_only_df = merged.where(~is_from_snapshot).withColumn(
        "action", F.lit("unchanged")
    )
    return history_only_df.unionByName(
        joined_df.withColumn("action", action).drop("_before")
    )


def count_revisions(candles: DataFrame) -> DataFrame:
    """Count added, dropped, revised and unchanged candles between consecutive snapshots."""
    versions = candles.groupBy(*_CANDLE_KEY, "snapshot_date").agg(
        *[F.max_by(price, "seq").alias(price) for price in PRICES]
    )
    per_candle = SeriesSpec(_CANDLE_KEY, "snapshot_date")
    version_diffs = versions.select(
        *_CANDLE_KEY,
        "snapshot_date",
        per_candle.lag("snapshot_date").alias("last_seen"),
        (per_candle.lag(F.struct(*PRICES)) == F.struct(*PRICES)).alias("same"),
    )
    # Null timestamps are not counted, but are kept so a snapshot with only such rows still appears.
    counts_by_last_seen = version_diffs.groupBy(
        "coin", "snapshot_date", "last_seen"
    ).agg(
        F.count("timestamp_ms").alias("held"),
        F.count(F.when(F.col("same"), F.col("timestamp_ms"))).alias("same"),
    )
    snapshots = counts_by_last_seen.groupBy("coin", "snapshot_date").agg(
        F.sum("held").alias("size"),
        F.max(F.struct("last_seen", "held", "same")).alias("nearest"),
    )

    per_coin = SeriesSpec(("coin",), "snapshot_date")
    snapshot_pairs = snapshots.withColumns(
        {
            "previous_date": per_coin.lag("snapshot_date"),
            "previous_size": per_coin.lag("size"),
        }
    ).where(F.col("previous_date").isNotNull())
    overlaps_previous = F.col("nearest.last_seen") == F.col("previous_date")
    n_shared = F.when(overlaps_previous, F.col("nearest.held")).otherwise(0)
    n_unchanged = F.when(overlaps_previous, F.col("nearest.same")).otherwise(0)
    return snapshot_pairs.select(
        "coin",
        "snapshot_date",
        "previous_date",
        (F.col("size") - n_shared).alias("added"),
        (F.col("previous_size") - n_shared).alias("dropped"),
        (n_shared - n_unchanged).alias("revised"),
        n_unchanged.alias("unchanged"),
    )
