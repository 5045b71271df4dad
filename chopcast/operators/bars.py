"""Resampling of candles to OHLC bars.

A bar takes the first open, highest high, lowest low and last close of its candles, ignoring nulls
in each column independently. It also stores the arrival keys of its open and close (``open_at``,
``close_at``), so merging partial bars of the same interval gives the same result as aggregating all
their candles. The merge is order-independent and idempotent.

Arrival keys are numbers that order candles by time, then by ``seq``. Structs would give the same
order, but would force a sort-based aggregation over all candles. Numeric keys let Spark use hash
aggregation and reduce the candles as they are read.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chopcast.functions.times import DAY_MS, HOUR_MS, interval_start, utc_date
from chopcast.schemas import PRICES

ARRIVAL_TYPE = "decimal(38,0)"

_ARRIVAL_COLUMNS = {"open": "open_at", "close": "close_at"}

# A millisecond offset within a day needs 27 bits, leaving this many of a signed long for ``seq``.
_SEQ_BITS = 36
_SEQ_MASK = (1 << _SEQ_BITS) - 1


def merge_bars(
    bars: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial bars by key, computing any ``extra_aggs`` in the same aggregation."""
    return bars.groupBy(*keys).agg(
        F.min_by("open", "open_at").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "close_at").alias("close"),
        F.min("open_at").alias("open_at"),
        F.max("close_at").alias("close_at"),
        *extra_aggs,
    )


def resample(candles: DataFrame, keys: Sequence[str], offset_ms: Column) -> DataFrame:
    """Return one mergeable bar per key, of any length. ``offset_ms`` is the time from bar start."""
    return merge_bars(
        _to_partial_bars(candles, _arrival_key(offset_ms, F.col("seq"))), keys
    )


def resample_by_day(candles: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return mergeable bars by coin and UTC date. Null timestamps are grouped under a null date.

    Each of ``extra_aggs`` must be a sum, minimum or maximum aliased to its input column's name.
    """
    dated_df = candles.withColumn("date", utc_date("timestamp_ms"))
    return _resample_short_interval(dated_df, "date", DAY_MS, *extra_aggs)


def daily_bars_with_counts(candles: DataFrame) -> DataFrame:
    """Return daily bars with ``n_candles``. A coin's null timestamps count under a null date."""
    counted_df = candles.withColumn("n_candles", F.lit(1))
    bars = resample_by_day(counted_df, F.sum("n_candles").alias("n_candles"))
    return bars.select("coin", "date", *PRICES, "n_candles")


def select_dated_bars(bars: DataFrame) -> DataFrame:
    """Select the keys and prices of bars with a non-null coin and date."""
    # Later joins on coin would infer this null filter; adding it here lets both sides share a scan.
    has_keys = F.col("coin").isNotNull() & F.col("date").isNotNull()
    return bars.where(has_keys).select("coin", "date", *PRICES)


def daily_bars(candles: DataFrame) -> DataFrame:
    """Return one bar per coin and UTC date that has a candle."""
    return select_dated_bars(resample_by_day(candles))


def hourly_bars(candles: DataFrame) -> DataFrame:
    """Return one bar per coin and UTC hour that has a candle; ``hour_ms`` is the hour's start."""
    timestamped_df = candles.where(F.col("timestamp_ms").isNotNull())
    bucketed_df = timestamped_df.withColumn(
        "hour_ms", interval_start("timestamp_ms", HOUR_MS)
    )
    return _resample_short_interval(bucketed_df, "hour_ms", HOUR_MS).select(
        "coin", "hour_ms", *PRICES
    )


def _arrival_key(offset_ms: Column, seq: Column) -> Column:
    return (offset_ms.cast("decimal(15,0)") * F.lit(Decimal(2**64)) + seq).cast(
        ARRIVAL_TYPE
    )


def _to_partial_bars(candles: DataFrame, arrival_key: Column) -> DataFrame:
    arrival_cols = {
        name: F.when(F.isnotnull(price), F.col("_moment"))
        for price, name in _ARRIVAL_COLUMNS.items()
    }
    return candles.withColumn("_moment", arrival_key).withColumns(arrival_cols)


def _resample_short_interval(
    candles: DataFrame, interval_col: str, interval_ms: int, *extra_aggs: Column
) -> DataFrame:
    """Resample to intervals of up to a day, over twice as fast as ``resample`` on dense feeds.

    Wide decimals are slow, so candles are pre-aggregated on a packed 64-bit arrival key, grouped
    additionally by the upper bits of ``seq``. That usually leaves one row per bar. Those rows are
    then merged on the exact arrival key by coin and interval, so no single task processes an entire
    coin even if ``seq`` has large gaps.
    """
    seq = F.col("seq")
    upper_bits = F.col("_upper_bits")
    packed_key = F.shiftleft(
        F.pmod("timestamp_ms", interval_ms), _SEQ_BITS
    ) + seq.bitwiseAND(_SEQ_MASK)
    group_keys = ["coin", interval_col, seq.bitwiseAND(~_SEQ_MASK).alias("_upper_bits")]
    partial_bars = merge_bars(
        _to_partial_bars(candles, packed_key), group_keys, *extra_aggs
    )

    exact_keys = {
        name: _arrival_key(
            F.shiftright(name, _SEQ_BITS),
            upper_bits + F.col(name).bitwiseAND(_SEQ_MASK),
        )
        for name in _ARRIVAL_COLUMNS.values()
    }
    return merge_bars(
        partial_bars.withColumns(exact_keys), ["coin", interval_col], *extra_aggs
    )
