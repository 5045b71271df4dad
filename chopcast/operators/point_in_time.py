"""Point-in-time features as of each load, for backtests without look-ahead bias.

An append-only load, which only adds newer days, leaves all earlier features unchanged. Indicators
are therefore computed once per segment of consecutive loads, and a new segment starts only when a
load revises history. The cost per coin is its number of revising loads times its number of bars,
both of which are bounded by the number of calendar days.

The replicated histories are built and consumed within each coin's partition. Only bar versions
and one narrow row per load are shuffled.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chopcast.functions.times import DAY_MS, utc_date
from chopcast.functions.windows import SeriesSpec
from chopcast.operators import labels
from chopcast.operators.bars import resample
from chopcast.operators.exponential import with_macd_and_ewm_volatility
from chopcast.operators.features import (
    LOOKBACK_BARS,
    normalize_features,
    with_rolling_indicators,
)
from chopcast.schemas import FEATURES, LABEL, PRICES
from chopcast.sources.tables import stage_table

_AS_OF_SERIES = SeriesSpec(("coin", "as_of"))

# Target number of replicated history bars per task, small enough to sort in memory.
_BARS_PER_TASK = 1_000_000


def point_in_time_features(candles: DataFrame) -> DataFrame:
    """Compute the features of each coin's latest bar as of each load, without imputation.

    Only the label uses future data. It is null where the next bar's volatility is unknown.
    """
    valid_candles = candles.dropna(subset=["coin", "timestamp_ms", "load_date"])
    dated_candles = valid_candles.withColumn("date", utc_date("timestamp_ms"))
    partial_bars = resample(
        dated_candles, ["coin", "date", "load_date"], F.pmod("timestamp_ms", DAY_MS)
    )
    versions = stage_table(_build_bar_versions(partial_bars.repartition("coin")))
    labeled_bars = labels.label_days(
        labels.with_next_volatility(versions.where("replaced_on IS NULL"))
    )
    targets = labeled_bars.where("next_volatility IS NOT NULL").select(
        "coin", "date", LABEL
    )
    loads = stage_table(
        _build_load_index(versions).join(targets, ["coin", "date"], "left")
    )

    n_bars = loads.where("load_date = as_of").agg(F.sum("n_versions")).first()[0] or 0
    parallelism = candles.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(n_bars / _BARS_PER_TASK), parallelism)

    # Compute exponential indicators first: the Python step loses partitioning, forcing a shuffle.
    closes = _build_as_of_histories(
        loads.drop("n_versions"), versions, n_partitions
    ).drop("open", "high", "low")
    ewm_df = with_macd_and_ewm_volatility(closes, series=_AS_OF_SERIES)
    bars = _build_as_of_histories(
        ewm_df.where("load_date IS NOT NULL").drop("close"), versions, n_partitions
    )
    latest_bars = with_rolling_indicators(
        _filter_to_lookback(bars), _AS_OF_SERIES
    ).where("load_date IS NOT NULL")
    return normalize_features(
        latest_bars.select("coin", "load_date", "date", *FEATURES, LABEL)
    )


def _build_as_of_histories(
    loads: DataFrame, versions: DataFrame, n_partitions: int
) -> DataFrame:
    """Return the bars as of each segment's end, with each load's columns on its latest bar.

    Loads in a segment have distinct latest bars, since all but the first append newer days.
    """
    load_cols = [
        name for name in loads.columns if name not in ("coin", "as_of", "date")
    ]
    loads_by_date = F.map_from_entries(
        F.collect_list(F.struct("date", F.struct(*load_cols)))
    )
    segments = (
        loads.repartition(n_partitions, "coin")
        .groupBy("coin", "as_of")
        .agg(F.min("date").alias("first_date"), loads_by_date.alias("by_date"))
    )
    matching_load = F.when(
        F.col("date") >= F.col("first_date"), F.try_element_at("by_date", "date")
    )
    return (
        segments.join(versions.repartition(n_partitions, "coin").hint("merge"), "coin")
        .where("load_date <= as_of AND (replaced_on IS NULL OR as_of < replaced_on)")
        .withColumn("load", matching_load)
        .select("coin", "as_of", "date", *PRICES, "load.*")
    )


def _filter_to_lookback(bars: DataFrame) -> DataFrame:
    """Keep the bars in the loads' lookback windows, plus the last non-null close before them."""
    full_window = _AS_OF_SERIES.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.col("_place")
    start_position = (
        F.min(F.when(F.isnotnull("load_date"), position)).over(full_window)
        - LOOKBACK_BARS
    )
    last_close_position = F.max(
        F.when(F.isnotnull("close") & (position < F.col("_start")), position)
    ).over(full_window)
    return (
        bars.withColumn("_place", _AS_OF_SERIES.position())
        .withColumn("_start", start_position)
        .withColumn("_last_close", last_close_position)
        .where("_place >= _start OR _place = _last_close")
        .select(*bars.columns)
    )


def _build_bar_versions(partial_bars: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each daily bar, valid from ``load_date`` until ``replaced_on``."""
    version_window = Window.partitionBy("coin", "date").orderBy("load_date")
    return partial_bars.select(
        "coin",
        "date",
        "load_date",
        F.lead("load_date").over(version_window).alias("replaced_on"),
        F.min_by("open", "open_at").over(version_window).alias("open"),
        F.max("high").over(version_window).alias("high"),
        F.min("low").over(version_window).alias("low"),
        F.max_by("close", "close_at").over(version_window).alias("close"),
    )


def _build_load_index(versions: DataFrame) -> DataFrame:
    """Return each load with its latest bar's ``date`` and its segment's last load as ``as_of``."""
    load_window = Window.partitionBy("coin").orderBy("load_date")
    preceding_window = load_window.rowsBetween(Window.unboundedPreceding, -1)
    n_new = F.count("*").alias("n_new")
    return (
        versions.groupBy("coin", "load_date")
        .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"), n_new)
        .withColumn(
            "revises", F.col("first_day") <= F.max("last_day").over(preceding_window)
        )
        .withColumn("stretch", F.count_if("revises").over(load_window))
        .select(
            "coin",
            "load_date",
            F.max("last_day").over(load_window).alias("date"),
            F.max("load_date")
            .over(Window.partitionBy("coin", "stretch"))
            .alias("as_of"),
            F.sum("n_new").over(load_window).alias("n_versions"),
        )
    )
