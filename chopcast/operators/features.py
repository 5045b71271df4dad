"""The feature table: 23 indicators and a label for each coin and day."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from chopcast.functions.numeric import finite_or_null
from chopcast.functions.prices import parkinson_volatility, range_volatility, return_pct
from chopcast.functions.windows import DAILY_SERIES, SeriesSpec
from chopcast.operators import exponential, indicators, labels
from chopcast.operators.bars import daily_bars
from chopcast.operators.ordering import first_per_key
from chopcast.operators.quantiles import exact_medians
from chopcast.schemas import FEATURE_TABLE_TYPES, FEATURES, LABEL, quoted
from chopcast.session import materialize
from chopcast.sources.tables import stage_table

log = logging.getLogger(__name__)

# Null handling by feature: drop the row, fall back to another column, or fill with the indicator's
# neutral value. All other features are imputed with their median across all coins.
REQUIRED_FEATURES = ("return_pct", "volatility_1d", "ma_5d")
FALLBACK_COLUMNS = {"ma_10d": "ma_5d"}
NEUTRAL_FILL_VALUES = {
    "rsi_14d": 50.0,
    "bb_pos": 0.5,
    "mom_5d": 0.0,
    "mom_10d": 0.0,
    "macd": 0.0,
    "macd_signal": 0.0,
    "macd_diff": 0.0,
}
MEDIAN_IMPUTED_FEATURES = tuple(
    name
    for name in FEATURES
    if name not in {*REQUIRED_FEATURES, *FALLBACK_COLUMNS, *NEUTRAL_FILL_VALUES}
)

# Lookback of the longest window: 30 returns require the 30 preceding closes.
LOOKBACK_BARS = 30

MedianProvider = Callable[[DataFrame, Sequence[str]], Mapping[str, float]]


def numeric_features(df: DataFrame) -> list[str]:
    """Return the ``FEATURES`` that are numeric columns of ``df``, in declared order."""
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    return [name for name in FEATURES if name in numeric_cols]


def normalize_features(df: DataFrame) -> DataFrame:
    """Cast every numeric feature to a finite double or null, as training and scoring expect."""
    return df.withColumns(
        {name: finite_or_null(name).cast("double") for name in numeric_features(df)}
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def with_rolling_indicators(
    bars: DataFrame, series: SeriesSpec = DAILY_SERIES
) -> DataFrame:
    """Add features that need only ``LOOKBACK_BARS`` bars and the last known close before them."""
    return (
        bars.withColumn("parkinson_vol", parkinson_volatility())
        .transform(indicators.with_return_spread, series=series)
        .transform(indicators.with_moving_averages, series=series)
        .transform(indicators.with_rsi, series=series)
        .transform(indicators.with_range_volatility, series=series)
        .transform(indicators.with_bollinger_bands, series=series)
        .transform(indicators.with_momentum, series=series)
        .transform(indicators.with_log_return, series=series)
        .transform(indicators.with_realized_volatility, series=series)
        .transform(indicators.with_volatility_of_volatility, series=series)
        .drop("open", "high", "low", "log_return", "bb_middle", "bb_upper", "bb_lower")
    )


def with_indicators(bars: DataFrame) -> DataFrame:
    """Return each daily bar's close and all its features, without imputing nulls."""
    return exponential.with_macd_and_ewm_volatility(with_rolling_indicators(bars))


def drop_warmup(df: DataFrame) -> DataFrame:
    """Drop rows missing a required feature. In a clean series, these are the first four."""
    return df.where(all_not_null(REQUIRED_FEATURES))


def fill_nulls(df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Fill null features with their fallback column, their neutral value or the given median."""
    fill_values = {
        name: F.lit(value) for name, value in {**medians, **NEUTRAL_FILL_VALUES}.items()
    }
    fill_values |= {
        name: F.col(fallback) for name, fallback in FALLBACK_COLUMNS.items()
    }
    return df.withColumns(
        {name: F.coalesce(name, fill) for name, fill in fill_values.items()}
    )


def impute_features(
    df: DataFrame, median_provider: MedianProvider = exact_medians
) -> DataFrame:
    """Drop warm-up rows, then impute nulls. A feature with no median to impute from stays null."""
    valid_df = drop_warmup(df)
    return fill_nulls(valid_df, median_provider(valid_df, MEDIAN_IMPUTED_FEATURES))


def build_raw_features(bars: DataFrame) -> DataFrame:
    """Return each daily bar's label and normalized, unimputed features. ``bars`` is read twice.

    Labels are assigned first, while the rows are narrow, so warm-up rows count towards the deciles
    and the wide table is never shuffled.
    """
    labeled_df = labels.label_days(labels.with_next_volatility(bars))
    features_df = with_indicators(labeled_df.drop("next_volatility", "volatility_rank"))
    return normalize_features(features_df).select(*FEATURE_TABLE_TYPES)


def log_warmup_rows(days: DataFrame) -> None:
    """Log how many rows ``drop_warmup`` drops."""
    n_total, n_valid = days.agg(
        F.count("*"), F.count_if(all_not_null(REQUIRED_FEATURES))
    ).first()
    log.info(
        "Dropped %d of %d daily bars that lack an essential feature",
        n_total - n_valid,
        n_total,
    )


def features_from_bars(
    bars: DataFrame, median_provider: MedianProvider = exact_medians
) -> DataFrame:
    """Build the feature table from daily bars."""
    raw_features_df = stage_table(build_raw_features(materialize(bars)))
    log_warmup_rows(raw_features_df)
    return impute_features(raw_features_df, median_provider)


def build_features(
    candles: DataFrame, median_provider: MedianProvider = exact_medians
) -> DataFrame:
    """Build the feature table from candles."""
    return features_from_bars(daily_bars(candles), median_provider)


def get_latest_rows(df: DataFrame) -> DataFrame:
    """Return the latest row for each coin, even if it is stale or incomplete."""
    return first_per_key(df, ["coin"], [F.desc("date")])


def summarize_load(bars_with_counts: DataFrame) -> DataFrame:
    """Count input candles, bars, and bars kept or dropped for the model, per coin and in total.

    ``bars_with_counts`` is the output of ``daily_bars_with_counts``.
    """
    has_date = F.col("date").isNotNull()
    features_df = (
        bars_with_counts.withColumn("close", F.when(has_date, F.col("close")))
        .withColumns({"return_pct": return_pct(), "volatility_1d": range_volatility()})
        .transform(indicators.with_moving_averages, sizes=[5])
    )
    count_exprs = {
        "n_coins": F.lit(1).cast("bigint"),
        "n_candles": F.sum("n_candles"),
        "n_bars": F.count("date"),
        "n_kept": F.count_if(all_not_null(REQUIRED_FEATURES)),
        "n_dropped": F.count_if(has_date & ~all_not_null(REQUIRED_FEATURES)),
    }
    per_coin_df = materialize(
        features_df.groupBy("coin").agg(
            *[expr.alias(name) for name, expr in count_exprs.items()]
        )
    )
    total_df = per_coin_df.agg(
        F.lit(True).alias("is_total"),
        F.lit("").alias("coin"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_exprs],
    )
    return total_df.unionByName(per_coin_df.withColumn("is_total", F.lit(False)))


def diff_labels(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows ``inserted``, ``deleted`` or ``relabeled`` between two feature tables."""

    def select_labels(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            "coin",
            "date",
            F.col(LABEL).alias(f"{side}_target"),
            F.lit(True).alias(side),
        )

    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(~F.equal_null("old_target", "new_target"), "relabeled")
    )
    return (
        select_labels(old_df, "old")
        .join(select_labels(new_df, "new"), ["coin", "date"], "full")
        .select("coin", "date", change_type.alias("change"), "old_target", "new_target")
        .where(F.col("change").isNotNull())
    )
