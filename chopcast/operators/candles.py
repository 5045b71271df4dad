"""Cleaning and combining raw candles."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chopcast.functions.numeric import finite_or_null
from chopcast.functions.times import utc_date, utc_timestamp
from chopcast.operators.joins import lookup_join
from chopcast.schemas import PRICES, require_columns

CANDLE_COLUMNS = ("coin", "seq", "timestamp_ms", *PRICES)


def normalize_candles(candles: DataFrame) -> DataFrame:
    """Validate the required columns and cast every price to a finite double or null.

    All other operators expect normalized candles. ``seq`` orders the versions of a candle and is
    optional for feeds that send each timestamp only once.
    """
    require_columns(candles, ("coin", "timestamp_ms", *PRICES), "the candles")
    columns = {
        price: finite_or_null(F.col(price).try_cast("double")) for price in PRICES
    }
    columns["timestamp_ms"] = F.col("timestamp_ms").cast("bigint")
    columns["seq"] = (F.col("seq") if "seq" in candles.columns else F.lit(0)).cast(
        "bigint"
    )
    return candles.withColumns(columns)


def with_utc_time(candles: DataFrame) -> DataFrame:
    """Add UTC timestamp, date and date string columns derived from ``timestamp_ms``."""
    date = utc_date("timestamp_ms")
    return candles.withColumns(
        {
            "datetime": utc_timestamp("timestamp_ms"),
            "date": date,
            "date_str": date.cast("string"),
        }
    )


def deduplicate_candles(
    candles: DataFrame, columns: Sequence[str] = PRICES
) -> DataFrame:
    """Keep the latest ``columns`` by ``seq`` for each coin and non-null timestamp."""
    return (
        candles.where(F.col("timestamp_ms").isNotNull())
        .groupBy("coin", "timestamp_ms")
        .agg(*[F.max_by(column, "seq").alias(column) for column in columns])
    )


def find_coins_without_prices(candles: DataFrame) -> DataFrame:
    """Return the coins whose candles have only null prices."""
    has_price = F.bool_or(F.coalesce(*PRICES).isNotNull())
    return (
        candles.groupBy("coin")
        .agg(has_price.alias("priced"))
        .where("NOT priced")
        .select("coin")
    )


def exclude_coins(candles: DataFrame, coins: DataFrame) -> DataFrame:
    """Filter out the candles of the given coins."""
    return lookup_join(candles, coins, ["coin"], "left_anti")


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union all feeds without deduplicating, tagging each row with its feed name."""
    tagged_dfs = [
        candles.select(F.lit(name).alias("feed"), *CANDLE_COLUMNS)
        for name, candles in feeds.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
