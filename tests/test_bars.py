from datetime import date

import pytest
from pyspark.sql import functions as F

from chopcast.errors import InvalidInputError
from chopcast.functions import prices
from chopcast.operators import bars, candles
from tests.support import (
    DAY_MS,
    HOUR_MS,
    INF,
    NAN,
    START,
    START_MS,
    assert_rows_equal,
    collect_column,
    day,
    make_candles,
    settings,
)


def test_daily_bars_skip_missing_values_per_price_column(spark):
    rows = [
        ("a", START_MS, 3, None, 110, NAN, 102),
        ("a", START_MS + HOUR_MS, 2, 5, INF, 90, 105),
        ("a", START_MS + 2 * HOUR_MS, 1, 6, 108, 95, -INF),
        ("a", START_MS + 2 * DAY_MS, 4, None, None, None, None),
        ("a", None, 5, 1, 999, 0, 1),
    ]
    assert_rows_equal(
        bars.daily_bars(make_candles(spark, rows)),
        [("a", START, 5, 110, 90, 105), ("a", day(2), None, None, None, None)],
    )


def test_seq_breaks_timestamp_ties_across_int64_range(spark):
    min_seq, max_seq = -(2**63), 2**63 - 1
    rows = [
        ("a", START_MS, max_seq, 2, 2, 2, 2),
        ("a", START_MS, max_seq - 1, 1, 1, 1, 1),
        ("a", START_MS + 1, min_seq + 1, 4, 4, 4, 4),
        ("a", START_MS + 1, min_seq, 3, 3, 3, 3),
    ]
    assert_rows_equal(
        bars.daily_bars(make_candles(spark, rows)), [("a", START, 1, 4, 1, 4)]
    )


def test_dates_are_utc_regardless_of_session_time_zone(spark):
    timestamps = [-1, 1704153599999, 1704153600000]
    df = make_candles(spark, [("a", ts, 0, 1, 1, 1, 1) for ts in timestamps])
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        dates = collect_column(candles.with_utc_time(df), "date")
    assert dates == [date(1969, 12, 31), date(2024, 1, 1), date(2024, 1, 2)]


def test_out_of_range_timestamps_are_ignored(spark):
    rows = [("a", ts, 0, 1, 1, 1, 1) for ts in (START_MS, 2**63 - 1, -(2**63))]
    df = make_candles(spark, rows)
    assert collect_column(bars.daily_bars(df), "date") == [START]
    assert candles.with_utc_time(df).where("datetime IS NULL").count() == 2


def test_single_bar_return_and_volatility(spark):
    df = make_candles(spark, [("a", 0, 0, 100, 110, 90, 105), ("b", 0, 0, 0, 1, 0, 1)])
    metrics = (
        prices.return_pct(),
        prices.range_volatility(),
        prices.parkinson_volatility(),
    )
    assert_rows_equal(
        df.select(*metrics), [(5, 20, 2.302437), (None, None, None)], absolute=1e-6
    )


def test_string_prices_are_cast_and_seq_is_optional(spark):
    df = spark.createDataFrame(
        [("a", START_MS, "1.5", "junk", "NaN", "2")],
        ["coin", "timestamp_ms", "open", "high", "low", "close"],
    )
    assert_rows_equal(
        bars.daily_bars(candles.normalize_candles(df)),
        [("a", START, 1.5, None, None, 2)],
    )


def test_missing_column_error_names_the_column(spark):
    with pytest.raises(InvalidInputError, match="low"):
        candles.normalize_candles(make_candles(spark, []).drop("low"))


def test_coin_with_any_valid_price_keeps_all_rows(spark):
    missing_prices = (None, NAN, INF, None)
    df = make_candles(
        spark,
        [
            ("dead", 1, 0, *missing_prices),
            ("alive", 1, 0, *missing_prices),
            ("alive", None, 1, 0, *missing_prices[1:]),
        ],
    )
    valid_df = candles.exclude_coins(df, candles.find_coins_without_prices(df))
    assert_rows_equal(valid_df, df.where(F.col("coin") == "alive"))
    assert candles.find_coins_without_prices(valid_df).isEmpty()
