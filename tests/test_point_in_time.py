from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from chopcast.operators.bars import daily_bars
from chopcast.operators.features import (
    normalize_features,
    get_latest_rows,
    with_indicators,
)
from chopcast.operators.point_in_time import point_in_time_features
from chopcast.schemas import FEATURES
from tests.support import (
    assert_rows_equal,
    day,
    make_candles,
    get_physical_plan,
    generate_random_walk,
)

LOAD_DATES = [day(offset) for offset in (10, 20, 30, 35, 40, 45, 50)]


def test_long_histories_match_full_recompute_without_shuffling_features(spark):
    random_walk = generate_random_walk(120, seed=2)
    rows = [
        (
            coin,
            ts,
            0,
            *other_prices,
            None if coin == "gap" and 40 < n < 117 else close,
            day(120 + (n < 3)),
        )
        for coin in ("full", "gap")
        for n, (ts, *other_prices, close) in enumerate(random_walk)
    ]
    candles_df = make_candles(spark, rows).coalesce(2)
    features_df = point_in_time_features(candles_df)
    assert "rsi_14d" not in get_physical_plan(features_df).partition("Exchange")[2]
    expected = normalize_features(
        get_latest_rows(with_indicators(daily_bars(candles_df)))
    )
    actual = features_df.where(F.col("load_date") == day(121))
    assert_rows_equal(
        actual.select("coin", *FEATURES), expected.select("coin", *FEATURES)
    )
