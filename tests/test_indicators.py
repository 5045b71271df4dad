import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from chopcast.operators import features, indicators
from chopcast.schemas import FEATURES
from tests.support import assert_rows_equal, collect_column, day, make_bars


def approx(values):
    return pytest.approx(values, abs=1e-6)


def generate_closes_with_nulls(size, seed):
    rng = random.Random(seed)
    return [None if rng.random() < 0.1 else 50 + rng.gauss(0, 5) for _ in range(size)]


def test_moving_average_is_null_for_partial_windows(spark):
    df = indicators.with_moving_averages(
        make_bars(spark, a=[1, 2, 3, 4, 5, 6, None, 8])
    )
    assert collect_column(df, "ma_5d") == [None] * 4 + [3, 4, None, None]


def test_rsi_for_falling_flat_and_rising_series(spark):
    df = indicators.with_rsi(
        make_bars(spark, down=range(14, 0, -1), flat=[1] * 14, up=range(14))
    )
    assert collect_column(df.where(F.col("date") == day(13)), "rsi_14d") == [
        0,
        None,
        100,
    ]
    assert set(collect_column(df.where(F.col("date") < day(13)), "rsi_14d")) == {None}


def test_bollinger_bands_for_flat_and_rising_series(spark):
    df = indicators.with_bollinger_bands(
        make_bars(spark, flat=[0.1] * 20, up=range(1, 21))
    )
    full_window_df = df.where("bb_middle IS NOT NULL")
    assert collect_column(full_window_df, "bb_width") == [0, approx(2.253745)]
    assert collect_column(full_window_df, "bb_pos") == [None, approx(0.901448)]


def test_momentum_forward_fills_missing_closes(spark):
    df = indicators.with_momentum(make_bars(spark, a=[1, 0, 3, 4, 5, None, 7]))
    assert collect_column(df, "mom_5d") == [None] * 5 + [400, None]


def test_realized_volatility_for_alternating_prices(spark):
    df = indicators.with_log_return(make_bars(spark, a=[1, 2] * 3))
    volatility = collect_column(
        indicators.with_realized_volatility(df), "realized_vol_5d"
    )
    assert volatility == approx([None] * 5 + [14.506496])


def test_features_are_null_during_warmup(spark):
    df = features.with_indicators(
        make_bars(spark, a=[2 + math.sin(n) for n in range(40)])
    )
    null_counts = df.agg(
        *[F.count_if(F.isnull(name)).alias(name) for name in FEATURES]
    ).first()
    assert {name: count for name, count in null_counts.asDict().items() if count} == {
        "ret_std_3d": 2,
        "ma_5d": 4,
        "ma_10d": 9,
        "rsi_14d": 13,
        "volatility_3d": 2,
        "volatility_7d": 6,
        "bb_width": 19,
        "bb_pos": 19,
        "mom_5d": 5,
        "mom_10d": 10,
        "realized_vol_5d": 5,
        "realized_vol_10d": 10,
        "realized_vol_30d": 30,
        "ewm_vol_5d": 2,
        "ewm_vol_10d": 2,
        "ewm_vol_30d": 2,
        "vol_of_vol_10d": 14,
    }


def test_indicators_have_no_lookahead_bias(spark):
    closes = generate_closes_with_nulls(80, seed=3)
    expected = features.with_indicators(make_bars(spark, a=closes[:50]))
    actual = features.with_indicators(make_bars(spark, a=closes)).where(
        F.col("date") < day(50)
    )
    assert_rows_equal(
        actual.select("date", *FEATURES), expected.select("date", *FEATURES)
    )
