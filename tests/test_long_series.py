"""Tests that intraday results are independent of slice size, even for very small slices."""

import math
import random

import pytest
from chopcast.operators import intraday
from chopcast.queries import features_sql, indicators_sql, inputs
from tests.support import HOUR_MS, START_MS, assert_rows_equal, make_candles, run_sql

SQL_BY_OPERATOR = {
    intraday.candle_macd: indicators_sql.CANDLE_MACD,
    intraday.candle_oscillators: indicators_sql.CANDLE_OSCILLATORS,
    intraday.candle_ewm_volatility: indicators_sql.CANDLE_EWM_VOLATILITY,
    intraday.candle_labels: features_sql.CANDLE_LABELS,
}
parametrize_operators = pytest.mark.parametrize(
    "operator", SQL_BY_OPERATOR, ids=lambda op: op.__name__
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write candles with runs of null prices that span many slices and return the directory."""
    rng, rows = random.Random(5), []
    for coin, size in {"a": 1, "hot": 500, "late": 90, "z": 37}.items():
        for seq in range(size):
            price = 20 * math.exp(rng.gauss(0, 0.1))
            is_missing = (
                200 <= seq < 330 or (coin == "late" and seq < 60) or rng.random() < 0.01
            )
            ohlc = (
                [None] * 4
                if is_missing
                else [price, price * rng.choice([1, 1.1, 1.3]), price, price]
            )
            rows.append((coin, START_MS + seq * HOUR_MS, seq, *ohlc))
    output_dir = tmp_path_factory.mktemp("long")
    make_candles(spark, rows).write.parquet(str(output_dir / "candles.parquet"))
    return output_dir


@pytest.mark.usefixtures("scattered")
@pytest.mark.parametrize("slice_rows", [1, 7, 100])
@parametrize_operators
def test_sliced_result_matches_reference_sql(spark, data_dir, operator, slice_rows):
    actual = operator(inputs.candles(spark, str(data_dir)), slice_rows=slice_rows)
    assert_rows_equal(actual, run_sql(SQL_BY_OPERATOR[operator], data_dir))


@parametrize_operators
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_candles(spark, [])).collect() == []
