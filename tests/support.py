"""Helpers for building small inputs and comparing results."""

import math
import random
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from chopcast.operators.candles import normalize_candles
from chopcast.schemas import (
    CANDLE_SCHEMA,
    FEATURE_SCHEMA,
    FEATURES,
    FILE_SCHEMA,
    PRICE_FIELDS,
)
from chopcast.session import create_small_df

NAN, INF = math.nan, math.inf
START = date(2024, 1, 1)
START_MS = 1_704_067_200_000
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# Simulate large inputs on small data: many tasks, small Arrow batches and no automatic broadcast joins.
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

RESPONSE_SCHEMA = (
    "response_id bigint, coin string, run_started_at timestamp_ntz, attempt int, "
    "http_status int, body string"
)


def day(offset: int) -> date:
    return START + timedelta(days=offset)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[Callable, Future]]:
    """Submit ``run(query)`` to a thread pool for each selected test that uses the fixture.

    Small queries spend most of their time waiting, so running them concurrently is faster.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    queries = [item.callspec.params["query"] for item in test_items]
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run, query) for query in queries}
        pool.shutdown(cancel_futures=True)


def make_candles(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build normalized candles from (coin, time, seq, open, high, low, close[, load date]) rows."""
    return normalize_candles(
        create_small_df(spark, [(*row, START)[:8] for row in rows], CANDLE_SCHEMA)
    )


def make_bars(spark: SparkSession, **closes: Sequence[float | None]) -> DataFrame:
    """Build daily bars for each coin, with all OHLC prices set to the given close."""
    rows = [
        (coin, day(offset), *[close] * 4)
        for coin, series in closes.items()
        for offset, close in enumerate(series)
    ]
    return create_small_df(spark, rows, f"coin string, date date, {PRICE_FIELDS}")


def make_files(spark: SparkSession, payloads: Mapping[str, str | None]) -> DataFrame:
    return create_small_df(spark, payloads.items(), FILE_SCHEMA)


def feature_rows(n_coins: int, n_days: int, seed: int = 1) -> list[dict]:
    """Generate random feature rows in which only ``volatility_7d`` predicts the label."""
    rng = random.Random(seed)
    rows = []
    for coin in range(n_coins):
        for offset in range(n_days):
            values = {name: rng.gauss(0, 1) for name in FEATURES}
            label = int(values["volatility_7d"] + rng.gauss(0, 0.5) > 0.9)
            rows.append(
                {"coin": f"c{coin:02}", "date": day(offset), **values, "target": label}
            )
    return rows


def make_features(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_small_df(spark, [tuple(row.values()) for row in rows], FEATURE_SCHEMA)


def generate_random_walk(n_days: int, seed: int) -> list[list[float]]:
    """Generate daily [time, open, high, low, close] rows with low- and high-volatility regimes."""
    rng, price, rows = random.Random(seed), 100.0, []
    for offset in range(n_days):
        volatility = 0.05 if (offset + 7 * seed) % 60 < 15 else 0.01
        prices = [price]
        for _ in range(6):
            prices.append(round(prices[-1] * math.exp(rng.gauss(0, volatility)), 4))
        rows.append(
            [START_MS + offset * DAY_MS, price, max(prices), min(prices), prices[-1]]
        )
        price = prices[-1]
    return rows


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    return [
        row[0]
        for row in df.orderBy(*(order_by or ("coin", "date"))).select(column).collect()
    ]


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _order(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_order, value))
    return (0,) if value is None else (1, value)


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = table.to_pylist()
    return sorted(map(_normalize_value, table), key=_order)


def _values_match(actual, expected, absolute: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(*pair, absolute) for pair in pairs
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=absolute)
    return actual == expected


def assert_rows_equal(actual, expected, absolute: float = 1e-9) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    mismatches = [
        pair for pair in zip(actual, expected) if not _values_match(*pair, absolute)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def compute_roc_auc(pdf: pd.DataFrame, score_col: str) -> float:
    """Compute the ROC AUC of ``score_col`` against ``target`` from the rank sum of the positives."""
    is_positive = pdf.target == 1
    ranks = pdf[score_col].rank()[is_positive]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (~is_positive).sum()


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    """Run DuckDB SQL in-process, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Return the number of Spark jobs triggered by calling ``func``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
