"""Tests that streaming jobs match the batch SQL across micro-batches, replays and a crash."""

import os
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chopcast.queries import indicators_sql, inputs, reports_sql, streams_sql
from chopcast.schemas import CANDLE_SCHEMA, FILE_SCHEMA, SCORE_SCHEMA
from chopcast.sources.tables import stream_table
from chopcast.sources.upserts import UpsertTable
from chopcast.streaming.candles import LiveBars, LiveIndicators, VolatilityAlerts
from chopcast.streaming.scores import DailyWinner
from chopcast.streaming.snapshots import SnapshotIngest
from tests.awkward_data import write_edge_case_tables
from tests.support import (
    DAY_MS,
    START_MS,
    assert_rows_equal,
    collect_column,
    day,
    make_candles,
    run_sql,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


def run_with_crash_and_replay(job, source_path, schema, input_dir, monkeypatch):
    """Stream shuffled rows in three micro-batches, crashing after the second is written to force its replay."""
    table = pq.read_table(source_path)
    shuffled_indices = random.Random(3).sample(range(table.num_rows), table.num_rows)
    input_dir.mkdir()
    for batch_id in range(3):
        pq.write_table(
            table.take(pa.array(shuffled_indices[batch_id::3])),
            input_dir / f"{batch_id}.parquet",
        )
    stream_df = stream_table(job.spark, str(input_dir), schema, maxFilesPerTrigger="1")

    original_apply, applied_batches = job.apply, []

    def apply_and_crash_once(batch_df):
        original_apply(batch_df)
        applied_batches.append(batch_df)
        if len(applied_batches) == 2:
            raise InterruptedError

    monkeypatch.setattr(job, "apply", apply_and_crash_once)
    with pytest.raises(StreamingQueryException):
        job.catch_up(stream_df)
    result = job.catch_up(stream_df)
    assert len(applied_batches) == 4
    return result


@pytest.mark.parametrize(
    ("kind", "table", "schema", "statement"),
    [
        (
            SnapshotIngest,
            "snapshot_files",
            FILE_SCHEMA,
            streams_sql.NEWEST_CANDLE_VERSIONS,
        ),
        (LiveBars, "candles", CANDLE_SCHEMA, indicators_sql.DAILY_BARS),
        (LiveIndicators, "candles", CANDLE_SCHEMA, streams_sql.CURRENT_INDICATORS),
        (DailyWinner, "coin_scores", SCORE_SCHEMA, reports_sql.DAILY_WINNERS),
    ],
    ids=["snapshots", "bars", "indicators", "winners"],
)
def test_result_matches_batch_sql_after_crash_recovery(
    spark, data_dir, tmp_path, monkeypatch, kind, table, schema, statement
):
    job = kind(spark, str(tmp_path / "out"))
    source_path = data_dir / f"{table}.parquet"
    result = run_with_crash_and_replay(
        job, source_path, schema, tmp_path / "feed", monkeypatch
    )
    assert_rows_equal(result, run_sql(statement, data_dir))


def test_alerts_match_batch_sql_after_crash_recovery(
    spark, data_dir, tmp_path, monkeypatch
):
    job = VolatilityAlerts(spark, str(tmp_path / "out"), inputs.HOLDOUT_START)
    job.fit(inputs.candles(spark, str(data_dir)))
    source_path = data_dir / "candles.parquet"
    result = run_with_crash_and_replay(
        job, source_path, CANDLE_SCHEMA, tmp_path / "feed", monkeypatch
    )
    assert_rows_equal(result, run_sql(streams_sql.VOLATILITY_ALERTS, data_dir))


def test_late_arriving_candle_retracts_alert(spark, tmp_path):
    job = VolatilityAlerts(spark, str(tmp_path), since=day(1))
    job.fit(make_candles(spark, [("a", START_MS, 0, 10, 17, 10, 10)]))
    job.apply(make_candles(spark, [("a", START_MS + DAY_MS + 1, 1, 10, 20, 10, 10)]))
    assert_rows_equal(job.result(), [("a", day(1), 100, 70)])

    job.apply(make_candles(spark, [("a", START_MS + DAY_MS, 2, 20, 20, 20, 20)]))
    assert job.result().collect() == []


def backdate(path):
    a_month_ago = time.time() - 30 * 24 * 3600
    os.utime(path, (a_month_ago, a_month_ago))


def test_resumed_table_stream_processes_file_with_old_mtime(spark, data_dir, tmp_path):
    candles = pq.read_table(data_dir / "candles.parquet")
    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    job = LiveBars(spark, str(tmp_path / "out"))
    pq.write_table(candles[:10], input_dir / "new.parquet")
    job.catch_up(stream_table(spark, str(input_dir), CANDLE_SCHEMA))

    pq.write_table(candles[10:], input_dir / "old.parquet")
    backdate(input_dir / "old.parquet")
    result = job.catch_up(stream_table(spark, str(input_dir), CANDLE_SCHEMA))
    assert_rows_equal(result, run_sql(indicators_sql.DAILY_BARS, data_dir))


@pytest.mark.usefixtures("small_buckets")
def test_single_coin_batch_reads_only_matching_buckets(spark, tmp_path, monkeypatch):
    job = LiveIndicators(spark, str(tmp_path))
    job.apply(
        make_candles(spark, [(f"c{n:02}", START_MS, 0, 1, 2, 1, 1) for n in range(40)])
    )

    original_load = UpsertTable._load
    bucket_counts = []
    monkeypatch.setattr(
        UpsertTable,
        "_load",
        lambda table, buckets: bucket_counts.append(len(buckets))
        or original_load(table, buckets),
    )
    job.apply(make_candles(spark, [("c00", START_MS + DAY_MS, 1, 1, 2, 1, 2)]))
    assert set(bucket_counts) == {1}
    assert collect_column(job.result(), "close") == [2] + [1] * 39
    assert bucket_counts[-1] == 4
