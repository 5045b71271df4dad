"""Tests that batch jobs store the same result when rerun, reordered or restarted."""

import json

import pytest
from pyspark.sql import functions as F
from chopcast.operators.features import build_features
from chopcast.plans import archive, history
from chopcast.queries import evaluation_sql, ingest_sql, inputs
from chopcast.session import create_small_df
from tests.support import (
    assert_rows_equal,
    to_sorted_rows,
    run_sql,
)


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.001"


def make_coin_universe(spark, *coins):
    return create_small_df(spark, enumerate(coins), "list_position bigint, coin string")


def test_upsert_candles_is_idempotent_and_order_independent(spark, tmp_path, data_dir):
    older, second_last, last = history.split_loads(
        inputs.candles(spark, str(data_dir)), recent=2
    )
    for load_df in (last, second_last, older, last):
        history.upsert_candles(load_df, str(tmp_path))
    stored_df = history.read_bars(spark, str(tmp_path))
    assert_rows_equal(stored_df, run_sql(ingest_sql.BARS_WITH_LAST_LOAD, data_dir))


def test_recording_a_run_overwrites_only_its_own_artifacts(spark, tmp_path, data_dir):
    trials_df, scores_df, importances_df = (
        inputs.table(spark, str(data_dir), name)
        for name in ("tuning_trials", "fold_scores", "fold_importances")
    )
    before = to_sorted_rows(
        archive.record_runs(trials_df, scores_df, importances_df, str(tmp_path))
    )
    run_id = before[0][0]

    lines = [
        line
        for path in tmp_path.rglob("part-*")
        for line in path.read_text().splitlines()
    ]
    records = map(json.loads, lines)
    artifacts = {
        (record["run_id"], record["artifact"]): record["numbers"] for record in records
    }
    ranking_sql = f"SELECT feature FROM ({evaluation_sql.MEAN_IMPORTANCES}) WHERE run_id = {run_id}"
    ranked_features = run_sql(f"{ranking_sql} ORDER BY rank", data_dir)[
        "feature"
    ].to_pylist()
    assert list(artifacts[run_id, "importances"]) == ranked_features

    run_trials_df = trials_df.where(F.col("run_id") == run_id)
    after = archive.record_runs(
        run_trials_df, scores_df, importances_df.limit(0), str(tmp_path)
    )
    assert_rows_equal(
        after, [row for row in before if row[:2] != (run_id, "importances")]
    )
