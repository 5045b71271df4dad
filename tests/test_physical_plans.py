"""Tests for physical plan properties that affect scalability."""

import re
from types import SimpleNamespace

import pytest

from chopcast.errors import ConfigurationError
from chopcast.operators import features
from chopcast.queries import indicators, inputs
from chopcast.queries.features import volatility_target
from chopcast.session import DEFAULT_CHECKPOINT_DIR, get_shared_dir
from tests.support import get_physical_plan, settings


@pytest.fixture
def data_dir(spark, data_root):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield str(data_root / "sf0.001")


def test_candles_are_aggregated_to_bars_without_a_sort(spark, data_dir):
    plan = get_physical_plan(indicators.daily_ohlc(spark, data_dir))
    assert "partial_min_by" in plan.rpartition("Exchange")[2]
    assert plan.count("Exchange") == 2
    assert "Sort" not in plan
    assert not re.search(r"hashpartitioning\(coin#\d+, \d+\)", plan)


def test_all_indicators_share_one_shuffle_and_one_sort(spark, data_dir):
    plan = get_physical_plan(features.with_indicators(inputs.bars(spark, data_dir)))
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("MapInArrow")) == (
        3,
        1,
        1,
    )
    assert plan.partition("HashAggregate")[0].count("Exchange") == 1


def test_wide_feature_table_is_not_shuffled(spark, data_dir, monkeypatch):
    monkeypatch.setattr(features, "stage_table", lambda df: df)
    plan = get_physical_plan(
        features.build_features(inputs.candles(spark, data_dir), lambda *_: {})
    )
    after_last_shuffle, _, before_last_shuffle = plan.partition("Exchange")
    assert (
        "MapInArrow" in after_last_shuffle
        and "Join" not in plan.partition("MapInArrow")[0]
    )
    assert "rsi_14d" not in before_last_shuffle


def test_macd_prunes_unused_price_columns(spark, data_dir):
    read_schema = (
        "ReadSchema: struct<coin:string,timestamp_ms:bigint,seq:bigint,close:double>"
    )
    assert read_schema in get_physical_plan(indicators.macd(spark, data_dir))


def test_labeling_scans_candles_once(spark, data_dir):
    labeled_df = volatility_target(spark, data_dir)
    labeled_df.collect()
    assert (
        get_physical_plan(labeled_df).partition("== Initial Plan")[0].count("FileScan")
        == 1
    )


def test_time_range_filter_is_pushed_down(spark, data_dir):
    plan = get_physical_plan(indicators.horizon_summary(spark, data_dir))
    assert "GreaterThanOrEqual(timestamp_ms," in plan.partition("PushedFilters")[2]


def test_get_latest_rows_applies_group_limit_before_shuffle(spark, data_dir):
    plan = get_physical_plan(features.get_latest_rows(inputs.features(spark, data_dir)))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def make_mock_cluster_session(default_fs, checkpoint_dir=None):
    """Return a mock cluster session that records the checkpoint directory set on it."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
        _jsc=SimpleNamespace(hadoopConfiguration=lambda: {"fs.defaultFS": default_fs}),
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_shared_dir(make_mock_cluster_session("file:///", "s3a://bucket/shared"))
        == "s3a://bucket/shared"
    )
    assert (
        get_shared_dir(make_mock_cluster_session("hdfs://cluster"))
        == DEFAULT_CHECKPOINT_DIR
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_cluster_session("file:///"))
