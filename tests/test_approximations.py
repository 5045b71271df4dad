"""Test that approximate queries stay within their error bounds of the exact results."""

import numpy as np
import pandas as pd
import pytest

from chopcast.operators.features import REQUIRED_FEATURES
from chopcast.queries import evaluation, features
from chopcast.schemas import FEATURES
from tests.awkward_data import write_edge_case_tables

RANK_ERROR = 0.001


@pytest.fixture(scope="module", params=["large", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "large":
        return data_root / "sf0.1"
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


def load(data_dir, table_name):
    return pd.read_parquet(data_dir / f"{table_name}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def assert_near_quantile(estimate, values, quantile):
    assert (values < estimate).sum() <= (quantile + RANK_ERROR) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - RANK_ERROR) * len(values) - 1


def test_volatility_deciles(spark, data_dir):
    candles = load(data_dir, "candles").query("open != 0")
    volatility = ((candles.high - candles.low) / candles.open * 100).dropna()
    volatility_by_coin = {
        coin: values.to_numpy() for coin, values in volatility.groupby(candles.coin)
    }

    edges = (
        features.approx_volatility_edges(spark, str(data_dir))
        .orderBy("decile")
        .toPandas()
    )
    assert set(edges.coin) == set(volatility_by_coin)
    for coin, coin_edges in edges.groupby("coin"):
        values = volatility_by_coin[coin]
        assert list(coin_edges.decile) == list(range(11))
        assert set(coin_edges.n_values) == {len(values)}
        assert coin_edges.edge.is_monotonic_increasing
        assert (coin_edges.edge.min(), coin_edges.edge.max()) == (
            values.min(),
            values.max(),
        )
        for decile, edge in zip(coin_edges.decile, coin_edges.edge):
            assert_near_quantile(edge, values, decile / 10)


def test_feature_medians(spark, data_dir):
    features_pdf = load(data_dir, "feature_rows").dropna(subset=list(REQUIRED_FEATURES))
    profile = features.approx_feature_medians(spark, str(data_dir)).collect()
    assert [row.feature for row in profile] == list(FEATURES)
    for row in profile:
        values = features_pdf[row.feature].dropna()
        assert (row.n_values, row.n_missing) == (
            len(values),
            len(features_pdf) - len(values),
        )
        if values.empty:
            assert row.median is None
        else:
            assert_near_quantile(row.median, values, 0.5)


def test_feature_cardinality(spark, data_dir):
    features_pdf = load(data_dir, "feature_rows")
    profile = features.approx_feature_cardinality(spark, str(data_dir)).collect()
    assert [row.feature for row in profile] == list(FEATURES)
    for row in profile:
        n_distinct = features_pdf[row.feature].nunique()
        assert (row.n_values, row.is_constant) == (
            features_pdf[row.feature].count(),
            n_distinct <= 1,
        )
        assert row.n_distinct == pytest.approx(n_distinct, rel=0.05)


def test_roc_auc(spark, data_dir):
    scores = load(data_dir, "fold_scores").dropna().query("target in (0, 1)")
    auc_by_trial = {
        row.trial_id: row
        for row in evaluation.approx_roc_auc(spark, str(data_dir)).collect()
    }
    assert set(auc_by_trial) == set(scores.trial_id)
    for trial_id, trial_scores in scores.groupby("trial_id"):
        positives, negatives = (
            trial_scores.probability[trial_scores.target == y].to_numpy()
            for y in (1, 0)
        )
        actual = auc_by_trial[trial_id]
        margins = np.subtract.outer(positives, negatives)
        assert (actual.positives, actual.negatives) == margins.shape
        if margins.size:
            near_tie_fraction = np.mean((margins != 0) & (np.abs(margins) <= 0.001))
            exact_auc = np.mean(np.sign(margins) + 1) / 2
            assert actual.roc_auc == pytest.approx(
                exact_auc, abs=near_tie_fraction / 2 + 1e-12
            )
        else:
            assert actual.roc_auc is None
