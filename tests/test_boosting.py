"""Tests that boosted trees match MLlib under any partitioning and run few Spark jobs."""

from dataclasses import replace

import numpy as np
import pytest

from chopcast.models import trees
from chopcast.models.matrix import TrainingSet
from tests.support import feature_rows, make_features

FEATURES = ["macd", "rsi_14d", "volatility_7d"]


@pytest.fixture(scope="module")
def rows(spark):
    return TrainingSet.of(
        make_features(spark, feature_rows(20, 40)).coalesce(2), FEATURES
    )


@pytest.mark.parametrize("n_features", [1, 4, 5])
@pytest.mark.parametrize("n_rows", [0, 50, trees.BLOCK_ROWS])
def test_sum_by_bin_is_exact_across_row_counts(n_features, n_rows):
    rng = np.random.default_rng(7)
    size = trees.BLOCK_ROWS
    bins = rng.integers(trees.NUM_BINS, size=(n_features, size), dtype=np.uint8)
    labels = rng.integers(2, size=size, dtype=np.uint8)
    row_indices = rng.permutation(size)[:n_rows]
    nodes = rng.integers(3, size=n_rows)
    values = 2**37 + rng.integers(2**21, size=n_rows)
    expected = np.zeros((2, 3, n_features, trees.NUM_BINS), np.int64)
    for feature in range(n_features):
        np.add.at(
            expected,
            (labels[row_indices], nodes, feature, bins[feature, row_indices]),
            values,
        )
    block = trees.BinnedBlock(bins, labels, np.zeros(size, np.uint32))
    np.testing.assert_array_equal(
        block.sum_by_bin(row_indices, nodes, 3, values.astype(float)), expected
    )
