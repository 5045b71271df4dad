"""Tests that classifiers learn a synthetic signal, avoid label leakage, and can be saved and loaded."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from chopcast.errors import InvalidInputError
from chopcast.models.logistic import fit_logistic
from chopcast.models.matrix import TrainingSet
from chopcast.operators.features import get_latest_rows
from chopcast.operators.screening import screen_for_training
from chopcast.schemas import FEATURES
from tests.support import feature_rows, make_features


@pytest.fixture(scope="module")
def table(spark):
    return make_features(spark, feature_rows(n_coins=20, n_days=40))


@pytest.fixture(scope="module")
def rows(table):
    return TrainingSet.from_screening(screen_for_training(table))


def test_checksum_depends_on_data_not_partitioning(rows):
    assert rows.checksum() == replace(rows, rows=rows.rows.repartition(3)).checksum()
    assert rows.checksum() != replace(rows, rows=rows.rows.offset(1)).checksum()


def test_logistic_regression_converges_with_collinear_features(table):
    macd_with_outliers = F.when(F.col("macd") > 3, 1e6).otherwise(F.col("macd"))
    collinear_df = table.withColumns(
        {"ma_10d": F.col("ma_5d") * 2, "macd": macd_with_outliers}
    )
    model = fit_logistic(TrainingSet.of(collinear_df.repartition(3), FEATURES))

    scored_pdf = collinear_df.withColumn("p", model.probability()).toPandas()
    features_pdf = scored_pdf[list(FEATURES)]
    standardized = (
        (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    ).to_numpy()
    weights = np.array(list(model.coefficients.values()))
    np.testing.assert_allclose(
        scored_pdf.p, 1 / (1 + np.exp(-standardized @ weights - model.intercept))
    )
    residuals = (scored_pdf.p - scored_pdf.target).to_numpy()
    gradient = [residuals.sum(), *(residuals @ standardized + weights)]
    np.testing.assert_allclose(gradient, 0, atol=1e-6)


def test_logistic_regression_requires_both_classes(rows):
    with pytest.raises(InvalidInputError, match="both classes"):
        fit_logistic(rows.where(F.col("target") == 0))
