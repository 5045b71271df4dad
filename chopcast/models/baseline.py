"""Measure the gains from feature engineering and tuning over an untuned baseline model."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chopcast.models import validation
from chopcast.models.boosting import TUNED, Setting, fit_together
from chopcast.models.matrix import TrainingSet
from chopcast.operators import metrics
from chopcast.operators.screening import ScreeningResult

BASIC_FEATURES = ("return_pct", "ret_std_3d", "ma_5d", "ma_10d", "volatility_1d")

# High learning rate, with no subsampling, regularization or class weighting.
UNTUNED_PARAMS = Setting(n_estimators=30, max_depth=4, learning_rate=0.3)


def compare_with_untuned(
    screening: ScreeningResult,
    untuned_params: Setting = UNTUNED_PARAMS,
    tuned_params: Setting = TUNED,
) -> DataFrame:
    """Return the mean metrics of three incremental model variants on the same rows and folds.

    The variants are untuned trees on the basic features, untuned trees on all features, and tuned
    trees on all features. ``tuned_params`` can be the default or the best parameters of a search.
    """
    training = TrainingSet.from_screening(screening)
    basic_features = [name for name in BASIC_FEATURES if name in training.features]
    if not basic_features:
        raise InvalidInputError("There are no basic features to fit on")
    splits = validation.split(training)
    variants = {
        "untuned_basic_features": (untuned_params, basic_features),
        "untuned_all_features": (untuned_params, training.features),
        "tuned_all_features": (tuned_params, training.features),
    }
    bundles = fit_together(
        [(fold.train, *variant) for fold in splits for variant in variants.values()]
    )
    scores = [
        validation.Validation(splits, bundles[index :: len(variants)])
        .scores()
        .withColumns({"model": F.lit(name), "n_features": F.lit(len(features))})
        for index, (name, (_, features)) in enumerate(variants.items())
    ]
    group_keys = ["model", "n_features"]
    fold_metrics = metrics.evaluate(
        reduce(DataFrame.unionByName, scores), [*group_keys, "fold"]
    )
    return metrics.mean_over_folds(fold_metrics, group_keys)
