"""Holdout comparison of models trained on all features and refitted on selected features."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chopcast.models import validation
from chopcast.models.boosting import TUNED, Setting, fit_together
from chopcast.models.matrix import TrainingSet
from chopcast.session import materialize, create_small_df

_MODEL_SCHEMA = (
    "candidate int, model string, scale_pos_weight double, features array<string>"
)


def compare_refits(
    train_set: TrainingSet, holdout_df: DataFrame, setting: Setting = TUNED
) -> DataFrame:
    """Return holdout metrics of two models for each ``candidate`` class weight of the training set.

    Model ``all`` uses every feature, and ``selected`` is refitted on its most important features.
    """
    spark = holdout_df.sparkSession
    split = validation.Split(0, train_set, holdout_df)
    weights = train_set.balance().candidate_weights
    settings = [replace(setting, scale_pos_weight=weight) for weight in weights]
    full_bundles = fit_together([(train_set, config, None) for config in settings])
    selected_features = [
        validation.standing_out(spark, bundle) for bundle in full_bundles
    ]
    refit_bundles = fit_together(
        [
            (train_set, config, features)
            for config, features in zip(settings, selected_features)
        ]
    )

    model_rows, score_dfs = [], []
    for model, bundles in {"all": full_bundles, "selected": refit_bundles}.items():
        for candidate, bundle in enumerate(bundles):
            model_rows.append((candidate, model, weights[candidate], bundle.selected))
            key_cols = {"candidate": F.lit(candidate), "model": F.lit(model)}
            score_dfs.append(split.score(bundle).withColumns(key_cols))

    keys = ["candidate", "model"]
    scored_df = materialize(reduce(DataFrame.unionByName, score_dfs))
    means_df = scored_df.groupBy(keys).agg(
        F.avg("probability").alias("mean_probability")
    )
    metrics_df = validation.measure(scored_df, keys).join(means_df, keys)
    return create_small_df(spark, model_rows, _MODEL_SCHEMA).join(metrics_df, keys)
