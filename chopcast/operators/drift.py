"""Feature drift between a model's training data and the data it scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chopcast.operators.folds import Fold, assign_folds
from chopcast.operators.ordering import running_total
from chopcast.session import materialize


def feature_drift(
    df: DataFrame, features: Sequence[str], folds: Sequence[Fold]
) -> DataFrame:
    """Compute drift statistics between training and test values for each fold and feature.

    ``ks_distance`` is the exact Kolmogorov-Smirnov distance, computed from a distributed running
    total over the distinct values. ``mean_shift`` is measured in training standard deviations, and
    ``n_outside`` counts the test values outside the training range.
    """
    keys, value = ["fold", "feature"], F.col("value")
    unpivoted_df = assign_folds(df, folds).unpivot(
        ["fold", "role"], list(features), "feature", "value"
    )
    train_value, test_value = (
        F.when(F.col("role") == role, value) for role in ("train", "test")
    )
    mean_shift = F.try_divide(
        F.avg(test_value) - F.avg(train_value), F.stddev_pop(train_value)
    )
    # Small enough to broadcast: one row per fold and feature, regardless of the number of values.
    stats_df = materialize(
        unpivoted_df.groupBy(keys).agg(
            F.count(train_value).alias("n_train"),
            F.count(test_value).alias("n_test"),
            F.min(train_value).alias("least"),
            F.max(train_value).alias("greatest"),
            F.when(F.min(train_value) < F.max(train_value), mean_shift).alias(
                "mean_shift"
            ),
        )
    )
    frequency_diffs_df = (
        unpivoted_df.groupBy(*keys, "value")
        .agg(
            F.count(train_value).alias("in_train"), F.count(test_value).alias("in_test")
        )
        .join(F.broadcast(stats_df), keys)
        .selectExpr(
            *keys,
            "value",
            "in_train / n_train - in_test / n_test AS step",
            "if(value BETWEEN least AND greatest, 0, in_test) AS outside",
        )
    )
    return (
        running_total(frequency_diffs_df, keys, ["value"], "step", "gap")
        .groupBy(keys)
        .agg(
            F.max(F.abs("gap")).alias("ks_distance"),
            F.sum("outside").alias("n_outside"),
        )
        .join(F.broadcast(stats_df), keys)
        .select(*keys, "n_train", "n_test", "ks_distance", "mean_shift", "n_outside")
    )


def find_imputed_inputs(
    scoring_df: DataFrame, train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """List each scoring row's null features, which are imputed as 0.

    ``unseen_features`` is the subset for which 0 lies outside the training range.
    """
    zero_out_of_range = train_df.agg(
        *[(F.min(name) > 0) | (F.max(name) < 0) for name in features]
    ).first()

    def list_null_features(names: Sequence[str]) -> Column:
        null_names = F.array(*[F.when(F.isnull(name), name) for name in names])
        return F.array_compact(null_names.cast("array<string>"))

    nonzero_features = [
        name for name, is_outside in zip(features, zero_out_of_range) if is_outside
    ]
    return scoring_df.select(
        "coin",
        "date",
        F.size(list_null_features(features)).alias("n_filled"),
        list_null_features(features).alias("filled_features"),
        list_null_features(nonzero_features).alias("unseen_features"),
    )
