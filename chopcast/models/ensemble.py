"""A soft-voting ensemble of boosted trees, a random forest and a logistic regression."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chopcast.models.boosting import COMPACT, SEED, Bundle, Setting, fit_trees
from chopcast.models.logistic import LogisticModel, fit_logistic
from chopcast.models.matrix import (
    FEATURES_COLUMN,
    TrainingSet,
    run_concurrently,
    with_probability,
    with_vector,
)
from chopcast.operators.metrics import evaluate
from chopcast.schemas import LABEL, METRICS

MEMBER_COLUMNS = ("p_boosted", "p_forest", "p_logistic")
ENSEMBLE_COLUMN = "p_ensemble"


@dataclass(frozen=True)
class Ensemble:
    boosted: Bundle
    forest: RandomForestClassificationModel
    logistic: LogisticModel

    def score(self, features: DataFrame) -> DataFrame:
        """Add each member's positive-class probability and their unweighted mean."""
        scaler = self.boosted.scaler
        return (
            self.boosted.score(features, "p_boosted")
            .transform(with_vector, scaler, scaler.features)
            .transform(with_probability, self.forest, "p_forest")
            .withColumn("p_logistic", self.logistic.probability())
            .withColumn(
                ENSEMBLE_COLUMN, sum(map(F.col, MEMBER_COLUMNS)) / len(MEMBER_COLUMNS)
            )
            .select(*features.columns, *MEMBER_COLUMNS, ENSEMBLE_COLUMN)
        )


def fit_forest(training: TrainingSet) -> RandomForestClassificationModel:
    forest = RandomForestClassifier(
        featuresCol=FEATURES_COLUMN,
        labelCol=LABEL,
        numTrees=60,
        maxDepth=6,
        minInstancesPerNode=10,
        seed=SEED,
    )
    return forest.fit(training.vectors())


def fit_ensemble(training: TrainingSet, setting: Setting = COMPACT) -> Ensemble:
    learners = [partial(fit_trees, setting=setting), fit_forest, fit_logistic]
    spark = training.rows.sparkSession
    parallelism = training.idle_slots()
    return Ensemble(
        *run_concurrently(spark, lambda fit: fit(training), learners, parallelism)
    )


def compare_members(scored: DataFrame) -> DataFrame:
    """Compute the five metrics for each member and the ensemble from labeled, scored rows."""
    scores = scored.unpivot(
        LABEL, [*MEMBER_COLUMNS, ENSEMBLE_COLUMN], "model", "probability"
    )
    return evaluate(scores, ["model"]).select("model", *METRICS)
