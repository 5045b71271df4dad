"""A quality classifier: kernel ridge regression on document statistics, then calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a few hundred
explicit features. Each partition computes partial sums of the normal equations, and only the total
is collected. Isotonic regression then maps ridge scores to probabilities. It is fitted on
leave-one-out scores, which ridge regression gives in closed form, so no holdout set is needed.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chopcast.llm import arrays
from chopcast.llm.documents import get_labelled_texts, sanitized_text
from chopcast.llm.text import (
    CharacterClass,
    Words,
    to_code_points,
    kind_table,
    map_slices,
)
from chopcast.session import materialize

THRESHOLD = 0.7

STATISTIC_NAMES = (
    "words",
    "word_length",
    "distinct_words",
    "top_word",
    "repeated_trigrams",
    *(f"{char_class.name.lower()}_characters" for char_class in CharacterClass),
)

# Floor on the standard deviation, so that a near-constant statistic cannot dominate the distances.
_MIN_SPREAD = 0.05
_CALIBRATION_BINS = 200


@dataclass(frozen=True)
class QualityFitConfig:
    """Training parameters. ``max_labels`` caps the sample of labelled documents used for fitting.

    ``bandwidth`` is the kernel width in standard deviations of the statistics.
    """

    max_labels: int = 1_000_000
    n_features: int = 256
    bandwidth: float = 4.0
    ridge: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class FourierFeatureMap:
    """Random Fourier features that approximate a Gaussian kernel, plus an intercept column.

    Statistics are first clipped to the training range to avoid extrapolation.
    """

    low: np.ndarray
    high: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls,
        low: np.ndarray,
        high: np.ndarray,
        stddev: np.ndarray,
        config: QualityFitConfig,
    ) -> Self:
        rng = np.random.default_rng(config.seed)
        bandwidths = config.bandwidth * np.maximum(stddev, _MIN_SPREAD)
        frequencies = (
            rng.standard_normal((len(bandwidths), config.n_features))
            / bandwidths[:, None]
        )
        return cls(low, high, frequencies, rng.uniform(0, 2 * np.pi, config.n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics.clip(self.low, self.high) @ self.frequencies + self.phases
        cosine_features = np.sqrt(2 / len(self.phases)) * np.cos(angles)
        return np.column_stack([cosine_features, np.ones(len(cosine_features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a calibration curve from scores at ``knots`` to ``probabilities``."""

    features: FourierFeatureMap
    weights: np.ndarray
    knots: Sequence[float]
    probabilities: Sequence[float]

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add each text's probability of high quality as ``score``, and 0 or 1 as ``predicted``.

        Null texts and texts without words score 0. Requires no shuffle.
        """
        scored = docs.withColumn(
            "score", map_slices(self._probability, "double", sanitized_text())
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, leaving the schema unchanged."""
        return docs.where(
            map_slices(self._probability, "double", sanitized_text()) >= threshold
        )

    def _probability(self, texts: pa.Array) -> pa.Array:
        statistics = compute_document_statistics(texts)
        ridge_scores = self.features(statistics) @ self.weights
        calibrated = np.interp(ridge_scores, self.knots, self.probabilities).clip(0, 1)
        return pa.array(np.where(statistics[:, 0] > 0, calibrated, 0.0))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    config: QualityFitConfig = QualityFitConfig(),
) -> QualityModel:
    """Fit the classifier on the ``label_col`` column of ``labels``, where 1 means high quality.

    If all labels belong to one class, every text with at least one word gets that label as its
    score. If there are no labels, the score defaults to 1, as there is no evidence of low quality.
    """
    statistics = map_slices(_statistics_as_lists, "array<double>", F.col("text"))
    labelled = get_labelled_texts(docs, labels, label_col, config.max_labels)
    examples = materialize(labelled.select(statistics.alias("statistics"), "label"))

    stat_cols = [F.col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
    agg_exprs = [
        F.array(*[F.coalesce(agg_fn(stat_col), F.lit(0.0)) for stat_col in stat_cols])
        for agg_fn in (F.min, F.max, F.stddev_pop)
    ]
    features = FourierFeatureMap.draw(
        *np.array(examples.agg(*agg_exprs).first()), config
    )

    moments = _sum_moments(examples, features)
    regularized_gram = moments[:-1, :-1] + config.ridge * np.eye(len(moments) - 1)
    # Use eigendecomposition: OpenBLAS's threaded LU can deadlock after the fork that starts Spark.
    inverse = np.linalg.pinv(regularized_gram, hermitian=True)
    weights = inverse @ moments[:-1, -1]

    score_leave_one_out = partial(
        _compute_leave_one_out_scores, features, weights, inverse
    )
    bins = sorted(
        examples.mapInArrow(score_leave_one_out, "score double, label int")
        .groupBy(F.floor(F.col("score") * _CALIBRATION_BINS))
        .agg(F.avg("score"), F.sum("label"), F.count("*"))
        .collect()
    )
    if not bins:
        return QualityModel(features, weights, [0.0], [1.0])
    _, knots, positives, sizes = zip(*bins)
    return QualityModel(
        features, weights, knots, fit_isotonic_regression(positives, sizes)
    )


def fit_isotonic_regression(
    positives: Sequence[int], sizes: Sequence[int]
) -> list[float]:
    """Fit non-decreasing positive rates to the bins with the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([positives, sizes, np.ones(len(sizes), int)]):
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return [
        float(n_positive / size)
        for n_positive, size, n_bins in pools
        for _ in range(n_bins)
    ]


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTIC_NAMES`` per text, without language-specific word lists.

    Sizes are log-scaled. Ratios are square-root transformed to spread out small values.
    """
    words = Words.of(texts)
    n_words = np.maximum(words.counts, 1)
    reduce_per_text = partial(arrays.reduce_rows, bounds=words.bounds)

    # Symbols sort by their text first, so the per-text offsets remain valid after sorting.
    order = np.argsort(words.symbols)
    is_run_start = arrays.run_start_mask(words.symbols[order])
    dense_ids = np.empty(len(words), np.int64)
    dense_ids[order] = np.cumsum(is_run_start)
    frequencies = np.bincount(dense_ids)[dense_ids]

    hashes = dense_ids.view(np.uint64)
    trigrams = (
        arrays.splitmix64(arrays.splitmix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    )
    order = np.argsort(trigrams)
    is_repeat = np.zeros(len(words), bool)
    is_repeat[order] = ~arrays.run_start_mask(trigrams[order])

    code_points, offsets = to_code_points(texts)
    flat_indices = (
        arrays.offsets_to_row_indices(offsets) * len(CharacterClass)
        + kind_table()[code_points]
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(texts) * len(CharacterClass)
    ).reshape(-1, len(CharacterClass))
    sizes = [words.counts, reduce_per_text(np.add, words.lengths) / n_words]
    ratios = [
        reduce_per_text(np.add, is_run_start) / n_words,
        reduce_per_text(np.maximum, frequencies - 1) / n_words,
        reduce_per_text(np.add, is_repeat) / n_words,
        class_counts / np.maximum(np.diff(offsets), 1)[:, None],
    ]
    return np.column_stack([*map(np.log1p, sizes), *map(np.sqrt, ratios)])


def _statistics_as_lists(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1) * len(STATISTIC_NAMES)
    return arrays.list_array(compute_document_statistics(texts).ravel(), offsets)


def _build_design_matrix(
    features: FourierFeatureMap, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    statistics = (
        batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))
    )
    return features(statistics), batch["label"].to_numpy()


def _sum_moments(examples: DataFrame, features: FourierFeatureMap) -> np.ndarray:
    """Compute the Gram matrix of the features, with the label as the last row and column."""
    size = len(features.phases) + 2

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack(_build_design_matrix(features, batch))
            moments += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.triu(moments))
        yield pa.record_batch(
            {"cell": flat_indices, "moment": moments.flat[flat_indices]}
        )

    partial_sums = examples.mapInArrow(sum_partition, "cell bigint, moment double")
    flat_indices, sums = (
        partial_sums.groupBy("cell").agg(F.sum("moment")).toArrow().columns
    )
    upper = np.zeros((size, size))
    upper.flat[flat_indices.to_numpy()] = sums.to_numpy()
    return upper + np.triu(upper, 1).T


def _compute_leave_one_out_scores(
    features: FourierFeatureMap,
    weights: np.ndarray,
    inverse: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each example's leave-one-out score, clipped to limit the number of calibration bins."""
    for batch in batches:
        design_matrix, labels = _build_design_matrix(features, batch)
        leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
        scores = (design_matrix @ weights - leverage * labels) / (1 - leverage)
        yield pa.record_batch({"score": scores.clip(-1, 2), "label": labels})
