import random

import numpy as np
import pyarrow as pa
import pytest

from chopcast.llm.documents import get_labelled_texts
from chopcast.llm.quality import (
    FourierFeatureMap,
    QualityFitConfig,
    compute_document_statistics,
    fit_quality_model,
    fit_isotonic_regression,
)
from chopcast.session import create_small_df
from tests.llm import support
from tests.llm.support import make_docs, generate_text
from tests.support import assert_rows_equal, collect_column, to_sorted_rows

# Synthetic corruptions used to generate low-quality documents.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "@@ "),
    lambda text: " ".join(text.split()[:3] * 40),
]
N_TRAINING = 300


def make_labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def corpus():
    rng, rows = random.Random(15), []
    for doc_id in range(400):
        text = generate_text(
            rng, rng.randint(20, 300), rng.choice(list(support.SYLLABLES))
        )
        is_good = rng.random() < 0.75
        rows.append(
            (
                doc_id,
                text if is_good else rng.choice(TEXT_CORRUPTIONS)(text),
                int(is_good),
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark, corpus):
    docs = support.with_conflicting_columns(
        make_docs(spark, [row[:2] for row in corpus])
    )
    return fit_quality_model(
        docs, make_labels(spark, [row[::2] for row in corpus[:N_TRAINING]])
    )


def test_classifies_held_out_documents_correctly(spark, corpus, model):
    scored_df = model.score(make_docs(spark, [row[:2] for row in corpus[N_TRAINING:]]))
    assert collect_column(scored_df, "predicted", "doc_id") == [
        row[2] for row in corpus[N_TRAINING:]
    ]


def test_aggregated_normal_equations_give_ridge_solution(corpus, model):
    _, texts, labels = zip(*corpus[:N_TRAINING])
    design_matrix = model.features(compute_document_statistics(pa.array(texts)))
    gradient = (
        design_matrix.T @ (design_matrix @ model.weights - labels)
        + QualityFitConfig().ridge * model.weights
    )
    np.testing.assert_allclose(gradient, 0, atol=1e-8)


def test_features_approximate_gaussian_kernel():
    points = np.random.default_rng(16).normal(size=(20, 3))
    config = QualityFitConfig(n_features=20_000, bandwidth=2.0)
    fourier_features = FourierFeatureMap.draw(
        points.min(0), points.max(0), np.ones(3), config
    )(points)[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        fourier_features @ fourier_features.T, np.exp(-squared_distances / 8), atol=0.03
    )


def test_isotonic_regression_pools_by_weight():
    assert fit_isotonic_regression([0, 2, 0, 1, 3], [1, 2, 3, 5, 4]) == [
        0,
        0.3,
        0.3,
        0.3,
        0.75,
    ]


def test_statistics_are_independent_of_batching():
    texts = ["a b a b a b", "", "a b", "a b a", *support.EDGE_CASE_TEXTS[1:]]
    unbatched_stats = [
        compute_document_statistics(pa.array([text]))[0] for text in texts
    ]
    np.testing.assert_array_equal(
        compute_document_statistics(pa.array(texts)), unbatched_stats
    )


def test_scores_edge_case_rows_and_rejects_texts_without_words(spark, model):
    rows = [
        *support.make_edge_case_rows(0),
        (50, generate_text(random.Random(17), 200_000)),
    ]
    docs = support.with_conflicting_columns(make_docs(spark, rows))
    scored_rows = model.score(docs).collect()
    support.assert_other_columns_preserved(scored_rows, "score")
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.score for row in scored_rows if not support.split_words(row.text)] == [
        0,
        0,
        0,
    ]

    filtered_df = model.keep_good(docs)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [(row.doc_id,) for row in scored_rows if row.score >= 0.7],
    )
    assert model.score(docs.limit(0)).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 1), ([(1, 0)], 0)])
def test_fit_handles_empty_and_single_class_labels(spark, labels, score):
    docs = make_docs(spark, [(1, "some words"), (2, "other words")])
    scored_df = fit_quality_model(docs, make_labels(spark, labels)).score(docs)
    assert collect_column(scored_df, "score", "doc_id") == [score, score]


def test_ignores_invalid_labels_and_limits_sample_size(spark):
    docs = make_docs(spark, [(None, "none"), *[(n, str(n)) for n in range(500)]])
    edge_case_labels = make_labels(
        spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 1), (5, 0)]
    )
    assert_rows_equal(
        get_labelled_texts(docs, edge_case_labels, "quality"), [("1", 1), ("5", 0)]
    )

    labels = make_labels(spark, [(n, n % 2) for n in range(500)])
    sample = to_sorted_rows(get_labelled_texts(docs, labels, "quality", max_labels=20))
    assert len(sample) == 20
    assert_rows_equal(
        get_labelled_texts(docs, labels.repartition(3), "quality", max_labels=20),
        sample,
    )
