"""Tests for the quality classifier's kernel approximation, ridge regression and calibration."""

import random

import numpy as np
import pyarrow as pa
import pytest

from bedwave.llm.quality import (
    FourierFeatureMap,
    QualityTrainingConfig,
    document_statistics,
    fit_quality,
    fit_isotonic,
    score_quality,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_texts,
    make_prose,
    table,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_labelled_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    """Return texts and quality labels, with every third text corrupted and labelled 0."""
    rng = random.Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "#% "),
        lambda text: text[:20] * 30,
    ]
    texts = [make_prose(rng, rng.randint(3, 40)) for _ in range(count)]
    texts[::3] = [rng.choice(corruptions)(text) for text in texts[::3]]
    return texts, [int(i % 3 > 0) for i in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts(1, 300)
    return fit_quality(
        documents(spark, texts), table(spark, enumerate(labels), LABELS_SCHEMA)
    )


def test_classifies_held_out_documents(spark, model):
    texts, labels = make_labelled_texts(2, 200)
    scored = collect_by_id(score_quality(documents(spark, texts), model))
    assert (
        sum((scored[i]["score"] >= 0.5) == label for i, label in enumerate(labels))
        >= 198
    )
    scores = [
        row["score"]
        for row in sorted(scored.values(), key=lambda row: row["ridge_score"])
    ]
    assert scores == sorted(scores) and 0 <= scores[0] < scores[-1] <= 1


def test_coefficients_satisfy_ridge_normal_equations(model):
    texts, labels = make_labelled_texts(1, 300)
    features = model.features(document_statistics(pa.array(texts)))
    neg_gradient = features.T @ (labels - features @ model.coefficients)
    assert neg_gradient == pytest.approx(
        QualityTrainingConfig().ridge * model.coefficients, abs=1e-8
    )


def test_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(8, 3))
    features = FourierFeatureMap(np.zeros(3), rng.normal(size=(3, 20_000)))(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert features @ features.T - 1 == pytest.approx(kernel, abs=0.03)


def test_isotonic_calibration_pools_adjacent_violators():
    scores, rates = fit_isotonic(
        np.arange(4.0), np.array([0, 2, 0, 3]), np.array([1, 2, 2, 3])
    )
    assert (scores.tolist(), rates.tolist()) == ([0, 1, 2, 3], [0, 0.5, 0.5, 1])


def test_statistics_are_independent_of_batching():
    texts = [*make_edge_case_texts(), "echo", "echo echo"]
    unbatched_stats = [
        document_statistics(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert document_statistics(pa.array(texts)) == pytest.approx(
        np.array(unbatched_stats)
    )
    assert not np.any(unbatched_stats[:2])


def test_scores_default_to_half_without_labels(spark):
    docs = documents(spark, ["Some text.", None])
    model = fit_quality(docs, table(spark, [(0, None)], LABELS_SCHEMA))
    assert [row["score"] for row in score_quality(docs, model).collect()] == [0.5, 0.5]
