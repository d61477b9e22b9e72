"""Tests for the Gaussian discriminant classifier: parity with the textbook formula and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from ninefold.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    with_features,
    with_quality_score,
)
from ninefold.llm.queries import quality_scores
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_quality_model(docs, labels, pooling=0.2, shrinkage=0.3)


def test_scores_match_regularized_gaussian_posterior(docs, labels, model):
    pdf = (
        with_features(with_quality_score(docs, model), "x")
        .join(labels, "doc_id")
        .toPandas()
    )
    x, y = np.stack(pdf.x), pdf.quality.to_numpy()
    class_covs = [np.cov(x[y == label].T, bias=True) for label in (0, 1)]
    pooled_cov = (1 - y.mean()) * class_covs[0] + y.mean() * class_covs[1]

    def log_density(label: int) -> np.ndarray:
        covariance = 0.7 * (0.8 * class_covs[label] + 0.2 * pooled_cov) + np.diag(
            0.3 * x.var(axis=0) + 1e-4
        )
        centred = x - x[y == label].mean(axis=0)
        mahalanobis = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        return (
            np.log(np.mean(y == label))
            - (np.linalg.slogdet(covariance)[1] + mahalanobis) / 2
        )

    assert pdf.score.to_numpy() == pytest.approx(
        1 / (1 + np.exp(log_density(0) - log_density(1))), abs=1e-8
    )


def test_accuracy_on_held_out_documents(spark, medium_data, labels):
    pdf = (
        quality_scores(spark, medium_data)
        .join(labels, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (pdf.predicted == (pdf.score >= 0.7)).all()
    assert (pdf.predicted == pdf.quality).groupby(pdf.quality).mean().min() > 0.95


def test_scores_edge_case_rows_and_preserves_columns(odd_docs, model):
    scored_rows = with_quality_score(odd_docs, model, "own").collect()
    score_by_id = {row.doc_id: row.own for row in scored_rows}
    assert (
        len(scored_rows) == len(EDGE_CASE_ROWS)
        and all(0 <= row.own <= 1 for row in scored_rows)
        and score_by_id[1] == score_by_id[2]
    )
    assert_same_rows(
        filter_by_quality(odd_docs, model),
        [row[:-1] for row in scored_rows if row.own >= 0.7],
    )


def test_filter_splits_each_text_once_without_shuffle(docs, model):
    plan = get_physical_plan(filter_by_quality(docs, model))
    assert plan.count("split(") == 1 and "Exchange" not in plan


def test_class_without_training_examples_is_never_predicted(docs, no_docs, labels):
    for train_df, label_filter, expected_score in (
        (no_docs, "true", 1.0),
        (docs, "quality = 1", 1.0),
        (docs, "quality = 0", 0.0),
    ):
        model = fit_quality_model(train_df, labels.where(label_filter), max_labels=1)
        assert_same_rows(
            with_quality_score(docs, model).select("score").distinct(),
            [(expected_score,)],
        )
