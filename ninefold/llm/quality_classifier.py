"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian over log- and square-root-transformed text statistics. Its covariance is shrunk
towards the pooled covariance and then towards the features' overall variances (Friedman, "Regularized
Discriminant Analysis", 1989). Spark aggregates the moments and computes the scores; no text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ninefold.llm import text_counts as counts
from ninefold.llm.labels import sample_labelled_texts
from ninefold.llm.texts import (
    temp_column_name,
    sanitized_text,
    with_column_evaluated_once,
)

MIN_QUALITY_SCORE = 0.7

# Keeps the covariance invertible when a feature is constant across all labelled documents.
_VARIANCE_FLOOR = 1e-4


@dataclass(frozen=True)
class GaussianClass:
    """A class's ``mean``, the inverse of its covariance's Cholesky factor, and its weighted log density at the mean."""

    mean: np.ndarray
    whitening: np.ndarray
    log_peak: float

    @classmethod
    def of(
        cls, prior: float, mean: np.ndarray, covariance: np.ndarray
    ) -> GaussianClass:
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            float(np.log(prior) - np.log(np.diag(cholesky_factor)).sum()),
        )

    def log_density(self, features: Column) -> Column:
        """Return log(prior * density), up to an additive constant shared by all classes."""
        centred = [features[i] - mean for i, mean in enumerate(self.mean.tolist())]
        whitened = [
            sum(value * weight for value, weight in zip(centred, row[: i + 1]))
            for i, row in enumerate(self.whitening.tolist())
        ]
        return self.log_peak - sum(value**2 for value in whitened) / 2


@dataclass(frozen=True)
class QualityModel:
    """The fitted Gaussian for each class, or None for a class with no training examples."""

    bad: GaussianClass | None
    good: GaussianClass | None


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.2,
    shrinkage: float = 0.05,
    max_labels: int = 200_000,
) -> QualityModel:
    """Fit both classes on the documents labelled in ``labels.quality``, or on a sample of ``max_labels`` of them.

    ``pooling`` is the weight of the pooled covariance and ``shrinkage`` is the weight of the diagonal. Null
    and conflicting labels are ignored. Documents are not deduplicated, so every occurrence counts.
    """
    examples = with_features(
        sample_labelled_texts(docs, labels, "quality", max_labels), "features"
    )
    # With a leading 1, the summed outer products contain the count, the sums and the sums of products.
    augmented = examples.select("label", F.array_prepend("features", 1.0).alias("x"))
    products = augmented.selectExpr(
        "label", "posexplode(flatten(transform(x, a -> transform(x, b -> a * b))))"
    )
    sums = (
        products.groupBy("label", "pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
        .sort_by("pos")
        .to_pandas()
    )
    moments = {
        label: _to_square_matrix(group.total.to_numpy())
        for label, group in sums.groupby("label")
    }
    if not moments:
        return QualityModel(None, None)

    total_count, _, overall_cov = _mean_and_covariance(sum(moments.values()))
    class_stats = {
        label: _mean_and_covariance(matrix) for label, matrix in moments.items()
    }
    pooled_cov = (
        sum(count * covariance for count, _, covariance in class_stats.values())
        / total_count
    )
    classes = {}
    for label, (count, mean, covariance) in class_stats.items():
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        shrunk_cov = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * np.diag(overall_cov) + _VARIANCE_FLOOR
        )
        classes[label] = GaussianClass.of(count / total_count, mean, shrunk_cov)
    return QualityModel(bad=classes.get(0), good=classes.get(1))


def with_quality_score(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each document is good, based only on its text. Null text is scored as empty text.

    Every score is 1 if the model was trained without bad examples, and 0 if it was trained only on bad examples.
    """
    if model.bad is None or model.good is None:
        return docs.withColumn(output_col, F.lit(float(model.bad is None)))
    features = F.col(output_col)
    log_odds = model.good.log_density(features) - model.bad.log_density(features)
    return with_features(docs, output_col).withColumn(
        output_col, 1 / (1 + F.exp(-log_odds))
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    score_col = temp_column_name(docs)
    return (
        with_quality_score(docs, model, score_col)
        .where(F.col(score_col) >= min_score)
        .drop(score_col)
    )


def with_features(docs: DataFrame, output_col: str) -> DataFrame:
    """Add an array of text statistics, each transformed to be roughly normally distributed within a class."""
    text = sanitized_text()
    parts = F.struct(
        text.alias("text"),
        counts.extract_words(text).alias("words"),
        counts.extract_lines(text).alias("lines"),
    )
    text, words, lines = (
        F.col(output_col)[field] for field in ("text", "words", "lines")
    )
    # Additive smoothing: add one line of plain prose to the counts to stabilise the ratios of short and empty texts.
    n_words = F.size(words) + 10
    n_lines = F.size(lines) + 1
    n_chars = F.length(text) + 60
    features = F.array(
        F.log(n_words),
        F.log(n_chars / n_words),
        F.log(n_words / n_lines),
        F.log(1 - counts.count_duplicates(words) / n_words),
        F.sqrt(counts.count_duplicates(lines) / n_lines),
        F.sqrt(counts.count_characters(text, counts.SYMBOL_PATTERN) / n_chars),
        F.sqrt(counts.count_characters(text, counts.UPPERCASE_PATTERN) / n_chars),
        F.sqrt(counts.count_characters(text, counts.EXCLAMATION_PATTERN) / n_chars),
    )
    return with_column_evaluated_once(
        with_column_evaluated_once(docs, output_col, parts), output_col, features
    )


def _to_square_matrix(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, int(np.sqrt(len(values))))


def _mean_and_covariance(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the count, mean and covariance from the summed outer products of vectors with a leading 1."""
    count = moments[0, 0]
    mean = moments[0, 1:] / count
    return count, mean, moments[1:, 1:] / count - np.outer(mean, mean)
