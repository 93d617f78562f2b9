"""Document quality classifier using regularised quadratic discriminant analysis (QDA).

Each class is modelled as a Gaussian over transformed text statistics. Spark aggregates the moments
of all labelled documents, so only two small matrices are collected to the driver for factorisation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.text_statistics import (
    COMMON_WORDS,
    TextStatistics,
    compute_text_statistics,
)
from earshot.llm.texts import Vocabulary, list_array, map_texts
from earshot.plans.scratch import materialize

CHAR_RATIO_CLASSES = (
    "upper",
    "digit",
    "punctuation",
    "emphasis",
    "markup",
    "symbol",
    "control",
)
# Added to every variance so a constant training feature cannot make the covariance singular.
VARIANCE_FLOOR = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """Per-class Gaussian: mean, inverse Cholesky factor of the covariance, and log constant."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        """Build a Gaussian, factorising ``covariance`` once for reuse during scoring."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(axis=1)
        return self.log_weight - mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    """QDA model for labels 0 and 1. Falls back to the prior if either class has no examples."""

    prior: float
    classes: tuple[Gaussian, Gaussian] | None = None

    def score(self, features: Column) -> Column:
        """Return the posterior probability of label 1 from the difference in log-densities."""
        if self.classes is None:
            return F.lit(self.prior)
        negative, positive = self.classes

        @F.arrow_udf("double")
        def posterior(rows: pa.Array) -> pa.Array:
            matrix = rows.flatten().to_numpy().reshape(len(rows), len(positive.mean))
            log_odds = positive.log_density(matrix) - negative.log_density(matrix)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return posterior(features)


def document_features(text: Column | str) -> Column:
    """Build approximately normal features: log-scaled sizes and arcsine square roots of ratios."""
    vocabulary = Vocabulary(COMMON_WORDS)

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = _transform_stats(compute_text_statistics(texts, vocabulary))
        return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())

    return map_texts(extract_features, "array<double>", text)


def fit_discriminant(
    training_df: DataFrame, pooling: float = 0.05, shrinkage: float = 0.1
) -> Discriminant:
    """Fit a QDA model on the ``features`` of all rows whose ``label`` is 0 or 1.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards its
    own diagonal by ``shrinkage`` (based on Friedman, 1989). Priors are Laplace-smoothed.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("Pooling and shrinkage must lie between 0 and 1.")
    moment_rows = (
        training_df.filter(F.col("label").isin(0, 1))
        .select(F.col("label").cast("long"), "features")
        .mapInArrow(_compute_moments, "label long, cell long, total double")
        .groupBy("label", "cell")
        .agg(F.sum("total").alias("total"))
        .collect()
    )
    if not moment_rows:
        return Discriminant(0.5)
    dim = round((len(moment_rows) / 2) ** 0.5)
    moments = np.array([row.total for row in sorted(moment_rows)]).reshape(2, dim, dim)
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return Discriminant(float(priors[1]))

    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled = np.average(covariances, axis=0, weights=counts)

    def build_gaussian(label: int) -> Gaussian:
        blended = (1 - pooling) * covariances[label] + pooling * pooled
        diagonal = np.diag(shrinkage * np.diag(blended) + VARIANCE_FLOOR)
        return Gaussian.of(
            means[label], (1 - shrinkage) * blended + diagonal, priors[label]
        )

    return Discriminant(float(priors[1]), (build_gaussian(0), build_gaussian(1)))


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.1,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and compute a quality score for each document.

    Returns ``doc_id`` and ``score`` for every row. Scores depend only on the text, which is read
    once without truncation; null text is scored as an empty string. Duplicate rows get the same
    score and each counts as a training example. Labels are deduplicated, and those that are null,
    not 0 or 1, or match no document are ignored. If either class has no examples, all rows get the
    smoothed prior of label 1. Other columns are ignored, and empty input gives empty output.
    """
    features = materialize(
        documents.select("doc_id", document_features("text").alias("features"))
    )
    training_df = features.join(labels.select("doc_id", "label").distinct(), "doc_id")
    model = fit_discriminant(training_df, pooling, shrinkage)
    return features.select("doc_id", model.score(F.col("features")).alias("score"))


def _transform_stats(stats: TextStatistics) -> np.ndarray:
    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / np.maximum(total, 1)))

    n_chars = stats.characters.sum(axis=1)
    n_terms = stats.common_words.sum(axis=1)
    return np.column_stack(
        [
            np.log1p(stats.n_words),
            1 / np.sqrt(1 + stats.n_words),
            np.log1p(stats.word_chars() / np.maximum(stats.n_words, 1)),
            np.log1p(stats.n_words / np.maximum(stats.n_lines, 1)),
            arcsine_ratio(stats.n_dup_lines, stats.n_lines),
            arcsine_ratio(stats.n_repeat_words, stats.n_words),
            arcsine_ratio(n_terms - stats.common_words[:, -1], n_terms),
            *(
                arcsine_ratio(stats.of_class(name), n_chars)
                for name in CHAR_RATIO_CLASSES
            ),
        ]
    )


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield flattened X'X per batch and label; X is the features with a leading column of ones."""
    for batch in batches:
        features = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
        design_matrix = np.column_stack([np.ones(len(batch)), features])
        for label in (0, 1):
            class_rows = design_matrix[batch["label"].to_numpy() == label]
            totals = (class_rows.T @ class_rows).ravel()
            columns = {"cell": np.arange(len(totals)), "total": totals}
            yield pa.record_batch({"label": np.full(len(totals), label), **columns})
