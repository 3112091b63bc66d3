"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is a Gaussian over transformed text statistics. Spark aggregates the moments of all labelled
rows, so only two small matrices are collected to the driver, and the score is a native column expression.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, explode, expr, lit, log1p, sqrt, when

from starwharf.llm.documents import temp_column_name
from starwharf.llm.text_statistics import (
    is_held_out,
    measure,
    derive_statistics,
    text_counts,
    training_rows,
)
from starwharf.sources.scratch import materialize

THRESHOLD = 0.3


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: its prior, its mean and the lower Cholesky factor of its covariance."""

    prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    @cached_property
    def whitening(self) -> np.ndarray:
        return np.linalg.inv(self.cholesky)

    def log_density(self, features_col: str) -> Column:
        """Return log(prior * density) for the array in `features_col`, up to a constant shared by both classes."""
        centred = [
            f"({features_col}[{i}] - {mean!r}D)"
            for i, mean in enumerate(self.mean.tolist())
        ]
        whitened = [
            " + ".join(
                f"{weight!r}D * {value}" for weight, value in zip(row[: i + 1], centred)
            )
            for i, row in enumerate(self.whitening.tolist())
        ]
        mahalanobis = expr(" + ".join(f"pow({value}, 2)" for value in whitened))
        return (
            float(np.log(self.prior) - np.log(np.diag(self.cholesky)).sum())
            - mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityClassifier:
    poor: Gaussian
    good: Gaussian

    def with_score(self, df: DataFrame, counts: Column, output_col: str) -> DataFrame:
        """Add `output_col`, the probability that a text is good given its counts. Texts with no words score 0."""
        features_col = temp_column_name()
        log_odds = self.good.log_density(features_col) - self.poor.log_density(
            features_col
        )
        score = when(col(features_col)[0] > 0, 1 / (1 + exp(-log_odds))).otherwise(0.0)
        # The explode stops predicate pushdown from inlining the features into every term of the score.
        features_df = df.withColumn(
            features_col, explode(array(array(*_build_features(counts))))
        )
        return features_df.withColumn(output_col, score).drop(features_col)


def fit_classifier(
    training_df: DataFrame, pooling: float = 0.05, ridge: float = 0.02
) -> QualityClassifier:
    """Fit the classifier on all (counts, quality) rows.

    Each class covariance is shrunk by `pooling` towards the pooled covariance, and then by `ridge` towards
    the pooled diagonal. A class with few rows gets more shrinkage. If either class has no rows, the classes
    cannot be distinguished and every text with at least one word scores 0.5.
    """
    class_counts, means, covariances = _class_moments(training_df)
    n_features = means.shape[1]
    if not class_counts.all():
        return QualityClassifier(
            *[Gaussian(0.5, np.zeros(n_features), np.eye(n_features))] * 2
        )
    pooled = np.average(covariances, axis=0, weights=class_counts)
    variances = np.diag(np.diag(pooled) + 1e-3)

    def fit_gaussian(label: int) -> Gaussian:
        shrinkage = max(pooling, n_features / (n_features + class_counts[label]))
        shrunk_cov = (1 - ridge) * (
            (1 - shrinkage) * covariances[label] + shrinkage * pooled
        ) + ridge * variances
        return Gaussian(
            class_counts[label] / class_counts.sum(),
            means[label],
            np.linalg.cholesky(shrunk_cov),
        )

    return QualityClassifier(fit_gaussian(0), fit_gaussian(1))


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Train on the labels that are not held out and return (doc_id, held_out, score, predicted) for every row.

    The score depends only on the text, so duplicate rows and null ids are scored normally. Null and empty
    texts score 0. A score equal to the threshold is predicted good. Long texts are not truncated, other
    columns are ignored, and empty input returns an empty result.
    """
    counts_df = materialize(measure(docs))
    scored_df = fit_classifier(training_rows(counts_df, labels)).with_score(
        counts_df, col("counts"), "score"
    )
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def keep_good_documents(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows that `score_quality` predicts good, preserving all columns. No text is shuffled."""
    classifier = fit_classifier(training_rows(measure(docs), labels))
    score_col = temp_column_name()
    scored_df = classifier.with_score(docs, text_counts(docs.sparkSession), score_col)
    return scored_df.filter(col(score_col) >= threshold).drop(score_col)


def _build_features(counts: Column) -> list[Column]:
    """Apply sqrt to ratios and log1p to sizes to make them more Gaussian. The first feature is the word count."""
    return [
        (sqrt if name.endswith("_share") else log1p)(value)
        for name, value in derive_statistics(counts).items()
    ]


def _class_moments(training_df: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each class's row count, mean and covariance from the Gram matrix of (1, features)."""
    terms = [lit(1.0), *_build_features(col("counts"))]
    row_idx, col_idx = np.triu_indices(len(terms))
    sums = expr(
        f"array({', '.join(f'sum(x{i} * x{j})' for i, j in zip(row_idx, col_idx))})"
    )
    terms_df = training_df.select(
        "quality", *(term.alias(f"x{idx}") for idx, term in enumerate(terms))
    )
    gram = np.zeros((2, len(terms), len(terms)))
    for label, values in terms_df.groupBy("quality").agg(sums).collect():
        gram[label, row_idx, col_idx] = gram[label, col_idx, row_idx] = values
    class_counts = gram[:, 0, 0]
    moments = gram / np.maximum(class_counts, 1)[:, None, None]
    means = moments[:, 0, 1:]
    return (
        class_counts,
        means,
        moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :],
    )
