"""A quality classifier: regularised quadratic discriminant analysis over transformed text statistics."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.measures import measure

# Log and square-root transforms bring counts and ratios closer to the normal distribution that the model assumes.
FEATURES = {
    "length": "ln(1 + n_words)",
    "word_length": "ln((word_chars + 25) / (n_words + 5))",
    "line_length": "ln(1 + n_words / greatest(n_lines, 1))",
    "variety": "ln(2 + n_distinct_words) / ln(2 + n_words)",
    "symbols": "sqrt(n_symbols / (word_chars + 25))",
    "capitals": "sqrt(n_capitals / (word_chars + 25))",
    "non_letters": "sqrt(n_non_letters / (word_chars + 25))",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "closed_lines": "n_closed_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}
POOLING, RIDGE = 0.1, 0.1
# Variance floor for features that are constant across the training data.
MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class ClassDensity:
    """A class's Gaussian density. The whitening matrix is the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, features: Column) -> Column:
        """Return -(squared Mahalanobis distance + log-determinant) / 2, omitting the constant shared by all classes."""
        deviations = [features[i] - float(mean) for i, mean in enumerate(self.mean)]
        whitened = (
            sum(
                float(weight) * deviation
                for weight, deviation in zip(row[: i + 1], deviations)
            )
            for i, row in enumerate(self.whitening)
        )
        return (
            float(np.log(np.diag(self.whitening)).sum())
            - sum(F.pow(component, 2) for component in whitened) / 2
        )


@dataclass(frozen=True)
class Discriminant:
    """A fitted QDA model: the prior log odds of label 1, plus densities for labels 0 and 1 if both were observed."""

    prior_log_odds: float
    classes: tuple[ClassDensity, ...] = ()

    def score(self, df: DataFrame) -> DataFrame:
        """Replace `features` with the `log_odds` of label 1, its probability `score`, and the `predicted` label.

        A score of exactly 0.5 predicts label 1.
        """
        log_odds = F.lit(self.prior_log_odds)
        if self.classes:
            log_density_0, log_density_1 = (
                density.log_density(F.col("features")) for density in self.classes
            )
            log_odds += log_density_1 - log_density_0
        return (
            df.withColumn("log_odds", log_odds)
            .withColumn("score", 1 / (1 + F.exp(-F.col("log_odds"))))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
            .drop("features")
        )


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and a `features` array computed from the full text of each input row.

    Features are always finite, and null text is treated as empty. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    return measure(docs, "doc_id").select(
        "doc_id", F.array(*map(F.expr, FEATURES.values())).alias("features")
    )


def fit_discriminant(
    training_df: DataFrame, pooling: float = POOLING, ridge: float = RIDGE
) -> Discriminant:
    """Fit the model on the `features` of all rows whose `label` is 0 or 1, including duplicates.

    Per-class moments are aggregated in Spark. Each covariance is shrunk by `pooling` towards the pooled
    covariance, and by `ridge` towards the overall feature variances to keep it positive definite. If either
    class is missing, the model always returns the smoothed proportion of label 1 (0.5 for empty input).
    """
    if not (0 <= pooling <= 1 and 0 < ridge <= 1):
        raise ValueError("pooling must lie in [0, 1] and ridge in (0, 1].")
    counts, means, covariances = _compute_class_moments(training_df)
    prior_log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
    if not counts.all():
        return Discriminant(prior_log_odds)
    pooled = np.average(covariances, axis=0, weights=counts)
    between_class_variance = (
        counts.prod() / counts.sum() ** 2 * (means[1] - means[0]) ** 2
    )
    total_variance = np.diag(
        np.maximum(np.diag(pooled) + between_class_variance, MIN_VARIANCE)
    )
    shrunk = (1 - ridge) * (
        (1 - pooling) * covariances + pooling * pooled
    ) + ridge * total_variance
    return Discriminant(
        prior_log_odds,
        tuple(map(ClassDensity, means, np.linalg.inv(np.linalg.cholesky(shrunk)))),
    )


def _compute_class_moments(
    training_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row counts, feature means and covariance matrices for labels 0 and 1."""
    n_features = len(FEATURES)
    feature_cols = [F.col("features")[i] for i in range(n_features)]
    moments = (
        training_df.filter(F.col("label").isin(0, 1))
        .groupBy(F.col("label").cast("int"))
        .agg(
            F.count("*"),
            F.array(*map(F.avg, feature_cols)),
            F.array(
                *(
                    F.sum(a * b)
                    for a, b in combinations_with_replacement(feature_cols, 2)
                )
            ),
        )
    )
    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    covariances = np.zeros((2, n_features, n_features))
    rows, columns = np.triu_indices(n_features)
    for label, count, mean, product_sums in moments.collect():
        counts[label], means[label] = count, mean
        covariances[label, rows, columns] = covariances[label, columns, rows] = (
            np.divide(product_sums, count)
        )
        covariances[label] -= np.outer(mean, mean)
    return counts, means, covariances
