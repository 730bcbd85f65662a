"""A quality classifier: regularized quadratic discriminant analysis (Friedman, 1989) over document statistics.

Each class is a Gaussian over logarithms and log-odds of a text's counts. Spark aggregates the moments of all labeled
documents, so only a few hundred values are collected to the client, and scoring is one arithmetic expression in the JVM.
"""

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlink.functions.expressions import aliased_columns
from spendlink.llm.text_statistics import with_text_statistics
from spendlink.operators.joins import lookup_join
from spendlink.sources.checkpoints import checkpoint


def _smoothed_log_odds(numerator: str, denominator: str) -> str:
    """Return SQL for the log-odds of a ratio, smoothed so that a ratio of 0 has the same value at any text length."""
    ratio = f"({numerator}) / greatest({denominator}, 1)"
    return f"ln(({ratio} + 0.01D) / (1.01D - {ratio}))"


FEATURES = {
    "size": "ln(1 + n_words)",
    "word_length": "ln((1 + word_chars) / (1 + n_words))",
    "line_length": "ln((1 + n_words) / (1 + n_lines))",
    "short_words": _smoothed_log_odds("n_short_words", "n_words"),
    "distinct_words": _smoothed_log_odds("n_distinct_words", "n_words"),
    "stutters": _smoothed_log_odds("n_stutters", "n_words"),
    "repeated_words": _smoothed_log_odds("n_repeat_words", "n_words"),
    "repeated_lines": _smoothed_log_odds("n_dup_lines", "n_lines"),
    "symbols": _smoothed_log_odds("n_symbols", "word_chars"),
    "capitals": _smoothed_log_odds("n_capitals", "word_chars"),
    "digits": _smoothed_log_odds("n_digits", "word_chars"),
    "stops": _smoothed_log_odds("n_stops", "word_chars"),
    "commas": _smoothed_log_odds("n_commas", "word_chars"),
}
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Shrinkage:
    """Weights for shrinking each class covariance toward the pooled covariance, and then toward the pooled diagonal."""

    to_pooled: float = 0.1
    to_diagonal: float = 0.1


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitening`` is the inverse Cholesky factor of its covariance, computed at fit time."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, num_examples: float
    ) -> "Gaussian":
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            math.log(num_examples) - float(np.log(np.diag(cholesky)).sum()),
        )

    def log_density(self) -> str:
        """Return SQL for log(prior * density) up to a constant: ``log_weight`` minus half the squared Mahalanobis distance."""
        squared_terms = []
        for num_terms, (row, center) in enumerate(
            zip(self.whitening, self.whitening @ self.mean), 1
        ):
            whitened = " + ".join(
                f"{float(weight)}D * {name}"
                for weight, name in zip(row[:num_terms], FEATURES)
            )
            squared_terms.append(f"pow({whitened} - ({float(center)}D), 2)")
        return f"({self.log_weight}D - ({' + '.join(squared_terms)}) / 2)"


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian

    def score(self, features: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``score`` (probability of label 1), ``predicted`` (score >= 0.5) and ``log_odds``."""
        log_odds = f"{self.good.log_density()} - {self.bad.log_density()} AS log_odds"
        scored = features.selectExpr("doc_id", log_odds).withColumn(
            "score", expr("1 / (1 + exp(-log_odds))")
        )
        return scored.selectExpr(
            "doc_id", "score", "int(score >= 0.5) AS predicted", "log_odds"
        )


def classify_quality(
    docs: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> DataFrame:
    """Fit a model to ``labels`` (``doc_id``, ``label``) and score every row of ``docs`` using only its text.

    Null text is scored as empty text. See ``fit_quality_model`` for missing and conflicting labels.
    """
    features = checkpoint(extract_document_features(docs))
    return fit_quality_model(features, labels, shrinkage).score(features)


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the ``FEATURES`` computed over its full text."""
    return with_text_statistics(docs.select("doc_id", "text")).select(
        "doc_id", *aliased_columns(**FEATURES)
    )


def fit_quality_model(
    features: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> QualityModel:
    """Fit one Gaussian per class using all labeled documents.

    Labels other than 0 and 1 are ignored. Conflicting labels are resolved by majority vote, and tied documents are dropped.
    If either class has no examples, every document is scored with the Laplace-smoothed prior of label 1.
    """
    votes = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(share="avg(label)"))
    )
    majority_labels = votes.filter("share != 0.5").selectExpr(
        "doc_id", "int(share > 0.5) AS label"
    )
    moments = _second_moments(
        lookup_join(features, majority_labels, ["doc_id"], "inner", rescan=True)
    )
    counts = moments[:, 0, 0]
    if not counts.all():
        return QualityModel(
            *(
                Gaussian.of(np.zeros(len(FEATURES)), np.eye(len(FEATURES)), n + 1)
                for n in counts
            )
        )

    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled = np.average(covariances, axis=0, weights=counts)
    covariances += shrinkage.to_pooled * (pooled - covariances)
    covariances += shrinkage.to_diagonal * (np.diag(np.diag(pooled)) - covariances)
    covariances += _MIN_VARIANCE * np.eye(len(FEATURES))
    return QualityModel(*map(Gaussian.of, means, covariances, counts))


def _second_moments(examples: DataFrame) -> np.ndarray:
    """Return the sum of the outer products of the (1, features) vectors for each label."""
    terms = ["1D", *FEATURES]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    products_sql = ", ".join(f"{terms[i]} * {terms[j]}" for i, j in index_pairs)
    products = examples.selectExpr(
        "label", f"posexplode(array({products_sql})) AS (cell, product)"
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for label, cell, total in (
        products.groupBy("label", "cell").sum("product").collect()
    ):
        i, j = index_pairs[cell]
        moments[label, i, j] = moments[label, j, i] = total
    return moments
