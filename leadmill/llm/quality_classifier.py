"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989) on text statistics."""

import operator
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.core.keyed import skew_aware_join
from leadmill.llm.documents import add_text_features, clean_binary_labels, column

# Each byte class yields one feature: the fraction of the text's bytes in that class.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>{}[]\\^~=+_",
    "non_ascii": bytes(range(0x80, 0x100)),
}

FEATURE_NAMES = (
    "words",
    "word_length",
    "line_length",
    "reused_words",
    "doubled_words",
    "reused_lines",
    *BYTE_CLASSES,
)


@dataclass(frozen=True)
class _Gaussian:
    """Per-class Gaussian: mean, Cholesky factor of the covariance, and log prior minus half the log determinant."""

    mean: np.ndarray
    factor: np.ndarray
    log_scale: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = (features - self.mean).T.copy()
        for row, coefficients in enumerate(self.factor):
            whitened[row] -= sum(
                coefficient * solved
                for coefficient, solved in zip(coefficients[:row], whitened)
            )
            whitened[row] /= coefficients[row]
        return self.log_scale - 0.5 * sum(whitened**2)


@dataclass(frozen=True)
class DiscriminantModel:
    """Class-conditional Gaussians for poor- and good-quality documents."""

    poor: _Gaussian
    good: _Gaussian

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature vector."""
        return 0.5 + 0.5 * np.tanh(
            (self.good.log_density(features) - self.poor.log_density(features)) / 2
        )


def add_document_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace `statistics`, the `FEATURE_NAMES` vector computed over each document's full text.

    Sizes are log-transformed and ratios are expressed as log-odds. All features are smoothed, so they
    stay finite for empty text. Null text is treated as empty.
    """
    class_matrix = np.array(
        [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)],
        float,
    )

    def extract_features(batch: pa.Array) -> list:
        return [[_compute_statistics(text, class_matrix) for text in batch.to_pylist()]]

    return add_text_features(
        docs, column(text_col), "statistics ARRAY<DOUBLE>", extract_features
    )


def fit_discriminant(
    features_df: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    label_col: str = "quality",
    pooling: float = 0.1,
    shrinkage: float = 0.05,
) -> DiscriminantModel:
    """Fit a binary classifier (1 = good, 0 = poor) on all labelled rows from `add_document_statistics`.

    Only per-class sums and cross-product sums are collected to the driver. Each covariance is blended
    with the pooled covariance by `pooling`, then shrunk towards the pooled diagonal by `shrinkage`, so
    the Cholesky factorisation succeeds even with few rows. If either class is missing, every score is
    the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    dim = len(FEATURE_NAMES)
    vectors_df = features_df.select(
        column(id_col).cast("long").alias("id"), "statistics"
    )
    labels_df = clean_binary_labels(labels, id_col, label_col).withColumn(
        "id", F.col("id").cast("long")
    )
    augmented = F.array_append("statistics", F.lit(1.0))
    exploded_df = skew_aware_join(vectors_df, labels_df, ["id"], "inner").select(
        "label", augmented.alias("point"), F.posexplode(augmented)
    )
    product_sums = (
        F.sum(F.col("col") * F.col("point")[index]) for index in range(dim + 1)
    )
    moments = np.zeros((2, dim + 1, dim + 1))
    for label, position, *sums in (
        exploded_df.groupBy("label", "pos").agg(*product_sums).collect()
    ):
        moments[label, position] = sums

    counts = moments[:, dim, dim]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return DiscriminantModel(
            *(_Gaussian(np.zeros(dim), np.eye(dim), prior) for prior in log_priors)
        )
    means = moments[:, dim, :dim] / counts[:, None]
    covariances = (
        moments[:, :dim, :dim] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    gaussians = []
    for mean, covariance, log_prior in zip(means, covariances, log_priors):
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        factor = np.linalg.cholesky(
            (1 - shrinkage) * blended_cov
            + np.diag(shrinkage * pooled_cov.diagonal() + 1e-4)
        )
        gaussians.append(
            _Gaussian(mean, factor, log_prior - np.log(factor.diagonal()).sum())
        )
    return DiscriminantModel(*gaussians)


def classify_quality(
    features_df: DataFrame, model: DiscriminantModel, threshold: float = 0.7
) -> DataFrame:
    """Add or replace `score` (0 to 1) and `predicted` (1 if `score` >= `threshold`, otherwise 0).

    Every row from `add_document_statistics` is scored, including empty texts, and duplicate rows get
    the same score. Scores are rounded to nine decimals to mask floating-point differences caused by
    Spark's aggregation order during fitting. Empty input returns no rows.
    """

    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(
            model.scores(
                statistics.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
            ).round(9)
        )

    scored_df = features_df.withColumn(
        "score", F.arrow_udf(score, "double")("statistics")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _compute_statistics(text: bytes, class_matrix: np.ndarray) -> np.ndarray:
    words, lines = text.split(), text.split(b"\n")
    n_words = max(len(words), 1)
    sizes = [len(words), len(text) / n_words, len(words) / len(lines)]
    n_dups = len(words) - len(set(words))
    n_adjacent_dups = sum(map(operator.eq, words, words[1:]))
    class_ratios = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ class_matrix
        / max(len(text), 1)
    )
    ratios = np.array(
        [
            n_dups / n_words,
            n_adjacent_dups / n_words,
            1 - len(set(lines)) / len(lines),
            *class_ratios,
        ]
    )
    return np.concatenate([np.log1p(sizes), np.log((ratios + 0.02) / (1.02 - ratios))])
