"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance.

The covariance is aggregated on the executors. Only that matrix, whose size depends on the number of dimensions,
is collected to the driver, where `eigen` decomposes it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.core.keyed import PARTITIONS_PER_MERGE
from leadmill.llm.arrays import to_matrix, to_list_array
from leadmill.llm.documents import column, is_finite_vector, non_conflicting_columns
from leadmill.llm.eigen import compute_refined_eigenpairs


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted on `count` vectors: their `mean`, and the `components` as columns in descending order of `variances`.

    Variances indistinguishable from rounding error are set to exactly 0.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is 0."""
        return self.variances / (self.total_variance or 1)

    @property
    def projection(self) -> np.ndarray:
        """The whitening matrix for centred vectors. It maps zero-variance components to 0."""
        return self.components / np.sqrt(
            np.where(self.variances > 0, self.variances, np.inf)
        )


def fit_whitening(
    df: DataFrame, components: int | None = None, vector_col: str = "embedding"
) -> WhiteningModel:
    """Fit the top `components` (all by default) on every row. The input is scanned three times, so persist it first.

    Vectors that are null or contain a null or non-finite value are excluded. Shorter vectors are zero-padded.
    Duplicate rows count separately. Components of equal variance form an arbitrary orthogonal basis of their
    eigenspace. There are never more components than dimensions, and none for empty input.
    """
    count, mean, covariance = compute_covariance(df, vector_col)
    variances, eigenvectors = compute_refined_eigenpairs(covariance)
    variances[
        variances <= variances.max(initial=0) * len(mean) * np.finfo(float).eps
    ] = 0
    return WhiteningModel(
        count,
        mean,
        eigenvectors[:, :components],
        variances[:components],
        float(np.trace(covariance)),
    )


def whiten(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Add or replace `whitened`, with one value per component. Rows whose vector is invalid for fitting are dropped.

    Dimensions not seen during fitting are ignored. All other columns are preserved, and no shuffle is needed.
    """
    mean, projection = model.mean, model.projection

    def project(vectors: pa.Array) -> pa.Array:
        return to_list_array((to_matrix(vectors, len(mean)) - mean) @ projection)

    vector = F.slice(column(vector_col), 1, len(mean)).cast("array<double>")
    whitened = F.arrow_udf(project, "array<double>")(vector).alias("whitened")
    valid_df = df.where(is_finite_vector(column(vector_col)))
    return valid_df.select(
        *map(column, non_conflicting_columns(df, ["whitened"])), whitened
    )


def identity_error(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute deviation of the whitened covariance from identity, over components with nonzero variance."""
    _, _, covariance = compute_covariance(
        whiten(df.select(column(vector_col)), model, vector_col), "whitened"
    )
    return float(
        np.abs(covariance - np.diag(model.variances[: len(covariance)] > 0)).max(
            initial=0
        )
    )


def compute_covariance(
    df: DataFrame, vector_col: str = "embedding"
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and population covariance of the valid vectors.

    Vectors are centred before multiplication to avoid losing precision when the mean is far larger than the spread.
    """
    vectors = df.select(column(vector_col).cast("array<double>").alias("vector")).where(
        is_finite_vector("vector")
    )
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not width:
        return count, np.zeros(0), np.zeros((0, 0))
    (mean,) = (
        _sum_block_matrices(
            vectors, width, lambda block: block.sum(axis=0, keepdims=True)
        )
        / count
    )

    def compute_moments(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        return np.vstack([centred.sum(axis=0), centred.T @ centred])

    mean_correction, *second_moments = (
        _sum_block_matrices(vectors, width, compute_moments) / count
    )
    if not np.isfinite(second_moments).all():
        raise OverflowError("the covariance of these vectors exceeds double precision")
    return (
        count,
        mean + mean_correction,
        second_moments - np.outer(mean_correction, mean_correction),
    )


def _sum_block_matrices(
    vectors: DataFrame, width: int, term: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum `term` over blocks of vectors: first per partition, then per matrix row in a two-level tree aggregation."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = partition_id = None
        for batch in filter(len, batches):
            batch_sum = term(to_matrix(batch["vector"], width))
            total = batch_sum if total is None else total + batch_sum
            partition_id = batch["part"][0].as_py()
        if total is not None:
            columns = [
                np.full(len(total), partition_id),
                np.arange(len(total)),
                to_list_array(total),
            ]
            yield pa.record_batch(columns, ["part", "row", "values"])

    def merge_sums(partial_sums: pa.Table) -> pa.Table:
        partial_sums = partial_sums.sort_by("part")
        total = to_matrix(partial_sums["values"].combine_chunks(), width).sum(
            axis=0, keepdims=True
        )
        return partial_sums.select(["part", "row"])[:1].append_column(
            "values", to_list_array(total)
        )

    schema = "part LONG, row LONG, values ARRAY<DOUBLE>"
    partition_sums = vectors.withColumn("part", F.spark_partition_id()).mapInArrow(
        sum_partition, schema
    )
    grouped = partition_sums.withColumn(
        "group", F.floor(F.col("part") / PARTITIONS_PER_MERGE)
    ).groupBy("row", "group")
    total = (
        grouped.applyInArrow(merge_sums, schema)
        .groupBy("row")
        .applyInArrow(merge_sums, schema)
        .toArrow()
    )
    return to_matrix(total.sort_by("row")["values"].combine_chunks(), width)
