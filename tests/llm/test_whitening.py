"""Test whitening against NumPy's double-precision eigendecomposition of the full matrix."""

import math

import numpy as np
import pytest

from leadmill.llm import eigen, whitening
from leadmill.llm.queries import whitened_embeddings
from tests.llm.corpus import EMBEDDINGS, write_corpus
from tests.support import rows

SPECTRA = {
    "apart": np.linspace(1, 2, 40),
    "closer than single precision": [
        1,
        1 + 1e-8,
        1 + 2e-8,
        1 + 2e-8 + 1e-13,
        2,
        2 + 1e-6,
        3,
    ],
    "equal": [0, 0, 0, 1, 1, 5],
    "all equal": [7, 7, 7],
    "graded": 10.0 ** np.arange(-12, 3),
    "huge": [1e60, 2e60],
    "single": [3],
}


def matrix_with_spectrum(eigenvalues):
    eigenvectors, _ = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    matrix = eigenvectors * eigenvalues @ eigenvectors.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name):
    matrix = matrix_with_spectrum(SPECTRA[name])
    max_eigenvalue = max(SPECTRA[name])
    eigenvalues, eigenvectors = eigen.compute_refined_eigenpairs(matrix)
    assert (
        np.abs(eigenvalues - sorted(SPECTRA[name], reverse=True)).max()
        < 1e-14 * max_eigenvalue
    )
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-14 * max_eigenvalue
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() < 1e-14


def test_iterative_refinement_leaves_eigenvalue_clusters_unresolved():
    matrix = matrix_with_spectrum([1, 1 + 1e-9, 2, 3])
    eigenvectors, clusters = eigen.refine_eigenvectors(
        matrix, np.linalg.eigh(matrix.astype(np.float32))[1]
    )
    off_diagonal = np.abs(np.triu(eigenvectors.T @ matrix @ eigenvectors, 1))
    assert clusters.tolist() == [0, 0, 1, 2]
    assert off_diagonal[0, 1] > 1e-12 and off_diagonal[:, 2:].max() < 1e-14


def test_query_matches_brute_force_on_edge_cases(spark, tmp_path):
    embeddings = [*EMBEDDINGS, EMBEDDINGS[0], (500, [0.5, -0.0]), (501, [])]
    valid = [
        (i, v)
        for i, v in embeddings
        if v is not None and all(c is not None and math.isfinite(c) for c in v)
    ]
    quantized = {
        i: [math.floor(256 * float(np.float32(c))) for c in [*v, *[0] * 6][:6]]
        for i, v in valid
    }
    samples = np.unique([[len(vector), *quantized[i]] for i, vector in valid], axis=0)[
        :, 1:
    ]
    variances, axes = np.linalg.eigh(np.cov(samples.T, bias=True))
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), range(6)])

    actual = whitened_embeddings(
        spark, write_corpus(tmp_path, [], [], embeddings)
    ).collect()
    assert len(actual) == 4 * len(valid)
    for row in actual:
        x = np.array(quantized[row.vec_id])
        variance = variances[-row.component]
        axis = axes[:, -row.component]
        assert (row.n, row.deviation) == (
            len(samples),
            ((len(samples) * x - samples.sum(axis=0)) ** 2).sum(),
        )
        assert row.whitened == pytest.approx(
            (x - samples.mean(axis=0)) @ axis / variance**0.5, abs=1e-11
        )
        assert (
            row.explained == pytest.approx(variance / variances.sum(), rel=1e-12)
            and row.identity_error < 1e-13
        )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([[1.0], [1.0]], [(0, 1, 1, 0, 0.0, 0.0), (1, 1, 1, 0, 0.0, 0.0)]),
        ([[0.0], [2.0**40]], [(0, 1, 2, None, -1.0, 1.0), (1, 1, 2, None, 1.0, 1.0)]),
    ],
)
def test_zero_variance_returns_zeros_and_overflow_returns_null(
    spark, tmp_path, vectors, expected
):
    actual_df = whitened_embeddings(
        spark, write_corpus(tmp_path, [], [], list(enumerate(vectors)))
    )
    assert rows(actual_df) == [(*row, 0.0) for row in expected]


def test_preserves_precision_with_large_offset_and_linearly_dependent_dimension(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "PARTITIONS_PER_MERGE", 2)
    independent_dims = np.random.default_rng(1).integers(-9, 9, (200, 2)).astype(float)
    points = np.column_stack([independent_dims, independent_dims.sum(axis=1)])
    vectors_df = spark.createDataFrame(
        [(point,) for point in (points + 1e12).tolist()], "embedding ARRAY<DOUBLE>"
    )
    model = whitening.fit_whitening(vectors_df)
    expected = np.linalg.eigvalsh(np.cov(points.T, bias=True))[:0:-1]
    assert model.variances.tolist() == pytest.approx([*expected, 0], rel=1e-12, abs=0)
    assert whitening.identity_error(vectors_df, model) < 1e-12
