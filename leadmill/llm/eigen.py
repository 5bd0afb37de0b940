"""Symmetric eigendecomposition, solved in single precision and refined to double using matrix products.

Implements Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition" (2018),
with the subproblem solves from part II, "clustered eigenvalues" (2019).
"""

import numpy as np

MAX_ITERATIONS = 20

# Eigenvalues are treated as distinct only if their gap exceeds this multiple of their error bound.
_SEPARATION_FACTOR = 10


def compute_refined_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and unit eigenvectors as columns, each with its largest-magnitude entry positive."""
    vectors = _solve_eigenvectors(
        matrix, np.finfo(float).eps * np.abs(matrix).max(initial=0)
    )
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    signs = np.where(
        vectors.max(axis=0, initial=0) >= -vectors.min(axis=0, initial=0), 1, -1
    )
    order = np.argsort(-values, kind="stable")
    return values[order], (vectors * signs)[:, order]


def _solve_eigenvectors(matrix: np.ndarray, tolerance: float) -> np.ndarray:
    """Return the eigenvectors in arbitrary order, treating eigenvalues within `tolerance` as equal.

    For a cluster of close eigenvalues, refinement finds the invariant subspace but not the individual eigenvectors.
    Projecting onto that subspace and shifting by their mean separates them again, so each cluster is solved recursively.
    """
    identity = np.eye(len(matrix))
    shifted = (matrix + matrix.T) / 2 - np.trace(matrix) / max(
        len(matrix), 1
    ) * identity
    if (scale := np.abs(shifted).max(initial=0)) <= tolerance:
        return identity
    _, initial_vectors = np.linalg.eigh((shifted / scale).astype(np.float32))
    vectors, clusters = refine_eigenvectors(shifted / scale, initial_vectors)
    for cluster in np.flatnonzero(np.bincount(clusters) > 1):
        basis = vectors[:, clusters == cluster]
        vectors[:, clusters == cluster] = basis @ _solve_eigenvectors(
            basis.T @ shifted @ basis, tolerance
        )
    return vectors


def refine_eigenvectors(
    matrix: np.ndarray, initial_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refine eigenvectors given in ascending eigenvalue order, and return them with their cluster labels."""
    vectors = initial_vectors.astype(float)
    clusters = None
    prev_step_size = np.inf
    for _ in range(MAX_ITERATIONS):
        residual = np.eye(len(matrix)) - vectors.T @ vectors
        projected = vectors.T @ matrix @ vectors
        # Symmetrize, or a small eigenvalue gap would amplify rounding asymmetry into a loss of orthogonality.
        residual = (residual + residual.T) / 2
        projected = (projected + projected.T) / 2
        values = np.diag(projected) / (1 - np.diag(residual))
        if clusters is None:
            error = 2 * (
                np.linalg.norm(projected - np.diag(values))
                + np.abs(values).max() * np.linalg.norm(residual)
            )
            gaps = np.diff(values)
            clusters = np.cumsum(
                [False, *((gaps > _SEPARATION_FACTOR * error) | (gaps == gaps.max()))]
            )
        separated = clusters[:, None] != clusters
        correction = np.divide(
            projected + values * residual,
            values - values[:, None],
            out=residual / 2,
            where=separated,
        )
        vectors += vectors @ correction
        if (
            step_size := np.abs(correction).max()
        ) >= prev_step_size or step_size <= np.finfo(float).eps:
            break
        prev_step_size = step_size
    return vectors, clusters
