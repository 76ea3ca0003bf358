"""Mixed-precision eigendecomposition of symmetric matrices.

All decompositions run in single precision. The eigenvectors are then refined with double-precision
matrix products, doubling the number of correct digits per iteration (Ogita and Aishima, "Iterative
refinement for symmetric eigenvalue decomposition", parts I and II, 2018 and 2019).
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# Eigenvalues form a cluster unless their gap exceeds their error by this factor.
_SAFETY_FACTOR = 16
_MAX_ITERATIONS = 12


def refined_eigh(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and their unit eigenvectors as columns, in double precision.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary
    orthonormal basis.
    """
    vectors = _solve_eigenvectors(matrix, noise=_EPSILON * np.linalg.norm(matrix))
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    order = np.argsort(-values, kind="stable")
    return values[order], (vectors * signs)[:, order]


def _solve_eigenvectors(matrix: np.ndarray, noise: float) -> np.ndarray:
    """Compute the eigenvectors of a matrix whose entries have absolute error `noise`.

    Shifting and scaling preserve the eigenvectors and let single precision resolve a cluster.
    """
    size = len(matrix)
    shifted = matrix - np.trace(matrix) / size * np.eye(size)
    if not (scale := np.abs(shifted).max()) > noise:
        return np.eye(size)
    scaled = shifted / scale
    vectors = np.linalg.eigh(scaled.astype(np.float32)).eigenvectors.astype(np.float64)
    noise = max(noise / scale, _EPSILON * np.linalg.norm(scaled))
    for _ in range(_MAX_ITERATIONS):
        vectors, error = refine_eigenvectors(scaled, vectors, noise)
        if error <= _SAFETY_FACTOR * size * _EPSILON:
            return vectors
    raise ArithmeticError("The eigenvectors do not converge")


def refine_eigenvectors(
    matrix: np.ndarray, vectors: np.ndarray, noise: float
) -> tuple[np.ndarray, float]:
    """Run one iteration and return the refined vectors and the input vectors' relative error."""
    residual = np.eye(len(matrix)) - vectors.T @ vectors
    rotated = _congruence_transform(matrix, vectors)
    values = np.diag(rotated) / (1 - np.diag(residual))
    spectral_radius = np.abs(values).max()
    error = 2 * (
        np.linalg.norm(rotated - np.diag(values)) / spectral_radius
        + np.linalg.norm(residual)
    )

    # The correction divides by the gap between two eigenvalues. Within a cluster that gap is mostly
    # numerical error, so this step only orthogonalizes the cluster's vectors.
    order = np.argsort(values)
    is_gap = np.diff(values[order]) > spectral_radius * max(
        _SAFETY_FACTOR * error, np.sqrt(_EPSILON)
    )
    cluster_ids = np.empty(len(values), np.int64)
    cluster_ids[order] = np.cumulative_sum(is_gap, include_initial=True)
    correction = np.divide(
        rotated + residual * values,
        values - values[:, None],
        out=residual / 2,
        where=cluster_ids != cluster_ids[:, None],
    )
    vectors = vectors + vectors @ correction

    for members in np.split(order, np.flatnonzero(is_gap) + 1):
        if 1 < len(members) < len(order):
            basis = vectors[:, members]
            shifted = matrix - values[members].mean() * np.eye(len(matrix))
            vectors[:, members] = basis @ _solve_eigenvectors(
                _congruence_transform(shifted, basis), noise
            )
    return vectors, error


def _congruence_transform(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Express the matrix in the basis of `vectors`, enforcing exact symmetry."""
    product = vectors.T @ (matrix @ vectors)
    return (product + product.T) / 2
