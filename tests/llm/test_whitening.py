"""Tests for PCA whitening and eigenvector refinement. All vectors are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest

from plotscout.llm import eigen, whitening
from plotscout.llm.eigen import refined_eigh
from plotscout.llm.whitening import fit_whitening, compute_moments
from tests.llm.corpus import add_conflicting_columns

SPECTRA = {
    "spread": np.linspace(1, 50, 60),
    "wide": np.linspace(1, 2, 400),
    "graded": 10.0 ** -np.arange(14),
    "clustered": [1, 1 + 1e-7, 1 + 2e-7, 1 + 2e-7 + 1e-11, 2, 2 + 1e-9, 3, 7],
    "nearly flat": 1 + 1e-9 * np.arange(30),
    "repeated": [0, 0, 0, 1, 1, 4, 4, 4, 4, 9],
    "flat": [5] * 6,
    "beyond single precision": [1e100, 2e100, 5e100],
    "tiny": [1e-100, 2e-100, 5e-100],
    "single": [3],
}


def make_matrix_with_spectrum(eigenvalues, seed=0):
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2, rotation


def frame(spark, vectors, element_type=pa.float64()):
    table = pa.table({"n": pa.array(range(len(vectors)), pa.int64())})
    df = spark.createDataFrame(
        table.append_column("embedding", pa.array(vectors, pa.list_(element_type)))
    )
    return add_conflicting_columns(df).selectExpr(
        "*", "'clash' AS vector", "'clash' AS whitened"
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_refinement_reaches_double_precision_from_single_precision_solves(
    name, monkeypatch
):
    def eigh_float32_only(matrix):
        assert matrix.dtype == np.float32
        return original_eigh(matrix)

    original_eigh = np.linalg.eigh
    expected = np.sort(SPECTRA[name])[::-1]
    monkeypatch.setattr(np.linalg, "eigh", eigh_float32_only)
    for seed in range(5):
        matrix, _ = make_matrix_with_spectrum(expected, seed)
        eigenvalues, eigenvectors = refined_eigh(matrix)
        assert np.abs(eigenvalues - expected).max() < 1e-14 * expected[0]
        assert (
            np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
            < 1e-14 * expected[0]
        )
        assert (
            np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max()
            < 1e-14
        )


def test_refinement_resolves_eigenvectors_of_clustered_eigenvalues():
    matrix, true_vectors = make_matrix_with_spectrum([1, 1 + 1e-9, 1 + 2e-9, 5, 9])
    float32_vectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors
    assert np.abs(np.abs(true_vectors.T @ float32_vectors) - np.eye(5)).max() > 0.1
    assert (
        np.abs(
            np.abs(true_vectors.T @ refined_eigh(matrix)[1][:, ::-1]) - np.eye(5)
        ).max()
        < 1e-5
    )


def test_refinement_converges_quadratically():
    matrix, true_vectors = make_matrix_with_spectrum(np.arange(1.0, 9))
    eigenvectors = (
        true_vectors + np.random.default_rng(1).normal(size=true_vectors.shape) * 1e-5
    )
    errors = []
    for _ in range(3):
        eigenvectors, error = eigen.refine_eigenvectors(matrix, eigenvectors, noise=0)
        errors.append(error)
    assert errors[0] > 1e-5 and errors[1] < 10 * errors[0] ** 2 and errors[2] < 1e-14


def test_whitening_matches_numpy_and_skips_invalid_vectors(either_spark):
    rng = np.random.default_rng(2)
    valid_vectors = rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5)) + 1e7
    valid_vectors = np.vstack([valid_vectors, *[valid_vectors[:1]] * 200])
    invalid_vectors = [
        None,
        [],
        [1.0] * 4,
        [2.0] * 6,
        *([1, 2, value, 4, 5] for value in (None, math.nan, -math.inf)),
    ]
    vectors_df = frame(either_spark, valid_vectors.tolist() + invalid_vectors)
    model = fit_whitening(vectors_df)
    result_df = model.transform(vectors_df)
    assert result_df.columns == vectors_df.columns and model.moments.count == len(
        valid_vectors
    )
    whitened = [row.whitened for row in result_df.orderBy("n").collect()]
    assert whitened[len(valid_vectors) :] == [None] * len(invalid_vectors)

    centred = valid_vectors - [
        math.fsum(values) / len(valid_vectors) for values in valid_vectors.T
    ]
    variances, eigenvectors = np.linalg.eigh(np.cov(centred.T, bias=True))
    expected = (centred @ eigenvectors / np.sqrt(variances))[:, ::-1]
    assert (
        np.abs(np.abs(whitened[: len(valid_vectors)]) - np.abs(expected)).max() < 1e-5
    )
    assert np.allclose(
        model.explained, variances[::-1] / variances.sum(), rtol=1e-12, atol=0
    )
    assert (
        model.identity_error(vectors_df)
        < 1e-12
        < model.identity_error(vectors_df.where("n < 50"))
    )


def test_integer_sums_are_exact_beyond_int64_range(spark):
    vectors = [[2**62 + n, -(2**62) - n] for n in range(9)] + [[None, 1]]
    moments = compute_moments(frame(spark, vectors, pa.int64()))
    assert moments[:2] == (9, [9 * 2**62 + 36, -9 * 2**62 - 36])


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None, []], [None, None]),
        ([[0.1, 0.7]] * 7, [[]] * 7),
        ([[1, 2, 3], [3, 6, 9]], [[-1], [1]]),
        ([[5], [6], [0, 1], [0, 3]], [None, None, [-1], [1]]),
    ],
    ids=["empty", "all odd", "all equal", "on a line", "tied lengths"],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    vectors_df = frame(spark, vectors, pa.float32())
    result = (
        fit_whitening(vectors_df, components=8)
        .transform(vectors_df)
        .orderBy("n")
        .collect()
    )
    assert [
        row.whitened and np.round(row.whitened, 9).tolist() for row in result
    ] == expected


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="may have"):
        fit_whitening(frame(spark, [[0.0] * (whitening.MAX_DIMENSIONS + 1)]))
