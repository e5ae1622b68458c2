"""Test exact characteristic polynomials, and whitening where floating-point covariance fails."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from readdress.llm.reports import whitening_report
from readdress.llm.spectrum import (
    characteristic_polynomial,
    isolate_root,
    leading_eigenpairs,
)
from readdress.llm.whitening import fit_whitening, identity_error, quantize, whiten
from tests.support import frame, keys, rows


def make_vectors_df(spark, points):
    return frame(spark, "vec_id long, vector array<long>", list(enumerate(points)))


def faddeev_leverrier_polynomial(matrix):
    """Compute the exact integer characteristic polynomial by the Faddeev-LeVerrier recurrence."""
    coefficients, power = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.eye(len(matrix), dtype=object))
        coefficients.append(-power.trace() // step)
    return coefficients


@pytest.mark.parametrize(
    ("size", "reach", "zeros"), [(1, 9, 0), (9, 10**15, 0), (12, 3, 0.85)]
)
def test_modular_polynomial_matches_faddeev_leverrier(spark, size, reach, zeros):
    rng = random.Random(size)
    entries = [
        rng.randint(-reach, reach) * (rng.random() >= zeros) for _ in range(size * size)
    ]
    factor = np.array(entries, object).reshape(size, size)
    assert characteristic_polynomial(
        spark, factor.T @ factor
    ) == faddeev_leverrier_polynomial(factor.T @ factor)


def test_repeated_close_and_dyadic_roots_are_bracketed():
    roots = [10**40 + 1, 10**40, 64, 64, 64, 3, 1, 0]
    polynomial = faddeev_leverrier_polynomial(np.diag(np.array(roots, object)))
    for rank, root in enumerate(roots[:-1], 1):
        low, high, n_roots_above = isolate_root(polynomial, rank)
        assert low < root <= high and high - low < Fraction(root, 2**64)
        assert n_roots_above == sum(other > high for other in roots)


def test_nearly_equal_eigenvalues_have_orthogonal_eigenvectors(spark):
    # Wilkinson matrix, shifted to be positive definite. Its leading eigenvalues form nearly equal pairs.
    superdiagonal = np.eye(41, k=1, dtype=int)
    matrix = np.diag(np.abs(np.arange(-20, 21)) + 2) + superdiagonal + superdiagonal.T
    eigenpairs = leading_eigenpairs(spark, matrix.astype(object), 41)
    eigenvalues, basis = (np.array(part) for part in zip(*eigenpairs))
    assert np.allclose(
        eigenvalues, np.linalg.eigvalsh(matrix)[::-1], rtol=1e-13, atol=0
    )
    assert np.abs(basis @ basis.T - np.eye(41)).max() < 1e-15
    assert np.abs(basis @ matrix - eigenvalues[:, None] * basis).max() < 1e-14


def test_keeps_equal_variance_components_and_drops_zero_variance_directions(spark):
    corners = [[x, y, z, 7, x + y] for x in (-1, 1) for y in (-1, 1) for z in (-1, 1)]
    vectors_df = make_vectors_df(spark, corners)
    model = fit_whitening(vectors_df, 8)
    assert model.variances.tolist() == [3, 1, 1] and model.explained.sum() == 1
    assert identity_error(whiten(vectors_df, model), 3) < 1e-15


def test_preserves_precision_for_large_means_and_scales_regardless_of_partitioning(
    spark,
):
    rng = random.Random(1)
    offsets = [(rng.randint(-(10**9), 10**9), rng.randint(-2, 2)) for _ in range(300)]
    points = [
        [2**60 + large + small, large - small - 2**60, rng.randint(0, 9)]
        for large, small in offsets
    ]
    vectors_df = make_vectors_df(spark, points)
    model = fit_whitening(vectors_df, 3)
    repartitioned_model = fit_whitening(vectors_df.repartition(7), 3)
    assert np.array_equal(model.components, repartitioned_model.components)
    assert model.variances[0] / model.variances[2] > 1e17

    report = (
        whitening_report(vectors_df, model)
        .filter("component = 3")
        .orderBy("vec_id")
        .collect()
    )
    exact_deviations = ((300 * np.array(points, object) - model.sums) ** 2).sum(axis=1)
    assert [int(row.deviation_digits) for row in report] == exact_deviations.tolist()
    assert [row.deviation for row in report] == [
        d if d < 2**63 else None for d in exact_deviations
    ]
    assert report[0].identity_error < 1e-6


def test_identity_error_is_computed_from_whitened_rows(spark):
    model = fit_whitening(make_vectors_df(spark, [[0], [2]]), 1)
    drifted_df = whiten(make_vectors_df(spark, [[10], [14]]), model)
    assert rows(drifted_df.selectExpr("whitened[0]")) == [(9.0,), (13.0,)]
    assert identity_error(drifted_df, 1) == 3


@pytest.mark.parametrize("points", [[], [[1, 2]], [[1, 2]] * 3])
def test_zero_variance_input_has_no_components(spark, points):
    vectors_df = make_vectors_df(spark, points)
    model = fit_whitening(vectors_df, 8)
    assert (model.n, len(model.variances)) == (len(points), 0)
    assert keys(whiten(vectors_df, model), "deviation") == [0] * len(points)
    assert whitening_report(vectors_df, model).isEmpty()


def test_excludes_invalid_vectors_and_mismatched_dimensions(spark):
    embeddings = [
        [-0.25, 1.0],
        [0.26, 3.0],
        [9.0],
        [],
        None,
        [1.0, None],
        [math.nan, 0.0],
        [1e30, 0.0],
    ]
    vectors_df = quantize(
        frame(spark, "vec_id int, embedding array<double>", enumerate(embeddings)), 10
    )
    assert vectors_df.orderBy("vec_id").collect() == [
        (0, [-3, 10]),
        (1, [2, 30]),
        (2, [90]),
    ]
    model = fit_whitening(vectors_df, 8)
    assert model.n == 2 and keys(whiten(vectors_df, model), "vec_id") == [0, 1]
