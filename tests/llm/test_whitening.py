"""Whitening against the eigenvectors of the covariance computed at once."""

import numpy as np
import pytest

from tillroll.llm.whitening import Spectrum, whiten


def spectrum_of(rows):
    found = Spectrum.of_row(rows[0])
    for row in rows[1:]:
        found = found.with_row(row)
    return found


@pytest.mark.parametrize("seed", range(40))
def test_row_by_row_equals_at_once(seed):
    random = np.random.default_rng(seed)
    rows = random.normal(size=(random.integers(2, 60), random.integers(1, 12)))
    rows *= 10.0 ** random.integers(-2, 3, rows.shape[1])
    if seed % 2:  # equal eigenvalues, repeated rows and directions without variance
        rows = np.round(rows)
        rows[::3] = rows[0]
        rows[:, -1] = rows[:, 0]
    half = len(rows) // 2
    found = spectrum_of(rows[:half]).with_spectrum(spectrum_of(rows[half:]))
    away = rows - rows.mean(axis=0)
    assert found.n == len(rows)
    assert np.allclose(found.mean, rows.mean(axis=0))
    assert np.allclose(found.basis @ np.diag(found.values) @ found.basis.T, away.T @ away, atol=1e-9 * np.abs(away).max() ** 2)
    assert np.allclose(found.basis.T @ found.basis, np.eye(len(found.values)), atol=1e-10)


def table(spark, rows, parts=5):
    values = [(k, [float(x) for x in row], "x") for k, row in enumerate(rows)]
    return spark.createDataFrame(values, "vec_id long, embedding array<double>, whitened string").repartition(parts)


def test_a_large_offset_costs_no_digits(spark):
    random = np.random.default_rng(1)
    rows = np.round(random.normal(size=(400, 6)) * [9, 8, 7, 3, 2, 1]) + 1e6
    got, model, error = whiten(table(spark, rows, parts=20), components=4)
    values, directions = np.linalg.eigh(np.cov(rows.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    expected = (rows - rows.mean(axis=0)) @ directions[:, :4] / np.sqrt(values[:4])
    found = np.array([r.whitened for r in got.orderBy("vec_id").collect()])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-8)
    assert np.allclose(model.variances, values)
    assert np.isclose(model.total_variance, values.sum())
    assert error < 1e-10
    assert np.abs(np.cov(found.T, bias=True) - np.eye(4)).max() < 1e-10


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 2.0, 3.0]), (2, [2.0, 1.0, 3.0]), (3, [4.0, 0.0, 3.0]), (3, [4.0, 0.0, 3.0]), (4, None), (5, []),
        (6, [1.0, None, 2.0]), (7, [1.0, float("nan"), 2.0]), (8, [float("inf"), 0.0, 1.0]), (9, [1.0, 2.0]),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got, model, error = whiten(vectors, components=32)
    found = got.orderBy("vec_id").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 3]
    assert model.n == 4
    assert {len(r.whitened) for r in found} == {2}  # the third dimension never varies
    assert error < 1e-12


def test_tables_without_variance_or_rows(spark):
    got, model, error = whiten(table(spark, [[1.0, 2.0]] * 3), components=2)
    assert [r.whitened for r in got.collect()] == [[], [], []]
    assert (model.n, len(model.variances), error) == (3, 0, 0.0)
    got, model, error = whiten(table(spark, [[1.0]]).limit(0), components=2)
    assert (got.collect(), model, error) == ([], None, 0.0)
