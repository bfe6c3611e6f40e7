"""Whitening of embeddings: uncorrelated components of unit variance.

The eigenvectors of the covariance are built up row by row. Each partition
keeps the spectrum of the rows it has seen; a row changes the covariance by a
matrix of rank one, and the new eigenvalues are the roots of one equation (the
secular equation) between the old ones. The spectra of partitions are combined
by the same step, a few at a time. A last pass over all rows then measures the
covariance inside the space that was found and turns its axes to the exact
eigenvectors, which removes the rounding that the many steps gathered.

No covariance of the raw values is ever formed, so a large common offset costs
no digits. What reaches the driver is one spectrum, whose size depends on the
number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.saved import saved
from tillroll.llm.vectors import matrix, usable_vectors

# So many spectra are combined in one task.
COMBINED_AT_ONCE = 16
_EPS = np.finfo(np.float64).eps


def _roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The roots x of 1 + sum(weights / (poles - x)), one above each pole, as a matrix of (root - pole): row pole, column root.

    Each root is sought as its distance to the nearer pole, so that close
    ones keep their digits. Steps fit a curve with the two poles around the
    root; a step that leaves the known interval is replaced by its middle.
    """
    n = len(poles)
    if n == 1:
        return weights[:, None].copy()
    here = np.arange(n)
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (upper - poles) / 2
    at_middle = 1 + (weights[:, None] / (poles[:, None] - poles - middle)).sum(axis=0)
    from_upper = (at_middle < 0) & (here < n - 1)
    origin = np.where(from_upper, upper, poles)
    low = np.where(from_upper, -middle, np.where(at_middle < 0, middle, 0))
    high = np.where(from_upper, 0, np.where(at_middle < 0, 2 * middle, middle))
    distance = poles[:, None] - origin
    # The two poles that a step is fitted to: those around the root, or the last two for the last root.
    one = np.minimum(here, n - 2)
    of_one = np.where(here[:, None] <= one, weights[:, None], 0.0)
    near_one, near_two = distance[one, here], distance[one + 1, here]
    side = np.where(here == n - 1, -1.0, 1.0)
    x = (low + high) / 2
    for _ in range(80):
        inverse = 1 / (distance - x)
        value = 1 + weights @ inverse
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        done = np.abs(value) <= 8 * _EPS * n * (1 + weights @ np.abs(inverse))
        if done.all():
            break
        inverse *= inverse
        slope = weights @ inverse
        left = np.einsum("ij,ij->j", of_one, inverse)
        a, b = near_one - x, near_two - x
        linear = (a + b) * value - a * b * slope
        constant = a * b * value
        square = value - a * left - b * (slope - left)
        with np.errstate(all="ignore"):
            root = side * np.sqrt(np.abs(linear**2 - 4 * constant * square))
            step = np.where(linear * side <= 0, (linear - root) / (2 * square), 2 * constant / (linear + root))
            new = x + step
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        x = np.where(done, x, new)
    return x - distance


def rank_one_update(values: np.ndarray, basis: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of basis @ diag(values) @ basis.T + outer(change, change), values rising.

    `basis` holds as many orthonormal columns as directions were seen so far.
    Directions that the change does not touch, and all but one of those that
    share an eigenvalue, keep their values and need no root (deflation).
    """
    size = float(np.sqrt(change @ change))
    if size == 0:
        return values, basis
    along = basis.T @ change
    rest = change - basis @ along
    again = basis.T @ rest
    along, rest = along + again, rest - basis @ again
    left = float(np.sqrt(rest @ rest))
    if basis.shape[1] < len(change) and left > 1e-12 * size:
        values, along = np.r_[0.0, values], np.r_[left, along]
        basis = np.column_stack([rest / left, basis])
    tolerance = 8 * _EPS * max(float(values[-1]), size**2)
    for k in np.flatnonzero(np.diff(values) <= tolerance):
        # Turn two directions of one eigenvalue so that the change touches only the second.
        length = np.hypot(along[k], along[k + 1])
        if length > 0:
            cosine, sine = along[k + 1] / length, along[k] / length
            turned = np.array([[cosine, sine], [-sine, cosine]])
            basis[:, k : k + 2] = basis[:, k : k + 2] @ turned
            along[k], along[k + 1] = 0.0, length
    touched = np.abs(along) * size > tolerance
    if not touched.any():
        return values, basis
    poles, weights = values[touched], along[touched] ** 2
    over = _roots(poles, weights)
    # The change whose exact roots these are: its eigenvectors are orthogonal however the roots were rounded.
    gaps = poles[None, :] - poles[:, None]
    np.fill_diagonal(gaps, 1.0)
    exact = np.sqrt(np.abs(np.prod(over / gaps, axis=1))) * np.sign(along[touched])
    turned = exact[:, None] / over
    turned /= np.sqrt((turned**2).sum(axis=0))
    values, basis = values.copy(), basis.copy()
    values[touched] = poles + np.diagonal(over)
    basis[:, touched] = basis[:, touched] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


@dataclass
class Spectrum:
    """Number and mean of some rows, and eigenvalues and eigenvectors of their scatter around that mean."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def of_row(cls, row: np.ndarray) -> Spectrum:
        return cls(1, row, np.empty(0), np.empty((len(row), 0)))

    def with_row(self, row: np.ndarray) -> Spectrum:
        away = row - self.mean
        values, basis = _changed(self.values, self.basis, away * np.sqrt(self.n / (self.n + 1)))
        return Spectrum(self.n + 1, self.mean + away / (self.n + 1), values, basis)

    def with_spectrum(self, other: Spectrum) -> Spectrum:
        n, away = self.n + other.n, other.mean - self.mean
        values, basis = _changed(self.values, self.basis, away * np.sqrt(self.n / n * other.n))
        for value, direction in zip(other.values, other.basis.T, strict=True):
            values, basis = _changed(values, basis, direction * np.sqrt(max(value, 0.0)))
        return Spectrum(n, self.mean + away * (other.n / n), values, basis)


def _changed(values: np.ndarray, basis: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if len(values):
        return rank_one_update(values, basis, change)
    size = float(np.sqrt(change @ change))
    return (np.array([size**2]), change[:, None] / size) if size else (values, basis)


_SPECTRUM = "part int, n long, mean array<double>, eigenvalues array<double>, basis array<double>"


def _row(part: int, s: Spectrum) -> pd.DataFrame:
    return pd.DataFrame({"part": [part], "n": [s.n], "mean": [s.mean], "eigenvalues": [s.values], "basis": [s.basis.ravel()]})


def _spectrum(row) -> Spectrum:
    mean, values = np.array(row.mean_, np.float64), np.array(row.eigenvalues, np.float64)
    return Spectrum(int(row.n), mean, values, np.array(row.basis, np.float64).reshape(len(mean), len(values)))


def _of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    spectrum = None
    for batch in batches:
        for row in matrix(batch["_vector"]) if len(batch) else ():
            spectrum = spectrum.with_row(row) if spectrum else Spectrum.of_row(row)
    if spectrum:
        yield _row(TaskContext.get().partitionId(), spectrum)


def _combined(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    spectra = [_spectrum(r) for r in rows.rename(columns={"mean": "mean_"}).sort_values("part").itertuples()]
    total = spectra[0]
    for other in spectra[1:]:
        total = total.with_spectrum(other)
    return _row(int(key[0]), total)


def _moments(rows: DataFrame, origin: np.ndarray, axes: np.ndarray, rest: np.ndarray | float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Sums of (row - origin - rest) @ axes over all rows, and of its products, added up partition by partition."""
    size = axes.shape[1]
    first, second = np.triu_indices(size)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, products = np.zeros(size), np.zeros((size, size))
        for batch in batches:
            if len(batch):
                inside = (matrix(batch["_vector"]) - origin - rest) @ axes
                total += inside.sum(axis=0)
                products += inside.T @ inside
        yield pd.DataFrame({"i": np.r_[np.arange(size), first], "j": np.r_[np.full(size, -1), second], "value": np.r_[total, products[first, second]]})

    added = rows.select("_vector").mapInPandas(sums, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    total, products = np.zeros(size), np.zeros((size, size))
    alone, pairs = added[added.j < 0], added[added.j >= 0]
    total[alone.i] = alone.value
    products[pairs.i, pairs.j] = products[pairs.j, pairs.i] = pairs.value
    return total, products


@dataclass(frozen=True)
class Whitening:
    """The fitted directions. `variances` falls; `directions` has a unit column for each."""

    n: int
    mean: np.ndarray
    mean_rest: np.ndarray  # what the mean lost when it was rounded
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float


def fit(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> Whitening | None:
    """The principal directions of all whole vectors (see `usable_vectors`) and the variance along each, with divisor n.

    Directions in which the vectors do not vary are left out, as nothing can
    scale them to unit variance; equal rows alone give none. Repeated rows
    count as often as they occur. A table without a whole vector gives None.
    """
    rows = usable_vectors(vectors, id_column, vector_column)
    spectra = saved(rows.select("_vector").mapInPandas(_of_partition, _SPECTRUM))
    while (last := spectra.agg(F.max("part")).first()[0]) is not None and last > 0:
        together = F.floor(F.col("part") / COMBINED_AT_ONCE).cast("int")
        spectra = saved(spectra.groupBy(together.alias("together")).applyInPandas(_combined, _SPECTRUM))
    found = spectra.withColumnRenamed("mean", "mean_").first()
    if found is None:
        return None
    rough = _spectrum(found)
    # The last axes, if any, are directions without variance; they complete the space.
    axes, _ = np.linalg.qr(np.column_stack([rough.basis[:, ::-1], np.eye(len(rough.mean))]))
    total, products = _moments(rows, rough.mean, axes)
    covariance = products / rough.n - np.outer(total, total) / rough.n**2
    variances, turned = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], (axes @ turned)[:, ::-1]
    varied = variances > max(variances[0], 0.0) * len(variances) * 1e-14
    whole = float(np.trace(covariance))
    return Whitening(rough.n, rough.mean, axes @ total / rough.n, variances[varied], directions[:, varied], whole)


def whitened(model: Whitening, vector: Column, components: int) -> Column:
    """The first `components` whitened values of each vector, fewer if the fit has fewer. Every vector must be whole."""
    axes = model.directions[:, :components] / np.sqrt(model.variances[:components])
    mean, rest = model.mean, model.mean_rest

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        return pd.Series(list((matrix(column) - mean - rest) @ axes)) if len(column) else pd.Series([], dtype=object)

    return project.asNondeterministic()(vector)


def whiten(
    vectors: DataFrame, components: int, id_column: str = "vec_id", vector_column: str = "embedding"
) -> tuple[DataFrame, Whitening | None, float]:
    """(id, vector, whitened) of every whole vector, the fit, and how far the covariance of `whitened` is from the identity.

    That distance is the largest of all entries, measured on all rows. Without a whole vector no rows are returned.
    """
    rows = usable_vectors(vectors, id_column, vector_column)
    model = fit(vectors, id_column, vector_column)
    named = [F.col("_id").alias(id_column), F.col("_vector").alias(vector_column)]
    if model is None:
        return rows.select(*named, F.col("_vector").alias("whitened")), None, 0.0
    axes = model.directions[:, :components] / np.sqrt(model.variances[:components])
    total, products = _moments(rows, model.mean, axes, model.mean_rest)
    apart = products / model.n - np.outer(total, total) / model.n**2 - np.eye(axes.shape[1])
    values = rows.select(*named, whitened(model, F.col("_vector"), components).alias("whitened"))
    return values, model, float(np.abs(apart).max(initial=0.0))
