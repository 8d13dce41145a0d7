"""Embedding whitening: uncorrelated leading components of unit variance.

Two passes over the vectors give their exact sums and the covariance, centred
before multiplying; only one number per pair of dimensions reaches the driver.
There the leading eigenvalues are found by spectrum slicing: the signs of the
pivots in an LDLᵀ factorisation of the shifted matrix say how many eigenvalues
lie above the shift, so halving an interval isolates the one with a given
number. Rayleigh quotient iteration then converges to it cubically, and the
counts on both sides certify that no other eigenvalue was taken for it.

Defined cases: vectors that are null, empty or hold a null, NaN or infinite
entry are left out; where lengths differ, the most frequent one counts (the
shorter of equally frequent ones) and other vectors are left out; directions
without variance can't be scaled, so they give no component; repeated rows
count as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.shipping import ship_package

EPS = float(np.finfo(np.float64).eps)


@dataclass(frozen=True)
class Whitening:
    """What was learnt from the vectors; components are rows, the one of most variance first."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self) @ self.components.T / np.sqrt(self.variances)


def _centred(vectors: np.ndarray, fit: Whitening) -> np.ndarray:
    """Differences from the mean; for whole numbers they are exact up to the division."""
    return (vectors * fit.count - fit.sums) / fit.count


def finite_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Only rows whose vector has entries and all of them finite."""
    entries = F.col(column)
    finite = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return rows.filter(entries.isNotNull() & (F.size(entries) > 0) & finite)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: np.ndarray | int = 0
    for batch in batches:
        if batch.num_rows:
            total = total + _matrix(batch.column(0)).sum(axis=0)
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["i", "value"])


def _products(batches: Iterator[pa.RecordBatch], fit: Whitening) -> Iterator[pa.RecordBatch]:
    """Sums of products of each pair of dimensions: centred entries, or whitened ones if components are known."""
    total: np.ndarray | int = 0
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch.column(0))
            values = fit.apply(vectors) if len(fit.components) else _centred(vectors, fit)
            total = total + values.T @ values
    if np.ndim(total):
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])],
                                         names=["i", "j", "value"])


def _covariance(vectors: DataFrame, fit: Whitening) -> np.ndarray:
    parts = vectors.mapInArrow(lambda b: _products(b, fit), "i int, j int, value double")
    cells = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    size = int(cells.i.max()) + 1
    matrix = np.zeros((size, size))
    matrix[cells.i, cells.j] = matrix[cells.j, cells.i] = cells.value / fit.count
    return matrix


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.astype(np.float64).copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def eigenvalues_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie above ``shift``: the positive pivots of LDLᵀ of the shifted matrix."""
    tiny = EPS * EPS * (float(np.abs(diagonal).max()) + 1)
    count, pivot, square = 0, 1.0, 0.0
    for own, next_square in zip(diagonal.tolist(), [*(beside ** 2).tolist(), 0.0]):
        pivot = own - shift - square / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
        square = next_square
    return count


def _rayleigh(matrix: np.ndarray, value: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """The eigenpair that inverse iteration at ``value`` leads to, orthogonal to those found before."""
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    shift, best = value, (np.inf, value, vector)
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            shift += EPS * scale
            continue
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        residual = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if residual >= best[0] and step > 3:
            break
        best = min(best, (residual, quotient, vector), key=lambda b: b[0])
        # The first steps keep the shift, so that they settle on the isolated eigenvalue.
        shift = quotient if step > 1 else value
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as rows; those without variance are left out."""
    scale = float(np.abs(matrix).sum(axis=1).max())
    diagonal, beside = tridiagonal(matrix)
    values: list[float] = []
    found = np.zeros((0, len(matrix)))
    least = 10 * len(matrix) * EPS * scale
    for number in range(1, min(wanted, eigenvalues_above(diagonal, beside, least)) + 1):
        low, high = 0.0, 1.01 * scale
        while True:
            middle = (low + high) / 2
            if eigenvalues_above(diagonal, beside, middle) >= number:
                low = middle
            else:
                high = middle
            # Equal eigenvalues can't be isolated; then any vector orthogonal to those before will do.
            equal = high - low <= 8 * EPS * scale
            if equal or (eigenvalues_above(diagonal, beside, low) == number
                         and eigenvalues_above(diagonal, beside, high) == number - 1):
                value, vector = _rayleigh(matrix, middle, found, scale)
                if equal or low - 8 * EPS * scale <= value <= high + 8 * EPS * scale:
                    break
        values.append(value)
        found = np.vstack((found, vector))
    return np.array(values), found


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 8) -> Whitening:
    """Learn the whitening from every vector of a table of finite vectors."""
    ship_package(vectors.sparkSession)
    vectors = vectors.select(column)
    size = vectors.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    vectors = vectors.filter(F.size(column) == size["size"])
    whole = vectors.schema[column].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    kind = "bigint" if whole else "double"
    vectors = vectors.select(F.col(column).cast(f"array<{kind}>"))
    sums = vectors.mapInArrow(_sums, f"i int, value {kind}").groupBy("i").agg(F.sum("value").alias("value"))
    start = Whitening(size["count"], sums.toPandas().sort_values("i")["value"].to_numpy(), np.zeros(0), np.zeros((0, 0)), 0.0)
    covariance = _covariance(vectors, start)
    variances, found = leading_eigenpairs(covariance, components)
    return Whitening(start.count, start.sums, variances, found, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, fit: Whitening, column: str = "vector") -> float:
    """The largest difference between the covariance of all whitened vectors and the identity."""
    if not len(fit.components):
        return 0.0
    own = vectors.select(column).filter(F.size(column) == len(fit.sums))
    return float(np.abs(_covariance(own, fit) - np.eye(len(fit.components))).max())


def whiten(rows: DataFrame, fit: Whitening, column: str = "vector") -> DataFrame:
    """Add ``whitened``, the components of each vector; rows with vectors of another length are left out."""

    @F.pandas_udf("array<double>")
    def apply(vectors: pd.Series) -> pd.Series:
        if not len(vectors) or not len(fit.components):
            return pd.Series([[]] * len(vectors), index=vectors.index)
        return pd.Series(list(fit.apply(np.stack(vectors.to_numpy()))), index=vectors.index)

    return rows.filter(F.size(column) == len(fit.sums)).withColumn("whitened", apply(F.col(column)))
