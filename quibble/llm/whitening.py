"""Whitening of embeddings, with components found by spectral division.

Partitions add up sums and centred products, so only a matrix as wide as the
embeddings reaches the driver.  Its eigenvectors come from polar decompositions.
The orthogonal polar factor of ``V - s I`` has the eigenvalue 1 where those of
``V`` are above the shift ``s`` and -1 where they are below, which gives the
projector on either side.  Each side is a smaller problem of the same kind and
is divided again, down to single directions.  The polar factors are found by
dynamically weighted Halley iterations, which need QR decompositions only and
end after about six rounds even for a shift close to an eigenvalue.

The few components are then sent to all tasks, which whiten the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPSILON = np.finfo(float).eps
GRID = 64  # steps of a unit
LIFT = 1_000_000  # keeps the steps positive

# Shifts that are tried between the smallest and the largest eigenvalue, from
# the middle of the diagonal on; one near an eigenvalue gives no clear sides.
_MOVES = (0.0, 0.07, -0.07, 0.19, -0.19, 0.31, -0.31, 0.43, -0.43)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = EPSILON  # below the smallest singular value that counts
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        step, x = np.linalg.norm(new - x), new
        low = min(low * (a + b * low**2) / (1 + c * low**2), 1.0)
        if step < np.cbrt(EPSILON) and low > 1 - 10 * EPSILON:
            break
    return x


def _sides(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the directions with larger and with smaller eigenvalues, or None
    when all eigenvalues are the same."""
    size = len(matrix)
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * np.eye(size)) / np.sqrt(size)
    mix = np.random.default_rng(size).standard_normal((size, size))
    for middle in (np.median(np.diag(matrix)), mean):
        for move in _MOVES:
            factor = polar_factor(matrix - (middle + move * spread) * np.eye(size))
            above = (np.eye(size) + factor) / 2
            rank = int(round(np.trace(above)))
            if 0 < rank < size and np.abs(above @ above - above).max() < 1e-10:
                basis, _ = np.linalg.qr(above @ mix[:, :rank])
                basis, _ = np.linalg.qr(np.hstack([above @ basis, mix[:, rank:]]))
                return basis[:, :rank], basis[:, rank:]
    return None


def spectral_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and
    their unit eigenvectors as columns.  Equal eigenvalues have any orthogonal
    directions of their space."""
    tolerance = len(matrix) * EPSILON * np.linalg.norm(matrix)
    values: list[float] = []
    vectors: list[np.ndarray] = []
    open_parts = [np.eye(len(matrix))]
    while open_parts and len(values) < most:
        basis = open_parts.pop()
        inner = basis.T @ matrix @ basis
        inner = (inner + inner.T) / 2
        off = inner - np.trace(inner) / len(inner) * np.eye(len(inner))
        sides = _sides(inner) if len(inner) > 1 and np.abs(off).max() > tolerance else None
        if sides is None:
            values += np.diag(inner).tolist()
            vectors += list(basis.T)
        else:
            above, below = sides
            open_parts += [basis @ below, basis @ above]
    order = np.argsort(-np.array(values), kind="stable")[:most]
    return np.array(values)[order], np.array(vectors)[order].T


class Whitening(NamedTuple):
    """What whitening needs of all rows."""

    rows: int
    sums: np.ndarray  # of each dimension, exact
    components: np.ndarray  # one a column
    values: np.ndarray  # the variance along each component, falling
    explained: np.ndarray  # as a share of the whole variance


def grid_rows(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and the whole numbers ``x`` = floor(64 v) + 1,000,000 of each
    vector.  Vectors that are NULL, empty, or hold NULL, NaN or infinite entries
    are left out."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    # Inside the condition, as no filter is sure to run before the steps.
    steps = F.when((F.size(v) > 0) & finite, F.transform(v, lambda c: F.floor(c * GRID).cast("bigint") + LIFT))
    return vectors.select(F.col(id_col).alias("id"), steps.alias("x")).where("x is not null")


def _matrix(column: pa.ListArray) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1)


def _covariance(rows: DataFrame, width: int, count: int, prepared: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean outer product of the prepared rows.  Each task sends one matrix,
    line by line, and the lines are added up by number."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = prepared(_matrix(batch.column(0)))
            total += x.T @ x
        cells = np.arange(width * width)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.reshape(-1))], ["cell", "total"])

    sums = rows.select("x").mapInArrow(products, "cell bigint, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    cells = sums.toPandas().sort_values("cell")
    return cells["total"].to_numpy().reshape(width, width) / count


def fit_whitening(rows: DataFrame, most: int = 32) -> Whitening | None:
    """Components of all rows of :func:`grid_rows`, or None without rows.  All
    vectors must have the same number of dimensions.  Directions in which the
    rows don't vary are no components."""
    sums = rows.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("s"), F.count("x").alias("n"))
    found = sums.orderBy("at").toPandas()
    if found.empty:
        return None
    if found["n"].nunique() > 1:
        raise ValueError("the vectors differ in their number of dimensions")
    count, totals = int(found["n"].iloc[0]), found["s"].to_numpy(np.int64)
    mean = totals / count
    covariance = _covariance(rows, len(mean), count, lambda x: x - mean)
    values, components = spectral_components(covariance, most)
    varied = values > len(values) * EPSILON * max(values.max(), 0.0)
    values, components = values[varied], components[:, varied]
    return Whitening(count, totals, components, values, values / np.trace(covariance))


def whiten(vectors: DataFrame, most: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector along the ``most`` strongest components, in units of one
    standard deviation.

    Returns for each row and component its id, ``component`` from 1 on, ``n``
    rows in all, ``deviation``: the exact squared distance from the mean, times
    n squared (NULL where a long can't hold it), ``whitened``, ``explained``
    and ``identity_error``: how far the covariance of the whitened rows is from
    the identity.  Rows that :func:`grid_rows` leaves out have no result, and
    repeated ones are all returned."""
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = (
        f"id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    )
    rows = grid_rows(vectors, id_col, vector_col)
    fitted = fit_whitening(rows, most)
    if fitted is None or not len(fitted.values):
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    count, sums, components, values, explained = fitted
    mean, scaled = sums / count, components / np.sqrt(values)
    width = len(values)
    covariance = _covariance(rows, width, count, lambda x: (x - mean) @ scaled)
    error = float(np.abs(covariance - np.eye(width)).max())

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            away = count * x - sums
            squares = (away.astype(float) ** 2).sum(axis=1)
            deviation = pa.array((away**2).sum(axis=1), mask=squares > 9.2e18)
            each = pa.array(np.repeat(np.arange(len(x)), width))
            repeated = lambda values: pa.array(np.tile(values, len(x)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(each),
                    repeated(np.arange(1, width + 1, dtype=np.int32)),
                    repeated(np.repeat(count, width)),
                    deviation.take(each),
                    pa.array(((x - mean) @ scaled).reshape(-1)),
                    repeated(explained),
                    repeated(np.repeat(error, width)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(whitened, schema).withColumnRenamed("id", id_col)
