"""Whitening of vectors by an accurate singular value decomposition.

Every task reduces its centred rows to a triangle by blockwise QR, and the
triangles of all tasks are reduced further in the same way, so nothing but one
small triangle reaches the driver and no covariance is ever formed from large
values. There the triangle is made bidiagonal by Householder reflections. The
shifted quotient-difference algorithm finds its singular values to high relative
accuracy, and a twisted factorisation at each of them gives its direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.session import ship_package

_EPS = np.finfo(float).eps
#: Rows that are reduced at a time.
_BLOCK = 4096
#: A direction with less than this share of the largest variance is rounding noise.
_NO_VARIANCE = 1e-24


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, V): r V has the same singular values and right vectors as the bidiagonal matrix with diagonal a and b above."""
    b, size = np.array(r, float), len(r)
    v = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        """The unit vector u for which x - 2 u (u x) keeps its first entry only."""
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(u)
        return u / norm if norm else u

    for i in range(size):
        u = reflector(b[i:, i])
        b[i:, i:] -= 2 * np.outer(u, u @ b[i:, i:])
        if i + 2 < size:
            u = reflector(b[i, i + 1:])
            b[i:, i + 1:] -= 2 * np.outer(b[i:, i + 1:] @ u, u)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ u, u)
    return np.diagonal(b).copy(), np.diagonal(b, 1).copy(), v


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, falling, by the dqds algorithm.

    Each shift is a lower bound of the smallest value left (the inverse of the
    sum of the inverses), so no value is ever passed.
    """
    scale = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    if not scale:
        return np.zeros(len(a))
    # Entries of a singular matrix become tiny rather than zero, which no result can tell.
    q = np.maximum((a / scale) ** 2, 1e-60).tolist()
    e = ((b / scale) ** 2).tolist()
    found, passed = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= _EPS ** 2 * (passed + q[-1]):
            found.append(passed + q.pop())
            e = e[:len(q) - 1] if q else []
            continue
        d, inverses = q[0], 1 / q[0]
        for i in range(len(q) - 1):
            d *= q[i + 1] / (d + e[i])
            d = max(d, 1e-300)
            inverses += 1 / d
        shift = (1 - 8 * _EPS * len(q)) / inverses
        if passed + shift == passed:
            shift = 0.0
        while (step := _dqds(q, e, shift)) is None:
            shift = shift / 2 if shift > 1e-280 else 0.0
        q, e = step
        passed += shift
    return np.sort(np.array(found))[::-1] * scale ** 2


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One transformation, which takes ``shift`` off every value; None if that is too much."""
    d, new_q, new_e = q[0] - shift, [], []
    for i in range(len(q) - 1):
        if d < 0:
            return None
        new_q.append(max(d + e[i], 1e-300))
        ratio = q[i + 1] / new_q[i]
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, max(d, 1e-300)], new_e)


def twisted_vector(a: np.ndarray, b: np.ndarray, value: float) -> np.ndarray:
    """The unit right singular vector of a bidiagonal matrix for a squared singular value.

    Factorises B'B - value from both ends and joins the two halves where the
    twisted pivot is smallest.
    """
    size, tiny = len(a), 1e-290

    def safe(x: float) -> float:
        return x if abs(x) > tiny else tiny

    d = np.maximum(a ** 2, tiny)
    low = np.divide(b * a[:-1], d[:-1])
    above, below = np.zeros(size - 1), np.zeros(size - 1)
    s, p = np.empty(size), np.empty(size)
    s[0] = -value
    for i in range(size - 1):
        above[i] = d[i] * low[i] / safe(s[i] + d[i])
        s[i + 1] = above[i] * low[i] * s[i] - value
    p[-1] = d[-1] - value
    for i in range(size - 2, -1, -1):
        ratio = d[i] / safe(d[i] * low[i] ** 2 + p[i + 1])
        below[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - value
    k = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(size)
    z[k] = 1
    for i in range(k - 1, -1, -1):
        z[i] = -above[i] * z[i + 1]
    for i in range(k, size - 1):
        z[i + 1] = -below[i] * z[i]
    return z / np.linalg.norm(z)


def _apart_from(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """The part of a vector that is orthogonal to the unit vectors ``others``, as a unit vector."""
    for _ in range(2):
        for other in others:
            vector = vector - (other @ vector) * other
        norm = np.linalg.norm(vector)
        vector = vector / norm if norm else vector
    return vector


def principal_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square matrix and their right vectors (columns)."""
    a, b, v = bidiagonal(r)
    values = squared_singular_values(a, b)[:count]
    gram = np.diag(a ** 2 + np.r_[0, b ** 2]) + np.diag(a[:-1] * b, 1) + np.diag(a[:-1] * b, -1)
    random, found = np.random.default_rng(1), []
    for i, value in enumerate(values):
        close = [found[j] for j in range(i) if values[j] - value <= 1e-3 * values[j]]
        if value <= _NO_VARIANCE * values[0]:
            # Without variance, any direction that is left will do.
            vector = _apart_from(random.standard_normal(len(a)), found)
        elif close:
            # Nearly equal values have one plane in common: search it for what is apart from the others.
            vector = _apart_from(random.standard_normal(len(a)), close)
            # The shift lies beside the value, so that the equations can be solved.
            moved = gram - (value * (1 + 16 * _EPS) - 1e-3 * _EPS * values[0]) * np.eye(len(a))
            for _ in range(4):
                vector = _apart_from(np.linalg.solve(moved, vector), close)
        else:
            vector = twisted_vector(a, b, value)
        found.append(vector)
    return values, v @ np.array(found).T


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    entry_is_finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & entry_is_finite


@dataclass
class Whitening:
    """What ``fit_whitening`` learned: n vectors with their sums per dimension, and the components.

    Columns of ``directions`` are unit vectors by falling ``variances`` (divisor n);
    ``total`` is the variance of all dimensions.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance; 0 when there is none."""
        return self.variances / self.total if self.total else np.zeros(len(self.variances))


def _rows(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column without null entries, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _triangles(batches: Iterator[pa.RecordBatch], mean: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of one task, less ``mean``, reduced to at most as many rows as there are dimensions."""
    r = np.zeros((0, len(mean)))
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK):
            r = np.linalg.qr(np.vstack([r, _rows(batch[0].slice(start, _BLOCK)) - mean]), mode="r")
    yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], ["vector"])


def fit_whitening(vectors: DataFrame, column: str, components: int = 8) -> Whitening:
    """Learn the whitening of all usable vectors of ``column``, which must have one length.

    Vectors that are null, empty or hold null or non-finite entries take no
    part. Sums of whole numbers are exact up to 2^53. Without usable vectors
    there are no components; with fewer dimensions than ``components`` there is
    one for each.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.where(usable(F.col(column))).select(F.col(column).cast("array<double>").alias("vector"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(0)
        for batch in batches:
            if batch.num_rows:
                n, sums = n + batch.num_rows, _rows(batch[0]).sum(axis=0) + (sums if n else 0.0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n] * len(sums)), pa.array(range(len(sums))), pa.array(sums)],
                                             ["n", "dimension", "total"])

    totals = (rows.mapInArrow(add_up, "n long, dimension long, total double").groupBy("dimension")
              .agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dimension").toArrow())
    if not totals.num_rows:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    if len(set(totals["n"].to_pylist())) > 1:
        raise ValueError(f"vectors of {column} differ in length")
    n, sums = totals["n"][0].as_py(), totals["total"].to_numpy()

    def reduced(parts: DataFrame, mean: np.ndarray) -> DataFrame:
        return parts.mapInArrow(lambda batches: _triangles(batches, mean), "vector array<double>")

    triangles = reduced(rows, sums / n)
    for tasks in (256, 16, 1):
        triangles = reduced(triangles.coalesce(tasks), np.zeros(len(sums)))
    r = np.zeros((len(sums), len(sums)))
    last = _rows(triangles.toArrow()["vector"].combine_chunks())
    r[:len(last)] = last
    squares, directions = principal_directions(r, components)
    squares[squares <= _NO_VARIANCE * squares.max(initial=0)] = 0.0
    return Whitening(n, sums, directions, squares / n, float((r ** 2).sum() / n))


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """``vectors`` without unusable rows, with whitened (array of double): one value per component.

    Over the vectors that the model was fitted on, the values have mean 0,
    variance 1 and no correlation. A component without variance is 0
    everywhere. An existing column whitened is replaced.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.drop("whitened").where(usable(F.col(column)))
    spread = np.sqrt(model.variances)
    scaled = np.divide(model.directions, spread, out=np.zeros_like(model.directions), where=spread > 0)
    mean = model.sums / max(model.n, 1)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (_rows(batch[column]) - mean) @ scaled if batch.num_rows else np.zeros((0, 0))
            yield batch.append_column("whitened", pa.array(list(values), pa.list_(pa.float64())))

    schema = rows.withColumn("whitened", F.array().cast("array<double>")).schema
    return rows.mapInArrow(project, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry, in absolute value, of the covariance of ``whitened`` less the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    values = [F.col("whitened")[i] for i in range(components)]
    row = whitened.select(*[v.alias(f"w{i}") for i, v in enumerate(values)]).agg(
        F.lit(0.0), *[F.covar_pop(f"w{i}", f"w{j}") for i, j in pairs]).first()
    return max((abs((c or 0.0) - (i == j)) for (i, j), c in zip(pairs, row[1:])), default=0.0)
