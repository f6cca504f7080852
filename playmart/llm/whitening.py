"""Whiten embeddings on the leading principal components of their covariance.

Spark sums the covariance over all vectors; only that matrix, whose size depends
on the number of dimensions alone, reaches the driver.  Its eigenvectors come
from contour integration: an integral of shifted solves around an interval of
the real line keeps what belongs to the eigenvalues inside and removes the rest.
How many there are inside is known beforehand from the signs of the pivots of the
shifted matrix (Sylvester's law of inertia), so none can be missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries become whole numbers: so many steps to one unit, counted from ``ORIGIN``.
STEPS, ORIGIN = 64, 1_000_000

#: Beyond this an entry has no exact whole number of steps in 64 bits.
LARGEST = float(1 << 45)

#: Points of the quadrature on the upper half of a contour; the lower half mirrors it.
NODES = 8


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared side diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            a[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ mirror, mirror)
    return a.diagonal().copy(), a.diagonal(1) ** 2


def eigenvalues_above(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).eps ** 2 * max(np.abs(diagonal).max(), side.max(initial=0) ** 0.5, 1e-290 / np.finfo(float).eps ** 2)
    count, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
    for value, step in zip(diagonal, np.append(0.0, side)):
        pivot = value - shifts - step / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot > 0
    return count


def bisected(above: Callable[[np.ndarray], np.ndarray], size: int, scale: float) -> np.ndarray:
    """All eigenvalues, falling, as closely as counting can tell."""
    low, high, place = np.full(size, -scale), np.full(size, scale), np.arange(1, size + 1)
    for _ in range(60):
        middle = (low + high) / 2
        higher = above(middle) >= place
        low, high = np.where(higher, middle, low), np.where(higher, high, middle)
    return (low + high) / 2


def eigenvectors_inside(matrix: np.ndarray, middle: float, radius: float, expected: int, rounds: int = 20) -> np.ndarray:
    """Unit eigenvectors, as columns, of the ``expected`` eigenvalues within ``radius`` of ``middle``."""
    size = len(matrix)
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(0.5j * np.pi * (points + 1))
    shifted = (middle + radius * turn)[:, None, None] * np.eye(size) - matrix
    exact = 8 * size * np.finfo(float).eps * np.linalg.norm(matrix)
    basis = np.random.default_rng(size).standard_normal((size, min(size, expected + 3)))
    for _ in range(rounds):
        solved = np.linalg.solve(shifted, np.broadcast_to(basis.astype(complex), (NODES, *basis.shape)))
        inside = np.einsum("k,kij->ij", weights * turn, solved).real
        frame = np.linalg.qr(inside)[0]
        values, turned = np.linalg.eigh(frame.T @ matrix @ frame)
        basis = frame @ turned
        error = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        found = (np.abs(values - middle) <= radius) & (error <= exact)
        if found.sum() == expected:
            return basis[:, found]
    raise ArithmeticError(f"{found.sum()} of {expected} eigenvalues within {radius} of {middle} were found")


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Fewer if the rest are zero to rounding.  Each contour encloses one eigenvalue,
    or several that rounding cannot tell apart, and keeps halfway from the next.
    The largest entry of each vector is positive.
    """
    size, scale = len(covariance), float(np.abs(covariance).sum(axis=1).max(initial=0))
    if not scale:
        return np.empty(0), np.empty((size, 0))
    diagonal, side = tridiagonal(covariance)
    above = lambda shifts: eigenvalues_above(diagonal, side, np.asarray(shifts, float))
    near = bisected(above, size, 1.01 * scale)
    alike, found, first = 1e-11 * scale, [], 0
    while first < min(size, most) and near[first] > alike:
        last = first
        while last + 1 < size and near[last] - near[last + 1] < alike:
            last += 1
        gap = min(near[first - 1] - near[first] if first else scale, near[last] - near[last + 1] if last + 1 < size else scale)
        middle, radius = (near[first] + near[last]) / 2, (near[first] - near[last] + gap) / 2
        to_low, to_high = above([middle - radius, middle + radius])
        found.append(eigenvectors_inside(covariance, middle, radius, to_low - to_high))
        first = last + 1
    if not found:
        return np.empty(0), np.empty((size, 0))
    # One more projection makes vectors of different contours orthogonal to the last digit.
    frame = np.linalg.qr(np.concatenate(found, axis=1))[0]
    values, turned = np.linalg.eigh(frame.T @ covariance @ frame)
    falling = (frame @ turned)[:, ::-1]
    kept = slice(None, min(most, int((values > alike).sum())))
    values, vectors = values[::-1][kept], falling[:, kept]
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])


@dataclass(frozen=True)
class Whitening:
    """``rows`` vectors with sums ``sums`` per dimension; ``directions`` has a component
    in each column, scaled so that what is projected on it has variance 1."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.sums / max(1, self.rows)) @ self.directions


def usable(vector: Column) -> Column:
    """False for a missing vector and for one with a missing, non-finite or huge entry."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)) & ~F.isnan(c)), F.lit(False))


def _steps(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's vectors in whole steps, one per row."""
    entries = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(STEPS * entries).astype(np.int64).reshape(batch.num_rows, -1) + ORIGIN


def _summed(vectors: DataFrame, cells: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, float]:
    """Sums over all rows of what ``cells`` makes of a batch; each task sends one row per cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = cells(_steps(batch)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "part"])

    parts = vectors.select("embedding").mapInArrow(run, f"cell long, part {kind}")
    return dict(parts.groupBy("cell").agg(F.sum("part")).collect())


def _covariance(vectors: DataFrame, model: Whitening, width: int) -> np.ndarray:
    """Covariance of the projected vectors, which are centred before they are multiplied."""

    def products(steps: np.ndarray) -> np.ndarray:
        centred = model.project(steps)
        return centred.T @ centred

    sums = _summed(vectors, products, "double")
    return np.array([sums.get(i, 0.0) for i in range(width * width)]).reshape(width, width) / max(1, model.rows)


def _same_length(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The usable vectors that have as many entries as most of them do, and that number."""
    good = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")) & (F.size("embedding") > 0))
    lengths = good.groupBy(F.size("embedding").alias("entries")).count().orderBy(F.desc("count"), F.desc("entries")).first()
    width = lengths["entries"] if lengths else 0
    return good.where(F.size("embedding") == width), width


def learn_whitening(vectors: DataFrame, width: int, components: int = 32) -> Whitening:
    """Fit the whitening to all rows of a table whose vectors all have ``width`` entries."""
    sums = _summed(vectors, lambda steps: np.append(steps.sum(axis=0), len(steps)), "long")
    start = Whitening(int(sums.get(width, 0)), np.array([sums.get(i, 0) for i in range(width)], np.int64), np.eye(width), np.empty(0))
    covariance = _covariance(vectors, start, width)
    values, found = leading_components(covariance, components)
    model = Whitening(start.rows, start.sums, found / np.sqrt(values), values / max(covariance.trace(), 1e-300))
    error = _covariance(vectors, model, len(values)) - np.eye(len(values))
    return Whitening(model.rows, model.sums, model.directions, model.explained, float(np.abs(error).max(initial=0)))


def whitened(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Each vector's coordinates on the leading components, scaled to variance 1.

    ``vectors`` has vec_id and embedding, an array of numbers whose entries are
    first rounded down to whole steps.  Returns one row per vector and component:
    vec_id, component (from 1, by falling variance), n (vectors fitted),
    deviation (n squared times the squared distance from the mean, exact; NULL
    where it exceeds 64 bits), whitened, explained (the component's share of all
    variance) and identity_error (the largest deviation of the result's
    covariance from the identity).

    Left out are vectors that are missing or empty, hold a missing, non-finite or
    huge entry (over 2^45), or differ in length from most others.  Components
    without variance are left out too, so vectors that are all equal, or an
    empty table, give no row.  Repeated rows count and return once each.
    """
    vectors, width = _same_length(vectors)
    model = learn_whitening(vectors, width, components)
    count = len(model.explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            steps = _steps(batch)
            away = model.rows * steps - model.sums
            fits = np.square(away.astype(float)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(np.square(away).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(steps)), count))
            many = len(each)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(steps))),
                    pa.array(np.full(many, model.rows)),
                    deviation.take(each),
                    pa.array(model.project(steps).ravel()),
                    pa.array(np.tile(model.explained, len(steps))),
                    pa.array(np.full(many, model.identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(
        run, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
