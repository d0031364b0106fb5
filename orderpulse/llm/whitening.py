"""Whitening of embeddings: uncorrelated components of equal variance.

Executors add up the covariance of all vectors; only that matrix, as large as
the vectors are long, reaches the driver. There the leading eigenvectors come
from contour integration: a quadrature of complex shifted solves around an
interval of the real line projects onto the eigenvectors whose eigenvalues lie
in it, and a Rayleigh-Ritz step takes them out of that small space. The inertia
of the shifted matrix says how many there must be.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.blocks import single

#: Vectors become whole numbers in steps of 1/1024, which makes their sums exact.
STEPS = 1024
OFFSET = 100_000
#: Larger entries have no exact sums.
LARGEST = 2.0**30
#: Points of the quadrature on the upper half of the contour.
POINTS = 8
LOW_BITS = 26


def whiten(vectors: DataFrame, components: int = 8, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``whitened`` values of each vector along the leading components.

    One row for each vector and ``component``, numbered from 1 by falling
    variance; also ``n`` (vectors used), ``deviation`` (decimal, the exact squared
    distance from the mean in steps, times n squared), ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the
    covariance of all whitened values is from the identity).

    Left out, and not part of any mean: NULL vectors, those with NULL, NaN,
    infinite or huge entries, and those not as long as most are (of two lengths
    that are as common, the larger counts). Equal rows count each time. There
    are no rows for components without variance. Other columns are ignored.
    """
    usable = lambda entry: entry.isNotNull() & (F.abs(entry) < LARGEST)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where(F.col("vector").isNotNull() & F.forall("vector", usable))
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if usual is None or usual["length"] == 0:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    length, n = usual["length"], usual["count"]
    rows = rows.where(F.size("vector") == length)
    sums = _added_up(rows, lambda x: x.sum(0), length, "bigint")
    centred = lambda x: (n * x - sums) / n
    covariance = _added_up(rows, lambda x: centred(x).T @ centred(x), length, "double").reshape(length, length) / n
    values, directions = leading_eigenpairs((covariance + covariance.T) / 2, components)
    scaled = directions / np.sqrt(values)
    count = len(values)
    identity = _added_up(rows, lambda x: (centred(x) @ scaled).T @ (centred(x) @ scaled), length, "double").reshape(count, count) / n if count else np.zeros((0, 0))
    error = float(np.abs(identity - np.eye(count)).max(initial=0))
    shares = values / np.trace(covariance) if count else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _steps(batch, length)
            many = len(x) * count
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(np.repeat(np.arange(len(x)), count))), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(many, n)), pa.array(np.repeat(_squares(n * x - sums), count).tolist(), pa.decimal128(38)),
                pa.array((centred(x) @ scaled).ravel()), pa.array(np.tile(shares, len(x))), pa.array(np.full(many, error)),
            ], names=[c.split()[0] for c in schema.split(", ")])

    return rows.mapInArrow(project, schema).withColumnRenamed("id", id_column)


def _steps(batch: pa.RecordBatch, length: int) -> np.ndarray:
    entries = single(batch.column("vector")).flatten().to_numpy(zero_copy_only=False)
    return np.floor(entries * STEPS).astype(np.int64).reshape(-1, length) + OFFSET


def _squares(differences: np.ndarray) -> np.ndarray:
    """Exact sums of squares, as Python integers; the squares alone may not fit in 64 bits."""
    high, low = differences >> LOW_BITS, differences & ((1 << LOW_BITS) - 1)
    parts = [(a * b).sum(1).astype(object) for a, b in ((high, high), (high, low), (low, low))]
    return (parts[0] << 2 * LOW_BITS) + (parts[1] << LOW_BITS + 1) + parts[2]


def _added_up(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], length: int, kind: str) -> np.ndarray:
    """The sum of what ``of`` gives for blocks of vectors; each task sends its own sum once."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                more = of(_steps(batch, length)).ravel()
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64() if kind == "bigint" else pa.float64()))], names=["parts"])

    parts = rows.mapInArrow(add, f"parts array<{kind}>").select(F.posexplode("parts").alias("place", "part"))
    return np.array([r[1] for r in sorted(parts.groupBy("place").agg(F.sum("part")).collect())])


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix and their unit eigenvectors, in falling order.

    Eigenvalues that rounding alone may explain are left out.
    """
    total = float(np.trace(matrix))
    noise = total * len(matrix) * np.finfo(float).eps
    inertia = Inertia(matrix)
    count = min(count, inertia.above(noise)) if total > 0 else 0
    if not count:
        return np.zeros(0), np.zeros((len(matrix), 0))
    edges = _interval_edges(inertia, _cut_below(inertia, count, noise, 1.01 * total), 1.01 * total)
    found = [eigenpairs_between(matrix, low, high, inertia.above(low) - inertia.above(high)) for low, high in zip(edges[:-1], edges[1:], strict=True)]
    values, vectors = (np.concatenate([f[i] for f in reversed(found)], axis=-1) for i in (0, 1))
    return values[:count], vectors[:, :count]


def _interval_edges(inertia: Inertia, low: float, high: float) -> list[float]:
    """Bounds of intervals from ``low`` to just above the largest eigenvalue.

    An interval spans a factor of 8 at most, as a contour tells apart only what
    is not too small next to it, and its bounds keep away from eigenvalues.
    """
    least = low
    while high - low > 0.1 * (high - least) and high - low > 1e-15 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if inertia.above(middle) else (low, middle)
    edges = [least]
    while edges[-1] * 8 < high:
        edge = edges[-1] * 8
        while inertia.above(edge * 0.999) != inertia.above(edge * 1.001):
            edge *= 0.995
        edges.append(edge)
    return [*edges, high + 0.1 * (high - edges[-1])]


def _cut_below(inertia: Inertia, count: int, low: float, high: float) -> float:
    """A point in the gap below the ``count`` largest eigenvalues, or just below those that equal the last."""
    ends = []
    for wanted in (count, count + 1):
        at, to = low, high
        while to - at > 1e-3 * to and to - at > 1e-14 * high:
            middle = (at + to) / 2
            at, to = (middle, to) if inertia.above(middle) >= wanted else (at, middle)
        ends.append(at if wanted == count else to)
    return sum(ends) / 2 if ends[1] < ends[0] else ends[0]


class Inertia:
    """Counts eigenvalues of a symmetric matrix by the signs of an elimination of it, shifted.

    Reflections bring the matrix to three diagonals first, so a count takes
    steps in proportion to its length only.
    """

    def __init__(self, matrix: np.ndarray):
        rest, self.diagonal, self.squares = matrix, [], []
        while len(rest) > 1:
            self.diagonal.append(float(rest[0, 0]))
            side, rest = rest[1:, 0].copy(), rest[1:, 1:]
            size = float(np.linalg.norm(side))
            self.squares.append(size * size)
            side[0] += np.copysign(size, side[0])
            length = float(side @ side)
            if length:
                mixed = 2 / length * (rest @ side)
                mixed -= (mixed @ side / length) * side
                rest = rest - np.outer(side, mixed) - np.outer(mixed, side)
        self.diagonal.append(float(rest[0, 0]))
        self.smallest = np.finfo(float).eps * max(float(np.abs(matrix).max()), np.finfo(float).tiny)

    def above(self, shift: float) -> int:
        """How many eigenvalues are larger than ``shift``."""
        pivot, count = self.diagonal[0] - shift, 0
        for diagonal, square in zip(self.diagonal[1:], self.squares, strict=True):
            count += pivot > 0
            pivot = diagonal - shift - square / (pivot if abs(pivot) > self.smallest else -self.smallest)
        return count + (pivot > 0)


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, expected: int, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The ``expected`` eigenvalues in an interval and their unit eigenvectors, in falling order."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    places, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 - places))
    basis = np.random.default_rng(11).standard_normal((size, min(size, 2 * expected + 4)))
    for _ in range(rounds):
        projected = sum(w / 2 * (radius * t * np.linalg.solve((centre + radius * t) * np.eye(size) - matrix, basis)).real for w, t in zip(weights, turns, strict=True))
        basis, _ = np.linalg.qr(projected)
        values, mixing = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mixing
        inside = np.flatnonzero((values > low) & (values <= high))[::-1]
        errors = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside], axis=0)
        if len(inside) == expected and errors.max(initial=0) <= 50 * np.finfo(float).eps * np.abs(matrix).max():
            return values[inside], basis[:, inside]
    if len(inside) != expected:
        raise ArithmeticError(f"{len(inside)} of {expected} eigenvalues found between {low} and {high}")
    return values[inside], basis[:, inside]
