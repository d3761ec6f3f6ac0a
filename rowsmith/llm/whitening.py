"""Whitening of embeddings by their leading principal components, found with Jacobi-Davidson.

The covariance is never formed. Each step multiplies a few directions by it in one pass over
the vectors; only sums of their length reach the driver.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.tables import prepare, written

COMPONENTS = 4
# Steps of the inner solver for each correction, and how far it has to reduce the residual.
INNER_STEPS, INNER_REDUCTION = 3, 0.1
# Random directions to start from, directions kept before the search goes on from the best ones only, and the most rounds of it.
START, BASIS, ROUNDS = 32, 96, 200
# Partial sums that the driver adds up; more are added in tasks first.
DRIVER_PARTS = 16
# A residual of this share of the largest eigenvalue is rounding error.
PRECISION = 1e-13


class Covariance:
    """Products with the covariance of a table of vectors, each a distributed pass."""

    def __init__(self, vectors: DataFrame):
        """`vectors` has one column `x` of long arrays of equal length."""
        self.vectors, self.partitions = vectors, vectors.rdd.getNumPartitions()
        widths = vectors.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
        self.n, self.width = widths[0], widths[2] or 0
        if widths[1] != widths[2]:
            raise ValueError(f"vectors of {widths[1]} to {widths[2]} components")
        self.sums = self._total(_column_sums, "array<long>") if self.n else np.zeros(0, dtype=np.int64)
        self.mean = self.sums / max(self.n, 1)
        self.trace = float(self._total(_squares(self.mean), "array<double>")[0]) / self.n if self.n else 0.0

    def _total(self, partial, kind: str) -> np.ndarray:
        """The sum of what `partial` gives for each partition."""
        sums = self.vectors.mapInArrow(partial, f"values {kind}")
        if self.partitions > DRIVER_PARTS:
            sums = sums.repartition(DRIVER_PARTS).mapInArrow(_column_sums, f"values {kind}")
        return np.sum([row[0] for row in sums.collect()], axis=0)

    def times(self, directions: np.ndarray) -> np.ndarray:
        """The covariance times each column."""
        return self._total(_product(self.mean, directions), "array<double>").reshape(directions.shape) / self.n


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _partial(total: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["values"])


def _column_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            part = _matrix(batch.column(0)).sum(axis=0)
            total = part if total is None else total + part
    yield from _partial(total)


def _squares(mean: np.ndarray):
    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _partial(np.array([sum(float(((_matrix(b.column(0)) - mean) ** 2).sum()) for b in batches if b.num_rows)]))

    return squares


def _product(mean: np.ndarray, directions: np.ndarray):
    def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(directions.shape)
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch.column(0)) - mean
                total += centred.T @ (centred @ directions)
        yield from _partial(total)

    return product


def minres(right: np.ndarray, steps: int = INNER_STEPS, reduction: float = INNER_REDUCTION) -> Generator[np.ndarray, np.ndarray, np.ndarray]:
    """Solve A x = right for a symmetric A by minimal residuals.

    Yields each direction to be multiplied by A and is sent the product, so that several
    systems can share one pass over the data. Returns x.
    """
    x, residual = np.zeros_like(right), right.copy()
    p, s = [right], [(yield right)]
    enough = reduction * np.linalg.norm(right)
    for step in range(steps):
        size = s[0] @ s[0]
        if size <= 0:
            break
        share = residual @ s[0] / size
        x, residual = x + share * p[0], residual - share * s[0]
        if np.linalg.norm(residual) <= enough or step == steps - 1:
            break
        direction, product = s[0], (yield s[0])
        for before, image in zip(p, s):
            overlap = product @ image / (image @ image)
            direction, product = direction - overlap * before, product - overlap * image
        p, s = [direction, p[0]], [product, s[0]]
    return x


def _corrections(covariance: Covariance, pairs: list[tuple[float, np.ndarray, np.ndarray]], locked: list[np.ndarray]) -> list[np.ndarray]:
    """For each Ritz pair (value, vector, residual) the correction at right angles to it and to what is locked."""
    fixed = [np.column_stack([*locked, vector]) for _, vector, _ in pairs]
    across = lambda k, v: v - fixed[k] @ (fixed[k].T @ v)
    solvers = [minres(-across(k, residual)) for k, (_, _, residual) in enumerate(pairs)]
    asked, solved = {k: next(solver) for k, solver in enumerate(solvers)}, {}
    while asked:
        directions = {k: across(k, v) for k, v in asked.items()}
        products = covariance.times(np.column_stack(list(directions.values())))
        asked = {}
        for (k, v), product in zip(directions.items(), products.T):
            try:
                asked[k] = solvers[k].send(across(k, product - pairs[k][0] * v))
            except StopIteration as end:
                solved[k] = end.value
    return [across(k, solved[k]) for k in range(len(pairs))]


def _orthonormal(new: list[np.ndarray], basis: np.ndarray) -> np.ndarray:
    """What the new directions add to a basis, as unit vectors."""
    added = []
    for v in new:
        size = np.linalg.norm(v)
        for _ in range(2):  # the second time removes what rounding left
            for b in (basis, *(a[:, None] for a in added)):
                v = v - b @ (b.T @ v)
        if np.linalg.norm(v) > 1e-10 * size > 0:
            added.append(v / np.linalg.norm(v))
    return np.column_stack(added) if added else np.empty((len(basis), 0))


def leading_components(covariance: Covariance, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their unit vectors (columns), to double precision.

    Components without any variance are left out.
    """
    width = covariance.width
    count = min(count, width)
    if covariance.trace <= 0 or not count:
        return np.empty(0), np.empty((width, 0))
    rng = np.random.default_rng(11)
    values, locked = [], []
    basis = _orthonormal(list(rng.standard_normal((min(START, width), width))), np.empty((width, 0)))
    images = covariance.times(basis)
    for _ in range(ROUNDS):
        inner = basis.T @ images
        ritz, turns = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turns = ritz[::-1], turns[:, ::-1]
        vectors, products = basis @ turns, images @ turns
        wanted = range(min(count - len(locked), len(ritz)))
        pairs = [(ritz[k], vectors[:, k], products[:, k] - ritz[k] * vectors[:, k]) for k in wanted]
        good = 0
        for _, _, residual in pairs:
            if np.linalg.norm(residual) > PRECISION * max([*values, ritz[0]]):
                break
            good += 1
        values += ritz[:good].tolist()
        locked += list(vectors[:, :good].T)
        if len(locked) == count:
            break
        keep = slice(good, None if len(ritz) < BASIS else good + 2 * count)
        basis, images = vectors[:, keep], products[:, keep]
        known = np.column_stack([*locked, basis])
        corrections = _corrections(covariance, pairs[good:], locked)
        added = _orthonormal(corrections, known)
        if not added.shape[1] and known.shape[1] < width:  # the corrections were rounding error
            added = _orthonormal([rng.standard_normal(width)], known)
        if added.shape[1]:
            basis, images = np.column_stack([basis, added]), np.column_stack([images, covariance.times(added)])
    else:
        raise ArithmeticError(f"only {len(locked)} of {count} components reached double precision")
    order = np.argsort(values)[::-1]
    order = order[np.array(values)[order] > 1e-12 * covariance.trace]
    return np.array(values)[order], np.column_stack(locked)[:, order]


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sums of (n * x - sums) ** 2; None where one exceeds 64 bits."""
    most = max(abs(int(x.max())), abs(int(x.min()))) * n + int(np.abs(sums).max())
    if most * most * x.shape[1] < 1 << 63:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    totals = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [t if t < 1 << 63 else None for t in totals]


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "x", count: int = COMPONENTS) -> DataFrame:
    """Every vector on the leading principal components, with variance 1 on each.

    `vector_col` holds long arrays of one length; null ones, and those with null entries, are
    dropped. Repeated vectors count once in the fit and are each returned. Returns a row for
    each vector and component: the id column, component (from 1), n (vectors in the fit),
    deviation (of n * x from the fit's sums, squared and summed exactly; null beyond 64 bits),
    whitened, explained (the component's share of all variance) and identity_error (how far
    the covariance of the whitened fit is from the identity). Components without variance are
    left out, so a table of equal vectors gives no rows.
    """
    prepare(vectors.sparkSession)
    whole = F.forall(vector_col, lambda v: v.isNotNull()) & (F.size(vector_col) > 0)
    rows = written(vectors.where(whole).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("x")), "vectors")
    covariance = Covariance(written(rows.select("x").distinct(), "fit"))
    values, components = leading_components(covariance, count)
    scaled = components / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance.times(scaled) - np.eye(len(values))).max()) if len(values) else 0.0
    n, sums, mean, shares = covariance.n, covariance.sums, covariance.mean, values / (covariance.trace or 1.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(shares):
                x, k = _matrix(batch.column("x")), len(shares)
                each = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)),
                    pa.array(_deviations(x, n, sums), pa.int64()).take(each), pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(shares, len(x))), pa.array(np.full(len(each), error)),
                ], names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    columns = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.mapInArrow(project, columns).withColumnRenamed("id", id_col)
