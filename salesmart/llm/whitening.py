"""Whitened embeddings: vectors turned and scaled so that their leading components are uncorrelated, each of variance 1.

The covariance comes from variances alone (polarisation): as var(a + b) = var(a) + var(b) + 2 cov(a, b), it is enough to
sum the squares of every dimension and of every sum of two dimensions.  Vectors lie on an integer grid and are centred at
whole numbers before they are squared, so all sums are exact, however far the data lie from zero and however they are
partitioned.  What is left on the driver is one square matrix of the dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.top_k import grid_vector
from salesmart.session import saved

EXACT = pa.decimal128(38)
# Grid values beyond this count as this.
FARTHEST = 1 << 40
# A component with a smaller share of the variance than this is rounding error, and has no scale.
LEAST_SHARE = 1e-12
# Rows that a task turns into a matrix at once.
ROWS = 4096


@dataclass
class Whitening:
    """How to whiten vectors of one length: centred, projected on `components` (columns) and divided by `scales`."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """x minus the whole numbers next to the means, these numbers, and what the sums exceed n times them by."""
        centre = centres(self.n, self.sums)
        return x - centre, centre, [s - self.n * int(c) for s, c in zip(self.sums, centre)]

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """One row for each vector; NaN in components without variance."""
        y, _, rest = self.centred(x)
        projected = (y - np.array([r / self.n for r in rest])) @ self.components
        found = self.explained > LEAST_SHARE
        return np.where(found, projected / np.sqrt(np.where(found, self.variances, 1.0)), np.nan)

    def deviations(self, x: np.ndarray) -> list[int]:
        """The sum over dimensions of (n * x - sum)^2 of each vector."""
        y, _, rest = self.centred(x)
        most = self.n * (int(np.abs(y).max(initial=0)) + 1)
        kind = np.int64 if most * most * max(len(rest), 1) < 1 << 62 else object
        return ((y.astype(kind) * self.n - np.array(rest, kind)) ** 2).sum(axis=1).tolist()


def centres(n: int, sums: list[int]) -> np.ndarray:
    return np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)


def exact_squares(y: np.ndarray) -> list[int]:
    """Sums over the rows of the squares of each dimension and of each sum of two, as the upper triangle by rows."""
    most = 2 * int(np.abs(y).max(initial=0))
    y = y if most * most * max(len(y), 1) < 1 << 62 else y.astype(object)
    out: list[int] = []
    for i in range(y.shape[1]):
        pairs = y[:, i + 1 :] + y[:, i : i + 1]
        out += [int((y[:, i] * y[:, i]).sum()), *(pairs * pairs).sum(axis=0).tolist()]
    return out


def covariance(n: int, rest: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix from the squares of centred values, where `rest` has the sums of these values."""
    d = len(rest)
    # n^2 times the variance of each dimension and of each sum of two, in whole numbers.
    variance = {(i, j): n * s - (rest[i] + (rest[j] if j != i else 0)) ** 2 for (i, j), s in squares.items()}
    out = np.zeros((d, d))
    for i in range(d):
        out[i, i] = variance[i, i] / (n * n)
        for j in range(i + 1, d):
            out[i, j] = out[j, i] = (variance[i, j] - variance[i, i] - variance[j, j]) / (2 * n * n)
    return out


def _matrices(batches: Iterator[pa.RecordBatch], column: str = "x") -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches with their vectors, all of one length, as matrices."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each length of vectors, their number and the sum of each dimension."""
    found: dict[int, list] = {}
    for batch in batches:
        sizes = pc.list_value_length(batch.column("x")).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes).tolist():
            for part, x in _matrices([batch.filter(pa.array(sizes == size))]):
                count, sums = found.get(size, (0, np.zeros(size, object)))
                found[size] = (count + part.num_rows, sums + x.sum(axis=0).astype(object))
    rows = [(size, i, count, Decimal(int(s))) for size, (count, sums) in found.items() for i, s in enumerate(sums)]
    columns = list(zip(*rows)) or [()] * 4
    kinds = [pa.int32(), pa.int32(), pa.int64(), EXACT]
    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["size", "i", "n", "total"])


def _squares(centre: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        i, j = np.triu_indices(len(centre))
        total = np.zeros(len(i), object)
        for _, x in _matrices(batches):
            total += np.array(exact_squares(x - centre), object)
        sums = pa.array([Decimal(int(t)) for t in total], EXACT)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], ["i", "j", "total"])

    return run


def _whitened_products(model: Whitening) -> Callable:
    """The sums of products of whitened components; component -1 is the constant 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = model.components.shape[1]
        total = np.zeros((k + 1, k + 1))
        for part, x in _matrices(batches):
            w = np.concatenate((model.whiten(x), np.ones((part.num_rows, 1))), axis=1)
            total += w.T @ w
        i, j = np.indices(total.shape)
        columns = [pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())]
        yield pa.RecordBatch.from_arrays(columns, ["i", "j", "total"])

    return run


def fit_whitening(grid: DataFrame, components: int) -> Whitening | None:
    """Fit on all rows of the column `x` (array<long>).  None if there are none.

    If vectors differ in length, those of the most common length count (of two, the longer).
    """
    sums = saved(grid.mapInArrow(_sums, "size int, i int, n long, total decimal(38,0)"), "vector-sums")
    merged = sums.groupBy("size", "i").agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,0)").alias("total"))
    most = merged.orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return None
    n, totals = most.n, [int(r.total) for r in merged.where(F.col("size") == most.size).orderBy("i").collect()]
    centre = centres(n, totals)
    same = grid.where(F.size("x") == len(totals))
    squares = same.mapInArrow(_squares(centre), "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    rest = [t - n * int(c) for t, c in zip(totals, centre)]
    matrix = covariance(n, rest, {(r.i, r.j): int(r.total) for r in squares.collect()})
    values, vectors = np.linalg.eigh(matrix)
    order = np.argsort(-values, kind="stable")[:components]
    trace = float(np.trace(matrix))
    explained = np.maximum(values[order], 0) / trace if trace else np.zeros(len(order))
    return Whitening(n, totals, vectors[:, order], values[order], explained)


def identity_error(grid: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at the worst entry.

    Components without variance are left out.
    """
    sums = grid.mapInArrow(_whitened_products(model), "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    k = model.components.shape[1]
    total = np.zeros((k + 1, k + 1))
    for r in sums.collect():
        total[r.i, r.j] = r.total
    mean = total[:k, k] / model.n
    off = np.abs(total[:k, :k] / model.n - np.outer(mean, mean) - np.eye(k))
    return float(np.nanmax(off)) if np.isfinite(off).any() else 0.0


def _whiten(model: Whitening, kept: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = model.components.shape[1]
        for part, x in _matrices(batches):
            row = pa.array(np.repeat(np.arange(part.num_rows), k))
            white = model.whiten(x).ravel()
            columns = [part.column(c).take(row) for c in kept]
            columns += [
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), part.num_rows)),
                pa.array([Decimal(v) for v in model.deviations(x)], EXACT).take(row),
                pa.array(white, mask=np.isnan(white)),
                pa.array(np.tile(model.explained, part.num_rows)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "component", "deviation", "whitened", "explained"])

    return run


def integer_grid(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null for a vector that is null or has a null or non-finite component."""
    return F.transform(grid_vector(vector, scale), lambda x: F.greatest(F.least(x, F.lit(FARTHEST)), F.lit(-FARTHEST)))


def whiten_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 8, scale: int = 1024) -> DataFrame:
    """Whiten all vectors by their own covariance; a row for each vector and component.

    Returns the id, `component` (from 1, by falling variance), `n` (vectors that the covariance is taken over),
    `deviation` (the sum over dimensions of (n * x - sum)^2, exact), `whitened`, `explained` (the component's share of
    the variance) and `identity_error` (how far the whitened vectors' covariance is from the identity).

    Vectors are rounded down to a grid of 1 / `scale`.  Those that are null or empty, or hold a null or non-finite
    component, are left out, and so are those that differ in length from most others.  Repeated rows all count.  A
    component without variance, as when all vectors are equal, has no scale: `whitened` is null.  Without any vector
    the result is empty.
    """
    grid = vectors.select(F.col(id_column), integer_grid(F.col(vector_column), scale).alias("x")).where("x IS NOT NULL AND size(x) > 0")
    schema = grid.select(
        F.col(id_column), F.lit(0).alias("component"), F.lit(None).cast("decimal(38,0)").alias("deviation"),
        F.lit(None).cast("double").alias("whitened"), F.lit(0.0).alias("explained"),
    ).schema
    model = fit_whitening(grid, components)
    if model is None:
        rows, n, error = grid.sparkSession.createDataFrame([], schema), 0, 0.0
    else:
        same = grid.where(F.size("x") == len(model.sums))
        rows, n, error = same.mapInArrow(_whiten(model, [id_column]), schema), model.n, identity_error(same, model)
    return rows.select(
        id_column, "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error")
    )
