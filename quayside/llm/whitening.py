"""Whitening of embeddings through a pivoted Cholesky factor.

The centred scatter matrix is factored by Cholesky's method, largest remaining
diagonal entry first, which also finds its rank.  One-sided Jacobi rotations
then make the factor's columns orthogonal: their squared lengths are the
eigenvalues, and the columns divided by their lengths the components.  The
factor is never multiplied out again, so small eigenvalues keep their digits.

Spark sums counts, means and products over all rows; only matrices of the
embedding's own width reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quayside.llm.vectors import matrix

#: A component whose share of the variance is below this has none.
NO_VARIANCE = 1e-13


class Model(NamedTuple):
    """What whitening needs: rows and sums of the fit list, eigenvalues by falling size, and unit components as columns."""

    rows: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Whole-number vectors less the mean; the whole part is taken off exactly, before rounding."""
        whole = self.sums // self.rows
        return (vectors - whole) - (self.sums - whole * self.rows) / self.rows

    def whitened(self, vectors: np.ndarray, components: int) -> np.ndarray:
        """Projections on the first components, each with variance 1."""
        return self.centred(vectors) @ (self.components[:, :components] / np.sqrt(self.eigenvalues[:components]))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with matrix = L L'; rows in their own order, as many columns as the matrix has rank.

    With the rows put into pivot order, L is lower triangular.
    """
    left = np.diag(matrix).astype(float).copy()
    least = len(left) * np.finfo(float).eps * max(left.max(initial=0.0), 0.0)
    factor = np.zeros((len(left), len(left)))
    for k in range(len(left)):
        pivot = int(np.argmax(left))
        if left[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[left == -np.inf] = 0.0
        factor[:, k] = column
        left -= column**2
        left[pivot] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal (one-sided Jacobi).

    Each step turns disjoint pairs together; the pairs of a sweep are dealt as in a
    round-robin tournament, so that every two columns meet once.
    """
    turned = factor.copy()
    count = turned.shape[1] + turned.shape[1] % 2
    if turned.shape[1] < 2:
        return turned
    seats = np.arange(count)
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(count - 1):
            left, right = seats[: count // 2], seats[count // 2 :][::-1]
            real = np.maximum(left, right) < turned.shape[1]
            a, b = left[real], right[real]
            x, y = turned[:, a], turned[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            cosine = np.abs(xy) / np.sqrt(np.maximum(xx * yy, np.finfo(float).tiny))
            largest = max(largest, cosine.max(initial=0.0))
            half = (yy - xx) / np.where(xy == 0, 1.0, 2 * xy)
            tangent = np.where(xy == 0, 0.0, np.where(half < 0, -1.0, 1.0) / (np.abs(half) + np.hypot(1.0, half)))
            cos = 1 / np.hypot(1.0, tangent)
            turned[:, a], turned[:, b] = cos * (x - tangent * y), cos * (y + tangent * x)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if largest < 4 * np.finfo(float).eps * np.sqrt(len(turned)):
            break
    return turned


def _summed(rows: DataFrame, width: int, products: object) -> np.ndarray:
    """The sum over all rows of a square matrix that ``products`` makes of each block of vectors."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                total += products(matrix(batch.column(0)))
        i, j = np.triu_indices(width)
        yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), "value": total[i, j]})

    found = (rows.mapInArrow(blocks, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
             .toPandas())
    out = np.zeros((width, width))
    out[found["i"], found["j"]] = out[found["j"], found["i"]] = found["value"]
    return out


def fit(vectors: DataFrame, column: str = "vector") -> Model | None:
    """Learn components from whole-number vectors of one length; None if there are no rows.

    Components without variance are left out, so there may be fewer than the vectors have entries.
    """
    rows = vectors.select(column)
    sums = (rows.select(F.posexplode(column).alias("at", "x")).groupBy("at")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("sum")).orderBy("at").collect())
    if not sums:
        return None
    blank = Model(sums[0]["n"], np.array([int(r["sum"]) for r in sums]), np.empty(0), np.empty((len(sums), 0)), 0.0)

    def scatter(block: np.ndarray) -> np.ndarray:
        centred = blank.centred(block)
        return centred.T @ centred

    covariance = _summed(rows, len(sums), scatter) / blank.rows
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    values = (turned**2).sum(0)
    order = np.argsort(-values, kind="stable")
    variance = float(np.trace(covariance))
    order = order[values[order] > NO_VARIANCE * variance]
    return blank._replace(eigenvalues=values[order], components=turned[:, order] / np.sqrt(values[order]), variance=variance)


def identity_error(vectors: DataFrame, model: Model, components: int, column: str = "vector") -> float:
    """The largest entry, by size, of the whitened rows' covariance less the identity, measured on all rows."""
    width = min(components, len(model.eigenvalues))
    if not width:
        return 0.0
    rows = vectors.select(column)

    def block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            if batch.num_rows:
                total += model.whitened(matrix(batch.column(0)), width).sum(0)
        yield pa.RecordBatch.from_pydict({"at": np.arange(width, dtype=np.int32), "sum": total})

    sums = rows.mapInArrow(block_sums, "at int, sum double").groupBy("at").agg(F.sum("sum").alias("sum")).orderBy("at").collect()
    mean = np.array([r["sum"] for r in sums]) / model.rows

    def scatter(block: np.ndarray) -> np.ndarray:
        centred = model.whitened(block, width) - mean
        return centred.T @ centred

    return float(np.abs(_summed(rows, width, scatter) / model.rows - np.eye(width)).max())


def whiten(vectors: DataFrame, model: Model, components: int, column: str = "vector") -> DataFrame:
    """Replace each whole-number vector by ``whitened`` (array of double) and ``deviation``.

    The deviation is the sum over dimensions of (n x - S)^2, with n rows and sums S
    in the fit list; it is exact, and null where 64 bits can't hold it.
    """
    names = [c for c in vectors.columns if c != column]
    width = min(components, len(model.eigenvalues))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block = matrix(batch.column(batch.num_columns - 1))
                # Products and sums of 64-bit numbers are right whenever the true result fits, whatever overflows before.
                gap = block * np.int64(model.rows) - wrapped
                deviation = (gap * gap).sum(1)
                size = ((model.centred(block) * float(model.rows)) ** 2).sum(1)
                lost = (size > 1.000001 * 2.0**63) | ((size > 2.0**62) & (deviation < 0))
                whitened = model.whitened(block, width)
                ends = np.arange(0, width * len(block) + 1, width or 1, dtype=np.int32)[: len(block) + 1]
                ends = ends if width else np.zeros(len(block) + 1, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(deviation, mask=lost), pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))],
                    names=[*names, "deviation", "whitened"])

    wrapped = np.array([(int(s) + 2**63) % 2**64 - 2**63 for s in model.sums], dtype=np.int64)
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in vectors.schema.fields if f.name != column)
    return vectors.select(*[f"`{c}`" for c in names], column).mapInArrow(project, f"{kinds}deviation bigint, whitened array<double>")
