"""Whitening of embeddings: turned to their principal components, each with unit variance.

Sums and covariances are added up inside tasks. Only a covariance, whose size
is the square of a vector's length, reaches the driver. There its eigenvectors
are found in single precision and corrected by a few matrix products in double
precision (the refinement of Ogita and Aishima). Directions whose eigenvalues
are too close to tell apart are settled by an eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.tables import stored

MOST_ROUNDS = 20
#: Variance below this share of the largest is rounding, not spread.
NO_SPREAD = 1e-13
#: Eigenvalues within this share of the matrix's size: dividing rounding errors by their gap would turn their vectors too far.
NEAR = 1e-8


@dataclass(frozen=True)
class Whitening:
    """What is known of ``n`` different vectors of whole numbers of one length.

    ``sums`` are the exact sums of each entry, ``axes`` the components as
    columns, ``values`` their variances, ``shares`` of all variance, and
    ``error`` how far the covariance of the whitened vectors is from the identity.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray | None = None
    values: np.ndarray | None = None
    shares: np.ndarray | None = None
    error: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less the mean, whose whole part is taken off before anything is rounded."""
        return (x - self.sums // self.n) - self.sums % self.n / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Coordinates along the components; NaN along one without spread."""
        return self.centred(x) @ self.axes / np.sqrt(np.where(self.values > 0, self.values, np.nan))

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Exact squared lengths of ``n * x - sums``; null where one does not fit into 64 bits."""
        far = self.n * x - self.sums
        about = ((self.n * self.centred(x)) ** 2).sum(axis=1)
        return pa.array((far * far).sum(axis=1), mask=about > 2.0**63 * (1 - 1e-9))


def refined(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Correct the approximate eigenvectors ``x`` of ``a`` once.

    Returns the new vectors, their values, the least gap between values that
    can tell two vectors apart, and the largest correction.
    """
    r = np.eye(len(a)) - x.T @ x
    s = x.T @ a @ x
    s = (s + s.T) / 2
    values = np.diag(s) / (1 - np.diag(r))
    least = max(2 * (np.linalg.norm(s - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(r)), NEAR * np.linalg.norm(a))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > least
    step = np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
    return x + x @ step, values, least, float(np.abs(step).max())


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors of a symmetric matrix, to double precision."""
    size = np.abs(a).max() or 1.0
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    for _ in range(MOST_ROUNDS):
        x, values, least, change = refined(a, x)
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        edges = np.flatnonzero(np.r_[True, -np.diff(values) > least, True])
        for start, stop in zip(edges[:-1], edges[1:]):
            if stop - start > 1:
                close = np.linalg.qr(x[:, start:stop])[0]
                x[:, start:stop] = close @ np.linalg.eigh(close.T @ a @ close)[1][:, ::-1]
        if change < 4 * np.finfo(float).eps:
            break
    x /= np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order]


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A column of arrays of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def added_up(vectors: DataFrame, length: int, part: Callable[[np.ndarray], np.ndarray], number: str) -> np.ndarray:
    """The sum of ``part(x)`` over batches ``x`` of the vectors of one length, cell by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + part(matrix(batch.column("x"), length))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "part"])

    chosen = vectors.where(F.size("x") == length).select("x")
    found = chosen.mapInArrow(run, f"cell long, part {number}").groupBy("cell").agg(F.sum("part").alias("part"))
    return found.toArrow().sort_by("cell")["part"].to_numpy()


def fit_whitening(vectors: DataFrame, most: int = 16) -> dict[int, Whitening]:
    """For each length of the arrays ``x`` of whole numbers, their first ``most`` components; equal vectors count once."""
    fitted = stored(vectors.select("x").distinct(), "different-vectors")
    found = {}
    for length in sorted(r.n for r in fitted.select(F.size("x").alias("n")).distinct().where("n > 0").collect()):
        n, *sums = added_up(fitted, length, lambda x: np.r_[len(x), x.sum(axis=0)], "long").tolist()
        model = Whitening(n, np.array(sums))
        covariance = added_up(fitted, length, lambda x: model.centred(x).T @ model.centred(x), "double").reshape(length, length) / n
        values, axes = eigenvectors((covariance + covariance.T) / 2)
        values = np.where(values > NO_SPREAD * values[0], values, 0.0)
        total = np.trace(covariance)
        model = replace(model, axes=axes[:, :most], values=values[:most], shares=values[:most] / total if total > 0 else values[:most])
        spread = int((model.values > 0).sum())
        if spread:
            whitened = added_up(fitted, length, lambda x: model.whiten(x)[:, :spread].T @ model.whiten(x)[:, :spread], "double") / n
            model = replace(model, error=float(np.abs(whitened.reshape(spread, spread) - np.eye(spread)).max()))
        found[length] = model
    return found


def on_grid(vectors: DataFrame, steps: int, shift: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, x)``: each entry as a whole number of ``1 / steps``, rounded down, plus ``shift``.

    Vectors that are null or hold null, non-finite or very large entries (2^53 steps) are left out.
    """
    rows = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].cast("array<double>").alias("v"))
    sound = F.forall("v", lambda c: c.isNotNull() & (F.abs(c) * steps < 2.0**53))
    return rows.where(sound).select("id", F.transform("v", lambda c: F.floor(c * steps).cast("long") + F.lit(shift)).alias("x"))


def whiten(vectors: DataFrame, most: int = 16, id_col: str = "vec_id") -> DataFrame:
    """One row per vector of ``(id, x)`` and component, up to ``most``.

    ``whitened`` is the vector's coordinate along the component, less the mean
    and over the standard deviation; null where the component has no spread.
    ``explained`` is the component's share of the variance, ``deviation`` the
    exact squared distance from the mean times ``n`` squared, null beyond 64
    bits. Vectors of different lengths are fitted apart. Repeated vectors each
    keep their rows, but count once in the fit; an empty table gives no rows.
    """
    models = fit_whitening(vectors, most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("x"))
            for length, model in models.items():
                some = batch.filter(pc.equal(lengths, length))
                rows, width = some.num_rows, len(model.values)
                if not rows:
                    continue
                x = matrix(some.column("x"), length)
                repeated = pa.array(np.repeat(np.arange(rows), width))
                values = model.whiten(x).ravel()
                constant = lambda v, kind: pa.array([v] * (rows * width), kind)
                yield pa.RecordBatch.from_arrays([
                    some.column("id").take(repeated), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), rows)), constant(model.n, pa.int64()),
                    model.deviations(x).take(repeated), pa.array(values, mask=np.isnan(values)), pa.array(np.tile(model.shares, rows)), constant(model.error, pa.float64()),
                ], ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    schema = f"id {vectors.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return vectors.select("id", "x").mapInArrow(run, schema).withColumnRenamed("id", id_col)
