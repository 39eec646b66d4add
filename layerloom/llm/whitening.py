"""Whitening of embeddings, each different vector once.

Vectors are rounded to whole numbers first, so repeated ones are equal and all
sums are exact.  Equal vectors form one row with a count.  The covariance is a
matrix product of the centred distinct vectors, weighted by their counts, and
the whitened vectors find their way back to all rows by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerloom.llm.components import stored

#: Directions whose share of the largest spread is below this have none but rounding errors.
_NO_SPREAD = 1e-12


def round_vectors(vectors: DataFrame, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``x``, the entries of ``embedding`` as whole numbers ``floor(scale * entry) + offset``.

    Leaves out vectors that are null or empty, that hold a null or a value that
    is not finite, or one beyond 2^52 once scaled.
    """
    entry = F.col("embedding").cast("array<double>")
    usable = F.forall(entry, lambda c: F.coalesce(F.abs(c * scale) < 2.0 ** 52, F.lit(False)))  # NaN is larger
    x = F.when(usable & (F.size("embedding") > 0), F.transform(entry, lambda c: F.floor(c * scale) + offset))
    return vectors.select("vec_id", x.alias("x")).where("x is not null")


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _total(distinct: DataFrame, width: int, columns: int, partial: Callable[[np.ndarray, np.ndarray], np.ndarray],
           vector: str, kind: type) -> np.ndarray:
    """The sum over all rows of ``partial(vectors, counts)``, a matrix with ``columns`` columns.

    Each task adds up its own rows; Spark then adds the matrices row by row.
    """
    of = {float: "double", int: "long"}[kind]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + partial(_rows(batch[vector], width), batch["times"].to_numpy())
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "part": total.tolist()})

    def merge(key: tuple, parts: pa.Table) -> pa.Table:
        total = _rows(parts["part"].combine_chunks(), columns).sum(0)
        return pa.table({"i": pa.array([key[0].as_py()], pa.int32()), "part": [total.tolist()]})

    schema = f"i int, part array<{of}>"
    rows = (distinct.select(vector, "times").mapInArrow(add, schema).groupBy("i").applyInArrow(merge, schema)
            .orderBy("i").collect())
    return np.array([r.part for r in rows], kind)


@dataclass(frozen=True)
class Whitening:
    """What a fit learned: ``n`` vectors with ``sums``, and a column for each component in ``axes``."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """``sum((n * x - sums)^2)`` of each row, exact; None beyond 64 bits."""
        centre = self.sums // self.n  # taken off first, so products stay small
        apart = self.n * (x - centre) - (self.sums - self.n * centre)
        if np.square(apart.astype(float)).sum(1).max(initial=0) < 2.0 ** 62:
            return np.square(apart).sum(1).tolist()
        exact = [sum(int(d) ** 2 for d in row) for row in apart]
        return [d if d < 2 ** 63 else None for d in exact]

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.axes


def fit_whitening(distinct: DataFrame, width: int, components: int, by_count: bool = True) -> Whitening:
    """The whitening of ``distinct`` vectors ``x`` that occur ``times`` each.

    ``by_count=False`` gives every different vector the weight one.  Components
    are numbered by falling spread, ``components`` at most; directions in which
    the vectors don't differ have none.
    """
    weight = (lambda times: times) if by_count else np.ones_like
    sums = _total(distinct, width, width + 1, lambda x, times: (
        np.append(weight(times) @ x, weight(times).sum())[None]), "x", int)[0]
    n, sums = int(sums[-1]), sums[:-1]

    def product(x: np.ndarray, times: np.ndarray) -> np.ndarray:
        apart = x - sums / n
        return (apart * weight(times)[:, None]).T @ apart

    covariance = _total(distinct, width, width, product, "x", float) / n
    spread, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    spread, axes = spread[::-1], axes[:, ::-1]
    kept = np.flatnonzero(spread > _NO_SPREAD * max(spread[0], 0))[:components] if spread[0] > 0 else []
    return Whitening(n, sums, axes[:, kept] / np.sqrt(spread[kept]), spread[kept] / max(np.trace(covariance), 1e-300))


def whiten(vectors: DataFrame, components: int = 32, by_count: bool = True) -> DataFrame:
    """Whitened coordinates of ``vectors`` (``vec_id``, ``x`` of whole numbers, see :func:`round_vectors`).

    Returns for every row ``vec_id``, ``n`` (vectors in the fit), ``deviation``
    (``sum((n * x - sums)^2)``, exact; null beyond 64 bits) and ``whitened``, with
    a value for each component; ``explained``, each component's share of all
    spread; and ``identity_error``, how far the covariance of the whitened
    vectors is from the identity at most.  Repeated rows stay and weigh as often
    as they occur, unless ``by_count`` is false.  Vectors of another length than
    most take no part (of equally frequent lengths the largest counts), nor do
    any if all are equal.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    vectors = vectors.select("vec_id", "x")
    distinct = stored(vectors.groupBy("x").agg(F.count("*").alias("times")), "distinct-vectors")
    width = distinct.groupBy(F.size("x").alias("width")).agg(F.sum("times").alias("n")).orderBy(
        F.desc("n"), F.desc("width")).first()
    if width is None:
        return spark.createDataFrame([], schema)
    width = width.width
    distinct = distinct.where(F.size("x") == width)
    model = fit_whitening(distinct, width, components, by_count)
    k = len(model.explained)
    if not k:
        return spark.createDataFrame([], schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _rows(batch["x"], width)
                flat = pa.array(model.apply(x).ravel())
                yield pa.RecordBatch.from_pydict({
                    "x": batch["x"], "times": batch["times"], "deviation": pa.array(model.deviations(x), pa.int64()),
                    "whitened": pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * k, pa.int32()), flat)})

    done = stored(distinct.mapInArrow(apply, "x array<long>, times long, deviation long, whitened array<double>"),
                  "whitened-vectors")
    weight = (lambda times: times) if by_count else np.ones_like
    mean = _total(done, k, k, lambda y, times: (weight(times) @ y)[None], "whitened", float)[0] / model.n
    spread = _total(done, k, k, lambda y, times: ((y - mean) * weight(times)[:, None]).T @ (y - mean),
                    "whitened", float) / model.n
    error = float(np.abs(spread - np.eye(k)).max())
    return vectors.join(done, "x").select(
        "vec_id", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(model.explained.tolist()).alias("explained"), F.lit(error).alias("identity_error"))
