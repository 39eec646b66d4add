"""Nearest vectors through several indexes over parts of binary codes.

A learned rotation turns vectors into 64-bit codes in which near vectors
differ in few bits.  Codes are cut into eight bytes with an index for each.
Two codes within a radius differ in few bits in at least one byte, so looking
up the close values of each byte finds every code within the radius.  The
original vectors decide the order of what is found.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

BITS, PARTS = 64, 8
_DISTANCE = np.unpackbits((np.arange(256)[:, None] ^ np.arange(256)).astype(np.uint8)[..., None], axis=2).sum(2)


def learn_rotation(sample: np.ndarray, rounds: int = 40) -> np.ndarray:
    """A projection to ``BITS`` values whose signs keep as much of the sample's nearness as a rotation can."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, ::-1][:, :BITS]
    axes = np.pad(axes, ((0, 0), (0, BITS - axes.shape[1])))
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(BITS, BITS)))[0]
    flat = sample @ axes
    for _ in range(rounds):  # signs for the rotation, then the rotation for the signs
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return axes @ turn


class CodeIndex:
    """Codes filed under the value of each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(codes[:, p], kind="stable") for p in range(PARTS)]
        self.first = [np.searchsorted(codes[o, p], np.arange(257)) for p, o in enumerate(self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all codes that differ from ``code`` in at most ``radius`` bits."""
        share, spare = divmod(radius, PARTS)
        found = np.zeros(len(self.codes), bool)
        for p in range(PARTS):  # if all bytes differed in more, the sum would exceed the radius
            for value in np.flatnonzero(_DISTANCE[code[p]] <= share - (p > spare)):
                found[self.order[p][self.first[p][value]:self.first[p][value + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[_DISTANCE[self.codes[rows], code].sum(1) <= radius]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, radius: int = 28, sample_rows: int = 10_000,
            block_rows: int = 20_000, query_rows: int = 1_000) -> DataFrame:
    """The ``k`` vectors of largest cosine for each query, other than the query's own row.

    Both tables have ``vec_id`` (distinct, not null) and ``embedding``; other
    columns are ignored.  Vectors that are null, all zero, or hold a null or a
    value that is not finite take no part; nor do those of another length than
    most.  The rotation is learned on ``sample_rows`` vectors at most; all
    vectors are indexed.  In each block of vectors, ``radius`` grows until
    ``k`` are found.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    cosine in double precision; ties go to the smaller ``vec_id``.
    """
    valid = lambda d: d.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "embedding is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    schema = T.StructType.fromDDL("query_id long, rank int, vec_id long, score double")
    vectors, queries = valid(vectors), valid(queries)
    width = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], schema)
    vectors, queries = (d.where(F.size("embedding") == width.n) for d in (vectors, queries))
    sample = np.array([r.embedding for r in vectors.orderBy(F.xxhash64("vec_id")).limit(sample_rows).collect()])
    rotation = learn_rotation(sample / np.abs(sample).max(1, keepdims=True))
    blocks, query_blocks = math.ceil(width["count"] / block_rows), math.ceil(queries.count() / query_rows)

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = np.stack([np.array(v) for v in table["embedding"].to_pylist()])
        signs = (rows / np.abs(rows).max(1, keepdims=True)) @ rotation > 0
        return table["vec_id"].to_numpy(), rows, np.packbits(signs, axis=1)

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(queries) and len(vectors):
            ids, rows, codes = matrix(vectors)
            index, lengths = CodeIndex(codes), np.sqrt((rows * rows).sum(1))
            for query, row, code in zip(*matrix(queries)):
                reach, found = radius, np.zeros(0, np.int64)
                while True:
                    found = index.within(code, reach)
                    found = found[ids[found] != query]
                    if len(found) >= k or reach >= BITS:
                        break
                    reach += PARTS
                score = (rows[found] * row).sum(1) / (lengths[found] * np.sqrt((row * row).sum()))
                best = np.lexsort((ids[found], -score))[:k]
                out += zip([query] * len(best), ids[found][best].tolist(), score[best].tolist())
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, zip(*out)))) if out else
                        {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                         "score": pa.array([], pa.float64())})

    def blocked(d: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        return (d.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n))))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(max(1, others) - 1)).cast("array<long>"))))

    near = (blocked(queries, "q", query_blocks, "v", blocks).groupBy("q", "v")
            .cogroup(blocked(vectors, "v", blocks, "q", query_blocks).groupBy("q", "v"))
            .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
