"""Packing of texts of different lengths into training sequences of several permitted sizes."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attention_cost(size: int, fixed: float = 256.0, span: float = 65536.0) -> float:
    """Relative cost of a sequence: a fixed part, one linear in its size and one for attention."""
    return fixed + size + size * size / span


def best_mix(lengths: np.ndarray, sizes: Sequence[int],
             cost: Callable[[int], float] = attention_cost) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """The cheapest of all :func:`best_fit` packings, one for each set of sizes that may be opened.

    Which sizes go well together depends on all lengths: a large size pays only
    if small pieces fill it.  The result never costs more than bins of one size.
    """
    most = int(lengths.max(initial=0))
    sets = [chosen for n in range(1, len(sizes) + 1) for chosen in combinations(sorted(sizes), n) if chosen[-1] >= most]
    packings = (best_fit(lengths, sizes, cost, chosen) for chosen in sets)
    return min(packings, key=lambda packing: sum(map(cost, packing[2])))


def best_fit(lengths: np.ndarray, sizes: Sequence[int], cost: Callable[[int], float] = attention_cost,
             opened: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Bin and offset of each length, and the size of each bin.

    Longest first, each piece goes into the open bin that it fills best.  If
    it fits in none, it opens the size with the least cost for what the bin
    can hold of the pieces still to come; ``opened`` limits the choice.  In the
    end each bin shrinks to the smallest permitted size that holds its contents.
    """
    sizes = sorted(sizes)
    opened = sorted(opened or sizes)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled, capacity = [], []
    open_bins: dict[int, list[int]] = {}  # by room left
    rooms: list[int] = []
    left = int(lengths.sum())
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], rooms[at]
        else:
            room = min((s for s in opened if s >= length), key=lambda s: cost(s) / max(1, min(s, left)))
            chosen = len(filled)
            filled.append(0)
            capacity.append(room)
        bins[i], offsets[i] = chosen, filled[chosen]
        filled[chosen] += length
        left -= length
        if room := room - length:
            if room not in open_bins:
                open_bins[room] = []
                insort(rooms, room)
            open_bins[room].append(chosen)
    return bins, offsets, [sizes[bisect_left(sizes, f)] for f in filled]


def pack_sequences(docs: DataFrame, length: str | Column, sizes: Sequence[int] = (2048, 4096, 8192, 16384),
                   block_rows: int = 50_000) -> DataFrame:
    """The place of every text in sequences of the permitted ``sizes``.

    ``length`` gives each text's units (bytes, tokens).  A text longer than
    the largest size is cut into pieces of that size and a rest, and no unit is
    lost.  See :func:`pack_pieces` for what is returned.

    Takes ``doc_id`` (distinct, not null).  A text of length 0 or null has one
    row of length 0.  An empty table gives no rows.
    """
    largest = max(sizes)
    units = docs.select("doc_id", F.coalesce(length if isinstance(length, Column) else F.col(length), F.lit(0))
                        .cast("long").alias("units"))
    pieces = units.withColumn("start", F.explode(F.expr(
        f"sequence(0L, greatest(units - 1, 0L) div {largest} * {largest}, {largest}L)"))).select(
        "doc_id", "start", F.least(F.col("units") - F.col("start"), F.lit(largest)).alias("length"))
    total = units.agg(F.sum(F.expr(f"greatest(units - 1, 0L) div {largest} + 1"))).first()[0] or 0
    return pack_pieces(pieces, total, sizes, block_rows)


def pack_pieces(pieces: DataFrame, total: int, sizes: Sequence[int] = (2048, 4096, 8192, 16384),
                block_rows: int = 50_000) -> DataFrame:
    """The place of ``total`` ``pieces``, none longer than the largest size, in sequences.

    Blocks of about ``block_rows`` pieces are packed apart, each by
    :func:`best_mix`; only ids and lengths move.

    Takes ``doc_id``, ``start`` (in the text; distinct for each ``doc_id``) and
    ``length``.  Returns them with ``sequence_id``, ``sequence_size`` and ``offset``
    (in the sequence).
    """
    blocks = max(1, math.ceil(total / block_rows))

    def pack(block: pa.Table) -> pa.Table:
        block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets, found = best_mix(block["length"].to_numpy(), sizes)
        return pa.table({"doc_id": block["doc_id"], "start": block["start"], "length": block["length"],
                         "sequence_id": block["block"].to_numpy() << 32 | bins,
                         "sequence_size": np.array(found, np.int64)[bins], "offset": offsets})

    return (pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)))
            .groupBy("block").applyInArrow(pack, "doc_id long, start long, length long, sequence_id long, "
                                                 "sequence_size long, offset long"))
