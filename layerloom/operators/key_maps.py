"""Maps of hashed keys: they rule out most rows of a large table before it is joined with a few keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

# Bits of a map, in words of 64: a million words at most are broadcast, however many keys there are.
MAP_BITS = 1 << 26


def split_by_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have their ``on`` columns in ``keys``, and those that surely don't.

    Every key sets one bit, which other keys may share.  So the first part holds
    all matches and some other rows, and still has to be joined; the second needs
    no join, and so no shuffle.  ``keys`` is read once for each part."""
    place = F.pmod(F.xxhash64(*on), F.lit(MAP_BITS))
    words = (keys.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(_place & 63 AS int))")).alias("_bits")))
    marked = rows.withColumn("_place", place).withColumn("_word", F.shiftright("_place", 6)).join(
        F.broadcast(words), "_word", "left")
    hit = F.coalesce(F.getbit("_bits", F.col("_place").bitwiseAND(63).cast("int")) == 1, F.lit(False))
    return marked.filter(hit).select(*rows.columns), marked.filter(~hit).select(*rows.columns)
