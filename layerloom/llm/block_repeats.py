"""Removal of word passages that occur more than once in a corpus.

Every text is cut into fixed, non-overlapping blocks of words, which form the
index.  All rolling windows of a block's length probe it.  A long enough
repeat always holds a whole indexed block, so only windows around blocks that
were hit elsewhere go on to the exact comparison; neighbouring windows that
repeat merge into maximal passages.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerloom.llm import arrays, shards


class _Words:
    """The words of a shard's texts, with hashes of all windows inside a text."""

    def __init__(self, docs: pa.Table):
        data, offsets = arrays.bytes_of(docs["text"])
        starts, ends, self.first = arrays.words(data, offsets)
        self.hashes = arrays.word_hashes(data, starts, ends)
        sizes = np.diff(self.first)
        self.begin = np.repeat(self.first[:-1], sizes)
        self.end = np.repeat(self.first[1:], sizes)

    def windows(self, length: int) -> np.ndarray:
        return np.flatnonzero(self.end - np.arange(len(self.end)) >= length)

    def hash(self, at: np.ndarray, length: int) -> np.ndarray:
        return arrays.hash_ranges(self.hashes, at, at + length)


def _match_blocks(table: pa.Table) -> pa.Table:
    """Which keys of a bucket meet an indexed block of the same words in another shard.

    The last bit of a key tells whether its own block is indexed."""
    sent = [np.frombuffer(k, np.uint32) for k in table["keys"].to_pylist()]
    keys, indexed = np.divmod(np.concatenate(sent), 2)
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    size = np.diff(np.append(first, len(keys)))
    met = (size > 1) & (np.add.reduceat(indexed[order].astype(np.int64), first) > 0)
    hits = np.zeros(len(keys), bool)
    hits[order] = np.repeat(met, size)
    return shards.answer(table["shard"].to_pylist(), table["bucket"][0].as_py(), hits, [len(k) for k in sent])


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """The documents without words in a repeated window, one row for each.

    A word goes if some window of ``window`` words around it has the same
    words as a window that starts anywhere else, in the same text or another.
    Windows are judged on the input and stay within one text.

    Takes ``doc_id`` (distinct, not null) and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``text`` (kept words joined by one space),
    ``n_words``, ``n_removed`` and ``n_passages`` (maximal removed runs).  A
    null or empty text has no words.  An exact copy loses all its windows'
    words, as does its original.  Windows are compared by 64-bit hashes in
    buckets by an independent hash.
    """
    block = (window + 1) // 2
    layout = shards.Layout.of(docs, "text", keys_per_byte=0.2)
    dealt = shards.deal(docs, layout, "text", "doc_id")

    def probes(text: _Words) -> tuple[np.ndarray, ...]:
        at = text.windows(block)
        keys, where, count = np.unique(text.hash(at, block), return_inverse=True, return_counts=True)
        anchored = (at - text.begin[at]) % block == 0
        return at, anchored, keys, where, count

    def ask_blocks(shard: int, docs: pa.Table) -> pa.Table:
        _, anchored, keys, where, _ = probes(_Words(docs))
        indexed = np.zeros(len(keys), np.uint32)
        indexed[where[anchored]] = 1
        place, short = shards.halves(keys)
        return shards.pack(shard, layout, place, short & ~np.uint32(1) | indexed)

    def candidates(text: _Words, met: pa.Table) -> tuple[np.ndarray, ...]:
        at, anchored, keys, where, count = probes(text)
        hit = np.zeros(len(text.end) + block, bool)
        hit[at] = ((count > 1) | shards.unpack(met, layout, shards.halves(keys)[0]))[where]
        start = text.windows(window)
        begin = text.begin[start]
        start = start[hit[begin + -(-(start - begin) // block) * block]]  # the one indexed block inside
        keys, one, where, count = np.unique(text.hash(start, window), return_index=True, return_inverse=True,
                                            return_counts=True)
        return start, keys, text.hash(start[one], block), where, count

    def ask_windows(shard: int, docs: pa.Table, met: pa.Table) -> pa.Table:
        _, keys, place, _, _ = candidates(_Words(docs), met)
        return shards.pack(shard, layout, place, keys)

    def cut(shard: int, docs: pa.Table, met: pa.Table, repeated: pa.Table) -> pa.Table:
        text = _Words(docs)
        start, _, place, where, count = candidates(text, met)
        again = ((count > 1) | shards.unpack(repeated, layout, place))[where]
        gone = arrays.covered(start[again], window, len(text.end))
        passages = np.searchsorted(arrays.runs(gone, text.first)[0], text.first)
        kept = [b" ".join(compress((t or b"").split(), keep)) for t, keep in
                zip(docs["text"].to_pylist(), np.split(~gone, text.first[1:-1]))]
        return pa.table({
            "doc_id": docs["doc_id"], "text": pa.array(kept, pa.binary()),
            "n_words": np.diff(text.first),
            "n_removed": np.diff(np.append(0, np.cumsum(gone))[text.first]), "n_passages": np.diff(passages)})

    met = shards.exchange(shards.each_shard(dealt, ask_blocks, shards.REQUEST), layout, _match_blocks)
    repeated = shards.shared_keys(shards.each_answered_shard(dealt, [met], ask_windows, shards.REQUEST), layout)
    return (shards.each_answered_shard(dealt, [met, repeated], cut,
                                       "doc_id long, text binary, n_words long, n_removed long, n_passages long")
            .withColumn("text", F.col("text").cast("string")))
