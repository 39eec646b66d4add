"""Removal of byte strings that occur more than once in a corpus.

Works on suffixes as induced sorting does: only a sample of them is compared
across the corpus, and what holds for the others follows from the sampled
suffix next to them.  A suffix is sampled where a hashed 8-byte gram is the
least of its neighbourhood, so equal strings are sampled at equal places.

All strings of ``length`` bytes whose sampled suffix is the same one form a
stretch.  Stretches that are equal as a whole settle all their strings with
one key.  Only where suffixes share their beginning but the stretches differ,
near the ends of a repeat, are the strings compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerloom.llm import arrays, shards

_PAIR = np.dtype([("head", np.uint64), ("stretch", np.uint64)])
_ODD = np.uint64(0xD6E8FEB86659FD93)
_POSITION = np.uint64(0xFFFFFFFF)


def _sampled(data: np.ndarray, offsets: np.ndarray, length: int, head: int) -> tuple[np.ndarray, ...]:
    """Sampled suffix, and first and last string, of every stretch in the texts.

    The suffix is the leftmost least gram among those of the string's starts
    that leave room for ``head`` bytes.
    """
    room = length - head + 1
    gram = np.append(data, np.zeros(8 + length, np.uint8)).astype(np.uint64)
    for width in (1, 2, 4):
        gram = gram[:-width] | gram[width:] << np.uint64(8 * width)
    position = np.arange(len(gram), dtype=np.uint64)
    least = (arrays.mix(gram * _ODD) & ~_POSITION) | position
    done = 1
    while done < room:  # the least of `done` neighbours, doubled each time
        step = min(done, room - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    ends = np.repeat(offsets[1:], np.diff(offsets))
    start = np.flatnonzero(ends - np.arange(len(data)) >= length)
    suffix = (least[start] & _POSITION).astype(np.int64)
    new = np.append(True, (suffix[1:] != suffix[:-1]) | (start[1:] != start[:-1] + 1)) if len(start) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    return suffix[first], start[first], start[np.append(first[1:], len(start)) - 1] if len(first) else start[first]


class _Stretches:
    """The stretches of a shard's texts with their keys."""

    def __init__(self, docs: pa.Table, length: int, head: int):
        self.data, self.first, self.last, pairs, shift = [], [], [], [], 0
        for part in arrays.chunks(docs, "text"):
            data, offsets = arrays.bytes_of(part["text"])
            suffix, first, last = _sampled(data, offsets, length, head)
            raw, digest = data.tobytes(), xxhash.xxh3_64_intdigest
            pair = np.empty(len(first), _PAIR)
            pair["head"] = np.fromiter((digest(raw[s:s + head]) for s in suffix.tolist()), np.uint64, len(first))
            pair["stretch"] = np.fromiter((digest(raw[a:b + length], s - a) for s, a, b in
                                           zip(suffix.tolist(), first.tolist(), last.tolist())), np.uint64, len(first))
            self.data.append(raw)
            self.first.append(first + shift)
            self.last.append(last + shift)
            pairs.append(pair)
            shift += len(raw)
        self.data = b"".join(self.data)
        self.first, self.last = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (self.first, self.last))
        self.pairs, self.one, self.where, self.count = np.unique(
            np.concatenate([np.zeros(0, _PAIR), *pairs]), return_index=True, return_inverse=True, return_counts=True)


def _match_stretches(table: pa.Table) -> pa.Table:
    """Three answers for each pair: same stretch elsewhere, other stretches with this head, first to send it."""
    sent = [np.frombuffer(k, _PAIR) for k in table["keys"].to_pylist()]
    keys = np.concatenate(sent)
    order = np.lexsort((np.repeat(table["shard"].to_numpy(), [len(k) for k in sent]), keys["stretch"], keys["head"]))
    head, pair = keys["head"][order], keys[order]
    new_pair = np.append(True, pair[1:] != pair[:-1])
    group = np.cumsum(np.append(True, head[1:] != head[:-1])) - 1
    size = np.bincount(np.cumsum(new_pair) - 1)
    answers = np.zeros((len(keys), 3), bool)
    answers[order, 0] = size[np.cumsum(new_pair) - 1] > 1
    answers[order, 1] = np.bincount(group, new_pair)[group] > 1
    answers[order, 2] = new_pair
    return shards.answer(table["shard"].to_pylist(), table["bucket"][0].as_py(), answers.ravel(),
                         [3 * len(k) for k in sent])


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """The texts without the bytes of any repeated string of ``length`` bytes, one row for each.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    anywhere else, in the same text or another, overlaps included.  Strings
    are judged on the input and stay within one text.

    Takes ``doc_id`` (distinct, not null) and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``kept`` (the remaining bytes, which may cut
    a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed
    runs).  A null text counts as empty, and a text shorter than ``length`` is
    kept whole.  Strings are compared by pairs of 64-bit hashes.
    """
    head = length // 3
    layout = shards.Layout.of(docs, "text", keys_per_byte=0.02)
    dealt = shards.deal(docs, layout, "text", "doc_id")

    def ask_stretches(shard: int, docs: pa.Table) -> pa.Table:
        pairs = _Stretches(docs, length, head).pairs
        return shards.pack(shard, layout, pairs["head"], pairs)

    def settle(text: _Stretches, met: pa.Table) -> tuple[np.ndarray, ...]:
        """Stretches that repeat as a whole, and the strings of those that differ behind a shared head."""
        answers = shards.unpack(met, layout, text.pairs["head"], bits=3)
        whole = (text.count > 1) | answers[:, 0]
        mixed = answers[:, 1]
        pair = np.flatnonzero(mixed)  # one stretch for each distinct pair
        one = text.one[pair]
        sizes = text.last[one] - text.first[one] + 1
        owner = np.repeat(pair, sizes)
        at = np.repeat(text.first[one] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
        digest, raw = xxhash.xxh3_64_intdigest, text.data
        keys = np.fromiter((digest(raw[i:i + length]) for i in at.tolist()), np.uint64, len(at))
        return whole, owner, at, keys, answers[owner, 2]

    def ask_strings(shard: int, docs: pa.Table, met: pa.Table) -> pa.Table:
        text = _Stretches(docs, length, head)
        _, owner, _, keys, speaks = settle(text, met)
        keys, one = np.unique(keys[speaks], return_index=True)
        return shards.pack(shard, layout, text.pairs["head"][owner[speaks][one]], keys)

    def cut(shard: int, docs: pa.Table, met: pa.Table, repeated: pa.Table) -> pa.Table:
        text = _Stretches(docs, length, head)
        whole, owner, at, keys, speaks = settle(text, met)
        sent, one = np.unique(keys[speaks], return_index=True)
        elsewhere = shards.unpack(repeated, layout, text.pairs["head"][owner[speaks][one]])
        _, where, count = np.unique(keys, return_inverse=True, return_counts=True)
        again = (count[where] > 1) | np.isin(keys, sent[elsewhere])
        lone = again & ~whole[owner]  # a stretch that isn't repeated stands once in the shard
        depth = np.zeros(len(text.data) + 1, np.int64)
        settled = whole[text.where]
        np.add.at(depth, text.first[settled], 1)
        np.add.at(depth, text.last[settled] + length, -1)
        np.add.at(depth, at[lone], 1)
        np.add.at(depth, at[lone] + length, -1)
        gone = np.cumsum(depth[:-1]) > 0
        data, offsets = arrays.bytes_of(docs["text"])
        starts, _ = arrays.runs(gone, offsets)
        left = np.append(0, np.cumsum(~gone))[offsets]
        kept = pa.Array.from_buffers(pa.large_binary(), len(docs), [None, pa.py_buffer(left.astype(np.int64)),
                                                                     pa.py_buffer(data[~gone])])
        return pa.table({"doc_id": docs["doc_id"], "kept": kept.cast(pa.binary()), "n_bytes": np.diff(offsets),
                         "n_removed": np.diff(offsets) - np.diff(left),
                         "n_spans": np.diff(np.searchsorted(starts, offsets))})

    met = shards.exchange(shards.each_shard(dealt, ask_stretches, shards.REQUEST), layout, _match_stretches, bits=3)
    repeated = shards.shared_keys(shards.each_answered_shard(dealt, [met], ask_strings, shards.REQUEST), layout)
    return shards.each_answered_shard(dealt, [met, repeated], cut,
                                      "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")

