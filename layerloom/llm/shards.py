"""Finding keys that several parts of a corpus share, with little data moved.

Documents are dealt into shards of a few MB.  A shard sends each of its keys
(64-bit hashes) once, packed in sorted arrays, one for each bucket of the key
space.  A bucket sees which keys more than one shard sent and answers with a
bit for each key.  So a passage that a million documents repeat costs one key
for each shard, and no task or driver ever holds the members of a group.
Repeats within a shard are left to the shard, which sees them itself.

A large corpus has so many buckets that a shard has few keys for each.  Its
requests then name a region of neighbouring buckets, and relays put those of
many shards together before they reach the buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUEST = "bucket long, shard long, keys binary, inside binary"
REPLY = "shard long, bucket long, found binary"
#: Keys that a row should hold at least, so that what comes with each row stays small.
ROW_KEYS = 128


@dataclass(frozen=True)
class Layout:
    """How many shards and buckets a corpus is dealt into.

    A request goes to a region of ``span`` neighbouring buckets; beyond one,
    a relay merges the requests of ``gather`` shards for a region.
    """

    shards: int
    buckets: int
    span: int = 1
    gather: int = 1

    @classmethod
    def of(cls, docs: DataFrame, text: str, keys_per_byte: float) -> "Layout":
        """The layout for the texts of ``docs``."""
        total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
        return cls.for_bytes(total, keys_per_byte, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    @classmethod
    def for_bytes(cls, total: int, keys_per_byte: float, least: int = 1, shard_bytes: int = 2 << 20,
                  bucket_keys: int = 2 << 20) -> "Layout":
        """Numbers follow the bytes of all texts, so each shard, bucket and relay stays as large on any corpus."""
        buckets = max(least, math.ceil(total * keys_per_byte / bucket_keys))
        regions = max(1, int(shard_bytes * keys_per_byte / ROW_KEYS))
        return cls(max(least, math.ceil(total / shard_bytes)), buckets, math.ceil(buckets / regions),
                   max(1, bucket_keys // ROW_KEYS))

    @property
    def inside(self) -> np.dtype:
        """The type of a bucket's place in its region."""
        return np.min_scalar_type(self.span - 1)

    def bucket(self, place: np.ndarray) -> np.ndarray:
        return (place % np.uint64(self.buckets)).astype(np.int64)


def deal(docs: DataFrame, layout: Layout, text: str, *columns: str | Column) -> DataFrame:
    """``columns`` of the documents with the text as bytes and the shard by document id."""
    return docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(layout.shards)).alias("shard"), *columns,
                       F.col(text).cast("binary").alias("text"))


def halves(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and short key of 64-bit hashes, for questions where a rare false yes does no harm."""
    return keys >> np.uint64(32), (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _split(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The bytes of the runs of ``values`` that begin at ``first``."""
    return pa.array([v.tobytes() for v in np.split(values, first[1:])] if len(first) else [], pa.binary())


def pack(shard: int, layout: Layout, place: np.ndarray, keys: np.ndarray) -> pa.Table:
    """Requests for sorted distinct ``keys``; ``place`` (a hash that equal keys share) picks the bucket."""
    bucket = layout.bucket(place)
    order = np.argsort(bucket, kind="stable")
    region, inside = np.divmod(bucket[order], layout.span)
    found, first = np.unique(region, return_index=True)
    return pa.table({"bucket": found, "shard": np.full(len(found), shard), "keys": _split(keys[order], first),
                     "inside": _split(inside.astype(layout.inside), first) if layout.span > 1 else
                     pa.nulls(len(found), pa.binary())})


def unpack(replies: pa.Table, layout: Layout, place: np.ndarray, bits: int = 1) -> np.ndarray:
    """The ``bits`` answers (a row each) to the keys of ``pack``, given the same ``place``."""
    bucket = layout.bucket(place)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order] // layout.span, return_index=True)
    ends = np.append(first[1:], len(bucket))
    answers = dict(zip(replies["bucket"].to_pylist(), replies["found"].to_pylist()))
    out = np.zeros((len(place), bits), bool)
    for b, start, end in zip(found.tolist(), first, ends):
        flags = np.unpackbits(np.frombuffer(answers[b], np.uint8), count=bits * (end - start))
        out[order[start:end]] = flags.reshape(-1, bits)
    return out[:, 0] if bits == 1 else out


def answer(shards: list[int], bucket: int, hits: np.ndarray, sizes: list[int]) -> pa.Table:
    """Replies of a bucket: ``hits`` has the answers for the ``sizes`` keys of each shard in turn."""
    parts = np.split(hits, np.cumsum(sizes)[:-1])
    return pa.table({"shard": pa.array(shards, pa.int64()), "bucket": pa.array([bucket] * len(shards), pa.int64()),
                     "found": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())})


def exchange(requests: DataFrame, layout: Layout, match: Callable[[pa.Table], pa.Table], bits: int = 1) -> DataFrame:
    """The replies to all requests.

    ``match`` gets all requests for a bucket and returns :func:`answer` with
    ``bits`` for each key.  A row may hold the keys of several shards, so a
    key can occur in it more than once.
    """
    if layout.span == 1:
        return requests.groupBy("bucket").applyInArrow(match, REPLY)
    relays = math.ceil(layout.shards / layout.gather)
    held = requests.withColumn("relay", F.col("bucket") * relays + F.floor(F.col("shard") / layout.gather))

    def merged(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """A relay's requests in a fixed order, the place of each key's bucket, and the keys' order by bucket."""
        table = table.sort_by("shard")
        inside = np.frombuffer(b"".join(table["inside"].to_pylist()), layout.inside)
        return table, inside, np.argsort(inside, kind="stable")

    def forward(table: pa.Table) -> pa.Table:
        table, inside, order = merged(table)
        keys = b"".join(table["keys"].to_pylist())
        keys = np.frombuffer(keys, f"V{len(keys) // len(inside)}")[order]
        found, first = np.unique(inside[order], return_index=True)
        return pa.table({"bucket": table["bucket"][0].as_py() * layout.span + found.astype(np.int64),
                         "shard": np.full(len(found), table["relay"][0].as_py()), "keys": _split(keys, first),
                         "inside": pa.nulls(len(found), pa.binary())})

    def back(table: pa.Table, replies: pa.Table) -> pa.Table:
        table, inside, order = merged(table)
        found = replies.sort_by("bucket")["found"].to_pylist()
        sizes = np.unique(inside, return_counts=True)[1]
        hits = np.zeros((len(inside), bits), np.uint8)
        hits[order] = np.concatenate([np.unpackbits(np.frombuffer(f, np.uint8), count=bits * n)
                                      for f, n in zip(found, sizes)]).reshape(-1, bits)
        sent = [bits * len(i) // layout.inside.itemsize for i in table["inside"].to_pylist()]
        return answer(table["shard"].to_pylist(), table["bucket"][0].as_py(), hits.ravel(), sent)

    replies = held.groupBy("relay").applyInArrow(forward, REQUEST).groupBy("bucket").applyInArrow(match, REPLY)
    return held.groupBy("relay").cogroup(replies.groupBy("shard")).applyInArrow(back, REPLY)


def shared_keys(requests: DataFrame, layout: Layout, width: type = np.uint64) -> DataFrame:
    """For every key of every shard whether another shard sent it too."""

    def match(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(k, width) for k in table["keys"].to_pylist()]
        keys = np.concatenate(sent)
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        hits = np.zeros(len(keys), bool)
        hits[order[1:]] = same
        hits[order[:-1]] |= same
        return answer(table["shard"].to_pylist(), table["bucket"][0].as_py(), hits, [len(k) for k in sent])

    return exchange(requests, layout, match)


def each_shard(dealt: DataFrame, work: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work(shard, documents)`` for every shard."""
    return dealt.groupBy("shard").applyInArrow(lambda t: work(t["shard"][0].as_py(), t), schema)


def each_answered_shard(dealt: DataFrame, replies: list[DataFrame],
                        work: Callable[..., pa.Table], schema: str) -> DataFrame:
    """``work(shard, documents, *answers)`` for every shard, with its answers from each step so far."""
    both = replies[0].withColumn("step", F.lit(0))
    for step, more in enumerate(replies[1:], 1):
        both = both.unionByName(more.withColumn("step", F.lit(step)))

    steps = range(len(replies))

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        step = answers["step"].to_numpy()
        return work(docs["shard"][0].as_py(), docs, *(answers.filter(pa.array(step == i)) for i in steps))

    return dealt.groupBy("shard").cogroup(both.groupBy("shard")).applyInArrow(run, schema)
