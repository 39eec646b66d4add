"""Documents joined by the Jaccard similarity of their word n-grams.

The sparse matrix of documents by n-grams is multiplied with itself in blocks
of columns.  The sizes of two sets bound how many n-grams may differ, so with
more blocks than that, at least one block of two similar documents is equal.
Only documents that share a whole block are multiplied; their exact overlap
counts decide, and pairs below the bound are discarded on the spot.  A frequent n-gram alone never brings documents together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerloom.llm import arrays, shards
from layerloom.llm.components import connected_components, stored


def ngram_sets(texts: pa.ChunkedArray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's distinct n-grams in order, the text each belongs to, and the set sizes.

    Words are lower-cased (A-Z); a text of fewer than ``n`` words has its
    whole word sequence as its only n-gram.
    """
    data, offsets = arrays.bytes_of(texts)
    data = arrays.lower(data)
    starts, ends, first = arrays.words(data, offsets)
    hashes = arrays.word_hashes(data, starts, ends)
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.flatnonzero(first[owner + 1] - np.arange(len(owner)) >= n)
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    values = np.concatenate([arrays.hash_ranges(hashes, at, at + n),
                             arrays.hash_ranges(hashes, first[short], first[short + 1])])
    owner = np.concatenate([owner[at], short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1]))[:len(values)]
    return values[new], owner[new], np.bincount(owner[new], minlength=len(sizes))


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Upper ends of size classes; similar sets lie in the same or in neighbouring classes."""
    ends = [1]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, ends[-1] * 100 // percent))
    return np.array(ends)


def block_keys(values: np.ndarray, owner: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for every block of every set, and the set it belongs to.

    Two sets of at least ``percent`` similarity share a key: the larger one's
    class bounds the n-grams that differ, and there are more blocks than that.
    Spare blocks make up for those left empty.  A set with more empty blocks
    than spare ones sends keys for them too.
    """
    if not len(values):
        return values, owner
    ends = size_classes(percent, int(sizes.max()) * 100 // percent + 1)
    differ = 2 * ends * (100 - percent) // (100 + percent)
    spare = 2 + differ // 8
    blocks = differ + 1 + spare
    low, high = np.searchsorted(ends, sizes), np.searchsorted(ends, sizes * 100 // percent)
    keys, owners = [], []
    label = lambda kind, block: arrays.mix(kind.astype(np.uint64) << np.uint64(32) | block.astype(np.uint64))
    for step in range(int((high - low).max()) + 1):
        kind = low + step
        used = (kind <= high) & (sizes > 0)
        mine = used[owner]
        v, o = values[mine], owner[mine]
        if not len(v):
            continue
        block = (v % blocks[kind[o]].astype(np.uint64)).astype(np.int64)
        slot = o << 32 | block
        order = np.argsort(slot, kind="stable")
        first = np.flatnonzero(np.append(True, slot[order][1:] != slot[order][:-1]))
        o, block = o[order[first]], block[order[first]]
        content = np.add.reduceat(arrays.mix(v)[order], first)
        keys.append(arrays.mix(content ^ label(kind[o], block)))
        owners.append(o)
        filled = np.bincount(o, minlength=len(sizes))
        for i in np.flatnonzero(used & (blocks[np.minimum(kind, len(ends) - 1)] - filled > spare[np.minimum(kind, len(ends) - 1)])):
            empty = np.setdiff1d(np.arange(blocks[kind[i]]), block[o == i])
            keys.append(label(np.full(len(empty), kind[i]), empty))
            owners.append(np.full(len(empty), i))
    return np.concatenate(keys), np.concatenate(owners)


def parity_maps(values: np.ndarray, owner: np.ndarray, sets: int) -> pa.ListArray:
    """For each set 1024 bits, each telling whether an odd number of its n-grams fall on it.

    An n-gram that only one of two sets has flips one bit, so the maps of two
    sets differ in no more bits than the sets in n-grams.
    """
    maps = np.zeros(sets * 16, np.uint64)
    bit = values >> np.uint64(54)
    np.bitwise_xor.at(maps, owner * 16 + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(np.arange(sets + 1) * 16, pa.int32()), pa.array(maps.view(np.int64)))


def _similar(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose n-gram sets reach the similarity, by exact overlap counts."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.chunks(pa.Table.from_batches([batch]), "text_a"):
                va, oa, na = ngram_sets(part["text_a"], n)
                vb, ob, nb = ngram_sets(part["text_b"], n)
                values, owner = np.concatenate([va, vb]), np.concatenate([oa, ob])
                order = np.lexsort((values, owner))
                values, owner = values[order], owner[order]
                both = owner[1:][(values[1:] == values[:-1]) & (owner[1:] == owner[:-1])]
                overlap = np.bincount(both, minlength=len(na))
                yield from part.select(["a", "b"]).filter(
                    pa.array(100 * overlap >= percent * (na + nb - overlap))).to_batches()

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    # Each text is fetched for its own pairs, so a document in many pairs is dealt over many tasks.
    both = pairs.join(side("a"), "a").join(pairs.join(side("b"), "b"), ["a", "b"])
    return both.select("a", "b", "text_a", "text_b").mapInArrow(multiply, "a long, b long")


def _trees(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """For each node of a link matrix but one in each component, a link towards that one."""
    new = np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not new[root]:
            continue
        new[root] = False
        stack = [root]
        while stack:
            node = stack.pop()
            for other in np.flatnonzero(linked[node] & new).tolist():
                new[other] = False
                stack.append(other)
                yield other, node


def _tiles(members: DataFrame, tile: int = 256) -> DataFrame:
    """The members of each ``centre`` dealt into tiles; ``i`` and ``j`` name the two tiles that meet in one task."""
    tiles = members.groupBy("centre").agg(F.ceil(F.count("*") / tile).alias("tiles"))
    met = (members.join(tiles, "centre").withColumn("own", F.pmod(F.xxhash64("doc_id"), "tiles"))
           .withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)"))).where("tiles = 1 or own <> other"))
    return met.select("centre", "doc_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def _undecided(tiles: DataFrame, percent: int) -> DataFrame:
    """Of the documents that meet, those that may be similar to one of another ``component``.

    Set sizes and parity maps tell, so no text is moved for the others.
    """

    def choose(group: pa.Table) -> pa.Table:
        sizes, component = group["n_ngrams"].to_numpy(), group["component"].to_numpy()
        maps = group["parity"].combine_chunks().flatten().to_numpy().view(np.uint8).reshape(len(sizes), -1)
        signs = np.unpackbits(maps, axis=1).astype(np.float32) * 2 - 1
        differ = (signs.shape[1] - signs @ signs.T) / 2
        near = (100 + percent) * differ <= (100 - percent) * (sizes[:, None] + sizes)
        near &= 100 * np.minimum(sizes[:, None], sizes) >= percent * np.maximum(sizes[:, None], sizes)
        near &= component[:, None] != component
        return group.select(["centre", "doc_id", "i", "j"]).filter(pa.array(near.any(axis=1)))

    return tiles.groupBy("centre", "i", "j").applyInArrow(choose, "centre long, doc_id long, i long, j long")


def _multiply_groups(tiles: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links that join what is similar among the documents that meet in each two tiles.

    A dense product of documents by n-grams counts all overlaps, some columns
    at a time.  Only the links of spanning trees come out, so the result never
    grows with the square of a group.
    """

    def multiply(group: pa.Table) -> pa.Table:
        parts = [ngram_sets(part["text"], n) for part in arrays.chunks(group, "text")]  # bounds what hashing takes
        sizes = np.concatenate([p[2] for p in parts])
        shift = np.cumsum([0, *(len(p[2]) for p in parts)])
        values = np.concatenate([p[0] for p in parts])
        owner = np.concatenate([p[1] + s for p, s in zip(parts, shift)])
        _, column, count = np.unique(values, return_inverse=True, return_counts=True)
        shared = count[column] > 1
        _, column = np.unique(column[shared], return_inverse=True)
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[shared][order]
        overlap = np.zeros((len(sizes), len(sizes)), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            block = np.zeros((len(sizes), 4096), np.float32)
            block[owner[a:b], column[a:b] - start] = 1
            overlap += block @ block.T
        ids = group["doc_id"].to_numpy()
        linked = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
        pairs = np.array(list(_trees(linked)), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return tiles.join(texts, "doc_id").groupBy("centre", "i", "j").applyInArrow(multiply, "a long, b long")


def join_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar n-gram sets, one row for each document.

    Two documents link if ``100 * intersection >= percent * union`` of their
    sets of distinct word n-grams; a component holds all that links reach.

    Takes ``doc_id`` (distinct, not null) and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``n_ngrams`` and ``component_id``, the
    smallest ``doc_id`` of the component.  A text that is null or has no words
    has an empty set and stands alone.  No link is lost, whatever the size of
    a group: equal sets count as one, the others are first compared with one
    central document of each block they share, and where that leaves several
    components, with all others.
    """
    layout = shards.Layout.of(docs, "text", keys_per_byte=0.1)
    dealt = shards.deal(docs, layout, "text", "doc_id")

    def ask(shard: int, docs: pa.Table) -> pa.Table:
        keys = np.unique(block_keys(*ngram_sets(docs["text"], n), percent)[0])
        return shards.pack(shard, layout, *shards.halves(keys))

    def rows(shard: int, docs: pa.Table, met: pa.Table) -> pa.Table:
        values, owner, sizes = ngram_sets(docs["text"], n)
        sums = np.zeros(len(sizes), np.uint64)
        np.add.at(sums, owner, arrays.mix(values))
        parity = parity_maps(values, owner, len(sizes))
        keys, owner = block_keys(values, owner, sizes, percent)
        found, where, count = np.unique(keys, return_inverse=True, return_counts=True)
        shared = ((count > 1) | shards.unpack(met, layout, shards.halves(found)[0]))[where]
        keys, owner = keys[shared], owner[shared]
        order = np.argsort(owner, kind="stable")
        ends = np.searchsorted(owner[order], np.arange(len(sizes) + 1))
        return pa.table({
            "doc_id": docs["doc_id"], "n_ngrams": pa.array(sizes, pa.int64()), "content": sums.view(np.int64),
            "keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[order].view(np.int64))),
            "parity": parity,
            "text": pa.array([t if b > a else None for t, a, b in zip(docs["text"].to_pylist(), ends, ends[1:])],
                             pa.binary())})

    met = shards.shared_keys(shards.each_shard(dealt, ask, shards.REQUEST), layout, np.uint32)
    sets = stored(shards.each_answered_shard(
        dealt, [met], rows, "doc_id long, n_ngrams long, content long, keys array<long>, parity array<long>, text binary"),
        "ngram-sets")

    # Equal sets link without a look at their texts; the smallest id stands for them.  Each group of copies is dealt
    # into up to 1,024 slices, so a text that makes up much of the corpus is spread over many tasks.
    sliced = sets.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(1024)))
    slices = sliced.where("n_ngrams > 0").groupBy("content", "n_ngrams", "slice").agg(F.min("doc_id").alias("low"))
    copies = slices.groupBy("content", "n_ngrams").agg(F.min("low").alias("first"))
    first = sliced.join(slices.join(copies, ["content", "n_ngrams"]), ["content", "n_ngrams", "slice"], "left").select(
        "doc_id", sliced["n_ngrams"], F.coalesce("first", "doc_id").alias("first"))
    single = sets.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    keys = stored(single.select("doc_id", F.size("keys").alias("shared"), F.explode("keys").alias("key")),
                  "ngram-blocks")
    texts = sets.where("text is not null").select("doc_id", "text")

    # The member that shares most blocks has the fewest edits of its own, so most others are similar to it.
    centres = (keys.groupBy("key").agg(F.max(F.struct("shared", (-F.col("doc_id")).alias("id"))).alias("top"),
                                       F.count("*").alias("members"))
               .where("members > 1").select("key", (-F.col("top.id")).alias("centre")))
    size = lambda name: single.select(F.col("doc_id").alias(name), F.col("n_ngrams").alias(f"n_{name}"),
                                       F.col("parity").alias(f"parity_{name}"))
    differ = F.expr("aggregate(zip_with(parity_a, parity_b, (x, y) -> bit_count(x ^ y)), 0, (sum, bits) -> sum + bits)")
    tried = stored(keys.join(centres, "key").where("doc_id <> centre").select(F.col("doc_id").alias("a"),
                                                                              F.col("centre").alias("b")).distinct()
                   .join(size("a"), "a").join(size("b"), "b")
                   # Even if the smaller set lay wholly in the larger one, they could not be alike enough.
                   .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                   # Nor could they if their sets differ in more n-grams than the similarity leaves room for.
                   .where((100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "ngram-pairs")
    links = stored(_similar(tried, texts, n, percent), "ngram-links")
    parts = connected_components(links)

    # Blocks whose documents are not all in one component by now: multiply all their members.
    placed = keys.join(parts, keys["doc_id"] == parts["id"], "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    apart = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    members = (keys.join(apart.select("key"), "key", "left_semi").join(centres, "key")
               .select("centre", "doc_id").distinct())
    known = (single.join(parts, single["doc_id"] == parts["id"], "left")
             .select("doc_id", "n_ngrams", "parity", F.coalesce("component", "doc_id").alias("component")))
    undecided = stored(_undecided(_tiles(members).join(known, "doc_id"), percent), "ngram-groups")
    more = stored(_multiply_groups(undecided, texts, n, percent), "ngram-links")
    if not more.isEmpty():
        parts = connected_components(links.union(more))
    return (first.join(parts, first["first"] == parts["id"], "left")
            .select("doc_id", "n_ngrams", F.coalesce("component", "first").alias("component_id")))
