"""The n-gram join against comparing all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from layerloom.llm.components import connected_components
from layerloom.llm.ngram_join import _multiply_groups, _tiles, _undecided, block_keys, join_similar, ngram_sets, parity_maps


def ngrams(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(texts, n, percent):
    sets = [ngrams(t, n) for t in texts]
    label = list(range(1, len(texts) + 1))
    changed = True
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= percent * len(a | b)]
    while changed:
        changed = False
        for i, j in links:
            if label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, label), 1)}


@pytest.mark.parametrize("seed,n,percent", [(1, 3, 90), (2, 5, 80), (3, 1, 60)])
def test_components_match_all_pairs(make_docs, seed, n, percent):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Über", "ÜBER"]
    texts = [None, "", " \t", "one", "ONE", "one two", "one  two\n", "one two three", "a b c d", "B a b c d"]
    for size in (4, 9, 12, 30, 60, 150, 300):
        words = rng.choices(vocabulary, k=size)
        for _ in range(9):  # a chain: each text is edited from the one before
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randint(0, max(1, size // 60))):
                words[rng.randrange(size)] = rng.choice(vocabulary)
    rows = join_similar(make_docs(texts), n, percent).collect()
    assert {r.doc_id: (r.n_ngrams, r.component_id) for r in rows} == expected(texts, n, percent)
    assert len(rows) == len(texts)


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_similar_sets_always_share_a_block(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 40), 100, 333, 1000]:
        base = rng.integers(0, 2**63, size, dtype=np.uint64)
        common = -(-2 * size * percent // (100 + percent))  # two sets of this size just reach the similarity
        other = np.concatenate([base[:common], rng.integers(0, 2**63, size - common, dtype=np.uint64)])
        smaller = base[:-(-size * percent // 100)]
        for second in (other, smaller):
            keys = [set(block_keys(np.sort(s), np.zeros(len(s), np.int64), np.array([len(s)]), percent)[0].tolist())
                    for s in (base, second)]
            assert keys[0] & keys[1], size


def test_large_groups_meet_in_tiles(make_docs, spark):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(70):
        words = list(base)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(60)] = f"x{rng.randrange(10 ** 6)}"
        texts.append(" ".join(words))
    docs = make_docs(texts).select("doc_id", F.col("text").cast("binary").alias("text"))
    tiles = _tiles(docs.select(F.lit(1).cast("long").alias("centre"), "doc_id"), tile=9)
    values, owner, sizes = ngram_sets(pa.chunked_array([pa.array([t.encode() for t in texts])]), 3)
    maps = parity_maps(values, owner, len(sizes)).to_pylist()
    known = spark.createDataFrame([(i, int(s), m, i) for i, (s, m) in enumerate(zip(sizes, maps), 1)],
                                  "doc_id long, n_ngrams long, parity array<long>, component long")
    for met in (tiles, _undecided(tiles.join(known, "doc_id"), 80)):
        links = _multiply_groups(met, docs, 3, 80)
        found = {r.id: r.component for r in connected_components(links).collect()}
        assert {i: found.get(i, i) for i in range(1, 71)} == {i: c for i, (_, c) in expected(texts, 3, 80).items()}


def test_components_of_a_path_and_a_ring(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(50, 51), (51, 52), (52, 50), (7, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {50: 50, 51: 50, 52: 50}


def test_no_documents(make_docs):
    assert join_similar(make_docs(["a"]).where("false")).count() == 0


def test_parity_maps_never_differ_more_than_the_sets():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    sets = [set(rng.choice(pool, size).tolist()) for size in (0, 1, 40, 900, 2500)]
    values = np.array([v for s in sets for v in sorted(s)], np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    maps = parity_maps(values, owner, len(sets)).to_pylist()
    for a, x in zip(sets, maps):
        for b, y in zip(sets, maps):
            flips = sum(((i ^ j) & (2**64 - 1)).bit_count() for i, j in zip(x, y))
            assert flips <= len(a ^ b) and (flips - len(a ^ b)) % 2 == 0
