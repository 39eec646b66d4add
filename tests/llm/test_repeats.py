"""Repeat removal against plain counting of every window."""

import random
from collections import Counter

import pytest

from layerloom.llm import shards
from layerloom.llm.block_repeats import remove_repeated_passages
from layerloom.llm.ngram_join import join_similar
from layerloom.llm.suffix_repeats import remove_repeated_strings


def texts(seed):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(60)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared, out = [prose(n) for n in (34, 35, 36, 70, 200)], []
    for i in range(40):
        words = prose(rng.randint(0, 120))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(shared)
        out.append(rng.choice([" ", "\n", "\t ", "  "]).join(words))
    near = out[5].split()
    near[len(near) // 2:len(near) // 2] = ["edited"]
    return [*out, out[5], out[5], " ".join(near), None, "", " \n\t", "a " * 300, "b" * 900, "ab" * 500, "x y z",
            out[7] + " " + out[7]]


def cover(items, length, counts):
    gone = [False] * len(items)
    for i in range(len(items) - length + 1):
        if counts[tuple(items[i:i + length])] > 1:
            gone[i:i + length] = [True] * length
    return gone


def expected(sequences, length):
    counts = Counter(tuple(s[i:i + length]) for s in sequences for i in range(len(s) - length + 1))
    return [cover(s, length, counts) for s in sequences]


def spans(gone):
    return sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


@pytest.mark.parametrize("seed,window", [(1, 35), (2, 35), (3, 10), (4, 51)])
def test_passages_match_plain_counting(make_docs, seed, window):
    source = texts(seed)
    sequences = [(t or "").encode().split() for t in source]
    rows = {r.doc_id: r for r in remove_repeated_passages(make_docs(source), window).collect()}
    assert len(rows) == len(source)
    for i, (words, gone) in enumerate(zip(sequences, expected(sequences, window)), 1):
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        assert (rows[i].text, rows[i].n_words, rows[i].n_removed, rows[i].n_passages) == (
            kept, len(words), sum(gone), spans(gone))


@pytest.mark.parametrize("seed,length", [(1, 200), (2, 200), (3, 64), (4, 301)])
def test_strings_match_plain_counting(make_docs, seed, length):
    source = texts(seed)
    sequences = [(t or "").encode() for t in source]
    rows = {r.doc_id: r for r in remove_repeated_strings(make_docs(source), length).collect()}
    assert len(rows) == len(source)
    for i, (data, gone) in enumerate(zip(sequences, expected(sequences, length)), 1):
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (bytes(rows[i].kept), rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (
            kept, len(data), sum(gone), spans(gone))


def test_no_documents(make_docs):
    empty = make_docs(["a"]).where("false")
    assert remove_repeated_passages(empty).count() == remove_repeated_strings(empty).count() == 0


def test_relays_change_no_result(make_docs, monkeypatch):
    docs = make_docs(texts(5))
    runs = (remove_repeated_passages, remove_repeated_strings, join_similar)
    direct = [sorted(map(tuple, run(docs).collect())) for run in runs]
    monkeypatch.setattr(shards, "ROW_KEYS", 1 << 20)  # one region for all buckets, and relays for two shards each
    layout = shards.Layout.of(docs, "text", 0.2)
    assert layout.span == layout.buckets > 1 and 1 < layout.gather < layout.shards
    assert [sorted(map(tuple, run(docs).collect())) for run in runs] == direct


@pytest.mark.parametrize("terabytes", [0.001, 0.03, 1, 100])
@pytest.mark.parametrize("keys_per_byte", [0.02, 0.1, 0.2])
def test_rows_hold_many_keys_on_any_corpus(terabytes, keys_per_byte):
    total = int(terabytes * 1e12)
    layout = shards.Layout.for_bytes(total, keys_per_byte)
    keys = total * keys_per_byte
    regions = -(-layout.buckets // layout.span)
    assert keys / layout.shards / regions >= 100
    if layout.span > 1:
        assert keys / (-(-layout.shards // layout.gather) * layout.buckets) >= 100
        assert keys / (-(-layout.shards // layout.gather) * regions) < 1 << 22  # what a relay holds
