"""Aligned tokenizers against the libraries and plain Python."""

import itertools
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from layerloom.llm.token_alignment import align_tokens, link_tokens, score_links

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def spelled():
    """The ids and bytes of a text's tokens under each library."""
    byte_level, pieces = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    byte_level.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

    def both(text):
        a = [(i, bytes(map(byte_of.get, byte_level.id_to_token(i))))
             for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
              else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
        return a, b
    return both


def groups_of(text, spelled):
    """A list of (A ids, B ids), byte by byte."""
    a, b = spelled(text) if text else ([], [])
    if not text or {b"".join(x for _, x in side) for side in (a, b)} != {(" " + text).encode()}:
        return []
    ends = []
    for side in (a, b):
        at, own = 0, {}
        for i, word in side:
            at += len(word)
            own[at] = i
        ends.append(own)
    groups, now = [], ([], [])
    for at in sorted(ends[0].keys() | ends[1].keys()):
        for own, ids in zip(ends, now):
            if at in own:
                ids.append(own[at])
        if at in ends[0] and at in ends[1]:
            groups.append(now)
            now = ([], [])
    return groups


def check(spark, docs, texts, spelled):
    rows = score_links(link_tokens(docs, *FILES, block_rows=50).cache()).collect()
    groups = [groups_of(t, spelled) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    held = Counter(pair for own in links for pair in own)
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    expected = Counter((
        sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(own.values()),
        sum(n for pair, n in own.items() if held[pair] == best[pair[0]]), sum(n * held[pair] for pair, n in own.items()),
        ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)) for g, own in zip(groups, links))
    assert expected == Counter((r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows)


def test_links_equal_plain_python(spark, make_docs, spelled):
    rng = random.Random(3)
    letters = ["\t", "\n", "\r", "\x1c", "\x00", "\x85", "\xa0", " ", "　", "​", " ", " ", " ", " ",
               *"aAbstreThe'sldm0195²漢字กé😀ß-_=#*$}[]./\\", "<|endoftext|>", "</s>"]
    made = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(400)]
    words = ["the", "tokenizer", "don't", "über", "naïve", "2025", "x", "straße", "\nNew", "(see", "below)."]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 900))) for _ in range(60)]
    texts = [None, "", " ", "  ", "\n\n", "with ▁ inside", "x" * 3000, "漢字" * 900, " " * 700, *prose, *prose[:5], *made]
    check(spark, make_docs(texts), texts, spelled)


def test_large_groups_and_empty_tables(spark, make_docs, spelled):
    # The byte-level tokens of this text end inside its letters, so the groups are long.
    texts = ["ドド" * 1500, "ーパ" * 700, "plain"]
    check(spark, make_docs(texts), texts, spelled)
    rows = {r.doc_id: r for r in align_tokens(make_docs(texts), *FILES).collect()}
    for i, text in enumerate(texts, 1):
        ends = zip(*(itertools.accumulate(len(side) for side in sides) for sides in zip(*groups_of(text, spelled))))
        assert list(zip(rows[i].a_ends, rows[i].b_ends)) == list(ends)
    assert score_links(link_tokens(make_docs(["a"]).limit(0), *FILES)).count() == 0
