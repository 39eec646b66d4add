"""Alignment of two tokenizers over the same texts.

Both tokenizers spell the same bytes, so the offsets where both have a token
end cut a text into groups that correspond: what one vocabulary writes with
these tokens, the other writes with those.  All texts of a batch are merged in
lockstep: one state vector holds the position of every text in both token
lists, each step moves all of them, and texts that are done leave the vector.
The links between tokens of a group, counted over the corpus, translate one
vocabulary into the other.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layerloom.llm import arrays

_MARK = "▁"  # stands for a space in pieces
#: A part starts at each space after a character that is not white space: no token reaches over that place.
_PARTS = re.compile(r" [^ ]*(?:(?<=[\s᠎]) [^ ]*)*")
#: How byte-level tokenizers part a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that could be letters in one encoder's version of Unicode only.
_RARE = re.compile("[^\0-\u024f\u2010-\u2027]")
#: Parts of a text that one position in the state vector goes through; longer texts get several.
_STRETCH = 128
#: Links of a group above which equal tokens are taken together before they are paired.
_LARGE = 4096
#: New parts that are encoded as one text.
_TOGETHER = 1000
_PAIR = 20  # bits of a token id within a pair


def _byte_level() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _merges_by_id(model: Tokenizer) -> tiktoken.Encoding | None:
    """The same byte merges in a faster encoder, which merges whatever gives the token with the smallest id.

    None unless ids follow the order of the merges and every token can be
    reached; then both encoders agree."""
    config, byte_of = json.loads(model.to_str()), _byte_level()
    splits = config["pre_tokenizer"]
    if splits["type"] != "ByteLevel" or splits["add_prefix_space"] or not splits.get("use_regex", True):
        return None
    vocabulary, merges = config["model"]["vocab"], config["model"]["merges"]
    made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    tokens = {t: i for t, i in vocabulary.items() if set(t) <= byte_of.keys() and i <= made[-1]}
    reached = all([t.id for t in model.model.tokenize(token)] == [i] for token, i in tokens.items())
    if config["normalizer"] or made != list(range(256, 256 + len(made))) or len(tokens) != 256 + len(made) or not reached:
        return None
    return tiktoken.Encoding("merges", pat_str=_SPLIT, special_tokens={},
                             mergeable_ranks={bytes(map(byte_of.get, t)): i for t, i in tokens.items()})


class Side:
    """Token ids of text parts under one tokenizer, each part encoded once."""

    def __init__(self, spelled: Sequence[bytes]):
        self.spelled = spelled
        self.lengths = np.array([len(s) for s in spelled], np.int64)
        self.forget()

    def forget(self) -> None:
        self._ids, self._ends = array("i"), array("q", [0])

    def spell(self, ids: Sequence[int]) -> bytes:
        return b"".join([self.spelled[i] for i in ids])

    def add(self, ids: Sequence[int], ends: np.ndarray) -> None:
        """Keeps the ids of new parts; ``ends`` tells how many ids each part and those before it have."""
        self._ends.frombytes((len(self._ids) + ends).astype(np.int64).tobytes())
        self._ids.extend(ids)

    def of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the parts in a row, and where each part's begin (one more than parts)."""
        ends = np.array(self._ends)
        many = ends[codes + 1] - ends[codes]
        total = np.append(0, np.cumsum(many))
        at = np.repeat(ends[codes] - total[:-1], many) + np.arange(total[-1])
        return np.array(self._ids, np.int32)[at], total


class Codes(dict):
    """Numbers for text parts in the order in which they are first seen."""

    def __missing__(self, part: str) -> int:
        self[part] = code = len(self)
        return code


class TwoTokenizers:
    """A byte-level model (A) and a piece model with byte fallback (B) over the same texts.

    A reads a space before the text; B puts one there itself.
    """

    def __init__(self, byte_model: str, piece_model: str, most_parts: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._a = Tokenizer.from_file(byte_model)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        byte_of, added = _byte_level(), self._a.get_added_tokens_decoder()
        tokens = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        self.a = Side([t.encode() if i in added else bytes(byte_of[c] for c in t) for i, t in enumerate(tokens)])
        pieces = [self._b.id_to_piece(i) for i in range(self._b.vocab_size())]
        self.b = Side([bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(_MARK, " ").encode()
                       for i, p in enumerate(pieces)])
        # Texts can be encoded part by part if white space passes unchanged and no piece reaches over a part's start.
        passes = "".join(self._b.encode("  a  b  ", out_type=str)) == "   a  b  ".replace(" ", _MARK)
        self._in_parts = passes and not any(re.search(f"[^\\s{_MARK}]{_MARK}", p) for p in pieces)
        self._merges = _merges_by_id(self._a)
        self._most, self._codes, self._exact = most_parts, Codes(), bytearray()

    def _encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of a text that begins with a space."""
        b = self._b.encode(text[1:]) if text != " " else [self._b.piece_to_id(_MARK)]
        if self._merges and not _RARE.search(text):
            return self._merges.encode_ordinary(text), b
        return self._a.encode(text, add_special_tokens=False).ids, b

    def _learn(self, parts: list[str]) -> None:
        """Encodes new parts, in one go where they can follow each other in a text."""
        text = "".join(parts)
        ids = self._encode(text)
        if self._in_parts and all(side.spell(own) == text.encode() for side, own in zip((self.a, self.b), ids)):
            ends = np.cumsum([len(p.encode()) for p in parts])
            at = [np.searchsorted(np.cumsum(side.lengths[own]), ends) for side, own in zip((self.a, self.b), ids)]
            self.a.add(ids[0], at[0] + 1)
            self.b.add(ids[1], at[1] + 1)
            self._exact.extend(b"\1" * len(parts))
        elif len(parts) > 1:
            self._learn(parts[:len(parts) // 2])
            self._learn(parts[len(parts) // 2:])
        else:
            self.a.add(ids[0], np.array([len(ids[0])]))
            self.b.add(ids[1], np.array([len(ids[1])]))
            self._exact.append({self.a.spell(ids[0]), self.b.spell(ids[1])} == {text.encode()})

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the parts of all texts in a row, and where each text's begin.

        Texts that are null, empty or not spelled exactly by both have no parts."""
        if len(self._codes) > self._most:
            self._codes, self._exact = Codes(), bytearray()
            self.a.forget(), self.b.forget()
        known, codes, counts = len(self._codes), array("q"), [0]
        for text in texts:
            if text:
                parts = _PARTS.findall(" " + text) if self._in_parts else [" " + text]
                codes.extend(map(self._codes.__getitem__, parts))
            counts.append(len(codes))
        new = list(islice(reversed(self._codes), len(self._codes) - known))[::-1]
        # A part that ends in white space can't have another one behind it.
        start = 0
        for end, part in enumerate(new, 1):
            if end == len(new) or end - start == _TOGETHER or part[-1:].isspace() or part[-1] == "\u180e":
                self._learn(new[start:end])
                start = end
        codes, counts = np.array(codes, np.int64), np.array(counts)
        wrong = ~np.frombuffer(self._exact, bool)[codes]
        for text in np.unique(np.searchsorted(counts, np.flatnonzero(wrong), side="right") - 1):
            own = slice(counts[text], counts[text + 1])
            wrong[own] = {side.spell(side.of(codes[own])[0]) for side in (self.a, self.b)} != {(" " + texts[text]).encode()}
        return codes[~wrong], (counts - np.append(0, np.cumsum(wrong))[counts])


@lru_cache(maxsize=1)
def two_tokenizers(byte_model: str, piece_model: str) -> TwoTokenizers:
    """The tokenizers of this process, with the parts that earlier tasks have encoded."""
    return TwoTokenizers(byte_model, piece_model)


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray, from_a: np.ndarray, from_b: np.ndarray,
                to_a: np.ndarray, to_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both token lists of the tokens that end together, in order.

    ``ends_`` are the byte offsets where tokens end.  Each stretch takes the
    tokens ``from_`` up to ``to_``, ends at a shared offset and has tokens on
    both sides.
    """
    a, b, last = from_a.copy(), from_b.copy(), to_a
    cuts_a, cuts_b = [a[:0]], [b[:0]]
    while len(a):
        at_a, at_b = ends_a[a], ends_b[b]
        cut = at_a == at_b
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        a += at_a <= at_b
        b += at_b <= at_a
        going = a < last
        if not going.all():
            a, b, last = a[going], b[going], last[going]
    # One order sorts both: cuts follow each other alike in the two lists.
    return np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))


def _align(batches: Iterator[pa.RecordBatch], byte_model: str, piece_model: str) -> Iterator[pa.RecordBatch]:
    both = two_tokenizers(byte_model, piece_model)
    for batch in batches:
        for chunk in arrays.chunks(pa.Table.from_batches([batch]), "text"):
            codes, first = both.encode([t and t.decode() for t in chunk["text"].to_pylist()])
            (a, part_a), (b, part_b) = both.a.of(codes), both.b.of(codes)
            stretches = np.unique(np.concatenate([first, np.arange(0, len(codes), _STRETCH)]))
            cut_a, cut_b = shared_ends(np.cumsum(both.a.lengths[a]), np.cumsum(both.b.lengths[b]),
                                       part_a[stretches[:-1]], part_b[stretches[:-1]],
                                       part_a[stretches[1:]], part_b[stretches[1:]])
            columns = {"doc_id": chunk["doc_id"].combine_chunks()}
            for name, values, start, cuts in (("a", a, part_a[first], cut_a), ("b", b, part_b[first], cut_b)):
                columns[name] = _lists(values, start)
                groups = np.searchsorted(cuts, start)
                own = cuts + 1 - np.repeat(start[:-1], np.diff(groups))
                columns[f"{name}_ends"] = _lists(own.astype(np.int32), groups)
            yield pa.RecordBatch.from_pydict({n: columns[n] for n in ("doc_id", "a", "b", "a_ends", "b_ends")})


def _texts(docs: DataFrame) -> tuple[DataFrame, str]:
    """``doc_id`` and the text's bytes, null unless they are UTF-8; and the type of ``doc_id``."""
    text = F.expr("CASE WHEN is_valid_utf8(text) THEN cast(text AS binary) END").alias("text")
    return docs.select("doc_id", text), docs.schema["doc_id"].dataType.simpleString()


def align_tokens(docs: DataFrame, byte_model: str, piece_model: str) -> DataFrame:
    """Tokens of every whole text under both tokenizers, and the groups in which they correspond.

    ``byte_model`` is a ``tokenizers`` file with a byte-level model, which
    reads a space and the text; ``piece_model`` a sentencepiece model with byte
    fallback.  Both must be readable on every executor.  Special strings inside
    texts are ordinary text.  Takes ``doc_id`` and ``text``; other columns are
    ignored, and repeated rows stay.

    Returns ``doc_id``, the token ids ``a`` and ``b``, and ``a_ends`` and
    ``b_ends``: for each group, how many tokens of the text end in it or
    before.  All four are empty where the text is null, empty or not valid
    UTF-8, or where either tokenizer doesn't spell exactly its bytes.
    """
    texts, key = _texts(docs)
    return texts.mapInArrow(lambda batches: _align(batches, byte_model, piece_model),
                            f"doc_id {key}, a array<int>, b array<int>, a_ends array<int>, b_ends array<int>")


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))


def _column(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in a row, and where each row's begin."""
    lists = batch[name]
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def _linked(text: np.ndarray, a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray,
            many_a: np.ndarray, many_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair and number of links for every different pair that a text links, in order."""
    links = many_a * many_b
    small = np.flatnonzero(links <= _LARGE)
    group = np.repeat(small, links[small])
    place = np.arange(len(group)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
    left = a[first_a[group] + place // many_b[group]].astype(np.int64)
    right = b[first_b[group] + place % many_b[group]]
    keys, times = np.unique(text[group] << 2 * _PAIR | left << _PAIR | right, return_counts=True)
    for g in np.flatnonzero(links > _LARGE):
        left, n = np.unique(a[first_a[g]:first_a[g] + many_a[g]], return_counts=True)
        right, m = np.unique(b[first_b[g]:first_b[g] + many_b[g]], return_counts=True)
        pairs = text[g] << 2 * _PAIR | left[:, None].astype(np.int64) << _PAIR | right
        keys, place = np.unique(np.concatenate([keys, pairs.ravel()]), return_inverse=True)
        added, times = np.concatenate([times, np.outer(n, m).ravel()]), np.zeros(len(keys), np.int64)
        np.add.at(times, place, added)
    return keys >> 2 * _PAIR, keys & (1 << 2 * _PAIR) - 1, times


@lru_cache
def _id_words(ids_a: int, ids_b: int) -> pa.Array:
    """All A ids with each of the signs that can follow them, then all B ids."""
    return pa.array([f"{i}{end}" for ids, ends in ((ids_a, (",", "|")), (ids_b, (",", ";", ""))) for end in ends
                     for i in range(ids)], pa.large_string())


def _spell_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, start_a: np.ndarray,
                  start_b: np.ndarray) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``last_`` are the last tokens of groups, in order."""
    ids_a, ids_b = ((int(ids.max(initial=0)) >> 15) + 1 << 15 for ids in (a, b))
    ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    ends_a[last_a], ends_b[last_b] = 1, 1
    before_a, before_b = np.append(last_a + 1, 0), np.append(0, last_b + 1)
    place_a = np.arange(len(a)) + before_b[np.cumsum(ends_a) - ends_a]
    place_b = np.arange(len(b)) + before_a[np.cumsum(ends_b) - ends_b]
    ends_b[start_b[1:][np.diff(start_b) > 0] - 1] = 2
    which = np.zeros(len(a) + len(b), np.int64)
    which[place_a], which[place_b] = a + ids_a * ends_a, 2 * ids_a + b + ids_b * ends_b
    spelled = _id_words(ids_a, ids_b).take(pa.array(which))
    ends = np.frombuffer(spelled.buffers()[1], np.int64)[start_a + start_b]
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), spelled.buffers()[2]).cast(pa.string())


def _link(batches: Iterator[pa.RecordBatch], block_rows: int, block_tokens: int) -> Iterator[pa.RecordBatch]:
    block, rows, tokens = TaskContext.get().partitionId() << 32, 0, 0
    for batch in batches:
        (a, start_a), (b, start_b) = _column(batch, "a"), _column(batch, "b")
        (end_a, start), (end_b, _) = _column(batch, "a_ends"), _column(batch, "b_ends")
        text = np.repeat(np.arange(len(batch)), np.diff(start))
        last_a, last_b = (end_a + start_a[text]).astype(np.int64), (end_b + start_b[text]).astype(np.int64)
        first_a, first_b = np.append(0, last_a)[:-1], np.append(0, last_b)[:-1]
        many_a, many_b = last_a - first_a, last_b - first_b
        of, pairs, times = _linked(text, a, b, first_a, first_b, many_a, many_b)
        total = np.append(0, np.cumsum(many_a * many_b))
        each = np.searchsorted(of, np.arange(len(batch) + 1))
        rows, tokens = rows + len(batch), tokens + len(a)
        if rows > block_rows or tokens > block_tokens:
            block, rows, tokens = block + 1, len(batch), len(a)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_a": np.diff(start_a).astype(np.int64),
            "n_b": np.diff(start_b).astype(np.int64), "n_groups": np.diff(start).astype(np.int64),
            "n_links": np.diff(total[start]), "groups": _spell_groups(a, b, last_a - 1, last_b - 1, start_a, start_b),
            "pairs": _lists(pairs, each), "times": _lists(times, each), "block": np.full(len(batch), block)})


def link_tokens(docs: DataFrame, byte_model: str, piece_model: str, block_rows: int = 20_000,
                block_tokens: int = 8_000_000) -> DataFrame:
    """The links of every text: all pairs of an A and a B token in one group of :func:`align_tokens`.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and ``n_links``;
    ``groups``, the token ids as ``a1,a2|b1;a3|b2,b3``; the different ``pairs``
    (``a * 2^20 + b``) and how many ``times`` each is linked; and ``block``, which
    numbers runs of texts of bounded size for :func:`score_links`.  Texts
    without tokens have zeros and empty lists.
    """
    texts, key = _texts(docs)
    return texts.mapInArrow(
        lambda batches: _link(_align(batches, byte_model, piece_model), block_rows, block_tokens),
        f"doc_id {key}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, "
        "times array<long>, block long")


def count_pairs(linked: DataFrame) -> DataFrame:
    """How many texts link each pair: ``block``, ``pair``, ``here`` (in the block), ``texts`` (in all) and
    ``is_best``, whether no other B token is linked with the A token in more texts."""
    held = linked.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(
        F.count("*").alias("here"))
    texts = held.groupBy("pair").agg(F.sum("here").alias("texts"))
    most = texts.groupBy(F.shiftright("pair", _PAIR).alias("a")).agg(F.max("texts").alias("most"))
    judged = texts.join(most, F.shiftright("pair", _PAIR) == F.col("a")).select(
        "pair", "texts", (F.col("texts") == F.col("most")).alias("is_best"))
    return held.join(judged, "pair").select("block", "pair", "here", "texts", "is_best")


def score_links(linked: DataFrame) -> DataFrame:
    """``linked`` (stored, from :func:`link_tokens`) with ``n_best`` and ``count_sum`` in the place of its lists.

    ``count_sum`` adds, over a text's links, how many texts of the corpus link
    that pair; ``n_best`` counts the links whose pair is its A token's most
    frequent one, ties included.  Each block of texts asks once for the counts
    of the pairs that it holds, so what is shuffled follows the vocabulary and
    not the number of tokens.
    """
    keep = [c for c in linked.columns if c not in ("pairs", "times", "block")]

    def run(linked: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("pair")
        known, texts = counts["pair"].to_numpy(), counts["texts"].to_numpy()
        best = counts["is_best"].to_numpy().astype(np.int64)
        out = []
        for batch in linked.combine_chunks().to_batches(max_chunksize=1000):
            (pairs, start), (times, _) = _column(batch, "pairs"), _column(batch, "times")
            at = np.searchsorted(known, pairs)
            sums = [np.diff(np.append(0, np.cumsum(times * values[at]))[start]) for values in (best, texts)]
            out.append(pa.RecordBatch.from_arrays([*(batch[c] for c in keep), *map(pa.array, sums)],
                                                  names=[*keep, "n_best", "count_sum"]))
        return pa.Table.from_batches(out)

    schema = ", ".join(f"{c} {linked.schema[c].dataType.simpleString()}" for c in keep)
    counts = count_pairs(linked).withColumnRenamed("block", "asked_by")
    return (linked.groupBy("block").cogroup(counts.groupBy("asked_by"))
            .applyInArrow(run, f"{schema}, n_best long, count_sum long"))
