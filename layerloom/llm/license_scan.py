"""Licence notices in texts, found by fingerprints and confirmed by alignment."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerloom.llm import arrays
from layerloom.llm.license_texts import TEMPLATES

_BYTES = np.arange(256)
_SEPARATES = ~(((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 128))


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    data = arrays.lower(data)
    starts, ends, first = arrays.words(data, offsets, _SEPARATES)
    return starts, ends, first, arrays.word_hashes(data, starts, ends)


def _grams(words: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    return arrays.hash_ranges(words, at, at + n)


def winnow(hashes: np.ndarray, window: int) -> list[int]:
    """Positions of the least hash (the last of equals) in every window of ``window`` hashes."""
    chosen = {min(range(i, min(i + window, len(hashes))), key=lambda j: (hashes[j], -j))
              for i in range(max(1, len(hashes) - window + 1))} if len(hashes) else set()
    return sorted(chosen)


def longest_run(words: int, least: float) -> int:
    """Template words in a row that stay whole however the edits lie that leave ``least`` of ``words``."""
    matched = math.ceil(least * words)
    return math.ceil(matched / (words - matched + 1))


def telling_words(wordings: list[np.ndarray], least: float) -> list[list[set[int]]]:
    """For each template, its words that each similar template lacks, such as the number of a version."""
    out = []
    for own in wordings:
        out.append([])
        for other in wordings:
            if other is own or np.isin(own, other).sum() < least * len(own):
                continue
            blocks = SequenceMatcher(None, own.tolist(), other.tolist(), autojunk=False).get_matching_blocks()
            used = [b for b in blocks if b.size]
            lacks = set(range(len(own))) - {i for b in blocks for i in range(b.a, b.a + b.size)}
            # Words scattered over a longer wording do not make it similar.
            close = used and least * (used[-1].b + used[-1].size - used[0].b) <= len(own)
            if lacks and close and len(own) - len(lacks) >= least * len(own):
                out[-1].append(lacks)
    return out


def align(template: np.ndarray, words: np.ndarray, low: int, high: int) -> list[tuple[int, int]]:
    """The longest common subsequence with offsets ``word - template word`` from ``low`` to ``high``, as pairs."""
    width = high - low + 2
    best = np.zeros((len(template) + 1, width + 1), np.int32)  # column: offset - low; row i: the first i template words
    for i in range(1, len(template) + 1):
        row, above = best[i], best[i - 1]
        for c in range(width - 1):
            j = i + low + c  # words up to j
            if j < 0 or j > len(words):
                continue
            same = j > 0 and template[i - 1] == words[j - 1]
            row[c] = max(above[c] + same, above[c + 1], row[c - 1] if c else 0)
    ends = [c for c in range(width - 1) if 0 <= len(template) + low + c <= len(words)]
    i, c, pairs = len(template), max(ends, key=lambda c: best[-1][c], default=0), []
    while i and 0 <= c < width - 1:
        j = i + low + c
        if 0 < j <= len(words) and template[i - 1] == words[j - 1] and best[i][c] == best[i - 1][c] + 1:
            pairs.append((i - 1, j - 1))
            i -= 1
        elif c and best[i][c] == best[i][c - 1]:
            c -= 1
        else:
            i, c = i - 1, c + 1
    return pairs[::-1]


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, least: float = 0.8, gram: int = 3,
                  window: int = 3, band: int = 8) -> DataFrame:
    """Every place where a text repeats a template, up to inserted, dropped or changed words.

    Words are runs of letters and digits, without regard to case.  An inverted
    index holds the winnowed fingerprints of all templates.  Their length and
    distance, at most ``gram`` and ``window``, are so chosen for each template
    that a place shares one if no more words are inserted, dropped or changed
    than ``least`` lets go.  Fingerprints with offsets within ``band`` words of
    each other form one candidate.

    Of templates that overlap, the one with most words in the text is named.
    Words that tell a template from a similar one must be there to the same
    share as the whole, so a single one, like a version, always.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns a row
    for each place where at least ``least`` of the template's words align:
    ``doc_id``, ``license``, ``coverage`` and ``spans`` (first and last
    character, the end excluded, of each run of matched words).  Texts without
    a notice, empty and null ones have no rows.
    """
    names, wordings, indexes = list(templates), [], defaultdict(lambda: defaultdict(list))
    for number, text in enumerate(templates.values()):
        data = np.frombuffer(text.encode(), np.uint8)
        *_, words = _hashed_words(data, np.array([0, len(data)]))
        if not len(words):
            raise ValueError(f"template {names[number]!r} has no words")
        wordings.append(words)
        run = longest_run(len(words), least)
        size = min(gram, run)
        hashes = _grams(words, np.arange(len(words) - size + 1), size)
        for at in winnow(hashes, min(window, run - size + 1)):
            indexes[size][int(hashes[at])].append((number, at))
    telling = telling_words(wordings, least)
    indexes = {size: (np.array(sorted(index), np.uint64), dict(index)) for size, index in indexes.items()}

    def reach(number: int) -> int:
        """The band, narrower for short templates, so that two notices in a row stay apart."""
        return min(band, len(wordings[number]) // 4 + 1)

    def places(hits: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
        """Template with least and greatest offset of each candidate."""
        hits = sorted(set(hits))
        start = 0
        for i in range(1, len(hits) + 1):
            if i == len(hits) or hits[i][0] != hits[i - 1][0] or hits[i][1] - hits[i - 1][1] > reach(hits[i][0]):
                yield hits[start][0], hits[start][1], hits[i - 1][1]
                start = i

    def scan(docs: pa.Table) -> pa.Table:
        data, offsets = arrays.bytes_of(docs["text"])
        starts, ends, first, words = _hashed_words(data, offsets)
        owner = np.repeat(np.arange(len(docs)), np.diff(first))
        hits = defaultdict(list)
        for size, (prints, index) in indexes.items():
            at = np.flatnonzero(first[owner + 1] - np.arange(len(owner)) >= size)
            hashes = _grams(words, at, size)
            near = np.minimum(np.searchsorted(prints, hashes), len(prints) - 1)
            for position in np.flatnonzero(prints[near] == hashes).tolist():
                for number, place in index[int(hashes[position])]:
                    hits[owner[at[position]]].append((number, int(at[position]) - place))
        out = {"doc_id": [], "license": [], "coverage": [], "spans": []}
        chars = np.append(0, np.cumsum(data & 0xC0 != 0x80)) if hits else None
        for text, found in hits.items():
            matches = []
            for number, low, high in places(found):
                template = wordings[number]
                wide = reach(number)
                begin = max(int(first[text]), low - wide)
                inside = words[begin:min(int(first[text + 1]), high + len(template) + wide)]
                if np.isin(template, inside).sum() < least * len(template):
                    continue
                pairs = align(template, inside, low - wide - begin, high + wide - begin)
                matched = {place for place, _ in pairs}
                if len(pairs) >= least * len(template) and all(
                        len(some & matched) >= least * len(some) for some in telling[number]):
                    matches.append((len(pairs), len(pairs) / len(template), -number, [begin + word for _, word in pairs]))
            taken = []
            for _, coverage, number, aligned in sorted(matches, reverse=True):
                if any(aligned[0] <= last and aligned[-1] >= start for start, last in taken):
                    continue
                taken.append((aligned[0], aligned[-1]))
                spans = []
                for word in aligned:
                    if spans and spans[-1][1] == word:
                        spans[-1][1] = word + 1
                    else:
                        spans.append([word, word + 1])
                out["doc_id"].append(docs["doc_id"][text].as_py())
                out["license"].append(names[-number])
                out["coverage"].append(coverage)
                out["spans"].append([{"start": int(chars[starts[a]] - chars[offsets[text]]),
                                      "end": int(chars[ends[b - 1]] - chars[offsets[text]])} for a, b in spans])
        return pa.table(out, pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()),
                                        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.chunks(pa.Table.from_batches([batch]), "text"):
                yield from scan(part).to_batches()

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, license string, coverage double, spans array<struct<start int, end int>>")
