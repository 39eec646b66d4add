"""Encoding of texts into vocabulary pieces by best total score, and back.

An Aho-Corasick automaton over all pieces reads a text once.  At each
character it reports every piece that ends there, and the best score up to the
piece's start plus its own decides which piece stays.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerloom.llm import arrays

_MARK = "▁"  # stands for a space
_OWN_MARK = "\udc81"  # a code point that no text can hold
_WORDS = re.compile(f"{_MARK}*[^{_MARK}]+|{_MARK}+")
#: How much worse than the worst piece a character outside the vocabulary scores.
_UNKNOWN_PENALTY = 10.0


class PieceCodec:
    """Pieces, scores and byte tokens of a sentencepiece model.

    A character that no piece covers becomes its UTF-8 bytes.  Of equal
    totals the one with the longer last piece wins.
    """

    def __init__(self, model_file: str, most_words: int = 300_000):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self._bytes, self._text, self._most = {}, [], most_words
        self._automaton, scores = ahocorasick.Automaton(), []
        self._by_word = True
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i
                self._text.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self._text.append(b"")
            else:
                self._text.append(piece.replace(_MARK, " ").encode())
                self._by_word &= _MARK not in piece.lstrip(_MARK)
                scores.append(model.get_score(i))
                self._automaton.add_word(piece, (len(piece), scores[-1], i))
        self._automaton.make_automaton()
        self._unknown = min(scores) - _UNKNOWN_PENALTY
        self._text = pa.array(self._text, pa.binary())
        self._words: dict[str, int] = {}
        self._ids, self._ends = array("i"), array("q", [0])

    def _best(self, text: str) -> list[int]:
        """Ids of the best way through ``text``."""
        score, via = [0.0] * (len(text) + 1), [(1, None)] * (len(text) + 1)
        reached = 0
        for end, (length, own, piece) in self._automaton.iter(text):
            end += 1
            while reached < end:  # first as an unknown character
                score[reached + 1] = score[reached] + self._unknown
                reached += 1
            total = score[end - length] + own
            if total > score[end]:
                score[end], via[end] = total, (length, piece)
        ids, end = [], len(text)
        while end:
            length, piece = via[end]
            end -= length
            if piece is None:
                ids.extend(self._bytes[b] for b in reversed(text[end].replace(_OWN_MARK, _MARK).encode()))
            else:
                ids.append(piece)
        return ids[::-1]

    def _code(self, word: str) -> int:
        """The number under which the word's ids are kept."""
        ids = self._best(word)
        self._ids.extend(ids)
        self._ends.append(len(self._ids))
        code = self._words[word] = len(self._ends) - 2
        return code

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin (one more than texts)."""
        if len(self._words) > self._most:
            self._words, self._ids, self._ends = {}, array("i"), array("q", [0])
        codes, counts, known = array("q"), [0], self._words
        for text in texts:
            if text:
                # The sign for a space, where a text has it itself, must not match pieces: it is spelled in bytes.
                marked = _MARK + text.replace(_MARK, _OWN_MARK).replace(" ", _MARK)
                words = _WORDS.findall(marked) if self._by_word else [marked]  # no piece reaches into the next word
                codes.extend([known[w] if w in known else self._code(w) for w in words])
            counts.append(len(codes))
        codes, ends = np.array(codes, np.int64), np.array(self._ends)
        many = ends[codes + 1] - ends[codes]
        total = np.append(0, np.cumsum(many))
        at = np.repeat(ends[codes] - total[:-1], many) + np.arange(total[-1])
        return np.array(self._ids, np.int32)[at], total[counts]

    def decode(self, pieces: pa.ListArray) -> list[str]:
        """The texts that lists of ids spell, without the space put before the first word."""
        spelled = pa.ListArray.from_arrays(pieces.offsets, self._text.take(pieces.values))
        return [t.decode("utf-8", "replace").removeprefix(" ") for t in pc.binary_join(spelled, b"").to_pylist()]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``pieces`` (ids) of every whole text; a null or empty text has no pieces.

    ``model_file`` is a sentencepiece model with byte fallback that every
    executor can read.  Takes ``doc_id`` and ``text``; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_file)
        for batch in batches:
            for part in arrays.chunks(pa.Table.from_batches([batch]), "text"):
                ids, ends = codec.encode([(t or b"").decode() for t in part["text"].to_pylist()])
                pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                yield from pa.table({"doc_id": part["doc_id"], "pieces": pieces}).to_batches()

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, pieces array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``pieces``) with the ``text`` that the pieces spell; null pieces spell nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_file)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "pieces": batch["pieces"],
                                              "text": pa.array(codec.decode(batch["pieces"]), pa.string())})

    pieces = F.coalesce("pieces", F.array().cast("array<int>")).alias("pieces")
    return encoded.select("doc_id", pieces).mapInArrow(run, "doc_id long, pieces array<int>, text string")
