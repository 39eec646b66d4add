"""Token counts of whole texts without building the tokens.

A byte-pair tokenizer is compiled, as texts ask for it, into a deterministic
transducer: a state holds what the bytes read so far leave open, and each
transition carries how many tokens the text has gained or lost.  Where white
space follows a word, every state leads back to the start, so the texts are
cut there: a piece maps to one count whatever came before it, equal pieces are
read once, and a running sum joins them.

Long texts are cut into chunks that many tasks read at once, also inside a word.
A chunk then becomes a map from the state before it to the state after it and
the count between, and the maps of a text are joined in a tree.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import chain, islice
from struct import Struct

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layerloom.llm.components import stored

#: Characters with the Unicode property White_Space.
_SPACE = "\t-\r \x85\xa0  -     　"
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: How byte-level tokenizers part ASCII text before they merge bytes.
_ASCII_PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+"
                          r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
_IS_SPACE = re.compile(f"[{_SPACE}]").match
_SHORT_FORM = re.compile("'[A-Za-z]")

#: A state of the transducer: vocabulary prefixes in progress, the token before each (0: none), and the count there.
#: There are many, so each is kept as the bytes of these numbers.
State = bytes
_ENTRY = Struct("=3i")
START: State = _ENTRY.pack(0, 0, 0)


def _byte_letters() -> list[str]:
    """The character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class TokenTransducer:
    """Token counts of byte strings under a byte-level BPE model.

    A text's tokens up to any byte end in one last token.  That is the one
    suffix in the vocabulary that the model keeps apart from the last token
    before it.  So a state is the list of vocabulary prefixes in progress,
    each with the last token before it and the count there.
    """

    def __init__(self, tokenizer: Tokenizer, most_states: int = 200_000):
        self._model, self._most = tokenizer.model, most_states
        letters = _byte_letters()
        added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        byte_of = {c: b for b, c in enumerate(letters)}
        self._letters, self._step, self._token = letters, {}, [None]  # prefix tree: (node, byte) -> node
        for token in sorted(tokenizer.get_vocab(with_added_tokens=False)):  # states are the same in every task
            if token in added:
                continue
            node = 0
            for c in token:
                key = node << 8 | byte_of[c]
                if key not in self._step:
                    self._step[key] = len(self._token)
                    self._token.append(None)
                node = self._step[key]
            self._token[node] = token
        self._goes_on = bytearray(len(self._token))  # whether any longer token begins with this prefix
        for key in self._step:
            self._goes_on[key >> 8] = 1
        self._longest = max(map(len, filter(None, self._token)))  # the count changes by no more than that at a byte
        self._bits = (2 * self._longest).bit_length()
        self._read_block = lru_cache(20_000)(self.read)
        self._apart: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        # moves: (state, byte) -> (state, change), each pair as one number
        self._ids, self._states, self._moves = {START: 0}, [START], {}

    def _id(self, state: State) -> int:
        if state not in self._ids:
            self._ids[state] = len(self._states)
            self._states.append(state)
        return self._ids[state]

    def _keeps_apart(self, left: int, right: int) -> bool:
        """Whether the model leaves two tokens, given by their places in the prefix tree, as they are."""
        if not left:
            return True
        pair = left << 32 | right
        if pair not in self._apart:
            if len(self._apart) >= self._most:
                self._apart.clear()
            tokens = [self._token[left], self._token[right]]
            self._apart[pair] = [t.value for t in self._model.tokenize("".join(tokens))] == tokens
        return self._apart[pair]

    def _compile(self, state: int, byte: int) -> int:
        """The next state and the change in the count, as one number."""
        going, last, count = [], 0, None
        for node, before, so_far in _ENTRY.iter_unpack(self._states[state]):
            node = self._step.get(node << 8 | byte)
            if node is None:
                continue
            if self._goes_on[node]:
                going.append((node, before, so_far))
            if count is None and self._token[node] is not None and self._keeps_apart(before, node):
                last, count = node, so_far + 1
        going.append((0, last, count))
        after = self._id(b"".join(_ENTRY.pack(node, before, so_far - count) for node, before, so_far in going))
        move = self._moves[state << 8 | byte] = after << self._bits | count + self._longest
        return move

    def read(self, part: bytes, before: State = START) -> tuple[State, int]:
        """The state after the bytes, and how many tokens they add."""
        if len(self._states) > self._most:
            self._forget()
        state, total, moves, bits = self._id(before), 0, self._moves, self._bits
        low = (1 << bits) - 1
        for byte in part:
            move = moves.get(state << 8 | byte)
            if move is None:
                move = self._compile(state, byte)
            state = move >> bits
            total += move & low
        return self._states[state], total - len(part) * self._longest

    def count(self, part: bytes) -> int:
        return self.read(part)[1]

    def likely_states(self, recent: bytes) -> set[State]:
        """States that a long run of bytes with this end can lead to.

        Some token of the run begins among the first bytes here, so reading
        starts at each of them.  Most starts soon lead to the same state.
        """
        states: set[State] = set()
        for i in range(len(recent)):
            if i < self._longest:
                states.add(START)
            states = {self.read(recent[i:i + 1], state)[0] for state in states}
        return states

    def state_map(self, part: bytes, states: set[State], block: int = 256) -> dict[State, tuple[State, int]]:
        """The state after the bytes and the tokens they add, for each state before them.

        States that meet go on as one, and equal blocks are read once.
        """
        ahead = {state: (state, 0) for state in states}
        for i in range(0, len(part), block):
            moved = {now: self._read_block(part[i:i + block], now) for now in {now for now, _ in ahead.values()}}
            ahead = {state: (moved[now][0], n + moved[now][1]) for state, (now, n) in ahead.items()}
        return ahead


class PieceCounts(dict):
    """Token counts of the pieces seen so far, emptied when there are too many."""

    def __init__(self, tokenizer: Tokenizer, most: int = 200_000):
        super().__init__()
        self._part, self._most = tokenizer.pre_tokenizer.pre_tokenize_str, most
        self._transducer = TokenTransducer(tokenizer)
        # a word comes with many different signs after it
        self._count = lru_cache(most // 2)(lambda part: self._transducer.count(part.encode()))

    def _parts(self, piece: str) -> list[str]:
        if piece.isascii():
            return _ASCII_PARTS.findall(piece)
        # which characters are letters depends on the tokenizer's Unicode version
        return [piece[start:end] for _, (start, end) in self._part(piece)]

    def __missing__(self, piece: str) -> int:
        if len(self) >= self._most:
            self.clear()
        self[piece] = n = sum(map(self._count, self._parts(piece)))
        return n

    def of(self, text: str) -> int:
        return sum(map(self.__getitem__, _PIECES.findall(text)))

    def next_cut(self, text: str, at: int) -> tuple[int, bool]:
        """The first place from ``at`` on where the text can be cut, and whether that is inside a part.

        The tokenizer must part both sides as it parts the whole, so short forms
        such as 's and the last space before a word are not cut off.
        """
        for i in range(at, len(text)):
            left, right = text[i - 1], text[i]
            if _IS_SPACE(right):
                if not _IS_SPACE(left):
                    return i, False
                if _IS_SPACE(text[i + 1:i + 2]):
                    return i, True
            elif not _IS_SPACE(left):
                if right == "'" and left.isascii() and left.isalnum():
                    return i, False
                if not _SHORT_FORM.search(text, max(i - 3, 0), i + 2):
                    return i, len(self._parts(left + right)) == 1
        return len(text), False

    def chunks(self, text: str, size: int) -> Iterator[tuple[str | None, str, bool]]:
        """Chunks of about ``size`` characters: the text just before (where a part goes on), the chunk, and whether
        its last part goes on after it."""
        start, inside, recent = 0, False, 3 * self._transducer._longest
        while start < len(text):
            end, goes_on = self.next_cut(text, start + size)
            yield text[max(start - recent, 0):start] if inside else None, text[start:end], goes_on
            start, inside = end, goes_on

    def chunk_map(self, recent: str | None, chunk: str, goes_on: bool) -> dict[State, tuple[State, int]]:
        """The chunk as a map from the state before it to the state after it and its count of tokens."""
        first, *rest = self._parts(chunk) or [""]
        before = {START} if recent is None else self._transducer.likely_states(self._parts(recent)[-1].encode())
        ahead = self._transducer.state_map(first.encode(), before)
        if rest:
            after, n = self._transducer.read(rest[-1].encode())
            n += sum(map(self.__getitem__, rest[:-1]))
            ahead = {state: (after, count + n) for state, (_, count) in ahead.items()}
        return ahead if goes_on else {state: (START, n) for state, (_, n) in ahead.items()}


def _counts(tokenizer: str) -> tuple[PieceCounts, re.Pattern]:
    """Counts of plain text pieces under the tokenizer, and a pattern for its special strings."""
    return _loaded(tokenizer, os.stat(tokenizer).st_mtime_ns)


@lru_cache(1)  # what one task has learned serves the next ones of its process
def _loaded(tokenizer: str, changed: int) -> tuple[PieceCounts, re.Pattern]:
    model = Tokenizer.from_file(tokenizer)
    config = json.loads(model.to_str())
    if config["pre_tokenizer"]["type"] != "ByteLevel" or config["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{tokenizer} is not a byte-level model without a prefix space")
    return PieceCounts(model), re.compile("|".join(re.escape(t["content"]) for t in config["added_tokens"]) or "(?!)")


def split_by_tokens(docs: DataFrame, tokenizer: str, most: int) -> DataFrame:
    """Every text cut into parts of at most ``most`` tokens, as few as white space allows.

    Texts are cut before white space, where token counts add up, or inside a
    word that has more tokens by itself; joined in order, the parts are the text.
    Special strings in a text count as plain text.  ``tokenizer`` is as in
    :func:`count_tokens`.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``start`` (the tokens of the parts before), ``length`` (tokens) and ``text``.  A
    null or empty text has one empty part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, _ = _counts(tokenizer)

        def parts(text: str) -> Iterator[tuple[int, int, str]]:
            start, length, held = 0, 0, []
            for word in _PIECES.findall(text):
                n = counts[word]
                if held and length + n > most:
                    yield start, length, "".join(held)
                    start, length, held = start + length, 0, []
                if n <= most:
                    held.append(word)
                    length += n
                    continue
                # Counts don't add up inside a word.  A character has four bytes, and so four tokens, at most.
                for i in range(0, len(word), most // 4):
                    yield start, (n := counts.of(word[i:i + most // 4])), word[i:i + most // 4]
                    start += n
            if held or not start:
                yield start, length, "".join(held)

        kind = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("text", pa.string())])
        for batch in batches:
            for i in range(0, len(batch), 256):  # few texts are held twice at a time
                some = batch.slice(i, 256)
                cut = [(doc_id, *part) for doc_id, text in zip(some["doc_id"].to_pylist(), some["text"])
                       for part in parts(text.as_py() or "")]
                yield pa.RecordBatch.from_struct_array(pa.array(cut, kind))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, length long, text string")


def _name(state: State) -> str:
    return blake2b(state, digest_size=16).hexdigest()


def _join_maps(maps: DataFrame, fan_in: int) -> DataFrame:
    """Each ``fan_in`` neighbouring state maps of a text as one; a state that the next map lacks leads to null."""
    follow = lambda a, b: F.transform_values(a, lambda _, v: F.struct(
        F.try_element_at(b, v["state"])["state"].alias("state"),
        (v["n"] + F.try_element_at(b, v["state"])["n"]).alias("n")))
    by_chunk = lambda a, b: F.signum(a["chunk"] - b["chunk"]).cast("int")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("chunk", "map")), by_chunk), lambda m: m["map"])
    return (maps.groupBy("digest", F.floor(F.col("chunk") / fan_in).alias("chunk")).agg(in_order.alias("maps"))
            .select("digest", "chunk", F.aggregate(F.slice("maps", 2, fan_in), F.col("maps")[0], follow).alias("map")))


def _count_in_chunks(texts: DataFrame, tokenizer: str, size: int) -> DataFrame:
    """``digest`` and ``n_tokens`` of each different text, read in chunks by many tasks.

    The count is null where a chunk begins in a state that its own task did not
    foresee from the characters before it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, special = _counts(tokenizer)
        kind = pa.struct([("digest", pa.string()), ("chunk", pa.int64()), ("special", pa.int64()),
                          ("recent", pa.string()), ("text", pa.string()), ("goes_on", pa.bool_())])
        for batch in batches:
            for digest, text in zip(batch["digest"].to_pylist(), batch["text"]):
                plain = special.split(text.as_py())
                chunks = chain.from_iterable(counts.chunks(part, size) for part in plain)
                # an empty first chunk counts the special strings between the plain parts
                rows = chain([(digest, 0, len(plain) - 1, None, "", False)],
                             ((digest, i, 0, *chunk) for i, chunk in enumerate(chunks, 1)))
                while held := list(islice(rows, 16)):
                    yield pa.RecordBatch.from_struct_array(pa.array(held, kind))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, _ = _counts(tokenizer)
        kind = pa.map_(pa.string(), pa.struct([("state", pa.string()), ("n", pa.int64())]))
        for batch in batches:
            maps = []
            for special, recent, text, goes_on in zip(*(batch[c] for c in ("special", "recent", "text", "goes_on"))):
                ahead = counts.chunk_map(recent.as_py(), text.as_py(), goes_on.as_py())
                maps.append([(_name(before), {"state": _name(after), "n": n + special.as_py()})
                             for before, (after, n) in ahead.items()])
            yield pa.RecordBatch.from_pydict({"digest": batch["digest"], "chunk": batch["chunk"],
                                              "map": pa.array(maps, kind)})

    chunks = texts.mapInArrow(cut, "digest string, chunk long, special long, recent string, text string, goes_on boolean")
    maps = chunks.dropDuplicates(["digest", "chunk"]).mapInArrow(
        read, "digest string, chunk long, map map<string, struct<state: string, n: bigint>>")
    whole = _join_maps(_join_maps(maps, 256), 1 << 30)
    return whole.select("digest", F.try_element_at("map", F.lit(_name(START)))["n"].alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, chunk: int = 1 << 16) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``tokenizer`` is the path of a ``tokenizers`` file with a byte-level BPE
    model, readable on every executor.  Counts equal the library's without
    added begin and end tokens.  Its special strings inside a text count as
    one token each.  Takes ``doc_id`` and ``text``; other columns are ignored.
    A null text is empty and has no tokens.

    Texts of more than ``chunk`` bytes are read in chunks of about as many
    characters, by many tasks.  Their counts are stored when this is called.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, special = _counts(tokenizer)
        for batch in batches:
            totals = []
            for text in batch["text"]:
                text = text.as_py() or ""
                plain = special.split(text)
                totals.append(len(plain) - 1 + sum(map(counts.of, plain)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                              "n_tokens": pa.array(totals, pa.int64())})

    count_whole = lambda texts: texts.select("doc_id", "n_bytes", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
    texts = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    long = texts.where(F.col("n_bytes") > chunk).withColumn("digest", F.sha2("text", 256))
    in_chunks = stored(_count_in_chunks(long.select("digest", "text"), tokenizer, chunk), "token-counts")
    known, open_ = in_chunks.where("n_tokens IS NOT NULL"), in_chunks.where("n_tokens IS NULL")
    counted = count_whole(texts.where(F.col("n_bytes") <= chunk)).union(
        long.select("doc_id", "n_bytes", "digest").join(known, "digest").select("doc_id", "n_bytes", "n_tokens"))
    return counted if open_.isEmpty() else counted.union(count_whole(long.join(open_, "digest", "left_semi")))
