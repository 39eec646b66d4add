"""Quality rules from how a public tokenizer splits a text.

A vocabulary learned on real text splits ordinary words of a language into a
steady number of varied pieces.  Garbled text, symbol floods and wrong
encodings show as shorter pieces, pieces for single bytes, or a few pieces
over and over.  What is ordinary for a language and its script comes from
documents labelled good.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerloom.llm import arrays

WORD_WINDOW = 5
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

_BASE_FAILED = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"
_MEASURES = ("doc_id long, lang string, script string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "chars_per_token double, byte_share double, entropy_share double")


@cache
def _scripts() -> tuple[np.ndarray, np.ndarray]:
    """The names of all scripts, and the number of each character's script (0: not a letter)."""
    numbers, script = {"": 0}, np.zeros(0x32400, np.int64)
    for code in range(len(script) - 1):
        if unicodedata.category(chr(code)) in ("Lu", "Ll", "Lo"):
            name = unicodedata.name(chr(code), "").split(" ")[0]
            name = "CJK" if name in ("HIRAGANA", "KATAKANA") else name  # one text mixes them
            script[code] = numbers.setdefault(name, len(numbers))
    return np.array(list(numbers)), script


def _main_scripts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, the script of most of its letters, as Unicode names it (empty: no letters)."""
    names, script = _scripts()
    n, many, latin = len(offsets) - 1, len(names), script[ord("a")]
    lead = np.flatnonzero(data >= 0xC0)
    a, b, c, d = np.append(data, np.zeros(3, np.uint8))[lead + np.arange(4)[:, None]].astype(np.int64) & 63
    code = np.select([data[lead] < 0xE0, data[lead] < 0xF0], [(a & 31) << 6 | b, (a & 15) << 12 | b << 6 | c],
                     (a & 7) << 18 | b << 12 | c << 6 | d)
    kind = script[np.minimum(code, len(script) - 1)]
    owner = np.searchsorted(offsets, lead, "right") - 1
    plain = np.diff(np.append(0, np.cumsum((data | 32) - 97 < 26))[offsets])  # A-Z and a-z
    kinds, where = np.unique(np.append((owner * many + kind)[kind > 0], np.arange(n) * many + latin), return_inverse=True)
    letters = np.bincount(where, np.append(np.ones(len(where) - n), plain))
    order = np.lexsort((letters, kinds // many))
    top = order[np.searchsorted(kinds[order] // many, np.arange(n), "right") - 1]
    return names[np.where(letters[top] > 0, kinds[top] % many, 0)]


def _repeated_window_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, its words in windows of five words that the text holds more than once."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(first[owner + 1] - np.arange(len(owner)) >= WORD_WINDOW)
    keys = arrays.hash_ranges(words, at, at + WORD_WINDOW) ^ arrays.mix(owner[at].astype(np.uint64))
    _, where, count = np.unique(keys, return_inverse=True, return_counts=True)
    flags = arrays.covered(at[count[where] > 1], WORD_WINDOW, len(words))
    return np.diff(np.append(0, np.cumsum(flags))[first])


def _repeated_lines(text: bytes | None) -> int:
    lines = [line for line in (text or b"").split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def _measure(docs: pa.Table, model: sentencepiece.SentencePieceProcessor, is_byte: np.ndarray) -> pa.Table:
    data, offsets = arrays.bytes_of(docs["text"])
    starts, ends, first = arrays.words(data, offsets)
    hashes, n = arrays.word_hashes(data, starts, ends), len(docs)

    # Each distinct word is split once.
    _, one, word = np.unique(hashes, return_index=True, return_inverse=True)
    raw = data.tobytes()
    pieces = model.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[one].tolist(), ends[one].tolist())],
                          num_threads=1)
    sizes = np.array([len(p) for p in pieces], np.int64)
    pieces = np.fromiter((i for p in pieces for i in p), np.int64, sizes.sum())

    # The tokens of all words in text order, then how often each text has each token.
    many = sizes[word]
    begin = np.append(0, np.cumsum(sizes))[word]
    tokens = pieces[np.repeat(begin - np.append(0, np.cumsum(many))[:-1], many) + np.arange(many.sum())]
    owner = np.repeat(np.repeat(np.arange(n), np.diff(first)), many)
    totals = np.bincount(owner, minlength=n)
    kinds, counts = np.unique(owner * len(is_byte) + tokens, return_counts=True)
    kind_owner = kinds // len(is_byte)
    share = counts / totals[kind_owner]
    entropy = np.bincount(kind_owner, -share * np.log2(share), n)

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[offsets])

    chars = total((data & 0xC0 != 0x80) & ~arrays.IS_SPACE[data])
    per_token = lambda x: pa.array(x / np.maximum(totals, 1), mask=totals == 0)
    return pa.table({
        "doc_id": docs["doc_id"], "lang": docs["lang"], "script": _main_scripts(data, offsets), "n_words": np.diff(first), "word_chars": chars, "n_symbols": total(_SYMBOLS[data]),
        "n_dup_lines": pa.array([_repeated_lines(t) for t in docs["text"].to_pylist()], pa.int64()),
        "n_repeat_words": _repeated_window_words(hashes, first), "chars_per_token": per_token(chars),
        "byte_share": per_token(np.bincount(owner, is_byte[tokens], n)),
        "entropy_share": pa.array(entropy / np.log2(np.clip(totals, 2, len(is_byte))), mask=totals == 0)})


def measure(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Word, line and token measures of every whole text, one row for each document.

    Takes ``doc_id``, ``text`` and ``lang``; other columns are ignored.  ``tokenizer``
    is the path of a sentencepiece model with byte fallback that every
    executor can read.  Words are tokenized one by one.

    Returns ``script`` (of most letters, empty without any); ``n_words``; ``word_chars`` (characters in words); ``n_symbols``
    (characters of ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal
    an earlier one); ``n_repeat_words`` (words in
    5-word windows that the text holds again); ``chars_per_token``;
    ``byte_share`` (tokens that stand for single bytes); ``entropy_share``
    (token entropy over the most that so many tokens can have).  The last
    three are null for a text without words; a null text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=tokenizer)
        is_byte = np.array([model.is_byte(i) for i in range(model.vocab_size())])
        for batch in batches:
            for part in arrays.chunks(pa.Table.from_batches([batch]), "text", 4 << 20):
                yield from _measure(part, model, is_byte).to_batches()

    return docs.select("doc_id", "lang", F.col("text").cast("binary").alias("text")).mapInArrow(run, _MEASURES)


def examples(measures: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Measures of the documents labelled good, and of those that stand in for them.

    In a script without any good document, all documents that pass the base
    rule and are not labelled bad show what is ordinary.
    """
    good = measures.join(labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi")
    known = good.where("n_words >= 10").select("script").distinct()
    others = (measures.where(f"script <> '' and not ({_BASE_FAILED})").join(F.broadcast(known), "script", "left_anti")
              .join(labels.where("quality = 0").select("doc_id"), "doc_id", "left_anti"))
    return good, others.select(*measures.columns)


def bands(good: DataFrame, others: DataFrame | None = None, reach: float = 0.25, even: int = 50) -> DataFrame:
    """Accepted values by script and language, from the measures of documents known to be good.

    An end lies ``reach`` beyond the outer percentile, as a share of its
    distance from the median, so fewer than one good document in a hundred is
    outside.  A few documents tell their median but not their outer
    percentiles, so these are averaged with the usual spread around the median
    of a language; with ``even`` documents both sides weigh the same.
    ``others`` are documents of scripts that ``good`` lacks.

    Returns a row for each ``script`` (empty: texts without letters) with the
    limits for any language, ``limits``, and for those seen, ``by_lang``.
    """
    measured = ("chars_per_token", "entropy_share")

    def percentiles(of: DataFrame, *by: str) -> DataFrame:
        # Rounded, the values are few, so exact percentiles take little memory and never depend on the order of rows.
        return of.where("n_words >= 10").groupBy(*by).agg(
            F.count("*").alias("n"), F.percentile(F.round("byte_share", 3), 0.99).alias("usual_byte_share"),
            *(F.percentile(F.round(c, 3), [0.01, 0.5, 0.99]).alias(c) for c in measured))

    def limits(groups: DataFrame, name: str) -> DataFrame:
        end = lambda c, i: f"(n * {c}[{i}] + {even} * {c}[1] * spread_{c}_{i}) / (n + {even})"
        low = lambda c: F.expr(f"(1 + {reach}) * {end(c, 0)} - {reach} * {c}[1]").alias(f"low_{c}")
        return groups.crossJoin(F.broadcast(spread)).withColumn(name, F.struct(
            *map(low, measured), F.expr(f"2 * {end('chars_per_token', 2)}").alias("high_chars_per_token"), "usual_byte_share"))

    seen = (good if others is None else good.unionByName(others)).where("script <> ''")
    languages = percentiles(seen, "script", "lang")
    spread = languages.agg(*(F.expr(f"sum(n * coalesce(try_divide({c}[{i}], {c}[1]), 1)) / sum(n)").alias(f"spread_{c}_{i}")
                             for c in measured for i in (0, 2)))
    by_lang = (limits(languages.where("lang is not null"), "band").groupBy("script")
               .agg(F.map_from_entries(F.collect_list(F.struct("lang", "band"))).alias("by_lang")))
    scripts = limits(percentiles(seen, "script"), "limits").select("script", "limits")
    return (scripts.union(limits(percentiles(good), "limits").select(F.lit(""), "limits"))
            .join(by_lang, "script", "left"))


def judge(measures: DataFrame, accepted: DataFrame, byte_share: float = 0.2) -> DataFrame:
    """``measures`` (with ``lang`` and ``script``) and two verdicts.

    ``base_failed``: fewer than ten words, or over a fifth of the words in
    repeated windows.  ``kept``: not failed, and within the limits of the
    language, or of the script if the language is missing or new.  The share
    of tokens for single bytes may exceed what good documents have by
    ``byte_share``, since the vocabulary spells whole scripts in bytes.
    """
    inside = F.expr(f"""chars_per_token between band.low_chars_per_token and band.high_chars_per_token
                        and entropy_share >= band.low_entropy_share and byte_share <= band.usual_byte_share + {byte_share}""")
    return (measures.join(F.broadcast(accepted), "script", "left")
            .withColumn("band", F.coalesce(F.try_element_at("by_lang", "lang"), "limits"))
            .withColumn("base_failed", F.expr(_BASE_FAILED))
            .withColumn("kept", ~F.col("base_failed") & F.when(F.col("band.low_chars_per_token").isNull(), True).otherwise(inside))
            .select(*measures.columns, "base_failed", "kept"))
