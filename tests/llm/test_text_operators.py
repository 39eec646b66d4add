"""Text operators against libraries, round trips and plain Python."""

import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layerloom.llm import token_counts
from layerloom.llm.license_scan import TEMPLATES, scan_licenses
from layerloom.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces
from layerloom.llm.quality import bands, examples, judge, measure
from layerloom.llm.token_counts import count_tokens, split_by_tokens

VOCABULARIES = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(VOCABULARIES, "piece_bpe_32k.model")
BYTE_BPE = os.path.join(VOCABULARIES, "byte_bpe_50k.json")


def odd_texts(n=400):
    rng = random.Random(3)
    letters = ["\t", "\n", "\r", "\x0b", "\x1c", "\x00", "\x85", "\xa0", " ", "　", "​", " ", " ", " ", " ",
               *"aAbstreThe'sldm0195²½٣漢字กé😀ß-_=#*$[]./\\", "<|endoftext|>"]
    made = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(n)]
    return [None, "", " ", "\n\n", "plain words here", "don't we'll I'M", "x" * 5000, "漢字" * 2000, " " * 700, *made]


def test_token_counts_equal_the_library(make_docs):
    texts = odd_texts()
    library = Tokenizer.from_file(BYTE_BPE)
    rows = {r.doc_id: r for r in count_tokens(make_docs(texts), BYTE_BPE).collect()}
    for i, text in enumerate(texts, 1):
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i].n_bytes, rows[i].n_tokens) == (len((text or "").encode()), expected), repr(text)
    assert len(rows) == len(texts)


def test_texts_read_in_chunks_have_the_same_counts(make_docs):
    rng = random.Random(8)
    texts = [*odd_texts(150), "<|endoftext|>" * 40, "'s'll've" * 50, "\n" * 90 + "end", "-" * 301,
             *["".join(rng.choices("ACGT", k=1000))] * 3]
    library = Tokenizer.from_file(BYTE_BPE)
    for chunk in (17, 64):
        counts = {r.doc_id: r.n_tokens for r in count_tokens(make_docs(texts), BYTE_BPE, chunk).collect()}
        assert counts == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts, 1)}


def test_many_tasks_count_one_long_word(make_docs):
    text = "".join(random.Random(9).choices("abcdefgh", k=3_000_000))
    counted = count_tokens(make_docs([text, "short"]), BYTE_BPE).collect()
    library = Tokenizer.from_file(BYTE_BPE)
    assert {r.doc_id: r.n_tokens for r in counted} == {1: len(library.encode(text).ids), 2: 1}


def test_texts_with_unforeseen_states_are_counted_whole(make_docs, monkeypatch):
    monkeypatch.setattr(token_counts, "_count_in_chunks", lambda texts, tokenizer, size: texts.select(
        "digest", F.when(F.col("text") == "some words here", 3).cast("long").alias("n_tokens")).distinct())
    counted = count_tokens(make_docs(["some words here", "x" * 64, "x" * 64, "a"]), BYTE_BPE, 8).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in counted) == [(1, 3), (2, 8), (3, 8), (4, 1)]


def unigram_library():
    """The library's own best-path encoder over the same pieces and scores.

    Its model file states the algorithm in one field; 1 asks for the best path.
    """
    raw = open(PIECES, "rb").read()
    for match in re.finditer(rb"\x18\x02", raw):
        try:
            changed = sentencepiece.SentencePieceProcessor(
                model_proto=raw[:match.start()] + b"\x18\x01" + raw[match.end():])
        except RuntimeError:
            continue
        if changed.encode("hello world") != sentencepiece.SentencePieceProcessor(model_file=PIECES).encode("hello world"):
            return changed
    return None


def test_pieces_are_the_best_path_and_spell_the_text(make_docs):
    texts = odd_texts()
    rows = {r.doc_id: r for r in decode_pieces(encode_pieces(make_docs(texts), PIECES), PIECES).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i].text == (t or "") for i, t in enumerate(texts, 1))

    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    usable = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    score = {model.id_to_piece(i): model.get_score(i) for i in usable}
    worst = min(score.values()) - 10
    for i, text in enumerate(texts[:150], 1):  # every way through the text, by plain dynamic programming
        if not text or len(text) > 100:
            continue
        marked = "▁" + text.replace(" ", "▁")
        best = [0.0]
        for end in range(1, len(marked) + 1):
            best.append(max([best[end - 1] + worst] + [
                best[s] + score[marked[s:end]] for s in range(max(0, end - 20), end) if marked[s:end] in score]))
        ids, total = rows[i].pieces, 0.0
        byte_tokens = sum(model.is_byte(p) for p in ids)
        unknown = [c for c in marked if c not in score]
        total = sum(model.get_score(p) for p in ids if not model.is_byte(p)) + worst * len(unknown)
        assert byte_tokens == sum(len(c.encode()) for c in unknown)
        assert total == pytest.approx(best[-1])


def test_pieces_equal_the_library_best_path():
    library = unigram_library()
    if library is None:
        pytest.skip("the library takes no changed model")
    codec = PieceCodec(PIECES)
    for text in ("hello world", "The quick brown fox jumps", "naïve 漢字 and 12345"):
        ids = library.encode(text)
        assert sum(map(library.get_score, ids)) == pytest.approx(sum(map(library.get_score, codec.encode([text])[0].tolist())))


def plain_measures(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count, flags, seen, repeated = Counter(windows), [False] * len(words), set(), 0
    for i, w in enumerate(windows):
        if count[w] > 1:
            flags[i:i + 5] = [True] * 5
    for line in (text or "").encode().split(b"\n"):
        if line.split():
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), repeated,
            sum(flags))


def test_quality_measures_and_verdicts(make_docs, spark):
    rng = random.Random(4)
    prose = "the of and people water house light morning river garden letter summer winter music paper".split()
    good = [" ".join(rng.choices(prose, k=rng.randint(30, 90))) for _ in range(120)]
    odd = [*odd_texts(150), "a b c d e\na b c d e\n a b c d e\n\n\n", "one two " * 30, "few words only"]
    garbled = ["".join(rng.choices("#*$%&|<>~^qxzj", k=300)) + " x" * 0 + " " + " ".join(
        "".join(rng.choices("#$%^qxzj", k=9)) for _ in range(40))]
    texts = [*good, *odd, *garbled]
    docs = make_docs(texts)
    measures = measure(docs.withColumn("lang", F.when(F.col("doc_id") % 50 != 7, "en")), PIECES)
    rows = {r.doc_id: r for r in judge(measures, bands(measures.where(f"doc_id <= {len(good)}"))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts, 1):
        r = rows[i]
        expected = plain_measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, repr(text)
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.base_failed and r.kept)
    kept = [rows[i].kept for i in range(1, len(good) + 1) if not rows[i].base_failed]
    assert sum(kept) >= 0.97 * len(kept)
    assert not rows[len(texts)].kept


def test_license_places(make_docs):
    notice, mit = TEMPLATES["MIT notice"], TEMPLATES["MIT"]
    edited = mit.replace("free of charge", "free of any charge").replace("without restriction, ", "")
    texts = [None, "", "no licence here", f"Àé {notice} und {notice.upper()}", f"x {edited} y", "Released under the sea"]
    rows = scan_licenses(make_docs(texts)).collect()
    found = sorted((r.doc_id, r.license) for r in rows)
    assert found == [(4, "MIT notice"), (4, "MIT notice"), (5, "MIT")]
    for r in rows:
        text = texts[r.doc_id - 1]
        words = lambda s: re.findall(r"[a-z0-9]+", s.lower())
        covered = [w for s in r.spans for w in words(text[s.start:s.end])]
        assert r.coverage == pytest.approx(len(covered) / len(words(TEMPLATES[r.license])))
        assert all(a.end <= b.start for a, b in pairwise(r.spans))
        if r.doc_id == 4:
            assert covered == words(notice)
        else:
            assert r.coverage > 0.95 and len(r.spans) == 2 or len(r.spans) == 3


def test_licenses_with_any_word_edited(make_docs):
    texts, names = ["Released under MIT License."], ["MIT notice"]
    for name, notice in TEMPLATES.items():
        words = notice.split()
        if name.endswith("notice"):
            for i in range(len(words)):
                for edit in ([], ["other"], [words[i], "other"]):
                    if edit == [words[i], "other"] or not re.search(r"\d|MIT|Apache|BSD|ISC|GNU|MPL|NC|BY|Mozilla|Affero|Lesser|Library|General", words[i]):
                        texts.append(" ".join(["so", *words[:i], *edit, *words[i + 1:], "it", "is"]))
                        names.append(name)
    found = {(r.doc_id, r.license) for r in scan_licenses(make_docs(texts)).collect()}
    assert not [(n, t) for i, (n, t) in enumerate(zip(names, texts), 1) if (i, n) not in found]


def test_license_versions_are_told_apart(make_docs):
    names = list(TEMPLATES)
    other = ["Released under the Sea License.", "This work is licensed under the GNU General Public License, version 9."]
    found = sorted((r.doc_id, r.license, r.coverage) for r in scan_licenses(make_docs([*TEMPLATES.values(), *other])).collect())
    assert found == [(i, name, 1.0) for i, name in enumerate(names, 1)]


def test_no_documents(make_docs):
    empty = make_docs(["a"]).where("false")
    assert count_tokens(empty, BYTE_BPE).count() == scan_licenses(empty).count() == encode_pieces(empty, PIECES).count() == 0


def test_few_good_documents_still_set_a_band(make_docs):
    rng = random.Random(5)
    prose = "the of and people water house light morning river garden letter summer winter music paper".split()
    text = lambda: " ".join(rng.choices(prose, k=60))
    garbled = " ".join("".join(rng.choices("#$%^qxzj", k=9)) for _ in range(60))  # made up for the test
    texts = [*(text() for _ in range(130)), garbled, garbled[::-1], garbled[5:], text(), text()]
    lang = F.expr("case when doc_id <= 120 then 'en' when doc_id <= 131 then 'rare' when doc_id in (132, 134) then 'new' end")
    measures = measure(make_docs(texts).withColumn("lang", lang), PIECES)
    kept = {r.doc_id: r.kept for r in judge(measures, bands(measures.where("doc_id <= 130"))).collect()}
    assert [kept[i] for i in range(131, 136)] == [False, False, False, True, True]
    assert sum(kept[i] for i in range(121, 131)) >= 9


def test_scripts_spelled_in_bytes_are_kept(make_docs, spark):
    rng = random.Random(6)
    english = "the of and people water house light morning river garden letter summer winter music paper".split()
    amharic = "ሰላም ውሃ ቤት ሰዎች ብርሃን ጠዋት ወንዝ አትክልት ደብዳቤ በጋ ክረምት ሙዚቃ ወረቀት ትምህርት መጽሐፍ ከተማ".split()
    texts = [" ".join(rng.choices(words, k=60)) for words in (english, amharic) for _ in range(60)]
    measures = measure(make_docs(texts).withColumn("lang", F.expr("if(doc_id <= 60, 'en', 'am')")), PIECES)
    assert measures.where("script = 'ETHIOPIC' and byte_share > 0.5").count() == 60
    for good in (60, 63, 120):  # without, with few and with many good documents in the script
        labels = spark.range(1, good + 1).selectExpr("id AS doc_id", "1 AS quality")
        kept = judge(measures, bands(*examples(measures, labels))).where("kept").count()
        assert kept >= 117, good


def test_pieces_spell_the_space_sign(make_docs):
    texts = ["a ▁ b", "▁", "▁▁x ▁"]
    rows = decode_pieces(encode_pieces(make_docs(texts), PIECES), PIECES).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts, 1))


@pytest.mark.parametrize("most", [8, 50])
def test_parts_have_few_enough_tokens_and_join_to_the_text(make_docs, most):
    texts = [t for t in odd_texts() if "<|endoftext|>" not in (t or "")] + ["one two three four five " * 30]
    library = Tokenizer.from_file(BYTE_BPE)
    parts = {}
    for r in split_by_tokens(make_docs(texts), BYTE_BPE, most).collect():
        parts.setdefault(r.doc_id, []).append((r.start, r.length, r.text))
    for i, text in enumerate(texts, 1):
        own, at = sorted(parts[i]), 0
        assert "".join(t for *_, t in own) == (text or "")
        for start, length, part in own:
            assert start == at and length <= most
            assert length == len(library.encode(part, add_special_tokens=False).ids)
            at += length


def test_token_counts_learned_once_serve_later_tasks_of_a_process():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts, _ = token_counts._counts(path)
    assert token_counts._counts(path)[0] is counts
    text = "Trips, trips. trips! trips? Überfahrten, Überfahrten."
    assert counts.of(text) == len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    read = counts._count.cache_info().misses
    assert counts.of(" trips; trips: Überfahrten!") > 0
    assert counts._count.cache_info().misses - read <= 4  # the signs and a word without its space, but not " trips"


def test_what_token_counting_learns_takes_little_memory():
    transducer = token_counts.TokenTransducer(Tokenizer.from_file(BYTE_BPE))
    rng = random.Random(5)
    words = ["".join(rng.choices("etaoinshrdlucm", k=9)).encode() for _ in range(4000)]  # made up for the test
    tracemalloc.start()
    try:
        for word in words:
            transducer.count(word)
        learned = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert learned / len(transducer._moves) < 420
