"""The corpus pipeline on a few made-up documents."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(n))
    passage = prose(60)
    texts = [prose(rng.randint(40, 200)) for _ in range(80)]
    texts += [texts[0], texts[1] + " more", f"{prose(50)} {passage} {prose(50)}", f"{prose(70)} {passage}", "too short",
              None, ""]
    docs = spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")

    good = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    kept = {r.doc_id for r in good.collect()}
    assert not kept & {84, 85, 86} and len(kept) >= 78
    single = corpus_pipeline.keep_one_of_similar(spark, docs, str(tmp_path))
    assert {r.doc_id for r in single.collect()} == set(range(len(texts))) - {80, 81}
    cut = corpus_pipeline.cut_repeats(spark, single, str(tmp_path))
    assert cut.schema == docs.schema
    left = {r.doc_id: r.text for r in cut.collect()}
    assert passage[20:-20] not in left[82] and left[82].startswith(texts[82][:200]) and left[5] == texts[5]

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= kept - {80, 81}
    assert all(r.text == texts[r.doc_id] for r in packed if r.doc_id < 80 and r.doc_id > 1)
    # Each sequence is filled without gaps, in tokens.
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        assert r.length == len(library.encode(r.text, add_special_tokens=False).ids)
        ends[r.sequence_id] = r.offset + r.length
        assert ends[r.sequence_id] <= r.sequence_size


def test_one_row_for_each_id_keeps_all_columns(spark):
    docs = spark.createDataFrame([(1, "a", 7, "x"), (1, "long", 8, "y"), (2, None, 9, "z")],
                                 "doc_id long, text string, place int, place_ string")
    rows = sorted(map(tuple, corpus_pipeline.one_per_id(docs).collect()))
    assert rows == [(1, "long", 8, "y"), (2, None, 9, "z")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.pack(spark, corpus_pipeline.cut_repeats(spark, docs, ""), "").count() == 0


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(n))
    texts = [prose(rng.randint(60, 200)) for _ in range(60)]
    rows = [(i, t, "en", "src", len(t)) for i, t in enumerate(texts)]
    unnamed = [(None, t, "en", "src", len(t)) for t in (prose(100), prose(120))]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([*rows, *rows[:20], *unnamed, unnamed[0], (5, None, "en", "src", None)], schema).write.parquet(
        f"{tmp_path}/documents.parquet")

    placed = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        placed[r.doc_id] = placed.get(r.doc_id, 0) + len(r.text)
    assert len([i for i in placed if i >= 0]) >= 58
    assert all(n == len(texts[i]) for i, n in placed.items() if i >= 0)
    assert sorted(n for i, n in placed.items() if i < 0) == sorted(len(r[1]) for r in unnamed)
