"""Web archives by exact round trips, whitening against plain numpy."""

import base64
import hashlib
import random

import numpy as np
import pytest

from layerloom.llm import queries
from layerloom.llm.web_archive import export_warc, read_archive, write_archive
from layerloom.llm.whitening import round_vectors, whiten

# Made-up pages: nulls, empty and long ones, repeated payloads, and text that looks like a record.
PAGES = [(5, "http://a.example/", "<p>one</p>"), (3, "http://b.example/x y\r\nWARC-Type: none", "<p>one</p>"),
         (9, None, "<p>one</p>"), (2, "http://c.example/", None), (1, "http://c.example/", ""), (7, "", "é漢" * 90_000),
         (8, "http://d.example/", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb"), (4, "http://e.example/", " <p>one</p>")]


def test_pages_come_back_whole(spark, tmp_path):
    spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, header string").write.parquet(
        f"{tmp_path}/pages.parquet")
    payload = {i: (html or "").encode() for i, _, html in PAGES}
    rows = queries.archived_pages(spark, str(tmp_path)).collect()
    assert sorted(r.page_id for r in rows) == sorted(payload)
    for r in rows:
        first = min(i for i, p in payload.items() if p == payload[r.page_id])
        digest = base64.b32encode(hashlib.sha1(payload[r.page_id]).digest()).decode()
        assert tuple(r)[1:] == (len(payload[r.page_id]), digest, "response" if first == r.page_id else "revisit",
                                None if first == r.page_id else first)


def test_warc_files_hold_every_record(spark, tmp_path):
    rows = [*PAGES, PAGES[0], (None, "http://f.example/", "<p>one</p>"), (None, "http://f.example/", "unnamed")]
    write_archive(spark.createDataFrame(rows, "record_id long, url string, payload string"), f"{tmp_path}/archive")
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == len({p or "" for *_, p in rows})
    assert read_archive(spark, f"{tmp_path}/archive").count() == len(rows)
    export_warc(spark, f"{tmp_path}/archive", f"{tmp_path}/warc", compression="none")
    found = []
    for file in (tmp_path / "warc").glob("part-*"):
        data = file.read_bytes()
        while data:  # as any reader of the format does: header, length, block
            header, _, data = data.partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
            size = int(fields[b"Content-Length"])
            block, end, data = data[:size], data[size:size + 4], data[size + 4:]
            assert header.startswith(b"WARC/1.1\r\n") and end == b"\r\n\r\n"
            found.append((fields[b"WARC-Type"].decode(), block.partition(b"\r\n\r\n")[2].decode()))
    # Both rows with the smallest id of their payload are responses.
    assert sorted(f for f in found if f[0] == "response") == sorted(
        ("response", p) for p in ["<p>one</p>", "", " <p>one</p>", "unnamed", PAGES[5][2], PAGES[6][2]])
    assert [f for f in found if f[0] == "revisit"] == [("revisit", "")] * (len(rows) - 6)


def test_damaged_payloads_are_refused_and_empty_tables_work(spark, tmp_path):
    schema = "record_id long, url string, payload string"
    write_archive(spark.createDataFrame([], schema), f"{tmp_path}/empty")
    assert read_archive(spark, f"{tmp_path}/empty").count() == 0
    write_archive(spark.createDataFrame([(1, "http://a.example/", "text")], schema), f"{tmp_path}/archive")
    stored = spark.read.parquet(f"{tmp_path}/archive/payloads")
    # Made-up damage for the test: the bytes no longer fit their digest.
    stored.selectExpr("digest", "first_id", "cast('other' AS binary) AS payload").write.parquet(f"{tmp_path}/bad/payloads")
    spark.read.parquet(f"{tmp_path}/archive/records").write.parquet(f"{tmp_path}/bad/records")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, f"{tmp_path}/bad").collect()


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, x int"
                                 ).repartition(5)


def test_whitening_equals_numpy(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = (rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40))).astype(np.float32).tolist()
    rows += [rows[0]] * 150 + [rows[7]] * 3  # a third of all are copies
    odd = [None, [None] * 40, [float("nan")] + [1.0] * 39, [float("inf")] + [1.0] * 39, [1e30] * 40, [], [1.0, 2.0]]
    vectors(spark, rows + odd).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path)).collect()

    x = np.floor(64 * np.array(rows)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(0)
    apart = x - total / n
    spread, axes = np.linalg.eigh(apart.T @ apart / n)
    spread, axes = spread[::-1], axes[:, ::-1]
    whitened = apart @ axes / np.sqrt(spread)
    assert len(found) == n * 32
    sign = {r.component: np.sign(r.whitened * whitened[1, r.component - 1]) for r in found if r.vec_id == 1}
    for r in found:
        assert r.n == n and r.deviation == sum(int(d) ** 2 for d in n * x[r.vec_id] - total)
        assert abs(r.whitened * sign[r.component] - whitened[r.vec_id, r.component - 1]) < 1e-6
        assert abs(r.explained - spread[r.component - 1] / spread.sum()) < 1e-9 and r.identity_error < 1e-8


def test_weights_flat_directions_and_empty_tables(spark):
    rng = random.Random(5)
    rows = [[rng.gauss(0, 9), rng.gauss(0, 2), 3.0] for _ in range(50)]
    plain, once = (whiten(round_vectors(vectors(spark, r)), by_count=c).collect() for r, c in (
        (rows, True), (rows + rows[:1] * 500, False)))
    assert {len(r.whitened) for r in plain} == {2}  # the third entry never differs
    by_id = {r.vec_id: r for r in once}
    assert all(by_id[r.vec_id].n == 50 and np.allclose(np.abs(by_id[r.vec_id].whitened), np.abs(r.whitened)) for r in plain)
    assert len(once) == 550
    assert whiten(round_vectors(vectors(spark, [[1.0, 2.0]] * 4))).count() == 0
    assert whiten(round_vectors(vectors(spark, [None]))).count() == 0
