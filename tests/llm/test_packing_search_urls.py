"""Packing, vector search and URL rules against plain Python."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerloom.llm.hamming_search import CodeIndex, nearest
from layerloom.llm.packing import attention_cost, best_fit, best_mix, pack_sequences
from layerloom.llm.url_rules import UNWANTED, UrlRule, filter_rule, judge_urls, site_rule, word_rule


def test_every_unit_is_packed_once(make_docs):
    rng = random.Random(1)
    texts = [None, "", *("é" * rng.choice([1, 50, 64, 65, 127, 128, 129, 300, 1000]) for _ in range(300))]
    sizes = (64, 128, 256)
    rows = pack_sequences(make_docs(texts), F.octet_length("text"), sizes, block_rows=100).collect()
    of_doc, of_sequence = {}, {}
    for r in rows:
        of_doc.setdefault(r.doc_id, []).append((r.start, r.length))
        of_sequence.setdefault((r.sequence_id, r.sequence_size), []).append((r.offset, r.length))
    assert len({s for s, _ in of_sequence}) == len(of_sequence)
    for i, text in enumerate(texts, 1):
        at = 0
        for start, length in sorted(of_doc[i]):
            assert start == at
            at += length
        assert at == len((text or "").encode())
    room = 0
    for (_, size), parts in of_sequence.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert size == min(s for s in sizes if s >= at)
        room += size
    assert sum(len((t or "").encode()) for t in texts) > 0.95 * room


def test_best_fit_fills_the_tightest_bin():
    bins, offsets, found = best_fit(np.array([60, 50, 40, 10, 0]), [100, 128], cost=lambda s: s)
    assert found == [100, 100] and bins.tolist()[:4] == [0, 1, 0, 1] and offsets.tolist()[:4] == [0, 0, 60, 50]


def test_codes_within_a_radius():
    codes = np.random.default_rng(2).integers(0, 256, (500, 8)).astype(np.uint8)
    codes[:100, 1:] = codes[0, 1:]
    index = CodeIndex(codes)
    distance = np.unpackbits(codes ^ codes[0], axis=1).sum(1)
    for radius in (0, 3, 7, 8, 20, 28, 31, 64):
        assert index.within(codes[0], radius).tolist() == np.flatnonzero(distance <= radius).tolist()


def test_nearest_vectors(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(3000, 48))
    vectors[10] = vectors[20] = vectors[30]
    vectors[40] = 0
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [
        (5000, None, "x"), (5001, [None] * 48, "x"), (5050, [float("nan")] * 48, "x"), (5100, [float("inf")] * 48, "x"),
        (5150, [], "x"), (5200, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = {}
    for r in nearest(table, table.where("vec_id % 10 = 0"), k=5, block_rows=700, query_rows=90).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    queries = [i for i in range(0, 3000, 10) if i != 40]
    assert sorted(found) == queries
    unit = vectors / np.maximum(1e-300, np.linalg.norm(vectors, axis=1))[:, None]
    hits = 0
    for q in queries:
        cosine = unit @ unit[q]
        cosine[[q, 40]] = -9
        best = set(np.argsort(-cosine)[:5].tolist())
        assert sorted(found[q]) == [1, 2, 3, 4, 5]
        hits += len(best & {v for v, _ in found[q].values()})
        assert all(s == pytest.approx(cosine[v]) for v, s in found[q].values())
    assert hits >= 0.9 * 5 * len(queries)
    assert [found[20][1][0], found[20][2][0]] == [10, 30]
    few = table.where("vec_id in (1, 2, 50)")
    assert [r.vec_id for r in nearest(few, few.where("vec_id = 50")).collect()] in ([1, 2], [2, 1])
    assert nearest(table.where("false"), table).count() == 0


SITES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]


def plain_verdict(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    host, rest = re.match(r"([^/?#]*)(.*)", url.split("://", 1)[1], re.S).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    path = re.match("[^?#]*", rest)[0]
    fits = [(len(s), s, v) for s, v in SITES
            if (host == (h := s.split("/", 1)[0]) or host.endswith("." + h)) and path.startswith("/" + s.split("/", 1)[1])]
    if fits:
        return host, path, *max(fits)[1:]
    words = re.split("[^a-z0-9]+", (host + path).lower())
    unwanted = sorted({r.name for r in UNWANTED if r.name in words}, key=lambda w: (-len(w), w))
    return host, path, next(iter(unwanted), None), "block" if unwanted else "allow"


def test_url_verdicts(spark):
    urls = [None, "", "x", "example.com/en/", "http://", "http://example.com", "http://example.com/en/a?b#c",
            "HTTP://WWW.Example.COM/en/1", "http://www.example.com/EN/1", "https://a.www.example.com/en/", "http://com/",
            "http://notcom/", "http://telecom/x", "http://a.net/es/", "http://a.net/es", "http://a.net?x=/es/",
            "http://casino.net/en/", "http://casinos.net/", "http://x.org/a/POKER/xxx", "http://a.net/es/://b.com/",
            "http://É.net/es/ü", "http://x.com\n/en/", "http://x.org/a\nporn"] * 2
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = judge_urls(pages, [*(site_rule(*s) for s in SITES), *UNWANTED]).collect()
    assert {r.page_id: (r.host, r.path, r["rule"], r.verdict) for r in rows} == {
        i: plain_verdict(u) for i, u in enumerate(urls)}
    assert len(rows) == len(urls)
    # A rule without a whole token is tried on every URL.
    rows = judge_urls(pages, [word_rule("casino"), UrlRule("r", "block", "oker|OKER", (), 1)]).collect()
    assert {urls[r.page_id] for r in rows if r["rule"] == "r"} == {"http://x.org/a/POKER/xxx"}


@pytest.mark.parametrize("line,fitting,others", [
    ("||ads.example.com^", ["ads.example.com", "x.ads.example.com/a"], ["badads.example.com", "ads.example.com.org/", "a.org/ads.example.com"]),
    ("/banner/*/img^", ["a.org/banner/1/2/img", "a.org/banner/x/img/"], ["a.org/banner/img", "a.org/banner/x/imgs"]),
    ("|https://a.org/x|", ["a.org/x"], ["a.org/xy", "b.a.org/x"]),
    ("advert", ["a.org/MyAdverts"], ["a.org/adv"]),
    ("/ban+er[0-9]/", ["a.org/bannner7"], ["a.org/banner"]),
    ("@@||good.org^$document", ["good.org/"], ["bad.org/"])])
def test_lines_of_filter_lists(line, fitting, others):
    rule = filter_rule(line)
    for url in fitting + others:
        assert bool(re.search(rule.pattern, url)) == (url in fitting), url
        assert url in others or set(rule.tokens) <= set(re.split("[^a-z0-9]+", url.lower()))


def test_thousands_of_filters_equal_trying_each(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcde", k=rng.randint(1, 4)))
    shapes = ["||{0}.{1}^", "||{0}.{1}/{2}", "/{0}/", "-{0}-{1}", "@@||{0}.{1}^", "/{0}*{1}/", "|{0}.{1}/|", "{0}{1}{2}{0}", "{0}/{1}^"]
    lines = sorted({rng.choice(shapes).format(word(), word(), word()) for _ in range(3000)})
    skipped = ["! comment", "[Adblock Plus 2.0]", "example.com##.ad", "||x.org^$third-party", "", "a.org#@#.ad"]
    rules = [r for r in map(filter_rule, lines + skipped) if r]
    assert len(rules) == len(lines) > 2000
    urls = [f"http://{word()}.{word()}/{'/'.join(rng.choice(['{}', '{}-{}-', '{}{}']).format(word(), word()) for _ in range(3))}"
            for _ in range(300)]
    compiled = [(re.compile(r.pattern), r) for r in rules]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(rows) == len(urls)
    for r in rows:
        fits = [(-x.weight, x.name, x.verdict) for p, x in compiled if p.search(urls[r.page_id][7:])]
        assert (r["rule"], r.verdict) == (min(fits)[1:] if fits else (None, "allow"))


def cheapest(lengths, sizes, cost):
    """The least cost of all ways to share out the lengths; small cases only."""
    best = {0: 0.0}
    full = (1 << len(lengths)) - 1
    total = [sum(n for i, n in enumerate(lengths) if m >> i & 1) for m in range(full + 1)]
    price = [min((cost(s) for s in sizes if s >= t), default=float("inf")) for t in total]
    for held in range(1, full + 1):
        first, sub, least = held & -held, held, float("inf")
        while sub:
            if sub & first:
                least = min(least, price[sub] + best[held ^ sub])
            sub = (sub - 1) & held
        best[held] = least
    return best[full]


def test_mix_of_sizes_is_near_the_cheapest():
    rng, sizes = random.Random(9), (2048, 4096, 8192, 16384)
    spent = least = 0.0
    for case in range(60):
        shape = case % 3
        lengths = [min(16384, int(rng.lognormvariate(7 + shape, 1)) + 1) for _ in range(rng.randint(1, 9))]
        own = sum(map(attention_cost, best_mix(np.array(lengths), sizes)[2]))
        optimum = cheapest(lengths, sizes, attention_cost)
        assert optimum - 1e-6 <= own <= 1.3 * optimum
        spent, least = spent + own, least + optimum
    assert spent < 1.03 * least


def test_mix_never_costs_more_than_one_size():
    lengths = np.random.default_rng(3).integers(1, 4000, 3000)
    own = sum(map(attention_cost, best_mix(lengths, (4096, 8192, 16384))[2]))
    for size in (4096, 8192, 16384):
        assert own <= len(best_fit(lengths, [size])[2]) * attention_cost(size)
    assert best_mix(np.zeros(0, np.int64), (64, 128))[2] == []
