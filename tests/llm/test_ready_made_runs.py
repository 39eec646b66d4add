"""The runs over a folder of tables: their columns, digests and site rules, on small tables made up for the tests."""

import hashlib

import pytest

from layerloom.llm import queries

SITES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
URLS = ["http://example.com/en/a", "https://WWW.Example.com/en/a", "http://www.example.com/en", "http://a.www.example.com/en/",
        "http://badexample.com/en/", "http://example.com/EN/", "x://a.net/es/1?q=/fr/", "x://a.net?/es/", "x://net/fr/",
        "x://a.net/es", "x://b.org/en/", "x://b.org#/es/", "", None, "example.com/en/", "a://b://example.com/en/", "://",
        "x://casino.com/", "x://play.org/casino/1", "x://play.org/casinos", "x://a.net:80/es/"]


def judged(url):
    """Every site rule in turn; the longest that fits wins."""
    rest = (url or "").partition("://")[2]
    stop = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:stop].lower(), rest[stop:].split("?")[0].split("#")[0]
    fits = [site for site in SITES if f".{host}".endswith("." + site.split("/", 1)[0])
            and path.startswith("/" + site.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_site_rules_equal_trying_each(spark, tmp_path):
    rows = list(enumerate(URLS * 2))
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in queries.page_verdicts(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for page, url in rows:
        row, (host, path, rule) = found[page], judged(url)
        assert (row.host, row.path, row.rule) == (host, path, rule), url
        assert row.verdict == (SITES[rule] if rule else "block" if "/casino/" in path else "allow"), url


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents with a passage of 60 words in two of them, an exact copy, and texts without words."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    shared = " ".join(f"shared{i}" for i in range(60))
    own = [" ".join(f"own{d}x{i}" for i in range(40)) for d in range(4)]
    texts = [f"{own[0]} {shared}", f"{shared} {own[1]}", own[2], own[3], own[3].upper(), None, "", " \n", "two words"]
    spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder, own, texts


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_documents_without_passages_and_strings(spark, corpus):
    folder, own, texts = corpus
    words = {r.doc_id: r for r in queries.documents_without_repeated_passages(spark, folder).collect()}
    assert {i: (r.n_words, r.n_removed, r.kept_sha256) for i, r in words.items()} == {
        i: (100, 60, digest(own[i - 1])) if i < 3 else (len((t or "").split()), 0, digest(" ".join((t or "").split())))
        for i, t in enumerate(texts, 1)}
    strings = {r.doc_id: r for r in queries.documents_without_repeated_strings(spark, folder).collect()}
    assert {i: (r.n_spans, r.n_bytes) for i, r in strings.items()} == {i: (int(i < 3), len(t or "")) for i, t in enumerate(texts, 1)}
    assert strings[1].kept_sha256 == digest(own[0] + " ") and strings[2].kept_sha256 == digest(" " + own[1])
    assert all(strings[i].kept_sha256 == digest(texts[i - 1] or "") for i in range(3, 10))


def test_similar_documents(spark, corpus):
    rows = sorted((r.doc_id, r.n_shingles, r.component_id) for r in queries.similar_documents(spark, corpus[0]).collect())
    assert rows == [(1, 98, 1), (2, 98, 2), (3, 38, 3), (4, 38, 4), (5, 38, 4), (6, 0, 6), (7, 0, 7), (8, 0, 8), (9, 1, 9)]
