"""Allow and block rules for URLs, found through the rarest token of each rule.

Thousands of patterns can't all be tried on every URL.  Each rule is filed
under the literal token that the fewest URLs hold.  A URL's tokens fetch the
few rules that could fit, and only those run their regular expression.  Rules
without such a token are tried on every URL, so few should lack one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A pattern over ``host`` + ``path``; ``tokens``, if any, stand whole in every URL that it fits."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    weight: int


def site_rule(site: str, verdict: str) -> UrlRule:
    """Fits the host before the first slash and its subdomains, for paths that start as the rest."""
    host, path = site.split("/", 1)
    whole = site if site.endswith("/") else site[:re.search(r"[A-Za-z0-9]*$", site).start()]
    return UrlRule(site, verdict, rf"^(?:[^/?#]*\.)?{re.escape(host)}/{re.escape(path)}",
                   tuple(re.findall(r"[a-z0-9]+", whole.lower())), 1_000_000 + len(site))


def word_rule(word: str, verdict: str = "block") -> UrlRule:
    """Fits where the word stands between other than letters and digits; any site rule outweighs it."""
    return UrlRule(word, verdict, rf"(?i)(?:^|[^a-z0-9]){re.escape(word)}(?:[^a-z0-9]|$)", (word,), len(word))


#: Sections of filter lists that hide parts of a page instead of judging its address.
_HIDING = re.compile("#@?[?$%]?#")


def filter_rule(line: str) -> UrlRule | None:
    """The rule that a line of a public filter list states for pages.

    ``||`` begins at a host or one of its subdomains, ``|`` at the start or end of
    the address, ``*`` stands for anything and ``^`` for a sign that ends a name, or
    for the end.  Lines with ``@@`` allow what others block.  Letter case doesn't
    count.  As for all rules, the address is host and path, without the scheme
    and what follows a question mark.

    None for comments, for lines that hide parts of pages, and for those whose
    options limit them to kinds of requests or to some sites.
    """
    name = line.strip()
    if not name or name[0] in "![" or _HIDING.search(name):
        return None
    allow, text = name.startswith("@@"), name.removeprefix("@@")
    if text.startswith("/") and text.rpartition("$")[0].endswith("/") or re.fullmatch("/.*/", text):
        text, options = (text, "") if text.endswith("/") else text.rsplit("$", 1)
        pattern, tokens = "(?i)" + text[1:-1], ()
    else:
        text, _, options = text.partition("$")
        host, start, end = text.startswith("||"), text.startswith("|"), text.endswith("|")
        body = re.sub(r"^\w+://", "", text.lstrip("|")) if start and not host else text.lstrip("|")
        body = re.sub(r"\*{2,}", "*", body.rstrip("|"))
        signs = {"*": ".*", "^": "(?:[^A-Za-z0-9_.%-]|$)"}
        pattern = "(?is)" + ("^(?:[^/?#]*\\.)?" if host else "^" if start else "") + "".join(
            signs.get(c) or re.escape(c) for c in body) + ("$" if end else "")
        # A token is whole only if nothing else can go on before or after it.
        held = ("" if start else "*") + body.lower() + ("" if end else "*")
        tokens = tuple(re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", held))
    if set(filter(None, options.split(","))) - {"document", "doc", "all", "important"}:
        return None
    return UrlRule(name, "allow" if allow else "block", pattern, tokens, len(name) + (100_000 if allow else 10_000))


#: Words in addresses of adult and gambling sites.
UNWANTED = tuple(word_rule(w) for w in ("adult", "betting", "casino", "escort", "poker", "porn", "sex", "xxx"))


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule]) -> DataFrame:
    """The verdict on every page's URL.

    Takes ``page_id`` (distinct, not null) and ``url``; other columns are
    ignored.  The host runs from the first ``://`` to a slash, question mark,
    hash or the end, with A-Z lower-cased; the path from there to a question
    mark, hash or the end.  A null URL, or one without ``://``, has neither.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``: those
    of the weightiest rule that fits (ties: the first by name), or null and
    ``allow``.
    """
    rules = list(rules)
    table = pages.sparkSession.createDataFrame(
        [(r.name, r.verdict, r.pattern, r.weight, t) for r in rules for t in r.tokens or ("",)],
        "rule string, verdict string, pattern string, weight int, token string")

    rest = F.expr("CASE WHEN locate('://', url) > 0 THEN substr(url, locate('://', url) + 3) ELSE '' END")
    parts = (pages.select("page_id", rest.alias("rest"))
             .select("page_id", "rest", F.regexp_extract("rest", "^[^/?#]*", 0).alias("host"))
             .select("page_id", F.translate("host", _UPPER, _LOWER).alias("host"),
                     F.regexp_extract(F.expr("substr(rest, length(host) + 1)"), "^[^?#]*", 0).alias("path")))
    words = F.array_distinct(F.split(F.translate(F.concat("host", "path"), _UPPER, _LOWER), "[^a-z0-9]+"))
    if not all(r.tokens for r in rules):
        words = F.array_union(words, F.array(F.lit("")))
    tokens = parts.select("*", F.explode(words).alias("token"))

    uses = tokens.join(table.select("token").distinct(), "token").groupBy("token").count()
    filed = (table.join(uses, "token", "left").groupBy("rule", "verdict", "pattern", "weight")
             .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).alias("rarest"))
             .select("rule", "verdict", "pattern", "weight", F.col("rarest.token").alias("filed_under")))

    fits = (F.col("token") == F.col("filed_under")) & F.expr("concat(host, path) rlike pattern")
    best = F.min(F.when(F.col("rule").isNotNull(), F.struct(-F.col("weight"), "rule", "verdict"))).alias("best")
    return (tokens.join(filed, fits, "left").groupBy("page_id", "host", "path").agg(best)
            .select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))
