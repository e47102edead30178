"""Site rules and globs against a plain matcher."""

import random
import re

import pyarrow as pa
import pytest

from trawlspark.llm.queries import SITE_RULES
from trawlspark.llm.url_rules import JUNK_HOSTS, Automaton, parse_glob, url_verdicts
from trawlspark.llm.words import utf8

LOWER = {c: c + 32 for c in range(65, 91)}


def as_regex(glob):
    """A glob as a regular expression over bytes."""
    parts = {"loop*": b"[^/]*", "loop**": b"(?s:.*)", "any?": b"[^/]"}
    return re.compile(b"".join(parts.get(kind + sign) or re.escape(sign.encode()) for kind, sign in parse_glob(glob)))


def test_globs_equal_regular_expressions():
    rng = random.Random(3)
    globs = ["", "*", "**", "?", "a*b", "a**b", "*a?", "**/b*", "é*", "a" * 70 + "*b", "*" + "ab" * 40] + [
        "".join(rng.choice("ab/?*") for _ in range(rng.randint(1, 9))) for _ in range(60)]
    texts = ["", "a" * 70 + "b", "xab" + "ab" * 39, "éa", "a/b"] + [
        "".join(rng.choice("ab/") for _ in range(rng.randint(0, 12))) for _ in range(300)]
    found = Automaton(map(parse_glob, globs)).matches(*utf8(pa.array(texts)))
    for row, text in enumerate(texts):
        assert found[row].tolist() == [bool(as_regex(g).fullmatch(text.encode())) for g in globs], text


def plain_verdict(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate(LOWER), found[2]) if found else ("", "")
    fits = [r for r in SITE_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    if fits:
        rule = max(fits, key=lambda r: len(r.name))
        return host, path, rule.name, "allow" if rule.allow else "block"
    junk = host and any(as_regex(g).fullmatch(f".{host}{path}".encode()) for g in JUNK_HOSTS)
    return host, path, None, "block" if junk else "allow"


URLS = [None, "", "no address", "http://", "http://org", "http://org/", "HTTP://WWW.Example.ORG/es/1?q#f", "https://example.org/en/12",
        "https://example.org/EN/12", "https://badexample.org/es/", "x://a.com/de/", "https://a.com/x.org/", "https://a.com?b=/de/",
        "https://a.com#/de/", "https://m.free-bets.example.net/x", "https://example.net/free-bets.html", "ftp://ads-x.example.net",
        "https://ÅB.example.com/fr/é", "a\nb://example.com/de/\nx", "http://x.net/" + "long/" * 20_000, "http://a.net/://b.org/"]


def test_verdicts_of_odd_addresses(spark):
    rows = [(i, u, "x", "y") for i, u in enumerate(URLS + URLS[5:7])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, verdict string")
    got = {r[0]: tuple(r[1:]) for r in url_verdicts(pages, SITE_RULES).collect()}
    assert got == {i: plain_verdict(u) for i, u, *_ in rows}
    assert url_verdicts(pages.limit(0), SITE_RULES).count() == 0


@pytest.mark.parametrize("rules", [(), SITE_RULES[:1]])
def test_few_rules(spark, rules):
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, "http://spam-x.net/")], "page_id long, url string")
    got = [r.verdict for r in url_verdicts(pages, rules).orderBy("page_id").collect()]
    assert got == ["allow", "block"]
    assert [r.verdict for r in url_verdicts(pages, rules, junk=()).collect()] == ["allow", "allow"]
