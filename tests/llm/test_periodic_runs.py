"""Periodic runs against a search that tries every period at every word."""

import hashlib
import random

import numpy as np
import pytest

from trawlspark.llm.periodic_runs import periodic_runs, runs_of
from trawlspark.llm.queries import run_digests


def plain_runs(words):
    """All runs of a list of words by definition."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up(rng):
    """A short text of few different words, with repeated blocks."""
    words = []
    for _ in range(rng.randint(0, 4)):
        block = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(rng.randint(1, 9))]
        if rng.random() < 0.5:
            block = block * rng.randint(1, 4) + block[:rng.randint(0, len(block))]
        words += (block * rng.randint(1, 9))[:rng.randint(1, 80)]
    return words


def test_runs_equal_the_plain_search():
    rng = random.Random(11)
    for _ in range(400):
        texts = [made_up(rng) for _ in range(rng.randint(1, 4))]
        words = np.array([ord(w) for t in texts for w in t], np.uint64)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        begin = np.cumsum([0, *map(len, texts)])
        want = [(s + b, n, q) for t, b in zip(texts, begin.tolist()) for s, n, q in plain_runs(t)]
        assert list(map(tuple, runs_of(words, owner).tolist())) == want, texts


@pytest.mark.parametrize("words, run", [(np.zeros(500_000), (0, 500_000, 1)), (np.tile(np.arange(50_000), 6), (0, 300_000, 50_000))])
def test_very_long_runs(words, run):
    assert runs_of(words.astype(np.uint64), np.zeros(len(words), np.int64)).tolist() == [list(run)]


def test_texts_and_digests(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "a", "é é\x0bé é\té é", " x  a b a b a b a b\n", "a b " * 4000, "a a a a a a b b b b b b"]
    texts += [" ".join(made_up(rng)) for _ in range(60)]
    rows = [(i, t, 1, "z") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, runs int, n_words string").repartition(3)
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    digests = run_digests(docs).collect()
    assert len(digests) == len(rows) + 1
    for got in digests:
        words = (texts[got.doc_id] or "").split()
        runs = plain_runs(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        text = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert found[got.doc_id].collapsed == text and found[got.doc_id].n_words == len(words)
        assert [tuple(r) for r in found[got.doc_id].runs] == runs
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert got[1:6] == (len(runs), *best, 1000 * best[1] // best[2] if runs else None)
        assert got.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert got.collapsed_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert run_digests(docs.limit(0)).count() == 0
