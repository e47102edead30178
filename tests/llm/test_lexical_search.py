"""Ranked search against scoring every document for every item."""

import collections
import math
import os
import random
import re

import pytest

from trawlspark.llm import lexical_search
from trawlspark.llm.lexical_search import ranked_documents
from trawlspark.llm.queries import benchmark_matches

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return [t.translate(LOWER) for t in TERMS.findall(text or "")]


def plain_ranks(docs, items, top):
    """(item, rank, id, score) by the definition of the score."""
    counted = [(i, collections.Counter(terms(t))) for i, t in docs]
    filled, size = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holders = collections.Counter(t for _, c in counted for t in c)
    out = []
    for item, text in sorted(set(items), key=repr):
        scores = []
        for doc, count in counted:
            norm = 75 + 25 * sum(count.values()) * filled // max(size, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * count[t] // (1000 * count[t] + 12 * norm)) for t in terms(text) if count[t])
            if score > 0:
                scores.append((-score, doc is not None, doc))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(scores[:top], 1)]
    return sorted(out, key=repr)


def test_small_store(spark, odd_store):
    docs, items = (spark.read.parquet(os.path.join(odd_store, f"{name}.parquet")) for name in ("documents", "benchmark"))
    want = plain_ranks([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], 20)
    assert sorted(map(tuple, benchmark_matches(spark, odd_store).collect()), key=repr) == want


@pytest.mark.parametrize("places, block", [(1, 256), (16, 3)])
def test_odd_texts_ties_and_blocks(spark, monkeypatch, places, block):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    monkeypatch.setattr(lexical_search, "FIRST_SCORED", 2)
    rng = random.Random(7)
    texts = [None, "", "-- ?!", "É é ÉT1", "a_b-c", "A b a" * 9, "word " * 30_000]
    texts += [" ".join(rng.choice("abcdefghij") * rng.randint(1, 2) for _ in range(rng.randint(1, 30))) for _ in range(150)]
    docs = [(None if i % 50 == 9 else i, t) for i, t in enumerate(texts)] * 2
    items = [(1, None), (2, "!"), (3, "a a b"), (3, "a a b"), (4, "É é"), (None, "c d"), (5, "zz unseen"), (6, "word WORD"), (7, "j i h g")]
    corpus = spark.createDataFrame([(i, t, "x", 0.0) for i, t in docs], "doc_id long, text string, rank string, score double")
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, doc_id int")
    got = ranked_documents(corpus.repartition(3), asked, top=7, places=places)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_ranks(docs, items, 7)
    assert ranked_documents(corpus.limit(0), asked).count() == 0 == ranked_documents(corpus, asked.limit(0)).count()
