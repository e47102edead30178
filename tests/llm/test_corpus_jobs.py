"""Mixing, benchmark passages, pages, secrets and the pipeline."""

import collections
import itertools
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trawlspark.llm.components import connected_components
from trawlspark.llm.decontamination import PassageIndex, contaminations, decontaminated, longest_overlap, text_words
from trawlspark.llm.html_blocks import page_blocks
from trawlspark.llm.lstm import Lstm
from trawlspark.llm.main_text import main_text, named_label, path_vector
from trawlspark.llm.mixing import mixed_documents, mixed_sizes
from trawlspark.llm.secret_scan import candidates, scan_secrets

DOCS = "doc_id long, text string, source string, size int"


def shares(sizes, weights, most):
    """Share out all words by weight, then what sources can't give, again and again."""
    target, free = dict.fromkeys(sizes, 0.0), set(sizes)
    while free:
        left = sum(sizes.values()) - sum(target[s] for s in sizes if s not in free)
        for s in free:
            target[s] = left * weights[s] / sum(weights[f] for f in free)
        over = {s for s in free if target[s] > most * sizes[s]}
        for s in over:
            target[s] = most * sizes[s]
        free -= over
        if not over:
            break
    return target


def test_sources_come_near_their_targets(spark, odd_store):
    docs = spark.read.parquet(os.path.join(odd_store, "documents.parquet"))
    rows = mixed_sizes(docs).collect()
    sizes, taken, longest = collections.Counter(), collections.Counter(), collections.Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    target = shares(sizes, {s: k % 3 + 1 for k, s in enumerate(order)}, 3)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert abs(taken[r.source] - r.target) <= longest[r.source]
    assert sorted(map(str, mixed_sizes(docs).collect())) == sorted(map(str, rows))


def test_mixing_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, None, 1), (None, "a b", "x", 2), (None, "a b", "x", 2)], DOCS)
    assert mixed_documents(docs).columns == docs.columns
    assert mixed_sizes(docs).count() == 3
    assert mixed_sizes(docs.where("false")).count() == mixed_documents(docs.where("false")).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    rng.shuffle(edges)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{k: 100 for k in range(101, 160)}, 201: 200}


def test_passages_are_found_despite_changed_words(spark):
    rng = random.Random(2)
    words = lambda n: [f"{rng.choice('bcdfg')}{rng.randrange(10 ** 6)}" for _ in range(n)]
    items = {k: words(15 + k) for k in range(12)} | {50: words(7), 51: words(3), 52: None}
    rows, expected = [], set()
    for k in range(12):
        for first in range(5):  # every fifth word is changed
            changed = [w if i % 5 != first else "changed" for i, w in enumerate(items[k])]
            rows.append((len(rows), " ".join(words(30) + [w.upper() for w in changed] + words(9)) + ".", "s", 1))
            expected.add((rows[-1][0], k))
    rows += [(900, ", ".join(items[50]), "s", 1), (901, " ".join(items[51]), "s", 1), (902, None, "s", 1),
             (903, " ".join(items[11][:9] + words(30)), "s", 1), (904, "", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    tests = spark.createDataFrame([(k, w and " ".join(w)) for k, w in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminations(docs, tests).collect()} == expected | {(900, 50)}
    assert {r.doc_id for r in decontaminated(docs, tests).collect()} == {901, 902, 903, 904}
    assert contaminations(docs, tests.where("false")).count() == 0


@pytest.mark.parametrize("n", range(5, 21))
def test_every_choice_of_changed_words_is_found(n):
    item = [f"w{i}" for i in range(n)]
    index = PassageIndex.build([n], [" ".join(item)])
    texts = [" ".join("changed" if i in places else w for i, w in enumerate(item))
             for places in itertools.combinations(range(n), n // 5)]
    found = {low + hit[0] for low, _, words in text_words(pa.array(texts)) for hit in index.search(words)}
    assert found == set(range(len(texts)))


def test_longest_overlap_equals_all_stretches():
    rng = np.random.default_rng(3)
    for _ in range(200):
        same = rng.random(rng.integers(1, 30)) < 0.7
        best = max((b - a for a in range(len(same)) for b in range(a + 1, len(same) + 1) if 5 * same[a:b].sum() >= 4 * (b - a)), default=0)
        begin, end = longest_overlap(same, 0.8)
        assert end - begin == best


def test_blocks_of_careless_markup():
    html = "<p>a<br>b <b>c</b>d<p>e &amp; f<script>x</script><ul><li>x<li><a href='q>'>y</a></ul>t &lt;i&gt;<!-- z"
    assert [b.text for b in page_blocks(html)] == ["a b cd", "e & f", "x", "y", "t <i>"]


@pytest.mark.parametrize("html, blocks", [
    ("<p>a</p><svg-icon></svg-icon><p>b</p>", ["a", "b"]), ("<title-bar>a</title-bar><p>b", ["a", "b"]),
    ("a <svg/> b<svg class='x' /><p>c", ["a b", "c"]), ("super<wbr>cali", ["supercali"]), ("<title>x</title><p>a", ["a"]),
    ("a <svg><g><title>x</title><text>y</text></g><path d='z'/></svg> b", ["a b"]), ("<svg><g>x<p>a</p><svg>y</svg>b", ["a", "b"]),
    ("<a>x <svg>y</svg>z</a><script>a<b</script >c", ["x zc"])])
def test_custom_elements_and_drawings(html, blocks):
    assert [b.text for b in page_blocks(html)] == blocks


def test_deeply_nested_elements_take_little_time():
    begin = time.process_time()
    blocks = page_blocks("".join(f"<div class='c{i % 7}'>t{i}" for i in range(10_000)) + "</div>" * 10_000 + "<p>end")
    assert len(blocks) == 10_001 and blocks[-1].text == "end"
    assert {named_label(b.path) for b in blocks} == {None} and path_vector(blocks[9_999].path).sum() > 8
    assert time.process_time() - begin < 5


def test_lstm_gradients_equal_differences():
    rng = np.random.default_rng(0)
    cell, x = Lstm.start(3, 4, rng), rng.normal(size=(5, 2, 3)).astype(np.float32)
    for name in ("inputs", "state", "bias"):
        setattr(cell, name, getattr(cell, name).astype(np.float64))
    weight = rng.normal(size=(5, 2, 4))
    out, kept = cell.run(x)
    for k, w in enumerate((cell.inputs, cell.state, cell.bias)):
        slope = cell.learn(kept, weight)[k]
        at = tuple(rng.integers(0, n) for n in w.shape)
        w[at] += 1e-2
        more = (cell.run(x)[0] * weight).sum()
        w[at] -= 2e-2
        less = (cell.run(x)[0] * weight).sum()
        w[at] += 1e-2
        assert slope[at] == pytest.approx((more - less) / 2e-2, rel=0.05, abs=1e-2)


def page(name, parts, before="nav", after="footer"):
    menu = "".join(f"<li><a href=/{k}>item {k}</a></li>" for k in range(5))
    body = "".join(f"<p>{p}</p>" for p in parts)
    return (f"<html><body><{before}><ul>{menu}</ul></{before}><div class='ad'>Buy this now.</div><{name}><h1>Title</h1>{body}"
            f"</{name.split()[0]}><{after}>All rights reserved.</{after}></body></html>")


def test_articles_of_pages_with_other_names(spark):
    rng = random.Random(5)
    text = lambda: [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(5, 40))) + "." for _ in range(rng.randrange(2, 9))]
    known = [(k, page("article", text()), "old") for k in range(250)]
    new = [(1000 + k, text()) for k in range(40)]
    rows = known + [(k, page("div class=post", t, "div class=menu", "div class=copyright"), "old") for k, t in new]
    rows += [(2000, None, "old"), (2001, "", "old"), (2002, "no markup", None)]
    found = main_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert found.columns == ["page_id", "text", "n_chars"]
    texts = {r.page_id: r.text for r in found.collect()}
    assert np.mean([texts[k] == "\n".join(["Title", *t]) for k, t in new]) > 0.9
    assert texts[2000] == texts[2001] == "" and len(texts) == len(rows)


@pytest.mark.parametrize("name", ["article", "div"])
def test_articles_of_few_pages_with_unnamed_parts(spark, name):
    rng = random.Random(6)
    text = lambda: [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(10, 40))) + "." for _ in range(5)]
    texts = [text() for _ in range(12)]
    rows = [(k, page(name, t, "div", "div")) for k, t in enumerate(texts)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert all("\n".join(t) in found[k] and "item 3" not in found[k] for k, t in enumerate(texts))


def test_other_columns_of_pages_stay(spark):
    pages = spark.createDataFrame([(1, "<p>a", "x", "y")], "page_id long, body string, html string, html_ string")
    assert [tuple(r) for r in main_text(pages, html_col="body").collect()] == [(1, "x", "y", "a", 1)]
    assert main_text(pages.limit(0), html_col="body").count() == 0


def test_long_runs_of_letters_are_scanned_once(spark):
    texts = ["a" * 1_000_000, "key" * 300_000, "a" * 300_000 + "1", "password-" * 100_000 + '= "abc!defg!h"']
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    begin = time.monotonic()
    assert sorted((r.doc_id, len(r.candidate)) for r in candidates(docs).collect()) == [(2, 300_001), (3, 10)]
    assert time.monotonic() - begin < 60


def test_secrets_are_told_from_checksums(spark):
    # Keys and checksums are made up: hashes of row numbers.
    kinds = spark.range(600).withColumns({"h": F.left(F.sha2(F.col("id").cast("string"), 256), F.lit(40)),
                                          "is_secret": F.col("id") % 2 == 0})
    text = F.when(F.col("is_secret"), F.concat(F.lit('the token = "'), "h", F.lit('" is here'))).otherwise(
        F.concat(F.lit("see commit "), "h", F.lit(" for this")))
    docs = kinds.select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("a/b.txt").alias("source"), "is_secret")
    findings = candidates(docs.where("doc_id < 400")).join(docs.select("doc_id", "is_secret"), "doc_id")
    found = scan_secrets(docs.where("doc_id >= 400").drop("is_secret"), findings).collect()
    assert len(found) == 200 and all(r.is_secret == (r.doc_id % 2 == 0) for r in found)
    odd = spark.createDataFrame([(1, None, None), (2, "", "x"), (3, '{"a":"0123456789abcdef","b":"fedcba9876543210"}', "x")],
                                "doc_id long, text string, source string")
    assert [(r.doc_id, r.candidate) for r in candidates(odd).collect()] == [(3, "0123456789abcdef"), (3, "fedcba9876543210")]


def test_announced_values_of_any_signs_are_candidates(spark):
    # All passwords and keys are made up.
    texts = {'login with password = "hu!t$r.2" now': "hu!t$r.2", "DB_PASSWORD=p@ss&word!": "p@ss&word!",
             "secret: 'QmFzZVNpeHR5Rm91'": "QmFzZVNpeHR5Rm91", '{"api_key":"abcdefgh","n":1}': "abcdefgh",
             'passphrase "four plain  words here" ok': "four plain  words here", 'token = "0123456789abcdef"': "0123456789abcdef",
             'password = "" and "nothing else"': None, "the key is under the mat": None}
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    found = candidates(docs).collect()
    assert {(r.doc_id, r.candidate) for r in found} == {(k, v) for k, v in enumerate(texts.values()) if v}
    assert len(found) == 6
    phrase = next(r for r in found if r.doc_id == 4)
    assert (phrase.place, phrase.before, phrase.after) == (1, ["passphrase", '"'], ['"', "ok"])


def test_pipeline_stages_keep_the_columns(spark, odd_store):
    docs = spark.read.parquet(os.path.join(odd_store, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_store)
        assert kept.columns == docs.columns and kept.count() > 0.6 * docs.count(), name
    assert corpus_pipeline.run(spark, odd_store).count() > 0
