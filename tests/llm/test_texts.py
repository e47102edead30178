"""Operators on texts against plain Python versions of the same rules."""

import collections
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from trawlspark.llm import quality
from trawlspark.llm.language import languages, train_language_model
from trawlspark.llm.packing import best_fit, packed_rows
from trawlspark.llm.quality import Sampling, accepted, quality_scores, train_quality_model
from trawlspark.llm.repetition import repetition_rules
from trawlspark.llm.simhash import close_pairs, fingerprint, near_duplicate_groups, one_per_group
from trawlspark.llm.token_counts import token_counts
from trawlspark.llm.tokenizers_io import default_tokenizer
from trawlspark.llm.words import hash_spans, split_words, text_groups

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Odd texts, made up for these tests.
ODD = [None, "", " \n\t ", "a", "A a\na\n\na", "é\x0bé\x85x 中文", "x" * 5000, "one two three " * 400,
       "It's 12 o'clock,  isn't it?\r\n <|endoftext|> ok", "it's " * 30 + "\n" + "it's " * 30]


@pytest.fixture(scope="module")
def documents(spark, odd_store):
    return spark.read.parquet(os.path.join(odd_store, "documents.parquet"))


@pytest.fixture(scope="module")
def odd(spark):
    """The odd texts with a repeated row and columns named like those of the results."""
    rows = [(i, t, "s", "x", 1) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows + rows[3:4], "doc_id long, text string, source string, score string, n int")


def test_words_of_a_long_text_are_the_same_as_of_its_parts():
    text = " ".join(f"w{i}" for i in range(300_000))
    data = np.frombuffer(text.encode(), np.uint8)
    words = split_words(data, np.array([0, len(data)]))
    assert len(words.hash) == len(set(words.hash.tolist())) == 300_000
    assert (hash_spans(data, words.start[-5:], words.end[-5:]) == words.hash[-5:]).all()
    assert [(a, b) for a, b, _, _ in text_groups(pa.array(["a" * 9, "b", None, "c"]), 4)] == [(0, 1), (1, 4)]


def repetition(text):
    words = WORDS.findall(text or "")
    runs = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if WORDS.search(line):
            again += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(inside))


def test_repetition_counts_equal_a_plain_version(documents, odd):
    for docs in (documents, odd):
        texts = collections.defaultdict(set)
        for row in docs.select("doc_id", "text").collect():
            texts[row.doc_id].add(repetition(row.text))
        found = repetition_rules(docs).collect()
        assert len(found) == docs.count()
        for r in found:
            counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            assert counts in texts[r.doc_id]
            assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
            assert not (r.base_failed and r.kept)


def test_repeated_runs_and_lines_fail_and_plain_prose_passes(spark):
    prose = " ".join(f"word{i}" for i in range(200))
    lines = "\n".join(["the same line of text here"] * 2 + [f"another line {i} of it" for i in range(12)])
    runs = " ".join(f"w{i}" for i in range(60)) + " several rather long words come again" * 4
    rows = spark.createDataFrame([(1, prose), (2, lines), (3, runs)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in repetition_rules(rows).collect()} == {1: True, 2: True, 3: False}


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_version():
    for text in ODD + ["Ä B c D e F g h"]:
        assert fingerprint((text or "").encode()) == simhash(text)


def test_near_duplicate_groups_equal_all_comparisons(documents, odd):
    for docs in (documents, odd):
        rows = near_duplicate_groups(docs).collect()
        prints = np.unique(np.array([r.fingerprint for r in rows], np.int64))
        group = {int(p): int(p) for p in prints}

        def root(p):
            while group[p] != p:
                p = group[p]
            return p

        for i, p in enumerate(prints):
            for q in prints[i + 1:][np.bitwise_count((prints[i + 1:] ^ p).view(np.uint64)) <= 4]:
                group[root(int(q))] = root(int(p))
        least = {}
        for r in rows:
            if r.doc_id is not None:
                least[root(r.fingerprint)] = min(least.get(root(r.fingerprint), r.doc_id), r.doc_id)
        assert len(rows) == docs.count()
        assert all(r.component_id == least.get(root(r.fingerprint)) for r in rows)
        kept = one_per_group(docs)
        assert kept.columns == docs.columns
        assert kept.count() == len({root(r.fingerprint) for r in rows})


def test_the_fingerprint_index_is_never_broadcast(spark):
    prints = spark.range(3000).select(F.xxhash64("id").alias("fingerprint"))
    near = prints.select(F.col("fingerprint").bitwiseXOR(F.lit(0b1011)).alias("fingerprint"))
    pairs = close_pairs(prints.union(near).checkpoint())
    assert len(pairs.collect()) == 3000
    assert "BroadcastExchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_repeated_texts_that_share_an_id_or_have_none_each_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])]
    kept = one_per_group(spark.createDataFrame(rows * 2, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == texts


def test_token_counts_are_those_of_the_library(documents, odd):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(default_tokenizer())
    for docs in (documents.limit(200), odd):
        docs = docs.cache()
        expected = sorted((str(r.doc_id), len((r.text or "").encode()),
                           len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
        found = token_counts(docs, default_tokenizer()).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == expected
        assert all(r.over_limit == (r.n_tokens > 1024) for r in found)


def test_packing_is_an_exact_round_trip(odd):

    ranks = default_tokenizer("byte_bpe_50k.tiktoken")
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(default_tokenizer())
    parts = collections.defaultdict(list)
    for row in packed_rows(odd.dropDuplicates(["doc_id"]), ranks, 50256, row_length=64).collect():
        ids, places = (np.frombuffer(b, "<i4") for b in (row.input_ids, row.position_ids))
        assert len(ids) == len(places) == 64
        for name, begin, low, high in zip(row.doc_ids, row.doc_begins, row.cu_seqlens, row.cu_seqlens[1:]):
            parts[name].append((begin, ids[low:high].tolist()))
            assert places[low:high].tolist() == list(range(high - low))
    for name, text in enumerate(ODD):
        ids = [i for _, part in sorted(parts[name]) for i in part]
        assert ids == [] if not text else ids[-1] == 50256
        assert library.decode(ids[:-1], skip_special_tokens=False) == (text or "")


def test_best_fit_takes_the_tightest_row():
    assert best_fit([7, 5, 3, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 100, 400).tolist()
    rows = best_fit(lengths, 100)
    assert sorted(i for row in rows for i in row) == list(range(400))
    assert max(sum(lengths[i] for i in row) for row in rows) <= 100
    assert len(rows) <= 1.05 * sum(lengths) / 100 + 1


def test_languages_of_held_out_texts(documents, odd):
    known = documents.where("lang is not null and text is not null and n_chars > 40").dropDuplicates(["doc_id"])
    model = train_language_model(known.where("doc_id % 3 != 1"))
    truth = {r.doc_id: r.lang for r in known.where("doc_id % 3 = 1").collect()}
    found = {r.doc_id: r for r in languages(known, model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, lang in truth.items()]) > 0.97
    strange = {r.doc_id: (r.lang_pred, r.score) for r in languages(odd, model).collect()}
    assert [strange[i] for i in range(3)] == [("und", 0.0)] * 3
    assert train_language_model(known.where("false")) is None


def test_quality_of_held_out_documents(spark, odd_store, documents, odd):
    labels = spark.read.parquet(os.path.join(odd_store, "labels.parquet"))
    model = train_quality_model(documents, labels.where("doc_id % 3 != 1"), sampling=Sampling(2000, 500))
    found = quality_scores(documents, model).join(labels.where("doc_id % 3 = 1 and quality is not null"), "doc_id")
    hits = [r.kept == bool(r.quality) for r in found.collect()]
    assert len(hits) > 50 and np.mean(hits) > 0.97
    assert quality_scores(odd, train_quality_model(odd, labels.where("false"))).where("kept").count() == odd.count()
    assert accepted(documents, model).columns == documents.columns


@pytest.mark.parametrize("rare", [0, 1])
def test_a_rare_label_is_learned_from_a_small_sample(spark, rare):
    # Made-up texts: good ones are words, bad ones are signs.
    rows = [(i, ("$$ ## 12 " if (i % 100 == 0) == (rare == 0) else "plain words of prose ") * (5 + i % 7),
             int((i % 100 == 0) == (rare == 1))) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality_model(docs, docs, sampling=Sampling(300, 100))
    found = quality_scores(docs, model).join(docs, "doc_id").collect()
    assert np.mean([r.kept == bool(r.quality) for r in found]) > 0.999


def test_too_few_labels_reject_nothing(spark):
    docs = spark.createDataFrame([(i, f"text {i}", int(i < 3)) for i in range(50)], "doc_id long, text string, quality int")
    assert quality_scores(docs, train_quality_model(docs, docs)).where("kept").count() == 50


def test_documents_without_ids_are_sampled_like_others(spark, monkeypatch):
    docs = spark.createDataFrame([(None, f"text {i}") for i in range(3000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    monkeypatch.setattr(quality, "co_train", lambda views, label, *_: label)
    assert 50 < len(train_quality_model(docs, labels, sampling=Sampling(20, 100))) <= 120
