"""Language models against a plain version of their code lengths, and with many languages."""

import collections
import math

import numpy as np
import pyarrow as pa

from trawlspark.llm.language import LEAST_SEEN, ORDER, LanguageModel, gram_codes, languages, train_language_model
from trawlspark.llm.words import text_groups


def bytes_of(texts):
    (_, _, data, offsets), = text_groups(pa.array(texts, pa.large_string()))
    return data, offsets


def plain_bits(learned, text):
    """Bits of a text after the longest known contexts, by dictionaries."""
    after = collections.defaultdict(collections.Counter)
    for known in learned:
        for i in range(ORDER, len(known)):
            for length in range(ORDER + 1):
                after[known[i - length:i]][known[i]] += 1
    kept = {b""}
    for key in sorted(after, key=len):
        if sum(after[key].values()) >= LEAST_SEEN and key[1:] in kept and key[:-1] in kept:
            kept.add(key)

    def cost(context, byte):
        seen = after[context]
        whole = sum(seen.values()) + len(seen)
        if byte in seen:
            return -math.log2(seen[byte] / whole)
        return -math.log2(len(seen) / whole) + (cost(context[1:], byte) if context else 8)

    return sum(cost(next(text[i - n:i] for n in range(min(i, ORDER), -1, -1) if text[i - n:i] in kept), text[i])
               for i in range(len(text)))


def test_code_lengths_equal_a_plain_version():
    rng = np.random.default_rng(5)
    learned = [["".join(rng.choice(list(letters), 400)) for _ in range(5)] for letters in ("aab cé", "abbd  ")]
    codes = [np.unique(gram_codes(*bytes_of(texts)), return_counts=True) for texts in learned]
    model = LanguageModel.build(["x", "y"], np.repeat([0, 1], [len(c) for c, _ in codes]),
                                np.concatenate([c for c, _ in codes]), np.concatenate([n for _, n in codes]))
    texts = ["", "a", "abé zz", "".join(rng.choice(list("abcdé "), 1000)), "é" * 300]
    found = model.code_lengths(*bytes_of(texts))
    for text, row in zip(texts, found):
        for known, bits in zip(learned, row):
            assert math.isclose(bits, plain_bits([t.encode() for t in known], text.encode()), rel_tol=1e-5, abs_tol=1e-6)


def test_a_rare_language_among_thirty_keeps_its_contexts(spark):
    # Made-up languages: each has its own words over the same letters; the last one has few texts.
    rng = np.random.default_rng(7)
    words = [["".join(rng.choice(list("aeioknrst"), rng.integers(2, 7))) for _ in range(60)] for _ in range(30)]
    rows = [(1000 * k + i, " ".join(rng.choice(words[k], 40)), f"l{k:02}")
            for k in range(30) for i in range(12 if k == 29 else 90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id % 3 != 1"))
    truth = {i: lang for i, _, lang in rows if i % 3 == 1}
    hits = collections.defaultdict(list)
    for r in languages(docs.where("doc_id % 3 = 1"), model).collect():
        hits[truth[r.doc_id]].append(r.lang_pred == truth[r.doc_id])
    assert len(hits) == 30 and all(np.mean(found) > 0.95 for found in hits.values())
    assert model.follow.nbytes + model.cost.nbytes < 30 * 4e6


def test_an_empty_table_has_no_languages(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert languages(docs, train_language_model(docs)).count() == 0
