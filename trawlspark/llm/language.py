"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts holds which bytes followed them in
sample texts.  A text's code length in a language is what a compressor with
these frozen statistics would need: each byte costs minus the logarithm of its
share after the longest known context, and each step to a shorter context costs
the escape probability.  The language with the shortest code wins.

Each language chooses its contexts by its own counts, so a language with few
texts keeps them however many others there are.  A tree becomes an automaton
whose states are contexts; a text walks through all automata side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawlspark.llm.tables import map_batches
from trawlspark.llm.words import text_groups

#: Bytes of context at most.
ORDER = 3
#: Documents per language, about, that the statistics are taken from.
SAMPLE_DOCUMENTS = 2000
#: Contexts of each language: its most frequent ones, each seen several times.  With 100
#: different bytes, a language takes 4 MB; with all 256, 10 MB.
MOST_CONTEXTS, LEAST_SEEN = 5000, 4
#: Texts are cut into stretches of so many bytes, which are walked side by side.
STRETCH, STRETCHES_AT_ONCE = 256, 4096
UNKNOWN = "und"


def gram_codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Every run of ``ORDER`` + 1 bytes inside one text, as one number."""
    n = len(data) - ORDER
    if n <= 0:
        return np.zeros(0, np.int64)
    code = np.zeros(n, np.int64)
    for k in range(ORDER + 1):
        code = code * 256 + data[k:k + n]
    inside = np.ones(len(data), bool)
    for k in range(1, ORDER + 1):
        inside[np.maximum(offsets[1:] - k, 0)] = False
    return code[inside[:n]]


def chosen_contexts(grams: np.ndarray, count: np.ndarray, most: int = MOST_CONTEXTS) -> dict[tuple, int]:
    """Numbers of the most frequent contexts, the shorter ones first; the empty one is 0.

    A context is kept only with its first and with its last bytes, so that
    the walk can enter and leave it one byte at a time.
    """
    frequent = []
    for length in range(1, ORDER + 1):
        keys, inverse = np.unique(grams[:, ORDER - length:ORDER], axis=0, return_inverse=True)
        total = np.bincount(inverse.ravel(), count, len(keys))
        frequent += [(-n, length, tuple(k)) for n, k in zip(total.tolist(), keys.tolist()) if n >= LEAST_SEEN]
    kept = {()}
    for _, _, key in sorted(frequent):
        if len(kept) <= most and key[1:] in kept and key[:-1] in kept:
            kept.add(key)
    return {key: k for k, key in enumerate(sorted(kept, key=lambda key: (len(key), key)))}


def context_tree(code: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One language's automaton from its counts of byte runs: symbol of each byte, next states, and bits.

    Bytes never seen share the symbol after the last; one more stands for no
    byte at all, costs nothing and leads back to the empty context.
    """
    grams = np.stack([(code >> (8 * k)) & 255 for k in range(ORDER, -1, -1)], 1)
    seen = np.unique(grams)
    symbol = np.full(257, len(seen), np.int64)
    symbol[seen], symbol[256] = np.arange(len(seen)), len(seen) + 1
    grams = symbol[grams]
    states = chosen_contexts(grams, count)

    counts = np.zeros((len(states), len(seen) + 2))
    for length in range(ORDER + 1):
        keys, inverse = np.unique(grams[:, ORDER - length:ORDER], axis=0, return_inverse=True)
        context = np.array([states.get(tuple(k), -1) for k in keys.tolist()])[inverse.ravel()]
        known = context >= 0
        np.add.at(counts, (context[known], grams[known, ORDER]), count[known])
    longer: dict[tuple, list[int]] = {}
    for key, state in states.items():
        if key:
            longer.setdefault(key[:-1], []).append(state)
    last = np.array([key[-1] if key else 0 for key in states])

    follow, cost = np.zeros(counts.shape, np.int32), np.zeros(counts.shape, np.float32)
    for key, state in states.items():
        own, distinct = counts[state].sum(), np.count_nonzero(counts[state])
        shorter = cost[states[key[1:]]] if key else 8.0
        cost[state] = shorter if own == 0 else np.where(
            counts[state] > 0, -np.log2(np.maximum(counts[state], 1) / (own + distinct)),
            shorter - np.log2(distinct / (own + distinct)))
        if key:
            follow[state] = follow[states[key[1:]]]
        follow[state, last[longer.get(key, [])]] = longer.get(key, [])
    follow[:, -2:] = 0
    cost[:, -1] = 0
    return symbol, follow, cost


@dataclass(frozen=True)
class LanguageModel:
    """The context trees of all languages, one after another.

    ``symbol`` numbers the bytes for each language, with row 256 for no byte.
    ``follow`` and ``cost`` are indexed by the place where a state's row
    begins plus the symbol; ``follow`` holds such places, ``start`` those of
    the empty contexts.
    """

    languages: tuple[str, ...]
    symbol: np.ndarray
    start: np.ndarray
    follow: np.ndarray
    cost: np.ndarray

    @classmethod
    def build(cls, languages: list[str], language: np.ndarray, code: np.ndarray, count: np.ndarray) -> LanguageModel:
        """From counts of byte runs per language."""
        symbols, starts, follows, costs, place = [], [], [], [], 0
        for k in range(len(languages)):
            symbol, follow, cost = context_tree(code[language == k], count[language == k])
            symbols.append(symbol)
            starts.append(place)
            follows.append((follow * np.int64(follow.shape[1]) + place).astype(np.int32).ravel())
            costs.append(cost.ravel())
            place += cost.size
        return cls(tuple(languages), np.stack(symbols, 1), np.array(starts), np.concatenate(follows),
                   np.concatenate(costs))

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each text needs in each language."""
        stretches = (np.diff(offsets) + STRETCH - 1) // STRETCH
        text = np.repeat(np.arange(len(offsets) - 1), stretches)
        number = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        begin, end = offsets[text] + number * STRETCH, offsets[text + 1]
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        steps = np.arange(-ORDER, STRETCH)
        for low in range(0, len(text), STRETCHES_AT_ONCE):
            part = slice(low, low + STRETCHES_AT_ONCE)
            at = begin[part] + steps[:, None]
            real = (at >= offsets[text[part]]) & (at < end[part])
            byte = np.where(real, data[np.clip(at, 0, len(data) - 1)], np.int16(256))
            for k in range(len(self.languages)):
                symbol = self.symbol[:, k][byte]
                state, bits = np.full(at.shape[1], self.start[k]), np.zeros(at.shape[1])
                for step, now in enumerate(symbol):
                    entry = state + now
                    if step >= ORDER:
                        bits += self.cost[entry]
                    state = self.follow[entry]
                out[:, k] += np.bincount(text[part], bits, len(out))
        return out


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """Context statistics from about ``sample_documents`` whole texts of each language.

    Texts enter the sample by their hash, all copies of a text together.  Null
    texts and languages teach nothing; without any others there is no model.
    """
    known = docs.select(docs[lang_col].cast("string").alias("lang"), docs[text_col].cast("string").alias("text")).where(
        "lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*(F.lit(v) for name in languages for v in (name, sample_documents / sizes[name])))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30) < share[F.col("lang")])
    number = {name: k for k, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.array([number[name] for name in batch.column("lang").to_pylist()], np.int64)
            lowered = pc.utf8_lower(batch.column("text").cast(pa.large_string()))
            for k in np.unique(lang):
                for _, _, data, offsets in text_groups(lowered.filter(pa.array(lang == k))):
                    codes, n = np.unique(gram_codes(data, offsets), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), k)), pa.array(codes), pa.array(n)],
                                                     ["lang", "code", "n"])

    found = (map_batches(sample, count, "lang long, code long, n long").groupBy("lang", "code")
             .agg(F.sum("n").alias("n")).orderBy("lang", "code").toArrow())
    return LanguageModel.build(languages, *(found.column(k).to_numpy() for k in range(3)))


def languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every row of ``docs``.

    ``score`` is the language's share of the probability that all languages
    give the text.  A null text, or one without a letter, is ``und`` with score
    0, as is every text without a model.  Repeated rows get a row each, and an
    empty table gives none.
    """
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for batch in batches:
            lowered = pc.utf8_lower(batch.column("text").cast(pa.large_string()))
            worded = pc.fill_null(pc.match_substring_regex(lowered, r"\p{L}"), False)
            for low, high, data, offsets in text_groups(lowered):
                real = worded.slice(low, high - low).to_numpy(zero_copy_only=False)
                if learned is None:
                    name, score = [UNKNOWN] * (high - low), np.zeros(high - low)
                else:
                    bits = learned.code_lengths(data, offsets)
                    best = bits.argmin(1)
                    share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                    name = [learned.languages[k] if r else UNKNOWN for k, r in zip(best, real)]
                    score = np.where(real, share, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pa.array(name, pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return map_batches(source, guess, f"doc_id {kind}, lang_pred string, score double")
