"""The best documents for many questions by the words they share.

Scores weigh rare terms more and saturate with a term's count in a document,
relative to the document's length (Robertson and Zaragoza, 2009), in whole
numbers.  Each document's term impacts fold into a short sketch: terms are
hashed to its places, and each place keeps the greatest impact.  Looking up all
questions in the sketches of a block of documents is one matrix product and
gives upper bounds of their scores.  Documents are then scored exactly in order
of falling bounds, until no bound reaches the worst score among the best so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trawlspark.llm.tables import map_batches, saved
from trawlspark.llm.words import split_words, text_groups

#: Places of a document's sketch.
PLACES = 4096
#: Questions asked together: at most so many, with so many terms.  Longer lists take several passes.
BLOCK_ITEMS, BLOCK_TERMS = 256, 1 << 15
#: Documents whose sketches are looked up at once, and how many are first scored for a question.
BLOCK_DOCS, FIRST_SCORED = 512, 32
NO_ID = np.iinfo(np.int64).min

#: Bytes between terms: all of ASCII but letters and digits.
BETWEEN = np.arange(256) < 0x80
BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass(frozen=True)
class Questions:
    """A block of questions: how often each asks for each of the block's terms."""

    ids: list
    terms: np.ndarray
    item: np.ndarray
    term: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, ids: list, hashes: list[np.ndarray]) -> "Questions":
        terms, number = np.unique(np.concatenate(hashes), return_inverse=True)
        item = np.repeat(np.arange(len(ids)), [len(h) for h in hashes])
        pair, times = np.unique(item * len(terms) + number, return_counts=True)
        return cls(ids, terms, pair // len(terms), pair % len(terms), times)

    def weights(self, rarity: np.ndarray) -> np.ndarray:
        """Weight of every term (column) in every question (row)."""
        out = np.zeros((len(self.ids), len(self.terms)))
        out[self.item, self.term] = self.times * rarity[self.term]
        return out


def split_terms(data: np.ndarray, offsets: np.ndarray):
    return split_words(LOWER[data], offsets, BETWEEN)


def question_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[Questions]:
    """The questions that have a term, in blocks of bounded size."""
    ids, hashes, size = [], [], 0
    rows = items.select(items[id_col].alias("id"), items[text_col].cast("string").alias("text"))
    for row in rows.distinct().toLocalIterator():
        found = next((split_terms(data, offsets).hash for _, _, data, offsets in text_groups(pa.array([row.text], pa.string()))))
        if not len(found):
            continue
        if ids and (len(ids) == BLOCK_ITEMS or size + len(found) > BLOCK_TERMS):
            yield Questions.of(ids, hashes)
            ids, hashes, size = [], [], 0
        ids.append(row.id)
        hashes.append(found)
        size += len(found)
    if ids:
        yield Questions.of(ids, hashes)


def asked_terms(words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term number and count of every term of ``terms`` in every text, by text and term."""
    possible = np.zeros(1 << 16, bool)
    possible[terms & np.uint64(0xFFFF)] = True
    place = np.flatnonzero(possible[words.hash & np.uint64(0xFFFF)])
    number = np.minimum(np.searchsorted(terms, words.hash[place]), len(terms) - 1)
    hit = terms[number] == words.hash[place]
    pair, count = np.unique(words.text[place[hit]] * len(terms) + number[hit], return_counts=True)
    return pair // len(terms), pair % len(terms), count


def corpus_counts(texts: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Texts with a term, all their terms, and the number of texts that hold each of ``terms``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, filled, size = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for _, _, data, offsets in text_groups(batch.column("text")):
                words = split_terms(data, offsets)
                filled += int(np.count_nonzero(np.diff(words.first)))
                size += len(words.hash)
                holders += np.bincount(asked_terms(words, terms)[1], minlength=len(terms))
        seen = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-2, -1], seen])),
                                          pa.array(np.concatenate([[filled, size], holders[seen]]))], ["term", "n"])

    found = map_batches(texts.select("text"), count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    holders = np.zeros(len(terms) + 2, np.int64)
    for term, n in found.collect():
        holders[term] = n
    return int(holders[-2]), int(holders[-1]), holders[:-2]


class Best:
    """The best documents of every question so far: highest score first, then the smallest id."""

    def __init__(self, questions: int, top: int):
        self.top, self.least = top, np.ones(questions)
        self.item, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, item: np.ndarray, id_: np.ndarray, score: np.ndarray) -> None:
        item, id_, score = (np.concatenate(c) for c in ((self.item, item), (self.id, id_), (self.score, score)))
        order = np.lexsort((id_, -score, item))
        order = order[score[order] > 0]
        rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        order, full = order[rank < self.top], order[rank == self.top - 1]
        self.item, self.id, self.score = item[order], id_[order], score[order]
        self.least[item[full]] = score[full]


def _score_block(best: Best, bound: np.ndarray, ids: np.ndarray, first: np.ndarray, term: np.ndarray,
                 impact: np.ndarray, weights: np.ndarray) -> None:
    """Score documents exactly in order of falling bounds, as long as a bound can still enter the best."""
    doc, item = np.nonzero(bound >= best.least)
    order = np.lexsort((-bound[doc, item], item))
    doc, item = doc[order], item[order]
    rank, done, step = np.arange(len(item)) - np.searchsorted(item, item), 0, FIRST_SCORED
    while len(item):
        now = rank < done + step
        size = first[doc[now] + 1] - first[doc[now]]
        begin = np.cumsum(size) - size
        place = np.arange(int(size.sum())) + np.repeat(first[doc[now]] - begin, size)
        part = weights[np.repeat(item[now], size), term[place]] * impact[place]
        best.add(item[now], ids[doc[now]], np.add.reduceat(part, begin).astype(np.int64))
        left = ~now & (bound[doc, item] >= best.least[item])
        doc, item, rank, done, step = doc[left], item[left], rank[left], done + step, 2 * step


def _best_of_block(texts: DataFrame, asked: Questions, top: int, places: int) -> DataFrame:
    """The best documents of each task for a block of questions: ``item`` (number), ``id, score``."""
    filled, size, holders = corpus_counts(texts, asked.terms)
    rarity = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(n) + 1))) for n in holders], float)
    fold = (asked.terms % np.uint64(places)).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, best = asked.weights(rarity), Best(len(asked.ids), top)
        lookup = np.zeros((places, len(asked.ids)))
        np.add.at(lookup, fold, weights.T)
        for batch in batches:
            ids = batch.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for low, high, data, offsets in text_groups(batch.column("text")):
                words = split_terms(data, offsets)
                doc, term, count = asked_terms(words, asked.terms)
                if not len(doc):
                    continue
                norm = 75 + 25 * np.diff(words.first) * filled // size
                impact = 1_000_000_000 * count // (1000 * count + 12 * norm[doc])
                held, first = np.unique(doc, return_index=True)
                first = np.append(first, len(doc))
                for at in range(0, len(held), BLOCK_DOCS):
                    rows = held[at:at + BLOCK_DOCS]
                    part = slice(first[at], first[at + len(rows)])
                    sketch = np.zeros((len(rows), places))
                    np.maximum.at(sketch, (np.searchsorted(rows, doc[part]), fold[term[part]]), impact[part])
                    _score_block(best, sketch @ lookup, ids[low:high][rows], first[at:at + len(rows) + 1] - first[at],
                                 term[part], impact[part], weights)
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.id), pa.array(best.score)], ["item", "id", "score"])

    return map_batches(texts, search, "item long, id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 20, places: int = PLACES, id_col: str = "doc_id",
                     text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents of highest score above 0 for every item: ``item, rank, id, score``.

    Equal scores rank by ascending id, which is a whole number; documents without
    one come first.  Items without a term, null texts included, have no rows.
    Equal items are asked once, equal document rows each count.  With an empty
    table there are no rows.  Other columns of both tables are ignored.

    Every block of up to 256 items reads the documents twice, once to count and
    once to search.  Each task returns its own best documents only, so little is
    shuffled, and a block's result is stored before the next one starts.
    """
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    kind = items.schema[item_col].dataType
    found = None
    for asked in question_blocks(items, item_col, item_text_col):
        number = items.sparkSession.createDataFrame(list(enumerate(asked.ids)), f"item long, asked {kind.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        best = _best_of_block(texts, asked, top, places).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        part = saved(best.join(F.broadcast(number), "item").select(
            F.col("asked").alias(item_col), "rank", F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), "score"))
        found = part if found is None else found.union(part)
    if found is None:
        return items.sparkSession.createDataFrame([], f"{item_col} {kind.simpleString()}, rank int, {id_col} long, score long")
    return found
