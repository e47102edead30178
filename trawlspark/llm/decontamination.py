"""Finding benchmark passages in training documents, substitutions allowed.

Copies of a test item often have some words changed, which breaks every long
run of equal words.  Spaced seeds still find them: a mask looks at some words
of a window and ignores the others, so a changed word in an ignored place
doesn't matter, and several masks ignore different places.  Hashes of masked
windows are joined between test items and documents; each hit is then checked
by comparing the two texts word by word around it.

Test items are few beside the corpus.  Their index goes to every worker in
blocks of bounded size, so documents are searched where they are read, however
often a passage occurs in them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawlspark.llm.tables import map_batches
from trawlspark.llm.words import BASE, Words, mixed, split_words, text_groups

#: 1: the word counts; 0: it is ignored.  Between them, these masks find a hit in
#: every passage of 13 or more words in which at most one word of five is changed.
MASKS = ("1111011", "1101111", "111010011", "110010111", "1011000100111")
#: What these miss in items of fewer words, by the item's length.
SHORT_MASKS = {
    5: ("1111", "10111", "11011", "11101"),
    6: ("11111", "101111", "110111", "111011", "111101"),
    7: ("111111", "1011111", "1110111", "1111101"),
    8: ("111111",),
    10: ("10111011", "111100101", "1011111"),
    11: ("110101011",),
}
SIMILARITY = 0.8
#: Words that a passage needs; a shorter test item must be there from end to end.
PASSAGE_WORDS, LEAST_WORDS = 13, 5
#: Bytes of test text indexed at once, about a tenth of the index's size.
BLOCK_BYTES = 4 << 20
PAIRS_AT_ONCE = 1 << 20

#: Words are separated by white space and by ASCII characters other than letters and digits.
BETWEEN = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


def text_words(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """First row, row after the last, and lower-cased words of groups of texts."""
    lowered = pc.utf8_lower(column.cast(pa.large_string()))
    for low, high, data, offsets in text_groups(lowered):
        yield low, high, split_words(data, offsets, BETWEEN)


def seeds(words: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window under a mask."""
    n = len(words.hash) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value, factor = np.full(n, int(mask, 2), np.uint64), np.multiply.accumulate(np.full(len(mask), BASE))
    for k, use in enumerate(mask):
        if use == "1":
            value += words.hash[k:k + n] * factor[k]
    last = np.repeat(words.first[1:], np.diff(words.first))[:n]
    first = np.flatnonzero(np.arange(len(mask), len(mask) + n) <= last)
    return first, mixed(value[first])


def longest_overlap(same: np.ndarray, similarity: float) -> tuple[int, int]:
    """The longest stretch with at least this share of equal words: begin and end."""
    total = np.concatenate([[0.0], np.cumsum(same - similarity)]) + 1e-9 * np.arange(len(same) + 1)
    lowest = np.minimum.accumulate(total)
    highest = np.maximum.accumulate(total[::-1])[::-1]
    end = np.searchsorted(-highest, -lowest, "right") - 1
    begin = int(np.argmax(end - np.arange(len(end))))
    return begin, int(end[begin])


@dataclass(frozen=True)
class PassageIndex:
    """Words of test items and where each masked window occurs in them."""

    items: list
    words: np.ndarray
    first: np.ndarray
    masks: tuple[str, ...]
    keys: np.ndarray
    at: np.ndarray
    possible: np.ndarray

    @classmethod
    def build(cls, items: list, texts: list[str]) -> PassageIndex:
        groups = [w for _, _, w in text_words(pa.array(texts, pa.large_string()))]
        hashes = np.concatenate([w.hash for w in groups] or [np.zeros(0, np.uint64)])
        sizes = np.concatenate([np.diff(w.first) for w in groups] or [np.zeros(0, np.int64)])
        words = Words(hashes, hashes, hashes, np.concatenate([[0], np.cumsum(sizes)]))
        lengths: dict[str, list[int]] = {}
        for n in sorted(SHORT_MASKS.keys() & set(sizes.tolist())):
            for mask in SHORT_MASKS[n]:
                lengths.setdefault(mask, []).append(n)
        masks = MASKS + tuple(lengths)
        found = [seeds(words, mask) for mask in MASKS]
        size = np.repeat(sizes, sizes)
        for mask, only in lengths.items():
            at, keys = seeds(words, mask)
            fits = np.isin(size[at], only)
            found.append((at[fits], keys[fits]))
        at, keys = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        order = np.argsort(keys, kind="stable")
        possible = np.zeros(1 << 20, bool)
        possible[keys >> np.uint64(44)] = True
        return cls(items, hashes, words.first, masks, keys[order], at[order], possible)

    def search(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """Passages of test items in texts: text, item, first word, words, equal words."""
        owner = np.repeat(np.arange(len(self.items)), np.diff(self.first))
        found = set()
        for mask in self.masks:
            first, key = seeds(words, mask)
            near = np.flatnonzero(self.possible[key >> np.uint64(44)])
            first, key = first[near], key[near]
            low, high = np.searchsorted(self.keys, key), np.searchsorted(self.keys, key, "right")
            hit = np.flatnonzero(high > low)
            upto = np.cumsum((high - low)[hit])
            begin = 0
            while begin < len(hit):
                used = upto[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(upto, used + PAIRS_AT_ONCE, "right")))
                part, n = hit[begin:end], (high - low)[hit[begin:end]]
                entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[part], n)
                item = owner[self.at[entry]]
                shift = np.repeat(first[part], n) - (self.at[entry] - self.first[item])
                text = np.searchsorted(words.first, np.repeat(first[part], n), "right") - 1
                found.update(map(tuple, np.unique(np.stack([text, item, shift], 1), axis=0).tolist()))
                begin = end
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, shift in found:
            size = int(self.first[item + 1] - self.first[item])
            low, high = max(shift, int(words.first[text])), min(shift + size, int(words.first[text + 1]))
            begin = int(self.first[item]) - shift
            same = words.hash[low:high] == self.words[begin + low:begin + high]
            a, b = longest_overlap(same, SIMILARITY)
            if b - a >= min(PASSAGE_WORDS, size) and size >= LEAST_WORDS:
                passage = b - a, -(low + a - int(words.first[text])), int(same[a:b].sum())
                best[text, item] = max(best.get((text, item), passage), passage)
        for (text, item), (size, begin, equal) in sorted(best.items()):
            yield text, item, -begin, size, equal


def test_blocks(tests: DataFrame, id_col: str, text_col: str) -> Iterator[Broadcast]:
    """Indexes over all test items, each over texts of about ``BLOCK_BYTES``."""
    items = tests.select(tests[id_col].alias("item_id"), tests[text_col].cast("string").alias("text")).where(
        "text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        yield tests.sparkSession.sparkContext.broadcast(
            PassageIndex.build([r.item_id for r in rows], [r.text for r in rows]))


def contaminations(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and test item that share a passage.

    ``doc_id, item_id, first_word, n_words, equal_words``: the longest such
    passage in the document, counted in words.  A passage has at least 13 words,
    or the whole item if that is shorter, of which four in five are equal
    and in the same places, whatever their case and punctuation.  Items
    under five words say too little to be searched.  Null and empty texts
    match nothing; repeated rows are reported each.
    """
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    names = source.schema["doc_id"].dataType.simpleString(), tests.schema[item_col].dataType.simpleString()
    out = None
    for index in test_blocks(tests, item_col, item_text_col):
        def find(batches: Iterator[pa.RecordBatch], index: Broadcast = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low, _, words in text_words(batch.column("text")):
                    rows = list(index.value.search(words))
                    if rows:
                        text, item, *numbers = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("doc_id").take(pa.array(np.array(text) + low)),
                             pa.array([index.value.items[i] for i in item]).cast(item_type),
                             *(pa.array(n, pa.int64()) for n in numbers)],
                            ["doc_id", "item_id", "first_word", "n_words", "equal_words"])

        item_type = pa.int64() if names[1] == "bigint" else pa.int32() if names[1] == "int" else pa.string()
        part = map_batches(source, find, f"doc_id {names[0]}, item_id {names[1]}, first_word long, n_words long, "
                                         "equal_words long")
        out = part if out is None else out.unionByName(part)
    return out


def decontaminated(docs: DataFrame, tests: DataFrame, text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no passage with any test item, all columns kept."""
    place = docs.columns.index(text_col)
    for index in test_blocks(tests, item_col, item_text_col):
        def keep(batches: Iterator[pa.RecordBatch], index: Broadcast = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for low, _, words in text_words(batch.column(place)):
                    clean[[low + found[0] for found in index.value.search(words)]] = False
                yield batch.filter(pa.array(clean))

        docs = map_batches(docs, keep, docs.schema)
    return docs
