"""Stretches of a text that repeat one word sequence over and over.

The words of each text are compressed by Re-Pair: neighbouring symbols that
occur together again and again are replaced by a new symbol, until no pair
repeats.  What is left is halved into a balanced start rule.  A run that no
single symbol contains crosses the boundary between the two parts of some
rule, so each rule is searched once around that boundary and its runs are
copied to every place where the rule was applied.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trawlspark.llm.tables import map_batches
from trawlspark.llm.words import WHITE, mixed, split_words, text_groups

#: A run has at least so many words, and so many of its periods.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Each pair of neighbouring words in a run occurs at least so often in the text.
PAIR_COUNT = MIN_PERIODS - 1
SCHEMA = ("n_words long, runs array<struct<start:long,length:long,period:long>>, "
          "collapsed string")


@dataclass
class Rules:
    """Rules of a grammar; rule ``i`` derives the words ``at[i]:at[i] + size[i]``, cut after ``left[i]`` of them.

    ``used_rule`` and ``used_at`` list every place where a rule was applied.
    """

    at: np.ndarray
    left: np.ndarray
    size: np.ndarray
    used_rule: np.ndarray
    used_at: np.ndarray


def numbered(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct key, and how often each number occurs."""
    _, number, count = np.unique(key, return_inverse=True, return_counts=True)
    return number, count


def _spaced(take: np.ndarray) -> np.ndarray:
    """Of neighbouring marked places, every second one from the first."""
    place = np.arange(len(take))
    begin = take & ~np.concatenate([[False], take[:-1]])
    return take & ((place - np.maximum.accumulate(np.where(begin, place, 0))) % 2 == 0)


def grammar(word: np.ndarray, part: np.ndarray) -> Rules:
    """Re-Pair rules of word numbers; pairs stay inside a ``part``.

    In each pass a pair is replaced where it is more frequent than the pairs
    that overlap it, so the most frequent pair is always replaced everywhere and
    many others with it.
    """
    symbol, at, size = word, np.arange(len(word)), np.ones(len(word), np.int64)
    fresh, found, repeating = int(word.max(initial=-1)) + 1, [], True
    while True:
        joined = part[1:] == part[:-1]
        if not joined.any():
            break
        number, count = numbered(symbol[:-1] * np.int64(fresh) + symbol[1:])
        if repeating:
            rank = np.empty(len(count), np.int64)
            rank[np.argsort(count, kind="stable")] = np.arange(len(count))
            value = np.where(joined & (count[number] > 1), rank[number], -1)
            beside = np.concatenate([[-1], value, [-1]])
            take = _spaced((value >= 0) & (value >= beside[:-2]) & (value >= beside[2:]))
            if not take.any():
                repeating = False
                continue
        else:
            take = _spaced(joined)
        first = np.flatnonzero(take)
        _, example, rule = np.unique(number[first], return_index=True, return_inverse=True)
        example = first[example]
        found.append((at[example], size[example], size[example] + size[example + 1],
                      rule + sum(len(f[0]) for f in found), at[first]))
        symbol, size = symbol.copy(), size.copy()
        symbol[first] = fresh + rule
        size[first] += size[first + 1]
        fresh += len(example)
        stay = np.ones(len(symbol), bool)
        stay[first + 1] = False
        symbol, at, size, part = symbol[stay], at[stay], size[stay], part[stay]
    columns = zip(*found) if found else [[np.zeros(0, np.int64)]] * 5
    return Rules(*(np.concatenate(list(c)) for c in columns))


def crossing_runs(word: np.ndarray, cut: int) -> set[tuple[int, int, int]]:
    """Runs (start, length, period) of ``word`` that hold the words on both sides of ``cut``.

    Take a run of period q and w the largest power of two up to q.  Somewhere
    within 8 w before the cut the run holds a stretch of 2 w words, at a distance
    from the cut that w divides, which recurs first after q words.
    """
    found, text, width = set(), word.tobytes(), word.itemsize
    w = 1
    while MIN_PERIODS * w <= len(word):
        for start in range(cut - 8 * w, cut + 1, w):
            if start < 0 or start + 3 * w > len(word):
                continue
            if any(q < 2 * w and s <= start and start + 2 * w + q <= s + n for s, n, q in found):
                continue
            piece, low = text[start * width:(start + 2 * w) * width], (start + 1) * width
            while (hit := text.find(piece, low, (start + 4 * w) * width)) % width and hit > 0:
                low = hit + 1
            q = hit // width - start
            if hit < 0 or not w <= q < 2 * w:
                continue
            same = word[:-q] == word[q:]
            breaks = np.flatnonzero(~same)
            after = int(np.searchsorted(breaks, start))
            begin = int(breaks[after - 1]) + 1 if after else 0
            end = (int(breaks[after]) if after < len(breaks) else len(same)) + q
            if begin < cut < end and end - begin >= max(MIN_WORDS, MIN_PERIODS * q):
                found.add((begin, end - begin, q))
        w *= 2
    return found


def _can_hold_run(pair: np.ndarray, rules: Rules) -> np.ndarray:
    """Rules in which the pair of words around the cut occurs often enough for a run."""
    order = np.argsort(pair, kind="stable")
    place = np.empty(len(pair), np.int64)
    place[order] = np.arange(len(pair))
    cut, out = rules.at + rules.left - 1, np.zeros(len(rules.at), bool)
    for back in range(PAIR_COUNT):
        low, high = place[cut] - back, place[cut] - back + PAIR_COUNT - 1
        inside = (low >= 0) & (high < len(order))
        a, b = order[np.where(inside, low, 0)], order[np.where(inside, high, 0)]
        out |= (inside & (pair[a] == pair[cut]) & (pair[b] == pair[cut])
                & (a >= rules.at) & (b + 1 < rules.at + rules.size))
    return out & (rules.size >= MIN_WORDS)


def runs_of(word: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs as rows of first word, length and period, by first word and period.

    ``word`` holds word keys and ``text`` the text each word belongs to.  No
    run leaves its text.
    """
    none = np.zeros((0, 3), np.int64)
    if len(word) < MIN_WORDS:
        return none
    word = numbered(word ^ mixed(text.astype(np.uint64) + np.uint64(1)))[0]
    joined = text[1:] == text[:-1]
    pair, count = numbered(word[:-1] * np.int64(len(word)) + word[1:])
    # No run holds a rarer pair, so texts fall apart into the parts between them.
    bound = ~(joined & (count[pair] >= PAIR_COUNT))
    part = np.concatenate([[0], np.cumsum(bound)])
    place = np.flatnonzero(np.bincount(part)[part] >= MIN_WORDS)
    if not len(place):
        return none
    kept = numbered(word[place])[0]
    rules = grammar(kept, part[place])
    pair = np.append(pair, -1)[place]
    wanted = np.flatnonzero(_can_hold_run(pair, rules))
    kept = kept.astype(np.int32)
    by_rule = [(rule, *run) for rule in wanted.tolist()
               for run in crossing_runs(kept[rules.at[rule]:rules.at[rule] + rules.size[rule]], int(rules.left[rule]))]
    if not by_rule:
        return none
    rule, start, length, period = np.array(by_rule, np.int64).T
    order = np.argsort(rules.used_rule, kind="stable")
    low, high = (np.searchsorted(rules.used_rule[order], rule, side) for side in ("left", "right"))
    copy = np.repeat(np.arange(len(rule)), high - low)
    used = rules.used_at[order][np.arange(len(copy)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
                                + low[copy]]
    return _maximal(place[used + start[copy]], length[copy], period[copy])


def _maximal(start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Stretches that no other stretch of the same period contains."""
    order = np.lexsort((-length, start, period))
    start, length, period = start[order], length[order], period[order]
    first = np.concatenate([[True], period[1:] != period[:-1]])
    shift = np.cumsum(first) * (int((start + length).max()) + 1)
    reach = np.maximum.accumulate(shift + start + length)
    keep = first | (shift + start + length > np.concatenate([[0], reach[:-1]]))
    found = np.stack([start, length, period], 1)[keep]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapsed(data: np.ndarray, words, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the words that aren't ``gone``, one space between them, and where each text ends."""
    keep = ~WHITE[data]
    edges = np.zeros(len(data) + 1, np.int64)
    edges[words.start[gone]] += 1
    edges[words.end[gone]] -= 1
    keep &= np.cumsum(edges[:-1]) == 0
    left = np.flatnonzero(~gone)
    owner = words.text[left]
    spaced = left[:-1][owner[1:] == owner[:-1]]
    keep[words.end[spaced]] = True
    return np.where(WHITE[data], np.uint8(0x20), data)[keep], np.concatenate([[0], np.cumsum(keep)])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of repeated word sequences in every text: ``id, n_words, runs, collapsed``.

    A run is a stretch of neighbouring words in which each word equals the one
    ``period`` words before, with the smallest such period, at least four periods
    and six words long, that can't be extended.  ``runs`` lists first word (from
    0), length and period, in that order.  ``collapsed`` is the text with only
    the first period of every run, its words joined by single spaces.

    One row per input row, repeated rows included; a null or blank text has no
    words, no runs and an empty collapsed text, an empty table gives no rows, and
    other columns are ignored.  Texts are searched whole, where they are read;
    nothing is shuffled.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_groups(batch.column("text")):
                words = split_words(data, offsets)
                runs = runs_of(words.hash, words.text)
                begin, length, period = runs.T
                edges = np.zeros(len(words.hash) + 1, np.int64)
                np.add.at(edges, begin + period, 1)
                np.subtract.at(edges, begin + length, 1)
                kept, place = _collapsed(data, words, np.cumsum(edges[:-1]) > 0)
                owner = words.text[begin]
                found = pa.StructArray.from_arrays(
                    [pa.array(begin - words.first[owner]), pa.array(length), pa.array(period)],
                    ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(high - low + 1)), pa.int32()), found)
                collapsed = pa.LargeStringArray.from_buffers(
                    high - low, pa.py_buffer(place[offsets].astype(np.int64)), pa.py_buffer(kept)).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(low, high - low), pa.array(np.diff(words.first)), lists, collapsed],
                    ["id", "n_words", "runs", "collapsed"])

    return map_batches(source, search, f"id {kind}, {SCHEMA}").withColumnRenamed("id", id_col)
