"""Words of many texts at once, as NumPy arrays.

Tasks receive Arrow batches of texts.  These helpers read the UTF-8 bytes of
a batch in place, find its words (runs without space, tab, line feed, vertical
tab, form feed or carriage return) and give every word a 64-bit hash, so that
counting, windowing and comparing words needs no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
GROUP_BYTES = 1 << 20
HASH_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of a group of texts; word ``i`` is ``data[start[i]:end[i]]``.

    ``first`` has one entry more than there are texts: the words of text ``t``
    are ``first[t]`` up to ``first[t + 1]``.
    """

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The number of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_groups(column: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of neighbouring texts of about ``limit`` bytes; a longer text stands alone.

    Yields the first row, the row after the last, their bytes and offsets.
    """
    data, offsets = utf8(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each span of bytes.

    Equal bytes give equal hashes in any batch and on any machine.  Spans are
    taken a megabyte at a time, so a long text needs little extra memory.
    """
    out = np.zeros(len(start), np.uint64)
    length = end - start
    total = np.concatenate([[0], np.cumsum(length)])
    powers = np.multiply.accumulate(np.full(int(length.max(initial=0)) + 1, BASE))
    low = 0
    while low < len(start):
        high = max(low + 1, int(np.searchsorted(total, total[low] + HASH_BYTES, "right")) - 1)
        part, size = total[low:high] - total[low], length[low:high]
        place = np.arange(int(size.sum())) - np.repeat(part, size)
        value = (data[place + np.repeat(start[low:high], size)].astype(np.uint64) + np.uint64(1)) * powers[place]
        full = np.flatnonzero(size)
        if len(full):
            out[low + full] = np.add.reduceat(value, part[full])
        low = high
    return mixed(out + length.astype(np.uint64))


def split_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE) -> Words:
    """The words of the texts that lie between neighbouring offsets.

    ``between`` marks the bytes that separate words.
    """
    inside = ~between[data]
    begin, last = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = np.diff(offsets) > 0
    edge = offsets[:-1][full]
    begin[edge] = inside[edge]
    edge = offsets[1:][full] - 1
    last[edge] = inside[edge]
    start, end = np.flatnonzero(begin), np.flatnonzero(last) + 1
    return Words(start, end, hash_spans(data, start, end), np.searchsorted(start, offsets))


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between neighbouring offsets."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def windows(words: Words, lengths: Iterable[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: first word and hash of every run of so many words inside one text.

    Longer runs extend the sums of shorter ones, so each word is added once.
    """
    n, wanted = len(words.hash), set(lengths)
    last = np.repeat(words.first[1:], np.diff(words.first))
    value = np.zeros(n, np.uint64)
    factors = np.multiply.accumulate(np.full(max(wanted), BASE))
    for length in range(1, max(wanted) + 1):
        value = value[:max(0, n - length + 1)]
        value += words.hash[length - 1:] * factors[length - 1]
        if length in wanted:
            first = np.flatnonzero(np.arange(length, length + len(value)) <= last[:len(value)])
            yield length, first, mixed(value[first])


def repeated(key: np.ndarray) -> np.ndarray:
    """Whether each key occurs at least twice."""
    order = np.sort(key)
    twice = order[1:][order[1:] == order[:-1]]
    out = np.zeros(len(key), bool)
    if len(twice):
        low = np.uint64(0xFFFF)
        possible = np.zeros(1 << 16, bool)
        possible[twice & low] = True
        place = np.flatnonzero(possible[key & low])
        near = np.minimum(np.searchsorted(twice, key[place]), len(twice) - 1)
        out[place] = twice[near] == key[place]
    return out


def later_copies(key: np.ndarray) -> np.ndarray:
    """Places, in order, of keys that equal an earlier one."""
    place = np.flatnonzero(repeated(key))
    later = np.ones(len(place), bool)
    later[np.unique(key[place], return_index=True)[1]] = False
    return place[later]
