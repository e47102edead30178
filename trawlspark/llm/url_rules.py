"""Judging web addresses by many rules at once.

Every rule is a glob over the canonical address: a dot, the host in lower case
and the path, such as ``.blog.example.org/en/7``.  ``?`` stands for one byte
and ``*`` for any number of bytes, neither for a slash; ``**`` stands for
anything.  All globs are packed into one row of bits, a bit for each state, and
a shift and two masks a byte move all of them over an address together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawlspark.llm.tables import map_batches
from trawlspark.llm.words import utf8

#: Addresses that no site rule fits are blocked if one of these fits: hosts that
#: name themselves after adverts, gambling, adult content, medicines or link spam.
JUNK_HOSTS = ("*.ads-**", "*.ad-**", "*.adserver**", "*.adult-**", "*.adult.**", "*.porn**", "*.xxx**", "*.casino**",
              "*.bets-**", "*-bets.**", "*.bets.**", "*.spam-**", "*-spam.**", "*.link-farm**", "*.pills**", "*-pills.**", "*-pills-**")
#: States of a block of addresses, in 64-bit words.
BLOCK_WORDS = 1 << 20


@dataclass(frozen=True)
class SiteRule:
    """A verdict on a host with all its subdomains, for paths that begin with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> list[tuple[str, str]]:
        return [("loop", "*"), *(("byte", c) for c in "." + self.name), ("loop", "**")]


def parse_glob(text: str) -> list[tuple[str, str]]:
    """The steps of a glob: single bytes, ``?``, and loops ``*`` and ``**``."""
    steps, at = [], 0
    while at < len(text):
        loop = "**" if text.startswith("**", at) else "*" if text[at] == "*" else ""
        steps.append(("loop", loop) if loop else ("any", "?") if text[at] == "?" else ("byte", text[at]))
        at += len(loop) or 1
    return steps


class Automaton:
    """All globs as states of one bit row.

    A glob of m bytes has m + 1 states, the number of its bytes matched so far.
    A byte moves a state on where ``step`` allows it, and a loop lets the state
    before it stay where ``stay`` allows it.
    """

    def __init__(self, globs: Iterable[list[tuple[str, str]]]):
        moves, loops, first, last = [], [], [], []
        for steps in globs:
            first.append(len(moves))
            moves.append(())
            loops.append("")
            for kind, sign in steps:
                if kind == "loop":
                    loops[-1] = max(loops[-1], sign)
                    continue
                for byte in sign.encode() if kind == "byte" else (None,):
                    moves.append((byte,))
                    loops.append("")
            last.append(len(moves) - 1)
        self.words = max(1, -(-len(moves) // 64))
        step, stay = (np.zeros((256, self.words * 64), bool) for _ in range(2))
        for state, (move, loop) in enumerate(zip(moves, loops)):
            if move:
                step[slice(None) if move[0] is None else move[0], state] = True
                step[ord("/"), state] &= move[0] is not None
            stay[:, state] = bool(loop)
            stay[ord("/"), state] = loop == "**"
        self.step, self.stay = self._packed(step), self._packed(stay)
        start = np.zeros((1, self.words * 64), bool)
        start[0, first] = True
        self.start, self.last = self._packed(start)[0], np.array(last, np.int64)

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=1, bitorder="little").view("<u8")

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which glob (column) fits which of the texts (row) between neighbouring offsets."""
        found = np.zeros((len(offsets) - 1, len(self.last)), bool)
        size = np.diff(offsets)
        longest_first = np.argsort(-size, kind="stable")
        for rows in np.array_split(longest_first, max(1, -(-len(size) * self.words // BLOCK_WORDS))):
            state = np.tile(self.start, (len(rows), 1))
            begin, left = offsets[:-1][rows], np.searchsorted(-size[rows], -np.arange(size[rows].max(initial=0)), "left")
            for place, count in enumerate(left):
                byte, now = data[begin[:count] + place], state[:count]
                moved = now << np.uint64(1)
                moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
                state[:count] = moved & self.step[byte] | now & self.stay[byte]
            bit = state[:, self.last // 64] >> (self.last % 64).astype(np.uint64)
            found[rows] = (bit & np.uint64(1)).astype(bool)
        return found


def host_and_path(url: str) -> tuple:
    """Columns of the host, A to Z in lower case, and the path of an address column.

    The host begins after the first ``://`` and ends before ``/``, ``?`` or
    ``#``; the path follows up to ``?`` or ``#``.  Both are empty for null and
    for texts without ``://``.
    """
    def part(number: int):
        return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", number), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def url_verdicts(pages: DataFrame, rules: Iterable[SiteRule], junk: Iterable[str] = JUNK_HOSTS,
                 id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict`` of every row of ``pages``.

    Of the site rules that fit an address, the one with the longest name
    decides and is named.  Addresses that none fits are blocked if a glob of
    ``junk`` fits, else allowed.  That holds for null and for texts that aren't
    addresses too, which have an empty host and path.  Repeated rows stay, an
    empty table gives no rows, and other columns are ignored.  Nothing is
    shuffled.
    """
    rules = sorted(rules, key=lambda r: (-len(r.name), r.name))
    automaton = Automaton([*(r.glob for r in rules), *map(parse_glob, junk)])
    host, path = host_and_path("url")
    source = pages.select(pages[id_col].alias("id"), pages[url_col].cast("string").alias("url")).select(
        F.col("id"), host.alias("host"), path.alias("path")).withColumn(
        "address", F.when(F.col("host") != "", F.concat(F.lit("."), "host", "path")).otherwise(F.lit("")))
    names = np.array([r.name for r in rules] + [None], object)
    allowed = np.array([r.allow for r in rules] + [True])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = automaton.matches(*utf8(batch.column("address")))
            site, other = fits[:, :len(rules)], fits[:, len(rules):].any(1)
            none = np.ones((len(fits), 1), bool)
            first = np.hstack([site, none]).argmax(1)
            allow = np.where(first < len(rules), allowed[first], ~other)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "host", "path")), pa.array(names[first], pa.string()),
                 pa.array(np.where(allow, "allow", "block").astype(object), pa.string())],
                ["id", "host", "path", "rule", "verdict"])

    kind = source.schema["id"].dataType.simpleString()
    return map_batches(source, judge, f"id {kind}, host string, path string, rule string, verdict string") \
        .withColumnRenamed("id", id_col)
