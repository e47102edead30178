"""Quality rules on how much of a text repeats itself.

A text fails when too large a share of its characters repeats earlier word
runs or earlier lines.  Run lengths and limits follow the published repetition
filters for web text; as there, the first occurrence of a run isn't counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trawlspark.llm.tables import map_batches
from trawlspark.llm.words import (hash_spans, later_copies, mixed, per_text, repeated, split_words,
                                  text_groups, windows)

#: Largest share of a text's word characters in runs that occurred before, by run length in words.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters in lines that repeat an earlier line.
LINE_LIMIT = 0.20
BASE_WINDOW, BASE_MIN_WORDS, BASE_REPEAT_PERCENT = 8, 20, 30

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCHEMA = (", ".join(f"{c} long" for c in COUNTS)
          + ", base_failed boolean, kept boolean, "
          + ", ".join(f"run{n}_share double" for n in RUN_LIMITS)
          + ", dup_line_share double")


def covered(first: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which words lie in a run of ``length`` words that begins at one of ``first``."""
    edges = np.zeros(n_words + 1, np.int32)
    edges[first] += 1
    np.subtract.at(edges, first + length, 1)
    return np.cumsum(edges[:-1]) > 0


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """All counts, shares and verdicts of a group of texts."""
    words = split_words(data, offsets)
    text = words.text
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = letters[words.end] - letters[words.start]
    out = {"n_words": np.diff(words.first), "word_chars": per_text(chars, words.first),
           "n_symbols": per_text(SYMBOLS[data], offsets)}
    whole = np.maximum(out["word_chars"], 1)

    salt = mixed(np.arange(1, len(offsets), dtype=np.uint64))
    limits_met = np.ones(len(offsets) - 1, bool)
    for length, first, key in windows(words, {BASE_WINDOW, *RUN_LIMITS}):
        key ^= salt[text[first]]
        if length == BASE_WINDOW:
            out["n_repeat_words"] = per_text(covered(first[repeated(key)], length, len(text)), words.first)
        if length in RUN_LIMITS:
            inside = covered(first[later_copies(key)], length, len(text))
            out[f"run{length}_share"] = share = per_text(chars * inside, words.first) / whole
            limits_met &= share <= RUN_LIMITS[length]

    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    owner = np.minimum(np.searchsorted(offsets[1:], start, "right"), max(len(offsets) - 2, 0))
    end = np.minimum(np.append(start[1:], len(data)), offsets[1:][owner])
    end -= (end > start) & (data[np.maximum(end, 1) - 1] == 10) if len(data) else 0
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, owner = start[filled], end[filled], owner[filled]
    key = hash_spans(data, start, end) ^ salt[owner]
    again = later_copies(key)
    texts, size = len(offsets) - 1, letters[end] - letters[start]
    out["n_dup_lines"] = np.bincount(owner[again], minlength=texts)
    out["dup_line_share"] = share = (np.bincount(owner[again], size[again], minlength=texts)
                                     / np.maximum(np.bincount(owner, size, minlength=texts), 1))
    limits_met &= share <= LINE_LIMIT

    out["base_failed"] = ((out["n_words"] < BASE_MIN_WORDS)
                          | (100 * out["n_repeat_words"] > BASE_REPEAT_PERCENT * out["n_words"]))
    out["kept"] = limits_met & ~out["base_failed"]
    return out


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Repetition measures of every text, with the verdict ``kept``.

    One row per input row, repeated rows included.  A null, empty or blank
    text has no words, so its counts and shares are 0 and it isn't kept.  Other
    columns of ``docs`` are ignored.  Texts are measured whole, where they are
    read; nothing is shuffled.
    """
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {SCHEMA}"
    names = [part.split()[0] for part in SCHEMA.split(", ")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_groups(batch.column("text")):
                found = measure(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), *(pa.array(found[n]) for n in names)],
                    ["doc_id", *names])

    return map_batches(source, score, schema)
