"""Exact token counts of whole texts without shuffling their pieces.

Counting looks a text's pieces up in two tiers: a compact hash table of
frequent pieces with their token counts, broadcast to all workers, then the
worker's own cache, which encodes what it hasn't met.  The table is filled from
a bounded sample of texts.  It only saves work; the counts are those of the
tokenizer's library whichever pieces it holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawlspark.llm.tables import map_batches
from trawlspark.llm.tokenizers_io import TokenizerFile, cut_pieces, encoder
from trawlspark.llm.words import per_text, text_groups

#: Pieces in the broadcast table, those that each task reports to choose them from, and
#: the texts, about, in which all tasks together look for them.
TABLE_PIECES, TASK_PIECES, SAMPLE_TEXTS = 32_768, 8_192, 20_000
SLOT_BITS = 18


@dataclass(frozen=True)
class FrequentPieces:
    """Token counts of frequent pieces in a hash table of fixed size (2.6 MB).

    A piece's slot is the top bits of its hash; of several pieces in one slot
    the most frequent stays.
    """

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, counts: np.ndarray) -> FrequentPieces:
        """From pieces in falling order of frequency."""
        table = cls(np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.uint16))
        slot = hashes[::-1] >> np.uint64(64 - SLOT_BITS)
        table.keys[slot], table.counts[slot] = hashes[::-1], counts[::-1]
        return table

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token count of each piece, and which pieces aren't here."""
        slot = hashes >> np.uint64(64 - SLOT_BITS)
        return self.counts[slot].astype(np.int64), (self.keys[slot] != hashes) | (self.counts[slot] == 0)


def frequent_pieces(texts: DataFrame, file: TokenizerFile, sample_texts: int = SAMPLE_TEXTS) -> FrequentPieces:
    """The most frequent pieces of about ``sample_texts`` texts with their token counts.

    Each task counts the pieces of its share and reports the most frequent
    ones, so what is summed up doesn't grow with the number of texts.
    """
    texts = texts.sample(min(1.0, sample_texts / max(texts.count(), 1)), seed=1)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = encoder(file, False), Counter()
        for batch in batches:
            for _, _, data, offsets in text_groups(batch.column("text")):
                pieces = cut_pieces(data, offsets, encode)
                _, place, count = np.unique(pieces.hash, return_index=True, return_counts=True)
                for i in np.argsort(-count, kind="stable")[:TASK_PIECES].tolist():
                    seen[pieces.piece(int(place[i]))] += int(count[i])
                if len(seen) > 8 * TASK_PIECES:
                    seen = Counter(dict(seen.most_common(4 * TASK_PIECES)))
        top = seen.most_common(TASK_PIECES)
        yield pa.RecordBatch.from_arrays(
            [pa.array([t for t, _ in top], pa.string()), pa.array([c for _, c in top], pa.int64())], ["piece", "n"])

    found = (map_batches(texts, report, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
             .where(F.length("piece") <= 64).orderBy(F.desc("n"), "piece").limit(TABLE_PIECES).collect())
    encode = encoder(file, False)
    words = [row.piece for row in found]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(w.encode()) for w in words], dtype=np.int64)])
    pieces = cut_pieces(data, offsets, encode)
    number = encode.numbers(pieces.hash, pieces.piece)
    counts = encode.length[number]
    return FrequentPieces.build(pieces.hash, counts)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs``.

    Counts are those of the tokenizer's own library without added special
    tokens, truncation or padding.  A null or empty text has none.  Repeated
    rows are counted each, an empty table gives an empty one, and other
    columns are ignored.
    """
    file = TokenizerFile.read(tokenizer)
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    table = docs.sparkSession.sparkContext.broadcast(frequent_pieces(source.select("text"), file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(file, False)
        for batch in batches:
            for low, high, data, offsets in text_groups(batch.column("text")):
                pieces = cut_pieces(data, offsets, encode)
                tokens, missing = table.value.look_up(pieces.hash)
                place = np.flatnonzero(missing)
                number = encode.numbers(pieces.hash[place], lambda i: pieces.piece(place[i]))
                tokens[place] = encode.length[number]
                total = per_text(tokens, pieces.first)
                for i, ids in zip(pieces.whole, encode.encode([pieces.document(i) for i in pieces.whole])):
                    total[i] = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pa.array(np.diff(offsets)), pa.array(total),
                     pa.array(total > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return map_batches(source, count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
