"""Token ids packed into rows of one length for training.

Documents become token ids and fill rows of a fixed length by best fit
decreasing: the longest piece first, each into the row with the least room
that still holds it.  A document longer than a row is cut into full rows and a
rest; nothing is dropped, and every piece says where in its document it began.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from trawlspark.llm.tables import map_batches
from trawlspark.llm.tokenizers_io import Encoder, TokenizerFile, cut_pieces, encoder
from trawlspark.llm.words import text_groups

ROW_LENGTH = 2048
#: Tokens that a task packs together.
PACKED_TOGETHER = 2 << 20
ROWS_PER_BATCH = 256


class RoomTree:
    """Open rows by their free room, as a segment tree over the room."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.rows = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, row: int, room: int) -> None:
        self.at[room].append(row)
        node = room + self.leaves
        while node:
            self.rows[node] += 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return a row with the least room of at least ``need``, and that room."""
        node = need + self.leaves
        if not self.rows[node]:
            while node > 1 and (node & 1 or not self.rows[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.rows[2 * node] else 2 * node + 1
        room = node - self.leaves
        row = self.at[room].pop()
        while node:
            self.rows[node] -= 1
            node >>= 1
        return row, room


def best_fit(lengths: list[int], row_length: int) -> list[list[int]]:
    """Which pieces share a row; ``lengths`` are at most ``row_length``."""
    rows: list[list[int]] = []
    tree = RoomTree(row_length)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found = len(rows), row_length
            rows.append([])
        row, room = found
        rows[row].append(i)
        if room > lengths[i]:
            tree.add(row, room - lengths[i])
    return rows


@dataclass
class Piece:
    """Part of a document: its id, the token at which the part begins, and the ids."""

    doc_id: object
    begin: int
    ids: np.ndarray


def document_ids(data: np.ndarray, offsets: np.ndarray, encode: Encoder) -> list[np.ndarray]:
    """Token ids of each text."""
    pieces = cut_pieces(data, offsets, encode)
    number = encode.numbers(pieces.hash, pieces.piece)
    length = encode.length[number]
    upto = np.concatenate([[0], np.cumsum(length)])
    ids = encode.ids[np.arange(upto[-1]) + np.repeat(encode.begin[number] - upto[:-1], length)]
    out = np.split(ids, upto[pieces.first[1:-1]])
    for i, whole in zip(pieces.whole, encode.encode([pieces.document(i) for i in pieces.whole])):
        out[i] = np.array(whole, np.int32)
    return out


def packed_rows(docs: DataFrame, tokenizer: str, end_id: int | None, row_length: int = ROW_LENGTH,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents as packed rows of token ids.

    * ``doc_ids``, ``doc_begins``: the pieces in the row, in order, and at which
      token of its document each begins;
    * ``cu_seqlens``: 0 and the row's length after each piece;
    * ``input_ids``: ``row_length`` ids, little-endian 32-bit integers, filled
      up with ``end_id`` (or 0) behind the last piece;
    * ``position_ids``: the same layout, restarting from 0 at each piece and in
      the filling.

    ``end_id`` closes every document.  Text that spells a special token is
    ordinary text.  Null and empty texts give no piece; repeated rows give one
    each.  Every task packs the documents it reads, about two million tokens
    at a time.
    """
    file = TokenizerFile.read(tokenizer)
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    schema = T.StructType([
        T.StructField("doc_ids", T.ArrayType(source.schema["doc_id"].dataType)),
        T.StructField("doc_begins", T.ArrayType(T.LongType())), T.StructField("cu_seqlens", T.ArrayType(T.IntegerType())),
        T.StructField("input_ids", T.BinaryType()), T.StructField("position_ids", T.BinaryType())])
    closing = [] if end_id is None else [np.array([end_id], np.int32)]
    place = np.arange(row_length, dtype="<i4")

    def matrix(pieces: list[Piece], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        rows = best_fit([len(p.ids) for p in pieces], row_length)
        for low in range(0, len(rows), ROWS_PER_BATCH):
            part = [[pieces[i] for i in row] for row in rows[low:low + ROWS_PER_BATCH]]
            ids = np.full((len(part), row_length), end_id or 0, "<i4")
            positions, ends = np.empty_like(ids), []
            for k, row in enumerate(part):
                upto = np.concatenate([[0], np.cumsum([len(p.ids) for p in row])])
                ids[k, :upto[-1]] = np.concatenate([p.ids for p in row])
                positions[k] = place - upto[np.searchsorted(upto, place, "right") - 1]
                ends.append(upto)
            yield pa.RecordBatch.from_arrays(
                [pa.array([[p.doc_id for p in row] for row in part], pa.list_(id_type)),
                 pa.array([[p.begin for p in row] for row in part], pa.list_(pa.int64())),
                 pa.array(ends, pa.list_(pa.int32())), pa.array([r.tobytes() for r in ids], pa.binary()),
                 pa.array([r.tobytes() for r in positions], pa.binary())], schema.names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, waiting, tokens, id_type = encoder(file, True), [], 0, pa.null()
        for batch in batches:
            id_type = batch.column("doc_id").type
            for low, high, data, offsets in text_groups(batch.column("text")):
                names = batch.column("doc_id").slice(low, high - low).to_pylist()
                for name, ids in zip(names, document_ids(data, offsets, encode)):
                    if not len(ids):
                        continue
                    ids = np.concatenate([ids, *closing])
                    for begin in range(0, len(ids), row_length):
                        waiting.append(Piece(name, begin, ids[begin:begin + row_length]))
                    tokens += len(ids)
                    if tokens >= PACKED_TOGETHER:
                        yield from matrix(waiting, id_type)
                        waiting, tokens = [], 0
        if waiting:
            yield from matrix(waiting, id_type)

    return map_batches(source, pack, schema)
