"""Near-duplicate groups by SimHash fingerprints.

Every text gets a 64-bit fingerprint: each word shingle's hash votes on each
bit.  Texts are linked when their fingerprints differ in at most four bits,
and linked texts form a group.

Finding the links compares no two texts that have nothing in common.  Cut
into three segments, two fingerprints within four bits have a segment that
differs in at most one bit.  Each segment is indexed once for each of its
bits, with that bit blanked out: segments at most one bit apart then have an
equal entry, found by an equality join and verified on all 64 bits.  Texts
with equal fingerprints are one row of that join, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawlspark.llm.components import connected_components
from trawlspark.llm.tables import map_batches, saved
from trawlspark.llm.words import text_groups

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: First bit and number of bits of the segments.
SEGMENTS = ((0, 21), (21, 21), (42, 22))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's lower-cased (A-Z) word shingles, repeats included.

    Fewer words than a shingle make one shingle of all of them; no word, zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    start = np.concatenate([[0], end[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    hashed = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
              for a, b in zip(start[:len(start) - span].tolist(), end[span:].tolist())]
    votes = np.zeros(64, np.int64)
    for low in range(0, len(hashed), 1 << 16):
        part = np.array(hashed[low:low + (1 << 16)], "<u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * votes > len(hashed)).tolist())


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` of every row; a null text counts as empty.

    ``text_hash`` tells rows apart that share an id.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    source = docs.select(docs[id_col].alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, data, offsets in text_groups(batch.column("text")):
                whole = data.tobytes()
                found += [fingerprint(whole[a:b], shingle_words) for a, b in zip(offsets[:-1], offsets[1:])]
            signed = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), signed],
                                             ["doc_id", "text_hash", "fingerprint"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return map_batches(source, sign, f"doc_id {kind}, text_hash long, fingerprint long")


def blanked_segments(value: Column) -> Column:
    """Each segment once for each of its bits, that bit blanked, tagged with the bit's place."""
    entries = []
    for first, bits in SEGMENTS:
        segment = F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << bits) - 1))
        for bit in range(bits):
            entries.append(segment.bitwiseAND(F.lit(((1 << bits) - 1) & ~(1 << bit)))
                           .bitwiseOR(F.lit((first + bit) << 32)))
    return F.array(*entries)


def first_shared_place(different: Column) -> Column:
    """The first bit place at which two fingerprints with these differing bits share an entry.

    A pair shares an entry for every bit of an equal segment; reporting it at
    the first one only gives each pair once.
    """
    found = F.lit(-1)
    for first, bits in reversed(SEGMENTS):
        part = F.shiftrightunsigned(different, first).bitwiseAND(F.lit((1 << bits) - 1))
        place = F.when(part == 0, F.lit(first)).otherwise(F.lit(first) + F.bit_count(part - 1))
        found = F.when(F.bit_count(part) <= 1, place).otherwise(found)
    return found


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``src < dst`` of distinct fingerprints within ``max_bits`` (at most 5) differing bits."""
    if not 0 <= max_bits <= 2 * len(SEGMENTS) - 1:
        raise ValueError("max_bits must leave one segment with at most one differing bit")
    # A stated number keeps Spark from merging partitions that are small only before each row becomes 64 entries;
    # by the fingerprint itself they would lie as after distinct(), and Spark would leave the step out.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = (prints.select("fingerprint").distinct().repartition(tasks, F.xxhash64("fingerprint"))
             .select("fingerprint", F.explode(blanked_segments(F.col("fingerprint"))).alias("entry")))
    # Spark takes the index for as small as the fingerprints it is made of and would broadcast it whole.
    a, b = index.alias("a"), index.hint("merge").alias("b")
    different = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    return (a.join(b, (F.col("a.entry") == F.col("b.entry"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                   & (F.bit_count(different) <= max_bits)
                   & (F.shiftright(F.col("a.entry"), 32) == first_shared_place(different)))
            .select(F.col("a.fingerprint").alias("src"), F.col("b.fingerprint").alias("dst")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component_id, group_print`` of every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links, the
    row's own included, and ``group_print`` the group's smallest fingerprint.
    Texts without words have fingerprint zero and are linked like any others;
    a row without an id belongs to its group but doesn't name it.  Repeated
    rows come back repeated, an empty table gives an empty one, and other
    columns of ``docs`` are ignored.
    """
    signed = saved(fingerprints(docs, id_col, text_col, shingle_words))
    groups = connected_components(close_pairs(signed, max_bits))
    smallest = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    named = (smallest.join(groups, smallest.fingerprint == groups.node, "left")
             .select("fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("group_print")))
    least = named.groupBy("group_print").agg(F.min("least_id").alias("component_id"))
    names = saved(named.join(least, "group_print").select("fingerprint", "component_id", "group_print"))
    return signed.join(names, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id",
                                                    "group_print")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that stay when each near-duplicate group keeps one.

    The row with the group's smallest id stays; of several with that id, the
    one with the smallest text hash.  Rows that repeat both are one document,
    and one of them stays.  All columns of ``docs`` are returned.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    rows = groups.groupBy("group_print", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "copies"))
    kept = saved(rows.groupBy("group_print").agg(first.alias("row")).select("row.*"))

    def rows_of(chosen: DataFrame) -> DataFrame:
        text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
        return docs.join(chosen, docs[id_col].eqNullSafe(chosen.doc_id) & (F.xxhash64(text) == chosen.text_hash),
                         "left_semi")

    text_hash = "_".join([*docs.columns, "hash"])  # a name that no column has
    repeated = rows_of(kept.where("copies > 1")).withColumn(
        text_hash, F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))
    return rows_of(kept.where("copies = 1")).union(
        repeated.dropDuplicates([id_col, text_hash]).drop(text_hash))
