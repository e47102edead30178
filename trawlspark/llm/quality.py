"""A quality classifier co-trained on two views of a document.

One classifier sees only a document's text, the other only its metadata (such
as source, language and length).  Both start from labelled documents.  In each
round, each labels the unlabelled documents that it is sure about and hands
them to the other as further training rows.  In the end both are calibrated on
labelled documents kept aside, and a document's score combines the two.

The classifiers learn from a bounded sample (``Sampling``); every document is
scored, where it is read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawlspark.llm.tables import map_batches
from trawlspark.llm.words import per_text, split_words, text_groups

WORD_BUCKETS, METADATA_BUCKETS = 256, 256
METADATA = ("source", "lang", "n_chars")
ROUNDS, SURE = 4, 0.95
#: Pseudo-labels that a classifier hands over in one round, as a share of the unlabelled sample.
HANDED_SHARE = 0.1
REJECT_BELOW = 0.5
#: Labelled documents of either kind without which nothing can be learned.
LEAST_LABELS = 8

#: Character kinds whose shares describe a text: capitals, digits, sentence signs, other signs, line ends.
KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"()-", "!", "?", "|", "#*$%&<>=_~^+@/\\{}[]", "\n")
KIND = np.full(256, len(KINDS))
for _k, _signs in enumerate(KINDS):
    KIND[list(_signs.encode())] = _k


@dataclass(frozen=True)
class Sampling:
    """About how many labelled and unlabelled documents the classifiers learn from."""

    labelled: int = 4000
    unlabelled: int = 6000


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: hashed words, character kinds, repetition and length."""
    words = split_words(data, offsets)
    texts, owner = len(offsets) - 1, words.text
    n = np.maximum(np.diff(words.first), 1)[:, None]
    bucket = (words.hash >> np.uint64(56)).astype(np.int64) % WORD_BUCKETS
    hashed = np.bincount(owner * WORD_BUCKETS + bucket, minlength=texts * WORD_BUCKETS).reshape(texts, -1)
    size = np.maximum(np.diff(offsets), 1)
    kinds = [per_text(KIND[data] == k, offsets) / size for k in range(len(KINDS))]
    order = np.lexsort((words.hash, owner))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (words.hash[order][1:] != words.hash[order][:-1]) | (owner[1:] != owner[:-1])
    again = np.zeros(len(owner), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (owner[1:] == owner[:-1])
    shape = [per_text(fresh, words.first) / n[:, 0], per_text(again, words.first) / n[:, 0],
             per_text(words.end - words.start, words.first) / n[:, 0] / 10, np.log1p(n[:, 0]) / 10]
    return np.concatenate([np.sqrt(hashed / n), np.sqrt(np.stack(kinds, 1)), np.stack(shape, 1)], 1).astype(np.float32)


def metadata_features(columns: dict[str, pa.Array], rows: int) -> np.ndarray:
    """One row per document: each metadata value, numbers by their magnitude, in a hashed bucket."""
    out = np.zeros((rows, METADATA_BUCKETS), np.float32)
    for name, column in columns.items():
        if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
            value = np.nan_to_num(pc.fill_null(column.cast(pa.float64()), 0.0).to_numpy(zero_copy_only=False))
            values = np.round(2 * np.log2(1 + np.abs(value))).astype(int).tolist()
        else:
            values = column.cast(pa.string()).to_pylist()
        known = {v: zlib.crc32(f"{name}={v}".encode()) % METADATA_BUCKETS for v in set(values)}
        out[np.arange(rows), [known[v] for v in values]] = 1
    return out


@dataclass
class Linear:
    """A logistic classifier with standardised features."""

    weight: np.ndarray
    bias: float

    def logit(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weight + self.bias

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 300) -> Linear:
        """Accelerated gradient descent on the regularised log loss."""
        mean, scale = x.mean(0), x.std(0) + 1e-2
        z = np.c_[(x - mean) / scale, np.ones(len(x))].astype(np.float32)
        w = ahead = np.zeros(z.shape[1], np.float32)
        vector = np.ones(z.shape[1], np.float32)
        for _ in range(20):
            vector = z.T @ (z @ vector)
            vector /= np.linalg.norm(vector) or 1
        rate = 1 / (0.25 * float(np.linalg.norm(z @ vector)) ** 2 * 1.1 / len(z) + ridge)
        for k in range(steps):
            slope = z.T @ (probability(z @ ahead) - y) / len(z) + ridge * ahead
            w, before = ahead - rate * slope, w
            ahead = w + k / (k + 3) * (w - before)
        return cls((w[:-1] / scale).astype(np.float32), float(w[-1] - (w[:-1] * mean / scale).sum()))


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@dataclass
class QualityModel:
    """Both views' classifiers and how their calibrated outputs combine."""

    views: tuple[Linear, Linear] | None
    calibration: tuple[Linear, Linear] | None
    combined: Linear | None
    metadata: tuple[str, ...]

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text view, metadata view and combined score of each document, 0 to 1."""
        if self.views is None:
            same = np.ones(len(text))
            return same, same, same
        parts = np.stack([c.logit(v.logit(x)[:, None]) for v, c, x in
                          zip(self.views, self.calibration, (text, metadata))], 1)
        return probability(parts[:, 0]), probability(parts[:, 1]), probability(self.combined.logit(parts))


def co_train(views: tuple[np.ndarray, np.ndarray], label: np.ndarray, metadata: tuple[str, ...],
             shares: tuple[float, float] = (1.0, 1.0)) -> QualityModel:
    """Fit both views; ``label`` is 0, 1 or -1 for unlabelled rows.

    ``shares`` says how much of the labels 0 and 1 was sampled; scores are
    calibrated to how common both are among all labels.
    """
    of_label = [np.flatnonzero(label == value) for value in (0, 1)]
    if min(map(len, of_label)) < LEAST_LABELS:
        return QualityModel(None, None, None, metadata)
    bad, good = (len(rows) / share for rows, share in zip(of_label, shares))
    good /= bad + good
    usual = float(np.log(shares[0] / shares[1]))
    known, aside = np.sort(np.concatenate(of_label)), np.sort(np.concatenate([rows[::4] for rows in of_label]))
    rows = np.setdiff1d(known, aside)
    open_rows = np.flatnonzero(label < 0)
    taught = [dict(zip(rows.tolist(), label[rows].tolist())) for _ in views]
    for step in range(ROUNDS + 1):
        fitted, calibrated = [], []
        for x, rows_of in zip(views, taught):
            at = np.fromiter(rows_of, np.int64)
            fitted.append(Linear.fit(x[at], np.fromiter(rows_of.values(), np.float32)))
            calibrated.append(Linear.fit(fitted[-1].logit(x[aside])[:, None], label[aside]))
            calibrated[-1].bias += usual
        if step == ROUNDS or not len(open_rows):
            break
        for k, other in ((0, 1), (1, 0)):
            p = probability(calibrated[k].logit(fitted[k].logit(views[k][open_rows])[:, None]))
            for value, sure in ((1, p), (0, 1 - p)):
                most = int(HANDED_SHARE * len(open_rows) * (good if value else 1 - good)) + 1
                best = np.argsort(-sure, kind="stable")[:most]
                taught[other].update({int(open_rows[i]): value for i in best if sure[i] >= SURE})
    parts = np.stack([c.logit(v.logit(x[aside])[:, None]) for v, c, x in zip(fitted, calibrated, views)], 1)
    combined = Linear.fit(parts, label[aside])
    combined.bias += usual
    return QualityModel(tuple(fitted), tuple(calibrated), combined, metadata)


def _views(batch: pa.RecordBatch, text: int, metadata: dict[str, int]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for low, high, data, offsets in text_groups(batch.column(text).cast(pa.large_string())):
        columns = {name: batch.column(k).slice(low, high - low) for name, k in metadata.items()}
        yield low, high, text_features(data, offsets), metadata_features(columns, high - low)


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", metadata: tuple[str, ...] = METADATA,
                        sampling: Sampling = Sampling()) -> QualityModel:
    """A model from documents labelled 1 (good) or 0, and as many unlabelled ones as ``sampling`` says.

    Labels enter the sample by a hash of their id, unlabelled rows by one of id
    and text; no more rows than ``sampling`` says are collected.  Good and bad labels share the
    sample evenly; if one kind is too rare for its half, all of it is taken and
    the other fills the rest.  Of several labels for one id the larger counts.
    Without enough labels of both kinds, every document has the score 1.
    """
    metadata = tuple(m for m in metadata if m in docs.columns)
    place = F.pmod(F.xxhash64(docs[id_col], docs[text_col].cast("string")), F.lit(1 << 30)) / (1 << 30)
    known = labels.where(labels[label_col].isNotNull()).groupBy(labels[id_col].alias("label_id")).agg(
        F.max(label_col).cast("int").alias("label"))
    bad, good = (n or 0 for n in known.agg(*(F.count_if(F.col("label") == k) for k in (0, 1))).first())
    half = sampling.labelled / 2
    shares = tuple(min(1.0, max(half, sampling.labelled - other) / max(n, 1)) for n, other in ((bad, good), (good, bad)))
    known = known.where(F.pmod(F.xxhash64("label_id"), F.lit(1 << 30)) / (1 << 30)
                        < F.when(F.col("label") == 0, shares[0]).otherwise(shares[1]))
    rest = sampling.unlabelled / max(docs.count(), 1)
    sample = (docs.select(docs[id_col].alias("row_id"), docs[text_col].cast("string").alias("text_view"),
                          place.alias("place"), *(docs[m] for m in metadata))
              .join(F.broadcast(known), F.col("row_id") == F.col("label_id"), "left")
              .where((F.col("place") < rest) | F.col("label").isNotNull())
              .select("row_id", F.coalesce("label", F.lit(-1)).alias("label"), "text_view", "place", *metadata))
    at = {m: 4 + k for k, m in enumerate(metadata)}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, text, other in _views(batch, 2, at):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), batch.column(1).slice(low, high - low),
                     pa.array([r.tobytes() for r in text], pa.binary()),
                     pa.array([r.tobytes() for r in other], pa.binary()), batch.column(3).slice(low, high - low)],
                    ["row_id", "label", "text_view", "other_view", "place"])

    kind = sample.schema["row_id"].dataType.simpleString()
    described = map_batches(sample, describe, f"row_id {kind}, label int, text_view binary, other_view binary, "
                                              "place double")
    rows = described.orderBy(F.col("label") < 0, "place").limit(sampling.labelled + sampling.unlabelled).collect()
    rows.sort(key=lambda r: (str(r.row_id), r.text_view))
    views = tuple(np.frombuffer(b"".join(r[k] for r in rows), np.float32).reshape(len(rows), -1) if rows
                  else np.zeros((0, 1), np.float32) for k in (2, 3))
    return co_train(views, np.array([r.label for r in rows], np.int64), metadata, shares)


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_score, metadata_score, score, kept`` of every row of ``docs``.

    Scores lie between 0 and 1, and documents from 0.5 on are kept.  Null
    counts as an empty text or as a metadata value of its own.
    """
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text_view"),
                         *(docs[m] for m in model.metadata))
    at = {m: 2 + k for k, m in enumerate(model.metadata)}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, text, other in _views(batch, 1, at):
                found = model.scores(text, other)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), *(pa.array(f.astype(np.float64)) for f in found),
                     pa.array(found[2] >= REJECT_BELOW)], ["doc_id", "text_score", "metadata_score", "score", "kept"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return map_batches(source, score, f"doc_id {kind}, text_score double, metadata_score double, score double, "
                                      "kept boolean")


def accepted(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model keeps, with all their columns."""
    text = docs.columns.index(text_col)
    at = {m: docs.columns.index(m) for m in model.metadata}

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = [model.scores(a, b)[2] for _, _, a, b in _views(batch, text, at)]
            yield batch.filter(pa.array(np.concatenate([*score, np.zeros(0)]) >= REJECT_BELOW))

    return map_batches(docs, keep, T.StructType(docs.schema.fields))
