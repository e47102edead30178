"""Tokenizer files for Spark workers, and byte-level BPE by cached pieces.

Byte-level BPE first cuts a text into pieces (a word with the space before it,
a run of digits, of signs or of white space) and encodes each piece for
itself.  Pieces repeat, so here a NumPy pass finds and hashes the pieces of a
whole batch, and the library encodes only pieces that a worker hasn't met.
Tokenizers with other rules, and texts with characters whose class depends on
the library's Unicode version, go through the library whole.
"""

from __future__ import annotations

import base64
import json
import os
import unicodedata
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import regex

from trawlspark.llm.words import hash_spans

LETTER, NUMBER, SIGN, SPACE, UNSURE = range(5)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: How byte-level BPE cuts a text, for tokenizers that come as a list of ranks.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 400_000
SLOT_BITS = 20


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's file as bytes, small enough to travel with the tasks.

    Its ending names the library: ``.json`` tokenizers, ``.tiktoken`` tiktoken,
    ``.model`` sentencepiece.
    """

    name: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        with open(path, "rb") as file:
            return cls(os.path.basename(path), file.read())


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    out = np.full(0x110000, SIGN, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        found = "".join(regex.findall(pattern, every))
        out[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    unassigned = [ord(c) for c in every if unicodedata.category(c) == "Cn"]
    out[unassigned] = UNSURE
    return out


def piece_starts(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts between neighbouring offsets begin.

    ``points`` holds code points.  A piece is a run of one class; the last space
    of a run of white space belongs to the piece after it, and an English
    contraction after a word is a piece of its own.
    """
    kind = character_classes()[points]
    n = len(points)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    white, blank = kind == SPACE, points == 32
    start = edge[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    after_blank = np.zeros(n, bool)
    after_blank[1:] = blank[:-1] & ~white[1:] & ~edge[1:n]
    start &= ~after_blank
    last_white = white.copy()
    last_white[:-1] &= ~white[1:]
    last_white &= ~edge[1:]
    start |= last_white
    quotes = np.flatnonzero((points == 39) & start)
    if len(quotes):
        limit = offsets[np.searchsorted(offsets, quotes, "right")]
        for ending in CONTRACTIONS:
            size, here = len(ending) + 1, quotes[quotes + len(ending) < limit]
            for k, letter in enumerate(ending, 1):
                here = here[points[here + k] == ord(letter)]
            for k in range(1, size):
                start[here + k] = False
            here = here[here + size < n]
            start[here + size] = True
    return np.flatnonzero(start)


class Encoder:
    """A worker's tokenizer with its cache of encoded pieces."""

    def __init__(self, file: TokenizerFile, special_as_text: bool):
        self.special: list[str] = []
        self.by_piece = False
        self.forget()
        if file.name.endswith(".model"):
            import sentencepiece
            self.model = sentencepiece.SentencePieceProcessor(model_proto=file.content)
            self.encode = lambda texts: self.model.encode(texts, num_threads=1)
        elif file.name.endswith(".tiktoken"):
            import tiktoken
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.content.splitlines())}
            self.model = tiktoken.Encoding(file.name, pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})
            self.encode = lambda texts: [self.model.encode_ordinary(text) for text in texts]
            self.by_piece = True
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer
            text = file.content.decode()
            rules = json.loads(text)
            self.model = Tokenizer.from_str(text)
            self.model.no_truncation()
            self.model.no_padding()
            self.model.encode_special_tokens = special_as_text
            self.encode = lambda texts: [e.ids for e in self.model.encode_batch(texts, add_special_tokens=False)]
            self.special = [t["content"] for t in rules["added_tokens"] if not (t["special"] and special_as_text)]
            cut = rules["pre_tokenizer"] or {}
            self.by_piece = (rules["normalizer"] is None and cut.get("type") == "ByteLevel"
                             and cut.get("use_regex", True) and not cut.get("add_prefix_space", True))

    def forget(self) -> None:
        """Start with an empty cache: pieces by hash, and by slot for those that came first."""
        self.known: dict[int, int] = {}
        self.slot_key, self.slot_piece = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.int32)
        self.ids, self.begin, self.length = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def numbers(self, hashes: np.ndarray, text_of) -> np.ndarray:
        """Each piece's number in ``begin`` and ``length``; ``text_of(i)`` is the text of piece ``i``.

        Frequent pieces are found in their slots; the rest one by one.
        """
        if len(self.known) > CACHED_PIECES:
            self.forget()
        slot = hashes >> np.uint64(64 - SLOT_BITS)
        out = self.slot_piece[slot].astype(np.int64)
        place = np.flatnonzero(self.slot_key[slot] != hashes)
        if not len(place):
            return out
        rest, first, inverse = np.unique(hashes[place], return_index=True, return_inverse=True)
        keys = rest.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            found = self.encode([text_of(int(place[first[i]])) for i in new])
            self.known.update(zip([keys[i] for i in new], range(len(self.known), len(self.known) + len(new))))
            length = np.fromiter(map(len, found), np.int64, len(found))
            self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(length) - length])
            self.length = np.concatenate([self.length, length])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(length.sum()))])
            taken = rest[new]
            slot, number = taken >> np.uint64(64 - SLOT_BITS), np.array([self.known[keys[i]] for i in new])
            free = self.slot_key[slot] == 0
            self.slot_piece[slot[free]], self.slot_key[slot[free]] = number[free], taken[free]
        out[place] = np.array([self.known[key] for key in keys])[inverse]
        return out


@lru_cache(4)
def encoder(file: TokenizerFile, special_as_text: bool) -> Encoder:
    """The tokenizer of this worker process, loaded once."""
    return Encoder(file, special_as_text)


@dataclass
class Pieces:
    """Pieces of a group of texts: their hashes and how many each text has.

    ``whole`` lists the texts that the library must encode instead; they have
    no pieces here.
    """

    text: str
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    whole: list[int]

    def piece(self, i: int) -> str:
        return self.text[self.start[i]:self.end[i]]

    def document(self, i: int) -> str:
        return self.text[self.offsets[i]:self.offsets[i + 1]]


def cut_pieces(data: np.ndarray, offsets: np.ndarray, encode: Encoder) -> Pieces:
    """The pieces of the UTF-8 texts between neighbouring offsets."""
    text = data.tobytes().decode("utf-8")
    lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    offsets = lead[offsets]
    n = len(offsets) - 1
    if not encode.by_piece:
        none = np.zeros(0, np.int64)
        return Pieces(text, offsets, none, none, none.astype(np.uint64), np.zeros(n + 1, np.int64), list(range(n)))
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    start = piece_starts(points, offsets)
    end = np.append(start[1:], len(points))
    unsure = np.flatnonzero(character_classes()[points] == UNSURE)
    whole = set((np.searchsorted(offsets, unsure, "right") - 1).tolist())
    for special in encode.special:
        if special in text:
            whole |= {i for i in range(n) if special in text[offsets[i]:offsets[i + 1]]}
    first = np.searchsorted(start, offsets)
    if whole:
        keep = ~np.isin(np.repeat(np.arange(n), np.diff(first)), list(whole))
        start, end = start[keep], end[keep]
        first = np.searchsorted(start, offsets)
    return Pieces(text, offsets, start, end, hash_spans(points, start, end), first, sorted(whole))
