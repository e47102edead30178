"""Main text of web pages by labelling their blocks.

A recurrent network reads a page's blocks from both ends.  For each block it
sees the elements around it and its words, both as hashed vectors, and decides
with the whole page in view whether the block belongs to the article.

It learns from a bounded sample of the pages that name their article, by HTML's
own elements or by usual class names.  Such names label the blocks inside them;
blocks without any aren't learned from.  If no page names its article, blocks
of plain sentences stand for it.  So that the network doesn't depend on the habits of a few
sites, it also sees the sampled pages rearranged: other names for the parts,
other parts around and inside the article, and parts without a telling name.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawlspark.llm.html_blocks import OUTSIDE, Block, Path, page_blocks
from trawlspark.llm.lstm import SequenceLabeller
from trawlspark.llm.tables import map_batches
from trawlspark.llm.words import per_text, split_words, text_groups

PATH_BUCKETS, WORD_BUCKETS = 288, 32
SAMPLE_PAGES, REARRANGED = 300, 2
#: Examples that the network needs at least; few pages are rearranged more often.
LEAST_EXAMPLES = 600
#: Words from which on an unlinked block reads like part of an article.
SENTENCE_WORDS = 8

#: Words in tags, classes and ids that name a part of a page.
ARTICLE = "article main content post entry story"
OTHER_PARTS = {
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs tabs",
    "header": "header masthead banner topbar",
    "footer": "footer copyright legal",
    "sidebar": "aside sidebar related widget recommended",
    "notice": "notice cookie cookies consent alert popup modal newsletter",
    "advert": "ad ads advert advertisement sponsored promo",
    "form": "form login search subscribe",
    "comments": "comments comment replies discussion",
}
OTHER = frozenset(" ".join(OTHER_PARTS.values()).split())
#: An element that may name an article, in a page's HTML.
NAMED_ARTICLE = (r"(?i)<(?:article|main)\b|\b(?:class|id|role)\s*=\s*(?:\"[^\">]*?|'[^'>]*?|[^\s>\"']*?)"
                 rf"(?<![a-z0-9])(?:{ARTICLE.replace(' ', '|')})(?![a-z0-9])")
TAGS = frozenset("article main nav header footer aside form".split())


@lru_cache(1 << 14)
def _places(element: tuple[str, ...]) -> list[int]:
    """Two places for each name of an element, so that no two names share both."""
    return [zlib.crc32(word.encode()) % (PATH_BUCKETS - 32) for name in element for word in (name, name + "/")]


def _with_names(around: np.ndarray, element: tuple[str, ...]) -> np.ndarray:
    """The hashed names of a path from those around its last element."""
    out = around.copy()
    out[_places(element)] = 1
    return out


NO_NAMES = np.zeros(PATH_BUCKETS - 32, np.float32)
NO_TAG = np.zeros(32, np.float32)


def path_vector(path: Path) -> np.ndarray:
    """Hashed names along a block's path; the innermost element's own tag counts apart."""
    tag = NO_TAG.copy()
    if path is not OUTSIDE:
        tag[zlib.crc32(path.element[0].encode()) % 32] = 1
    return np.concatenate([path.noted("names", NO_NAMES, _with_names), tag])


def block_features(pages: list[list[Block]]) -> list[np.ndarray]:
    """A row per block for each page."""
    blocks = [b for page in pages for b in page]
    if not blocks:
        return [np.zeros((0, PATH_BUCKETS + WORD_BUCKETS + 4), np.float32) for _ in pages]
    texts = [b.text.encode() for b in blocks]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    data = np.frombuffer(b"".join(texts), np.uint8)
    words = split_words(data, offsets)
    n = np.diff(words.first)
    bucket = (words.hash >> np.uint64(32)).astype(np.int64) % WORD_BUCKETS
    hashed = np.bincount(words.text * WORD_BUCKETS + bucket, minlength=len(texts) * WORD_BUCKETS).reshape(len(texts), -1)
    stops = per_text(np.isin(data, list(b".!?;:,")), offsets)
    shape = np.stack([np.log1p(n) / 4, np.array([b.linked for b in blocks]), stops / np.maximum(n, 1), n < 4], 1)
    rows = np.concatenate([np.stack([path_vector(b.path) for b in blocks]),
                           np.sqrt(hashed / np.maximum(n, 1)[:, None]) / 2, shape], 1).astype(np.float32)
    return np.split(rows, np.cumsum([len(page) for page in pages])[:-1])


def _own_label(around: int | None, element: tuple[str, ...]) -> int | None:
    names = set(element)
    return 0 if names & OTHER else 1 if names & set(ARTICLE.split()) else around


def named_label(path: Path) -> int | None:
    """1 if the innermost telling name around a block says article, 0 if another part, None if none tells."""
    return path.noted("label", None, _own_label)


def likely_label(block: Block) -> int | None:
    """A label for a block of a page that doesn't name its article: 1 for sentences, 0 for links and other parts."""
    if named_label(block.path) == 0 or block.linked > 0.5:
        return 0
    return 1 if len(block.text.split()) >= SENTENCE_WORDS else None


def _named_part(names: str, rng: np.random.Generator) -> tuple[str, ...]:
    """An element for a part of a page, under one of its usual names."""
    name = str(rng.choice(names.split()))
    return (name,) if name in TAGS and rng.random() < 0.7 else (str(rng.choice(["div", "section", "ul"])), name)


def rearranged(page: list[Block], label: list[int | None],
               rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """A page with the same article in another setting, and its labels."""
    frame = (("html",), ("body",), *((("div",),) if rng.random() < 0.5 else ()))
    around = frame + (_named_part(ARTICLE, rng),)
    inner = [b for b, y in zip(page, label) if y == 1]
    if rng.random() < 0.4:  # long lists, tables and verse: many short blocks in a row
        place, line = int(rng.integers(0, len(inner) + 1)), min(inner, key=lambda b: len(b.text))
        text = " ".join(line.text.split()[:int(rng.integers(1, 8))])
        inner[place:place] = [Block(text, line.path, 0.0)] * int(rng.integers(4, 25))
    spare = [b for b, y in zip(page, label) if y == 0] or page
    out = [(Block(b.text, Path.of(*around, *([b.path.element] if b.path is not OUTSIDE else [])), b.linked), 1) for b in inner]
    for part in rng.choice(list(OTHER_PARTS), rng.integers(2, 7)):
        place = int(rng.choice([0, len(out), rng.integers(0, len(out) + 1)], p=[0.4, 0.4, 0.2]))
        inside = 0 < place < len(out) and out[place - 1][1] == out[place][1] == 1
        unnamed = not inside and part in ("menu", "sidebar") and rng.random() < 0.15
        path = (around if inside else frame) + ((("div",),) if unnamed else (_named_part(OTHER_PARTS[part], rng),))
        links = part in ("menu", "sidebar", "footer") and rng.random() < 0.8 or unnamed
        leaf = (("li",), ("a",)) if links else ((str(rng.choice(["p", "div", "span", "h3", "label"])),),)[0:1]
        texts = rng.choice([b.text for b in (page if part == "comments" else spare)], rng.integers(1, 7))
        out[place:place] = [(Block(str(t), Path.of(*path, *leaf), float(links)), 0) for t in texts]
    return [b for b, _ in out], np.array([y for _, y in out], np.float32)


def train_labeller(pages: list[list[Block]], seed: int = 11) -> SequenceLabeller | None:
    """Fit the network to sampled pages that name their article, or else to those with sentences.

    None if no page has either.
    """
    rng = np.random.default_rng(seed)
    named = [(p, [named_label(b.path) for b in p]) for p in pages]
    named = [(p, y) for p, y in named if 1 in y]
    if not named:
        named = [(p, y) for p, y in ((p, [likely_label(b) for b in p]) for p in pages) if 1 in y]
    if not named:
        return None
    examples = [(p, np.array(y, np.float32)) for p, y in named]  # None becomes NaN
    times = max(REARRANGED, LEAST_EXAMPLES // len(named))
    examples += [rearranged(p, y, rng) for p, y in named for _ in range(times)]
    rows = block_features([p for p, _ in examples])
    for page in rows:  # without their words now and then, blocks aren't learned by heart
        page[rng.random(len(page)) < 0.6, PATH_BUCKETS:PATH_BUCKETS + WORD_BUCKETS] = 0
    return SequenceLabeller.train(rows, [y for _, y in examples])


def main_text(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """``pages`` with the columns ``text`` and ``n_chars`` in place of the page's HTML.

    ``text`` holds the article's blocks in page order, one per line, with
    character references decoded and white space reduced to single spaces;
    ``n_chars`` is its length in characters.  A null or empty page, and one
    without an article, has an empty text.  Repeated rows stay, and an empty
    table gives no rows.  Other columns stay as they are, except that ``text``
    and ``n_chars`` replace columns of the same names.
    """
    place = F.pmod(F.xxhash64(pages[html_col]), F.lit(1 << 30)) / (1 << 30)
    names = F.coalesce(pages[html_col].cast("string").rlike(NAMED_ARTICLE), F.lit(False))
    total, named = pages.agg(F.count(F.lit(1)), F.count_if(names)).first()
    usable = names if named else pages[html_col].isNotNull()
    sample = pages.where(usable & (place < sample_pages / max(named or total, 1))).select(html_col)
    model = train_labeller([page_blocks(r[0]) for r in sorted(sample.limit(2 * sample_pages).collect())])
    shared = pages.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    page = "html"
    while page in {c.lower() for c in kept}:
        page += "_"
    source = pages.select(pages[html_col].cast("string").alias(page), *(pages[c] for c in kept))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for _, _, data, offsets in text_groups(batch.column(0)):
                whole = data.tobytes()
                found = [page_blocks(whole[a:b].decode()) for a, b in zip(offsets[:-1], offsets[1:])]
                if shared.value is None:  # nothing but short blocks in the whole table
                    texts += ["\n".join(b.text for b in blocks if likely_label(b) != 0) for blocks in found]
                    continue
                for blocks, p in zip(found, shared.value.probabilities(block_features(found))):
                    texts.append("\n".join(b.text for b, x in zip(blocks, p) if x >= 0.5))
            text = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], text, pc.utf8_length(text).cast(pa.int64())],
                                             [*batch.schema.names[1:], "text", "n_chars"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[1:])
    return map_batches(source, extract, f"{fields + ', ' if fields else ''}text string, n_chars long")
