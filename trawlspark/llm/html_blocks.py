"""Web pages as sequences of text blocks.

A block is the text between two tags that end a line on the page, such as
paragraphs, headings and list items; bold type or links don't end one.  Open
elements are tracked as browsers do for common mistakes: a new paragraph or list
item closes the one before it, end tags without a start are ignored, and a
drawing ends where an element of ordinary text begins.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag closes the last open element among these, unless it lies outside the given ones.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
#: Elements that end an unclosed drawing (SVG) around them, as the HTML standard lists them.
END_DRAWING = frozenset("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li "
                        "listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
CLOSES_P = ({"p"}, {"td", "th", "table", "button", "object"})

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Path:
    """An element with all elements around it, shared by everything inside it.

    Each element is its tag followed by the words of its class, id and role.
    """

    __slots__ = ("around", "element", "linked", "notes")

    def __init__(self, around: "Path | None", element: tuple[str, ...]):
        self.around, self.element = around, element
        self.linked = element[:1] == ("a",) or around is not None and around.linked
        self.notes: dict = {}

    @classmethod
    def of(cls, *elements: tuple[str, ...]) -> "Path":
        path = OUTSIDE
        for each in elements:
            path = cls(path, each)
        return path

    def noted(self, name: str, start, extend):
        """A value of this path, made by ``extend(value of the path around, element)`` and remembered."""
        chain, at = [], self
        while at.around is not None and name not in at.notes:
            chain.append(at)
            at = at.around
        value = at.notes[name] if name in at.notes else start
        for at in reversed(chain):
            value = at.notes[name] = extend(value, at.element)
        return value


OUTSIDE = Path(None, ())


@dataclass
class Block:
    """A block's text, the innermost element around it, and its share of linked text."""

    text: str
    path: Path
    linked: float


def element(name: str, rest: str) -> tuple[str, ...]:
    """An element's tag and the words that name its purpose."""
    if "=" not in rest:
        return (name,)
    words = " ".join("".join(m) for m in NAMES.findall(rest)).lower()
    return name, *(w for w in re.split(r"[\W_]+", words) if w)


class _Open:
    """The open elements of a page, outermost first."""

    def __init__(self) -> None:
        self.paths: list[Path] = []
        self.count: Counter = Counter()

    @property
    def innermost(self) -> Path:
        return self.paths[-1] if self.paths else OUTSIDE

    def add(self, name: str, rest: str) -> None:
        self.paths.append(Path(self.innermost, element(name, rest)))
        self.count[name] += 1

    def cut(self, at: int) -> None:
        """Close the element at a place and all inside it."""
        for path in self.paths[at:]:
            self.count[path.element[0]] -= 1
        del self.paths[at:]

    def close(self, names: set[str], within: set[str]) -> None:
        """Close the last open element of these names, unless it lies outside the given ones."""
        if not any(self.count[n] for n in names):
            return
        for at in range(len(self.paths) - 1, -1, -1):
            name = self.paths[at].element[0]
            if name in names:
                return self.cut(at)
            if name in within:
                return

    def end(self, name: str) -> None:
        """Close an element by its end tag; bold type and the like don't close what begins a line."""
        if not self.count[name]:
            return
        at = next(k for k in range(len(self.paths) - 1, -1, -1) if self.paths[k].element[0] == name)
        inside = [p.element for p in self.paths[at + 1:]]
        self.cut(at)
        if name in INLINE and any(e[0] not in INLINE for e in inside):
            for each in inside:
                self.paths.append(Path(self.innermost, each))
                self.count[each[0]] += 1


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order; scripts, styles, drawings, comments and empty blocks left out."""
    blocks: list[Block] = []
    open_, drawings = _Open(), 0
    parts: list[str] = []
    linked, path = 0, OUTSIDE

    def finish() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, path, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for found in MARKUP.finditer(html):
        text = found["text"]
        if text is not None:
            if drawings:
                continue
            if not parts or path is OUTSIDE:
                path = open_.innermost
            parts.append(text)
            if open_.innermost.linked:
                linked += len(text)
            continue
        if found["name"] is None:
            continue
        name = found["name"].lower()
        if name == "svg":
            drawings = max(0, drawings + (-1 if found["end"] else not found["rest"].endswith("/")))
            continue
        if drawings and name not in END_DRAWING:
            continue
        drawings = 0
        inline = name in INLINE
        if not inline:
            finish()
            path = OUTSIDE
        if found["end"]:
            open_.end(name)
        elif name in EMPTY:
            if name != "wbr":
                parts.append(" ")
        else:
            if not inline:
                open_.close(*CLOSES_P)
                open_.close(*CLOSES.get(name, (set(), set())))
            open_.add(name, found["rest"])
    finish()
    return blocks
