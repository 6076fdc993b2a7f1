"""Parse an HTML page into leaf blocks: runs of text uninterrupted by block-level tags.

Tolerates unclosed, unmatched and truncated tags. Runtime is linear in page size at any depth.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from html import unescape
from typing import NamedTuple

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main
    menu nav ol option p pre search section select summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Elements whose content is not visible page text.
_INVISIBLE_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style svg template textarea title".split()
}

# Maps a start tag to the tags it implicitly closes when they are the innermost open block.
_IMPLICITLY_CLOSED_TAGS = defaultdict(
    lambda: {"p"},
    li={"p", "li"},
    option={"option"},
    tr={"p", "td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
)

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!(?=--).*?(?:-->|\Z)|<[!?/][^>]*>?",
    re.DOTALL,
)


class Element(NamedTuple):
    """An HTML element, indexed in document order so that parents precede their children."""

    tag: str
    attributes: str
    parent: int
    innermost_block: int
    in_link: bool


class Block(NamedTuple):
    """Decoded, whitespace-normalized text and the innermost element that contains all of it."""

    text: str
    element: int
    link_share: float


class Page:
    """A parsed HTML page with its `title`, `elements` and `blocks`."""

    def __init__(self, html: str) -> None:
        self.title = ""
        self.elements = [Element("html", "", 0, 0, False)]
        self.blocks: list[Block] = []
        self._open = [0]
        self._open_by_tag: dict[str, list[int]] = defaultdict(list)
        self._start_block()
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end_tag(tag)
            elif tag in _INVISIBLE_TAG_END_PATTERNS:
                position = self._skip(html, position, tag, attributes)
            elif tag:
                self._start_tag(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _skip(self, html: str, position: int, tag: str, attributes: str) -> int:
        if attributes.endswith("/"):
            return position
        end_match = _INVISIBLE_TAG_END_PATTERNS[tag].search(html, position)
        if tag == "title":
            self.title = " ".join(
                _decode_entities(html[position : end_match.start()]).split()
            )
        return end_match.end()

    def _start_tag(self, tag: str, attributes: str) -> None:
        elements = self.elements
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while (
                elements[block_index := elements[self._open[-1]].innermost_block].tag
                in _IMPLICITLY_CLOSED_TAGS[tag]
            ):
                self._close(block_index)
        elif tag == "br":
            self._line_break()
        elif tag == "a":
            self._end_tag("a")
        if tag not in _VOID_TAGS:
            index = len(elements)
            parent = elements[self._open[-1]]
            in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
            block_index = index if is_block else parent.innermost_block
            elements.append(
                Element(tag, attributes, self._open[-1], block_index, in_link)
            )
            self._open.append(index)
            self._open_by_tag[tag].append(index)

    def _end_tag(self, tag: str) -> None:
        """Close the matching element, unless it is inline and still contains an open block."""
        candidates = self._open_by_tag[tag]
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif (
            candidates
            and candidates[-1] < self.elements[self._open[-1]].innermost_block
        ):
            return
        if candidates:
            self._close(candidates[-1])

    def _close(self, index: int) -> None:
        while self._open[-1] >= index:
            self._open_by_tag[self.elements[self._open.pop()].tag].pop()

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _add_text(self, raw_text: str) -> None:
        text = _decode_entities(raw_text)
        self._parts.append(text)
        if size := len(text.strip()):
            if self._holder is None:
                self._holder = self._open[-1]
            while not self._is_open(self._holder):
                self._holder = self.elements[self._holder].parent
            self._size += size
            self._linked += size * self.elements[self._open[-1]].in_link
            self._after_break = False

    def _is_open(self, index: int) -> bool:
        return self._open[bisect_right(self._open, index) - 1] == index

    def _start_block(self) -> None:
        self._parts: list[str] = []
        self._holder: int | None = None
        self._size = self._linked = 0
        self._after_break = False

    def _end_block(self) -> None:
        if self._size:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(Block(text, self._holder, self._linked / self._size))
            self._start_block()


def _decode_entities(raw_text: str) -> str:
    """Decode HTML entities, truncating decimal ones: `unescape` fails on thousands of digits."""
    if "&#" in raw_text:
        raw_text = re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw_text)
    return unescape(raw_text)
