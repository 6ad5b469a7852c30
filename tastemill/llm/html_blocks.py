"""Parses an HTML page into visible text blocks, each with its DOM path."""

import re
from collections import defaultdict
from functools import reduce
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories: block-level, void (no end tag) and invisible (content is not rendered as text).
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th"
    " thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open blocks it implicitly closes. Any block-level tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"td", "th", "tr"},
}
IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    HEADINGS, HEADINGS
)

NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """A DOM element with its class, id and role tokens. ``block`` is the nearest block-level ancestor or self."""

    __slots__ = ("tag", "names", "parent", "depth", "block", "unseen")

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "Element | None"
    ):
        raw_names = (
            " ".join(attributes.get(name) or "" for name in NAMING_ATTRIBUTES)
            if attributes
            else ""
        )
        hidden = attributes and (
            "hidden" in attributes or HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        self.tag = tag
        self.names = (
            tuple(map(str.lower, NAME_WORD.findall(raw_names))) if raw_names else ()
        )
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.block = (
            parent.block
            if parent and tag not in BLOCK_TAGS and tag not in INVISIBLE_TAGS
            else self
        )
        self.unseen = bool(parent and parent.unseen or hidden) or tag in INVISIBLE_TAGS


class Block(NamedTuple):
    """A leaf block: its text, the innermost element enclosing all of it, and its link character count."""

    text: str
    element: Element
    link_chars: int


def split_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, with entities decoded and whitespace collapsed. Accepts any string."""
    parser = _BlockParser()
    # HTMLParser fails on character references with thousands of digits and, in some versions, on marked sections.
    parser.feed(LONG_CHAR_REFERENCE.sub(r"&#\1", html).replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.blocks


def common_ancestor(one: Element, other: Element) -> Element:
    """Return the lowest common ancestor of two elements, which may be one of the elements itself."""
    while one is not other:
        one, other = (
            (one.parent, other) if one.depth > other.depth else (one, other.parent)
        )
    return one


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._current = Element("", {}, None)
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._pieces: list[str] = []
        self._holders: list[Element] = []
        self._link_chars = 0
        self._in_link = False

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in BLOCK_TAGS:
            while (
                block := self._current.block
            ).tag == "p" or block.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_through(block)
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attributes)
        if tag not in VOID_TAGS:
            self._current = Element(tag, dict(attributes), self._current)
            self._open[tag].append(self._current)

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in BLOCK_TAGS:
            self.end_block()
        if open_elements := self._open[tag]:
            # A misnested inline end tag must not close blocks opened after its start tag.
            if (
                tag in BLOCK_TAGS
                or open_elements[-1].unseen
                or open_elements[-1].block is self._current.block
            ):
                self._close_through(open_elements[-1])

    def handle_data(self, data: str) -> None:
        if self._current.unseen:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._holders.append(self._current)
            if self._in_link and self._open["a"]:
                self._link_chars += len(data)

    def end_block(self) -> None:
        """Flush the buffered text as a new block, discarding it if it is blank."""
        if self._holders and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(
                    text,
                    reduce(common_ancestor, self._holders),
                    min(self._link_chars, len(text)),
                )
            )
        self._pieces, self._holders, self._link_chars = [], [], 0

    def _close_through(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent
