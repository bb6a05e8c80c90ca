"""Lenient HTML parser that produces a tree of block elements and the text runs between their tags."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

# HTML tag names, grouped by parsing and layout behaviour.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Unterminated markup matches to the end of the page, which avoids rescanning the input.
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
           |({_RAW_TEXT_TAGS})(?=[\s/>])(?:[^>]*+(?<=["'\s]/)>|/>|.*?(?:</\1\s*>|\Z))
           |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           |[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
# A named anchor without an href is not a link, and is often left unclosed.
_NAMED_ANCHOR_PATTERN = re.compile(
    r"(?!.*href).*\b(?:name|id)\s*=", re.IGNORECASE | re.DOTALL
)


class Element:
    """An HTML element. ``block`` is the index of its nearest block ancestor or self; the root is its own ``parent``."""

    __slots__ = ("tag", "attributes", "parent", "block")

    def __init__(self, tag: str, attributes: str, parent: int, block: int) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.block = block


class Page:
    """A parsed page: its ``elements``, parents before children, and its text ``runs`` in document order.

    A run ends at a block tag or at two consecutive ``<br>`` tags. Each run is a list of
    ``(decoded_text, element_index, is_link)`` fragments.
    """

    def __init__(self, html: str) -> None:
        self.elements = [Element("", "", 0, 0)]
        self.runs: list[list[tuple[str, int, bool]]] = [[]]
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._after_break = self._anchor_links = False

        parts = _MARKUP_PATTERN.split(html)
        self._text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)

    def _text(self, text: str) -> None:
        self.runs[-1].append(
            (
                unescape(text),
                self._open[-1],
                self._anchor_links and self._open_tags["a"] > 0,
            )
        )
        self._after_break = self._after_break and text.isspace()

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or (tag == "br" and self._after_break):
            self._end_run()
        elif tag == "br":
            self._text(" ")
            self._after_break = True
        elif tag == "a":
            self._end("a")
            self._anchor_links = not _NAMED_ANCHOR_PATTERN.match(attributes)
        while is_block and (
            (open_tag := self._open_block()) == "p"
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._end(open_tag)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and not is_block and tag != "a"
        ):
            return
        parent, index = self._open[-1], len(self.elements)
        self.elements.append(
            Element(
                tag,
                attributes,
                parent,
                index if is_block else self.elements[parent].block,
            )
        )
        self._open.append(index)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        if tag in _BLOCK_TAGS:
            self._end_run()
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag = self.elements[self._open.pop()].tag
            self._open_tags[closed_tag] -= 1

    def _end_run(self) -> None:
        if self.runs[-1]:
            self.runs.append([])

    def _open_block(self) -> str:
        return self.elements[self.elements[self._open[-1]].block].tag
