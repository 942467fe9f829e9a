"""Extract lines of visible text from web pages with a streaming HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Block elements start and end a line, void elements have no end tag, and non-text elements are not rendered as text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


class Line(NamedTuple):
    """The text between two block boundaries, its innermost ``block``, and the tag count since the previous line."""

    text: str
    block: str
    tags: int
    links: int
    link_characters: int

    @property
    def own_characters(self) -> int:
        return max(len(self.text) - self.link_characters, 0)


@dataclass(slots=True)
class Element:
    """An HTML element spanning lines ``start`` to ``stop`` (exclusive). ``names`` holds its class, id and role values."""

    tag: str
    block: str
    names: str
    is_hidden: bool
    start: int
    stop: int = 0


def parse_page(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and the elements that contain whole lines, in post-order (children first, root last)."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("�", html))
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    """Streaming parser that tracks a stack of open elements instead of building a DOM tree."""

    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.elements: list[Element] = []
        self._open = [Element("", "", "", False, 0)]
        self._open_counts = Counter([""])
        self._parts = []
        self._tags = 0
        self._links = 0
        self._link_characters = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            self._end("p")
            if self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open[-1].tag)
        self._tags += 1
        attr_map = dict(attrs)
        if tag == "br":
            self._parts.append(" ")
        elif tag not in _VOID_TAGS and (tag != "a" or "href" in attr_map):
            parent = self._open[-1]
            is_page_root = tag in ("html", "body")
            is_hidden = (
                tag in _NON_TEXT_TAGS
                or "hidden" in attr_map
                or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style") or ""))
            )
            names = (
                ""
                if is_page_root
                else " ".join(filter(None, map(attr_map.get, ("class", "id", "role"))))
            )
            block = tag if tag in _BLOCK_TAGS else parent.block
            self._open.append(
                Element(
                    tag,
                    block,
                    names,
                    (parent.is_hidden or is_hidden) and not is_page_root,
                    len(self.lines),
                )
            )
            self._open_counts[tag] += 1
            self._links += tag == "a" and not self._open[-1].is_hidden

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._end(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._parts.append(data)
            self._link_characters += len(data.strip()) if self._open_counts["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a bogus comment, as browsers do; the standard parser fails on unknown section types."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        self._end("")

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        remaining = self._open_counts[tag] - 1
        while self._open_counts[tag] > max(remaining, 0):
            element = self._open.pop()
            self._open_counts[element.tag] -= 1
            element.stop = len(self.lines)
            if element.stop > element.start:
                self.elements.append(element)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(
                    text,
                    self._open[-1].block,
                    self._tags,
                    self._links,
                    self._link_characters,
                )
            )
            self._tags, self._links, self._link_characters = 0, 0, 0
        self._parts = []
