"""Parse an HTML page into leaf blocks: the runs of visible text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements that delimit text blocks, and those whose content is not rendered as text.
_BLOCK_LEVEL_TAGS = HEADINGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup label legend li main menu nav ol p pre section
    summary table td th tr ul""".split()
)
_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)

# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "button": set(),
    "label": set(),
}

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Numbers this long can exceed Python's int conversion limit and are not valid code points.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{600,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element containing the page's blocks in the range ``[first, stop)``."""

    tag: str
    names: str
    parent: "Element | None"
    depth: int
    first: int
    stop: int = 0


class Block(NamedTuple):
    """A run of text with its non-link character count and innermost enclosing element."""

    text: str
    plain_chars: int
    element: Element

    @property
    def container(self) -> Element:
        """The enclosing element, or its parent if the element contains only this block."""
        is_only_block = self.element.stop - self.element.first == 1
        return (
            self.element.parent
            if is_only_block and self.element.parent
            else self.element
        )


class Page(NamedTuple):
    """A parsed page: its title, blocks in document order, and elements in pre-order."""

    title: str
    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, decoding character references and collapsing whitespace.

    A single ``<br>`` is whitespace and two in a row end a block. As in a browser, unmatched end
    tags are ignored, unclosed elements close with their parent, and truncated tags are dropped.
    """
    parser = _BlockParser()
    parser.feed(
        _OVERSIZED_CHAR_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BOM}")
        )
    )
    return parser.finish()


def _is_hiding_attribute(attribute: tuple[str, str | None]) -> bool:
    """Return whether the attribute hides its element.

    Hidden elements are flagged rather than dropped, since a script may reveal them.
    """
    name, value = attribute
    hidden_by_style = name == "style" and bool(_HIDING_STYLE.search(value or ""))
    return hidden_by_style or name == "hidden" or attribute == ("aria-hidden", "true")


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._title = ""
        self._blocks = []
        self._elements = [Element("body", "", None, 0, 0)]
        self._open = self._elements.copy()
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._after_break = False
        self._link_depth = self._hidden_depth = 0

    def finish(self) -> Page:
        """Close all open elements and return the parsed page.

        Avoids ``close``, which would emit an incomplete tag or comment as text.
        """
        self.feed("<hr>")
        while self._open:
            self._pop()
        return Page(" ".join(self._title.split()), self._blocks, self._elements)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, because the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _NON_RENDERED_TAGS or (
            self._hidden_depth and tag in _BLOCK_LEVEL_TAGS
        ):
            self._push(tag, "")
            self._hidden_depth = self._hidden_depth or len(self._open)
        elif tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop()
            names = [
                value for name, value in attrs if value and name in _NAMING_ATTRIBUTES
            ]
            self._push(
                tag, " ".join(names) + " hidden" * any(map(_is_hiding_attribute, attrs))
            )
        elif tag == "a" and any(name == "href" for name, _ in attrs):
            self._link_depth = len(self._open)
        elif tag in ("br", "hr") and not self._hidden_depth:
            if tag == "hr" or self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif self._open_tags[tag] > 0:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._hidden_depth:
            self._pieces.append(data)
            self._link_chars += len(data) if self._link_depth else 0
            self._after_break = self._after_break and data.isspace()
        elif self._open[-1].tag == "title":
            self._title = self._title or data

    def _push(self, tag: str, names: str) -> None:
        element = Element(
            tag, names, self._open[-1], len(self._open), len(self._blocks)
        )
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        if not self._hidden_depth:
            self._end_block()
        if len(self._open) == self._hidden_depth:
            self._hidden_depth = 0
        if len(self._open) == self._link_depth:
            self._link_depth = 0
        element = self._open.pop()
        element.stop = len(self._blocks)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self._blocks.append(
                Block(text, max(len(text) - self._link_chars, 0), self._open[-1])
            )
        self._pieces, self._link_chars = [], 0
