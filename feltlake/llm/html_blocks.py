"""Parse HTML into a sequence of leaf text blocks, each linked to its ancestor elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())

_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small span "
    "strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "script style title template noscript iframe object svg canvas select textarea".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, roles and class or id tokens that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar "
    "header masthead topbar banner footer contentinfo copyright aside sidebar complementary widget "
    "notice alert cookie cookies consent dialog modal popup disclaimer "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo "
    "form button search login signup subscribe newsletter share social related "
    "comment comments reply replies discussion".split()
)
_CONTENT_NAMES = frozenset("article main content post entry story".split())
_NAME_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_PATTERN = re.compile(r"\b[0-9a-f]{6,}\b")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element. ``names`` holds its tag and its class, id, role and itemprop tokens."""

    tag: str
    names: frozenset[str]
    parent: Element | None
    unseen: bool = False

    @property
    def furniture_names(self) -> frozenset[str]:
        return self.names & _BOILERPLATE_NAMES

    @property
    def content_names(self) -> frozenset[str]:
        return self.names & _CONTENT_NAMES

    def lineage(self) -> Iterator[Element]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """The text between two block-level tags, with its count of link characters."""

    text: str
    link_chars: int
    element: Element


class Page(NamedTuple):
    """A parsed page: blocks in document order, and elements with parents before their children."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks, tolerating malformed markup and skipping hidden content."""
    parser = _BlockParser()
    # Treat marked sections as comments, as browsers do; the standard parser can fail on them.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._current = Element("", frozenset(), None)
        self.page = Page([], [self._current])
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._in_link, self._link_chars = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self._texts.append(" " if tag in ("br", "hr") else "")
            return
        element = _build_element(tag, dict(attrs))
        if tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in dict(attrs)
            if not (element.unseen or element.furniture_names or self._open_tags[tag]):
                return
        elif not element.unseen:
            self._in_link &= self._current.tag not in PARAGRAPH_TAGS
            tags_to_close = PARAGRAPH_TAGS.union(_IMPLICITLY_CLOSED_TAGS.get(tag, ()))
            while self._current.tag in tags_to_close:
                self._close_current()
        if not element.unseen:
            self.end_block()
        element.parent, element.unseen = (
            self._current,
            element.unseen or self._current.unseen,
        )
        self._current = element
        self._open_tags[tag] += 1
        self.page.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a" and tag in _INLINE_TAGS
        if self._open_tags[tag]:
            while self._close_current() != tag:
                pass
        elif tag not in _INLINE_TAGS and tag not in _VOID_TAGS:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._texts.append(data)
            self._link_chars += len(data.strip()) * self._in_link

    def end_block(self) -> None:
        if self._texts and not self._current.unseen:
            if text := " ".join("".join(self._texts).split()):
                link_chars = min(self._link_chars, len(text))
                self.page.blocks.append(Block(text, link_chars, self._current))
            self._texts, self._link_chars = [], 0

    def _close_current(self) -> str:
        self.end_block()
        tag, self._current = self._current.tag, self._current.parent
        self._open_tags[tag] -= 1
        return tag


def _build_element(tag: str, attributes: dict[str, str | None]) -> Element:
    names, is_hidden = {tag}, tag in _HIDDEN_TAGS
    if attributes and tag not in ("html", "body"):
        attr_text = " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
        )
        names.update(
            name.lower()
            for name in _NAME_PATTERN.findall(
                _GENERATED_NAME_PATTERN.sub("", attr_text)
            )
        )
        is_hidden |= "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
    return Element(tag, frozenset(names), None, is_hidden)
