"""Fault-tolerant HTML parser that builds the block structure of a web page."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Block-level elements, which start a new text block. Custom elements also start one.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul
    """.split())
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not body text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Raw text elements, whose content is not parsed as markup, mapped to their end tag patterns.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*>?
      | <(?P<closing>/)?(?P<tag>[A-Za-z][^\s/>]*)
         (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{20,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `block` is itself if block-level, otherwise its nearest block ancestor."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None = field(repr=False)
    block: Element = field(init=False, repr=False)
    hidden: bool = False
    in_link: bool = False


@dataclass(slots=True)
class Paragraph:
    """The text between two block boundaries, stored as (text, element) pairs."""

    block: Element
    parts: list[tuple[str, Element]]


@dataclass
class Page:
    """Elements and paragraphs in document order. The first element is the root."""

    elements: list[Element]
    paragraphs: list[Paragraph]
    title: str = ""

    def add_up(self, *counters: Counter[Element]) -> None:
        """Roll up counts in place so that each element's count includes its descendants."""
        for counts in counters:
            for element in reversed(self.elements[1:] if counts else []):
                if element in counts:
                    counts[element.parent] += counts[element]


def parse_page(html: str) -> Page:
    """Parse a page, decoding character references and skipping text a browser would not render.

    Runs in linear time, which `html.parser` does not guarantee for malformed markup.
    """
    builder, pos = _PageBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        tag = (markup["tag"] or "").lower()
        pos = markup.end()
        if markup["closing"]:
            builder.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not markup[0].endswith("/>"):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            if tag == "title" and not builder.page.title:
                builder.page.title = " ".join(
                    _decode_entities(html[markup.end() : pos]).split()
                )
        elif tag:
            builder.start(tag, _parse_attributes(markup["attributes"]))
            if tag not in _BLOCK_TAGS and tag != "a" and markup[0].endswith("/>"):
                builder.end(tag)
    builder.add_text(html[pos:])
    return builder.page


def _decode_entities(text: str) -> str:
    return unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)
    }


class _PageBuilder:
    def __init__(self) -> None:
        root = Element("body", {}, None)
        root.block = root
        self.page = Page([root], [])
        self._current = root
        self._open: Counter[str] = Counter()
        self._paragraph: Paragraph | None = None

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("br", "hr"):
            self._paragraph = None
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        is_block = tag in _BLOCK_TAGS or ("-" in tag and self._current.block.tag != "p")
        if is_block:
            self._paragraph = None
            while (
                block := self._current.block
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(block.tag)
        elif tag == "a":
            self.end("a")

        parent = self._current
        element = Element(tag, attributes, parent)
        element.block = element if is_block else parent.block
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.hidden = (
            parent.hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        )
        self.page.elements.append(element)
        self._current = element
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._paragraph = None
        closes_blocks = tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS or "-" in tag
        while self._open[tag]:
            element = self._current
            if element.block is element:
                if not closes_blocks:
                    return
                self._paragraph = None
            self._current = element.parent
            self._open[element.tag] -= 1
            if element.tag == tag:
                return

    def add_text(self, data: str) -> None:
        if not data or self._current.hidden:
            return
        data = _decode_entities(data)
        if self._paragraph is None:
            if data.isspace():
                return
            self._paragraph = Paragraph(self._current.block, [])
            self.page.paragraphs.append(self._paragraph)
        self._paragraph.parts.append((data, self._current))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )
