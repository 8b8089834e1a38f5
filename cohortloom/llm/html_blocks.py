"""A lenient, single-pass HTML parser that extracts text blocks and their containing elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that delimit a text block. All others are treated as inline and do not appear in tag paths.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre section select summary table tbody td tfoot th thead tr
    ul""".split()
)
# Elements whose content is not part of the page text.
SKIPPED_TAGS = "iframe noscript script style svg template textarea title".split()
# Open elements that each start tag implicitly closes, in addition to paragraphs.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

MARKUP_START = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)|(!--)|[!?/])")
TAG_PART = re.compile(r""">|=\s*(?:"[^"]*"|'[^']*')""")
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in SKIPPED_TAGS
}


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``parent`` is an index into ``Page.elements``."""

    tag: str
    attributes: dict[str, str]
    parent: int


class Block(NamedTuple):
    """The text between two block boundaries, with its element's index and the number of characters inside links."""

    text: str
    element: int
    link_chars: int


class Page:
    """A parsed page: its ``elements`` (root first, parents before children) and its ``blocks`` in document order.

    Character references are decoded and whitespace is collapsed. Missing or unmatched end tags and truncated input
    are tolerated.
    """

    def __init__(self, markup: str):
        self.elements = [Element("body", {}, -1)]
        self.blocks: list[Block] = []
        self._open, self._open_tags = [0], Counter()
        self._parts: list[str] = []
        self._in_link, self._link_chars = False, 0
        position = 0
        while start_match := MARKUP_START.search(markup, position):
            self._add_text(markup[position : start_match.start()])
            position = self._read_markup(markup, start_match)
        self._add_text(markup[position:])
        self._end_block()

    def _read_markup(self, markup: str, start_match: re.Match) -> int:
        """Process the tag or skip the comment at ``start_match``, and return the offset at which to resume parsing."""
        slash, name, comment = start_match.groups()
        if not name:
            terminator = "-->" if comment else ">"
            end = markup.find(terminator, start_match.start() + 2)
            return end + len(terminator) if end >= 0 else len(markup)
        end = next(
            (
                part
                for part in TAG_PART.finditer(markup, start_match.end())
                if part[0] == ">"
            ),
            None,
        )
        if end is None:
            return len(markup)
        tag = name.lower()
        attributes = markup[start_match.end() : end.start()]
        if (
            tag in SKIPPED_TAG_END_PATTERNS
            and not slash
            and not attributes.endswith("/")
        ):
            end_tag_match = SKIPPED_TAG_END_PATTERNS[tag].search(markup, end.end())
            return end_tag_match.start() if end_tag_match else len(markup)
        if tag == "a":
            self._in_link = not slash and "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in BLOCK_TAGS:
            self._end_block()
            if slash:
                self._close(tag)
            else:
                self._start(tag, attributes)
        return end.end()

    def _start(self, tag: str, attributes: str) -> None:
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        while (
            (current_tag := self.elements[self._open[-1]].tag) == "p"
            or current_tag in HEADINGS
            or current_tag in tags_to_close
        ):
            self._close(current_tag)
        parsed_attributes = {
            name: value.strip("\"'")
            for name, value in ATTRIBUTE.findall(attributes.lower())
        }
        self.elements.append(Element(tag, parsed_attributes, self._open[-1]))
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_depth, 0):
            self._open_tags[self.elements[self._open.pop()].tag] -= 1
        # Prevent an unclosed link from extending to the end of the page.
        self._in_link = self._in_link and (tag == "p" or tag in HEADINGS)

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            self._parts.append(html.unescape(raw_text))
            self._link_chars += self._in_link and len(self._parts[-1].strip())

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, self._open[-1], min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0
