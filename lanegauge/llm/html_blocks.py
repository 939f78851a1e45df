"""Lenient HTML parser that builds a tree of block elements with text nodes as leaves."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements by how they render: block-level, void (no content), or not as page text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Unterminated markup matches to the end of the page, so no input is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|textarea|title)(?=[\s/>]) .*? (?:</(?P=raw)(?:[\s/][^>]*+)?>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Used to truncate long numeric character references: Python refuses to parse integers with
# thousands of digits, and eight digits are already outside the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Node:
    """A block element or, if ``tag`` is empty, the text between two block boundaries."""

    def __init__(
        self, tag: str, parent: Node | None, attributes: dict[str, str]
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.attributes = attributes
        self.children: list[Node] = []
        self.pieces: list[str] = []
        self.links = self.link_chars = 0
        if parent:
            parent.children.append(self)


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the block node that receives its text."""

    tag: str
    block: Node
    in_link: bool
    muted: bool


def parse_blocks(page: str) -> list[Node]:
    """Return nodes in document order, body first, omitting scripts, controls and hidden text."""
    builder, pos = _BlockTreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > pos:
            builder.text(page[pos : match.start()])
        pos = match.end()
        if match["closing"]:
            builder.end(match["tag"].lower())
        elif match["tag"]:
            builder.start(match["tag"].lower(), match["attributes"])
    builder.text(page[pos:])
    return builder.nodes


class _BlockTreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body", None, {})]
        self.stack = [_OpenElement("body", self.nodes[0], False, False)]
        self.open_tags: Counter[str] = Counter()
        self.run: Node | None = None
        self.after_line_break = self.link_is_new = False

    def text(self, data: str) -> None:
        top = self.stack[-1]
        if "&" in data:
            data = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", data))
        visible_chars = len(data.strip())
        if top.muted or not (visible_chars or self.run):
            return
        if not self.run:
            self.run = self._add("", {})
        self.run.pieces.append(data)
        if visible_chars:
            self.run.link_chars += visible_chars * top.in_link
            self.run.links += top.in_link and self.link_is_new
            self.after_line_break = self.link_is_new = False

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS:
            self._end_implied_by(tag)
            self.run = None
        if tag in _VOID_TAGS or (raw_attributes.endswith("/") and tag in _SKIPPED_TAGS):
            return
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        top = self.stack[-1]
        is_link = tag == "a" and "href" in attributes
        self.link_is_new |= is_link
        skip_text = top.muted or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        block = self._add(tag, attributes) if tag in _BLOCK_TAGS else top.block
        self.stack.append(_OpenElement(tag, block, top.in_link or is_link, skip_text))
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        """Close the innermost open element with this tag. Inline end tags never close a block."""
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.run = None
        closes_blocks = is_block or tag in _SKIPPED_TAGS
        while self.open_tags[tag] and (
            closes_blocks or self.stack[-1].tag not in _BLOCK_TAGS
        ):
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _end_implied_by(self, tag: str) -> None:
        current = self.stack[-1].block.tag
        if current == "p" or (
            current in HEADING_TAGS and (tag == "p" or tag in HEADING_TAGS)
        ):
            self.end(current)
        while (current := self.stack[-1].block.tag) in _IMPLIED_END_TAGS.get(tag, ()):
            self.end(current)

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        self.text(" ")
        if self.after_line_break:
            self.run = None
        self.after_line_break = True

    def _add(self, tag: str, attributes: dict[str, str]) -> Node:
        self.nodes.append(Node(tag, self.stack[-1].block, attributes))
        return self.nodes[-1]


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (
            "style" in attributes
            and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
        )
    )
