"""Parse a web page into a tree of block elements and their text blocks.

An element is identified by its path: a hash of the host and of the tags and classes from the root down to it.
Elements with the same path map to a single node in the site's style tree.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold body text, as opposed to layout elements.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th tr".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = frozenset(
    "address article center details div dl fieldset figure hgroup main ol section summary table ul".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords in a class, id or role that mark an element as boilerplate rather than article content.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
_STATE_CLASS_PATTERN = re.compile(r"(has|with|no|is|tag|category)[-_]")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
_NUMERIC_SUFFIX_PATTERN = re.compile(r"(?<=[-_])\d+$")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def hash_text(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


@dataclass
class Node:
    """All elements of a page that share a path. ``parent`` is the parent node's index, or -1 for the root."""

    path: int
    parent: int
    tag: str
    is_furniture: bool = False
    is_classed: bool = False


class TextBlock(NamedTuple):
    path: int
    text: str
    link_chars: int


@dataclass
class _Element:
    tag: str
    node: int
    bare_children: int = 0


@dataclass
class PageTree:
    """A page's nodes, with parents before children, and its text blocks in document order."""

    nodes: list[Node]
    blocks: list[TextBlock] = field(default_factory=list)

    @property
    def layout(self) -> int:
        """Return a layout fingerprint shared by pages with the same nodes."""
        return hash_text(str([node.path for node in self.nodes]))


def parse_page(host: str, html: str) -> PageTree:
    """Parse HTML leniently, like a browser: unmatched end tags are ignored and missing ones are inferred."""
    builder = _TreeBuilder(host)
    builder.feed(html)
    builder.close()
    builder.end_block()
    return builder.tree


class _TreeBuilder(HTMLParser):
    def __init__(self, host: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tree = PageTree([Node(hash_text(host), -1, "body")])
        self._places: dict[tuple[int, str], int] = {}
        self._open = [_Element("body", 0)]
        self._open_tags: Counter[str] = Counter()
        self._unseen: list[str] = []
        self._texts: list[str] = []
        self._in_link, self._link_chars = False, 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._texts.append(data)
            self._link_chars += len(data) * self._in_link

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if (
            self._unseen
            or tag in IGNORED_TAGS
            or attributes
            and tag not in ("html", "body")
            and _is_hidden(attributes)
        ):
            if tag not in VOID_TAGS:
                self._unseen.append(tag)
        elif tag in BLOCK_TAGS:
            self.end_block()
            tags_to_close = IMPLIED_END_TAGS.get(tag, "").split()
            while (
                (current_tag := self._open[-1].tag) == "p"
                or current_tag in HEADING_TAGS
                or current_tag in tags_to_close
            ):
                self._open_tags[self._open.pop().tag] -= 1
            self._open.append(_Element(tag, self._node(tag, attributes)))
            self._open_tags[tag] += 1
        elif tag == "a":
            self._in_link = "href" in attributes
        elif tag in ("br", "hr"):
            self._texts.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unseen:
            while self._unseen.pop() != tag:
                pass
        elif self._open_tags[tag]:
            self._unseen.clear()
            self.end_block()
            self._in_link = False
            while (current_tag := self._open.pop().tag) != tag:
                self._open_tags[current_tag] -= 1
            self._open_tags[tag] -= 1
        elif tag == "a":
            self._in_link = False
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                path = self.tree.nodes[self._open[-1].node].path
                self.tree.blocks.append(
                    TextBlock(path, text, min(self._link_chars, len(text)))
                )
            self._texts, self._link_chars = [], 0

    def _node(self, tag: str, attributes: dict[str, str]) -> int:
        """Return the node index for the element being opened, creating the node if needed."""
        parent = self._open[-1]
        names = _extract_stable_names(attributes) if attributes else ""
        label = f"{tag} {names}"
        if not names and tag in ("div", "table", "td"):
            # Unnamed siblings can only be distinguished by position.
            parent.bare_children += 1
            label += str(parent.bare_children)
        nodes = self.tree.nodes
        index = self._places.setdefault((parent.node, label), len(nodes))
        if index == len(nodes):
            boilerplate_markers = BOILERPLATE_KEYWORDS.intersection(
                map(str.lower, _NAME_TOKEN_PATTERN.findall(names))
            ) | BOILERPLATE_TAGS & {tag}
            nodes.append(
                Node(
                    hash_text(label, nodes[parent.node].path),
                    parent.node,
                    tag,
                    bool(boilerplate_markers),
                    bool(names),
                )
            )
        return index


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _extract_stable_names(attributes: dict[str, str]) -> str:
    """Return an element's classes, id and role, excluding the parts that vary between pages."""
    classes = [
        _NUMERIC_SUFFIX_PATTERN.sub("", name) if name[-3:].isdigit() else name
        for name in sorted(attributes.get("class", "").split())
        if not _STATE_CLASS_PATTERN.match(name)
    ]
    return " ".join(
        [
            *classes,
            _NUMERIC_SUFFIX_PATTERN.sub("", attributes.get("id", "")),
            attributes.get("role", ""),
        ]
    ).strip()
