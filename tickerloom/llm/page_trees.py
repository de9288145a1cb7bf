"""Parses a page's HTML into nested containers and text blocks, for merging into a site style tree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

from tickerloom.functions.markup import shorten_numeric_entities

# HTML element categories: void elements, elements not rendered as text, text flow within a container, and containers.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "script style title template noscript iframe svg object select textarea button".split()
)
_FLOW_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup hr pre blockquote address ul ol li dl dt dd figure figcaption summary "
    "table caption thead tbody tfoot tr td th".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main nav aside header footer form menu dialog details fieldset center".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Tags, ARIA roles and class name keywords that mark an element as boilerplate.
_NOISE_TAGS = frozenset("nav aside footer menu dialog".split())
_NOISE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo".split()
)
_NOISE_WORDS = _ADVERT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination masthead footer sidebar banner notice cookie cookies "
    "consent popup modal newsletter subscribe share social related comment comments replies".split()
)
# Class names such as "has-sidebar" describe an element's contents, not the element itself.
_DESCRIPTIVE_CLASS_PREFIX = re.compile(r"(has|with|no|tag|category)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

TEXT_NODE = "#text"


@dataclass
class Node:
    """A container element or, if the tag is ``TEXT_NODE``, all text directly inside one.

    ``key`` is a hash of the path from the site's root, so nodes from different pages are merged on equal keys.
    ``style`` lists the labels of the node's child containers or the tags of its text blocks, in document order.
    """

    parent: int
    key: int
    tag: str
    is_content: bool = False
    is_noise: bool = False
    is_header: bool = False
    style: list[str] = field(default_factory=list)


class Block(NamedTuple):
    """A text block (paragraph, heading, etc.), with the index of its ``TEXT_NODE`` and its link character count."""

    node: int
    text: str
    link_chars: int


class Page(NamedTuple):
    """A parsed page: its nodes, with parents before children, and its text blocks in document order."""

    nodes: list[Node]
    blocks: list[Block]

    def eligible(self) -> list[bool]:
        """Return whether each node may contain article text, based on the markup.

        Excludes nodes marked as noise and, if the page marks its main content, everything outside it. A form or
        misleadingly named element that wraps the content and its headline is not noise, nor is the content's own header.
        """
        nodes = self.nodes
        has_headline = [False] * len(nodes)
        wraps_content = [False] * len(nodes)
        for index in range(len(nodes) - 1, 0, -1):
            node = nodes[index]
            has_headline[node.parent] |= has_headline[index] or (
                node.tag == TEXT_NODE and "h1" in node.style
            )
            wraps_content[index] |= node.tag == "main" or (
                node.is_content and has_headline[index]
            )
            wraps_content[node.parent] |= wraps_content[index]
        in_noise, in_content = [False], [False]
        for index, node in enumerate(nodes[1:], 1):
            marked_as_noise = node.is_noise or (
                node.is_header and not (in_content[node.parent] and has_headline[index])
            )
            in_noise.append(
                in_noise[node.parent]
                or node.tag in _NOISE_TAGS
                or (marked_as_noise and not wraps_content[index])
            )
            in_content.append(in_content[node.parent] or node.is_content)
        has_content = any(
            in_content[block.node] and not in_noise[block.node] for block in self.blocks
        )
        return [
            not is_noise and (is_content or not has_content)
            for is_noise, is_content in zip(in_noise, in_content)
        ]


def parse_page(html: str, host: str) -> Page:
    """Parse any text as HTML. Unclosed elements are closed with their parent, and unmatched end tags are ignored."""
    builder = _PageBuilder(host)
    builder.feed(shorten_numeric_entities(html))
    builder.close()
    return Page(builder.nodes, builder.blocks)


def signed_hash(text: str, seed: int = 0) -> int:
    """Return a hash that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


class _OpenElement(NamedTuple):
    tag: str
    block_tag: str
    node: int
    hidden: bool


class _PageBuilder(HTMLParser):
    def __init__(self, host: str) -> None:
        super().__init__()
        self.nodes = [Node(-1, signed_hash(host), "body")]
        self.blocks = []
        self._stack = [_OpenElement("", "", 0, False)]
        self._open = Counter()
        self._children: dict[tuple[int, str], int] = {}
        self._namesakes: Counter[tuple[int, str]] = Counter()
        self._pending, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _FLOW_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self.handle_endtag("p")
            while self._stack[-1].block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._stack[-1].block_tag)
            self._end_block()
        if tag == "br":
            self._pending.append(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self._stack[-1]
        attributes = {
            name: (value or "").lower() for name, value in attrs if name != "href"
        }
        names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
        words = {
            word
            for name in names
            if not _DESCRIPTIVE_CLASS_PREFIX.match(name)
            for word in re.split("[^a-z]+", name)
        }
        hidden = (
            parent.hidden
            or tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        node_index = parent.node
        if not is_block:
            hidden = hidden or words & _ADVERT_WORDS
        elif not hidden and (
            tag in _CONTAINER_TAGS or "class" in attributes or "role" in attributes
        ):
            node_index = self._add_container(tag, names, words, attributes)
        self._stack.append(
            _OpenElement(
                tag, tag if is_block else parent.block_tag, node_index, bool(hidden)
            )
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag]:
            return
        # The end tag of a misnested inline element, opened before the current block, must not close the block.
        if (
            tag not in _FLOW_TAGS
            and tag not in _CONTAINER_TAGS
            and not self._stack[-1].hidden
            and tag != "a"
        ):
            if self._stack[-1].tag != tag:
                return
        while True:
            if self._stack[-1].tag == self._stack[-1].block_tag:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._pending.append(data)
            self._link_chars += len(data.strip()) if self._open["a"] else 0

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...]>`` as browsers do; the standard library parser fails on unknown sections."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # Do not emit a truncated tag or comment at the end of the page as text.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self._end_block()

    def _add_container(
        self, tag: str, names: list[str], words: set[str], attributes: dict[str, str]
    ) -> int:
        parent = self._stack[-1].node
        role = attributes.get("role")
        label = ".".join([tag, *sorted({re.sub("[0-9]+", "", name) for name in names})])
        self.nodes[parent].style.append(label)
        self._namesakes[parent, label] += tag in _CONTAINER_TAGS
        node_index = self._child(
            parent, f"{label} {self._namesakes[parent, label]}", tag
        )
        node = self.nodes[node_index]
        node.is_content = (
            tag in ("article", "main")
            or role == "main"
            or attributes.get("itemprop") == "articlebody"
        )
        # By HTML convention, a nested article is a user comment.
        is_comment = tag == "article" and self._open["article"] > 0
        node.is_noise = (
            tag == "form"
            or is_comment
            or role in _NOISE_ROLES
            or not words.isdisjoint(_NOISE_WORDS)
        )
        node.is_header = tag == "header" or "header" in words
        return node_index

    def _child(self, parent: int, label: str, tag: str) -> int:
        node_index = self._children.setdefault((parent, label), len(self.nodes))
        if node_index == len(self.nodes):
            self.nodes.append(
                Node(parent, signed_hash(label, self.nodes[parent].key), tag)
            )
        return node_index

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            node_index = self._child(self._stack[-1].node, TEXT_NODE, TEXT_NODE)
            self.nodes[node_index].style.append(self._stack[-1].block_tag)
            self.blocks.append(
                Block(node_index, text, min(self._link_chars, len(text)))
            )
        self._pending, self._link_chars = [], 0
