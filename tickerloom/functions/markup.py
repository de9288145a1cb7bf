"""Extract article cards from the HTML of listing pages.

Spark's XPath functions require well-formed XML, which captured pages are not, so this step runs in Python.
It only extracts raw strings; casting and cleaning are left to column expressions.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from html import unescape
from html.entities import html5

# CSS selectors (tag.class) for an article card and its fields on a listing page.
CARD_SELECTOR = "article.post-card-inline"
TITLE_LINK_SELECTOR = "a.post-card-inline__title-link"
BYLINE_SELECTOR = "p.post-card-inline__author"
SUMMARY_SELECTOR = "p.post-card-inline__text"
STATS_SELECTOR = "div.post-card-inline__stats"

RAW_FIELDS = ("href", "title", "datetime", "author_href", "author", "summary", "stats")

# HTML void elements, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Captures complete tags only. Comments, scripts, declarations and a truncated final tag match but are not captured.
_MARKUP = re.compile(
    r"""< (?: (?!script[\s/>]|style[\s/>]) (/?[a-z] (?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+) >
            | !--(?:-?>|.*?(?:-->|\Z))
            | script[\s/>].*?(?:</script[\s/]*>|\Z)
            | style[\s/>].*?(?:</style[\s/]*>|\Z)
            | [!?][^>]*+>?
            | /?[a-z].* )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_LONG_NUMERIC_ENTITY = re.compile(r"&#([0-9]{8,})")
_NAMED_ENTITY = re.compile(r"&([A-Za-z0-9]++[;=]?)")

# (element name, opens the element, closes the element, matching selectors, attributes)
_Tag = tuple[str, bool, bool, list[str], dict[str, str]]
RawCard = tuple[str | None, ...]


def decode_text(text: str) -> str:
    """Decode HTML entities. Numeric entities outside the Unicode range become U+FFFD, regardless of length."""
    return unescape(shorten_numeric_entities(text)) if "&" in text else text


def shorten_numeric_entities(text: str) -> str:
    """Shorten decimal entities to equivalents of at most eight digits to avoid Python's int conversion limit."""
    return _LONG_NUMERIC_ENTITY.sub(
        lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", text
    )


def _decode_attribute(value: str) -> str:
    """Decode entities in an attribute value.

    Named entities must match in full and not be followed by ``=``, so ``?a=1&region=eu`` is unchanged.
    """
    return decode_text(
        _NAMED_ENTITY.sub(
            lambda match: match[0] if match[1] in html5 else f"&amp;{match[1]}", value
        )
    )


def _parse_tag(text: str | None) -> _Tag:
    if text is None:
        return "", False, False, [], {}
    (name, *_), *raw_attrs = _ATTRIBUTE.findall(text)
    name = name.lower()
    if text[0] == "/":
        return name, False, True, [], {}
    # Iterate in reverse to keep the first occurrence of a duplicate attribute.
    attributes = {
        key.lower(): _decode_attribute("".join(value))
        for key, *value in raw_attrs[::-1]
    }
    selectors = [
        name,
        *(f"{name}.{class_name}" for class_name in attributes.get("class", "").split()),
    ]
    # A trailing slash makes the tag self-closing unless it is part of an unquoted value.
    is_self_closing = text[-1] == "/" and not (
        raw_attrs and raw_attrs[-1][3].endswith("/")
    )
    return name, name not in _VOID_TAGS, is_self_closing, selectors, attributes


class _ElementIndex:
    """Index of element start and end positions in a page. Each element is identified by its start tag's position.

    Unclosed elements end with their parent, and unmatched end tags are ignored.
    """

    def __init__(self, html: str, parse_tag: Callable[[str | None], _Tag]):
        tokens = _MARKUP.split(html)
        self.tags = list(map(parse_tag, tokens[1::2]))
        self.texts = tokens[2::2]
        self.starts = starts = defaultdict(list)
        self.ends = ends = [len(self.tags)] * len(self.tags)
        stack, open_counts = [], defaultdict(int)
        for position, (name, is_opening, is_closing, selectors, _) in enumerate(
            self.tags
        ):
            if is_opening:
                stack.append((name, position))
                open_counts[name] += 1
                for selector in selectors:
                    starts[selector].append(position)
            if is_closing and open_counts[name]:
                closed_name = None
                while closed_name != name:
                    closed_name, start = stack.pop()
                    open_counts[closed_name] -= 1
                    ends[start] = position

    def first(self, selector: str, parent: int | None) -> int | None:
        if parent is None:
            return None
        starts = self.starts[selector]
        next_index = bisect_right(starts, parent)
        return (
            starts[next_index]
            if next_index < len(starts) and starts[next_index] < self.ends[parent]
            else None
        )

    def text(self, element: int | None) -> str | None:
        return (
            None
            if element is None
            else "".join(map(decode_text, self.texts[element : self.ends[element]]))
        )

    def attribute(self, element: int | None, name: str) -> str | None:
        return None if element is None else self.tags[element][-1].get(name)

    def raw_card(self, card: int) -> RawCard:
        link = self.first(TITLE_LINK_SELECTOR, card)
        author = self.first("a", self.first(BYLINE_SELECTOR, card))
        return (
            self.attribute(link, "href"),
            self.text(link),
            self.attribute(self.first("time", card), "datetime"),
            self.attribute(author, "href"),
            self.text(author),
            self.text(self.first(SUMMARY_SELECTOR, card)),
            self.text(self.first(STATS_SELECTOR, card)),
        )


def find_cards(pages: Iterable[str | None]) -> Iterator[list[RawCard]]:
    """Yield one list per page with the ``RAW_FIELDS`` of each card, in document order."""
    # Pages are generated from templates, so nearly every tag is a cache hit.
    parse_tag = lru_cache(maxsize=4096)(_parse_tag)
    for html in pages:
        index = _ElementIndex(html or "", parse_tag)
        yield [
            index.raw_card(card) for card in dict.fromkeys(index.starts[CARD_SELECTOR])
        ]
