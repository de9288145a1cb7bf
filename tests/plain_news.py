"""Pure-Python reference implementation of the news logic, built on ``html.parser``, to verify the Spark version."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date
from functools import cache
from hashlib import sha256
from html.parser import HTMLParser

import pyarrow.parquet as pq

from tests.builders import DOMAIN

TAGS = ("markets", "technology", "business", "regulation", "investments", "nft")
FIELDS = (
    "news_url",
    "title",
    "publish_time",
    "author_url",
    "author_name",
    "source_article_description",
    "reach",
)


@dataclass
class Node:
    name: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def select(self, name: str, css_class: str | None = None) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                if child.name == name and (
                    not css_class
                    or css_class in child.attributes.get("class", "").split()
                ):
                    yield child
                yield from child.select(name, css_class)

    def first(self, name: str, class_suffix: str | None = None) -> "Node | None":
        return next(
            self.select(name, class_suffix and f"post-card-inline__{class_suffix}"),
            None,
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("")]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in reversed(attrs)})
        self.open[-1].children.append(node)
        if tag not in ("br", "hr", "img", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.open) if node.name == tag]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].name not in ("script", "style"):
            self.open[-1].children.append(data)


def parse_raw_cards(html: str | None) -> list[tuple]:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    raw_cards = []
    for card in builder.open[0].select("article", "post-card-inline"):
        link = card.first("a", "title-link")
        time = card.first("time")
        byline = card.first("p", "author")
        author = byline and byline.first("a")
        summary = card.first("p", "text")
        stats = card.first("div", "stats")
        raw_cards.append(
            (
                link and link.attributes.get("href"),
                link and link.text(),
                time and time.attributes.get("datetime"),
                author and author.attributes.get("href"),
                author and author.text(),
                summary and summary.text(),
                stats and stats.text(),
            )
        )
    return raw_cards


def _parse_date(text: str | None) -> date | None:
    match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text or "")
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def _parse_card_fields(href, title, time, author_href, author, summary, stats) -> dict:
    urls = [None if path is None else DOMAIN + path for path in (href, author_href)]
    reach = (
        int(stats) if stats and re.fullmatch(r"[+-]?[0-9]+", stats.strip()) else None
    )
    values = (
        urls[0],
        title and title.strip(),
        _parse_date(time),
        urls[1],
        author and author.strip(),
        summary,
        reach,
    )
    return dict(zip(FIELDS, values))


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@cache
def captures(folder: str) -> list[dict]:
    """Return deduplicated captures in scroll order, with ``cards`` and ``seen`` (the crawl's prior max card count)."""
    pages_by_key = {
        (p["tag"], p["crawl_id"], p["capture_seq"]): p
        for p in read_table_rows(folder, "listing_pages")
    }
    parsed, seen_counts = [], defaultdict(int)
    for key, page in sorted(pages_by_key.items()):
        key_fields = dict(zip(("tag", "crawl_id", "capture_seq"), key))
        cards = [
            {
                **key_fields,
                "card_pos": position,
                "fetched_at": page["fetched_at"],
                **_parse_card_fields(*raw),
            }
            for position, raw in enumerate(parse_raw_cards(page["html"]))
        ]
        parsed.append(
            {
                **key_fields,
                "fetched_at": page["fetched_at"],
                "cards": cards,
                "seen": seen_counts[key[:2]],
            }
        )
        seen_counts[key[:2]] = max(seen_counts[key[:2]], len(cards))
    return parsed


def read_tagged_cards(folder: str) -> list[dict]:
    return [
        card
        for page in captures(folder)
        if page["tag"] in TAGS
        for card in page["cards"]
    ]


def read_new_cards(folder: str) -> list[dict]:
    return [
        {**card, "seen": page["seen"]}
        for page in captures(folder)
        if page["tag"] in TAGS and page["seen"] < 5000
        for card in page["cards"][page["seen"] :]
    ]


def get_cutoff_date(stored_articles: list[dict]) -> date:
    return max(
        (row["news_collection_time"].date() for row in stored_articles),
        default=date(2022, 3, 11),
    )


def expected_new_articles(
    cards: list[dict], stored_articles: list[dict], since: date = date.min
) -> list[dict]:
    """Return the articles that ingesting the cards should insert, deduplicated by URL."""
    seen_urls = {None, *(row["news_url"] for row in stored_articles)}
    new_articles = []
    sort_keys = ("fetched_at", "tag", "card_pos", "crawl_id", "capture_seq")
    for card in sorted(cards, key=lambda card: [card[name] for name in sort_keys]):
        if (
            card["news_url"] not in seen_urls
            and (card["publish_time"] or date.max) >= since
        ):
            seen_urls.add(card["news_url"])
            new_articles.append(
                {
                    "news_id": sha256(card["news_url"].encode()).hexdigest(),
                    **{name: card[name] for name in FIELDS},
                    "news_source": DOMAIN,
                    "page_path": f"{DOMAIN}/tags/{card['tag']}",
                    "news_collection_time": card["fetched_at"],
                }
            )
    return new_articles
