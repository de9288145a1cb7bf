"""Extract article cards from captured listing pages.

A crawl visits each tag's page and captures it after every scroll, so each capture contains the cards from
the previous captures followed by older ones.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.dates import whole_day
from tickerloom.functions.markup import RAW_FIELDS, find_cards
from tickerloom.functions.numbers import plain_integer
from tickerloom.functions.text import strip
from tickerloom.operators.rows import (
    get_min_row_per_key,
    repartition_for_parsing,
    with_group_aggregates,
)
from tickerloom.operators.workers import map_batches
from tickerloom.sources.scratch import materialize

VISIT_KEY = ("tag", "crawl_id")
CAPTURE_KEY = (*VISIT_KEY, "capture_seq")
CARD_FIELDS = (
    "news_url",
    "title",
    "publish_time",
    "author_url",
    "author_name",
    "source_article_description",
    "reach",
)

# Cards use several times more memory as Python objects, so the buffer is flushed once it reaches this size.
_MAX_BUFFERED_CARDS = 4096

# Maps each null count column to the field it checks. Nulls in these fields indicate that the markup has changed.
_NULL_CHECK_FIELDS = {
    "no_url": "news_url",
    "no_title": "title",
    "no_date": "publish_time",
    "no_author": "author_name",
    "no_description": "source_article_description",
    "no_reach": "reach",
}


@dataclass(frozen=True)
class Site:
    """News site settings: the domain, the tags to collect and the soft limit on cards per tag and crawl."""

    domain: str = "https://news.example.com"
    tags: tuple[str, ...] = (
        "markets",
        "technology",
        "business",
        "regulation",
        "investments",
        "nft",
    )
    card_cap: int = 5000

    def link(self, path: Column) -> Column:
        """Return the absolute URL for ``path``, or null if ``path`` is null."""
        return F.concat(F.lit(self.domain), path)


def filter_by_tags(pages: DataFrame, site: Site) -> DataFrame:
    """Return the captures for the configured tags. Matching is case-sensitive."""
    return pages.filter(F.col("tag").isin(*site.tags))


def parse_captures(pages: DataFrame) -> DataFrame:
    """Replace each capture's HTML with a ``cards`` array of raw fields. Also supports streaming DataFrames.

    Pages are parsed map-side in batches of a few megabytes, so only the extracted fields are shuffled and
    worker memory does not grow with partition size. The output may contain duplicate captures.
    """
    card_schema = ", ".join(f"{name}: string" for name in RAW_FIELDS)
    schema = f"tag string, crawl_id string, capture_seq int, fetched_at timestamp, cards array<struct<{card_schema}>>"
    utf8_pages = repartition_for_parsing(pages).select(
        *CAPTURE_KEY, "fetched_at", F.make_valid_utf8("html").alias("html")
    )
    return map_batches(utf8_pages, _parse_batches, schema)


def parse_card_fields(card: Column, site: Site) -> list[Column]:
    """Parse a raw card into its seven typed columns. Missing or unparseable values become null."""
    return [
        site.link(card["href"]).alias("news_url"),
        strip(card["title"]).alias("title"),
        whole_day(card["datetime"]).alias("publish_time"),
        site.link(card["author_href"]).alias("author_url"),
        strip(card["author"]).alias("author_name"),
        card["summary"].alias("source_article_description"),
        plain_integer(strip(card["stats"])).alias("reach"),
    ]


def explode_cards(captures: DataFrame, site: Site) -> DataFrame:
    """Explode parsed captures into one row per card. ``card_pos`` is the zero-based position on the page."""
    cards = captures.select(
        *CAPTURE_KEY, "fetched_at", F.posexplode("cards").alias("card_pos", "card")
    )
    return cards.select(
        *CAPTURE_KEY, "card_pos", "fetched_at", *parse_card_fields(F.col("card"), site)
    )


def extract_cards(pages: DataFrame, site: Site = Site()) -> DataFrame:
    """Return one row per card in each distinct capture, without filtering by tag."""
    return explode_cards(parse_captures(pages).dropDuplicates(list(CAPTURE_KEY)), site)


def extract_cards_with_duplicates(pages: DataFrame, site: Site = Site()) -> DataFrame:
    """Return the cards for the configured tags, including duplicates, for callers that already reduce by key."""
    return explode_cards(parse_captures(filter_by_tags(pages, site)), site)


def extract_new_cards(
    pages: DataFrame, site: Site = Site(), fields: Sequence[str] = CARD_FIELDS
) -> DataFrame:
    """Return the cards each capture added to its visit. ``seen`` is the visit's card count before that capture.

    ``card_cap`` is a soft limit: the capture that crosses it is kept in full, and later captures are skipped.
    """
    return deduplicate_by_position(
        extract_cards_with_duplicates(pages, site), fields
    ).filter(F.col("seen") < site.card_cap)


def deduplicate_by_position(
    cards: DataFrame, fields: Sequence[str] = CARD_FIELDS
) -> DataFrame:
    """Keep the earliest captured card for each visit and position, and add that capture's ``seen`` count.

    Aggregating by position distributes even a very long visit across the cluster. A capture's new
    positions are consecutive, so their minimum equals the number of cards seen before that capture.
    """
    projected = cards.select(*CAPTURE_KEY, "card_pos", "fetched_at", *fields)
    new_cards = get_min_row_per_key(
        projected, [*VISIT_KEY, "card_pos"], ["capture_seq"]
    )
    seen = F.min("card_pos").over(Window.partitionBy(*CAPTURE_KEY))
    return new_cards.select(
        *CAPTURE_KEY, "card_pos", seen.alias("seen"), "fetched_at", *fields
    )


def count_cards_per_tag(pages: DataFrame, site: Site = Site()) -> DataFrame:
    """Count the crawls, captures, new cards, distinct articles and nulls per field for each configured tag."""
    capture_counts = (
        filter_by_tags(pages, site)
        .select(*CAPTURE_KEY)
        .distinct()
        .groupBy("tag")
        .agg(
            F.count_distinct("crawl_id").alias("crawls"), F.count("*").alias("captures")
        )
    )
    card_counts = (
        extract_new_cards(pages, site)
        .groupBy("tag")
        .agg(
            F.count("*").alias("cards"),
            F.count_distinct("news_url").alias("articles"),
            *(
                F.count_if(F.col(field).isNull()).alias(name)
                for name, field in _NULL_CHECK_FIELDS.items()
            ),
        )
    )
    tags = pages.sparkSession.range(1).select(
        F.explode(F.lit(list(site.tags))).alias("tag")
    )
    return (
        tags.join(capture_counts, "tag", "left")
        .join(card_counts, "tag", "left")
        .fillna(0)
    )


def compute_crawl_depth(
    pages: DataFrame, cutoff_day: date, site: Site = Site()
) -> DataFrame:
    """Return the date of each capture's last card and a status showing whether further scrolling was needed."""
    last_date = whole_day(F.try_element_at("cards", F.lit(-1))["datetime"]).alias(
        "last_publish_time"
    )
    parsed = parse_captures(filter_by_tags(pages, site))
    captures = materialize(
        parsed.select(
            *CAPTURE_KEY, F.size("cards").alias("cards"), last_date
        ).distinct()
    )
    capture_seq = F.col("capture_seq")
    with_visit_stats = with_group_aggregates(
        captures,
        VISIT_KEY,
        "capture_seq",
        cap_reached=(F.min, F.when(F.col("cards") >= site.card_cap, capture_seq)),
        last_capture=(F.max, capture_seq),
    )
    status = (
        F.when(capture_seq > F.col("cap_reached"), "capped")
        .when(F.col("cards") == 0, "empty")
        .when(F.col("last_publish_time") < cutoff_day, "past_cutoff")
        .otherwise("scroll_on")
    )
    return with_visit_stats.select(
        *captures.columns,
        F.lit(cutoff_day).alias("cutoff_day"),
        status.alias("status"),
        (capture_seq == F.col("last_capture")).alias("is_last"),
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cards_type = pa.list_(pa.struct([(name, pa.string()) for name in RAW_FIELDS]))
    for batch in batches:
        keys = zip(*(batch[name].to_pylist() for name in CAPTURE_KEY))
        unique_indices = list({key: index for index, key in enumerate(keys)}.values())
        html, captures = batch["html"], batch.drop_columns("html")
        buffer, buffered_count = {}, 0
        for index, cards in zip(
            unique_indices, find_cards(html[index].as_py() for index in unique_indices)
        ):
            buffer[index] = cards
            buffered_count += len(cards)
            if buffered_count >= _MAX_BUFFERED_CARDS or index == unique_indices[-1]:
                yield captures.take(list(buffer)).append_column(
                    "cards", pa.array(list(buffer.values()), cards_type)
                )
                buffer, buffered_count = {}, 0
