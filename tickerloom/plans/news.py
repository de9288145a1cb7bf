"""Batch jobs that write to the article store and its topic.

The two writes share no transaction, so each article is published before it is stored. If a run fails in
between, the retry republishes the article with the same id, giving at-least-once delivery.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import utc_day
from tickerloom.operators.articles import (
    count_records_per_url,
    cutoff_day,
    deduplicate_articles,
    get_first_seen_articles,
    upsert_articles,
    filter_published_since,
)
from tickerloom.operators.cards import (
    Site,
    extract_new_cards,
    extract_cards_with_duplicates,
)
from tickerloom.operators.messages import encode_messages, find_unpublished_articles
from tickerloom.sources.scratch import materialize, staged
from tickerloom.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestRun:
    """Result of an ingestion run: the earliest accepted publication date and the appended articles."""

    cutoff_day: date
    appended: DataFrame


def ingest_news(
    pages: DataFrame, store: Table, topic: Table, as_of: datetime, site: Site = Site()
) -> IngestRun:
    """Publish and store the new articles in ``pages`` that are no older than the last collection date.

    If the store is empty or missing, backfill the 730 days before ``as_of``.
    """
    return ingest_cards(extract_new_cards(pages, site), store, topic, as_of, site)


def ingest_cards(
    cards: DataFrame, store: Table, topic: Table, as_of: datetime, site: Site = Site()
) -> IngestRun:
    """Ingest cards that have already been extracted. See :func:`ingest_news`."""
    cutoff = cutoff_day(store.index().read(), as_of)
    log.info("Ingesting articles published since %s.", cutoff)
    articles = get_first_seen_articles(filter_published_since(cards, cutoff), site)
    return IngestRun(cutoff, publish_and_store(articles, store, topic))


def ingest_by_day(
    cards: DataFrame, store: Table, topic: Table, as_of: datetime, site: Site = Site()
) -> dict[date, IngestRun]:
    """Ingest a backlog one fetch date at a time, replaying the daily runs.

    ``cards`` is scanned once per date, so materialize it first.
    """
    fetched_at, runs = F.col("fetched_at"), {}
    for day in sorted(cards.agg(F.collect_set(utc_day(fetched_at))).first()[0]):
        day_start = datetime.combine(day, time(), UTC)
        daily_cards = cards.filter(
            (fetched_at >= day_start) & (fetched_at < day_start + timedelta(days=1))
        )
        runs[day] = ingest_cards(daily_cards, store, topic, as_of, site)
    return runs


def publish_and_store(articles: DataFrame, store: Table, topic: Table) -> DataFrame:
    """Publish a message for each article whose URL is not yet stored, then append and return those articles."""
    with staged(articles) as candidates, staged(
        store.unstored(candidates)
    ) as new_articles:
        topic.append(encode_messages(new_articles))
        return store.append(new_articles)


def compact_store(store: Table, quarantine: Table) -> DataFrame:
    """Deduplicate the store by URL, keeping the earliest collected record and quarantining records with no URL.

    Returns the rewritten records with their pre-compaction ``stored_rows``, ``ids`` and ``pages`` counts.
    """
    stored = store.read()
    counts = materialize(count_records_per_url(stored))
    quarantine.append(
        quarantine.unstored(stored.filter(F.col("news_url").isNull()).distinct())
    )
    compacted = store.replace(deduplicate_articles(stored))
    return compacted.join(counts, "news_url").select(
        *compacted.columns, *counts.columns[1:]
    )


def refresh_reach(pages: DataFrame, store: Table, site: Site = Site()) -> DataFrame:
    """Upsert the latest titles and view counts into the store. Existing articles keep their original id.

    Returns one row per URL in the store with its merge action; see :func:`upsert_articles`. Run :func:`compact_store`
    first if the store may contain duplicates. Use :func:`publish_missing` to publish the inserted articles.
    """
    merged = materialize(
        upsert_articles(
            deduplicate_articles(store.read()),
            extract_cards_with_duplicates(pages, site),
            site,
        )
    )
    store.upsert(merged.filter(F.col("action") != "kept"))
    return merged


def publish_missing(stored: DataFrame, topic: Table) -> DataFrame:
    """Publish every stored article that has no valid message on the topic, and return the published records."""
    return topic.append(
        encode_messages(find_unpublished_articles(stored, topic.read()))
    )
