"""Queries on the article cards in captured listing pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import cards
from tickerloom.operators.articles import cutoff_day, find_skipped_articles
from tickerloom.queries import BACKFILL_TIME
from tickerloom.sources.landing import Landing


def news_cards_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the seven fields of each article card, returning one row per card and page capture."""
    return cards.extract_cards(Landing(spark, folder).listing_pages())


def news_new_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cards added by each scroll, subject to a soft limit of 5,000 per tag and crawl."""
    pages = Landing(spark, folder).listing_pages()
    return cards.extract_new_cards(pages, fields=["news_url", "title", "publish_time"])


def news_cards_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Count each tag's cards and missing values per field, to detect changes in the site's markup."""
    return cards.count_cards_per_tag(Landing(spark, folder).listing_pages())


def news_crawl_depth(
    spark: SparkSession, folder: str, as_of: datetime = BACKFILL_TIME
) -> DataFrame:
    """Report how far back each page capture goes and whether it meets the crawl's stop condition."""
    landing = Landing(spark, folder)
    return cards.compute_crawl_depth(
        landing.listing_pages(), cutoff_day(landing.stored_news(), as_of)
    )


def news_skipped_articles(
    spark: SparkSession, folder: str, as_of: datetime = BACKFILL_TIME
) -> DataFrame:
    """Return listed articles that are not yet stored and that ingestion skips, with the reason for each."""
    landing = Landing(spark, folder)
    site_config = cards.Site()
    stored_news = landing.stored_news()
    return find_skipped_articles(
        cards.extract_cards_with_duplicates(landing.listing_pages(), site_config),
        stored_news,
        cutoff_day(stored_news, as_of),
        site_config,
    )
