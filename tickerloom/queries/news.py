"""Queries that run the news jobs and report on the article store and its topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators import articles, indicators, mentions, messages
from tickerloom.operators.bars import clean_bars
from tickerloom.operators.screening import get_screened_bars
from tickerloom.plans import news
from tickerloom.queries import BACKFILL_TIME
from tickerloom.sources.catalog import Catalog
from tickerloom.sources.landing import Landing
from tickerloom.sources.scratch import materialize


def news_ingest(
    spark: SparkSession, folder: str, as_of: datetime = BACKFILL_TIME
) -> DataFrame:
    """Publish, store and return the articles from listing pages that are not yet in the store."""
    landing = Landing(spark, folder)
    catalog = Catalog.temporary(spark)
    store = catalog.articles(initial=landing.stored_news())
    return news.ingest_news(
        landing.listing_pages(), store, catalog.topic(), as_of
    ).appended


def news_first_load(
    spark: SparkSession, folder: str, as_of: datetime = BACKFILL_TIME
) -> DataFrame:
    """Create the article store and topic from the last 730 days of listings, and return the store."""
    catalog = Catalog.temporary(spark)
    news.ingest_news(
        Landing(spark, folder).listing_pages(),
        catalog.articles(),
        catalog.topic(),
        as_of,
    )
    return catalog.articles().read()


def news_store_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the store deduplicated by URL, and return it with the original row count per URL."""
    catalog = Catalog.temporary(spark)
    store = catalog.articles(initial=Landing(spark, folder).stored_news())
    return news.compact_store(store, catalog.rejected_articles())


def news_reach_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the store, upsert reach from later page captures, and return each article with its merge action."""
    landing = Landing(spark, folder)
    catalog = Catalog.temporary(spark)
    store = catalog.articles(initial=landing.stored_news())
    news.compact_store(store, catalog.rejected_articles())
    upsert_results = news.refresh_reach(landing.listing_pages(), store)
    stored_articles = store.read().select("news_url", "title", "reach")
    return stored_articles.join(
        upsert_results.select("news_url", "previous_reach", "last_seen", "action"),
        "news_url",
        "left",
    )


def news_publish_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored articles missing from the topic, then read back and return the messages."""
    landing = Landing(spark, folder)
    topic = Catalog.temporary(spark).topic(
        initial=messages.to_key_value_records(landing.topic_messages())
    )
    return messages.decode_messages(
        news.publish_missing(landing.stored_news(), topic), "value"
    ).select(
        "news_id",
        "news_url",
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
    )


def news_topic_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile article IDs between the store and the topic, which are not written in a single transaction."""
    landing = Landing(spark, folder)
    return messages.reconcile(landing.stored_news(), landing.topic_messages())


def news_author_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Rank authors per month by the total views of their deduplicated articles."""
    return articles.compute_author_reach(Landing(spark, folder).stored_news())


def news_ticker_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tickers mentioned in each stored article's title or summary."""
    return _load_mentions(Landing(spark, folder), "publish_time", "reach")


def news_price_reaction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mentioned ticker's price change between the closes before and after the publication date."""
    landing = Landing(spark, folder)
    ticker_mentions = materialize(_load_mentions(landing, "publish_time"))
    return mentions.compute_price_reaction(
        ticker_mentions, clean_bars(landing.raw_bars(), ["close"])
    )


def ticker_news_daily(
    spark: SparkSession, folder: str, as_of: datetime = BACKFILL_TIME
) -> DataFrame:
    """Return each screened ticker's daily close, return and RSI with point-in-time news attention metrics."""
    landing = Landing(spark, folder)
    bars = get_screened_bars(
        landing.stored_universe(), landing.raw_bars(), as_of, ["close"]
    )
    # Add news metrics before computing indicators so that both steps share one shuffle by ticker.
    bars_with_news = mentions.with_news_attention(
        bars, _load_mentions(landing, "news_collection_time", "reach")
    )
    prices = indicators.add_indicators(
        bars_with_news, [indicators.daily_return(), indicators.rsi()]
    )
    attention_columns = [
        name for name in bars_with_news.columns if name not in bars.columns
    ]
    return prices.select(
        *bars.columns, "daily_return", "relative_strength_index", *attention_columns
    )


def _load_mentions(landing: Landing, *columns: str) -> DataFrame:
    unique_articles = articles.deduplicate_articles(
        landing.stored_news(), *mentions.TEXT_COLUMNS, *columns
    )
    return mentions.find_ticker_mentions(unique_articles, landing.stored_universe())
