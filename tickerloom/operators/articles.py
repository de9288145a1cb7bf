"""Transformations for ingesting cards as articles and reporting on the article store."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import as_utc, utc_day
from tickerloom.operators.cards import CAPTURE_KEY, Site, deduplicate_by_position
from tickerloom.operators.ranking import with_rank
from tickerloom.operators.rows import get_max_row_per_key, get_min_row_per_key
from tickerloom.sources import schemas
from tickerloom.sources.scratch import materialize

INITIAL_LOAD_DAYS = 730


def news_id(url: Column) -> Column:
    """Hash the URL into an article id that is stable across retries."""
    return F.sha2(url, 256)


def cutoff_day(
    stored_articles: DataFrame,
    as_of: datetime,
    initial_load_days: int = INITIAL_LOAD_DAYS,
) -> date:
    """Return the date to resume ingestion from.

    This is the latest collection date, or ``initial_load_days`` before ``as_of`` if the store is empty.
    """
    latest = (
        stored_articles.select(utc_day(F.col("news_collection_time")).alias("day"))
        .orderBy(F.desc("day"))
        .first()
    )
    return (
        latest.day
        if latest
        else (as_utc(as_of) - timedelta(days=initial_load_days)).date()
    )


def filter_published_since(cards: DataFrame, cutoff: date) -> DataFrame:
    """Keep cards published on or after ``cutoff``, and those with a null publish time."""
    return cards.filter(
        F.col("publish_time").isNull() | (F.col("publish_time") >= cutoff)
    )


def cards_to_articles(cards: DataFrame, site: Site) -> DataFrame:
    """Convert cards to the article schema, adding the id and provenance columns."""
    provenance = {
        "news_id": news_id(F.col("news_url")),
        "news_source": F.lit(site.domain),
        "page_path": site.link(F.concat(F.lit("/tags/"), "tag")),
        "news_collection_time": F.col("fetched_at"),
    }
    return cards.withColumns(provenance).select(schemas.ARTICLES.names)


def get_first_seen_articles(cards: DataFrame, site: Site) -> DataFrame:
    """Return one article per URL, built from its earliest card. Cards with a null URL are dropped."""
    order_cols = ["fetched_at", "tag", "card_pos", "crawl_id", "capture_seq"]
    return cards_to_articles(
        get_min_row_per_key(_drop_null_urls(cards), ["news_url"], order_cols), site
    )


def find_skipped_articles(
    cards: DataFrame, stored_articles: DataFrame, cutoff: date, site: Site
) -> DataFrame:
    """Return crawled articles that are not stored and that ingestion would skip, with the ``reason``.

    The reason is ``before_cutoff``, ``beyond_cap`` or ``position_taken``. The last means the article only appeared
    at positions held by another card in an earlier capture, e.g. because it was published mid-crawl.
    """
    cards = materialize(
        cards.select(*CAPTURE_KEY, "card_pos", "fetched_at", "news_url", "publish_time")
    )
    is_within_cap = F.col("seen") < site.card_cap
    is_recent = F.coalesce(F.col("publish_time") >= cutoff, F.lit(True))
    reason = (
        F.when(F.count("seen") == 0, "position_taken")
        .when(~F.bool_or(is_within_cap), "beyond_cap")
        .when(~F.bool_or(is_within_cap & is_recent), "before_cutoff")
    )
    combined_cards = deduplicate_by_position(
        cards, ["news_url", "publish_time"]
    ).unionByName(cards, allowMissingColumns=True)
    url_summary = (
        _drop_null_urls(combined_cards)
        .groupBy("news_url")
        .agg(
            reason.alias("reason"),
            F.max("publish_time").alias("publish_time"),
            F.min("fetched_at").alias("first_seen"),
        )
    )
    return url_summary.filter(F.col("reason").isNotNull()).join(
        stored_articles.select("news_url").distinct(), "news_url", "left_anti"
    )


def deduplicate_articles(stored_articles: DataFrame, *columns: str) -> DataFrame:
    """Keep the earliest collected record per URL, selecting the URL and ``columns`` (all columns by default)."""
    order_cols = ["news_collection_time", "news_id"]
    output_cols = ["news_url", *columns] if columns else stored_articles.columns
    records = _drop_null_urls(stored_articles).select(
        *dict.fromkeys([*output_cols, *order_cols])
    )
    return get_min_row_per_key(records, ["news_url"], order_cols).select(output_cols)


def count_records_per_url(stored_articles: DataFrame) -> DataFrame:
    """Count the stored rows, distinct ids and distinct tag pages for each URL."""
    return (
        _drop_null_urls(stored_articles)
        .groupBy("news_url")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("news_id").alias("ids"),
            F.count_distinct("page_path").alias("pages"),
        )
    )


def upsert_articles(articles: DataFrame, cards: DataFrame, site: Site) -> DataFrame:
    """Upsert each URL's latest card into deduplicated ``articles``: update titles and view counts, insert new URLs.

    Returns the article columns followed by ``previous_reach``, ``last_seen`` and ``action`` (``inserted``,
    ``updated`` or ``kept``). A card updates an article only if it was captured after the article was collected.
    """
    latest_cards = get_max_row_per_key(
        _drop_null_urls(cards), ["news_url"], ["fetched_at", "reach", "title"]
    )
    record = F.struct(*schemas.ARTICLES.names)
    incoming_df = cards_to_articles(latest_cards, site).select(
        "news_url", record.alias("seen")
    )
    joined_df = articles.select("news_url", record.alias("stored")).join(
        incoming_df, "news_url", "full"
    )
    stored, incoming = F.col("stored"), F.col("seen")
    updated = stored
    for name in ("title", "reach"):
        updated = updated.withField(name, F.coalesce(incoming[name], stored[name]))
    is_newer = incoming["news_collection_time"] > stored["news_collection_time"]
    merged_df = joined_df.withColumn(
        "merged", F.when(is_newer, updated).otherwise(F.coalesce(stored, incoming))
    )
    action = (
        F.when(stored.isNull(), "inserted")
        .when(F.col("merged") != stored, "updated")
        .otherwise("kept")
    )
    return merged_df.select(
        "merged.*",
        stored["reach"].alias("previous_reach"),
        F.greatest(
            stored["news_collection_time"], incoming["news_collection_time"]
        ).alias("last_seen"),
        action.alias("action"),
    )


def compute_author_reach(stored_articles: DataFrame) -> DataFrame:
    """Compute each author's article count, total views, top article and rank by month of publication."""
    articles = deduplicate_articles(
        stored_articles, "publish_time", "author_url", "author_name", "reach"
    )
    reach = F.col("reach")
    # Bitwise NOT reverses the sort order of the view counts, so the minimum struct is the most viewed article.
    sort_key = F.struct(reach.isNull(), F.bitwise_not(reach), "news_url", "author_name")
    author_stats = (
        articles.dropna(subset=["publish_time", "author_url"])
        .groupBy(F.trunc("publish_time", "month").alias("month_start"), "author_url")
        .agg(
            F.count("*").alias("articles"),
            F.sum(F.zeroifnull(reach).cast("decimal(28,0)")).alias("views"),
            F.min(sort_key).alias("top"),
        )
        .select(
            "month_start",
            "author_url",
            "top.author_name",
            "articles",
            "views",
            "top.news_url",
        )
    )
    return with_rank(
        materialize(author_stats), "month_start", "views", "reach_rank"
    ).select(
        "month_start",
        "author_url",
        "author_name",
        "articles",
        F.col("views").try_cast("long").alias("total_reach"),
        F.col("news_url").alias("top_url"),
        "reach_rank",
    )


def _drop_null_urls(df: DataFrame) -> DataFrame:
    return df.filter(F.col("news_url").isNotNull())
