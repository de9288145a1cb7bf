"""Streaming queries over captured listing pages and topic messages.

Late data is never dropped, so there are no watermarks and state grows with the number of
articles. State is stored on disk in RocksDB.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.dates import utc_hour, whole_day
from tickerloom.operators.articles import get_first_seen_articles
from tickerloom.operators.cards import (
    Site,
    parse_captures,
    extract_cards_with_duplicates,
)
from tickerloom.operators.messages import decode_messages, is_valid_message
from tickerloom.plans.news import publish_and_store
from tickerloom.sources import files
from tickerloom.sources.tables import Table
from tickerloom.streaming.batches import start_stream


def start_news_ingest(
    pages_df: DataFrame,
    store: Table,
    topic: Table,
    checkpoint: str,
    site: Site = Site(),
    interval: str | None = None,
) -> StreamingQuery:
    """Publish and store each article the first time it appears within a capture's first ``site.card_cap`` cards.

    Articles are deduplicated against the store itself, so duplicates are detected however late they arrive.
    """

    def ingest_batch(cards_df: DataFrame, label: str) -> None:
        publish_and_store(get_first_seen_articles(cards_df, site), store, topic)

    cards_df = extract_cards_with_duplicates(pages_df, site).filter(
        F.col("card_pos") < site.card_cap
    )
    return start_stream(cards_df, ingest_batch, checkpoint, interval)


def start_work_list(
    messages_df: DataFrame,
    work_list: Table,
    dead_letter_table: Table,
    checkpoint: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start two queries: one maintains an entry per published article, the other dead-letters invalid messages.

    Counts are held in checkpointed state and complete entries are upserted, so replays do not double-count.
    """
    decoded_df = decode_messages(messages_df)
    entries_df = (
        decoded_df.filter(is_valid_message())
        .groupBy("news_id")
        .agg(
            F.min(
                F.struct("sent_at", "topic_partition", "topic_offset", "news_url")
            ).alias("first"),
            F.max("sent_at").alias("last_sent_at"),
            F.count("*").alias("deliveries"),
        )
        .withColumns(
            {
                "news_url": F.col("first.news_url"),
                "first_sent_at": F.col("first.sent_at"),
            }
        )
    )
    return [
        _start_upsert_stream(
            entries_df, work_list, files.join(checkpoint, "entries"), interval
        ),
        start_stream(
            decoded_df.filter(~is_valid_message()),
            dead_letter_table.append_once,
            files.join(checkpoint, "rejected"),
            interval,
        ),
    ]


def start_crawl_progress(
    pages_df: DataFrame,
    progress_table: Table,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts capture counts, page depth and article counts per tag and hour."""
    return _start_upsert_stream(
        crawl_progress(pages_df), progress_table, checkpoint, interval
    )


def crawl_progress(pages_df: DataFrame) -> DataFrame:
    """Aggregate streaming or batch page captures into crawl progress metrics per tag and hour."""
    # Streaming aggregations do not support distinct counts, so explode each capture into one row for the
    # capture itself and one per link, then deduplicate before counting.
    cards = F.col("cards")
    min_publish_date = F.array_min(
        F.transform(F.array_distinct(cards["datetime"]), whole_day)
    )
    capture = F.struct(
        "crawl_id",
        "capture_seq",
        F.size(cards).alias("cards"),
        min_publish_date.alias("oldest"),
    )
    links = F.array_union(cards["href"], F.array(F.lit(None).cast("string")))
    deduplicated_df = (
        parse_captures(pages_df)
        .withColumns({"hour_start": utc_hour(F.col("fetched_at")), "capture": capture})
        .withColumn("link", F.explode(links))
        .select(
            "tag",
            "hour_start",
            "link",
            F.when(F.col("link").isNull(), F.col("capture")).alias("capture"),
        )
        .dropDuplicates()
    )
    return deduplicated_df.groupBy("tag", "hour_start").agg(
        F.count("capture").alias("captures"),
        F.count_if(F.col("capture.cards") == 0).alias("empty_captures"),
        F.max("capture.cards").alias("deepest_page"),
        F.count("link").alias("articles"),
        F.min("capture.oldest").alias("oldest_publish_time"),
    )


def _start_upsert_stream(
    stream_df: DataFrame, table: Table, checkpoint: str, interval: str | None
) -> StreamingQuery:
    return start_stream(
        stream_df,
        lambda updates_df, label: table.upsert(updates_df),
        checkpoint,
        interval,
        "update",
    )
