"""Encode and decode keyed article messages, and reconcile the topic with the article store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.json_values import parse_json_document, string_at
from tickerloom.operators.rows import prevent_inlining, repartition_for_parsing


def encode_messages(articles: DataFrame) -> DataFrame:
    """Encode each article as a UTF-8 record, with its id as the key and its id and URL as a JSON value."""
    value = F.to_json(F.struct("news_id", "news_url"))
    return articles.select(
        F.col("news_id").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


def to_key_value_records(messages: DataFrame) -> DataFrame:
    """Convert raw topic messages to ``key`` and ``value`` records."""
    return messages.select(
        F.col("message_key").alias("key"), F.col("message_value").alias("value")
    )


def decode_messages(messages: DataFrame, value_col: str = "message_value") -> DataFrame:
    """Add the ``news_id`` and ``news_url`` parsed from each message. Supports streaming DataFrames.

    Both are null unless the entire value is a valid UTF-8 JSON object in which both fields are strings.
    """
    text = F.try_validate_utf8(F.col(value_col).cast("string"))
    document = parse_json_document(text, "struct<news_id: variant, news_url: variant>")
    fields = ("news_id", "news_url")
    string_values = F.struct(
        [string_at(F.col(f"_document.{name}")).alias(name) for name in fields]
    )
    parsed = repartition_for_parsing(messages).withColumn(
        "_document", prevent_inlining(document)
    )
    parsed = parsed.withColumn("_strings", prevent_inlining(string_values))
    is_complete = " AND ".join(f"_strings.{name} IS NOT NULL" for name in fields)
    return parsed.selectExpr(
        *messages.columns,
        *(f"if({is_complete}, _strings.{name}, NULL) AS {name}" for name in fields),
    )


def is_valid_message() -> Column:
    """Return a predicate that is true for successfully decoded article messages."""
    return F.col("news_id").isNotNull()


def find_unpublished_articles(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return the id and URL of each stored article that has a URL but no valid message in ``records``."""
    published_ids = (
        decode_messages(records, "value")
        .filter(is_valid_message())
        .select("news_id")
        .distinct()
    )
    articles = stored.filter(F.col("news_url").isNotNull()).select(
        "news_id", "news_url"
    )
    return articles.dropDuplicates(["news_id"]).join(
        published_ids, "news_id", "left_anti"
    )


def reconcile(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per article id in the store or on the topic, with its reconciliation ``status``."""
    articles = stored.groupBy("news_id").agg(
        F.max("news_url").alias("stored_url"), F.count("*").alias("stored_rows")
    )
    published = (
        decode_messages(messages)
        .filter(is_valid_message())
        .groupBy("news_id")
        .agg(
            F.count("*").alias("messages"),
            F.min("news_url").alias("least_url"),
            F.max("news_url").alias("greatest_url"),
            F.min("sent_at").alias("first_sent_at"),
        )
    )
    url = F.col("stored_url")
    status = (
        F.when(F.col("stored_rows").isNull(), "not_stored")
        .when(url.isNull(), "no_url")
        .when(F.col("messages").isNull(), "not_published")
        .when(
            (F.col("least_url") != url) | (F.col("greatest_url") != url), "url_mismatch"
        )
        .otherwise("matched")
    )
    return articles.join(published, "news_id", "full").select(
        "news_id",
        url,
        F.zeroifnull("stored_rows").alias("stored_rows"),
        F.zeroifnull("messages").alias("messages"),
        status.alias("status"),
        "first_sent_at",
    )
