"""Finds ticker mentions in news articles and joins them with price data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.dates import utc_day
from tickerloom.functions.numbers import percent_change
from tickerloom.functions.text import ascii_words
from tickerloom.operators.rows import salted_join

TEXT_COLUMNS = ("title", "source_article_description")


def find_ticker_mentions(articles: DataFrame, universe: DataFrame) -> DataFrame:
    """Return one row per article and ticker whose base symbol (before the first hyphen) appears in it as a word.

    ``articles`` must have one row per ``news_url``. Its columns other than ``TEXT_COLUMNS`` are passed through,
    after ``mentions`` and ``in_title``.
    """
    passthrough_columns = [
        name for name in articles.columns if name not in ("news_url", *TEXT_COLUMNS)
    ]
    symbols = universe.select(
        "ticker", F.substring_index("ticker", "-", 1).alias("word")
    ).distinct()
    texts = articles.select(
        "news_url",
        *passthrough_columns,
        F.posexplode(F.array(*TEXT_COLUMNS)).alias("field", "text"),
    )
    words = texts.withColumn("word", F.explode(ascii_words(F.col("text"))))
    # Very few words are symbols, so filter by prefix before the shuffle. There are fewer than 4,000
    # alphanumeric prefixes of up to two characters, which keeps the broadcast small.
    prefix = F.regexp_extract("word", "^[A-Za-z0-9]{1,2}", 0).alias("initials")
    symbol_prefixes = F.broadcast(symbols.select(prefix).distinct())
    candidates = words.join(
        symbol_prefixes, F.substring("word", 1, 2) == F.col("initials"), "left_semi"
    )
    return (
        salted_join(candidates, symbols, ["word"], "news_url")
        .groupBy("news_url", "ticker", *passthrough_columns)
        .agg(
            F.count("*").cast("int").alias("mentions"),
            F.bool_or(F.col("field") == 0).alias("in_title"),
        )
        .select("news_url", "ticker", "mentions", "in_title", *passthrough_columns)
    )


def compute_price_reaction(mentions: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each dated mention with the ticker's nearest close before and after the publication date.

    Bars are looked up once per ticker and day, not once per article, so heavily mentioned coins do not
    cause skew. ``mentions`` is read three times.
    """
    dated_mentions = mentions.filter(F.col("publish_time").isNotNull()).select(
        "news_url", "ticker", "publish_time"
    )
    lookup_keys = dated_mentions.select(
        "ticker", F.col("publish_time").alias("date"), F.lit(True).alias("asked")
    ).distinct()
    timeline = (
        lookup_keys.unionByName(
            bars.select("ticker", "date", "close"), allowMissingColumns=True
        )
        .repartition("ticker")
        .groupBy("ticker", "date")
        .agg(F.bool_or("asked").alias("asked"), F.max("close").alias("close"))
        .withColumn("bar_date", F.when(F.col("close").isNotNull(), F.col("date")))
    )
    window_clause = "IGNORE NULLS OVER (PARTITION BY ticker ORDER BY date)"
    nearest_closes = timeline.selectExpr(
        "ticker",
        "date AS publish_time",
        "asked",
        f"lag(bar_date) {window_clause} AS before_date",
        f"lag(close) {window_clause} AS before_close",
        f"lead(bar_date) {window_clause} AS after_date",
        f"lead(close) {window_clause} AS after_close",
    )
    price_change = percent_change(F.col("after_close"), F.col("before_close")).alias(
        "price_change"
    )
    return salted_join(
        dated_mentions,
        nearest_closes.filter("asked"),
        ["ticker", "publish_time"],
        "news_url",
    ).select(
        *dated_mentions.columns,
        "before_date",
        "before_close",
        "after_date",
        "after_close",
        price_change,
    )


def with_news_attention(prices: DataFrame, mentions: DataFrame) -> DataFrame:
    """Add the ticker's daily and rolling 7-day article counts, 7-day reach and days since news to each price row.

    Articles are counted by collection date to avoid look-ahead bias.
    """
    daily_news = mentions.groupBy(
        "ticker", utc_day(F.col("news_collection_time")).alias("date")
    ).agg(F.count("*").alias("_articles"), F.try_sum("reach").alias("_reach"))
    timeline = prices.unionByName(daily_news, allowMissingColumns=True).withColumn(
        "_day", F.unix_date("date")
    )
    window = Window.partitionBy("ticker").orderBy("_day")
    window_7d = window.rangeBetween(-6, 0)
    is_news = F.col("_articles").isNotNull()
    attention_columns = {
        "articles_today": F.sum("_articles").over(window.rangeBetween(0, 0)),
        "articles_7d": F.sum("_articles").over(window_7d),
        "reach_7d": F.try_sum("_reach").over(window_7d),
        "days_since_news": F.col("_day")
        - F.max(F.when(is_news, F.col("_day"))).over(window),
    }
    enriched_prices = (
        timeline.withColumns(attention_columns)
        .filter(~is_news)
        .select(*prices.columns, *attention_columns)
    )
    return enriched_prices.fillna(0, ["articles_today", "articles_7d", "reach_7d"])
