"""Builders for small test inputs. All coins, prices, articles and authors are synthetic."""

import json
import random
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.sources import schemas

DOMAIN = "https://news.example.com"
TODAY = date(2024, 3, 10)
NOON = datetime(2024, 3, 10, 12, tzinfo=UTC)


def march_datetime(day: int, hour: int = 12, minute: int = 0) -> datetime:
    """Return a UTC datetime in March 2024."""
    return datetime(2024, 3, day, hour, minute, tzinfo=UTC)


def march_date(day: int) -> date:
    return date(2024, 3, day)


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from dictionaries. Missing keys become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def make_landed_bar(
    symbol: str, day: date | str | None, close: float | None = 10.0, **values
) -> dict:
    mid_price = 10.0 if close is None else close
    return {
        "symbol": symbol,
        "date": day.isoformat() if isinstance(day, date) else day,
        "open": mid_price,
        "high": mid_price + 1,
        "low": mid_price - 1,
        "close": close,
        "volume": 100,
        "adjclose": mid_price,
        "fetched_at": march_datetime(10, 6),
        **values,
    }


def make_landed_bars_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.LANDED_BARS)


def history(symbol: str, num_days: int, end_date: date = TODAY, **values) -> list[dict]:
    """Generate ``num_days`` landed bars ending on ``end_date``. Prices are deterministic per symbol and day."""
    rows = []
    for days_ago in reversed(range(num_days)):
        day = end_date - timedelta(days=days_ago)
        rng = random.Random(f"{symbol} {day}")
        close = rng.uniform(50, 60)
        random_fields = {
            "high": close + rng.random(),
            "low": close - rng.random(),
            "volume": rng.randrange(1, 999),
        }
        rows.append(make_landed_bar(symbol, day, close, **{**random_fields, **values}))
    return rows


def to_bar_rows(rows: list[dict]) -> list[dict]:
    """Convert landed rows to the ``BARS`` schema. The rows must already be clean."""
    renamed = [
        {**row, "ticker": row["symbol"], "date": date.fromisoformat(row["date"])}
        for row in rows
    ]
    return [{name: row[name] for name in schemas.BARS.names} for row in renamed]


def bars(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, to_bar_rows(rows), schemas.BARS)


def make_universe_df(
    spark: SparkSession, *tickers: str, **start_dates: date | None
) -> DataFrame:
    start_by_ticker = {**dict.fromkeys(tickers, date(2015, 1, 1)), **start_dates}
    return make_df(
        spark,
        [
            {"ticker": ticker, "start_date": day}
            for ticker, day in start_by_ticker.items()
        ],
        schemas.UNIVERSE,
    )


def make_payloads_df(spark: SparkSession, *responses: object) -> DataFrame:
    """Build payloads fetched one minute apart. Strings and None pass through; anything else is serialized as JSON."""
    payloads = [
        (
            response
            if response is None or isinstance(response, str)
            else json.dumps(response)
        )
        for response in responses
    ]
    rows = [
        {"payload_id": i, "fetched_at": march_datetime(9, 0, i), "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    return make_df(spark, rows, schemas.PAYLOADS)


def card(
    slug: str | None,
    day: date | str | None = TODAY,
    reach: object = 7,
    title: str | None = None,
) -> str:
    href_attr = f' href="/news/{slug}"' if slug else ""
    time_tag = f'<time datetime="{day}">earlier</time>' if day else ""
    return (
        f'<article class="post-card-inline"><a class="post-card-inline__title-link"{href_attr}>{title or slug}</a>'
        f'{time_tag}<div class="post-card-inline__stats">{reach}</div></article>'
    )


def make_capture(
    *cards: str,
    tag: str = "markets",
    crawl: str = "c1",
    seq: int = 0,
    time: datetime = NOON,
) -> dict:
    return {
        "tag": tag,
        "crawl_id": crawl,
        "capture_seq": seq,
        "fetched_at": time,
        "html": "".join(cards),
    }


def pages(spark: SparkSession, *captures: dict) -> DataFrame:
    return make_df(spark, list(captures), schemas.LISTING_PAGES)


def article_url(slug: str) -> str:
    return f"{DOMAIN}/news/{slug}"


def make_article(
    news_id: str, slug: str | None, collected_at: datetime = march_datetime(3), **fields
) -> dict:
    return {
        "news_id": news_id,
        "news_url": slug and article_url(slug),
        "news_source": DOMAIN,
        "page_path": f"{DOMAIN}/tags/markets",
        "news_collection_time": collected_at,
        **fields,
    }


def articles(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schemas.ARTICLES)


def make_announcement(news_id: str, slug: str) -> bytes:
    return json.dumps({"news_id": news_id, "news_url": article_url(slug)}).encode()


def make_message(
    offset: int, value: bytes | None, sent_at: datetime = march_datetime(3)
) -> dict:
    return {
        "topic_offset": offset,
        "topic_partition": 0,
        "sent_at": sent_at,
        "message_value": value,
    }


def messages(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schemas.TOPIC_MESSAGES)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*arguments: object) -> None:
    raise SimulatedJobFailure
