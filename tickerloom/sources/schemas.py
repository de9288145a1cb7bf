"""Schema definitions for all sources and tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BINARY = BinaryType()
_BOOLEAN = BooleanType()
_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIMESTAMP = DateType(), TimestampType()


def extend(base: StructType, /, **columns: DataType) -> StructType:
    """Return a new schema with ``columns`` appended to the fields of ``base``."""
    return StructType(
        [*base.fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def _build_schema(**columns: DataType) -> StructType:
    return extend(StructType(), **columns)


# Input schemas: raw data landed by the fetchers.

PAYLOADS = _build_schema(payload_id=_LONG, fetched_at=_TIMESTAMP, payload=_STRING)

_BAR_VALUE_FIELDS = dict(
    open=_DOUBLE,
    high=_DOUBLE,
    low=_DOUBLE,
    close=_DOUBLE,
    volume=_LONG,
    adjclose=_DOUBLE,
)

LANDED_BARS = _build_schema(
    symbol=_STRING, date=_STRING, **_BAR_VALUE_FIELDS, fetched_at=_TIMESTAMP
)

SNAPSHOT_FILES = _build_schema(
    path=_STRING, written_at=_TIMESTAMP, finished=_BOOLEAN, csv_text=_STRING
)

LISTING_PAGES = _build_schema(
    tag=_STRING, crawl_id=_STRING, capture_seq=_INT, fetched_at=_TIMESTAMP, html=_STRING
)

TOPIC_MESSAGES = _build_schema(
    topic_offset=_LONG,
    topic_partition=_INT,
    sent_at=_TIMESTAMP,
    message_key=_BINARY,
    message_value=_BINARY,
)

# Output schemas: tables written by the jobs.

UNIVERSE = _build_schema(
    ticker=_STRING,
    coin_full_name=_STRING,
    coin_name=_STRING,
    market_cap=_LONG,
    start_date=_DATE,
    description=_STRING,
)

_COIN_NAME_FIELDS = dict(coin_full_name=_STRING, coin_name=_STRING)

LISTINGS = _build_schema(
    ticker=_STRING,
    refresh_day=_DATE,
    fetched_at=_TIMESTAMP,
    payload_id=_LONG,
    pos=_INT,
    priority=_INT,
    **_COIN_NAME_FIELDS,
)

UNIVERSE_HISTORY = _build_schema(
    ticker=_STRING,
    valid_from=_DATE,
    valid_to=_DATE,
    **_COIN_NAME_FIELDS,
    refreshes=_INT,
    ended_by=_STRING,
)

MARKET_INDEX = _build_schema(
    date=_DATE,
    members=_LONG,
    total_market_cap=_DOUBLE,
    index_return=_DOUBLE,
    index_level=_DOUBLE,
)

BARS = _build_schema(ticker=_STRING, date=_DATE, **_BAR_VALUE_FIELDS)

FETCHED_BARS = extend(BARS, fetched_at=_TIMESTAMP)

REJECTED_BARS = extend(LANDED_BARS, reason=_STRING)

PRICES = extend(
    BARS,
    volume_on_balance=_LONG,
    volume_weighted_avg_price=_DOUBLE,
    volume_money_flow_index=_DOUBLE,
    volatility_avg_true_range=_DOUBLE,
    volatility_bollinger_bands_width=_DOUBLE,
    trend_ema_fast=_DOUBLE,
    trend_ema_slow=_DOUBLE,
    trend_macd=_DOUBLE,
    trend_macd_signal=_DOUBLE,
    trend_avg_directional_index=_DOUBLE,
    relative_strength_index=_DOUBLE,
    momentum_stochastic_oscillator=_DOUBLE,
    momentum_rate_of_change=_DOUBLE,
    momentum_awesome_oscillator=_DOUBLE,
    daily_return=_DOUBLE,
)

ARTICLES = _build_schema(
    news_id=_STRING,
    news_url=_STRING,
    title=_STRING,
    publish_time=_DATE,
    author_url=_STRING,
    author_name=_STRING,
    source_article_description=_STRING,
    reach=_LONG,
    news_source=_STRING,
    page_path=_STRING,
    news_collection_time=_TIMESTAMP,
)

ARTICLE_INDEX = _build_schema(news_url=_STRING, news_collection_time=_TIMESTAMP)

RECORDS = _build_schema(key=_BINARY, value=_BINARY)

WORK_LIST = _build_schema(
    news_id=_STRING,
    news_url=_STRING,
    first_sent_at=_TIMESTAMP,
    last_sent_at=_TIMESTAMP,
    deliveries=_LONG,
)

CRAWL_PROGRESS = _build_schema(
    tag=_STRING,
    hour_start=_TIMESTAMP,
    captures=_LONG,
    empty_captures=_LONG,
    deepest_page=_INT,
    articles=_LONG,
    oldest_publish_time=_DATE,
)
