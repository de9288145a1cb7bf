"""Model queries: supervised prediction with a time-based split, and unsupervised clustering and scoring."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.models import clusters, forecasts, tags, tone
from tickerloom.operators import indicators
from tickerloom.operators.articles import deduplicate_articles
from tickerloom.operators.bars import REQUIRED_COLUMNS, clean_bars
from tickerloom.operators.mentions import TEXT_COLUMNS
from tickerloom.sources.landing import Landing

FIRST_FORECAST_DAY = date(2023, 12, 1)
FIRST_TAGGED_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def next_day_direction_model(
    spark: SparkSession, folder: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Predict the probability that each ticker closes higher the next day, training on data before ``first_day``."""
    return forecasts.forecast_direction(
        _load_labelled_prices(Landing(spark, folder)), first_day
    )


def next_day_range_model(
    spark: SparkSession, folder: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Predict each ticker's next-day trading range, training on data before ``first_day``."""
    return forecasts.forecast_range(
        _load_labelled_prices(Landing(spark, folder)), first_day
    )


def ticker_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group tickers into five clusters by volatility, trend strength and volume."""
    bars = clean_bars(Landing(spark, folder).raw_bars(), REQUIRED_COLUMNS)
    selected_indicators = [indicators.bollinger_width(), indicators.adx()]
    prices = indicators.add_indicators(
        bars, selected_indicators, keep=["ticker", "volume"]
    )
    return clusters.cluster_tickers(clusters.compute_ticker_features(prices))


def news_tag_model(
    spark: SparkSession, folder: str, first_time: datetime = FIRST_TAGGED_TIME
) -> DataFrame:
    """Predict each article's primary tag, training on articles collected before ``first_time``."""
    stored_articles = Landing(spark, folder).stored_news()
    articles = deduplicate_articles(
        stored_articles, *TEXT_COLUMNS, "page_path", "news_collection_time"
    )
    return tags.predict_tags(articles, first_time)


def news_tone_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily news sentiment per ticker, for comparison with the price indicators."""
    landing = Landing(spark, folder)
    articles = deduplicate_articles(
        landing.stored_news(), *TEXT_COLUMNS, "reach", "news_collection_time"
    )
    return tone.aggregate_tone_by_ticker(articles, landing.stored_universe())


def _load_labelled_prices(landing: Landing) -> DataFrame:
    return indicators.add_indicators(
        forecasts.with_labels(clean_bars(landing.raw_bars(), REQUIRED_COLUMNS))
    )
