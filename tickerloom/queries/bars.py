"""Queries on raw price rows: cleaning, data quality and screening."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import bar_quality, screening
from tickerloom.operators.bars import REQUIRED_COLUMNS, clean_bars, get_rejected_rows
from tickerloom.plans.prices import load_bars
from tickerloom.queries import BACKFILL_TIME
from tickerloom.sources.catalog import Catalog
from tickerloom.sources.landing import Landing


def bars_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and deduplicate the raw rows to one bar per ticker and date, and return the written bar table."""
    catalog = Catalog.temporary(spark)
    return load_bars(
        Landing(spark, folder).raw_bars(), catalog.bars(), catalog.rejected_bars()
    )


def bars_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count undated, incomplete, duplicate, conflicting and inconsistent raw rows per ticker."""
    return bar_quality.build_quality_report(Landing(spark, folder).raw_bars())


def bars_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows that fail validation, each with a reason naming the invalid field."""
    return get_rejected_rows(Landing(spark, folder).raw_bars())


def frozen_price_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive bars with identical prices for each ticker."""
    return bar_quality.find_frozen_runs(
        clean_bars(Landing(spark, folder).raw_bars(), REQUIRED_COLUMNS)
    )


def unmatched_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Find symbols in the raw prices that are missing from the universe, with the likely ticker for each."""
    landing = Landing(spark, folder)
    return bar_quality.find_unmatched_symbols(
        landing.raw_bars(), landing.stored_universe()
    )


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find date gaps in each ticker's history. Indicator windows are row-based, so they span these gaps."""
    return bar_quality.history_gaps(
        clean_bars(Landing(spark, folder).raw_bars(), ["close"])
    )


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find bars that the provider revised between overlapping fetches."""
    landing = Landing(spark, folder)
    return bar_quality.find_revisions(
        landing.raw_bars().unionByName(landing.daily_bars())
    )


def ticker_screen(
    spark: SparkSession, folder: str, as_of: datetime = BACKFILL_TIME
) -> DataFrame:
    """Apply the three screens to each ticker in the universe and return its metrics and verdict."""
    landing = Landing(spark, folder)
    return screening.screen_tickers(
        landing.stored_universe(), landing.raw_bars(), as_of
    )


def screening_funnel(
    spark: SparkSession, folder: str, as_of: datetime = BACKFILL_TIME
) -> DataFrame:
    """Count the tickers remaining after each screen."""
    return screening.build_funnel(ticker_screen(spark, folder, as_of))


def missing_days_recent(
    spark: SparkSession, folder: str, last_day: date = BACKFILL_TIME.date()
) -> DataFrame:
    """List each ticker's missing dates in the coverage window so that they can be refetched."""
    return screening.missing_days(Landing(spark, folder).raw_bars(), last_day)


def ticker_screen_monthly(
    spark: SparkSession,
    folder: str,
    first: date = date(2016, 1, 31),
    last: date = date(2024, 2, 29),
) -> DataFrame:
    """Return the tickers that passed the screens as of each month end, including those that later became inactive."""
    landing = Landing(spark, folder)
    return screening.screen_monthly(
        landing.stored_universe(), landing.raw_bars(), first, last
    )
