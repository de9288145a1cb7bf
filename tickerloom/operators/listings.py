"""Listing history of the ticker universe: when the screener listed each coin, and under which names."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.dates import utc_day
from tickerloom.operators.rows import get_max_row_per_key
from tickerloom.operators.universe import QUOTE_DEDUP_ORDER
from tickerloom.sources import schemas

_NAME_COLUMNS = ("coin_full_name", "coin_name")


def build_daily_listings(quotes: DataFrame) -> DataFrame:
    """Return the latest ``in_limit`` quote for each ticker and refresh day."""
    listed_quotes = quotes.filter(F.col("in_limit") & F.col("ticker").isNotNull())
    return deduplicate_listings(
        listed_quotes.withColumn("refresh_day", utc_day(F.col("fetched_at"))).select(
            schemas.LISTINGS.names
        )
    )


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Keep the most recently fetched listing for each ticker and refresh day."""
    return get_max_row_per_key(listings, ["ticker", "refresh_day"], QUOTE_DEDUP_ORDER)


def merge_versions(
    versions: DataFrame, listings: DataFrame, refresh_days: list[date], since: date
) -> DataFrame:
    """Update the SCD Type 2 history, using ``versions`` before ``since`` and ``listings`` from then on.

    A version is a maximal run of the sorted ``refresh_days`` on which a ticker was listed under the same names. It
    is closed on the next refresh day as ``renamed`` or ``dropped``. Versions closed before ``since`` are unchanged.
    """
    calendar = F.lit(refresh_days)
    is_finalized = F.coalesce(F.col("valid_to") < since, F.lit(False))
    refresh_number = F.array_position(calendar, F.col("refresh_day")).cast("int")
    open_versions = versions.filter(
        ~is_finalized & (F.col("valid_from") < since)
    ).withColumnRenamed("valid_from", "refresh_day")
    intervals = open_versions.select(
        "ticker",
        *_NAME_COLUMNS,
        refresh_number.alias("first"),
        F.lit(refresh_days.index(since)).alias("last"),
    )
    intervals = intervals.union(
        listings.filter(F.col("refresh_day") >= since).select(
            "ticker", *_NAME_COLUMNS, refresh_number, refresh_number
        )
    )

    # A ticker has at most one interval per refresh day.
    window = Window.partitionBy("ticker").orderBy("first")
    names = F.struct(*_NAME_COLUMNS)
    extends_previous = (F.lag("last").over(window) + 1 == F.col("first")) & (
        F.lag(names).over(window) == names
    )
    flagged_intervals = intervals.withColumn(
        "start", F.when(extends_previous, None).otherwise(F.col("first"))
    )
    version_groups = flagged_intervals.withColumn(
        "first", F.max("start").over(window)
    ).groupBy("ticker", "first", *_NAME_COLUMNS)
    valid_to = F.get(calendar, F.col("last"))
    is_renamed = F.lead("first").over(window) == F.col("last") + 1
    updated_versions = version_groups.agg(F.max("last").alias("last")).select(
        "ticker",
        F.get(calendar, F.col("first") - 1).alias("valid_from"),
        valid_to.alias("valid_to"),
        *_NAME_COLUMNS,
        (F.col("last") - F.col("first") + 1).alias("refreshes"),
        F.when(is_renamed, "renamed")
        .when(valid_to.isNotNull(), "dropped")
        .alias("ended_by"),
    )
    return versions.filter(is_finalized).unionByName(updated_versions)
