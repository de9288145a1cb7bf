"""Data quality reports for raw price rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.text import strip
from tickerloom.operators.bars import (
    KEY_COLUMNS,
    DEDUP_ORDER,
    REQUIRED_COLUMNS,
    ticker_window,
    is_valid_bar,
    cast_raw_rows,
    get_valid_rows,
)
from tickerloom.operators.rows import get_max_row_per_key

_COMPARED_COLUMNS = tuple(name for name in DEDUP_ORDER if name in REQUIRED_COLUMNS)


def build_quality_report(raw_df: DataFrame) -> DataFrame:
    """Count each ticker's raw rows by outcome: undated, incomplete, duplicate (``surplus_rows``) or kept as a bar.

    ``conflict_days`` counts days with conflicting valid rows; ``inconsistent_bars`` counts bars with impossible values.
    """
    typed_df = cast_raw_rows(raw_df).select(
        *KEY_COLUMNS,
        F.when(is_valid_bar(), F.struct(*_COMPARED_COLUMNS)).alias("usable")
    )
    daily_stats = typed_df.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("rows"),
        F.count("usable").alias("usable_rows"),
        F.max("usable").alias("bar"),
        F.min("usable").alias("least"),
    )
    has_date = F.col("date").isNotNull()
    bar = F.col("bar")
    is_inconsistent = (
        ~bar["close"].between(bar["low"], bar["high"])
        | (bar["low"] <= 0)
        | (bar["volume"] < 0)
    )
    bar_date = F.when(bar.isNotNull(), F.col("date"))
    return daily_stats.groupBy("ticker").agg(
        F.sum("rows").alias("landed_rows"),
        F.sum(F.when(has_date, 0).otherwise(F.col("rows"))).alias("undated_rows"),
        F.sum(
            F.when(has_date, F.col("rows") - F.col("usable_rows")).otherwise(0)
        ).alias("incomplete_rows"),
        (F.sum("usable_rows") - F.count(bar)).alias("surplus_rows"),
        F.count(bar).alias("bars"),
        F.count_if(bar != F.col("least")).alias("conflict_days"),
        F.count_if(is_inconsistent).alias("inconsistent_bars"),
        F.min(bar_date).alias("first_date"),
        F.max(bar_date).alias("last_date"),
    )


def history_gaps(bars: DataFrame) -> DataFrame:
    """Return one row per date gap between a ticker's consecutive bars, with the closes before and after it."""
    previous_date = F.lag("date").over(ticker_window())
    intervals = bars.select(
        "ticker",
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", previous_date) - 1).alias("gap_days"),
        F.lag("close").over(ticker_window()).alias("close_before"),
        F.col("close").alias("close_after"),
    )
    return intervals.filter(F.col("gap_days") > 0)


def find_revisions(raw_df: DataFrame) -> DataFrame:
    """Return one row per bar whose high, low, close or volume changed between consecutive fetches."""
    valid_df = get_valid_rows(raw_df).select(
        *KEY_COLUMNS, "fetched_at", *_COMPARED_COLUMNS
    )
    # Deduplicate to one row per bar and fetch, so the fetch schedule bounds the size of each window partition.
    versions = get_max_row_per_key(
        valid_df, [*KEY_COLUMNS, "fetched_at"], _COMPARED_COLUMNS
    )
    values = F.struct(*_COMPARED_COLUMNS)
    is_revised = values != F.lag(values).over(
        Window.partitionBy(*KEY_COLUMNS).orderBy("fetched_at")
    )
    summary = (
        versions.withColumn("revised", is_revised)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.count("*").alias("versions"),
            F.count_if("revised").alias("revisions"),
            F.min_by("close", "fetched_at").alias("first_close"),
            F.max_by("close", "fetched_at").alias("last_close"),
            F.min_by("volume", "fetched_at").alias("first_volume"),
            F.max_by("volume", "fetched_at").alias("last_volume"),
            F.max(F.when(F.col("revised"), F.col("fetched_at"))).alias(
                "last_revised_at"
            ),
        )
    )
    return summary.filter(F.col("revisions") > 0)


def find_frozen_runs(bars: DataFrame, min_bars: int = 3) -> DataFrame:
    """Return one row per run of at least ``min_bars`` consecutive bars with the same high, low and close.

    A stale feed that repeats its last quote passes validation but flattens the ticker's indicators.
    """
    prices = F.struct("high", "low", "close")
    flagged_bars = bars.withColumn(
        "moved", ~prices.eqNullSafe(F.lag(prices).over(ticker_window()))
    )
    runs = (
        flagged_bars.withColumn(
            "first_date",
            F.max(F.when(F.col("moved"), F.col("date"))).over(ticker_window()),
        )
        .groupBy("ticker", "first_date")
        .agg(
            F.max("date").alias("last_date"),
            F.count("*").alias("bars"),
            F.max("close").alias("close"),
            F.try_sum("volume").alias("volume"),
        )
    )
    return runs.filter(F.col("bars") >= min_bars)


def find_unmatched_symbols(raw_df: DataFrame, universe: DataFrame) -> DataFrame:
    """Return symbols in the raw data that are not in the universe and are therefore ignored by the backfill.

    ``likely_ticker`` is the first universe ticker, in sort order, that differs only in case or surrounding whitespace.
    """
    join_key = F.upper(strip(F.col("ticker"))).alias("spelling")
    symbols = (
        cast_raw_rows(raw_df)
        .groupBy("ticker")
        .agg(F.count("*").alias("landed_rows"), F.max("date").alias("last_date"))
    )
    known_tickers = universe.select("ticker").distinct()
    lookup_df = known_tickers.groupBy(join_key).agg(
        F.min("ticker").alias("likely_ticker")
    )
    unmatched_df = (
        symbols.join(known_tickers, "ticker", "left_anti")
        .select("*", join_key)
        .join(lookup_df, "spelling", "left")
    )
    return unmatched_df.select(
        F.col("ticker").alias("symbol"), "landed_rows", "last_date", "likely_ticker"
    )
