"""Clean and deduplicate raw price rows into one bar per ticker and date.

Deduplication also protects the rest of the library from skew. No matter how often a ticker was fetched,
it ends up with at most one row per calendar day, so windows partitioned by ticker are bounded in size.
"""

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.dates import leading_day
from tickerloom.functions.numbers import finite
from tickerloom.operators.rows import (
    prevent_inlining,
    repartition_by_key,
    get_max_row_per_key,
    quote_identifiers,
)
from tickerloom.sources import schemas
from tickerloom.sources.scratch import materialize

KEY_COLUMNS = ("ticker", "date")
VALUE_COLUMNS = ("open", "high", "low", "close", "volume", "adjclose")
PRICE_COLUMNS = ("open", "high", "low", "close", "adjclose")
REQUIRED_COLUMNS = ("high", "low", "close", "volume")
# Deduplication keeps the maximum row in this order. Volume comes first because it grows until the day is complete.
DEDUP_ORDER = ("volume", "close", "high", "low", "open", "adjclose")
SNAPSHOT_BARS = 30
# Over 27 years of daily bars: a ticker with more raw rows than this has mostly duplicates.
_SKEW_THRESHOLD_ROWS = 10_000


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending date."""
    return Window.partitionBy("ticker").orderBy("date")


def cast_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Parse dates and prices and rename ``symbol`` to ``ticker``. Unparseable or non-finite values become null."""
    return raw_df.withColumns(_typed_columns()).withColumnRenamed("symbol", "ticker")


@cache
def _typed_columns() -> dict[str, Column]:
    return {
        "date": prevent_inlining(leading_day(F.col("date"))),
        **{name: finite(F.col(name)) for name in PRICE_COLUMNS},
    }


def get_provider_columns(names: Sequence[str]) -> list[str]:
    """Return the sorted provider-specific column names, excluding the standard bar and indicator columns."""
    return sorted(
        name for name in names if name.lower() not in ("symbol", *schemas.PRICES.names)
    )


def is_valid_bar() -> Column:
    """Return a predicate that checks a typed row has all required fields. Open and adjusted close are optional."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in ("date", *REQUIRED_COLUMNS))
    )


def get_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the typed rows that pass validation, including duplicates."""
    return cast_raw_rows(raw_df).filter(is_valid_bar())


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with a ``reason`` column naming the first invalid field."""
    reason = F.when(leading_day(F.col("date")).isNull(), "no_date")
    for name in REQUIRED_COLUMNS:
        value = finite(F.col(name)) if name in PRICE_COLUMNS else F.col(name)
        reason = reason.when(value.isNull(), f"no_{name}")
    return raw_df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def clean_bars(
    raw_df: DataFrame,
    values: Sequence[str] = VALUE_COLUMNS,
    until: date | None = None,
    newest: int | None = None,
    extras: Sequence[str] = (),
) -> DataFrame:
    """Return one bar per ticker and date up to ``until``, keeping the maximum valid row by ``DEDUP_ORDER``.

    Selecting fewer ``values``, or only the ``newest`` bars per ticker, shuffles less data without changing which
    duplicate is kept. The raw columns listed in ``extras`` are also returned, and break ties in the order given.
    """
    order_columns = _get_dedup_order(values, extras)
    rows = select_candidate_rows(raw_df, [*order_columns, *extras], until)
    if newest is None:
        return get_max_row_per_key(rows, KEY_COLUMNS, order_columns).selectExpr(
            *KEY_COLUMNS, *values, *quote_identifiers(extras)
        )
    # Pre-filter each input partition: a date outside the local top N cannot be in the global top N.
    partition_window = Window.partitionBy("ticker", "_input").orderBy(F.desc("date"))
    ranked = rows.withColumn("_input", F.spark_partition_id()).withColumn(
        "_age", F.dense_rank().over(partition_window)
    )
    candidates = ranked.filter(F.col("_age") <= newest).select(rows.columns)
    return get_latest_bars(
        get_max_row_per_key(candidates, KEY_COLUMNS, order_columns), newest
    ).selectExpr(*KEY_COLUMNS, *values, *quote_identifiers(extras))


def clean_histories(
    raw_df: DataFrame,
    until: date | None = None,
    extras: Sequence[str] = (),
    tickers: DataFrame | None = None,
    values: Sequence[str] = VALUE_COLUMNS,
) -> DataFrame:
    """Return the same rows as :func:`clean_bars`, partitioned by ticker so downstream windows reuse the shuffle.

    Intended for full histories with few duplicates. Rows per ticker are counted eagerly, and skewed tickers are
    deduplicated before repartitioning so that no task receives all the rows of a frequently fetched ticker.
    The counts also determine the number of partitions. If ``tickers`` is given, only their bars are returned.
    """
    ticker_counts = raw_df.groupBy(F.col("symbol").alias("ticker")).count()
    # Materialize so Spark knows the size of the ticker list and can filter the rows without shuffling them.
    ticker_counts = materialize(
        ticker_counts if tickers is None else filter_by_tickers(ticker_counts, tickers)
    )
    estimated_rows, max_count = ticker_counts.agg(
        F.sum(F.least("count", F.lit(_SKEW_THRESHOLD_ROWS))), F.max("count")
    ).first()
    order_columns = _get_dedup_order(values, extras)
    rows = select_candidate_rows(raw_df, [*order_columns, *extras], until)
    if (max_count or 0) > _SKEW_THRESHOLD_ROWS:
        # Safe to broadcast: this list is smaller than the raw input by a factor of at least _SKEW_THRESHOLD_ROWS.
        skewed_tickers = ticker_counts.filter(
            F.col("count") > _SKEW_THRESHOLD_ROWS
        ).select("ticker")
        deduplicated = get_max_row_per_key(
            filter_by_tickers(rows, F.broadcast(skewed_tickers)),
            KEY_COLUMNS,
            order_columns,
        )
        rows = rows.join(
            F.broadcast(skewed_tickers), "ticker", "left_anti"
        ).unionByName(deduplicated)
    if tickers is not None:
        rows = filter_by_tickers(rows, ticker_counts)
    bars = get_max_row_per_key(
        repartition_by_key(rows, "ticker", estimated_rows or 0),
        KEY_COLUMNS,
        order_columns,
    )
    return bars.selectExpr(*KEY_COLUMNS, *values, *quote_identifiers(extras))


def _get_dedup_order(values: Sequence[str], extras: Sequence[str]) -> Sequence[str]:
    """Return the shortest prefix of ``DEDUP_ORDER`` that determines a bar's ``values`` and ``extras``."""
    return (
        DEDUP_ORDER
        if extras
        else DEDUP_ORDER[: 1 + max(map(DEDUP_ORDER.index, values))]
    )


def select_candidate_rows(
    raw_df: DataFrame, columns: Sequence[str], until: date | None
) -> DataFrame:
    """Select the key and ``columns`` from the valid rows up to ``until``, including duplicates."""
    rows = get_valid_rows(raw_df).selectExpr(*KEY_COLUMNS, *quote_identifiers(columns))
    return rows if until is None else rows.filter(F.col("date") <= until)


def deduplicate_by_latest_fetch(valid_df: DataFrame) -> DataFrame:
    """Return the most recently fetched bar for each ticker and date."""
    return get_max_row_per_key(valid_df, KEY_COLUMNS, ("fetched_at", *DEDUP_ORDER))


def get_latest_bars(bars: DataFrame, count: int = SNAPSHOT_BARS) -> DataFrame:
    """Return the latest ``count`` bars per ticker, regardless of age. Spark also applies the limit before the shuffle."""
    latest_first = Window.partitionBy("ticker").orderBy(F.desc("date"))
    ranked = bars.withColumn("_age", F.row_number().over(latest_first))
    return ranked.filter(F.col("_age") <= count).drop("_age")


def filter_by_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the rows whose ticker appears in ``tickers``.

    Apply this to deduplicated bars rather than raw rows. If ``tickers`` is too large to broadcast, the join
    then has no hot keys, and downstream windows can reuse its shuffle.
    """
    return df.join(tickers.select("ticker"), "ticker", "left_semi")


def resample_weekly(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per ticker and non-empty week (Monday to Sunday). ``days`` is the number of daily bars."""
    # The number of bars per ticker is bounded, so this aggregation and downstream windows can share one shuffle.
    weeks = bars.repartition("ticker").groupBy(
        "ticker", F.trunc("date", "week").alias("week_start")
    )
    return weeks.agg(
        F.count("*").cast("int").alias("days"),
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.try_sum("volume").alias("volume"),
    )
