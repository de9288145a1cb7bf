"""Build the ticker universe by joining screener quotes to asset profiles."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import whole_day
from tickerloom.functions.json_values import (
    integer_at,
    is_object,
    parse_json_document,
    string_at,
)
from tickerloom.operators.rows import get_max_row_per_key, repartition_for_parsing
from tickerloom.sources import schemas

# The provider's cryptocurrency screener id, and the maximum number of its quotes used per refresh.
SCREENER = "all_cryptocurrencies_us"
QUOTE_LIMIT = 250
# When deduplicating a ticker's quotes across sources, keep the maximum row by this ordering.
QUOTE_DEDUP_ORDER = ("fetched_at", "payload_id", "-pos", "priority")


def parse_screener_quotes(
    payloads: DataFrame, screener: str = SCREENER, limit: int = QUOTE_LIMIT
) -> DataFrame:
    """Parse screener responses into one row per quote. ``pos`` is the zero-based position in the response.

    ``in_limit`` flags the first ``limit`` entries. Malformed responses and other screeners produce no rows.
    """
    response = parse_json_document(
        F.col("payload"), f"struct<`{screener}`: struct<quotes: array<variant>>>"
    )
    entries = repartition_for_parsing(payloads).select(
        "payload_id",
        "fetched_at",
        F.posexplode(response[screener]["quotes"]).alias("pos", "quote"),
    )
    quote = F.col("quote")
    return entries.select(
        "payload_id",
        "pos",
        "fetched_at",
        string_at(quote, "$.symbol").alias("ticker"),
        string_at(quote, "$.longName").alias("coin_full_name"),
        string_at(quote, "$.shortName").alias("coin_name"),
        integer_at(quote, "$.marketCap").alias("market_cap"),
        (F.col("pos") < limit).alias("in_limit"),
    )


def union_quote_sources(
    current: DataFrame | None = None, archived: DataFrame | None = None
) -> DataFrame:
    """Union the quotes from current and/or archived responses, giving current quotes a higher ``priority``."""
    sources = [
        (priority, payloads)
        for priority, payloads in enumerate([archived, current])
        if payloads is not None
    ]
    quotes = [
        parse_screener_quotes(payloads).withColumn("priority", F.lit(priority))
        for priority, payloads in sources
    ]
    return reduce(DataFrame.union, quotes)


def parse_asset_profiles(payloads: DataFrame) -> DataFrame:
    """Parse profiles into one row per response and symbol. The provider returns an error string for a missing profile."""
    response = parse_json_document(F.col("payload"), "map<string, variant>")
    entries = repartition_for_parsing(payloads).select(
        "payload_id", "fetched_at", F.explode(response).alias("ticker", "profile")
    )
    profile = F.col("profile")
    return entries.select(
        "payload_id",
        "ticker",
        "fetched_at",
        is_object(profile).alias("is_valid"),
        string_at(profile).alias("error_text"),
        whole_day(string_at(profile, "$.startDate")).alias("start_date"),
        string_at(profile, "$.description").alias("description"),
    )


def get_latest_quotes(quotes: DataFrame, *group_cols: str) -> DataFrame:
    """Return one quote per ticker and ``group_cols``: its first entry in the latest response that contains it."""
    quotes_with_ticker = quotes.filter(F.col("ticker").isNotNull())
    return get_max_row_per_key(
        quotes_with_ticker,
        ["ticker", *group_cols],
        ["fetched_at", "payload_id", "-pos"],
    )


def build_universe(quotes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per ticker that is quoted within the limit and whose latest profile is valid."""
    latest_quotes = get_latest_quotes(quotes.filter("in_limit"))
    latest_profiles = get_max_row_per_key(
        profiles.drop("error_text"), ["ticker"], ["fetched_at", "payload_id"]
    )
    return latest_quotes.join(latest_profiles.filter("is_valid"), "ticker").select(
        schemas.UNIVERSE.names
    )


def find_rejected_symbols(quotes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the provider's symbols that :func:`build_universe` excludes, with the rejection reason."""
    quote_stats = (
        quotes.filter(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(
            F.count("*").alias("quotes"),
            F.bool_or("in_limit").alias("in_limit"),
            F.max("fetched_at").alias("quoted_at"),
        )
    )
    profile_stats = profiles.groupBy("ticker").agg(
        F.count("*").alias("profiles"),
        F.max(F.struct("fetched_at", "payload_id", "is_valid")).alias("newest"),
    )
    reason = (
        F.when(F.col("quotes").isNull(), "not_quoted")
        .when(~F.col("in_limit"), "beyond_limit")
        .when(F.col("profiles").isNull(), "no_profile")
        .when(~F.col("newest.is_valid"), "profile_error")
    )
    classified = quote_stats.join(profile_stats, "ticker", "full").select(
        "ticker",
        reason.alias("reason"),
        F.zeroifnull("quotes").alias("quotes"),
        F.zeroifnull("profiles").alias("profiles"),
        F.greatest("quoted_at", "newest.fetched_at").alias("last_seen"),
    )
    return classified.filter(F.col("reason").isNotNull())


def universe_changes(stored: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Classify each ticker's change from ``stored`` to ``refreshed``. ``stored`` may contain duplicate tickers."""
    is_old = F.col("is_old")
    detail_cols = ["coin_full_name", "coin_name", "start_date", "description"]
    combined = stored.withColumn("is_old", F.lit(True)).unionByName(
        refreshed.withColumn("is_old", F.lit(False))
    )
    # Match equal rows by grouping with and without market cap, which avoids skew from duplicated tickers.
    with_cap = ["ticker", *detail_cols, "market_cap"]
    without_cap = ["ticker", *detail_cols]
    grouped = combined.groupingSets([with_cap, without_cap], *with_cap).agg(
        F.bool_or(is_old).alias("in_old"),
        F.bool_or(~is_old).alias("in_new"),
        F.grouping("market_cap").alias("ignores_cap"),
    )
    in_old, in_new = F.col("in_old"), F.col("in_new")
    status = (
        F.when(~F.bool_or(in_old), "added")
        .when(~F.bool_or(in_new), "removed")
        .when(F.bool_or(in_old & in_new & (F.col("ignores_cap") == 0)), "unchanged")
        .when(F.bool_or(in_old & in_new), "cap_changed")
        .otherwise("details_changed")
    )
    return grouped.groupBy("ticker").agg(
        status.alias("status"),
        F.max(F.when(in_old, F.col("market_cap"))).alias("old_market_cap"),
        F.max(F.when(in_new, F.col("market_cap"))).alias("new_market_cap"),
        F.min(F.when(in_old, F.col("start_date"))).alias("old_start_date"),
        F.min(F.when(in_new, F.col("start_date"))).alias("new_start_date"),
    )
