"""Jobs that refresh the ticker universe and maintain its version history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.listings import (
    merge_versions,
    build_daily_listings,
    deduplicate_listings,
)
from tickerloom.operators.universe import (
    QUOTE_LIMIT,
    parse_asset_profiles,
    build_universe,
    parse_screener_quotes,
)
from tickerloom.sources.scratch import staged
from tickerloom.sources.tables import FolderTable, Table


def refresh_universe(
    screener_payloads: DataFrame,
    profile_payloads: DataFrame,
    universe: Table,
    quote_limit: int = QUOTE_LIMIT,
) -> DataFrame:
    """Overwrite the universe with the quoted coins that have a profile, and return the written rows."""
    quotes = parse_screener_quotes(screener_payloads, limit=quote_limit)
    return universe.replace(
        build_universe(quotes, parse_asset_profiles(profile_payloads))
    )


def merge_history(
    quotes: DataFrame, listings: FolderTable, history: FolderTable
) -> DataFrame:
    """Merge the output of :func:`union_quote_sources` into the SCD Type 2 history and return the full history.

    Quotes may arrive out of order or more than once. Versions are recomputed only from the earliest quote date
    onward, unless a previous merge failed between its two writes, which forces a full recompute.
    """
    with staged(build_daily_listings(quotes)) as incoming_listings:
        start_date = incoming_listings.agg(F.min("refresh_day")).first()[0]
        was_current = history.label() == listings.version()
        if start_date is not None:
            matched_listings = (
                listings.read()
                .filter(F.col("refresh_day") >= start_date)
                .join(incoming_listings, listings.keys, "left_semi")
            )
            listings.upsert(
                deduplicate_listings(incoming_listings.unionByName(matched_listings))
            )
    if history.label() == listings.version():
        return history.read()
    # Safe to collect to the driver: there is at most one refresh day per calendar day.
    refresh_days = sorted(listings.read().agg(F.collect_set("refresh_day")).first()[0])
    versions = merge_versions(
        history.read(),
        listings.read(),
        refresh_days,
        start_date if was_current else refresh_days[0],
    )
    return history.replace(versions, listings.version())
