"""Queries on screener quotes, asset profiles and the ticker universe built from them."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import market, universe
from tickerloom.plans.universe import merge_history, refresh_universe
from tickerloom.sources.catalog import Catalog
from tickerloom.sources.landing import Landing


def universe_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ticker universe from landed quotes and profiles, and return the written table."""
    landing = Landing(spark, folder)
    target = Catalog.temporary(spark).universe()
    return refresh_universe(
        landing.screener_payloads(), landing.profile_payloads(), target
    )


def screener_quotes_read(spark: SparkSession, folder: str) -> DataFrame:
    """Parse quotes from the landed screener payloads, recording their position in the provider's response."""
    return universe.parse_screener_quotes(Landing(spark, folder).screener_payloads())


def asset_profiles_read(spark: SparkSession, folder: str) -> DataFrame:
    """Parse profiles and error messages from the landed profile payloads."""
    return universe.parse_asset_profiles(Landing(spark, folder).profile_payloads())


def universe_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the provider's symbols excluded from the refreshed universe, with the rejection reason."""
    return universe.find_rejected_symbols(
        screener_quotes_read(spark, folder), asset_profiles_read(spark, folder)
    )


def universe_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the stored and refreshed universes to identify added, removed and changed coins."""
    refreshed_universe = universe.build_universe(
        screener_quotes_read(spark, folder), asset_profiles_read(spark, folder)
    )
    return universe.universe_changes(
        Landing(spark, folder).stored_universe(), refreshed_universe
    )


def universe_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SCD Type 2 listing history from the archive, merge in the current payloads, and return it."""
    landing = Landing(spark, folder)
    catalog = Catalog.temporary(spark)
    tables = catalog.listings(), catalog.universe_history()
    merge_history(
        universe.union_quote_sources(archived=landing.screener_archive()), *tables
    )
    return merge_history(
        universe.union_quote_sources(landing.screener_payloads()), *tables
    )


def market_cap_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all quoted coins by market cap on each refresh day."""
    return market.rank_by_market_cap(screener_quotes_read(spark, folder))
