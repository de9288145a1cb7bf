"""Batch job that writes the market index."""

from pyspark.sql import DataFrame

from tickerloom.operators.market_index import compute_index_levels, get_index_members
from tickerloom.sources.tables import Table


def build_index(bars: DataFrame, quotes: DataFrame, index_table: Table) -> DataFrame:
    """Compute the index of the tickers in ``bars`` weighted by ``quotes``, overwrite the table and return the result."""
    return index_table.replace(compute_index_levels(get_index_members(bars, quotes)))
