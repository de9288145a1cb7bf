"""Queries that run the price jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.plans.prices import backfill, restate_prices, run_pipeline
from tickerloom.plans.tails import Tails
from tickerloom.queries import BACKFILL_TIME, DAILY_TIME
from tickerloom.sources.catalog import Catalog
from tickerloom.sources.landing import Landing


def price_backfill(
    spark: SparkSession, folder: str, as_of: datetime = BACKFILL_TIME
) -> DataFrame:
    """Backfill prices and all indicators for the screened tickers, write a snapshot, and return the price table."""
    landing = Landing(spark, folder)
    catalog = Catalog.temporary(spark)
    targets = catalog.prices(), catalog.snapshot()
    return backfill(
        landing.stored_universe(),
        landing.raw_bars(),
        *targets,
        as_of,
        tails=Tails(catalog)
    ).rows


def price_jobs_chain(
    spark: SparkSession,
    folder: str,
    backfill_as_of: datetime = BACKFILL_TIME,
    daily_as_of: datetime = DAILY_TIME,
) -> DataFrame:
    """Run universe refresh, backfill and daily update from empty storage, and return rows tagged by source job."""
    backfill_result, daily_result = run_pipeline(
        Landing(spark, folder), Catalog.temporary(spark), backfill_as_of, daily_as_of
    )
    return backfill_result.rows.withColumn("loaded_by", F.lit("backfill")).unionByName(
        daily_result.appended.withColumn("loaded_by", F.lit("daily"))
    )


def price_table_restate(
    spark: SparkSession,
    folder: str,
    backfill_as_of: datetime = BACKFILL_TIME,
    daily_as_of: datetime = DAILY_TIME,
) -> DataFrame:
    """Run the three price jobs, then restate and return the rows made stale when the daily job filled gaps."""
    catalog = Catalog.temporary(spark)
    run_pipeline(Landing(spark, folder), catalog, backfill_as_of, daily_as_of)
    return restate_prices(catalog.prices(), Tails(catalog))
