"""Queries on the CSV snapshots of recent bars."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import snapshots
from tickerloom.operators.bars import SNAPSHOT_BARS, clean_bars
from tickerloom.queries import DAILY_TIME
from tickerloom.sources.catalog import Catalog
from tickerloom.sources.landing import Landing


def snapshot_write(spark: SparkSession, folder: str) -> DataFrame:
    """Export each ticker's latest 30 bars as a CSV snapshot, then read it back and return it."""
    snapshot = Catalog.temporary(spark).snapshot()
    snapshot.replace(
        clean_bars(Landing(spark, folder).raw_bars(), newest=SNAPSHOT_BARS)
    )
    return snapshot.read()


def snapshot_read(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all completed snapshots into one typed DataFrame, flagging rows from the current snapshot."""
    return snapshots.parse_snapshot_lines(Landing(spark, folder).snapshot_files())


def snapshot_freshness(
    spark: SparkSession,
    folder: str,
    first: datetime = datetime(2024, 3, 6, tzinfo=UTC),
    last: datetime = datetime(2024, 3, 11, 23, 30, tzinfo=UTC),
    step: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Check each stored snapshot's freshness at each scheduled time, to show when the daily job would skip its run."""
    return snapshots.build_freshness_schedule(
        Landing(spark, folder).snapshot_files(), first, last, step
    )


def tracked_ticker_lag(
    spark: SparkSession, folder: str, today: date = DAILY_TIME.date()
) -> DataFrame:
    """Return the feed lag per tracked ticker, which the snapshot's overall max date does not show."""
    landing = Landing(spark, folder)
    return snapshots.compute_ticker_lag(
        snapshots.get_current_snapshot(landing.snapshot_files()),
        landing.daily_bars(),
        today,
    )
