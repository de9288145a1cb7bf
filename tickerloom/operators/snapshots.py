"""Snapshots of recent bars, which determine the tickers the daily job tracks and whether it needs to run."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import SECONDS_PER_HOUR, as_utc, utc_day, utc_midnight
from tickerloom.operators.bars import get_valid_rows
from tickerloom.operators.rows import get_max_row_per_key, repartition_for_parsing
from tickerloom.sources import schemas
from tickerloom.sources.formats import parse_csv_text

# Hours a snapshot stays fresh, measured from the start of its latest date (UTC). Sundays have a longer limit.
FRESH_HOURS = 23
FRESH_HOURS_ON_SUNDAY = 47
_SUNDAY = 6


def parse_snapshot_lines(files: DataFrame) -> DataFrame:
    """Parse the completed CSV files into one typed row per line. ``is_current`` flags the latest snapshot.

    Columns are mapped using each file's header, so files with different layouts can be read together.
    """
    completed_files = files.filter("finished")
    latest_written_at = completed_files.agg(F.max("written_at")).scalar()
    is_current = (F.col("written_at") == latest_written_at).alias("is_current")
    return parse_csv_text(
        repartition_for_parsing(completed_files).select(
            "path", "written_at", is_current, "csv_text"
        ),
        "csv_text",
        schemas.BARS,
    )


def get_current_snapshot(files: DataFrame) -> DataFrame:
    """Return the bars from the latest completed snapshot in ``files``."""
    return parse_snapshot_lines(files).filter("is_current").select(schemas.BARS.names)


def get_tracked_tickers(snapshot: DataFrame) -> DataFrame:
    """Return each ticker in the snapshot with its latest date as ``snapshot_date``."""
    rows_with_ticker = snapshot.filter(F.col("ticker").isNotNull())
    return rows_with_ticker.groupBy("ticker").agg(F.max("date").alias("snapshot_date"))


def freshness_threshold(as_of: Column) -> Column:
    """Return the freshness cutoff. The daily run is skipped if the snapshot's latest date starts at or after it."""
    hours = F.when(
        F.weekday(utc_day(as_of)) == _SUNDAY, FRESH_HOURS_ON_SUNDAY
    ).otherwise(FRESH_HOURS)
    return F.timestamp_micros(
        F.unix_micros(as_of) - hours.cast("long") * SECONDS_PER_HOUR * 1_000_000
    )


def is_fresh(snapshot: DataFrame, as_of: datetime) -> bool:
    """Return whether the snapshot is fresh at ``as_of``. A snapshot with no dates is stale."""
    latest = (
        snapshot.select("date", _is_fresh_date(F.col("date"), F.lit(as_utc(as_of))))
        .orderBy(F.desc("date"))
        .first()
    )
    return latest is not None and latest[1]


def build_freshness_schedule(
    files: DataFrame, start: datetime, end: datetime, step: timedelta
) -> DataFrame:
    """Evaluate the freshness check for each completed snapshot at every ``step`` from ``start`` to ``end``."""
    lines = parse_snapshot_lines(files).select("written_at", "ticker", "date")
    # Union in one row per file so that empty snapshots still appear in the result.
    snapshots = (
        lines.unionByName(
            files.filter("finished").select("written_at"), allowMissingColumns=True
        )
        .groupBy("written_at")
        .agg(
            F.max("date").alias("max_date"), F.count_distinct("ticker").alias("tickers")
        )
    )
    sequence_args = (
        as_utc(start).timestamp(),
        as_utc(end).timestamp(),
        step.total_seconds(),
    )
    seconds = F.explode(
        F.sequence(*(F.lit(int(arg)).cast("long") for arg in sequence_args))
    )
    as_of = F.timestamp_seconds("seconds")
    return snapshots.withColumn("seconds", seconds).select(
        "written_at",
        as_of.alias("as_of"),
        "max_date",
        "tickers",
        freshness_threshold(as_of).alias("threshold"),
        _is_fresh_date(F.col("max_date"), as_of).alias("is_fresh"),
    )


def compute_ticker_lag(
    snapshot: DataFrame, raw_bars: DataFrame, today: date, max_days_behind: int = 1
) -> DataFrame:
    """Return each tracked ticker's latest fetched bar and feed status: ``current``, ``stalled`` or ``silent``."""
    valid_bars = (
        get_valid_rows(raw_bars)
        .filter(F.col("date") <= today)
        .select("ticker", "date", "volume", "close")
    )
    latest = get_max_row_per_key(valid_bars, ["ticker"], ["date", "volume", "close"])
    days_behind = F.datediff(F.lit(today), "date")
    status = (
        F.when(days_behind.isNull(), "silent")
        .when(days_behind > max_days_behind, "stalled")
        .otherwise("current")
    )
    return (
        get_tracked_tickers(snapshot)
        .join(latest, "ticker", "left")
        .select(
            "ticker",
            "snapshot_date",
            F.col("date").alias("latest_date"),
            F.col("close").alias("latest_close"),
            days_behind.alias("days_behind"),
            status.alias("status"),
        )
    )


def _is_fresh_date(max_date: Column, as_of: Column) -> Column:
    return F.coalesce(
        utc_midnight(max_date) >= freshness_threshold(as_of), F.lit(False)
    )
