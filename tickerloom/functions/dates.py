"""Date and timestamp helpers. All calendar boundaries are in UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def leading_day(text: Column) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, or return null if invalid.

    Any trailing time or time zone is ignored, so a bar keeps its exchange's local date.
    """
    # The cast alone also accepts unpadded, signed and partial dates. Checking three characters rejects
    # those far more cheaply than a regular expression, which matters on the largest table.
    is_padded = (
        (F.substring(text, 5, 1) == "-")
        & (F.substring(text, 8, 1) == "-")
        & F.substring(text, 10, 1).between("0", "9")
    )
    return F.when(
        is_padded & ~text.startswith("0000"), F.substring(text, 1, 10).try_cast("date")
    )


def whole_day(text: Column) -> Column:
    """Parse the entire string as a ``yyyy-M-d`` date, or return null if invalid. Month and day may be unpadded."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"), text.try_cast("date"))


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(moment: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(moment) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_midnight(day: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)
