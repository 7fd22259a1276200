"""Date and time expressions in UTC."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    year,
)

# Sentinel end date for the current version of an SCD Type 2 dimension row.
OPEN_END_DATE = date(9999, 12, 31)


def as_utc(moment: datetime | None) -> datetime:
    """Convert ``moment`` to UTC. Naive datetimes are assumed to be UTC, and ``None`` returns the current time."""
    if moment is None:
        return datetime.now(UTC)
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def ingestion_time(run_time: datetime | None = None) -> Column:
    """Return the ingestion timestamp added to every silver row."""
    return lit(as_utc(run_time))


def microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to whole microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(moment: Column, width: timedelta) -> Column:
    """Return the index of the ``width``-sized bucket containing ``moment``: 0 at the Unix epoch, negative before it."""
    epoch_micros = unix_micros(moment)
    width_micros = lit(microseconds(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def utc_date(moment: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(time_bucket(moment, timedelta(days=1)).cast("int"))


def utc_hour(moment: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(time_bucket(moment, timedelta(hours=1)) * 3600)


def month_key(day: Column) -> Column:
    """Convert a date to an integer YYYYMM key."""
    return year(day) * 100 + month(day)


def date_key(day: Column) -> Column:
    """Convert a date to an integer YYYYMMDD key."""
    return month_key(day) * 100 + dayofmonth(day)


def duration_seconds(start: Column, end: Column) -> Column:
    """Count the second boundaries crossed between two timestamps, e.g. 0.9 s to 1.1 s returns 1."""
    return unix_seconds(end) - unix_seconds(start)
