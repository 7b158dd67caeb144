"""Date and time helpers, all in UTC. Jobs take an explicit ``as_of`` so that runs are reproducible."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_trunc,
    floor,
    lit,
    to_date,
    unix_micros,
    unix_seconds,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Each hour is rolled up every five minutes during the following hour, so its last run is 55 minutes after it ends.
LATENESS_MINUTES = 55

# Maps each time column to the date column that stored tables are partitioned by.
DATE_PARTITION_COLUMNS = {
    "ts": "event_date",
    "hour": "day",
    "day": "day",
    "window_start": "day",
    "received_at": "received_date",
}


def to_utc(timestamp: datetime | None = None) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are assumed to be UTC, and ``None`` gives the current time."""
    if timestamp is None:
        return datetime.now(timezone.utc)
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def from_micros(micros: int) -> datetime:
    return EPOCH + micros * MICROSECOND


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc)


def expand_dates(dates: Iterable[date], days_before: int, days_after: int) -> set[date]:
    """Return the dates plus the given number of days before and after each, limited to the valid date range."""
    ordinals = {
        day.toordinal() + offset
        for day in dates
        for offset in range(-days_before, days_after + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def current_hour(as_of: datetime | None) -> datetime:
    """Return the start of the hour that contains ``as_of``."""
    return to_utc(as_of).replace(minute=0, second=0, microsecond=0)


def last_full_hour(as_of: datetime | None) -> datetime:
    """Return the start of the latest hour that has ended by ``as_of``."""
    return current_hour(as_of) - HOUR


def truncate_to_hour(timestamp: Column | str) -> Column:
    return date_trunc("hour", timestamp)


def to_day(timestamp: Column | str) -> Column:
    return to_date(timestamp)


def epoch_hour(timestamp: Column | str) -> Column:
    """Return whole hours since the Unix epoch, for range-based window frames over data with missing hours."""
    return floor(unix_seconds(timestamp) / 3600)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / 1e6


def hour_close_time(
    timestamp: Column | str, lateness_minutes: int = LATENESS_MINUTES
) -> Column:
    """Return the latest arrival time at which an event still counts toward the hour of ``timestamp``."""
    return truncate_to_hour(timestamp) + lit(HOUR + timedelta(minutes=lateness_minutes))


def is_late(lateness_minutes: int = LATENESS_MINUTES) -> Column:
    """Return whether an event was received after its hourly window closed."""
    return col("received_at") > hour_close_time("ts", lateness_minutes)
