"""Time range filters that push down to the scan, enabling partition pruning and row group skipping."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, timestamp_seconds, unix_date

from adfunnel.functions.clock import (
    DATE_PARTITION_COLUMNS,
    DAY,
    HOUR,
    MICROSECOND,
    to_day,
    epoch_hour,
    last_full_hour,
    start_of_day,
    to_utc,
)


def filter_time_range(
    df: DataFrame,
    column: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the rows with ``since <= column < until``. Both bounds are optional."""
    date_column = DATE_PARTITION_COLUMNS[column]
    is_partitioned = date_column in df.columns
    if since is not None:
        df = df.filter(col(column) >= to_utc(since))
        if is_partitioned:
            df = df.filter(col(date_column) >= to_utc(since).date())
    if until is not None:
        df = df.filter(col(column) < to_utc(until))
        if is_partitioned:
            df = df.filter(col(date_column) <= (to_utc(until) - MICROSECOND).date())
    return df


def filter_last_full_hour(
    df: DataFrame, column: str, as_of: datetime | None
) -> DataFrame:
    start = last_full_hour(as_of)
    return filter_time_range(df, column, start, start + HOUR)


def filter_day(df: DataFrame, column: str, day: date) -> DataFrame:
    return filter_time_range(df, column, start_of_day(day), start_of_day(day) + DAY)


def filter_hours(
    df: DataFrame, column: str, hours: DataFrame, hours_before: int = 0
) -> DataFrame:
    """Return the rows in any ``hour`` of ``hours``, or up to ``hours_before`` hours earlier.

    Consecutive hours are merged into a single range predicate.
    """
    intervals: list[list[int]] = []
    for hour in sorted(hours.agg(collect_set(epoch_hour("hour"))).first()[0]):
        if not intervals or hour - hours_before > intervals[-1][1]:
            intervals.append([hour - hours_before, hour])
        intervals[-1][1] = hour + 1
    bounds = [
        [timestamp_seconds(lit(3600 * hour)) for hour in interval]
        for interval in intervals
    ]
    return df.filter(
        _any_of(
            [(col(column) >= since) & (col(column) < until) for since, until in bounds]
        )
    )


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, since a long chain would overflow the optimizer's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates for partition pruning: one value per partition, regardless of row count."""
    return df.agg(collect_set(to_day(column))).first()[0]


def is_on_dates(df: DataFrame, column: str, dates: Collection[date]) -> Column:
    """Return whether ``column`` falls on one of ``dates``, using the date partition column if ``df`` has it."""
    day = (
        col(DATE_PARTITION_COLUMNS[column])
        if DATE_PARTITION_COLUMNS[column] in df.columns
        else to_day(column)
    )
    # Compare epoch days, because PySpark cannot build a date literal for year 1, which a faulty clock may report.
    return unix_date(day).isin(
        [(target_date - date(1970, 1, 1)).days for target_date in dates]
    )
